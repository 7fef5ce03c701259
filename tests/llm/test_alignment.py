"""Aligned tokenizers against encoding each text whole."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from fxledger.llm import alignment


@pytest.fixture(scope="module")
def paths():
    at = os.environ["TOKENIZER_DIR"]
    return os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model")


def made_up_texts():
    """Texts invented for the test: odd blanks, marks, scripts and control strings."""
    rng = random.Random(1)
    noise = " ".join("".join(rng.choice("abcdefgh,.'0123 ") for _ in range(rng.randint(1, 12))) for _ in range(800))
    return [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "  two  blanks \t tab\n\n line "),
        (5, "a▁b"),
        (6, "<s> </s> <|endoftext|> x"),
        (7, "日本語の文章、テスト。 " * 50),
        (8, "aaaa" * 1000),
        (9, "Zażółć gęślą jaźń   x　y " * 40),
        (9, "a repeated id"),
        (None, "no id"),
        (10, "🙂👩‍👩‍👧 é́ " * 30),
        (11, noise),
        (12, "x\x1fy \x1f z\x00 w\r\n"),
        (13, "a b▁c " * 500),
        (14, "b " + "q1Z/" * 900 + " tail " + "word, next. " * 300),
    ]


def whole_text_rows(texts, paths):
    """Each text encoded as a whole, its groups and links found token by token."""
    aligner = alignment.Aligner(*paths)
    count, rows = Counter(), []
    for doc_id, text in texts:
        a = aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.pieces.encode(text) if text else []
        a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a, b = [], []
        groups, in_a, in_b, lead, i, j = [], [], [], 0, 0, 0
        while i < len(a) or j < len(b):
            if lead <= 0:
                in_a.append(a[i])
                lead += len(a_bytes[i])
                i += 1
            else:
                in_b.append(b[j])
                lead -= len(b_bytes[j])
                j += 1
            if lead == 0:
                groups.append((in_a, in_b))
                in_a, in_b = [], []
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        count.update(links.keys())
        rows.append((doc_id, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for doc_id, n_a, n_b, groups, links in rows:
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        n_best = sum(n for pair, n in links.items() if count[pair] == best[pair[0]])
        weighed = sum(n * count[pair] for pair, n in links.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        out.append((doc_id, n_a, n_b, len(groups), sum(links.values()), n_best, weighed, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("range_chars", [250_000, 97])
def test_documents_match_whole_text_encoding(spark, scratch, paths, range_chars):
    """Also where nearly every document is cut into ranges, within words and groups."""
    texts = made_up_texts()
    spark.createDataFrame([(*t, 0, "clash") for t in texts], "doc_id long, text string, segment int, pair string").write.parquet(f"{scratch}/docs")
    out = alignment.align(spark.read.parquet(f"{scratch}/docs"), *paths, range_chars=range_chars)
    assert sorted(map(tuple, out.collect()), key=str) == whole_text_rows(texts, paths)


def test_no_documents(spark, paths):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_fragments_join_in_any_order(paths):
    aligner = alignment.Aligner(*paths)
    text = made_up_texts()[12][1]
    parts = [aligner.part(*r)[0] for r in alignment.byte_ranges(text, 11)]
    assert any(p.in_a[-1] or p.in_b[-1] for p in parts), "some ranges end within a group"
    whole = aligner.part(text, 0, len(text) + 1)[0]
    right = reduce(lambda later, earlier: earlier + later, reversed(parts))
    middle = reduce(lambda x, y: x + y, parts[:20]) + reduce(lambda x, y: x + y, parts[20:])
    for joined in (reduce(lambda x, y: x + y, parts), right, middle):
        for name in ("a", "b", "in_a", "in_b"):
            assert np.array_equal(getattr(joined, name), getattr(whole, name))
