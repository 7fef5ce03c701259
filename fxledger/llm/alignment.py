"""Tokens of two tokenizers aligned by the bytes that they cover.

Wherever a token of each tokenizer ends at the same byte, a group ends: the smallest
runs of tokens that cover the same text.  A stretch of text is a `Fragment`: its groups,
of which the first may have begun before the stretch and the last may go on behind it.
Joining two fragments merges the group that is open between them; joins can be done in
any order, so very long documents are cut into byte ranges, aligned by many tasks and
joined in rounds, as a tree.

No token of the supported tokenizers reaches across a blank between two words.  Each
distinct word is therefore encoded and aligned once, and its groups are reused.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables

#: Text handled at once, in characters.
SEGMENT_CHARS = 1_000_000
#: Longer documents are cut into ranges of so many characters, and so many are joined at once.
RANGE_CHARS, JOINED_RANGES = 250_000, 16
#: A longer word is not cut, so that no task has to read much beyond its range.
LONGEST_CUT_WORD = 1000
#: Links of larger groups are counted by distinct tokens.
SMALL_GROUP = 64
#: Token ids have fewer bits.
ID_BITS = 20
_WORD_END = re.compile(r"(?<=\S) (?=\S)")

FRAGMENT_SCHEMA = "row bigint, part bigint, doc_id bigint, exact boolean, a array<int>, b array<int>, in_a array<int>, in_b array<int>"
_DIGESTS = ("n_a", "n_b", "n_groups", "n_links")
SEGMENT_SCHEMA = (
    "segment bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, linked array<bigint>, places array<int>, times array<bigint>, pairs array<bigint>, docs array<bigint>"
)
RESULT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


@dataclass
class Fragment:
    """Tokens a and b of a stretch of text.  in_a and in_b say how many belong to each
    group; between one fragment's last group and the next one's first there is no end,
    so a stretch without a common end is a single group, open on both sides."""

    a: np.ndarray
    b: np.ndarray
    in_a: np.ndarray
    in_b: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.concatenate([left[:-1], left[-1:] + right[:1], right[1:]])

        return Fragment(
            np.concatenate([self.a, other.a]),
            np.concatenate([self.b, other.b]),
            merged(self.in_a, other.in_a),
            merged(self.in_b, other.in_b),
        )


def _slices(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The slices [ends[w], ends[w + 1]) of `values`, one after another."""
    sizes = ends[which + 1] - ends[which]
    stops = np.cumsum(sizes)
    return values[np.repeat(ends[which] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of the given sizes."""
    up_to = np.append(0, np.cumsum(values))
    stops = np.cumsum(sizes)
    return up_to[stops] - up_to[stops - sizes]


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others for the letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Groups of texts, with a memory of the words met so far.

    `a_path` is a byte-level tokenizer file, which reads the text behind a blank;
    `b_path` a sentence-piece model, which adds that blank itself."""

    def __init__(self, a_path: str, b_path: str, limit: int = 500_000):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(a_path)
        self.tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters = _byte_letters()
        names = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.a_bytes = [bytes(letters[c] for c in name if c in letters) for name in names]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self._restart()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _restart(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.a, self.b, self.in_a, self.in_b = (np.zeros(0, np.int32) for _ in range(4))
        self.a_ends, self.b_ends, self.group_ends, self.exact = np.zeros(1, int), np.zeros(1, int), np.zeros(1, int), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """Encodes and aligns new words, each behind its blank."""
        a = [e.ids for e in self.tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.pieces.encode(words, num_threads=1)
        exact = np.zeros(len(words), bool)
        for i, word in enumerate(words):
            text = b" " + word.encode()
            exact[i] = text == b"".join(map(self.a_bytes.__getitem__, a[i])) == b"".join(map(self.b_bytes.__getitem__, b[i]))
            if not exact[i]:
                a[i], b[i] = [], []
        of_a, of_b = np.array([len(t) for t in a], int), np.array([len(t) for t in b], int)
        a = np.fromiter((t for tokens in a for t in tokens), np.int32, int(of_a.sum()))
        b = np.fromiter((t for tokens in b for t in tokens), np.int32, int(of_b.sum()))
        a_stops, b_stops = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        common = np.intersect1d(a_stops, b_stops)
        word_stops = np.cumsum(_sums(self.a_sizes[a], of_a))
        groups = np.searchsorted(common, word_stops, "right")
        self.a, self.b = np.append(self.a, a), np.append(self.b, b)
        self.in_a = np.append(self.in_a, np.bincount(np.searchsorted(common, a_stops), minlength=len(common)).astype(np.int32))
        self.in_b = np.append(self.in_b, np.bincount(np.searchsorted(common, b_stops), minlength=len(common)).astype(np.int32))
        self.a_ends = np.append(self.a_ends, self.a_ends[-1] + np.cumsum(of_a))
        self.b_ends = np.append(self.b_ends, self.b_ends[-1] + np.cumsum(of_b))
        self.group_ends = np.append(self.group_ends, self.group_ends[-1] + groups)
        self.exact = np.append(self.exact, exact)

    def align(self, texts: list[str]) -> tuple[Fragment, np.ndarray, np.ndarray]:
        """The texts' groups one after another, all closed; how many each text has; and
        whether its tokens' bytes are its own.  A text whose aren't has no tokens."""
        if len(self.known) > self.limit or len(self.a) > 20 * self.limit:
            self._restart()
        before, numbers, counts = len(self.known), [], []
        for text in texts:
            words = _WORD_END.split(text) if text else []
            numbers.extend(map(self.known.__getitem__, words))
            counts.append(len(words))
        if len(self.known) > before:
            self._learn(list(self.known)[before:])
        words, counts = np.array(numbers, int), np.array(counts, int)
        exact = _sums(~self.exact[words], counts) == 0
        words = words[np.repeat(exact, counts)]
        groups = _sums((self.group_ends[words + 1] - self.group_ends[words]), counts * exact)
        parts = (_slices(v, e, words) for v, e in ((self.a, self.a_ends), (self.b, self.b_ends), (self.in_a, self.group_ends), (self.in_b, self.group_ends)))
        return Fragment(*parts), groups, exact

    def part(self, text: str, begin: int, end: int) -> tuple[Fragment, bool]:
        """The fragment of the tokens that end behind byte `begin` and not behind byte
        `end` of a blank and the text, which starts and ends with whole words."""
        whole, _, exact = self.align([text])
        if not exact[0]:
            return Fragment(whole.a, whole.b, np.zeros(1, np.int32), np.zeros(1, np.int32)), False
        stops = np.cumsum(_sums(self.a_sizes[whole.a], whole.in_a))
        first = np.searchsorted(stops, begin, "right")
        groups = np.searchsorted(stops, end, "right") - first + 1

        def inside(tokens: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ends = np.cumsum(sizes[tokens])
            kept = (ends > begin) & (ends <= end)
            group = np.repeat(np.arange(len(counts)), counts)[kept] - first
            return tokens[kept], np.bincount(group, minlength=groups).astype(np.int32)

        (a, in_a), (b, in_b) = inside(whole.a, self.a_sizes, whole.in_a), inside(whole.b, self.b_sizes, whole.in_b)
        return Fragment(a, b, in_a, in_b), True


@cache
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


@cache
def _written_ids() -> list[bytes]:
    """Every id as text, followed by each of the three separators."""
    return [b"%d%b" % (i, mark) for i in range(1 << 17) for mark in (b",", b"|", b";")]


def _group_texts(g: Fragment, groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3; '' without groups."""
    of_a, of_b = np.repeat(np.arange(len(g.in_a)), g.in_a), np.repeat(np.arange(len(g.in_b)), g.in_b)
    a_stops, b_stops = np.cumsum(g.in_a), np.cumsum(g.in_b)
    marks = np.empty(len(g.a) + len(g.b), np.int64)
    at, last = np.arange(len(g.a)), a_stops[of_a] - 1
    marks[at + (b_stops - g.in_b)[of_a]] = g.a.astype(np.int64) * 3 + (at == last)
    at, last = np.arange(len(g.b)), b_stops[of_b] - 1
    marks[at + a_stops[of_b]] = g.b.astype(np.int64) * 3 + 2 * (at == last)
    written = list(map(_written_ids().__getitem__, marks.tolist()))
    stops = np.cumsum(_sums(g.in_a + g.in_b, groups)).tolist()
    return [hashlib.sha256(b"".join(written[a:b])[:-1]).hexdigest() if b > a else "" for a, b in zip([0, *stops], stops)]


def _links(g: Fragment, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of each text, as text << 2 * ID_BITS | a << ID_BITS | b, in
    order, and how often each is linked."""
    text = np.repeat(np.arange(len(groups)), groups) << 2 * ID_BITS
    links = g.in_a.astype(np.int64) * g.in_b
    b_starts, a_starts = np.cumsum(g.in_b) - g.in_b, np.cumsum(g.in_a) - g.in_a
    of_a = np.repeat(np.arange(len(g.in_a)), g.in_a)
    each = np.where(links <= SMALL_GROUP, g.in_b, 0)[of_a]
    stops = np.cumsum(each)
    b = g.b[np.repeat(b_starts[of_a] - stops + each, each) + np.arange(stops[-1] if len(stops) else 0)]
    keys = np.sort(np.repeat(text[of_a] | g.a.astype(np.int64) << ID_BITS, each) | b)
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys, times = keys[new], np.diff(np.append(new, len(keys)))
    large = np.flatnonzero(links > SMALL_GROUP)
    if not len(large):
        return keys, times
    parts = [(keys, times)]
    for k in large:
        ids_a, n_a = np.unique(g.a[a_starts[k] : a_starts[k] + g.in_a[k]], return_counts=True)
        ids_b, n_b = np.unique(g.b[b_starts[k] : b_starts[k] + g.in_b[k]], return_counts=True)
        pairs = text[k] | (ids_a.astype(np.int64) << ID_BITS)[:, None] | ids_b[None, :]
        parts.append((pairs.ravel(), np.outer(n_a, n_b).ravel()))
    keys, times = (np.concatenate(p) for p in zip(*parts))
    keys, which = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, which, times)
    return keys, totals


def _segment(number: int, doc_ids: list, g: Fragment, groups: np.ndarray) -> pa.RecordBatch:
    """One row that holds a segment's documents, the distinct pairs that they link, in
    how many of them each is linked, and each document's pairs by their place there."""
    keys, times = _links(g, groups)
    pairs, places, docs = np.unique(keys & (1 << 2 * ID_BITS) - 1, return_inverse=True, return_counts=True)
    linked = np.bincount(keys >> 2 * ID_BITS, minlength=len(groups))
    links = _sums(g.in_a.astype(np.int64) * g.in_b, groups)
    row = [doc_ids, _sums(g.in_a, groups), _sums(g.in_b, groups), groups, links, _group_texts(g, groups), linked, places, times, pairs, docs]
    types = [*[pa.int64()] * 5, pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, t)) for v, t in zip(row, types)]
    names = [field.split()[0] for field in SEGMENT_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], names=names)


def _numbers(kind: int) -> Iterator[int]:
    """Segment numbers that no other task gives."""
    number = (TaskContext.get().partitionId() << 32) + (kind << 31)
    while True:
        yield number
        number += 1


def _aligned(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Segments of documents (doc_id, text) that one task can hold whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, numbers = _aligner(*paths), _numbers(0)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            first, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= SEGMENT_CHARS or i == len(texts) - 1:
                    whole, groups, _ = aligner.align(texts[first : i + 1])
                    yield _segment(next(numbers), ids[first : i + 1], whole, groups)
                    first, size = i + 1, 0

    return docs.select("doc_id", "text").mapInArrow(run, SEGMENT_SCHEMA)


def byte_ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, int, int]]:
    """The text in ranges of about `size` characters, cut anywhere but in very long
    words: for each the whole words that it touches, and where it begins and ends in
    the bytes of a blank and those words."""
    cuts = np.array([-1, *(m.start() for m in _WORD_END.finditer(text)), len(text)])
    edges = [0]
    for edge in range(size, len(text), size):
        word = np.searchsorted(cuts, edge, "right") - 1
        edge = edge if cuts[word + 1] - cuts[word] <= LONGEST_CUT_WORD else int(cuts[word + 1])
        if edges[-1] < edge < len(text):
            edges.append(edge)
    for begin, end in zip(edges, [*edges[1:], len(text)]):
        start = int(cuts[np.searchsorted(cuts, begin, "right") - 1]) + 1
        stop = int(cuts[np.searchsorted(cuts, end)])
        # A range that begins with a cut's blank owns it; the first one owns the added blank.
        before = 0 if begin == 0 else len(text[start:begin].encode()) + 1 if begin >= start else 0
        yield text[start:stop], before, len(text[start:end].encode()) + 1


def _joined(parts: pa.Table) -> pa.Table:
    """Consecutive fragments of one document as one."""
    parts = parts.sort_by("part")
    fragments = [Fragment(*(parts[c][i].values.to_numpy() for c in ("a", "b", "in_a", "in_b"))) for i in range(len(parts))]
    while len(fragments) > 1:
        pairs = [left + right for left, right in zip(fragments[::2], fragments[1::2])]
        fragments = pairs + fragments[len(pairs) * 2 :]
    whole = fragments[0]
    lists = [pa.array([v], pa.list_(pa.int32())) for v in (whole.a, whole.b, whole.in_a, whole.in_b)]
    exact = all(parts["exact"].to_pylist())
    return pa.table([parts["row"][:1], pa.array([parts["part"][0].as_py() // JOINED_RANGES]), parts["doc_id"][:1], pa.array([exact]), *lists], names=parts.column_names)


def _aligned_in_parts(docs: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """Segments of very long documents, one each, aligned range by range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                for part, (words, begin, end) in enumerate(byte_ranges(text, size)):
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "part": part, "doc_id": doc_id, "text": words, "begin": begin, "end": end}], cut_schema
                    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*paths)
        for batch in batches:
            for r in batch.to_pylist():
                f, exact = aligner.part(r["text"], r["begin"], r["end"])
                lists = [pa.array([v], pa.list_(pa.int32())) for v in (f.a, f.b, f.in_a, f.in_b)]
                fixed = [pa.array([r[c]], pa.int64()) for c in ("row", "part", "doc_id")]
                yield pa.RecordBatch.from_arrays([*fixed, pa.array([exact]), *lists], names=["row", "part", "doc_id", "exact", "a", "b", "in_a", "in_b"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers(1)
        for batch in batches:
            for i in range(len(batch)):
                # Both tokenizers end with the text, so nothing is left behind the last group.
                whole = Fragment(*(batch.column(c)[i].values.to_numpy() for c in ("a", "b", "in_a", "in_b")))
                whole.in_a, whole.in_b = whole.in_a[:-1], whole.in_b[:-1]
                if not batch.column("exact")[i].as_py():
                    whole = Fragment(*(v[:0] for v in (whole.a, whole.b, whole.in_a, whole.in_b)))
                yield _segment(next(numbers), [batch.column("doc_id")[i].as_py()], whole, np.array([len(whole.in_a)]))

    cut_schema = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ranges = tables.stored(rows.mapInArrow(cut, "row bigint, part bigint, doc_id bigint, text string, begin bigint, end bigint"), "ranges", wide=True)
    parts = ranges.agg(F.coalesce(F.max("part"), F.lit(0)) + 1).first()[0]
    fragments = ranges.repartition("row", "part").mapInArrow(align, FRAGMENT_SCHEMA)
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED_RANGES)).applyInArrow(_joined, FRAGMENT_SCHEMA)
        parts = -(-parts // JOINED_RANGES)
    return fragments.mapInArrow(finish, SEGMENT_SCHEMA)


def _weighed(segment: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one segment with the sums of their pairs' counts."""
    row = {c: segment[c][0].values for c in segment.column_names if c != "segment"}
    count, best = np.zeros((2, len(row["pairs"])), np.int64)
    place = counts["place"].to_numpy()
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    places, times, linked = (row[c].to_numpy() for c in ("places", "times", "linked"))
    sums = {"n_best": _sums(best[places] * times, linked), "count_sum": _sums(count[places] * times, linked)}
    names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
    return pa.table({c: sums[c] if c in sums else row[c] for c in names})


def align(docs: DataFrame, a_path: str, b_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """How the tokens of two tokenizers correspond in each of `docs` (doc_id, text).

    Tokens in the same group are linked, each of one tokenizer to each of the other.  A
    pair of ids counts as often as there are documents that link it.  Returns n_a, n_b,
    n_groups, n_links, n_best (links whose count is the highest of their a id),
    count_sum (over links) and groups_sha256.  Texts that are null, empty or not
    reproduced by the tokens' bytes have no tokens.  `docs` has to come from stored
    files, so that a task run again numbers its documents alike.

    Counts are looked up once for each segment of documents and pair that it links, so
    a pair that every document links is not joined document by document."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    is_long = F.coalesce(F.char_length("text") > 2 * range_chars, F.lit(False))
    paths = (a_path, b_path)
    segments = _aligned(docs.where(~is_long), paths).unionAll(_aligned_in_parts(docs.where(is_long), paths, range_chars))
    segments = tables.stored(segments, "aligned", wide=True)
    of_segment = segments.select("segment", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "p"))
    of_segment = of_segment.select("segment", "place", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    counts = tables.stored(of_segment.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    a = F.shiftright("pair", ID_BITS).alias("a")
    highest = counts.groupBy(a).agg(F.max("count").alias("highest"))
    rated = counts.select(a, "pair", "count").join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
    found = of_segment.join(rated, "pair").select(F.col("segment").alias("of"), "place", "count", "best")
    return segments.groupBy("segment").cogroup(found.groupBy("of")).applyInArrow(_weighed, RESULT_SCHEMA)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents under byte_bpe_50k.json and piece_bpe_32k.model of the
    folder `tokenizers`, which every executor has; it defaults to TOKENIZER_DIR."""
    at = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(tables.read(spark, folder, "documents"), os.path.join(at, "byte_bpe_50k.json"), os.path.join(at, "piece_bpe_32k.model"))
