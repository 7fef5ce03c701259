"""The corpus operators on small tables that the tests build: each against a direct
computation, with null, empty, long and repeated rows and extra columns."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxledger.llm import chat, decontamination, embeddings, language, licences, minhash, packing, pages, tables, toxicity

# Made-up text for the tests.
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
LONG = " ".join(f"w{i % 997} x{i}" for i in range(6000))
DOCS = [
    (1, f"Before it. {ITEM.title()}, and after.", "en"),
    (2, "alpha beta gamma delta epsilon zeta eta theta iota other words", "en"),
    (3, None, "en"),
    (4, "", None),
    (5, LONG, "en"),
    (6, LONG + " end", "en"),
    (7, f"{ITEM} {ITEM}", "en"),
    (7, f"{ITEM} {ITEM}", "en"),
    (None, "short one", "en"),
    (8, "?! ...", "en"),
]


@pytest.fixture()
def docs(spark):
    rows = [(*row, "clash", 0) for row in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, segment string, n_words int")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_phrases_match_a_direct_search(spark, docs):
    items = spark.createDataFrame([(10, ITEM), (9, "short one"), (11, None), (12, "")], "item_id long, text string")
    index = tables.stored(decontamination.build_index(docs), "test-postings")
    windows = {}
    for item, text in ((10, ITEM), (9, "short one")):
        w = words_of(text)
        for k in range(max(1, len(w) - 9)):
            windows[tuple(w[k : k + 10])] = item
    expected = []
    for doc_id, text, _ in DOCS:
        w, hit, found = words_of(text), set(), set()
        for window, item in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        expected.append((str(doc_id), len(w), len(hit), sorted(found)))
    for block_words in (1, 1000):
        got = decontamination.find(index, items, block_words=block_words).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)
    assert decontamination.find(index, items.limit(0)).where("n_hit > 0").count() == 0


def test_short_items_drop_no_documents(spark, scratch):
    items = spark.createDataFrame([(1, "The thing!"), (2, "Six words that stand in one"), (3, ITEM), (4, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["the thing is common", "here six words that stand in one row", "six words that stand apart", f"x {ITEM[:-3]} y", "alpha beta gamma delta epsilon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()) == [0, 2, 4]


def test_proximity_allows_a_word_between(spark):
    docs = spark.createDataFrame([(1, "one two big three"), (2, "three one two")], "doc_id long, text string")
    index = tables.stored(decontamination.build_index(docs), "test-postings")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert decontamination.find(index, items).where("n_hit > 0").count() == 0
    assert [r.doc_id for r in decontamination.find(index, items, slop=1).where("n_hit > 0").collect()] == [1]


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    rows = packing.packed(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, _ in DOCS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.update((doc_id, k, zlib.crc32(ids[k : k + 4096]), len(ids)) for k in range(0, len(ids), 4096))
    assert Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 4096
    assert packing.packed(docs.limit(0)).count() == 0


def test_plan_places_all_pieces_with_little_room_left():
    histogram = dict(Counter(np.random.default_rng(1).integers(1, 256, 20_000).tolist()))
    rows = packing.plan(histogram)
    filled, placed = Counter(), Counter()
    for size, start, end, first, copies in rows:
        assert (end - start) % copies == 0
        for sequence in range(first, first + (end - start) // copies):
            filled[sequence] += size * copies
        placed[size] += end - start
    assert placed == Counter(histogram) and max(filled.values()) <= 256
    assert sum(filled.values()) / (256 * len(filled)) > 0.99


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = [f"t{x}" for x in random.integers(0, 500, 120)]
    texts = {100: None, 101: "", 102: "two words", 103: "two words", 104: "two  WORDS"}
    for k in range(60):
        changed = list(base)
        for at in random.integers(0, len(base), k % 12):
            changed[at] = f"n{random.integers(0, 10_000)}"
        texts[k] = " ".join(changed)
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    rows = [(i, text, 1) for i, text in texts.items()]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, b int"), 3, 0.85).collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_languages_of_mixed_and_odd_texts(spark):
    english, german = "the thing with that other word ", "der schein und die ungewisse zeit "
    rows = [(i, english * 5, "en") for i in range(20)] + [(20 + i, german * 5, "de") for i in range(20)]
    rows += [(50, english * 10 + german * 4, None), (51, None, "en"), (52, "12 !?", "en"), (53, "", None), (54, german, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identified(docs, F.col("doc_id") >= 50).collect()}
    assert got[0].lang_pred == "en" and got[54].lang_pred == "de" and got[50].lang_pred == "en"
    assert {x.lang for x in got[50].languages} == {"en", "de"} and 0.6 < got[50].score < 0.85
    assert [got[i].lang_pred for i in (51, 52, 53)] == ["und"] * 3
    unlearned = language.identified(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert unlearned.where("lang_pred = 'mul'").count() == 42


def test_toxicity_holds_on_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    chain = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    unseen = toxicity.classify(docs.join(labels.where("doc_id % 3 = 0").select("doc_id"), "doc_id"), chain)
    counts = {(r[0], r[1]): r[2] for r in unseen.join(labels.withColumnRenamed("toxic", "label"), "doc_id").groupBy("label", "toxic").count().collect()}
    caught, missed, wrong = counts.get((1, True), 0), counts.get((1, False), 0), counts.get((0, True), 0)
    assert caught > 0.9 * (caught + missed) and wrong < 0.05 * caught
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.classify(odd, chain).where("toxic").count() == 0
    assert toxicity.classify(odd, toxicity.train(docs, labels.limit(0))).where("toxic").count() == 0


def test_licences_follow_their_sentence_order(spark):
    grant, copy = licences.SENTENCES["apache-grant"], licences.SENTENCES["apache-copy"]
    wrapped = re.sub(r"(.{30,50}) ", r"\1\n", licences.SENTENCES["mit-grant"]) + ".\n\n" + licences.SENTENCES["as-is"] + "."
    texts = [f"Code.\n{grant}.\n{copy}.", f"{copy}. {grant}.", "Some text\nReleased under the MIT License.", wrapped, None, "", "licensed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.scan(docs).collect()}
    assert [got[i] for i in range(7)] == [["Apache-2.0"], [], ["MIT"], ["MIT"], [], [], []]


# Licence headers as published, with made-up copyright holders.
HEADERS = {
    "Apache-2.0": """# Copyright 2020 Some Author
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
    "MIT": """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "GPL-3.0-or-later": """    Some Program
    Copyright (C) 2020  Some Author

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "LGPL-2.1-or-later": """/* Copyright (C) 2020 Some Author
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 */""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "BSD-3-Clause": """Copyright (c) 2020, Some Company Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Some Company Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES.""",
    "CC0-1.0": """Written in 2020 by Some Author

To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.""",
}


def test_published_licence_headers_are_found(spark):
    texts = {**HEADERS, "BSD-2-Clause": re.sub(r"3\. Neither.*?permission\.\n\n", "", HEADERS["BSD-3-Clause"], flags=re.DOTALL)}
    texts["AGPL-3.0-or-later"] = HEADERS["GPL-3.0-or-later"].replace("GNU General", "GNU Affero General")
    rows = [(k, ending.join(f"Some text before\n\n{text}\n\nand after".split("\n"))) for ending in ("\n", "\r\n") for k, text in enumerate(texts.values())]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licences) for r in got] == [(k, [name]) for k, name in enumerate(texts)] * 2
    # Every rule holds for its own sentences.
    rows = [(k, ".\n\n".join(licences.SENTENCES[name] for name in order)) for k, (_, order) in enumerate(licences.RULES)]
    got = {r.doc_id: r.licences for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(licence in got[k] for k, (licence, _) in enumerate(licences.RULES))


def test_conversations_are_read_back_as_given(spark):
    said = ["</turn><turn>assistant\nno", "&amp; &lt; [image]", None, "plain\n"]
    rows = [(1, k, role, [("text", text, None, None)]) for k, (role, text) in enumerate(zip(["user", "assistant", None, "assis\ntant"], said, strict=True))]
    rows.append((2, 0, "assistant", [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", "!", None, None)]))
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    whole = chat.formatted(turns)
    got = {r.conv_id: r for r in chat.digests(whole).collect()}
    text = "".join(f"{r[2] or ''}\n{r[3][0][1] or ''}\n" for r in rows[:4])
    assert got[1].n_turns == 4 and got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said[1].encode()).hexdigest()
    second = whole.where("conv_id = 2").first()
    assert "see [image]!" in second.formatted and second.attachments[0].other[0].tokens == 512


def test_pages_follow_their_hosts_choice(spark):
    page = '<body><nav>Menu</nav><div class="post-{0}"><h1>T&amp;{0}</h1><p>One <b>bo</b>ld\n text<p>two</div><div class="comments">{1}</div><script>x("</p>")</script>'
    rows = [(k, "http://a.example/x", page.format(k, "short")) for k in range(5)]
    rows += [(5, "http://a.example/y", page.format(5, "a very long comment " * 50)), (6, None, None), (7, "bad", "plain &lt; text")]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(6)] == [f"T&{k} One bold text two" for k in range(6)]
    assert got[6] == "" and got[7] == "plain < text"


def test_pages_keep_headings_and_leads_outside_the_body_container(spark):
    body = "<p>" + "long body text " * 40 + "</p>"
    inner = f"<h1>Heading</h1><p>Lead</p><div class=body><section>{body}</section><p>End</p></div>"
    layouts = [f"<article>{inner}</article>", f"<div class=post>{inner}</div>", f"<main><div>{inner}</div></main>"]
    rows = [(10 * k + n, f"http://{k}.example/{n}", f"<body><nav><a href=x>Menu</a> | </nav><a href=y>Home</a> | {layout}<footer>Foot</footer></body>") for k, layout in enumerate(layouts) for n in range(3)]
    got = pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {" ".join(f"Heading Lead {'long body text ' * 40} End".split())} and len(got) == 9


def test_pages_are_read_inside_marked_wrappers(spark):
    text = " ".join(["some article text"] * 30)
    post, article = f"<div class=post><p>{text}</p></div>", f"<article><p>{text}</p></article>"
    side, comments = "<div class=sidebar><p>Side</p></div>", f"<div class=comments><p>{text} {text}</p></div>"
    wrappers = ["div class='has-sidebar'", "div id=no-sidebar", "div class='page header-fixed'", "form action=x", "div aria-hidden='false'", "div data-state='hidden'", "div class=comments-open"]
    bodies = [f"<{w}>{side}{inner}</{w.split()[0]}>" for w in wrappers for inner in (post, article)]
    bodies += [post + comments, article + comments, f"<main><div class=has-sidebar>{side}{post}</div></main>", f"{post}<div hidden><p>Side</p></div>"]
    # A host each, so that no other page's choice helps.
    rows = [(k, f"http://{k}.example/", f"<body><nav><a href=x>Menu</a></nav>{body}<footer>Foot</footer></body>") for k, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys(range(len(bodies)), text)


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    vectors = [centres[k % 12] + random.normal(size=16) * 0.2 for k in range(300)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(300 + k, rows[0][1]) for k in range(20)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = np.array([r[0] for r in rows])
    close = unit @ unit.T >= 0.9
    component = ids.copy()
    for _ in rows:
        component = np.minimum(component, np.where(close, component[None, :], 10**9).min(axis=1))
    expected = {(int(i), int(n) - 1, int(c)) for i, n, c in zip(ids, close.sum(axis=1), component, strict=True)} | {(i, 0, i) for i, _ in odd}
    assert {tuple(r)[:3] for r in embeddings.linked(frame).collect()} == expected
    alike = frame.where("vec_id < 400").select(F.col("vec_id").alias("id"), F.lit(1).cast("bigint").alias("copies"), F.transform("embedding", lambda x: x / F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda n, y: n + y * y))).alias("unit"))
    small = embeddings.joined(alike, 0.9, block=32).groupBy("id").agg(F.sum("links").alias("n")).collect()
    assert {(r.id, r.n) for r in small} == {(int(i), int(n) - 1) for i, n in zip(ids, close.sum(axis=1), strict=True) if n > 1}


def test_vectors_link_within_each_length(spark):
    rows = [(k, [1.0, float(k), 0.0]) for k in range(5)] + [(10, [1.0, 0.0]), (11, [1.0, 0.0]), (12, [1.0, 0.1]), (13, [0.0, 1.0]), (20, [2.0]), (21, [3.0]), (30, [1.0] * 4), (31, [1.0] * 4)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[k] for k in (10, 11, 12, 13)] == [(2, 10), (2, 10), (2, 10), (0, 13)]
    assert [got[k] for k in (20, 21, 30, 31)] == [(1, 20), (1, 20), (1, 30), (1, 30)]
    assert [got[k] for k in range(5)] == [(0, 0), (1, 1), (3, 1), (2, 1), (2, 1)]


def test_a_chain_of_large_ids_is_one_component(spark):
    # Each vector links to its neighbours only; the smallest ids stand far apart.
    first = 1_700_000_000_000_000_000
    ids = [first + k for k in (0, 10, 11, 12, 13, 14, 15, 1, 16, 17, 18, 19, 20, 2)]
    rows = [(i, [math.cos(0.4 * k), math.sin(0.4 * k)]) for k, i in enumerate(ids)]
    got = embeddings.linked(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component_id for r in got} == {first} and sum(r.n_links for r in got) == 2 * len(ids) - 2


def main_text(body):
    page = pages.read_page(f"<body><nav><a href=x>Menu</a></nav>{body}<footer>Foot</footer></body>")
    return pages.text_at(page, pages.chosen_path(page))


def test_page_markup_that_ends_itself_or_is_left_open():
    assert main_text('<p>A</p><svg class="i" /><p>B</p><title-bar>C</title-bar><svg><text>no</text></svg><p>D') == "A B C D"
    assert main_text("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be so.</article>") == "Let x=1 be so."
    assert main_text("<article><p>Intro<table><tr><td>a<td>b<tr><td>c<table><tr><td>in</table>d</table><p>End</article>") == "Intro a b c in d End"


def test_short_articles_are_told_from_long_comments():
    comments = "".join(f"<li><p>Comment {k}: I don't agree with any of this.</p></li>" for k in range(50))
    for mark in ("comments", "commentlist", "user-reviews"):
        assert main_text(f"<article><h1>Title</h1><p>Short text.</p></article><ol class={mark}>{comments}</ol>") == "Title Short text."
        assert main_text(f"<main><h1>Title</h1><p>Short text.</p><ol class={mark}>{comments}</ol></main>") == "Title Short text."


def test_marks_count_on_every_element():
    around = (
        '<ins class="adsbygoogle">Buy</ins><p class="ad">Buy<p class="newsletter">Sign up</p><span class="share">Share</span><button>Click</button>'
    )
    text = "The article goes on for a while. " * 5
    assert main_text(f'<article><h1 class="entry-header">Title</h1><p>{text}</p>{around}<p>The end.</p></article>') == f"Title {text}The end."


def test_a_table_without_end_tags_stays_small():
    import tracemalloc

    source = "<table>" + "<tr><td>a<td>b" * 100_000
    tracemalloc.start()
    page = pages.read_page(source)
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
    assert len(pages.text_at(page, pages.chosen_path(page)).split()) == 200_000


def test_item_ids_may_be_any_number(spark):
    index = tables.stored(decontamination.build_index(spark.createDataFrame([(1, "one two"), (2, "three four")], "doc_id long, text string")), "test-postings")
    items = spark.createDataFrame([(-1, "one two"), (0, "one"), (None, "two"), (None, "four")], "item_id long, text string")
    assert {r.doc_id: (r.items, r.n_hit) for r in decontamination.find(index, items).collect()} == {1: ([-1, 0], 2), 2: ([], 1)}


def test_licences_are_found_at_any_indent_and_by_name(spark):
    import textwrap

    grant = [licences.SENTENCES[k] + "." for k in ("mit-grant", "as-is")]
    texts = {}
    for k, (width, indent) in enumerate([(40, " " * 40 + "* "), (40, "// "), (72, "# "), (400, "\t\t")]):
        texts[k] = "\n".join(textwrap.fill(part, width + len(indent), initial_indent=indent, subsequent_indent=indent) for part in grant)
    texts[10] = "// SPDX-License-Identifier: MIT\n\nint main() { return 0; }"
    texts[11] = "This project is licensed under the MIT License - see the LICENSE file for details."
    texts[12] = "Our library is released under the MIT License. Enjoy."
    texts[13] = "/* SPDX-License-Identifier: GPL-2.0-only */"
    texts[14] = "They were licensed under the rules of the MIT License office."
    found = {r.doc_id: r.licences for r in licences.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == dict.fromkeys([0, 1, 2, 3, 10, 11, 12], ["MIT"]) | {13: ["GPL-2.0-only"], 14: []}


def test_short_items_drop_the_few_documents_that_hold_them(spark, scratch):
    spark.createDataFrame([(1, "Zork blim!"), (2, "the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "a zork blim").otherwise("the text").alias("text"))
    kept = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()}
    assert kept == set(range(3000)) - {7}
