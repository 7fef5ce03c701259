"""Exact duplicates against a direct comparison of whole texts."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fxledger.llm import exact

# Made-up text for the tests.
STORY = "It rained all day, and nobody came. " * 400
ROWS = [
    (4, STORY),
    (2, STORY.replace(" ", "\n\t")),
    (3, STORY.replace(". ", ".  ")),
    (5, STORY[:-3] + "!"),
    (6, None),
    (7, ""),
    (8, " \r\n"),
    (9, "no marks " * 2000),
    (1, "nomarks" * 2000),
    (10, "a b"),
    (11, "ab"),
    (12, "twice"),
    (12, "twice"),
    (None, "t w i c e"),
    (None, "日本語。" * 900),
]


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_groups_match_a_comparison_of_whole_texts(spark, hash_bits):
    """With three bits nearly all chunks share their hash with others."""
    docs = spark.createDataFrame([(*r, 0, "clash") for r in ROWS], "doc_id long, text string, row int, recipe string")
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        text = text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id is None, doc_id or 0))
    expected = []
    for plain, members in groups.items():
        _, unnamed, keep = min(members)
        digest = hashlib.sha256(plain.encode()).hexdigest()
        expected += [(None if none else i, None if unnamed else keep, len(members), digest) for _, none, i in members]
    out = exact.exact_duplicates(docs, hash_bits).collect()
    key = str
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in out) == len(groups)
    assert all(r.doc_id == r.keep_id for r in out if r.kept)


def test_a_group_of_most_rows_is_dealt_over_many_keys(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("same text")).otherwise(F.col("id").cast("string")).alias("text"))
    out = exact.exact_duplicates(docs)
    sizes = {r["group_size"]: (r["rows"], r["kept"]) for r in out.groupBy("group_size").agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept")).collect()}
    assert sizes == {4000: (4000, 1), 1: (2000, 2000)}


def test_no_documents(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chunks_join_to_the_text_and_follow_its_content(spark):
    one = spark.createDataFrame([(STORY,), ("New start. " * 30 + STORY,), ("x" * 10_000,), ("",)], "text string")
    rows = one.select("text", exact.chunks(F.col("text")).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in rows)
    assert max(len(c) for r in rows for c in r.chunks) <= exact.MOST
    assert set(rows[0].chunks) & set(rows[1].chunks)
