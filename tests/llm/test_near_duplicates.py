"""Near-duplicates in a corpus and in buckets that are too large for one task."""

from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from fxledger.llm import minhash, tables


@pytest.fixture()
def large_tables(spark):
    """Joins as they are between tables too large to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_the_corpus_is_moved_once_for_comparing_and_once_for_dropping(spark, large_tables, scratch, monkeypatch, capsys):
    common = " ".join(f"w{k}" for k in range(60))
    texts = {1: common, 2: f"{common} end", 3: " ".join(f"v{k}" for k in range(60)), 4: None, 5: common}
    rows = [(i, text, "en") for i, text in texts.items()] + [(3, texts[3], "en"), (3, "another text", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{scratch}/corpus")
    store = tables.stored

    def shown(frame, name, wide=False):
        frame.explain()
        return store(frame, name, wide)

    monkeypatch.setattr(tables, "stored", shown)
    docs = spark.read.parquet(f"{scratch}/corpus")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    kept.explain()
    plans = capsys.readouterr().out
    assert plans.count("/corpus]") == 3  # signatures, texts to compare, documents to keep
    assert "Exchange hashpartitioning(doc_id#" not in plans.rsplit("== Physical Plan ==", 1)[1]
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    group = {(i, texts[i]) for i in (1, 2, 5)}
    assert len(group & set(found)) == 1
    assert Counter({k: n for k, n in found.items() if k not in group}) == Counter([(3, texts[3]), (3, "another text"), (4, None)])


def test_members_of_a_large_bucket_meet_once_over_many_keys(spark):
    sizes = {1: 50, 2: 2, 3: 5}
    rows = [(b, n, 100 * b + i) for b, n in sizes.items() for i in range(n)]
    x, y = minhash.tiled(spark.createDataFrame(rows, "bucket long, size long, doc_id long"), tile=5)
    met = x.alias("x").join(y.alias("y"), ["bucket", "first", "second"]).where("first < second or x.doc_id < y.doc_id")
    found = met.select("bucket", "first", "second", "x.doc_id", "y.doc_id").collect()
    pairs = Counter((r[0], *sorted(r[3:])) for r in found)
    assert pairs == Counter((b, 100 * b + i, 100 * b + j) for b, n in sizes.items() for i, j in combinations(range(n), 2))
    assert len({r[1:3] for r in found if r.bucket == 1}) > 40 and {r[1:3] for r in found if r.bucket > 1} == {(0, 0)}
