"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, writes what it keeps to the
shared checkpoint folder, and is free to run again from there.  Documents are told
apart by id and text, so a repeated id doesn't let one text answer for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import decontamination, language, minhash, packing, tables, toxicity

_KEY = "_document_key"
#: A benchmark item of fewer words is taken for a common phrase if more than this share of
#: the documents holds it.
DISTINCTIVE_WORDS, COMMON_SHARE = 5, 0.001


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, judged: DataFrame, rejected: Column, once: bool = False) -> DataFrame:
    """The documents but for those that `judged` (by key, as doc_id) rejects; `once`: a
    single row of those that repeat both id and text."""
    keys = tables.stored(judged.where(rejected).select(F.col("doc_id").alias(_KEY)).distinct(), "rejected")
    left = _keyed(docs).join(keys, _KEY, "left_anti")
    # With the key among the columns, rows that the join has dealt by it aren't dealt again.
    return (left.dropDuplicates([_KEY, "doc_id", "text"]) if once else left).drop(_KEY)


def _texts(docs: DataFrame) -> DataFrame:
    return _keyed(docs).select(F.col(_KEY).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is found: null texts and those without a
    letter."""
    model = language.learn(docs.where(language.document_fold(4) != 2))
    predicted = language.predict(_texts(docs).withColumn("held_out", F.lit(False)), model)
    return _without(docs, predicted, F.col("lang_pred") == language.UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier chain finds toxic."""
    chain = toxicity.train(docs, tables.read(spark, sf_dir, "labels"))
    return _without(docs, toxicity.classify(_texts(docs), chain), F.col("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: five-word shingles, 0.8."""
    groups = minhash.near_duplicates(_texts(docs), shingle=5, threshold=0.8)
    return _without(docs, groups, ~F.col("kept"), once=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or the whole of
    a shorter one.  An item of fewer than five words that more than one document in a
    thousand holds is a common phrase: it drops nothing."""
    items = tables.read(spark, sf_dir, "benchmark")
    index = tables.stored(decontamination.build_index(_texts(docs)), "postings", wide=True)
    hits = tables.stored(decontamination.find(index, items).where("n_hit > 0").select("doc_id", F.explode_outer("items").alias("item_id")), "hits")
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    short = items.where(words < DISTINCTIVE_WORDS).select(F.col("item_id").cast("bigint").alias("item_id"))
    holders = hits.join(short.distinct(), "item_id", "left_semi").groupBy("item_id").count()
    common = holders.where(F.col("count") > COMMON_SHARE * docs.count()).select("item_id")
    return _without(docs, hits.join(common, "item_id", "left_anti"), F.lit(True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens."""
    return packing.packed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
