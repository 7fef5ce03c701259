"""Exact duplicates found by comparing recipes: ordered lists of chunk identifiers.

A text without its white space is cut where its own content says so: behind the first
punctuation mark that leaves a chunk long enough.  Equal texts are therefore cut alike.
Each distinct chunk is moved once, to verify that its 64-bit hash stands for no other
chunk; where it does, the chunks get numbers of their own.  Texts are equal exactly if
their recipes are, so from there on only lists of identifiers and small facts are moved,
however long the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm import tables

BLANKS = r"[\x20\x09-\x0D]+"
#: Characters in a chunk: at least, unless the text ends, and at most.
LEAST, MOST = 256, 4096
#: A group that holds more than one in so many rows is dealt over as many keys.
HOT_SHARE = 1000


def chunks(text: Column, least: int = LEAST, most: int = MOST) -> Column:
    """The text in chunks that end behind a punctuation mark, or at `most` characters
    where there is none.  Joined they are the text; an empty one has none."""
    pattern = rf"(?s).{{{least - 1}}}.{{0,{most - least}}}?[.,;:!?。、]|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _recipes(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Each row of `docs` with its verified recipe: row (a number of its own), doc_id,
    chars (of the text as given), text_sha256 and recipe."""

    def name(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    text = F.coalesce("text", F.lit(""))
    plain = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.char_length(text).alias("chars"),
        F.regexp_replace(text, BLANKS, "").alias("plain"),
    )
    cut = plain.select("doc_id", "chars", F.sha2("plain", 256).alias("text_sha256"), chunks(F.col("plain")).alias("chunks"))
    cut = tables.stored(
        cut.select(F.monotonically_increasing_id().alias("row"), "*", F.transform("chunks", name).alias("recipe")), "chunks"
    )
    distinct = cut.select(F.explode("chunks").alias("chunk")).select(name(F.col("chunk")).alias("name"), "chunk").distinct()
    shared = tables.stored(distinct.groupBy("name").count().where("count > 1").select("name"), "shared-names")
    if shared.isEmpty():
        return cut.drop("chunks")
    number = F.row_number().over(Window.partitionBy("name").orderBy("chunk"))
    numbers = tables.stored(distinct.join(shared, "name").select("chunk", number.cast("bigint").alias("number")), "chunk-numbers")
    places = cut.select("row", F.posexplode("chunks").alias("place", "chunk")).join(numbers, "chunk")
    numbered = places.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "number")))["number"].alias("numbers"))
    # The names' number comes first, so that no name can be taken for a chunk's number.
    numbers = F.coalesce("numbers", F.array().cast("array<bigint>"))
    recipe = F.concat(F.array(F.size("recipe").cast("bigint")), "recipe", numbers)
    return cut.drop("chunks").join(numbered, "row", "left").withColumn("recipe", recipe).drop("numbers")


def exact_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Every row of `docs` (doc_id, text) with the row that stays of all that equal it
    but for white space: the one with the longest text as given, then the smallest id.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without
    white space).  A null text is an empty one; all texts without other characters are
    equal.  Exactly one row of a group is kept, also where rows repeat an id; a null id
    comes last.  `hash_bits` is how much of a chunk's hash names it."""
    recipes = _recipes(docs, hash_bits)
    order = F.struct((-F.col("chars")).alias("chars"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("size"), F.min(order).alias("first")).where("size > 1")
    groups = tables.stored(groups.withColumn("recipe_hash", F.xxhash64("recipe")), "copies")
    # Fewer than HOT_SHARE groups can be that large, so their hashes are few at any size.
    hot = [r.recipe_hash for r in groups.where(F.col("size") * HOT_SHARE > recipes.count()).select("recipe_hash").collect()]
    is_hot = F.xxhash64("recipe").isin(hot)
    keys = F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_SHARE - 1))).otherwise(F.array(F.lit(0)))
    dealt = groups.select("recipe", "size", "first", F.explode(keys).alias("key"))
    key = F.when(is_hot, F.pmod("row", F.lit(HOT_SHARE)).cast("int")).otherwise(0)
    found = recipes.withColumn("key", key).join(dealt, ["recipe", "key"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the copy of it that stays."""
    return exact_duplicates(tables.read(spark, folder, "documents"))
