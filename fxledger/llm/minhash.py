"""Near-duplicate documents: MinHash bands propose pairs, odd sketches weigh them,
full shingle sets confirm them.

A document is the set of its distinct word shingles.  Documents that share a band
of MinHash samples meet in a bucket.  Buckets may hold a large part of all rows, so
pairs are taken in three steps, each from what the last left apart: every member
with its bucket's smallest id; members in neighbouring places of a random order;
and, where a bucket still spans several components, the pairs across them, tile by tile.
Pairs inside a component add nothing and are never listed.  In each step the odd sketch,
a bitmap holding the parity of the hashed samples, tells from the number of
differing bits which pairs can't reach the threshold.  A second bitmap holds the parity
of the whole set: two sets differ in at least as many shingles as their bitmaps do in
bits, which rules out most pairs of short texts for certain.  The others are confirmed
on their whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.bytetext import NON_SPACE, Words, chunks, mix
from fxledger.llm.components import connected_components

BAND_ROWS = 8
#: Chance that a pair right at the threshold shares no band.
MISS_CHANCE = 1e-5
SKETCH_BITS = 2048
#: Standard deviations of its estimate that a pair may fall short by.
SKETCH_MARGIN = 4.0
#: Members of a bucket that one task compares with as many others.
TILE_MEMBERS = 4096
#: Bits that hold the parity of a whole shingle set.
PARITY_BITS = 1024
SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_hash string, bands array<bigint>, sketch array<bigint>, parity array<bigint>"


def band_count(threshold: float, rows: int = BAND_ROWS, miss: float = MISS_CHANCE) -> int:
    return math.ceil(math.log(miss) / math.log1p(-(threshold**rows)))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of `size` words; a
    text of fewer words is one shingle, a text without words has none."""
    hashes, bounds = words.hashes(), words.bounds
    joined = hashes.copy()
    for k in range(1, size):
        joined[:-k] = mix(joined[:-k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]) if len(joined) > k else joined[:-k]
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if 0 < end - begin < size:
            short = np.uint64(end - begin)
            for h in hashes[begin:end]:
                short = mix(np.array([short]) * np.uint64(0xD6E8FEB86659FD93) + h)[0]
            sets.append(np.array([short], np.uint64))
        else:
            found = np.sort(joined[begin : max(begin, end - size + 1)])
            sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return sets


def signatures(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """A row per document: the size and hash of its shingle set, a key for each band,
    the odd sketch and the parity of the set.  Documents without words have no bands."""
    count = band_count(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, 2 * BAND_ROWS * count + 1, dtype=np.uint64)).reshape(2, -1)
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in chunks(batch.column("text")):
                sets = shingle_sets(chunk.words(NON_SPACE), shingle)
                yield _signed(ids.slice(chunk.first, len(sets)), sets, factors)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SIGNATURE_SCHEMA)


def _signed(ids: pa.Array, sets: list[np.ndarray], factors: np.ndarray) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    samples = np.zeros((factors.shape[1], len(full)), np.uint64)
    if len(full):
        joined = np.concatenate([sets[i] for i in full])
        starts = np.cumsum(sizes[full]) - sizes[full]
        for k, (flip, factor) in enumerate(zip(factors[0], factors[1] | np.uint64(1), strict=True)):
            samples[k] = np.minimum.reduceat((joined ^ flip) * factor, starts)
        sums = np.stack([np.add.reduceat(joined, starts), np.bitwise_xor.reduceat(mix(joined), starts)])
    samples = mix(samples + np.arange(len(samples), dtype=np.uint64)[:, None])
    keys = samples.reshape(-1, BAND_ROWS, len(full))
    bands = keys[:, 0]
    for k in range(1, BAND_ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + keys[:, k])
    bits = np.zeros((len(full), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(bits, (np.arange(len(full))[None, :], (samples % np.uint64(SKETCH_BITS)).astype(np.int64)), 1)
    sketches = np.packbits(bits, axis=1).view(np.int64)
    parity = np.zeros(len(full) * PARITY_BITS, np.uint8)
    if len(full):
        places = np.repeat(np.arange(len(full)) * PARITY_BITS, sizes[full]) + (joined % np.uint64(PARITY_BITS)).astype(np.int64)
        np.bitwise_xor.at(parity, places, np.uint8(1))
    parities = np.packbits(parity.reshape(-1, PARITY_BITS), axis=1).view(np.int64)
    rows = dict(zip(full.tolist(), range(len(full)), strict=True))
    at = [rows.get(i) for i in range(len(sets))]
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(sizes, pa.int64()),
            pa.array([None if k is None else f"{sums[0, k]:016x}{sums[1, k]:016x}" for k in at], pa.string()),
            pa.array([[] if k is None else bands[:, k].view(np.int64) for k in at], pa.list_(pa.int64())),
            pa.array([[] if k is None else sketches[k] for k in at], pa.list_(pa.int64())),
            pa.array([[] if k is None else parities[k] for k in at], pa.list_(pa.int64())),
        ],
        names=["doc_id", "n_shingles", "set_hash", "bands", "sketch", "parity"],
    )


def differing_bits(threshold: float) -> int:
    """Sketches of a pair at the threshold differ in no more bits, but for chance."""
    samples = BAND_ROWS * band_count(threshold)
    similar = threshold - SKETCH_MARGIN * math.sqrt(threshold * (1 - threshold) / samples)
    odd = SKETCH_BITS / 2 * (1 - math.exp(-4 * samples * (1 - similar) / SKETCH_BITS))
    return math.ceil(odd)


def _differ(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def may_reach(a: str, b: str, threshold: float) -> Column:
    """Whether the documents of rows `a` and `b` may be similar enough, by the sizes
    and parities of their sets (never wrong about a no) and by their odd sketches."""
    parts = round(threshold * 1_000_000)
    left, right = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    room = (1_000_000 - parts) * (left + right)
    return (
        ((1_000_000 + parts) * F.abs(left - right) <= room)
        & ((1_000_000 + parts) * _differ(F.col(f"{a}.parity"), F.col(f"{b}.parity")) <= room)
        & (_differ(F.col(f"{a}.sketch"), F.col(f"{b}.sketch")) <= differing_bits(threshold))
    )


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of document ids whose whole texts are similar enough.  The
    comparison is exact on whole numbers: parts in a million of the threshold."""
    texts = docs.select("doc_id", "text")
    parts = round(threshold * 1_000_000)
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left = (s for chunk in chunks(batch.column("text_a")) for s in shingle_sets(chunk.words(NON_SPACE), shingle))
            right = (s for chunk in chunks(batch.column("text_b")) for s in shingle_sets(chunk.words(NON_SPACE), shingle))
            for x, y in zip(left, right, strict=True):
                merged = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(1_000_000 * shared >= parts * (len(merged) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def tiled(members: DataFrame, tile: int = TILE_MEMBERS) -> tuple[DataFrame, DataFrame]:
    """Two sides of a join on bucket, first and second in which any two members of a
    bucket (bucket, size, doc_id) meet: once, or in both orders if first = second.

    The members of a large bucket are dealt into tiles of about `tile`, and each pair of
    tiles is a key of its own, so that no task compares a whole bucket."""
    last = F.ceil(F.col("size") / tile) - 1
    dealt = members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), last + 1)).withColumn("last", last)
    left = dealt.select("*", F.col("tile").alias("first"), F.explode(F.sequence("tile", "last")).alias("second"))
    right = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "tile")).alias("first"), F.col("tile").alias("second"))
    return left, right


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Each document of `docs` (doc_id, text) with its component of near-duplicates.

    Two documents are linked if their sets of `shingle`-word shingles have a Jaccard
    similarity of `threshold` or more.  Returns a row per row of `docs`: doc_id,
    n_shingles, component_id (the smallest id reachable over links) and kept
    (doc_id = component_id).  Null and empty texts link with nothing; rows that
    repeat an id count as one document, and a null id stays alone, with null
    component_id and kept."""
    spark = docs.sparkSession
    signed = tables.stored(signatures(docs, shingle, threshold), "signatures")
    copies = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    same = signed.select("doc_id", "set_hash").join(copies, "set_hash").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b")
    distinct = signed.join(copies.select(F.col("first").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"], "left_semi")
    rows = distinct.select("doc_id", F.posexplode("bands").alias("band", "key")).select(F.xxhash64("band", "key").alias("bucket"), "doc_id")
    bucket = Window.partitionBy("bucket")
    ranges = rows.select("bucket", "doc_id", F.min("doc_id").over(bucket).alias("low"), F.max("doc_id").over(bucket).alias("high"))
    members = tables.stored(ranges.where("low != high").drop("high"), "buckets")
    # Most documents share no bucket.  What the others are compared by is set apart once,
    # so that no later join moves the whole corpus.
    candidates = members.select("doc_id").distinct()
    sketches = tables.stored(signed.select("doc_id", "n_shingles", "parity", "sketch").join(candidates, "doc_id", "left_semi"), "sketches")
    texts = tables.stored(docs.select(F.col("doc_id").cast("bigint"), "text").join(candidates, "doc_id", "left_semi"), "texts")

    def checked(pairs: DataFrame) -> DataFrame:
        near = (
            pairs.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(may_reach("x", "y", threshold))
            .select("a", "b")
        )
        return confirmed(near, texts, shingle, threshold)

    def apart(links: DataFrame) -> DataFrame:
        """Members of buckets that span several components."""
        named = members.join(links.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        spans = named.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
        return tables.stored(named.join(spans.where("x != y").select("bucket", "size"), "bucket"), "open-buckets")

    links = connected_components(checked(members.select(F.col("low").alias("a"), F.col("doc_id").alias("b"))))
    near = Window.partitionBy("bucket").orderBy(F.xxhash64("doc_id", "bucket"), "doc_id")
    left = apart(links).select("component", F.lag("component").over(near).alias("other"), F.col("doc_id").alias("a"), F.lag("doc_id").over(near).alias("b"))
    links = connected_components(
        links.toDF("a", "b").unionAll(checked(left.where("component != other").select("a", "b")))
    )
    left = apart(links)
    buckets = left.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    x, y = tiled(left.join(sketches, "doc_id").join(buckets, "doc_id"))
    cross = x.alias("x").join(
        y.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.first") == F.col("y.first"))
        & (F.col("x.second") == F.col("y.second"))
        & ((F.col("x.first") < F.col("x.second")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        & (F.col("x.component") != F.col("y.component"))
        & may_reach("x", "y", threshold)
        & (F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.bucket")),  # a pair counts in one bucket
    )
    cross = cross.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))  # distinct, with sketches compared
    links = links.toDF("a", "b").unionAll(confirmed(cross, texts, shingle, threshold))
    found = connected_components(links.unionAll(same))
    return (
        signed.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among the folder's documents: three-word shingles, 0.85."""
    return near_duplicates(tables.read(spark, folder, "documents"), shingle=3, threshold=0.85)
