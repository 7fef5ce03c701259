"""Benchmark passages in training documents, found with a positional inverted index.

`build_index` stores the postings of every training word.  A segment is a few
megabytes of whole documents; it lists, for each distinct word, the places where
it stands.  `find` takes a bounded block of test items at a time to all segments:
each window of an item starts from the postings of its rarest word, shifted by
that word's place in the window, and is intersected with the shifted postings of
its other words from rare to frequent.  What is left are exact phrase matches, or,
with `slop`, proximity matches.  Segments hold whole documents, so nothing but the
index itself is written and no group of documents has to meet in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.bytetext import ALPHANUMERIC, chunks

WINDOW_WORDS = 10
#: Item words taken to the segments at a time.
BLOCK_WORDS = 2_000_000
SPANS = "array<struct<start: bigint, end: bigint>>"
INDEX_SCHEMA = "segment string, doc_ids array<bigint>, n_words array<bigint>, terms binary, ends binary, positions binary"
HIT_SCHEMA = f"segment string, no int, spans {SPANS}, items array<bigint>"
_PLACE_BITS = np.uint64(24)


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of `docs` (doc_id, text), a row per segment.  Segments are named at
    random: store the index before searching it.

    `terms` are the sorted 64-bit hashes of the segment's distinct words; the
    places of term k, counted in words over the segment, are
    `positions[ends[k - 1]:ends[k]]`.  Null texts have no words."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in chunks(batch.column("text")):
                words = chunk.words(ALPHANUMERIC)
                order, hashes = _by_term(words.hashes())
                ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)[: len(hashes)]) + 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": [uuid.uuid4().hex],
                        "doc_ids": [ids.slice(chunk.first, len(chunk.starts)).to_pylist()],
                        "n_words": [words.counts],
                        "terms": [hashes[ends - 1].tobytes()],
                        "ends": [ends.astype(np.uint32).tobytes()],
                        "positions": [order.astype(np.uint32).tobytes()],
                    }
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(segments, INDEX_SCHEMA)


def _by_term(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts words by hash, then place, and the sorted hashes.  The
    place rides in the low bits of one sorted integer; where that cannot tell two
    words apart, or places are too many, a slower stable sort does."""
    if len(hashes) < 1 << int(_PLACE_BITS):
        low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
        order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
        if (hashes[order][1:] >= hashes[order][:-1]).all():
            return order, hashes[order]
    order = np.argsort(hashes, kind="stable")
    return order, hashes[order]


@dataclass
class Block:
    """A bounded part of the test items, by window length: the distinct words, each
    window as places in them, and each window's item as its place in `items`, the ids."""

    items: list[int | None]
    terms: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[Block]:
    """The test items (item_id, text) in blocks of about `block_words` words."""
    owned: dict[int, tuple[list, list]] = {}
    ids: list[int | None] = []
    size = 0
    for row in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        ids.append(row["item_id"])
        for chunk in chunks(pa.array([row["text"]], pa.string())):
            hashes = chunk.words(ALPHANUMERIC).hashes()
            if len(hashes):
                length = min(window, len(hashes))
                owners, rows = owned.setdefault(length, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(hashes, length))
                owners.append(np.full(len(rows[-1]), len(ids) - 1))
                size += len(hashes)
        if size >= block_words:
            yield _block(ids, owned)
            ids, owned, size = [], {}, 0
    if owned:
        yield _block(ids, owned)


def _block(ids: list[int | None], owned: dict[int, tuple[list, list]]) -> Block:
    rows = {length: np.concatenate(rows) for length, (_, rows) in owned.items()}
    terms = np.unique(np.concatenate([r.ravel() for r in rows.values()]))
    return Block(ids, terms, {n: (np.concatenate(owned[n][0]), np.searchsorted(terms, r)) for n, r in rows.items()})


def find(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents of the index with the places where windows of test items occur.

    A window is `window` consecutive words of an item, or the whole item where it
    is shorter.  With `slop`, each word may stand up to that many places off.
    Returns a row per document: doc_id, n_words, spans (word places inside a match,
    as [start, end), without overlap), n_hit (their words) and items (ids of the
    items with a match, ascending; a null id is left out).  Items without words
    match nothing; repeated documents give repeated rows."""
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("no", "doc")).select(
        "segment", "no", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words")
    )
    found = None
    for block in item_blocks(items, window, block_words):
        part = _search(index, block, slop)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = index.sparkSession.createDataFrame([], HIT_SCHEMA)
    hits = found.groupBy("segment", "no").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return docs.join(hits, ["segment", "no"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_merged(F.col("spans")), F.array().cast(SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
    ).withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]))


def _merged(spans: Column) -> Column:
    """Sorted spans with what earlier ones cover cut away."""
    return F.aggregate(
        spans,
        F.array().cast(SPANS),
        lambda done, s: F.when(F.size(done) == 0, F.array(s))
        .when(s["end"] <= F.element_at(done, -1)["end"], done)
        .otherwise(F.concat(done, F.array(F.struct(F.greatest(s["start"], F.element_at(done, -1)["end"]).alias("start"), s["end"].alias("end"))))),
    )


def _search(index: DataFrame, block: Block, slop: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _matches(batch.slice(i, 1).to_pylist()[0], shared.value, slop)

    return index.mapInArrow(search, HIT_SCHEMA)


def _matches(segment: dict, block: Block, slop: int) -> pa.RecordBatch:
    terms = np.frombuffer(segment["terms"], np.uint64)
    ends = np.append(np.frombuffer(segment["ends"], np.uint32).astype(np.int64), 0)  # the last stands for absent words
    starts = np.append(0, ends[:-1])
    starts[-1] = 0
    positions = np.frombuffer(segment["positions"], np.uint32)
    bounds = np.append(0, np.cumsum(segment["n_words"]))
    at = np.searchsorted(terms, block.terms)
    at[terms[np.minimum(at, len(terms) - 1)] != block.terms if len(terms) else slice(None)] = len(terms)
    covered = np.zeros(bounds[-1] + 1, np.int32)
    items: dict[int, set[int]] = {}
    for length, (owners, windows) in block.windows.items():
        lists = at[windows]
        for w in np.flatnonzero((lists < len(terms)).all(axis=1)):
            place = _intersect(positions, starts[lists[w]], ends[lists[w]], slop)
            doc = np.searchsorted(bounds, place, side="right") - 1
            inside = place + length <= bounds[doc + 1]
            np.add.at(covered, place[inside], 1)
            np.add.at(covered, place[inside] + length, -1)
            for d in np.unique(doc[inside]).tolist():
                items.setdefault(d, set()).add(int(owners[w]))
    mask = np.cumsum(covered[:-1]) > 0
    first = np.zeros(len(mask) + 1, bool)
    first[bounds] = True
    opens = np.flatnonzero(mask & (first[:-1] | ~np.append(False, mask[:-1])))
    closes = np.flatnonzero(mask & (first[1:] | ~np.append(mask[1:], False))) + 1
    owner = np.searchsorted(bounds, opens, side="right") - 1
    docs = sorted(items)
    spans = [[{"start": int(a), "end": int(b)} for a, b in zip(opens[owner == d] - bounds[d], closes[owner == d] - bounds[d], strict=True)] for d in docs]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([segment["segment"]] * len(docs), pa.string()),
            pa.array(docs, pa.int32()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted({block.items[i] for i in items[d]} - {None}) for d in docs], pa.list_(pa.int64())),
        ],
        names=["segment", "no", "spans", "items"],
    )


def _intersect(positions: np.ndarray, starts: np.ndarray, ends: np.ndarray, slop: int) -> np.ndarray:
    """Where a window starts whose word k has the postings [starts[k], ends[k]):
    places of the rarest word with a neighbour within `slop` in each other list."""
    place = None
    for k in np.argsort(ends - starts, kind="stable"):
        shifted = positions[starts[k] : ends[k]].astype(np.int64) - k
        if place is None:
            place = shifted[shifted >= 0]
            continue
        near = np.searchsorted(shifted, place - slop)
        place = place[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= place + slop)]
        if not len(place):
            break
    return place


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far benchmark passages of ten words cover each document of the folder.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted
    as strings and joined by commas) and contaminated, a row per document."""
    index = tables.stored(build_index(tables.read(spark, folder, "documents")), "postings", wide=True)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find(index, tables.read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
