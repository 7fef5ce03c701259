"""Pairs of close embeddings, found by an epsilon grid order join.

Distinct vectors are scaled to length one and sorted by the cells of a grid on their
leading principal dimensions, whose width is the largest distance of a linked pair.
Blocks of the sorted sequence are joined recursively: two intervals whose bounding
boxes lie further apart than that distance hold no pair and are skipped whole.  What
is left are pairs of blocks, compared exactly as matrix products on the executors.
They return link counts and one edge to each vector's local component, never the
links themselves, so large groups of close vectors cost no output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.components import connected_components

SIMILARITY = 0.9
#: Principal dimensions that the grid is laid on, and vectors in a block.
GRID_DIMENSIONS = 12
BLOCK_VECTORS = 4096
_TILE = 512


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The leading principal axes of `vectors` (unit), one a column, from one matrix of
    sums a task."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, outer = 0, 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("unit"))
                n, total, outer = n + len(x), total + x.sum(axis=0), outer + x.T @ x
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [total], "outer": [outer.ravel()]})

    sums = vectors.select("unit").mapInArrow(moments, "n bigint, total array<double>, outer array<double>").toArrow()
    n = sum(sums["n"].to_pylist())
    mean = np.sum(sums["total"].to_pylist(), axis=0) / n
    spread = np.sum(sums["outer"].to_pylist(), axis=0).reshape(len(mean), -1) / n - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :dimensions]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grid_blocks(vectors: DataFrame, axes: np.ndarray, width: float, size: int) -> DataFrame:
    """`vectors` (id, copies, unit) in blocks of at most `size` along the grid order:
    cells and number to sort the blocks by, bounding box, ids, copies and matrix."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_matrix(batch.column("unit")) @ axes / width).astype(np.int32) if batch.num_rows else []
            yield batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int32())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, number = [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                held.append(batch.slice(at, size))
                n += held[-1].num_rows
                if n >= size:
                    whole = pa.Table.from_batches(held).combine_chunks()
                    yield _block(whole.slice(0, size), axes, number)
                    held, n, number = whole.slice(size).to_batches(), n - size, number + 1
        if n:
            yield _block(pa.Table.from_batches(held), axes, number)

    columns = "id bigint, copies bigint, unit array<double>"
    ordered = vectors.select("id", "copies", "unit").mapInArrow(place, f"{columns}, cells array<int>").repartitionByRange("cells", "id").sortWithinPartitions("cells", "id")
    return ordered.mapInArrow(cut, "cells array<int>, number bigint, low array<double>, high array<double>, ids binary, copies binary, units binary")


def _block(table: pa.Table, axes: np.ndarray, number: int) -> pa.RecordBatch:
    table = table.combine_chunks()
    units = _matrix(table["unit"].chunk(0))
    along = units @ axes
    return pa.RecordBatch.from_pydict(
        {
            "cells": pa.array([table["cells"][0].as_py()], pa.list_(pa.int32())),
            "number": [number],
            "low": [along.min(axis=0)],
            "high": [along.max(axis=0)],
            "ids": [table["id"].to_numpy().tobytes()],
            "copies": [table["copies"].to_numpy().tobytes()],
            "units": [units.tobytes()],
        }
    )


def near_blocks(low: np.ndarray, high: np.ndarray, distance: float) -> list[tuple[int, int]]:
    """Pairs of blocks (a <= b) whose boxes come within `distance`, by recursion over
    intervals of the sequence."""
    pairs, boxes = [], {}

    def box(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        if (a, b) not in boxes:
            boxes[a, b] = low[a:b].min(axis=0), high[a:b].max(axis=0)
        return boxes[a, b]

    stack = [((0, len(low)), (0, len(low)))] if len(low) else []
    while stack:
        (a, b), (c, d) = stack.pop()
        (low_x, high_x), (low_y, high_y) = box(a, b), box(c, d)
        gap = np.maximum(0, np.maximum(low_x - high_y, low_y - high_x))
        if gap @ gap > distance * distance:
            continue
        if b - a == 1 and d - c == 1:
            pairs.append((a, c))
            continue
        halves = lambda p, q: [(p, (p + q) // 2), ((p + q) // 2, q)] if q - p > 1 else [(p, q)]
        stack += [(x, y) for x in halves(a, b) for y in halves(c, d) if x[0] <= y[0]]
    return pairs


def full_blocks(counts: list[int], size: int) -> list[int]:
    """For blocks of `counts` vectors in order, the number of the group that each joins:
    neighbours go together as long as they hold at most `size` vectors."""
    groups, held = [], 0
    for count in counts:
        held += count
        new = groups and held > size
        groups.append(groups[-1] + bool(new) if groups else 0)
        held = count if new else held
    return groups


def _compare(x: list[dict], y: list[dict], same: bool, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vectors of two blocks that have a link: ids, linked vectors in the other
    block, and the smallest id that links inside the two blocks lead to."""
    (ids, copies, units), (ids_y, copies_y, units_y) = (
        [np.frombuffer(b"".join(p[name] for p in parts), kind) for name, kind in (("ids", np.int64), ("copies", np.int64), ("units", np.float64))] for parts in (x, y)
    )
    units, units_y = units.reshape(len(ids), -1), units_y.reshape(len(ids_y), -1)
    links, links_y = np.zeros(len(ids), np.int64), np.zeros(len(ids_y), np.int64)
    rows, columns = [], []
    for at in range(0, len(ids), _TILE):
        close = units[at : at + _TILE] @ units_y.T >= similarity
        if same:
            close[np.arange(len(close)), at + np.arange(len(close))] = False
        if close.any():
            links[at : at + _TILE] = close @ copies_y
            links_y += copies[at : at + _TILE] @ close
            rows.append(at + np.flatnonzero(close.any(axis=1)))
            columns.append(np.packbits(close[close.any(axis=1)], axis=1))
    root, root_y = ids.copy(), ids_y.copy()
    changed = bool(rows)
    while changed:
        before = root.copy(), root_y.copy()
        for of, bits in zip(rows, columns, strict=True):
            close = np.unpackbits(bits, axis=1, count=len(ids_y)).astype(bool)
            root[of] = np.minimum(root[of], np.where(close, root_y, np.iinfo(np.int64).max).min(axis=1))
            root_y = np.minimum(root_y, np.where(close, root[of][:, None], np.iinfo(np.int64).max).min(axis=0))
        if same:
            root = root_y = np.minimum(root, root_y)
        changed = not (np.array_equal(before[0], root) and np.array_equal(before[1], root_y))
    if same:
        return ids[links > 0], links[links > 0], root[links > 0]
    ids, links, root = np.append(ids, ids_y), np.append(links, links_y), np.append(root, root_y)
    return ids[links > 0], links[links > 0], root[links > 0]


def joined(vectors: DataFrame, similarity: float, block: int = BLOCK_VECTORS) -> DataFrame:
    """For each of the `vectors` (id, copies, unit) with a link: the copies it links to
    (links) and an id of its component (root), a row for each pair of blocks."""
    spark = vectors.sparkSession
    schema = "id bigint, links bigint, root bigint"
    if vectors.isEmpty():
        return spark.createDataFrame([], schema)
    distance = math.sqrt(2 - 2 * similarity) + 1e-9
    axes = principal_axes(vectors, GRID_DIMENSIONS)
    blocks = tables.stored(grid_blocks(vectors, axes, distance, block), "grid-blocks")
    # The blocks' boxes, one for up to thousands of vectors, are all that the recursion needs.
    size = (F.octet_length("ids") / 8).cast("int").alias("size")
    boxes = sorted(blocks.select("cells", "number", "low", "high", size, F.xxhash64("ids").alias("key")).collect(), key=lambda b: (b["cells"], b["number"]))
    # Many small partitions leave many small blocks, and pairs grow with their square.
    groups = full_blocks([b["size"] for b in boxes], block)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    low = np.minimum.reduceat([b["low"] for b in boxes], starts)
    high = np.maximum.reduceat([b["high"] for b in boxes], starts)
    pairs = spark.createDataFrame(near_blocks(low, high, distance), "a bigint, b bigint")
    named = spark.createDataFrame([(b["key"], g) for b, g in zip(boxes, groups, strict=True)], "key bigint, group bigint")
    parts = blocks.select(F.xxhash64("ids").alias("key"), F.struct("ids", "copies", "units").alias("part")).join(named, "key")
    content = tables.stored(parts.groupBy("group").agg(F.collect_list("part").alias("parts")), "full-blocks", wide=True)
    both = pairs.join(content.toDF("a", "x"), "a").join(content.toDF("b", "y"), "b").select((F.col("a") == F.col("b")).alias("same"), "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = _compare(batch["x"][k].as_py(), batch["y"][k].as_py(), batch["same"][k].as_py(), similarity)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["id", "links", "root"])

    return both.mapInArrow(compare, schema)


def linked(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row of `vectors` (vec_id, embedding) with its links and component.

    Two vectors are linked if their cosine, in double precision, is `similarity` or
    more.  Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest id reachable over links) and kept (vec_id = component_id).  Vectors that
    are null, zero or hold a null or non-finite component link with nothing, and others
    only with vectors of their own length.  Rows that repeat an id and its vector count as one."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x * x))
    sound = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)).withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
    alike = sound.groupBy("embedding", "norm", "vec_id").count().groupBy("embedding", "norm").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    alike = tables.stored(alike.withColumn("unit", F.transform("embedding", lambda x: x / F.col("norm"))), "distinct-vectors")
    length = F.size("embedding").alias("length")
    # A length that only one distinct vector has leaves nothing to compare.
    lengths = sorted(r["length"] for r in alike.groupBy(length).count().where("count > 1").collect()) or [0]
    found = reduce(DataFrame.union, [joined(alike.where(length == n), similarity).withColumn("length", F.lit(n)) for n in lengths])
    found = tables.stored(found, "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        alike.select("embedding", "id", "copies", length)
        .join(found.groupBy("id", "length").agg(F.sum("links").alias("links")), ["id", "length"], "left")
        .join(roots, "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        rows.join(classes, "embedding", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.9 or more among all embeddings of the folder."""
    return linked(tables.read(spark, folder, "embeddings"))
