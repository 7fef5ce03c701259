"""Whitening of embeddings by eigenvectors refined from single to double precision.

Sums and covariances are added up in Spark; only matrices of the vectors' dimensions
reach the driver.  The covariance's eigenvectors are first found in 32-bit floats, then
corrected by Ogita and Aishima's iteration, which consists of matrix products in double
precision and doubles the number of right digits each time.  Eigenvalues too close to be
told apart by it are separated by solving the small problem within their own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables

#: Entries are whole numbers of this fraction, moved up so that they are positive.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Partial matrices that one task adds up.
PARTS = 1000
#: A component has variance if its eigenvalue exceeds this share of the largest.
LEAST_VARIANCE = 1e-12
#: Eigenvalues closer than this share of the largest are told apart within their own
#: subspace: dividing rounding errors by a smaller gap would bend the vectors.
LEAST_GAP = 1e-7
WHITENED_SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """A batch's vectors, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(rows: pa.Table) -> pa.Table:
    total = _matrix(rows["values"].combine_chunks()).sum(axis=0)
    return pa.table({"line": rows["line"][:1], "part": [0], "values": pa.array([total], pa.list_(pa.float64()))})


def covariance(fit: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance (divisor n) of the n vectors x of `fit` after `centred`, which takes
    and returns matrices with a row for each vector; `size` is the result's dimension.
    Each task adds up its own vectors; the partial matrices are added line by line."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = centred(_matrix(batch.column("x")))
                total += rows.T @ rows
        part = TaskContext.get().partitionId() // PARTS
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(np.full(size, part)), pa.array(list(total), pa.list_(pa.float64()))],
            names=["line", "part", "values"],
        )

    schema = "line bigint, part bigint, values array<double>"
    lines = fit.select("x").mapInArrow(partial, schema).groupBy("line", "part").applyInArrow(_added, schema)
    lines = lines.groupBy("line").applyInArrow(_added, schema).orderBy("line").collect()
    return np.array([line["values"] for line in lines]) / n


def _clusters(values: np.ndarray, distance: float) -> list[slice]:
    """Runs of two or more ascending values with steps of at most `distance`."""
    edges = [0, *(np.flatnonzero(np.diff(values) > distance) + 1), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def eigenvectors(matrix: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Each round computes how far the vectors are from orthonormal (r) and from making
    the matrix diagonal (s), and corrects both to first order.  Where two eigenvalues
    are closer than the error, only the first is corrected, and the directions within
    such a cluster come from the eigenvectors of the matrix on its subspace."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    unit = np.eye(len(matrix))
    last = np.inf
    for done in range(rounds):
        r = unit - vectors.T @ vectors
        s = vectors.T @ (matrix @ vectors)
        values = np.diag(s) / (1 - np.diag(r))
        norm = np.linalg.norm(matrix)
        error = max(2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(r)), LEAST_GAP * norm)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        step = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1.0), r / 2)
        vectors = vectors + vectors @ step
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        for cluster in _clusters(values, error):
            basis = vectors[:, cluster]
            middle = values[cluster].mean()
            vectors[:, cluster] = basis @ np.linalg.eigh(basis.T @ (matrix @ basis - middle * basis))[1]
        size = np.abs(step).max(initial=0.0)
        if size <= 4 * np.finfo(np.float64).eps or (done > 3 and size > last / 2):
            break
        last = size
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _exact_squares(differences: np.ndarray) -> pa.Array:
    """Each row's sum of squares, null where it exceeds a long."""
    top = int(np.abs(differences).max(initial=0))
    if top * top * differences.shape[1] < 1 << 63:
        return pa.array((differences * differences).sum(axis=1))
    sums = [sum(v * v for v in row) for row in differences.tolist()]
    return pa.array([s if s < 1 << 63 else None for s in sums], pa.int64())


def _whitened(rows: DataFrame, size: int, components: int) -> DataFrame:
    """`whiten` for the vectors of one length."""
    fit = tables.stored(rows.select("x").distinct(), "distinct-vectors")
    per_place = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = per_place.agg(F.count("*").alias("n"), F.sum("value").alias("s")).orderBy("place").collect()
    n, s = sums[0]["n"], np.array([r["s"] for r in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - s) / n

    v = covariance(fit, n, centred, size)
    values, vectors = eigenvectors(v)
    values, vectors = values[:components], vectors[:, :components]
    varied = values > LEAST_VARIANCE * max(values[0], 0.0)
    project = vectors[:, varied] / np.sqrt(values[varied])
    explained = np.where(varied, values, 0.0) / (np.trace(v) or 1.0)
    left = covariance(fit, n, lambda x: centred(x) @ project, project.shape[1]) if varied.any() else np.zeros((0, 0))
    error = float(np.abs(left - np.eye(len(left))).max(initial=0.0))
    count = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            whitened = np.zeros((len(x), count))
            whitened[:, varied] = centred(x) @ project
            unknown = np.broadcast_to(~varied, whitened.shape).ravel()
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    _exact_squares(n * x - s).take(pa.array(each)),
                    pa.array(whitened.ravel(), mask=unknown),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select("vec_id", "x").mapInArrow(run, WHITENED_SCHEMA)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The rows of `vectors` (vec_id, embedding) on their first principal components, each
    scaled to variance 1.

    Entries count in whole 64ths.  Mean and covariance are those of the distinct vectors,
    so copies have no weight.  Returns a row for each vector and component: n (distinct
    vectors), deviation (n * n times the squared distance from the mean, exact; null
    beyond a long), whitened, explained (the component's share of all variance) and
    identity_error (the largest entry by which the whitened vectors' covariance differs
    from the identity).  Vectors that are null or hold a null or non-finite entry are
    left out; those of another length are whitened apart.  Without variance along a
    component, whitened is null and explained 0."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + SHIFT)
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("x")
    )
    rows = tables.stored(rows, "vectors")
    sizes = [r["size"] for r in rows.select(F.size("x").alias("size")).distinct().orderBy("size").collect()]
    if not sizes:
        return rows.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    return reduce(DataFrame.unionAll, [_whitened(rows.where(F.size("x") == size), size, components) for size in sizes])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings on their first 16 principal components."""
    return whiten(tables.read(spark, folder, "embeddings"))
