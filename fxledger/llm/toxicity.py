"""Toxicity categories of documents, by a chain of linear classifiers.

The categories are predicted one after another, and each classifier sees the
probabilities of the earlier categories beside the words.  In training these are
out-of-fold predictions, so that a classifier learns to trust the earlier ones as
far as they hold on unseen texts.  Words count once a document, whole and by their
first four and six bytes, so inflected forms share evidence; only those that tell a
category apart are kept, which lets long and short texts be judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.bytetext import ALPHANUMERIC, Chunk, chunks, mix

CATEGORIES = ("quality", "toxic")
#: The chain learns from at most about this many labelled documents, taken by hash.
TRAINING_DOCS = 12_000
#: Slots that word features are hashed to, and how many a category keeps.
SLOTS = 1 << 20
KEPT_FEATURES = 600
FOLDS = 3
THRESHOLD = 0.4


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words and the text each stands in."""
    words = chunk.words(ALPHANUMERIC)
    owner, found, owners = words.owners(), [mix(words.hashes() + np.uint64(1))], [words.owners()]
    ends = words.ends
    for length in (4, 6):
        long = np.flatnonzero(ends - words.starts >= length)
        words.ends = np.minimum(ends, words.starts + length)
        found.append(mix(words.hashes()[long] + np.uint64(length)))
        owners.append(owner[long])
    words.ends = ends
    return (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(owners)


def _distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(owner * SLOTS + feature)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return pairs // SLOTS, pairs % SLOTS


@dataclass
class Chain:
    """`slots`: the kept features; `weights`: by category, one for each kept feature,
    then one for each earlier category's log-odds, then the intercept."""

    categories: tuple[str, ...]
    slots: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)

    def probabilities(self, owner: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
        """By text and category, given the kept features of `texts` texts."""
        odds = np.zeros((texts, len(self.weights)))
        for k, w in enumerate(self.weights):
            n = len(self.slots)
            odds[:, k] = np.bincount(owner, w[at], texts) + odds[:, :k] @ w[n : n + k] + w[-1]
            odds[:, k] = np.clip(odds[:, k], -8, 8)
        return 1 / (1 + np.exp(-odds))


def _fit(owner: np.ndarray, at: np.ndarray, extra: np.ndarray, labels: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Weights of a logistic regression on the texts in `rows`, by Adam steps."""
    inside = np.zeros(len(labels), bool)
    inside[rows] = True
    keep = inside[owner]
    owner, at = owner[keep], at[keep]
    w = np.zeros(size + extra.shape[1] + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 301):
        odds = np.bincount(owner, w[at], len(labels)) + extra @ w[size:-1] + w[-1]
        error = np.where(inside, 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels, 0.0)
        slope = np.concatenate([np.bincount(at, error[owner], size), error @ extra, [error.sum()]]) / max(1, len(rows)) + 1e-5 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def fit_chain(owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, folds: np.ndarray, categories: tuple[str, ...]) -> Chain:
    """The chain for texts given by their distinct (text, feature) pairs.  `labels`
    has a column for each category, NaN where unknown; `folds` a fold for each text."""
    kept = []
    for k in range(len(categories)):
        known = ~np.isnan(labels[:, k])
        positive, negative = known & (labels[:, k] == 1), known & (labels[:, k] == 0)
        n1, n0 = max(1, positive.sum()), max(1, negative.sum())
        with_, without = (np.bincount(feature, mask[owner], SLOTS) for mask in (positive, negative))
        pooled = (with_ + without + 1) / (n1 + n0 + 2)
        z = (with_ / n1 - without / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
        kept.append(np.argsort(-np.abs(z), kind="stable")[:KEPT_FEATURES])
    slots = np.unique(np.concatenate(kept))
    place = np.full(SLOTS, -1)
    place[slots] = np.arange(len(slots))
    at = place[feature]
    owner, at = owner[at >= 0], at[at >= 0]
    chain = Chain(categories, slots)
    earlier = np.zeros((len(labels), 0))
    for k in range(len(categories)):
        known = np.flatnonzero(~np.isnan(labels[:, k]))
        target = np.nan_to_num(labels[:, k])
        chain.weights.append(_fit(owner, at, earlier, target, known, len(slots)))
        held = np.zeros(len(labels))
        for fold in range(FOLDS):
            w = _fit(owner, at, earlier, target, known[folds[known] != fold], len(slots))
            odds = np.bincount(owner, w[at], len(labels)) + earlier @ w[len(slots) : -1] + w[-1]
            held = np.where(folds == fold, np.clip(odds, -8, 8), held)
        earlier = np.column_stack([earlier, held])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, limit: int = TRAINING_DOCS) -> Chain:
    """Learn the chain from the documents (doc_id, text) that `labels` (doc_id and a
    0/1 column for each category) covers, at most about `limit` of them.  Without any,
    the chain gives every category an even chance."""
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.max(c).cast("double").alias(f"_{k}") for k, c in enumerate(categories)))
    share = min(1.0, limit / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.column_stack([batch.column(f"_{k}").to_numpy(zero_copy_only=False) for k in range(len(categories))])
            for chunk in chunks(batch.column("text")):
                feature, owner = _features(chunk)
                owner, feature = _distinct(owner, feature)
                cuts = np.searchsorted(owner, np.arange(1, len(chunk.starts)))
                parts = np.split(feature.astype(np.int32), cuts)
                of = known[chunk.first : chunk.first + len(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(list(of), pa.list_(pa.float64()))], names=["features", "labels"]
                )

    def fit(table: pa.Table) -> pa.Table:
        texts = sorted(zip(table["features"].to_pylist(), table["labels"].to_pylist(), strict=True), key=lambda x: x[0])
        parts = [np.frombuffer(t[0], np.int32) for t in texts]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        folds = np.array([int(p.sum(dtype=np.int64)) % FOLDS for p in parts])  # copies share a fold
        chain = fit_chain(owner, np.concatenate(parts).astype(np.int64), np.array([t[1] for t in texts], float), folds, categories)
        return pa.table({"slots": pa.array([chain.slots], pa.list_(pa.int64())), "weights": pa.array([chain.weights], pa.list_(pa.list_(pa.float64())))})

    sampled = rows.mapInArrow(pairs, "features binary, labels array<double>")
    model = sampled.groupBy().applyInArrow(fit, "slots array<bigint>, weights array<array<double>>").first()
    if model is None:
        return Chain(categories, np.zeros(0, np.int64), [np.zeros(k + 1) for k in range(len(categories))])
    return Chain(categories, np.array(model["slots"]), [np.array(w) for w in model["weights"]])


def classify(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """Each row of `docs` (doc_id, text) with the probability of each category (p_...)
    and whether the last one reaches `threshold` (named as that category).  Whole texts
    count; a null or empty text has no words and is never flagged."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        place = np.full(SLOTS, -1, np.int32)
        place[chain.slots] = np.arange(len(chain.slots))
        for batch in batches:
            found, worded = [np.zeros((0, len(names)))], []
            for chunk in chunks(batch.column("text")):
                feature, owner = _features(chunk)
                at = place[feature]
                worded.append(np.bincount(owner, minlength=len(chunk.starts)) > 0)
                found.append(chain.probabilities(*_distinct(owner[at >= 0], at[at >= 0].astype(np.int64)), len(chunk.starts)))
            chances = np.concatenate(found)
            flagged = (chances[:, -1] >= threshold) & np.concatenate([*worded, np.zeros(0, bool)]) & (len(chain.slots) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, chances.T), pa.array(flagged)], names=["doc_id", *names, chain.categories[-1]])

    columns = ", ".join(f"{name} double" for name in names)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, {columns}, {chain.categories[-1]} boolean")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of the folder, learned from its labels."""
    docs = tables.read(spark, folder, "documents")
    return classify(docs, train(docs, tables.read(spark, folder, "labels")))
