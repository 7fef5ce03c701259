"""Languages of documents, as mixtures.

Every word is taken as drawn from one language with a probability given by its runs
of four bytes.  Expectation-maximisation finds the proportions of all learned
languages in a document; languages whose loss would cost less likelihood than the
penalty for having them are dropped, and the proportions are found again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.bytetext import CHUNK_BYTES, Chunk, byte_class, chunks, mix

UNKNOWN = "und"
#: Runs of bytes are counted by hash, in so many slots a language.
SLOTS = 1 << 16
STEPS = 8
PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_LETTERS = byte_class((0x00, 0x60), (0x7B, 0x7F))


def _runs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the four-byte runs of each word with the blank before and after it,
    where each word's runs start, and the first word of each text (and the end)."""
    words = chunk.words(_LETTERS)
    data = np.where(_LETTERS[chunk.data], chunk.data, 0x20).astype(np.uint64)
    data = np.concatenate([[0x20], data, [0x20, 0x20]]).astype(np.uint64)
    packed = data[:-3] | data[1:-2] << np.uint64(8) | data[2:-1] << np.uint64(16) | data[3:] << np.uint64(24)
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths) - lengths
    inside = np.repeat(words.starts - starts, lengths) + np.arange(lengths.sum())
    return (mix(packed[inside]) % np.uint64(SLOTS)).astype(np.int64), starts, words.bounds


@dataclass
class LanguageModel:
    """Log-probability of each slot in each language."""

    languages: list[str]
    log_p: np.ndarray


def learn(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of `docs` (text, lang).  Rows without a language are left
    out.  What is gathered is one count a slot and language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for chunk in chunks(batch.column("text")):
                slots, starts, bounds = _runs(chunk)
                edges = np.append(starts, len(slots))[bounds]
                owner = langs[chunk.first : chunk.first + len(chunk.starts)]
                for lang in set(owner):
                    of = np.repeat(owner == lang, np.diff(edges))
                    sums[lang] = sums.get(lang, 0) + np.bincount(slots[of], minlength=SLOTS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "slot": used, "n": total[used].astype(np.int64)})

    rows = docs.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, slot bigint, n bigint")
    counts = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((SLOTS, len(names)), 0.5)
    place = {name: k for k, name in enumerate(names)}
    table[counts["slot"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]] += counts["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def mixtures(likelihood: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Language proportions of each text, from its words' relative likelihoods by
    language.  `bounds` holds each text's first word, then the end; texts without
    words get zeros."""
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    shares = np.zeros((len(counts), likelihood.shape[1]), np.float32)
    if not len(full):
        return shares
    starts, counts = bounds[full], counts[full]
    allowed = np.ones((len(full), likelihood.shape[1]), np.float32)
    penalty = 0.5 * np.log(counts + 1) + 2.0
    for final in (False, True):
        weights = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            joint = np.repeat(weights, counts, axis=0) * likelihood
            total = joint.sum(axis=1, keepdims=True)
            weights = np.add.reduceat(joint / total, starts, axis=0) / counts[:, None]
        if not final:
            spread = np.repeat(weights, counts, axis=0)
            joint = spread * likelihood
            total = joint.sum(axis=1, keepdims=True)
            without = np.maximum(total - joint, 1e-30) / np.maximum(1 - spread, 1e-6)
            loss = np.add.reduceat(np.log(total) - np.log(without), starts, axis=0)
            allowed = ((loss > penalty[:, None]) | (weights == weights.max(axis=1, keepdims=True))).astype(np.float32)
    shares[full] = weights
    return shares


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of each row of `docs` (doc_id, text, held_out).

    Returns doc_id, held_out, lang_pred (the largest share; the first by name among
    equals), score (that share) and languages (all kept ones, largest first).  A null
    text, or one without a letter, gets `und` with score 0.  Where no language was
    learned, all others get `mul`, also with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        limit = CHUNK_BYTES * 4 // max(4, len(model.languages))
        for batch in batches:
            letters = batch.column("letters").to_pylist()
            predicted: list[tuple] = []
            for chunk in chunks(batch.column("text"), limit):
                slots, starts, bounds = _runs(chunk)
                score = np.add.reduceat(model.log_p[slots], starts, axis=0) if len(starts) else np.zeros((0, len(model.languages)), np.float32)
                if not model.languages:  # nothing was learned, so nothing is told apart
                    predicted += [("mul", 0.0, [])] * len(chunk.starts)
                elif score.size:
                    score = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -12))
                    for shares in mixtures(score, bounds):
                        predicted.append(_named(shares, model.languages))
                else:
                    predicted += [(UNKNOWN, 0.0, [])] * len(chunk.starts)
            predicted = [p if has else (UNKNOWN, 0.0, []) for p, has in zip(predicted, letters, strict=True)]
            lang, share, languages = zip(*predicted, strict=True) if predicted else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(lang, pa.string()),
                    pa.array(share, pa.float64()),
                    pa.array(languages, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ],
                names=["doc_id", "held_out", "lang_pred", "score", "languages"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("bigint"), "text", "held_out", letters).mapInArrow(run, PREDICTION_SCHEMA)


def _named(shares: np.ndarray, languages: list[str]) -> tuple[str, float, list[dict]]:
    order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0.005]
    if not order:
        return UNKNOWN, 0.0, []
    return languages[order[0]], min(1.0, float(shares[order[0]])), [{"lang": languages[k], "share": float(shares[k])} for k in order]


def identified(docs: DataFrame, held_out: Column) -> DataFrame:
    """Languages of all rows of `docs` (doc_id, text, lang), learned from those that
    are not `held_out`.  The language column is never an input of a prediction."""
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return predict(rows, learn(rows.where("not held_out")))


def document_fold(folds: int) -> Column:
    """A fold of each document by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's documents, learned from three quarters of them."""
    return identified(tables.read(spark, folder, "documents"), document_fold(4) == 2)
