"""Documents packed into training sequences of a fixed number of tokens.

`tokenize` cuts every document into whole windows and one remainder.  `plan` looks
only at how many pieces there are of each length, counted in small units: it lists
shallow combinations of lengths that fill a window exactly, finds by non-negative
least squares how often to repeat each so that together they use up the histogram,
rounds down, and packs what is left greedily.  `pack` then ranks the pieces of a
length and looks up which planned sequence takes each rank.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm import tables
from fxledger.llm.bytetext import CHUNK_BYTES

WINDOW_TOKENS = 4096
END_TOKEN = 2
#: Lengths are planned in this many units a window.
UNITS = 256
#: Ranks within a length are counted in this many groups.
RANK_GROUPS = 256
#: New words that are encoded as one text.
JOINED_WORDS = 50
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class _Known(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    Only for tokenizers in which no token and no normalisation reaches across ASCII
    white space.  At `limit` distinct words, those met only once are forgotten."""

    END = b" "

    def __init__(self, path: str, end_token: int, limit: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_token, self.limit = Tokenizer.from_file(path), end_token, limit
        self.known, self.ids, self.ends = _Known({self.END: 0}), array("I", [self.end_token]), array("q", [0, 1])
        self.uses = np.zeros(1, np.int64)
        special = [(i, token.content) for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special]
        self.mark_id, self.mark = min(special, default=(None, None))

    def _forget(self) -> None:
        """Keeps the words met most often since the last time, at most half of the limit."""
        often = np.argsort(-self.uses, kind="stable")[: self.limit // 2]
        kept = np.union1d(0, often[self.uses[often] > 1])
        words, ids, ends = list(self.known), self.ids, self.ends
        self.known, self.ids, self.ends = _Known(), array("I"), array("q", [0])
        for number in kept.tolist():
            self.known[words[number]] = len(self.known)
            self.ids.extend(ids[ends[number] : ends[number + 1]])
            self.ends.append(len(self.ids))
        self.uses = np.zeros(len(kept), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, many in one text, with a special token behind each: no token
        reaches across it.  Words that hold that token themselves are encoded one by one."""
        groups = [words[at : at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        for at in range(0, len(groups) if self.mark else 0, 200):
            texts = [self.mark.join([*group, ""]) for group in groups[at : at + 200]]
            for group, encoded in zip(groups[at : at + 200], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(encoded.ids, np.uint32)
                marks = np.flatnonzero(ids == self.mark_id)
                if len(marks) == len(group):
                    self.ends.frombytes((marks - np.arange(len(marks)) + len(self.ids)).astype(np.int64).tobytes())
                    self.ids.frombytes(ids[ids != self.mark_id].tobytes())
                else:
                    self._learn_singly(group)
        if not self.mark:
            self._learn_singly(words)

    def _learn_singly(self, words: list[str]) -> None:
        for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            self.ids.extend(encoded.ids)
            self.ends.append(len(self.ids))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by the end token, and where each ends."""
        if len(self.known) > self.limit:
            self._forget()
        before, numbers, counts = len(self.known), [], []
        for text in texts:
            words = (text if b"<|" in text else text.lower()).split()  # special tokens are matched as written
            words.append(self.END)
            numbers.append(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if len(self.known) > before:
            self._learn([word.decode() for word in list(self.known)[before:]])
        flat, ends, words = np.array(self.ids, np.uint32), np.array(self.ends), np.concatenate(numbers)
        uses = np.bincount(words, minlength=len(self.known))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        sizes = ends[words + 1] - ends[words]
        stops = np.cumsum(sizes)
        return flat[np.repeat(ends[words] - stops + sizes, sizes) + np.arange(stops[-1])], stops[np.cumsum(counts) - 1]


@cache
def _encoder(path: str, end_token: int) -> WordEncoder:
    return WordEncoder(path, end_token)


def tokenize(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of at most `window` tokens of each document (doc_id, text), closed by
    the end token.  A null text is an empty one: the end token alone.  `tokenizer`
    is a file that every executor has.  ids_crc32 is over little-endian 32-bit ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_token)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            first, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= CHUNK_BYTES or i == len(texts) - 1:
                    yield _cut(ids[first : i + 1], *encoder.encode(texts[first : i + 1]), window)
                    first, size = i + 1, 0

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def _cut(doc_ids: list, tokens: np.ndarray, ends: np.ndarray, window: int) -> pa.RecordBatch:
    rows, begin, little = [], 0, tokens.astype("<u4", copy=False)
    for doc_id, end in zip(doc_ids, ends.tolist(), strict=True):
        for at in range(begin, end, window):
            stop = min(at + window, end)
            rows.append((doc_id, at - begin, stop - at, zlib.crc32(little[at:stop]), end - begin))
        begin = end
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    )


def combinations(units: int) -> list[dict[int, int]]:
    """Ways to fill `units` with two or three lengths, or with copies of one length
    and another: length -> copies."""
    found = {tuple(sorted((a, b, units - a - b))) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1)}
    found |= {tuple(sorted([a] * k + [units - a * k])) for a in range(1, units // 3 + 1) for k in range(3, units // a + 1)}
    return [dict(Counter(x for x in way if x)) for way in sorted(found)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            used &= x > 1e-12 * max(1.0, x.max())
            x[~used] = 0
        x = trial
    return x


def plan(histogram: dict[int, int], units: int = UNITS) -> list[tuple[int, int, int, int, int]]:
    """Which sequence takes which pieces: rows (size, first rank, end rank, first
    sequence, copies a sequence) for `histogram`, the number of pieces by size in
    units.  Each sequence holds at most `units`; all pieces are placed."""
    left = np.zeros(units + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    placed, sequences, rows = np.zeros(units + 1, np.int64), 0, []

    def take(way: dict[int, int], repeats: int) -> None:
        nonlocal sequences
        for size, copies in way.items():
            rows.append((size, int(placed[size]), int(placed[size] + copies * repeats), sequences, copies))
            placed[size] += copies * repeats
            left[size] -= copies * repeats
        sequences += repeats

    if left[units]:
        take({units: 1}, int(left[units]))
    ways = [way for way in combinations(units) if all(left[size] >= copies for size, copies in way.items())]
    if ways:
        matrix = np.zeros((units + 1, len(ways)))
        for k, way in enumerate(ways):
            matrix[list(way), k] = list(way.values())
        wanted = non_negative_least_squares(matrix, left.astype(float))
        for k in np.argsort(-wanted, kind="stable"):
            repeats = min(int(wanted[k]), *(int(left[size] // copies) for size, copies in ways[k].items()))
            if repeats:
                take(ways[k], repeats)
    while left.any():
        way, room = Counter(), units
        while room and (fits := np.flatnonzero(left[: room + 1] > [way[size] for size in range(room + 1)])).size:
            way[int(fits[-1])] += 1
            room -= int(fits[-1])
        take(way, min(int(left[size] // copies) for size, copies in way.items()))
    return rows


def pack(pieces: DataFrame, window: int = WINDOW_TOKENS, units: int = UNITS) -> DataFrame:
    """The stored pieces with the sequence that holds each (sequence_id) and where it
    starts there (offset).  Only counts by length reach the driver: at most
    `units` x RANK_GROUPS rows."""
    spark = pieces.sparkSession
    sized = pieces.withColumn("_size", F.ceil(F.col("length") * units / window).cast("int")).withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS)).cast("int")
    )
    counts = sized.groupBy("_size", "_group").count().orderBy("_size", "_group").collect()
    histogram: Counter = Counter()
    firsts = []
    for size, group, count in counts:
        firsts.append((size, group, histogram[size]))
        histogram[size] += count
    firsts = spark.createDataFrame(firsts, "_size int, _group int, _first bigint")
    slots = spark.createDataFrame(plan(histogram, units), "_size int, _from bigint, _to bigint, _sequence bigint, _copies bigint")
    order = Window.partitionBy("_size", "_group").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = sized.withColumn("_rank", F.row_number().over(order) - 1).join(F.broadcast(firsts), ["_size", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_first")).join(F.broadcast(slots), "_size").where("_rank >= _from and _rank < _to")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank", "_size").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("sequence_id", F.expr("_sequence + (_rank - _from) div _copies")).select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint").alias("offset")
    )


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents (doc_id, text) as pieces of packed sequences: doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id and offset.  `tokenizer` defaults to
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tables.stored(tokenize(docs, path), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, packed into sequences of 4096 tokens."""
    return packed(tables.read(spark, folder, "documents"))
