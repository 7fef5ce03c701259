"""Pairs of withdrawals and the deposits they became in other accounts.

Deposits take turns, and each takes the first withdrawal still free, so legs of one
currency and amount depend on one another.  They only do so within a few days: time is
cut into blocks, which are paired in parallel, and withdrawals left free near a block's
end are handed to the next one.  A block is paired again while what it is handed
changes, so the result is that of one pass through time, even where a common amount
has too many legs for one task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fxledger.session import keep

#: Days in a block, unless withdrawals stay free for longer.
BLOCK_DAYS = 32
_BLOCK = ["currency", "amount", "block"]
_PAIR = "currency string, amount decimal(38,8), block int, day int, txn_id string, account_no string, deposit_day int, deposit_txn_id string, to_account string"


class _Free:
    """Withdrawals not yet taken: a queue for each account, and a heap of their heads."""

    def __init__(self) -> None:
        self.queues: dict[str, deque] = defaultdict(deque)
        self.heads: list[tuple] = []

    def add(self, day: int, txn_id: str, account: str) -> None:
        self.queues[account].append((day, txn_id, account))
        if len(self.queues[account]) == 1:
            heapq.heappush(self.heads, (day, txn_id, account))

    def _pop(self) -> tuple:
        first = heapq.heappop(self.heads)
        queue = self.queues[first[2]]
        queue.popleft()
        if queue:
            heapq.heappush(self.heads, queue[0])
        else:
            del self.queues[first[2]]
        return first

    def take(self, since: int, account: str) -> tuple | None:
        """The first withdrawal since that day of an account other than `account`."""
        while self.heads and self.heads[0][0] < since:
            self._pop()
        if not self.heads or self.heads[0][2] != account:
            return self._pop() if self.heads else None
        own = heapq.heappop(self.heads)
        while self.heads and self.heads[0][0] < since:
            self._pop()
        other = self._pop() if self.heads else None
        heapq.heappush(self.heads, own)
        return other

    def left(self, since: int) -> list[tuple]:
        return [w for queue in self.queues.values() for w in queue if w[0] >= since]


def _paired_blocks(legs: DataFrame, days: int, span: int) -> DataFrame:
    """Each block's pairs, and the withdrawals it leaves free for the next one, which
    have no deposit."""
    schema = to_arrow_schema(legs.sparkSession.createDataFrame([], _PAIR).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, free = None, _Free()
        for batch in batches:
            out = []
            for *at, day, is_deposit, txn_id, account in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != block:
                    out += left(block, free)
                    block, free = at, _Free()
                if not is_deposit:
                    free.add(day, txn_id, account)
                elif taken := free.take(day - days, account):
                    out.append((*block, *taken, day, txn_id, account))
            yield rows(out)
        yield rows(left(block, free))

    def left(block: list | None, free: _Free) -> list[tuple]:
        return [(*block, *w, None, None, None) for w in free.left((block[2] + 1) * span - days)] if block else []

    def rows(values: list[tuple]) -> pa.RecordBatch:
        columns = zip(*values, strict=True) if values else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    order = [*_BLOCK, "day", "is_deposit", "txn_id", "account_no"]
    return legs.select(*order).repartition(*_BLOCK).sortWithinPartitions(*order).mapInArrow(run, _PAIR)


def paired_legs(legs: DataFrame, days: int, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Pairs of `legs` (currency, amount, day as a number, is_deposit, txn_id,
    account_no): a deposit and a withdrawal of another account, 0 to `days` days earlier.

    Deposits take turns by day, txn_id and account_no; each takes the first free
    withdrawal in the same order.  Returns the withdrawal's day, txn_id and account_no
    beside deposit_day, deposit_txn_id and to_account."""
    span = max(block_days, days, 1)
    legs = keep(legs.withColumn("block", F.floor(F.col("day") / span).cast("int")), "transfer-legs")
    early = legs.where(F.col("is_deposit") & (F.col("day") - F.col("block") * span < days)).select(*_BLOCK).distinct()
    found = keep(_paired_blocks(legs, days, span), "transfers")
    withdrawal = [*_BLOCK, "day", "txn_id", "account_no"]
    handed = None
    while True:
        free = found.where("deposit_day is null").withColumn("block", F.col("block") + 1).select(*withdrawal)
        now = keep(free.join(early, _BLOCK, "left_semi"), "free-withdrawals")
        change = now.withColumn("n", F.lit(1))
        if handed is not None:
            change = change.unionAll(handed.withColumn("n", F.lit(-1)))
        changed = keep(change.groupBy(*withdrawal).agg(F.sum("n").alias("n")).where("n != 0").select(*_BLOCK).distinct(), "changed-blocks")
        if changed.isEmpty():
            return found.where("deposit_day is not null").drop("block")
        again = legs.unionByName(now.withColumn("is_deposit", F.lit(False))).join(changed, _BLOCK, "left_semi")
        found = keep(found.join(changed, _BLOCK, "left_anti").unionByName(_paired_blocks(again, days, span)), "transfers")
        handed = now
