"""Streams of lines and replies in several orders, beside a plain Python recomputation."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fxledger.operators.replies import ok_replies
from fxledger.streaming import awaiting
from tests import plainly


def _rounded(rows):
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows)


def _plain_replies(replies):
    """Ok replies in order of receipt: (day, day received, request, code -> units per SGD)."""
    out = []
    for row in sorted(ok_replies(replies).collect(), key=lambda r: (r.received_at, r.request_id)):
        usd = {e.key: e.value for e in row.rate_entries}
        out.append((row.run_date, row.received_at.date(), row.request_id, {k: v / usd["SGD"] for k, v in usd.items()}))
    return out


def _expected(statement, replies, wait_days):
    first = {}
    for day, received, request, rates in _plain_replies(replies):
        first.setdefault(day, (received, request, rates))
    for row in statement.collect():
        day, posted = plainly.day(row.value_date), plainly.day(row.txn_date)
        received, request, rates = first.get(day, (None, None, {}))
        if request is None or posted is None or (received - dt.date.fromisoformat(posted)).days > wait_days:
            request, rates = None, {}
        amounts = []
        for leg in ("withdrawal", "deposit"):
            amount, rate = plainly.amount(row[f"{leg}_amt"]), rates.get(plainly.code(row[f"{leg}_currency"]))
            amounts.append(float(amount) / rate if amount is not None and rate else None)
        yield row.txn_id, row.account_no, day, request, *amounts


def _land(frame, folder):
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_lines_convert_at_their_days_first_reply_in_any_order(spark, odd_dir, scratch):
    statement, replies = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("bank_txn", "fx_responses"))
    want = _rounded(_expected(statement, replies, 400))
    assert len({row[3] for row in want}) > 10 and any(row[3] is None and row[2] for row in want)
    half = F.crc32(F.coalesce("txn_id", F.lit(""))) % 2 == 0
    newer = F.col("request_id") % 3 > 0
    lines, answers = f"{scratch}/lines", f"{scratch}/replies"
    _land(statement.where(half), lines)
    _land(replies.where(newer).orderBy(F.desc("received_at")), answers)
    awaiting.convert_awaiting_stream(spark, lines, answers, f"{scratch}/out", 400)
    _land(statement.where(~half), lines)
    _land(replies.where(~newer), answers)
    _land(replies.where("request_id % 50 = 0"), answers)  # delivered twice
    result = awaiting.convert_awaiting_stream(spark, lines, answers, f"{scratch}/out", 400, max_files_per_trigger=1)
    assert _rounded(result.collect()) == want
    again = awaiting.convert_awaiting_stream(spark, lines, answers, f"{scratch}/out", 400)
    assert _rounded(again.collect()) == want


def _line(txn, posted, value):
    return (txn, "a", posted, None, None, value, "10.00", "USD", None, None, "0")


def _reply(request, day, received, sgd):
    return request, day, dt.datetime.fromisoformat(received), 200, f'{{"rates": {{"USD": 1, "SGD": {sgd}}}}}', None


def test_a_line_is_held_then_converted_or_released(spark, scratch):
    """The lines and replies are made up for the test."""
    line_schema = "txn_id string, account_no string, txn_date string, transaction_details string, chq_no string, value_date string, withdrawal_amt string, withdrawal_currency string, deposit_amt string, deposit_currency string, balance_amt string"
    reply_schema = "request_id bigint, run_date string, received_at timestamp, http_status int, body string, fetch_error string"
    lines, answers, root = f"{scratch}/lines", f"{scratch}/replies", f"{scratch}/out"

    def run(new_lines, new_replies):
        _land(spark.createDataFrame(new_lines, line_schema), lines)
        _land(spark.createDataFrame(new_replies, reply_schema), answers)
        awaiting.convert_awaiting_stream(spark, lines, answers, root, wait_days=5)

    def state(today=None):
        return {r.txn_id: (r.request_id, r.withdrawal_sgd_amt) for r in awaiting.awaited_lines(spark, root, today).collect()}

    run([_line("x", "01-Mar-19", "01-Mar-19"), _line("y", "01-Mar-19", "02-Mar-19"), _line("z", None, "01-Mar-19")], [])
    assert state("2019-03-06") == {"z": (None, None)}  # never waits: it has no posting date
    assert state("2019-03-07") == state() == {"x": (None, None), "y": (None, None), "z": (None, None)}
    run([], [_reply(7, "2019-03-01", "2019-03-06 23:00:00", 2), _reply(8, "2019-03-02", "2019-03-07 00:00:00", 2)])
    assert state("2019-03-06") == {"x": (7, 20.0), "z": (None, None)}  # 8 is too late for y
    run([_line("x", "01-Mar-19", "01-Mar-19")], [_reply(9, "2019-03-01", "2019-03-02 00:00:00", 3), _reply(10, "2019-03-01", "2019-03-08 00:00:00", 4)])
    assert state() == {"x": (9, 30.0), "y": (None, None), "z": (None, None)}
    assert awaiting.awaited_lines(spark, root).count() == 4


def test_a_large_file_is_cached_in_many_blocks(spark, scratch, odd_dir, monkeypatch):
    """One block for a whole file would have to be read by one task."""
    blocks, frames = [], type(spark.range(1))
    persist = frames.persist

    def counted(frame, *level):
        kept = persist(frame, *level)
        blocks.append(kept.select(F.spark_partition_id()).distinct().count())
        return kept

    monkeypatch.setattr(frames, "persist", counted)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        awaiting.convert_awaiting_stream(spark, f"{odd_dir}/{{bank_txn.parquet}}", f"{odd_dir}/{{fx_responses.parquet}}", f"{scratch}/out")
    finally:
        spark.conf.set(size, before)
    assert min(blocks) > 2
