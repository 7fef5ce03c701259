"""Postings of replies that arrive in several orders, beside a plain Python recomputation."""

from collections import defaultdict

from pyspark.sql import functions as F

from fxledger.operators.replies import ok_replies
from fxledger.plans import reports
from fxledger.streaming import corrections
from tests import plainly


def _expected(statement, replies):
    """(request, account) -> day, sums at its rates, sums at the rates before."""
    lines = defaultdict(list)
    for row in statement.collect():
        lines[plainly.day(row.value_date)].append(row)
    want, before = {}, {}
    for reply in sorted(ok_replies(replies).collect(), key=lambda r: (r.received_at, r.request_id)):
        usd = {e.key: e.value for e in reply.rate_entries}
        sums = defaultdict(lambda: [0.0, 0.0])
        for row in lines.get(reply.run_date, ()):
            own = sums[row.account_no]
            for k, leg in enumerate(("withdrawal", "deposit")):
                amount, rate = plainly.amount(row[f"{leg}_amt"]), usd.get(plainly.code(row[f"{leg}_currency"]))
                if amount is not None and rate:
                    own[k] += float(amount) * usd["SGD"] / rate
        for account, own in sums.items():
            want[reply.request_id, account] = (reply.run_date, *own, *before.get(reply.run_date, {}).get(account, (0.0, 0.0)))
        before[reply.run_date] = sums
    return want


def _assert_postings(frame, want):
    plainly.assert_rows(frame.select("request_id", "account_no", "run_date", *frame.columns[3:]).collect(), want, 2)


def test_postings_add_up_in_any_order(spark, odd_dir, scratch):
    statement, replies = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("bank_txn", "fx_responses"))
    want = _expected(statement, replies)
    assert any(row[3] for row in want.values())
    landing = f"{scratch}/replies"
    for part in (1, 0):  # newest of every three first; then those between and before them
        replies.where((F.col("request_id") % 3 == 2) == bool(part)).coalesce(1).write.mode("append").parquet(landing)
        corrections.post_corrections_stream(spark, statement, landing, f"{scratch}/out")
    replies.where("request_id % 50 = 0").coalesce(1).write.mode("append").parquet(landing)  # delivered twice
    _assert_postings(corrections.post_corrections_stream(spark, statement, landing, f"{scratch}/out"), want)

    flows = {(r.account_no, r.month): tuple(r)[2:4] for r in reports.account_monthly_flows(spark, odd_dir).collect()}
    totals = corrections.monthly_flows(spark, f"{scratch}/out").collect()
    assert totals and all(all(map(plainly.same, tuple(r)[2:], flows[r.account_no, r.month])) for r in totals)
    posted = {(r.account_no, r.month) for r in totals}
    assert not any(any(sums) for key, sums in flows.items() if key not in posted)


def test_a_late_reply_restates_only_its_successor(spark, scratch):
    """The replies and the account are made up for the test."""
    sums = spark.createDataFrame([("a", "2019-03-01", "USD", 12.0, None, "2019-03")], corrections.SUMS)
    sums.write.partitionBy("month").parquet(f"{scratch}/sums")
    handler = corrections.CorrectionPostings(f"{scratch}/out", f"{scratch}/sums")

    def batch(number, *requests):
        rows = [("2019-03-01", r, {"USD": float(r)}) for r in requests]
        frame = spark.createDataFrame(rows, "run_date string, request_id bigint, rates map<string,double>")
        handler(frame.withColumn("received_at", F.timestamp_seconds("request_id")), number)
        found = corrections.postings(spark, f"{scratch}/out").collect()
        total = corrections.monthly_flows(spark, f"{scratch}/out").first().withdrawals_sgd
        return {r.request_id: (r.withdrawals_sgd, r.reversed_withdrawals_sgd) for r in found}, total

    assert batch(0, 1, 4) == ({1: (12.0, 0.0), 4: (3.0, 12.0)}, 3.0)
    for _ in range(2):  # the batch runs again after a stop
        assert batch(1, 2, 3) == ({1: (12.0, 0.0), 2: (6.0, 12.0), 3: (4.0, 6.0), 4: (3.0, 4.0)}, 3.0)
    assert batch(2, 6)[1] == 2.0
    posted = spark.read.parquet(f"{scratch}/out/postings").groupBy("batch").agg(F.sort_array(F.collect_list("request_id")))
    assert dict(map(tuple, posted.collect())) == {0: [1, 4], 1: [2, 3, 4], 2: [6]}
