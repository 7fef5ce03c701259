"""The physical plans the jobs are meant to have."""

from fxledger.plans import reports


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    df = reports.monthly_currency_totals(spark, small_dir)
    plan = _executed(df)
    statement_scans = [line for line in plan.splitlines() if "bank_txn" in line]
    assert statement_scans and all("transaction_details" not in line for line in statement_scans)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_sum" in plan
