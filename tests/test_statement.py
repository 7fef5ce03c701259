import csv
import math
import os

import pytest
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_COLUMNS
from fxledger.plans import reference_sql, statement
from fxledger.sources.statement_files import field_count_errors, parse_statement_lines, read_statement_csv
from tests.compare import assert_same

CASES = [
    ("parse_value_date", "parsed_value_dates"),
    ("blank_withdrawal_currency", "blank_withdrawal_currency"),
    ("withdrawals_without_currency", "withdrawals_without_currency"),
    ("withdrawals_with_currency", "withdrawals_with_currency"),
    ("cast_amounts_float", "float_amounts"),
    ("dedupe_statement", "distinct_statement_rows"),
    ("duplicate_statement_rows", "duplicate_statement_rows"),
    ("conflicting_txn_ids", "conflicting_txn_ids"),
    ("statement_quality_report", "statement_quality_report"),
    ("currency_code_profile", "currency_code_profile"),
    ("late_value_dates", "late_value_dates"),
    ("account_row_counts", "account_row_counts"),
]


def test_split_is_exact(spark, odd_dir):
    without = statement.withdrawals_without_currency(spark, odd_dir)
    with_ = statement.withdrawals_with_currency(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/bank_txn.parquet").count()
    assert without.count() + with_.count() == total


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_splits_every_row_once(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    q = statement.quarantine_bad_rows(spark, tables, landed_output=f"{scratch}/clean", quarantine_output=f"{scratch}/q")
    assert_same(q, reference_sql("quarantined_rows"), tables)
    clean = spark.read.parquet(f"{scratch}/clean")
    total = spark.read.parquet(f"{tables}/bank_txn.parquet").count()
    assert clean.count() + q.count() == total


def _python_landing(lines):
    """Brute force: rebuild each file's text and read it with Python's csv module."""
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    rows, errors = [], []
    for name, ls in files.items():
        ls.sort()
        text = [(no, line[:-1] if line.endswith("\r") else line) for no, line in ls]
        header = next(csv.reader([text[0][1]]))
        for no, line in text[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                errors.append((name, no, len(fields), len(header)))
            values = dict(zip(header, fields))
            rows.append(tuple((values.get(c) or None) for c in STATEMENT_COLUMNS))
    return rows, errors


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_landing_matches_python_csv(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables}/statement_lines.parquet").collect()
    want_rows, want_errors = _python_landing(lines)
    landed = statement.land_statement(spark, tables, output=f"{scratch}/landed")
    assert landed.columns == list(STATEMENT_COLUMNS)
    assert sorted(landed.collect(), key=repr) == sorted(want_rows, key=repr)
    errs = statement.statement_line_field_errors(spark, tables).collect()
    assert sorted(tuple(r) for r in errs) == sorted(want_errors)


def test_csv_reader_keeps_text(spark, scratch):
    path = os.path.join(scratch, "statement.csv")
    # made-up statement lines: empty field, quoted empty, lone space, short row, long row
    with open(path, "w") as f:
        f.write("txn_id,account_no,amount\n")
        f.write('T1,,""\n')
        f.write('T2, ,"1,000.00"\n')
        f.write("T3,42\n")
        f.write("T4,43,5,extra\n")
    rows = {r.txn_id: r for r in read_statement_csv(spark, path).collect()}
    assert rows["T1"].account_no is None and rows["T1"].amount is None
    assert rows["T2"].account_no == " " and rows["T2"].amount == "1,000.00"
    assert rows["T3"].amount is None
    assert rows["T4"].amount == "5"
    assert set(read_statement_csv(spark, path).dtypes) == {("txn_id", "string"), ("account_no", "string"), ("amount", "string")}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_distinct_accounts(spark, request, which):
    tables = request.getfixturevalue(which)
    est = {r.currency: r.accounts_est for r in statement.approx_distinct_accounts_per_currency(spark, tables).collect()}
    t = spark.read.parquet(f"{tables}/bank_txn.parquet")
    legs = t.select("account_no", F.trim("withdrawal_currency").alias("c")).unionByName(
        t.select("account_no", F.trim("deposit_currency").alias("c"))
    ).where("c IS NOT NULL AND c <> ''")
    exact = {r.c: r.n for r in legs.groupBy("c").agg(F.countDistinct("account_no").alias("n")).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        if n < 50:
            assert est[c] == n, c
        else:
            assert abs(est[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_percentiles_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.currency: r for r in statement.approx_amount_percentiles(spark, tables).collect()}
    t = spark.read.parquet(f"{tables}/bank_txn.parquet").select("withdrawal_amt", "withdrawal_currency").collect()
    import re

    amounts = {}
    for amt, ccy in t:
        if amt is None or ccy is None or ccy.strip(" ") == "":
            continue
        m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*", amt)
        if m:
            amounts.setdefault(ccy.strip(" "), []).append(float(m.group(1)))
    assert set(got) == set(amounts)
    for c, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (c, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (c, q)


def test_land_csv_round_trips_text(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # made-up statement lines, one with a quoted comma and one with trailing spaces
    with open(path, "w") as f:
        f.write("txn_id,withdrawal_amt,withdrawal_currency\n")
        f.write('T1,"1,000.00",USD \n')
        f.write("T2,  12.00, EUR \n")
    out = statement.land_csv(spark, path, os.path.join(scratch, "landed"))
    assert sorted(tuple(r) for r in out.collect()) == [("T1", "1,000.00", "USD "), ("T2", "  12.00", " EUR ")]
    with pytest.raises(Exception):
        statement.land_csv(spark, path, os.path.join(scratch, "landed"))


def test_csv_files_keep_their_own_column_order(spark, scratch):
    folder = os.path.join(scratch, "exports [new]")
    os.makedirs(folder)
    # made-up statement lines in files that order or name their columns differently
    files = {"a.csv": "txn_id,amt\r\nT1,10\r\n", "b 1.csv": "amt,txn_id\n20,T2\n", "c.csv": "txn_id,amt\nT3,30\n", "d.csv": "txn_id,memo\nT4,x\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    out = statement.land_csv(spark, os.path.join(scratch, "exports*"), os.path.join(scratch, "landed"))
    got = {r.txn_id: (r.amt, r.memo) for r in out.collect()}
    assert got == {"T1": ("10", None), "T2": ("20", None), "T3": ("30", None), "T4": (None, "x")}


def test_lines_follow_an_unusual_header(spark):
    # made-up statement lines: file b has two columns in an order of its own
    lines = [("a", 1, ",".join(STATEMENT_COLUMNS)), ("a", 2, "T1,7" + "," * 9), ("b", 1, "account_no,txn_id"), ("b", 2, "8,T2"), ("b", 3, "9,T3,x")]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r.txn_id: r.account_no for r in parse_statement_lines(table).collect()}
    assert got == {"T1": "7", "T2": "8", "T3": "9"}
    assert [tuple(r) for r in field_count_errors(table).collect()] == [("b", 3, 3, 2)]
