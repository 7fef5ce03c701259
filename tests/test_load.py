"""Loading statement files, and repairing a rate store, on disk."""

import csv
import glob
import os
from collections import Counter, defaultdict

import pytest

from fxledger.config import STATEMENT_COLUMNS
from fxledger.operators.replies import current_rates
from fxledger.plans import load
from tests import plainly


def by_hand(lines, known):
    """Per file: records, loaded, quarantined, unconverted, withdrawals and deposits in SGD."""
    files = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0.0])
    headers = {r.file_name: next(csv.reader([r.line.removesuffix("\r")])) for r in lines if r.line_no == 1}
    for r in lines:
        counts = files[r.file_name]
        if r.line_no == 1 or not r.line.removesuffix("\r"):
            continue
        fields = next(csv.reader([r.line.removesuffix("\r")]))
        row = {n: v or None for n, v in zip(headers[r.file_name], fields)}
        legs = [(row.get(f"{leg}_amt"), row.get(f"{leg}_currency")) for leg in ("withdrawal", "deposit")]
        counts[0] += 1
        good = len(fields) == len(headers[r.file_name]) and plainly.day(row.get("value_date"))
        if not good or any(a is not None and (plainly.amount(a) is None or not plainly.code(c)) for a, c in legs):
            counts[2] += 1
            continue
        counts[1] += 1
        for i, (amount, currency) in enumerate(legs):
            rate = known.get((plainly.day(row["value_date"]), plainly.code(currency)))
            if amount is not None and not rate:
                counts[3] += 1
            elif amount is not None:
                counts[4 + i] += float(plainly.amount(amount)) / rate
    return {(name,): tuple(counts) for name, counts in files.items()}


def test_files_load_once_and_apart_or_together(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/statement_lines.parquet")
    empty = spark.createDataFrame([(-1, "empty.csv", 1, ",".join(STATEMENT_COLUMNS))], lines.schema)
    lines = lines.unionAll(empty)
    rates = current_rates(spark.read.parquet(f"{odd_dir}/fx_responses.parquet"))
    want = by_hand(lines.collect(), plainly.rates(spark, odd_dir))
    first = min(want)[0]
    load.load_files(spark, lines.where(lines.file_name == first), rates, f"{scratch}/apart")
    for root in (f"{scratch}/apart", f"{scratch}/together", f"{scratch}/together"):
        out = load.load_files(spark, lines, rates, root)
        plainly.assert_rows(out.drop("load").collect(), want, 1)
    good, bad = load.read_records(spark, root), load.read_records(spark, root, load.QUARANTINED)
    assert good.count() == sum(v[1] for v in want.values()) and bad.count() == sum(v[2] for v in want.values())
    assert bad.where("size(reasons) = 0").isEmpty() and want["empty.csv",] == (0, 0, 0, 0, 0.0, 0.0)
    places = Counter((r.file_name, r.line_no) for part in (good, bad) for r in part.select("file_name", "line_no").collect())
    assert set(places.values()) == {1}


def test_an_unfinished_load_is_not_read(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/statement_lines.parquet")
    rates = current_rates(spark.read.parquet(f"{small_dir}/fx_responses.parquet"))
    load.load_files(spark, lines, rates, scratch)
    loaded = load.read_records(spark, scratch).count()
    left = spark.read.parquet(f"{scratch}/records").where("outcome = 'loaded'").drop("load", "outcome")
    left.write.parquet(f"{scratch}/records/load=stopped/outcome=loaded")
    assert load.read_records(spark, scratch).count() == loaded > 0
