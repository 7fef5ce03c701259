"""Unusual transactions and masked statements, recomputed in plain Python."""

import hashlib
import hmac
import math
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from fxledger.operators.medians import group_medians
from fxledger.plans import reports, review, sharing


def test_medians_of_groups(spark):
    groups = {"odd": [5.0, 1.0, 9.0], "even": [4.0, 1.0, 2.0, 8.0], "one": [3.0], "ties": [2.0] * 5 + [7.0] * 5, "large": [float(i % 997) for i in range(5000)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = group_medians(rows.withColumn("n", F.lit(1)), ("g",), "v", "n").collect()
    assert {r.g: r.median for r in found} == {g: median(values) for g, values in groups.items()}


@pytest.mark.parametrize("limit", [3.5, 1.0])
def test_unusual_transactions_stand_out_from_their_account(spark, odd_dir, limit):
    legs = [r for r in reports.converted_legs(spark, odd_dir).collect() if r.amount_sgd is not None and r.amount_sgd > 0]
    sides = defaultdict(list)
    for r in legs:
        sides[r.account_no, r.leg].append(math.log(r.amount_sgd))
    usual = {}
    for side, sizes in sides.items():
        centre = median(sizes)
        usual[side] = centre, median(abs(s - centre) for s in sizes)
    want = Counter()
    for r in legs:
        centre, spread = usual[r.account_no, r.leg]
        score = 0.6745 * (math.log(r.amount_sgd) - centre) / spread if spread else 0
        if score > limit:
            want[r.txn_id, r.account_no, r.value_date, r.leg, *(f"{v:.8g}" for v in (r.amount_sgd, math.exp(centre), score))] += 1
    got = review.unusual_transactions(spark, odd_dir, limit).collect()
    assert Counter((*r[:4], *(f"{v:.8g}" for v in r[4:])) for r in got) == want and (want or limit > 1)


@pytest.mark.parametrize("key", ["made-up key", "k" * 100])
def test_masked_statement_tells_no_numbers(spark, odd_dir, key):
    rows = spark.read.parquet(f"{odd_dir}/bank_txn.parquet").collect()
    masked = sharing.publish_masked_statement(spark, odd_dir, key, table_name="masked_for_test")
    want = Counter()
    for r in rows:
        values = r.asDict()
        token = hmac.new(key.encode(), values["account_no"].encode(), hashlib.sha256).hexdigest()
        details = values["transaction_details"]
        values |= {"account_token": token, "transaction_details": None if details is None else re.sub("[0-9]", "#", details)}
        want[tuple(values[c] for c in masked.columns)] += 1
    assert "chq_no" not in masked.columns and "account_no" not in masked.columns
    assert Counter(map(tuple, masked.collect())) == want


def test_masking_needs_a_real_key(spark, odd_dir):
    with pytest.raises(ValueError, match="key"):
        sharing.publish_masked_statement(spark, odd_dir, "")
