"""Statement, rate and ledger values read in plain Python, for tests that recompute a
job's result row by row."""

import datetime as dt
import math
import re
from decimal import Decimal
from fractions import Fraction

from fxledger.operators.replies import current_rates

_NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\Z")
_LEDGER_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def amount(text):
    found = _NUMBER.match(text or "")
    return Fraction(found[1].rstrip(".")) if found else None


def day(text):
    if not text or not re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(f"{text[:7]}20{text[7:]}", "%d-%b-%Y").date().isoformat()
    except ValueError:
        return None


def code(text):
    return (text or "").strip(" ")


def ledger_amount(text, absent=None):
    plain = text.replace(",", "").strip(" ") if text is not None else None
    return absent if text is None else Decimal(plain) if _LEDGER_NUMBER.fullmatch(plain) else None


def rates(spark, tables_dir):
    """(day, code) -> units per SGD, of each day's current reply."""
    rows = current_rates(spark.read.parquet(f"{tables_dir}/fx_responses.parquet")).collect()
    return {(r.run_date, r.target_currency): r.rates_base_sgd for r in rows}


def legs(spark, tables_dir, known):
    """(account, code, day, leg, amount) of every leg that has an SGD amount."""
    out = []
    for row in spark.read.parquet(f"{tables_dir}/bank_txn.parquet").collect():
        for leg in ("withdrawal", "deposit"):
            key = day(row.value_date), code(row[f"{leg}_currency"])
            if amount(row[f"{leg}_amt"]) is not None and known.get(key):
                out.append((row.account_no, key[1], key[0], leg, amount(row[f"{leg}_amt"])))
    return out


def same(got, want):
    """Equal, floating-point values within a relative 1e-9."""
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6)
    return got == want


def assert_rows(rows, want, key):
    """The rows are those of `want`, a dict from each row's first `key` values to the rest."""
    got = {tuple(r[:key]): tuple(r[key:]) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for name, values in got.items():
        assert all(same(*pair) for pair in zip(values, want[name], strict=True)), (name, values, want[name])
