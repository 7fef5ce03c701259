"""Amounts at past rates, conversion margins and CSV files of known columns, recomputed
in plain Python."""

import pytest
from fxledger.plans import statement
from tests import plainly


def rounded(row):
    return tuple(round(v, 5) if isinstance(v, float) else v for v in row)


def sgd(row, leg, rates):
    amount, rate = plainly.amount(row[f"{leg}_amt"]), rates.get((plainly.day(row.value_date), plainly.code(row[f"{leg}_currency"])))
    return float(amount) / rate if amount is not None and rate else None


def test_files_of_known_columns_land_as_others_do(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for k in range(2):
        (tmp_path / "in" / f"{k}.csv").write_text(f'a,b\n{k},"x, ""y"""\n , z\n')
    found = statement.land_csv(spark, str(tmp_path / "in"), str(tmp_path / "found"))
    named = statement.land_csv(spark, str(tmp_path / "in"), str(tmp_path / "named"), columns=("a", "b"))
    assert sorted(found.collect()) == sorted(named.collect()) and named.count() == 4
    with pytest.raises(Exception, match="header"):
        statement.land_csv(spark, str(tmp_path / "in"), str(tmp_path / "other"), columns=("b", "a"))
