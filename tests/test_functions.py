import datetime as dt
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fxledger.functions.amounts import amount_as_double, amount_as_float
from fxledger.functions.csv_text import field_count, field_values
from fxledger.functions.dates import is_iso_day, statement_day, utc_stamp
from fxledger.functions.text import blank_to_null

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_statement_day(text):
    m = re.fullmatch(r"([0-9]{2})-([A-Za-z]{3})-([0-9]{2})", text or "")
    if not m or m.group(2).lower() not in MONTHS:
        return None
    try:
        return dt.date(2000 + int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1))).isoformat()
    except ValueError:
        return None


def py_amount(text):
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*", text or "", flags=re.ASCII)
    return float(m.group(1)) if m else None


date_texts = st.one_of(
    st.builds(
        lambda d, mth, y, case: f"{d:02d}-{case(mth)}-{y:02d}",
        st.integers(0, 39),
        st.sampled_from([m.capitalize() for m in MONTHS] + ["Sept", "Foo"]),
        st.integers(0, 99),
        st.sampled_from([str.upper, str.lower, str.capitalize]),
    ),
    st.sampled_from(["5-Jul-17", " 05-Jul-17", "2017-07-05", "n/a", "", "31-Feb-17", "05-Jun-2017", "05-Jul-17 "]),
)

amount_texts = st.one_of(
    st.builds(lambda x: f"{x:.2f}", st.floats(-1e7, 1e7, allow_nan=False)),
    st.builds(lambda x, pad: pad + str(x) + pad, st.integers(-10**9, 10**9), st.sampled_from(["", " ", "  ", "\t"])),
    st.sampled_from(["1,000.00", "1e5", "+3", ".5", "5.", " ", "", "12.00\t", "abc", "--1", "1.2.3", " 12.00"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_statement_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(statement_day("v")).collect()]
    assert got == [py_statement_day(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_amounts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(amount_as_float("v"), amount_as_double("v")).collect()
    for t, (f, d) in zip(texts, rows):
        want = py_amount(t)
        assert d == want, t
        assert f == (None if want is None else float(np.float32(want))), t


def test_blank_to_null_keeps_other_text(spark):
    values = [None, "", " ", "   ", " EUR ", "\tGBP", " USD", "usd"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == [None, None, None, None, " EUR ", "\tGBP", " USD", "usd"]


def test_iso_days(spark):
    values = ["2016-02-29", "2016-02-30", "2016/03/01", " 2017-01-05", "2018-13-01", "2017-01-05\n", "2017-1-05"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_iso_day("v")).collect()] == [True, False, False, False, False, False, False]


def test_utc_stamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 6, 27, 16, 10, 5, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        assert df.select(utc_stamp("t")).first()[0] == "2019-06-27 16:10:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


csv_fields = st.lists(
    st.one_of(st.text(alphabet='ab ,"é', max_size=6), st.none()), min_size=1, max_size=8
)


@settings(max_examples=60, deadline=None)
@given(st.lists(csv_fields, min_size=1, max_size=20))
def test_csv_fields_round_trip(spark, records):
    import csv
    import io

    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(["" if f is None else f for f in fields])
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(field_values("line"), field_count("line")).collect()
    for fields, (vals, n) in zip(records, got):
        assert n == len(fields)
        assert vals == [None if (f is None or f == "") else f for f in fields]
