"""A key holding a third of all rows, and the parse rules against a plain-Python statement."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise
from tripmill.functions import parse
from tripmill.operators import dedupe, reports

SCHEMA = ("VendorId int, PickUpDateTime timestamp_ntz, DropOffDateTime timestamp_ntz, "
          "PickUpLocationId int, DropOffLocationId int, PassengerCount int, "
          "TripDistance decimal(12,2), TipAmount decimal(12,2), TotalAmount decimal(12,2)")


def _rows(n):
    """n trips where one stuck-meter key holds a third of the rows, with varying figures."""
    t0 = dt.datetime(2021, 1, 15, 8, 0, 0)
    out = []
    for i in range(n):
        if i % 3 == 0:
            out.append((2, t0, t0 + dt.timedelta(minutes=1), 264, 264, 1 + i % 4,
                        Decimal(i % 7), Decimal(i % 5), Decimal(i % 11) - 5))
        else:
            out.append((1 + i % 2, t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i + 600),
                        i % 265 + 1, (i * 7) % 260 + 1, 1, Decimal("1.50"),
                        None if i % 13 == 0 else Decimal("0.25"), Decimal(i % 50)))
    return out


def _python_dedupe(rows):
    """Largest TotalAmount, TipAmount, TripDistance, PassengerCount per key, NULL lowest."""
    best = {}
    for r in rows:
        k = r[:5]
        rank = tuple((r[i] is not None, r[i] if r[i] is not None else 0) for i in (8, 7, 6, 5))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


def test_hot_key_dedupe_and_discards(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = dedupe.dedupe_trips(df).collect()
    assert normalise(got) == normalise(_python_dedupe(rows))
    discards = dedupe.dedupe_discards(df).collect()
    expected = Counter(rows) - Counter(_python_dedupe(rows))
    assert normalise(discards) == normalise(list(expected.elements()))


def test_hot_key_reaches_reducer_pre_aggregated(spark):
    df = spark.createDataFrame(_rows(3000), SCHEMA).repartition(8)
    plan = spark._jvm.PythonSQLUtils.explainString(
        dedupe.dedupe_trips(df)._jdf.queryExecution(), "formatted")
    assert "partial_max" in plan
    report_plan = spark._jvm.PythonSQLUtils.explainString(
        reports.vendor_report(dedupe.dedupe_trips(df))._jdf.queryExecution(), "formatted")
    assert "partial_sum" in report_plan


# The validity rules, stated directly in Python.
WS = " \t\r\n"


def py_integer(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_decimal(s):
    t = s.strip(WS)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 10 else None


def py_whole(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    whole = t.split(".")[0]
    if len(whole.lstrip("+-").lstrip("0")) > 10:
        return None
    v = int(whole)
    return v if -2**31 <= v < 2**31 else None


def py_timestamp(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


TEXT = st.one_of(
    st.text(alphabet="0123456789.-+ ,$\tNA", max_size=8),
    st.integers(-10**12, 10**12).map(str),
    st.decimals(min_value=-10**11, max_value=10**11, places=3, allow_nan=False).map(str),
    st.datetimes(min_value=dt.datetime(1, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["1.0", " 1", "2.0", "01", "1.5", "NA", " ", "", "2021-02-30 00:00:00",
                     "2021-01-01 24:00:00", "01/02/2021 10:22", "12,50", "$14.30", "N/A", "-0.00"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsers_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    v = F.col("v")
    rows = df.select(parse.parse_integer(v).alias("i"), parse.parse_decimal(v).alias("d"),
                     parse.parse_whole_number(v).alias("w"), parse.parse_timestamp(v).alias("t"),
                     "v").collect()
    for r in rows:
        assert r.i == py_integer(r.v), r.v
        assert r.d == py_decimal(r.v), r.v
        assert r.w == py_whole(r.v), r.v
        assert r.t == py_timestamp(r.v), r.v
