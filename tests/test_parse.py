"""Text-to-type parsing rules, value by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmill.functions import parse

CASES = [
    ("VendorId", "1", 1), ("VendorId", "01", 1), ("VendorId", " 2 ", 2), ("VendorId", "999", 999),
    ("VendorId", "1.0", None), ("VendorId", "x", None), ("VendorId", "", None),
    ("VendorId", "99999999999", None),
    ("PassengerCount", "1", 1), ("PassengerCount", " 1", 1), ("PassengerCount", "2.0", 2),
    ("PassengerCount", "1.5", None), ("PassengerCount", "NA", None), ("PassengerCount", " ", None),
    ("PassengerCount", "-1", -1), ("PassengerCount", "0", 0),
    ("TotalAmount", "12.5", Decimal("12.50")), ("TotalAmount", "-3", Decimal("-3.00")),
    ("TotalAmount", "$14.30", None), ("TotalAmount", "12,50", None), ("TotalAmount", "N/A", None),
    ("TotalAmount", "1.234", None), ("TotalAmount", "oops", None),
    ("PickUpDateTime", "2021-01-15 08:00:00", dt.datetime(2021, 1, 15, 8, 0, 0)),
    ("PickUpDateTime", "01/02/2021 10:22", None), ("PickUpDateTime", "2021-02-30 00:00:00", None),
    ("PickUpDateTime", "2021-01-01", None),
]


@pytest.mark.parametrize("column,text,expected", CASES)
def test_parse_value(spark, column, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(parse.parse_column(column, F.col("v")).alias("p"),
                    parse.parses(column, F.col("v")).alias("ok")).first()
    assert row.p == expected
    assert row.ok is (expected is not None)


def test_null_text_parses_to_null_and_counts_as_parsed(spark):
    df = spark.createDataFrame([(None,)], "v string")
    row = df.select(parse.parse_column("TipAmount", F.col("v")).alias("p"),
                    parse.parses("TipAmount", F.col("v")).alias("ok")).first()
    assert row.p is None and row.ok is True


def test_invalid_reason_order(spark):
    base = ["1", "2021-01-01 00:00:00", "2021-01-01 00:10:00", "1", "2", None, "1.00", "0.00", "5.00"]
    cols = ["VendorId", "PickUpDateTime", "DropOffDateTime", "PickUpLocationId", "DropOffLocationId",
            "PassengerCount", "TripDistance", "TipAmount", "TotalAmount"]
    cases = {None: "passenger_missing", " ": "passenger_missing", "NA": "passenger_unparseable",
             "1.5": "passenger_fractional", "0": "passenger_below_one", "-1": "passenger_below_one",
             "1": None}
    rows = []
    for pc, _ in cases.items():
        r = list(base)
        r[5] = pc
        rows.append(tuple(r))
    bad_total = list(base)
    bad_total[5], bad_total[8] = "2", "$5"
    rows.append(tuple(bad_total))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = [r.reason for r in df.select(parse.invalid_reason().alias("reason")).collect()]
    assert got == list(cases.values()) + ["field_unparseable"]
