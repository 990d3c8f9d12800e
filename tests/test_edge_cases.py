"""Thirteen hand-written trips with known outcomes, in every session mode.

The rows exercise: exact and near duplicates across feeds, the vendor default
meeting an explicit 999, zero/NULL/fractional/junk passenger counts, a
whole-number count written '1.0', a negative total, a NULL location, reversed
times, an unparseable total and a group whose tips and distances are all NULL.
"""

from __future__ import annotations

import pytest

from tests.compare import same_rows
from tripmill.operators import reports
from tripmill.plans.flow import TripFlow
from tripmill.schema import GREEN, YELLOW

# Id, Feed, VendorId, PickUp, DropOff, PU, DO, Passengers, Distance, Tip, Total, outcome
ROWS = [
    (1, "Y", "1", "2021-01-01 00:00:00", "2021-01-01 00:10:00", "10", "20", "1", "2.00", "1.00", "10.00", "duplicate"),
    (2, "Y", "1", "2021-01-01 00:00:00", "2021-01-01 00:10:00", "10", "20", "1", "2.00", "1.00", "10.00", "duplicate"),
    (3, "G", "1", "2021-01-01 00:00:00", "2021-01-01 00:10:00", "10", "20", "2", "3.00", "2.00", "12.00", "kept"),
    (4, "Y", None, "2021-01-01 01:00:00", "2021-01-01 01:10:00", "10", "30", "1", "5.00", None, "20.00", "kept"),
    (5, "G", "999", "2021-01-01 01:00:00", "2021-01-01 01:10:00", "10", "30", "1", "5.00", "1.00", "19.00", "duplicate"),
    (6, "Y", "1", "2021-01-01 00:00:00", "2021-01-01 00:10:00", "10", "20", "0", "2.00", "1.00", "99.00", "invalid"),
    (7, "G", None, "2021-01-01 03:00:00", "2021-01-01 03:10:00", "20", "10", None, "1.00", "0.00", "5.00", "invalid"),
    (8, "Y", "2", "2021-01-01 04:00:00", "2021-01-01 04:10:00", "20", "10", "1.5", "1.00", "0.00", "5.00", "invalid"),
    (9, "Y", "2", "2021-01-01 05:00:00", "2021-01-01 05:10:00", "20", "10", "abc", "1.00", "0.00", "5.00", "invalid"),
    (10, "G", "2", "2021-01-01 06:00:00", "2021-01-01 06:10:00", "20", "20", "1.0", "1.00", "0.00", "-4.00", "kept"),
    (11, "Y", "2", "2021-01-01 07:10:00", "2021-01-01 07:00:00", None, "30", "3", "4.00", "3.00", "16.00", "kept"),
    (12, "Y", "1", "2021-01-01 08:00:00", "2021-01-01 08:10:00", "10", "20", "1", "1.00", "1.00", "oops", "invalid"),
    (13, "G", "3", "2021-01-01 09:00:00", "2021-01-01 09:10:00", "40", "20", "1", None, None, "8.00", "kept"),
]

CANON = ("VendorId", "PickUpDateTime", "DropOffDateTime", "PickUpLocationId", "DropOffLocationId",
         "PassengerCount", "TripDistance", "TipAmount", "TotalAmount")

EXPECTED_LOCATIONS = [
    (10, 32.0, 2.0, 4.0, "PickUp"),
    (20, -4.0, 0.0, 1.0, "PickUp"),
    (40, 8.0, None, None, "PickUp"),
    (None, 16.0, 3.0, 4.0, "PickUp"),
    (20, 0.0, 0.0, 2.0, "DropOff"),
    (30, 0.0, 0.0, 4.5, "DropOff"),
]

EXPECTED_VENDORS = [
    (1, 12.0, 2.0, 12.0, 2.0),
    (2, 12.0, 3.0, 6.0, 1.5),
    (3, 8.0, None, 8.0, None),
    (999, 20.0, None, 20.0, None),
]


def raw_feed(spark, tag):
    """Raw text feed in the layout of ``tag``; columns outside the nine are NULL."""
    layout = YELLOW if tag == "Y" else GREEN
    source_of = layout.sources
    index = {source_of[c]: i for i, c in enumerate(CANON)}
    data = []
    for row in ROWS:
        if row[1] != tag:
            continue
        values = row[2:11]
        data.append(tuple(values[index[c]] if c in index else None for c in layout.columns))
    schema = ", ".join(f"`{c}` string" for c in layout.columns)
    return spark.createDataFrame(data, schema)


MODES = [
    {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "UTC"},
    {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "UTC"},
    {"spark.sql.ansi.enabled": "true", "spark.sql.session.timeZone": "America/New_York"},
]


@pytest.fixture(params=range(len(MODES)), ids=["ansi", "legacy", "new-york"])
def mode(request, spark):
    saved = {k: spark.conf.get(k) for k in MODES[request.param]}
    for k, v in MODES[request.param].items():
        spark.conf.set(k, v)
    yield MODES[request.param]
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.fixture
def flow(spark, mode):
    return TripFlow(raw_feed(spark, "Y"), raw_feed(spark, "G"))


def test_counts(flow):
    assert flow.yellow.count() == 8
    assert flow.green.count() == 5
    assert flow.merged.count() == 13
    assert flow.valid.count() == 8
    assert flow.invalid.count() == 5
    assert flow.deduped.count() == 5


def test_survivors(flow):
    kept = sorted(r.TotalAmount for r in flow.deduped.collect())
    assert [float(x) for x in kept] == [-4.0, 8.0, 12.0, 16.0, 20.0]
    assert {r.VendorId for r in flow.deduped.collect()} == {1, 2, 3, 999}


def test_invalid_rows_keep_their_text(flow):
    rows = flow.invalid.collect()
    assert sorted(str(r.PassengerCount) for r in rows) == ["0", "1", "1.5", "None", "abc"]
    assert any(r.TotalAmount == "oops" for r in rows)
    assert any(r.VendorId is None for r in rows)


def test_location_report(flow):
    ok, why = same_rows(reports.location_report(flow.deduped).collect(), EXPECTED_LOCATIONS)
    assert ok, why


def test_vendor_report(flow):
    ok, why = same_rows(reports.vendor_report(flow.deduped).collect(), EXPECTED_VENDORS)
    assert ok, why


def test_times_are_wall_clock(flow):
    times = {str(r.PickUpDateTime) for r in flow.deduped.collect()}
    assert "2021-01-01 00:00:00" in times
