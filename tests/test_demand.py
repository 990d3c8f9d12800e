"""Trips under way, waits for the next pickup and the weekly forecast, against plain counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import normalise
from tripmill.operators import demand
from tripmill.plans import dispatch

SCHEMA = "VendorId int, PickUpDateTime timestamp_ntz, DropOffDateTime timestamp_ntz, PickUpLocationId int, DropOffLocationId int"
START = dt.datetime(2021, 1, 4, 9)
SECOND = dt.timedelta(seconds=1)


def trips_of_a_day(rows: int = 300) -> list[tuple]:
    """Made-up trips, some days long, many at the same second, one zone with most of them."""
    rng = random.Random(5)
    trips = [(1, START, START + 3600 * SECOND, 7, 8), (1, START + 3600 * SECOND, START + 3601 * SECOND, 8, 7),
             (2, None, START, 7, 7), (2, START, None, 7, 7), (2, START, START, 7, 7), (2, START, START - SECOND, 7, 7), (3, START, START + SECOND, None, None)]
    for _ in range(rows):
        begin = START + rng.randrange(0, 20000, rng.choice([1, 600])) * SECOND
        length = rng.choice([1, 300, 600, 3600, 90000])
        trips.append((rng.choice([1, 2, 2]), begin, begin + length * SECOND, rng.choice([7, 7, 7, 8, None]), rng.choice([7, 7, 8, 9, None])))
    return trips


def hour(time: dt.datetime) -> dt.datetime:
    return time.replace(minute=0, second=0)


def test_peaks_match_a_count_of_every_second(spark):
    trips = trips_of_a_day()
    timed = [t for t in trips if t[1] and t[2] and t[2] > t[1]]
    expected = []
    for (vendor, start), started in Counter((t[0], hour(t[1])) for t in timed).items():
        seconds = [start + k * SECOND for k in range(3600)]
        near = [t for t in timed if t[0] == vendor and t[1] < start + 3600 * SECOND and t[2] > start]
        levels = [sum(t[1] <= s < t[2] for t in near) for s in seconds]
        expected.append((vendor, start, started, max(levels), seconds[levels.index(max(levels))]))
    got = demand.peak_trips_in_progress(spark.createDataFrame(trips, SCHEMA)).collect()
    assert normalise(got) == normalise(expected)


def test_waits_match_a_search_of_all_pickups(spark):
    trips = trips_of_a_day()
    timed = [t for t in trips if t[1] and t[2] and t[2] > t[1]]
    waits = defaultdict(list)
    for t in timed:
        if t[4] is not None:
            waits[t[4], t[2].hour].append(min(((p[1] - t[2]).total_seconds() for p in timed if p[3] == t[4] and p[1] >= t[2]), default=float("inf")))
    expected = []
    for (zone, at), found in waits.items():
        half = sorted(found)[(len(found) - 1) // 2]
        expected.append((zone, at, len(found), None if half == float("inf") else int(half)))
    assert any(row[3] is None for row in expected) and any(row[3] for row in expected)
    got = demand.next_pickup_waits(spark.createDataFrame(trips, SCHEMA)).collect()
    assert normalise(got) == normalise(expected)


def test_no_trips(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert demand.peak_trips_in_progress(none).count() == 0
    assert demand.next_pickup_waits(none).count() == 0
    assert demand.forecast_week(none, dt.date(2021, 1, 1), dt.date(2021, 1, 25)).count() == 0


def test_forecast_uses_only_the_past(spark):
    week = dt.datetime(2021, 1, 25)
    past = [(1, week - dt.timedelta(days=7 * k, hours=-9), None, 7, None) for k in (1, 2, 3)] + [(1, week - dt.timedelta(days=2), None, 8, None)]
    later = [(1, week + dt.timedelta(hours=9), None, 7, None)] * 5 + [(1, week, None, 9, None), (1, None, None, 7, None)]
    forecast = [demand.forecast_week(spark.createDataFrame(rows, SCHEMA), dt.date(2021, 1, 1), week.date()).collect() for rows in (past, past + later)]
    for rows in forecast:
        assert len(rows) == len(set((r.PickUpLocationId, r.PickUpDate, r.PickUpHour) for r in rows)) == 2 * 168
    without, with_later = ({r[:3]: r for r in rows} for rows in forecast)
    assert all(without[key].Forecast == row.Forecast for key, row in with_later.items())
    nine = with_later[7, week.date(), 9]
    assert nine.Trips == 5 and without[7, week.date(), 9].Trips == 0
    # Three weeks of its own with one trip each, and three by the pattern of all: 3 trips x 3/4 in 3 weeks.
    assert nine.Forecast == pytest.approx((3 + 3 * 0.75) / 6)
    with pytest.raises(ValueError):
        demand.forecast_week(spark.createDataFrame(past, SCHEMA), dt.date(2021, 1, 20), week.date())


def test_forecast_beats_last_week(spark, data_root):
    source = f"{data_root}/sf0.01"
    rows = dispatch.zone_demand_forecast(spark, source).collect()
    before = {r[:3]: r.Trips for r in dispatch.zone_demand_forecast(spark, source, dt.date(2021, 1, 1), dt.date(2021, 1, 18)).collect()}
    last_week = sum((r.Trips - before.get((r[0], r[1] - dt.timedelta(days=7), r[2]), 0)) ** 2 for r in rows)
    assert sum((r.Trips - r.Forecast) ** 2 for r in rows) < 0.8 * last_week
    trips = sum(r.Trips for r in rows)
    assert abs(sum(r.Forecast for r in rows) - trips) < 0.2 * trips
