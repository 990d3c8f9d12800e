"""Layers that grow load by load: repeated, corrected and withdrawn loads, and recovered trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, same_rows
from tripmill.operators import dedupe, report_sums, reports, validate
from tripmill.plans.arrivals import lateness_profile, trip_versions
from tripmill.plans.layers import GOLD_LOCATIONS, GOLD_VENDORS, SILVER_DEDUPED, SILVER_INVALID, SILVER_VALID, Layers
from tripmill.plans.loads import LOAD, TripLoads
from tripmill.plans.quarantine import reprocess_quarantine
from tripmill.schema import CANONICAL_COLUMNS, TEXT_SCHEMA


def trip(vendor="1", pickup="2021-01-05 10:00:00", dropoff="2021-01-05 10:20:00", passengers="1", total="10", distance="1.5", tip=None):
    return vendor, pickup, dropoff, "10", "20", passengers, distance, tip, total


# Made-up nights: a better copy that comes later, late trips, broken ones, clocks gone wrong and a missing vendor.
NIGHTS = {
    "2021-01-05": [trip(), trip(total="12"), trip(vendor="2", pickup="2021-01-04 23:59:59"), trip(passengers="x, \"y\""), trip(pickup=None)],
    "2021-01-06": [trip(total="15", tip="1"), trip(vendor=None, pickup="2009-01-01 00:00:00"), trip(pickup="1999-12-31 00:00:00")],
    "2021-01-07": [trip(passengers="0"), trip(total="oops")],
    "2021-01-08": [trip(total="11"), trip(pickup="2021-01-08 01:00:00", total=None)],
}


def frame(spark, rows):
    return spark.createDataFrame(rows, TEXT_SCHEMA)


def check(spark, loads, nights):
    """All layers hold what one batch over the given nights holds."""
    merged = frame(spark, [row for rows in nights.values() for row in rows])
    valid = validate.valid_trips(merged)
    deduped = dedupe.dedupe_trips(valid)
    assert normalise(loads.valid().select(*CANONICAL_COLUMNS).collect()) == normalise(valid.collect())
    assert normalise(loads.invalid().collect()) == normalise(validate.invalid_trips(merged).collect())
    assert normalise(loads.deduped().collect()) == normalise(deduped.collect())
    for dataset, report in ((GOLD_VENDORS, reports.vendor_report), (GOLD_LOCATIONS, reports.location_report)):
        ok, why = same_rows(loads.layers.read(dataset).collect(), report(deduped).collect())
        assert ok, why


def test_loads_one_by_one(spark, workdir):
    loads = TripLoads(spark, workdir)
    for night, rows in NIGHTS.items():
        loads.load(frame(spark, rows), night)
    check(spark, loads, NIGHTS)
    history = normalise(loads.vendor_history().select(LOAD, "VendorId", "Trips").collect())
    assert history == normalise([("2021-01-05", 1, 2), ("2021-01-05", 2, 1), ("2021-01-06", 1, 3), ("2021-01-06", 2, 1), ("2021-01-06", 999, 1),
                                 ("2021-01-07", 1, 3), ("2021-01-07", 2, 1), ("2021-01-07", 999, 1), ("2021-01-08", 1, 4), ("2021-01-08", 2, 1), ("2021-01-08", 999, 1)])
    loads.load(frame(spark, NIGHTS["2021-01-06"]), "2021-01-06")  # again
    check(spark, loads, NIGHTS)
    corrected = NIGHTS | {"2021-01-05": [trip(total="9"), trip(pickup="2021-01-03 00:00:00")]}
    loads.load(frame(spark, corrected["2021-01-05"]), "2021-01-05")
    check(spark, loads, corrected)


@pytest.mark.parametrize("few", [0, 3])
def test_new_load_writes_only_its_own_changes(spark, workdir, monkeypatch, few):
    monkeypatch.setattr("tripmill.plans.loads.FEW_TRIPS", few)
    monday = [trip(total="10", dropoff=f"2021-01-05 10:20:{k:02}") for k in range(50)]
    # Made-up late trips: a better copy, a worse one, a new trip, and a day of its own.
    late = [trip(total="12", dropoff="2021-01-05 10:20:00"), trip(total="9", dropoff="2021-01-05 10:20:01"), trip(vendor=None), trip(pickup="2021-01-06 00:00:00")]
    loads = TripLoads(spark, workdir)
    for load, rows in (("a", monday), ("b", late)):
        loads.load(frame(spark, rows), load)
    check(spark, loads, {"a": monday, "b": late})
    assert spark.read.parquet(f"{workdir}/silver/deduped/{LOAD}=b").count() == 4  # three trips in, one copy out


def test_trips_of_a_load_are_read_once(spark, workdir):
    """Valid and invalid trips come from one pass over the source, also when a load holds only one kind."""
    reads = spark.sparkContext.accumulator(0)

    def seen(vendor):
        reads.add(1)
        return vendor

    loads, count = TripLoads(spark, workdir), F.udf(seen, "string").asNondeterministic()
    # Made-up loads: both kinds with repeats and empty text, only invalid trips, only valid ones.
    nights = {"a": [trip(), trip(), trip(vendor=None), trip(passengers=""), trip(passengers=None), trip(total="oops"), trip(total="oops")],
              "b": [trip(passengers="0"), (None,) * 9], "c": [trip(total="11")]}
    for night, rows in nights.items():
        loads.load(frame(spark, rows).withColumn("VendorId", count("VendorId")), night)
    assert reads.value == sum(map(len, nights.values()))
    check(spark, loads, nights)


def test_reports_read_the_totals_of_all_loads(spark, workdir, monkeypatch):
    """However many loads are stored, the reports read one small table of totals."""
    read = []
    for name in ("vendor_report", "location_report"):
        report = getattr(report_sums, name)
        monkeypatch.setattr(report_sums, name, lambda sums, report=report: read.append(sums.inputFiles()) or report(sums))
    loads = TripLoads(spark, workdir)
    # Made-up nights: trips that come twice, without zones, and nothing at all.
    no_zones = ("1", "2021-01-05 10:00:00", None, None, None, "1", None, None, None)
    nights = {"a": [trip(), trip(), no_zones], "b": [no_zones, trip(total="12")], "c": []}
    for night, rows in nights.items():
        loads.load(frame(spark, rows), night)
    check(spark, loads, nights)
    assert len(read) == 6 and all("/silver/totals/" in file for files in read for file in files)


def test_withdrawn_load(spark, workdir):
    loads = TripLoads(spark, workdir)
    loads.first_fill(frame(spark, NIGHTS["2021-01-05"]).withColumn(LOAD, F.lit("a")).unionByName(
        frame(spark, NIGHTS["2021-01-06"]).withColumn(LOAD, F.lit("b"))))
    both = {night: NIGHTS[night] for night in ("2021-01-05", "2021-01-06")}
    check(spark, loads, both)
    changes = loads.withdraw("b").select("VendorId", "PickUpDateTime", "Change", "TotalAmount").collect()
    assert normalise(changes) == normalise([(1, "2021-01-05 10:00:00", "replaced", 12), (999, "2009-01-01 00:00:00", "removed", None),
                                            (1, "1999-12-31 00:00:00", "removed", None)])
    check(spark, loads, {"a": NIGHTS["2021-01-05"]})
    assert loads.withdraw("b").count() == 0 and loads.withdraw("never loaded").count() == 0
    check(spark, loads, {"a": NIGHTS["2021-01-05"]})
    loads.load(frame(spark, NIGHTS["2021-01-06"]), "b")
    check(spark, loads, both)


def test_recovered_trips(spark, workdir):
    layers = Layers(spark, workdir)
    # Made-up trips: the first four can be read as meant, the others can't.
    repairable = [trip(pickup=" 01/05/2021 10:00"), trip(total="$14.30"), trip(total="-$12,5", tip="N/A"), trip(vendor="N/A", distance="3,")]
    broken = [trip(passengers="N/A"), trip(total="$-5"), trip(total="1,234.50"), trip(pickup="13/05/2021 10:00"), trip(total="$ 5"), trip(tip="oops")]
    merged = frame(spark, [trip(total="1"), *repairable, *broken])
    merged.write.parquet(layers.path("silver/merged"))
    valid, _ = layers.silver_validate(merged)
    layers.silver_dedupe(valid)
    found = reprocess_quarantine(layers)
    assert normalise(found.select("VendorId", "TripDistance", "TipAmount", "TotalAmount", "NewKey").collect()) == normalise([
        (1, 1.5, None, 10, False), (1, 1.5, None, 14.3, False), (1, 1.5, None, -12.5, False), (999, 3, None, 10, True)])
    for _ in range(2):
        assert normalise(layers.read(SILVER_INVALID).collect()) == normalise(broken)
        assert layers.read(SILVER_VALID).count() == 5
        assert normalise(layers.read(SILVER_DEDUPED).select("VendorId", "TotalAmount").collect()) == normalise([(1, 14.3), (999, 10)])
        assert {r.VendorId for r in layers.read(GOLD_VENDORS).collect()} == {1, 999}
        assert reprocess_quarantine(layers).count() == 0


def received(spark, rows):
    return spark.createDataFrame([(at, *row) for at, row in rows], f"at string, {', '.join(f'{c} string' for c in CANONICAL_COLUMNS)}").select(
        F.col("at").cast("timestamp_ntz").alias("ReceivedAt"), *CANONICAL_COLUMNS)


def test_lateness(spark):
    day = [(f"2021-01-05 {10 + k // 50}:00:01", trip()) for k in range(99)] + [("2021-01-06 10:00:00", trip())]
    rows = day + [("2021-01-05 00:00:00", trip(pickup=None)), ("2021-01-05 00:00:00", trip(pickup="2021-02-01 00:00:00")), ("2021-01-05 00:00:00", trip(passengers="0"))]
    found = {str(r.PickUpDate): tuple(r)[1:] for r in lateness_profile(received(spark, rows)).collect()}
    assert found == {"2021-01-05": (100, 1, 2, 24), "None": (1, 0, None, None), "2021-02-01": (1, 0, 0, 0)}


@pytest.mark.parametrize("partitions", [1, 6])
def test_versions(spark, partitions):
    rows = [("2021-01-05 11:00:00", trip(total="10")), ("2021-01-05 12:00:00", trip(total="12")), ("2021-01-05 12:00:00", trip(total="11")),
            ("2021-01-05 13:00:00", trip(total="12")), ("2021-01-06 09:00:00", trip(total="11")), ("2021-01-06 10:00:00", trip(total="12", tip="0")),
            ("2021-01-07 10:00:00", trip(total="oops"))]
    found = trip_versions(received(spark, rows).repartition(partitions)).select("Version", "TotalAmount", "TipAmount", "ValidFrom", "ValidTo")
    assert normalise(found.collect()) == normalise([
        (1, 10, None, "2021-01-05 11:00:00", "2021-01-05 12:00:00"), (2, 12, None, "2021-01-05 12:00:00", "2021-01-06 10:00:00"), (3, 12, 0, "2021-01-06 10:00:00", None)])


def test_fields_are_parsed_beside_their_check(spark):
    plan = validate.valid_trips(frame(spark, [trip()]))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "RLIKE" in line]
