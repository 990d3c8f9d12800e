"""Feed files with other headers, and field text at the edges of the parsing rules."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tripmill.functions import parse
from tripmill.operators import reports, validate
from tripmill.plans.layers import ALL_DATASETS, Layers, full_refresh
from tripmill.schema import CANONICAL_COLUMNS, GREEN, YELLOW
from tripmill.sources import csv_lines, feeds
from tripmill.sources.incremental import FileIngest

VALUES = {"vendorid": "1", "passenger_count": "2", "pulocationid": "7", "dolocationid": "8", "trip_distance": "1.5",
          "tip_amount": "1", "total_amount": "9"}


def trip_line(columns, vendor="1"):
    """One made-up trip as a CSV line in the given column order."""
    own = VALUES | {"vendorid": vendor}
    return ",".join("2021-01-05 10:00:00" if "datetime" in c.lower() else own.get(c.lower(), "") for c in columns)


def write_feed(folder, layout, orders):
    os.makedirs(folder)
    for k, columns in enumerate(orders or [layout.columns]):
        with open(f"{folder}/{k}.csv", "w") as file:
            file.write("\n".join([",".join(columns), trip_line(columns, str(k + 1)), ""]))
    return folder


def test_files_are_read_by_their_own_headers(spark, workdir):
    columns = list(YELLOW.columns)
    orders = [columns, columns[::-1], ["airport_fee", *columns], [c.upper() for c in columns]]
    yellow = write_feed(f"{workdir}/y", YELLOW, orders)
    green = write_feed(f"{workdir}/g", GREEN, None)
    full_refresh(spark, yellow, green, f"{workdir}/out")
    stored = Layers(spark, f"{workdir}/out")
    assert sorted(r.VendorId for r in stored.read("silver/valid").collect()) == [1, 1, 2, 3, 4]
    assert stored.read("silver/invalid").count() == 0
    before = sorted(map(tuple, stored.manifest(ALL_DATASETS).collect()))
    lacking = write_feed(f"{workdir}/z", YELLOW, [columns, [c for c in columns if c != "tpep_pickup_datetime"]])
    for wrong in ((green, yellow), (lacking, green)):
        with pytest.raises(ValueError, match="missing source columns"):
            full_refresh(spark, *wrong, f"{workdir}/out")
    assert sorted(map(tuple, stored.manifest(ALL_DATASETS).collect())) == before


def test_bronze_has_the_columns_of_all_files(spark, workdir):
    columns = list(YELLOW.columns)
    optional = [c for c in columns if c.lower() != "congestion_surcharge"]
    yellow = write_feed(f"{workdir}/y", YELLOW, [columns, ["airport_fee", *(c for c in columns if c.lower() != "airport_fee")], optional])
    for k, name, value in ((1, "airport_fee", "1.25"), (0, "congestion_surcharge", "2.5")):
        with open(f"{yellow}/{k}.csv") as file:
            header, line = file.read().split("\n")[:2]
        fields = [value if c.lower() == name else field for c, field in zip(header.split(","), line.split(","))]
        with open(f"{yellow}/{k}.csv", "w") as file:
            file.write(f"{header}\n{','.join(fields)}\n")
    full_refresh(spark, yellow, write_feed(f"{workdir}/g", GREEN, None), f"{workdir}/out")
    stored = Layers(spark, f"{workdir}/out").read("bronze/yellow")
    found = {r.vendorid: (r.airport_fee, r.congestion_surcharge) for r in stored.collect()}
    assert found == {"1": (None, "2.5"), "2": ("1.25", None), "3": (None, None)}


def test_tasks_share_large_files(spark, workdir):
    """Files are read in splits, with one header or several, unless a quoted value runs over lines."""
    columns, rows = list(YELLOW.columns), 2000
    for name, orders in (("one", [columns]), ("several", [columns, columns[::-1]])):
        os.makedirs(f"{workdir}/{name}")
        for k, order in enumerate(orders):
            with open(f"{workdir}/{name}/{k}.csv", "w") as file:
                file.write("\n".join([",".join(order), *[trip_line(order, f'"{n}, ""x"""') for n in range(rows)], ""]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        for name, files in (("one", 1), ("several", 2)):
            feed = feeds.read_feed_csv(spark, f"{workdir}/{name}")
            assert feed.rdd.getNumPartitions() > 2 * files
            named = {c.lower(): c for c in feed.columns}
            assert sorted(r[0] for r in feed.select(named["vendorid"]).collect()) == sorted([f'{n}, "x"' for n in range(rows)] * files)
            assert feed.where(F.col(named["total_amount"]) == "9").count() == rows * files
        with open(f"{workdir}/several/2.csv", "w") as file:
            file.write("\n".join([",".join(columns), trip_line(columns, '"two\nlines"'), ""]))
        feed = feeds.read_feed_csv(spark, f"{workdir}/several")
        assert feed.count() == 2 * rows + 1 and feed.where("vendorid = 'two\nlines'").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_extra_columns_and_foreign_files(spark, workdir):
    columns = ["airport_fee", *YELLOW.columns]
    lines = spark.createDataFrame([("a.csv", 1, ",".join(columns)), ("a.csv", 2, trip_line(columns)), ("b.csv", 1, "x,y"), ("b.csv", 2, "1,2")],
                                  "file_name string, line_no int, line string")
    assert [r.VendorId for r in csv_lines.conform_lines(lines).collect()] == ["1"]
    ingest = FileIngest(spark, workdir)
    ingest.run(lines)
    assert ingest.read().count() == 1 and [r.file_name for r in ingest.ledger().collect()] == ["a.csv"]


def test_quotes_are_read_from_the_left(spark):
    cases = {'a,"b,c': ["a", '"b,c'], '"a,b",c': ["a,b", "c"], ',"",x,': [None, None, "x", None], 'a"b,c"d,e': ['a"b,c"d', "e"], "a,b": ["a", "b"]}
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select("line", csv_lines.split_fields(F.col("line")).alias("fields"))
    assert {r.line: r.fields for r in rows.collect()} == cases


def test_passenger_counts_of_any_size(spark):
    rows = [("-3000000000", "passenger_below_one"), (".5", "passenger_fractional"), ("-1", "passenger_below_one"), ("0", "passenger_below_one"),
            ("NA", "passenger_unparseable"), (" ", "passenger_missing")]
    table = spark.createDataFrame([(r[0],) for r in rows], "PassengerCount string").select(
        *[F.col(c) if c == "PassengerCount" else F.lit(None).cast("string").alias(c) for c in CANONICAL_COLUMNS])
    assert {r.PassengerCount: r.why for r in table.select("PassengerCount", parse.invalid_reason().alias("why")).collect()} == dict(rows)
    failures = validate.field_parse_failures(table.unionAll(table.limit(1).withColumn("PassengerCount", F.lit("3000000000")))).where("column_name = 'PassengerCount'")
    assert failures.first().unparseable_rows == 3


def test_demand_hours_are_wall_clock_hours(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trips = spark.sql("SELECT 1 AS PickUpLocationId, TIMESTAMP_NTZ'2021-03-14 02:30:10' AS PickUpDateTime, 1.0D AS TotalAmount, 1.0D AS TripDistance")
        assert reports.zone_hour_demand(trips).first().PickUpHour == datetime.datetime(2021, 3, 14, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lines_meet_their_header_without_a_shuffle(spark, workdir):
    names = list(YELLOW.sources.values())
    for k, own in enumerate((names, names[::-1])):
        spark.createDataFrame([tuple(str(names.index(name)) for name in own)], ", ".join(f"`{name}` string" for name in own)).write.option("header", True).csv(f"{workdir}/part={k}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        feed = feeds.read_feed_csv(spark, f"{workdir}/*")
        assert "SortMergeJoin" not in feed._jdf.queryExecution().executedPlan().toString()
        assert [row.asDict() for row in feed.collect()] == [{name.lower(): str(k) for k, name in enumerate(names)}] * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
