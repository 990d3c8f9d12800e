"""File handling, error cases and reruns of the stored-layer flow."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tripmill.operators import conform
from tripmill.plans.flow import TripFlow
from tripmill.plans.layers import ALL_DATASETS, Layers, full_refresh
from tripmill.schema import GREEN, YELLOW
from tripmill.sources import feeds, sinks


def write_text(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_read_skips_blank_pads_short_drops_long(spark, workdir):
    path = os.path.join(workdir, "y.csv")
    header = ",".join(YELLOW.columns)
    full = "2,2021-01-05 10:00:00,2021-01-05 10:10:00,1,1.00,1,N,10,20,1,5,0,0.5,1.00,0,0.3,7.00,2.5"
    write_text(path, "\n".join([header, full, "", "2,2021-01-05 10:00:00", full + ",extra,more"]) + "\n")
    df = feeds.read_feed_csv(spark, path)
    rows = df.collect()
    assert df.columns == list(YELLOW.columns)
    assert all(f.dataType.simpleString() == "string" for f in df.schema)
    assert len(rows) == 3
    assert rows[1].passenger_count is None and rows[1].congestion_surcharge is None
    assert rows[2].congestion_surcharge == "2.5"


def test_header_only_feeds_give_empty_layers_with_schemas(spark, workdir):
    y, g = os.path.join(workdir, "y.csv"), os.path.join(workdir, "g.csv")
    write_text(y, ",".join(YELLOW.columns) + "\n")
    write_text(g, ",".join(GREEN.columns) + "\n")
    manifest = full_refresh(spark, y, g, os.path.join(workdir, "out"))
    assert {r.dataset: r.row_count for r in manifest.collect()} == {d: 0 for d in ALL_DATASETS}
    layers = Layers(spark, os.path.join(workdir, "out"))
    assert layers.read("gold/vendors").columns == [
        "VendorId", "TotalFares", "TotalTips", "AverageFare", "AverageTips"]


def test_unknown_feed_tag_is_an_error(spark):
    df = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in YELLOW.columns))
    for tag in ("X", "y", None):
        with pytest.raises(ValueError):
            conform.conform_feed(df, tag)


def test_green_given_as_yellow_names_missing_columns(spark):
    green = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in GREEN.columns))
    with pytest.raises(ValueError, match="tpep_dropoff_datetime.*tpep_pickup_datetime"):
        conform.conform_feed(green, "Y")


def test_conform_matches_names_ignoring_case(spark):
    upper = spark.createDataFrame([tuple("x" for _ in YELLOW.columns)],
                                  ", ".join(f"`{c.upper()}` string" for c in YELLOW.columns))
    assert conform.conform_feed(upper, "Y").count() == 1


def test_union_of_different_columns_fails(spark):
    a = spark.createDataFrame([("1",)], "a string")
    b = spark.createDataFrame([("1",)], "b string")
    with pytest.raises(AnalysisException):
        conform.merge_feeds(a, b).collect()


def test_missing_input_fails_before_anything_is_replaced(spark, workdir, data_root):
    out = os.path.join(workdir, "out")
    src = f"{data_root}/sf0.001"
    full_refresh(spark, feeds.feed_path(src, YELLOW), feeds.feed_path(src, GREEN), out, fmt="parquet")
    before = Layers(spark, out).manifest(ALL_DATASETS).collect()
    with pytest.raises(AnalysisException):
        full_refresh(spark, feeds.feed_path(src, YELLOW), os.path.join(workdir, "absent"), out,
                     fmt="parquet")
    assert Layers(spark, out).manifest(ALL_DATASETS).collect() == before


def test_second_run_same_rows_and_unrelated_files_untouched(spark, workdir, data_root):
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    write_text(os.path.join(out, "keep.txt"), "mine")
    os.makedirs(os.path.join(out, "silver"))
    write_text(os.path.join(out, "silver", "notes.txt"), "also mine")
    src = f"{data_root}/sf0.001"
    args = (feeds.feed_path(src, YELLOW), feeds.feed_path(src, GREEN), out)
    first = sorted(full_refresh(spark, *args, fmt="parquet").collect())
    deduped_first = sorted(Layers(spark, out).read("silver/deduped").collect())
    second = sorted(full_refresh(spark, *args, fmt="parquet").collect())
    assert first == second
    assert sorted(Layers(spark, out).read("silver/deduped").collect()) == deduped_first
    assert open(os.path.join(out, "keep.txt")).read() == "mine"
    assert open(os.path.join(out, "silver", "notes.txt")).read() == "also mine"


def test_write_without_overwrite_refuses_existing_path(spark, workdir):
    path = os.path.join(workdir, "p")
    df = spark.createDataFrame([("a",)], "x string")
    sinks.write_parquet(df, path)
    with pytest.raises(AnalysisException):
        sinks.write_parquet(df, path)


def test_csv_roundtrip_keeps_nulls_and_spaces(spark, workdir):
    path = os.path.join(workdir, "c")
    # made-up text: a line break, quotes, a comma, an empty value and outer spaces
    df = spark.createDataFrame([(" 1", None), ("x", "2"), ("a\nb", 'q,"r"'), ("", None)],
                               "a string, b string")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_flow_reads_csv_feeds(spark, workdir, data_root):
    src = f"{data_root}/sf0.001"
    flow = TripFlow.from_dir(spark, src)
    y, g = os.path.join(workdir, "y"), os.path.join(workdir, "g")
    sinks.write_csv(flow.yellow, y)
    sinks.write_csv(flow.green, g)
    from_csv = TripFlow.from_paths(spark, y, g, fmt="csv")
    assert sorted(from_csv.vendor_report().collect()) == sorted(flow.vendor_report().collect())
