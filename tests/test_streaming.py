"""Streaming jobs over landed chunks: all layers, and hour counts with late trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import normalise, same_rows
from tests.test_edge_cases import raw_feed
from tripmill.plans.flow import TripFlow
from tripmill.schema import GREEN, YELLOW
from tripmill.streaming.jobs import StreamingFlow, drain, layout_schema, stream_daily_counts_watermark


def _land_chunk(spark, landing, chunk, parity):
    for tag, name in (("Y", "yellow"), ("G", "green")):
        raw = raw_feed(spark, tag)
        part = raw.withColumn("_n", F.monotonically_increasing_id()).where(
            F.pmod(F.col("_n"), F.lit(2)) == parity).drop("_n")
        part.coalesce(1).write.parquet(os.path.join(landing, name, f"chunk-{chunk}"))


def test_streaming_flow_matches_batch(spark, workdir):
    landing = os.path.join(workdir, "landing")
    flow = StreamingFlow(spark, f"{landing}/yellow/chunk-*/*.parquet",
                         f"{landing}/green/chunk-*/*.parquet", os.path.join(workdir, "out"))
    _land_chunk(spark, landing, 0, 0)
    drain(flow.start_bronze() + flow.start_silver() + [flow.start_dedupe()])
    _land_chunk(spark, landing, 1, 1)
    drain(flow.start_bronze() + flow.start_silver() + [flow.start_dedupe()])
    drain(flow.start_dedupe())

    batch = TripFlow(raw_feed(spark, "Y"), raw_feed(spark, "G"))
    layers = flow.layers
    assert layers.read("bronze/yellow").count() == 8 and layers.read("bronze/green").count() == 5
    assert normalise(layers.read("silver/valid").collect()) == normalise(batch.valid.collect())
    assert normalise(layers.read("silver/invalid").collect()) == normalise(batch.invalid.collect())
    assert normalise(flow.loads.deduped().collect()) == normalise(batch.deduped.collect())
    ok, why = same_rows(flow.loads.layers.read("gold/vendors").collect(), batch.vendor_report().collect())
    assert ok, why
    ok, why = same_rows(flow.loads.layers.read("gold/locations").collect(), batch.location_report().collect())
    assert ok, why


def test_hour_counts_with_late_trips(spark, workdir):
    """Late, wrongly dated and untimed trips all count; only those after their hour closed are late."""
    batches = [["2021-01-05 10:10:00"] * 60 + ["2021-01-05 11:00:00"] * 140 + ["2031-01-01 00:00:00", None],
               ["2021-01-05 10:59:59", "2021-01-05 15:00:00", "2021-01-05 15:30:00", None, "2001-01-01 00:00:00"],
               ["2021-01-05 10:00:00", "2021-01-05 14:00:00", "2021-01-05 11:30:00"]]
    flow = StreamingFlow(spark, f"{workdir}/yellow/*/*.parquet", f"{workdir}/green/*/*.parquet", f"{workdir}/out")
    for number, times in enumerate(batches):
        for layout in (YELLOW, GREEN):
            rows = [tuple(time if "pickup" in c else "1" if c == "passenger_count" else None for c in layout.columns) for time in times if layout is YELLOW]
            spark.createDataFrame(rows, layout_schema(layout)).write.parquet(f"{workdir}/{layout.name}/{number}")
        drain(flow.start_hour_counts(allowance_hours=1))
    found = {f"{r.PickUpDate} {r.PickUpHour}": (r.Trips, r.LateTrips) for r in flow.hour_counts().collect()}
    # The first batch reaches 11 o'clock, the second one 15 o'clock.
    assert found == {"2021-01-05 10": (62, 1), "2021-01-05 11": (141, 1), "2021-01-05 14": (1, 0), "2021-01-05 15": (2, 0),
                     "2031-01-01 0": (1, 0), "2001-01-01 0": (1, 1), "None None": (2, 0)}


def test_hour_counts_add_up_to_valid_trips(spark, data_root):
    source = f"{data_root}/sf0.001"
    counts = stream_daily_counts_watermark(spark, source)
    assert counts.columns == ["PickUpDate", "PickUpHour", "Trips", "LateTrips"]
    time = F.col("PickUpDateTime")
    wanted = TripFlow.from_dir(spark, source).valid.groupBy(F.to_date(time), F.hour(time)).count()
    assert normalise(counts.select("PickUpDate", "PickUpHour", "Trips").collect()) == normalise(wanted.collect())
