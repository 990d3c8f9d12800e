"""Jobs for dispatchers, over a folder of raw feeds: how many taxis are needed, where and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import demand
from tripmill.plans.flow import TripFlow
from tripmill.plans.layers import Layers
from tripmill.sources import storage


def peak_trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and hour, the largest number of trips under way at the same moment."""
    return demand.peak_trips_in_progress(TripFlow.from_dir(spark, source_dir).deduped)


def zone_next_pickup_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and hour of day, how soon after a drop-off the next trip starts there."""
    layers = Layers(spark, storage.fresh_location(spark, "next-pickup"))
    return demand.next_pickup_waits(layers.silver_dedupe(TripFlow.from_dir(spark, source_dir).valid))


def zone_demand_forecast(spark: SparkSession, source_dir: str, learn_from: dt.date = dt.date(2021, 1, 1),
                         week_start: dt.date = dt.date(2021, 1, 25)) -> DataFrame:
    """Pickups expected per zone and hour of a week, beside those that were counted."""
    return demand.forecast_week(TripFlow.from_dir(spark, source_dir).deduped, learn_from, week_start)
