"""Jobs over trips as the collecting system received them, each with its time of receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.operators import validate
from tripmill.plans.layers import Layers
from tripmill.plans.loads import LOAD, TripLoads
from tripmill.schema import CANONICAL_COLUMNS, SURVIVOR_ORDER, TRIP_KEY
from tripmill.sources import feeds, sinks, storage

SILVER_VERSIONS = "silver/trip_versions"


def read_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The received trips: ``ReceivedAt``, wall-clock, and the nine canonical text columns."""
    arrivals = spark.read.parquet(feeds.arrivals_path(source_dir))
    return arrivals.select(F.col("received_at").cast("timestamp_ntz").alias("ReceivedAt"), *CANONICAL_COLUMNS)


def receipt_date() -> Column:
    return F.date_format("ReceivedAt", "yyyy-MM-dd")


def load_nightly(arrivals: DataFrame, root: str) -> TripLoads:
    """Load each date's received trips into the layers under ``root``, date by date.

    The trips are first landed by date of receipt, so each load reads its own.
    """
    spark, landed = arrivals.sparkSession, f"{root.rstrip('/')}/bronze/arrivals"
    arrivals.withColumn(LOAD, receipt_date()).write.mode("overwrite").partitionBy(LOAD).parquet(landed)
    trips, loads = spark.read.schema(arrivals.schema.add(LOAD, "string")).parquet(landed), TripLoads(spark, root)
    for row in trips.select(LOAD).distinct().orderBy(LOAD).collect():
        loads.load(trips.where(F.col(LOAD) == row[LOAD]).select(*CANONICAL_COLUMNS), row[LOAD])
    return loads


def nightly_trip_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendors report as it stood after each night's load."""
    loads = load_nightly(read_arrivals(spark, source_dir), storage.fresh_location(spark, "nightly-loads"))
    return loads.vendor_history().select(
        F.col(LOAD).cast("date").alias("LoadDate"), "VendorId", "Trips", "TotalFares", "TotalTips", "AverageFare", "AverageTips")


def load_withdrawal(spark: SparkSession, source_dir: str, load: str = "2021-01-21") -> DataFrame:
    """The deduplicated trips that change when one date's load is taken back."""
    loads = TripLoads(spark, storage.fresh_location(spark, "load-withdrawal"))
    loads.first_fill(read_arrivals(spark, source_dir).withColumn(LOAD, receipt_date()))
    return loads.withdraw(load)


def lateness_profile(arrivals: DataFrame) -> DataFrame:
    """Per pickup date: trips, those received a day late or more, and the hours that 99% and all took.

    Delays are counted by date and whole hour first, so the running count that
    finds the 99th percentile goes over a date's hours, not its trips.
    """
    valid = validate.valid_trips(arrivals, keep=("ReceivedAt",))
    seconds = F.timestamp_diff("SECOND", "PickUpDateTime", "ReceivedAt")
    full_hours = F.when(seconds.isNotNull(), F.ceil(F.greatest(seconds, F.lit(0)) / 3600))
    hours = valid.groupBy(F.to_date("PickUpDateTime").alias("PickUpDate"), full_hours.alias("Hours")).agg(
        F.count(F.lit(1)).alias("Trips"), F.count_if(seconds >= 86400).alias("LateTrips"))
    date = Window.partitionBy("PickUpDate")
    so_far = F.sum("Trips").over(date.orderBy("Hours").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = 100 * so_far >= 99 * F.sum("Trips").over(date)
    return hours.withColumn("Enough", enough).groupBy("PickUpDate").agg(
        F.sum("Trips").alias("Trips"), F.sum("LateTrips").alias("LateTrips"),
        F.min(F.when(F.col("Enough"), F.col("Hours"))).alias("Hours99"), F.max("Hours").alias("HoursAll"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late the valid trips of each pickup date were received."""
    return lateness_profile(read_arrivals(spark, source_dir))


def trip_versions(arrivals: DataFrame) -> DataFrame:
    """Every copy of a trip that was the best received so far, with the time for which it was.

    A trip key that comes up again and again is first reduced to the copies
    that were the best of their day, so no task holds all its copies in order.
    """
    copies = validate.valid_trips(arrivals, keep=("ReceivedAt",)).groupBy(*TRIP_KEY, "ReceivedAt").agg(F.max(F.struct(*SURVIVOR_ORDER)).alias("Copy"))
    by_day = Window.partitionBy(*TRIP_KEY, F.to_date("ReceivedAt")).orderBy("ReceivedAt")
    by_key = Window.partitionBy(*TRIP_KEY).orderBy("ReceivedAt")
    for window in (by_day, by_key):
        best = F.max("Copy").over(window.rowsBetween(Window.unboundedPreceding, -1))
        copies = copies.withColumn("Best", best).where(F.col("Best").isNull() | (F.col("Copy") > F.col("Best"))).drop("Best")
    return copies.select(
        *TRIP_KEY, F.row_number().over(by_key).alias("Version"), *[F.col(f"Copy.{c}").alias(c) for c in CANONICAL_COLUMNS if c not in TRIP_KEY],
        F.col("ReceivedAt").alias("ValidFrom"), F.lead("ReceivedAt").over(by_key).alias("ValidTo"))


def trip_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of all received trips, stored as a Silver dataset and read back."""
    path = Layers(spark, storage.fresh_location(spark, "trip-versions")).path(SILVER_VERSIONS)
    sinks.write_parquet(trip_versions(read_arrivals(spark, source_dir)), path)
    return sinks.read_parquet(spark, path)
