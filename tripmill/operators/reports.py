"""Gold reports over deduplicated trips.

"Fare" means ``TotalAmount`` throughout. Sums are exact decimal sums; means
are that exact sum divided by the number of non-NULL values; both are reported
as double. NULL values are skipped, a group with no values gives NULL, and a
NULL key forms its own group. Every report is a partial-then-final hash
aggregate, so a dominant pickup zone is combined map-side and never lands in
one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.dedupe import null_safe_join_condition
from tripmill.functions import parse


def total(c: str) -> Column:
    """Exact sum of a decimal column, reported as double."""
    return F.sum(c).cast("double")


def mean(c: str) -> Column:
    """Exact decimal sum over the count of non-NULL values, as double."""
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def pickup_stats(deduped: DataFrame) -> DataFrame:
    """Per pickup location: total fares, total tips and mean distance."""
    return (deduped.groupBy("PickUpLocationId")
            .agg(total("TotalAmount").alias("TotalFares"),
                 total("TipAmount").alias("TotalTips"),
                 mean("TripDistance").alias("AverageDistance"))
            .select(F.col("PickUpLocationId").alias("LocationId"), "TotalFares", "TotalTips",
                    "AverageDistance", F.lit("PickUp").alias("LocationType")))


def dropoff_stats(deduped: DataFrame) -> DataFrame:
    """Per drop-off location: mean distance, padded to the location report's shape.

    ``TotalFares`` and ``TotalTips`` are 0.0 padding, not measured values.
    """
    return (deduped.groupBy("DropOffLocationId")
            .agg(mean("TripDistance").alias("AverageDistance"))
            .select(F.col("DropOffLocationId").alias("LocationId"),
                    F.lit(0.0).alias("TotalFares"), F.lit(0.0).alias("TotalTips"),
                    "AverageDistance", F.lit("DropOff").alias("LocationType")))


def location_report(deduped: DataFrame) -> DataFrame:
    """Pickup statistics stacked over drop-off statistics: up to two rows per location."""
    return pickup_stats(deduped).unionByName(dropoff_stats(deduped))


def vendor_report(deduped: DataFrame) -> DataFrame:
    """Per vendor: total and mean fares and tips."""
    return (deduped.groupBy("VendorId")
            .agg(total("TotalAmount").alias("TotalFares"),
                 total("TipAmount").alias("TotalTips"),
                 mean("TotalAmount").alias("AverageFare"),
                 mean("TipAmount").alias("AverageTips")))


def vendor_location_report(deduped: DataFrame) -> DataFrame:
    """Per vendor and pickup location: trips, total fares and total tips."""
    return (deduped.groupBy("VendorId", "PickUpLocationId")
            .agg(F.count(F.lit(1)).alias("Trips"),
                 total("TotalAmount").alias("TotalFares"),
                 total("TipAmount").alias("TotalTips")))


def location_pair_stats(deduped: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone pair: trips, total fares and mean distance."""
    return (deduped.groupBy("PickUpLocationId", "DropOffLocationId")
            .agg(F.count(F.lit(1)).alias("Trips"),
                 total("TotalAmount").alias("TotalFares"),
                 mean("TripDistance").alias("AverageDistance")))


def daily_vendor_report(deduped: DataFrame) -> DataFrame:
    """The vendor report per wall-clock pickup date (NULL times form their own date)."""
    return (deduped.groupBy(F.to_date("PickUpDateTime").alias("PickUpDate"), "VendorId")
            .agg(F.count(F.lit(1)).alias("Trips"),
                 total("TotalAmount").alias("TotalFares"),
                 total("TipAmount").alias("TotalTips"),
                 mean("TotalAmount").alias("AverageFare"),
                 mean("TipAmount").alias("AverageTips")))


def zone_hour_demand(deduped: DataFrame) -> DataFrame:
    """Per pickup zone and wall-clock pickup hour: trips, total fares and mean distance.

    The hour is the pickup time truncated to the hour, with no zone
    conversion; NULL zones and NULL times form their own groups. A zone that
    holds a large share of all trips is absorbed by the partial aggregate
    before the shuffle.
    """
    time = F.col("PickUpDateTime")
    hour = time - F.make_dt_interval(mins=F.minute(time), secs=F.second(time))
    return (deduped.groupBy("PickUpLocationId", hour.alias("PickUpHour"))
            .agg(F.count(F.lit(1)).alias("Trips"),
                 total("TotalAmount").alias("TotalFares"),
                 mean("TripDistance").alias("AverageDistance")))


def top_pickup_zones_by_fares(pickups: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup locations with the largest total fares, ranked 1..n.

    Ties go to the smaller location id; NULL fares and the NULL location are
    left out. The top-k runs as a per-partition heap merged once
    (``TakeOrderedAndProject``), so only ``n`` rows per task move.
    """
    order = [F.col("TotalFares").desc(), F.col("LocationId").asc()]
    top = (pickups.where(F.col("TotalFares").isNotNull() & F.col("LocationId").isNotNull())
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "LocationId", "TotalFares", "TotalTips", "AverageDistance")


def hot_zone_share(merged: DataFrame, deduped: DataFrame) -> DataFrame:
    """Raw and deduplicated trips per pickup location, and each zone's share.

    Raw rows count under their parsed location id (NULL text under NULL);
    rows whose id text does not parse are not counted. ``share`` is the
    zone's deduplicated trips over all deduplicated trips, the total coming
    from a scalar subquery rather than a join.
    """
    raw = (merged.where(parse.parses("PickUpLocationId"))
           .groupBy(parse.parse_integer("PickUpLocationId").alias("PickUpLocationId"))
           .agg(F.count(F.lit(1)).alias("raw_trips")))
    dedup = deduped.groupBy("PickUpLocationId").agg(F.count(F.lit(1)).alias("dedup_trips"))
    all_dedup = deduped.agg(F.count(F.lit(1))).scalar()
    r, d = raw.alias("r"), dedup.alias("d")
    joined = r.join(d, null_safe_join_condition(r, d, ["PickUpLocationId"]), "full")
    trips = F.coalesce(F.col("d.dedup_trips"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("r.PickUpLocationId"), F.col("d.PickUpLocationId")).alias("PickUpLocationId"),
        F.coalesce(F.col("r.raw_trips"), F.lit(0)).cast("long").alias("raw_trips"),
        trips.alias("dedup_trips"),
        (trips / F.nullif(all_dedup, F.lit(0))).cast("double").alias("share"))
