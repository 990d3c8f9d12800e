"""Partial sums from which both Gold reports are put together.

A sums table holds, for each group of each report, the number of trips and the
exact decimal sum and non-NULL count of each measure. Sums of separate parts of
the trips (say, of each pickup day) add up to those of all trips, so a change
to one part leaves the sums of the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("TotalAmount", "TipAmount", "TripDistance")

# Report group -> the trip column it groups by.
GROUPS = {"vendor": "VendorId", "pickup": "PickUpLocationId", "dropoff": "DropOffLocationId"}


def report_sums(deduped: DataFrame, *parts: str) -> DataFrame:
    """Trips, sums and counts for each group of each report, by the columns ``parts``."""
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("Report"), F.col(c).alias("Id")) for name, c in GROUPS.items()]))
    sums = [f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("Sum", F.sum), ("Count", F.count))]
    return (deduped.select(*parts, *MEASURES, groups.alias("_group")).groupBy(*parts, "_group.Report", "_group.Id")
            .agg(F.count(F.lit(1)).alias("Trips"), *sums))


def _total(measure: str) -> Column:
    return F.sum(f"Sum_{measure}").cast("double")


def _mean(measure: str) -> Column:
    return _total(measure) / F.nullif(F.sum(f"Count_{measure}"), F.lit(0))


def vendor_report(sums: DataFrame) -> DataFrame:
    """The vendors report, with the number of trips, from the sums of all parts."""
    return (sums.where("Report = 'vendor'").groupBy(F.col("Id").alias("VendorId"))
            .agg(F.sum("Trips").alias("Trips"), _total("TotalAmount").alias("TotalFares"), _total("TipAmount").alias("TotalTips"),
                 _mean("TotalAmount").alias("AverageFare"), _mean("TipAmount").alias("AverageTips")))


def location_report(sums: DataFrame) -> DataFrame:
    """The locations report from the sums of all parts; drop-off rows have 0 fares and tips as padding."""
    pickup = F.col("Report") == "pickup"
    report = (sums.where("Report != 'vendor'").groupBy("Report", F.col("Id").alias("LocationId"))
              .agg(_total("TotalAmount").alias("TotalFares"), _total("TipAmount").alias("TotalTips"), _mean("TripDistance").alias("AverageDistance")))
    return report.select(
        "LocationId", F.when(pickup, F.col("TotalFares")).otherwise(0.0).alias("TotalFares"), F.when(pickup, F.col("TotalTips")).otherwise(0.0).alias("TotalTips"),
        "AverageDistance", F.when(pickup, "PickUp").otherwise("DropOff").alias("LocationType"))
