"""Profiling and audit views: counts, frequencies, samples, flags and checks.

All of them are aggregates or filters that Spark evaluates in parallel.
Several counts are gathered in one pass with ``count_if`` and then unpivoted,
instead of running one job per number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import parse
from tripmill.schema import DEFAULT_VENDOR, TRIP_KEY


def _stack(df: DataFrame, rows: Sequence[tuple[str, Column]], label: str, value: str) -> DataFrame:
    """Unpivot one-row ``df`` into ``(label, value)`` rows, one per ``rows`` entry."""
    exploded = F.explode(F.array(*[
        F.struct(F.lit(name).alias(label), expr.alias(value)) for name, expr in rows
    ])).alias("r")
    return df.select(exploded).select("r.*")


def row_count(df: DataFrame, label: str, label_col: str = "Stage",
              count_col: str = "RowCount") -> DataFrame:
    """One row: ``label`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(label).alias(label_col), F.col(count_col))


def frequency(df: DataFrame, column: str, count_col: str = "RowCount") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL its own value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def stage_counts(merged: DataFrame) -> DataFrame:
    """Row counts of the raw feeds, valid and invalid trips and both Gold reports.

    ``merged`` has the canonical text columns and ``Feed``. Vendor and pickup
    zone belong to the trip key, so deduplication never removes the last row of
    a report's group: all counts come from one pass over the merged rows.
    ``locations`` counts pickup rows only.
    """
    ok = parse.is_valid()
    vendor = F.coalesce(parse.parse_column("VendorId"), F.lit(DEFAULT_VENDOR))
    zone = parse.parse_column("PickUpLocationId")
    judged = merged.select("Feed", ok.alias("ok"), F.struct(zone).alias("zone"), vendor.alias("vendor"))
    counts = judged.groupBy("Feed", "ok", "zone", "vendor").agg(F.count(F.lit(1)).alias("n"))

    def rows(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))

    wide = counts.agg(
        rows(F.col("Feed") == "Y").alias("yellow"), rows(F.col("Feed") == "G").alias("green"),
        rows(F.col("ok")).alias("valid"), rows(~F.col("ok")).alias("invalid"),
        F.count_distinct(F.when(F.col("ok"), F.col("zone"))).alias("locations"),
        F.count_distinct(F.when(F.col("ok"), F.col("vendor"))).alias("vendors"))
    stages = ("yellow", "green", "valid", "invalid", "locations", "vendors")
    return _stack(wide, [(s, F.col(s)) for s in stages], "Stage", "RowCount")


def sample_feeds(feeds: Sequence[tuple[str, DataFrame]], fraction: float = 0.1,
                 seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of each labelled feed: every row kept with ``fraction``."""
    parts = [df.sample(withReplacement=False, fraction=fraction, seed=seed)
             .select(F.lit(label).alias("Feed"), "*") for label, df in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_feeds(feeds: Sequence[tuple[str, DataFrame]], n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each labelled feed; only as many rows as needed are read."""
    parts = [df.limit(n).select(F.lit(label).alias("Feed"), "*") for label, df in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_null_profile(feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """NULL count of every raw column of each feed, with the feed's row count."""
    out = None
    for label, df in feeds:
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                        for i, c in enumerate(df.columns)])
        part = wide.select(
            F.lit(label).alias("feed"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                                for i, c in enumerate(df.columns)])).alias("r"),
            F.col("__rows").alias("total_rows"),
        ).select("feed", "r.column_name", "r.null_rows", "total_rows")
        out = part if out is None else out.unionByName(part)
    return out


def feed_contract_check(label: str, df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row: does the feed's column set equal ``expected`` (order ignored), and its row count.

    Names are compared exactly. The column lists come from the schema; only
    the row count reads data.
    """
    actual = set(df.columns)
    missing = sorted(set(expected) - actual)
    extra = sorted(actual - set(expected))

    def names(values: list[str]) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias("feed"),
        F.lit(not missing and not extra).alias("columns_match"),
        names(missing).alias("missing_columns"),
        names(extra).alias("extra_columns"),
        "row_count")


@dataclass
class DiscoveryProfile:
    """The profile table plus the samples and previews that go with it."""

    profile: DataFrame
    samples: DataFrame
    previews: DataFrame


def discovery_profile(merged: DataFrame, conformed: Sequence[tuple[str, DataFrame]], fraction: float = 0.1,
                      seed: int | None = None) -> DiscoveryProfile:
    """Stage counts and value frequencies stacked as ``(Stage, ColumnName, Value, RowCount)``.

    ``merged`` has the canonical text columns and ``Feed``; one pass over it
    gives the whole profile. Stage rows carry NULL ``ColumnName`` and
    ``Value`` and count what :func:`stage_counts` does. Passenger counts are
    the raw merged text before validation; vendors are the typed valid
    vendors, as decimal text, after the default and before deduplication.
    Nothing is written.
    """
    vendor = F.coalesce(parse.parse_column("VendorId"), F.lit(DEFAULT_VENDOR)).cast("string")
    zone = parse.parse_column("PickUpLocationId").cast("string")
    rows = merged.select("Feed", "PassengerCount", parse.is_valid().alias("ok"), zone.alias("zone"), vendor.alias("vendor"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))

    def entry(stage: Column | str, column: str | None = None, value: str | None = None, group: str | None = None) -> Column:
        """A count that the rows belong to; with ``group``, it counts that column's values instead of rows."""
        text = F.lit(None).cast("string")
        return F.struct((F.lit(stage) if isinstance(stage, str) else stage).alias("Stage"), F.lit(column).cast("string").alias("ColumnName"),
                        (F.col(value) if value else text).alias("Value"), (F.col(group) if group else text).alias("Group"), F.lit(bool(group)).alias("Grouped"))

    every = F.array(entry(F.when(F.col("Feed") == "Y", "yellow").otherwise("green")), entry(F.when(F.col("ok"), "valid").otherwise("invalid")),
                    entry("merged", "PassengerCount", "PassengerCount"))
    valid = F.array(entry("valid", "VendorId", "vendor"), entry("locations", group="zone"), entry("vendors", group="vendor"))
    counted = rows.select("n", F.explode(F.when(F.col("ok"), F.concat(every, valid)).otherwise(every)).alias("entry"))
    counted = counted.groupBy("entry").agg(F.sum("n").alias("n")).select("entry.*", "n")
    counted = counted.select("Stage", "ColumnName", "Value", F.when(F.col("Grouped"), 1).otherwise(F.col("n")).alias("n"))
    stages = F.explode(F.array(*map(F.lit, ("yellow", "green", "valid", "invalid", "locations", "vendors"))))
    text = F.lit(None).cast("string")
    none = merged.sparkSession.range(1).select(stages.alias("Stage"), text.alias("ColumnName"), text.alias("Value"), F.lit(0).cast("long").alias("n"))
    profile = counted.unionByName(none).groupBy("Stage", "ColumnName", "Value").agg(F.sum("n").alias("RowCount"))
    samples = sample_feeds(conformed, fraction, seed)
    previews = preview_feeds([(label, samples.where(F.col("Feed") == label).drop("Feed"))
                              for label, _ in conformed])
    return DiscoveryProfile(profile, samples, previews)


def out_of_period_trips(deduped: DataFrame, start: str = "2021-01-01 00:00:00",
                        end: str = "2021-02-01 00:00:00") -> DataFrame:
    """Trips picked up before ``start`` or at/after ``end``, with whole days off the period."""
    t = F.col("PickUpDateTime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    seconds = F.when(t < lo, F.timestamp_diff("SECOND", t, lo)).otherwise(
        F.timestamp_diff("SECOND", hi, t))
    return (deduped.where((t < lo) | (t >= hi))
            .withColumn("days_off", F.floor(seconds / 86400).cast("int")))


def suspicious_trip_flags(deduped: DataFrame, max_distance: float = 1000.0) -> DataFrame:
    """Valid trips that look wrong, with one flag per symptom; unflagged trips are left out."""
    flags = [
        F.coalesce(F.col("TotalAmount") < 0, F.lit(False)).alias("negative_total"),
        (~F.coalesce(F.col("DropOffDateTime") > F.col("PickUpDateTime"), F.lit(False))).alias("bad_times"),
        (F.col("PickUpLocationId").isNull() | F.col("DropOffLocationId").isNull()).alias("missing_zone"),
        F.coalesce(F.col("TripDistance") > max_distance, F.lit(False)).alias("extreme_distance"),
    ]
    flagged = deduped.select(*TRIP_KEY, *flags)
    return flagged.where(F.col("negative_total") | F.col("bad_times") | F.col("missing_zone")
                         | F.col("extreme_distance"))


def approx_distinct_keys(valid: DataFrame, key: Sequence[str] = TRIP_KEY,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip keys (NULL equal to NULL) and the exact row count.

    The key is hashed as one struct, so a NULL field still distinguishes keys.
    Each task keeps a fixed-size sketch, whatever the data size.
    """
    return valid.agg(
        F.approx_count_distinct(F.struct(*key), rsd).cast("long").alias("approx_keys"),
        F.count(F.lit(1)).alias("valid_rows"))


def approx_distance_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile distance per pickup location.

    Rank error is at most ``1/accuracy`` of the group size; groups are
    summarised by mergeable sketches, so a dominant zone costs no more than
    any other. Groups with no distance are left out.
    """
    q = F.percentile_approx("TripDistance", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (deduped.groupBy("PickUpLocationId")
            .agg(F.count("TripDistance").alias("Trips"), q.alias("_q"))
            .where(F.col("Trips") > 0)
            .select("PickUpLocationId", "Trips",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def sampled_vendor_estimate(deduped: DataFrame, fraction: float = 0.1,
                            seed: int | None = None) -> DataFrame:
    """Vendor fare and tip totals estimated from a Bernoulli sample.

    Horvitz-Thompson estimates: a sampled sum divided by ``fraction``. The
    standard error of the fare estimate is ``sqrt((1 - p) * sum(x^2)) / p``.
    """
    p = float(fraction)
    fares = F.col("TotalAmount").cast("double")
    tips = F.col("TipAmount").cast("double")
    return (deduped.sample(withReplacement=False, fraction=p, seed=seed)
            .groupBy("VendorId")
            .agg(F.count(F.lit(1)).alias("SampledTrips"),
                 F.sum(fares).alias("_fares"), F.sum(fares * fares).alias("_fares2"),
                 F.sum(tips).alias("_tips"))
            .select("VendorId", "SampledTrips",
                    (F.col("SampledTrips") / p).alias("EstimatedTrips"),
                    (F.col("_fares") / p).alias("EstimatedTotalFares"),
                    (F.sqrt(F.col("_fares2") * (1 - p)) / p).alias("FaresStdError"),
                    (F.col("_tips") / p).alias("EstimatedTotalTips"),
                    F.lit(p).alias("SampleFraction")))


def reconciliation(spark: SparkSession, checks: Sequence[tuple[str, Column, Column]],
                   tolerance: float = 1e-9) -> DataFrame:
    """One row per named check of ``(expected, actual)`` scalar columns.

    ``passed`` is TRUE when the two agree within ``tolerance``, relative.
    Each scalar is a subquery, so no intermediate number passes through the
    driver.
    """
    rows = []
    for name, expected, actual in checks:
        e, a = expected.cast("double"), actual.cast("double")
        ok = F.coalesce(
            F.abs(e - a) <= F.lit(tolerance) * F.greatest(F.abs(e), F.abs(a), F.lit(1e-300)),
            e.isNull() & a.isNull())
        rows.append(F.struct(F.lit(name).alias("check"), e.alias("expected"),
                             a.alias("actual"), ok.alias("passed")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
