"""Ready-to-run jobs over a source folder of raw feeds.

Each function takes a session and a folder holding ``yellow_tripdata``,
``green_tripdata`` (raw feeds as text columns) and ``feed_lines`` (raw CSV
lines) as Parquet, and returns a DataFrame. Jobs that store layers write them
under a fresh folder below the session's shared checkpoint folder and return
what was read back from storage, so the result is exactly what a reader of
that layer sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators import dedupe as dedupe_ops
from tripmill.operators import profiling, reports, validate
from tripmill.plans.flow import TripFlow
from tripmill.plans.layers import (GOLD_LOCATIONS, GOLD_VENDORS, SILVER_INVALID, SILVER_VALID,
                                   Layers, full_refresh_from_dir)
from tripmill.schema import GREEN_COLUMNS, TRIP_KEY, VENDORS_SCHEMA, YELLOW_COLUMNS
from tripmill.sources import csv_lines, feeds, sinks, storage


def _flow(spark: SparkSession, source_dir: str) -> TripFlow:
    return TripFlow.from_dir(spark, source_dir)


def _layers(spark: SparkSession, purpose: str) -> Layers:
    return Layers(spark, storage.fresh_location(spark, purpose))


# Conform and merge -----------------------------------------------------------------

def conform_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow raw rows on the nine canonical text columns."""
    return _flow(spark, source_dir).conformed_yellow


def conform_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green raw rows on the nine canonical text columns."""
    return _flow(spark, source_dir).conformed_green


def silver_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both feeds conformed and stacked, stored as the Silver merged table and read back."""
    flow = _flow(spark, source_dir)
    return _layers(spark, "silver-conform").silver_conform(flow.yellow, flow.green)


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every merged row typed, NULL where text does not parse, with ``parse_ok``."""
    return validate.cast_trips(_flow(spark, source_dir).merged)


# Validate ---------------------------------------------------------------------------

def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid typed trips with the vendor default, stored as Silver Parquet and read back."""
    layers = _layers(spark, "valid-trips")
    sinks.write_parquet(_flow(spark, source_dir).valid, layers.path(SILVER_VALID), mode="overwrite")
    return layers.read(SILVER_VALID)


def invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined trips as original text, stored as headed CSV and read back."""
    layers = _layers(spark, "invalid-trips")
    sinks.write_csv(_flow(spark, source_dir).invalid, layers.path(SILVER_INVALID), mode="overwrite")
    return layers.read(SILVER_INVALID)


def silver_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the valid and invalid tables; manifest of both."""
    layers = _layers(spark, "silver-validate")
    layers.silver_validate(_flow(spark, source_dir).merged)
    return layers.manifest([SILVER_VALID, SILVER_INVALID])


def invalid_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid trips counted by the first rule they fail."""
    return validate.invalid_reason_counts(_flow(spark, source_dir).invalid)


def field_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and unparseable counts per canonical column of the merged rows."""
    return validate.field_parse_failures(_flow(spark, source_dir).merged)


# Deduplicate ------------------------------------------------------------------------

def silver_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated valid trips, stored as Silver Parquet and read back."""
    return _layers(spark, "silver-dedupe").silver_dedupe(_flow(spark, source_dir).valid)


def dedupe_discards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid rows deduplication removes, taken from the stored valid table."""
    return dedupe_ops.dedupe_discards(valid_trips(spark, source_dir))


def duplicate_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys held by more than one valid row."""
    return dedupe_ops.duplicate_key_profile(_flow(spark, source_dir).valid_tagged)


def duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of duplication among valid trips."""
    return dedupe_ops.duplicate_summary(dedupe_ops.duplicate_key_profile(_flow(spark, source_dir).valid_tagged))


# Gold -------------------------------------------------------------------------------

def pickup_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup location: total fares, total tips and mean distance of deduplicated trips."""
    return _flow(spark, source_dir).pickup_stats()


def dropoff_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drop-off location: mean distance, padded to the locations report's shape."""
    return _flow(spark, source_dir).dropoff_stats()


def _gold_from_stored_dedupe(spark: SparkSession, source_dir: str, purpose: str,
                             datasets=(GOLD_LOCATIONS, GOLD_VENDORS)) -> Layers:
    layers = _layers(spark, purpose)
    deduped = layers.silver_dedupe(_flow(spark, source_dir).valid)
    layers.gold_publish(deduped, datasets)
    return layers


def location_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold locations report built from the stored deduplicated table, read back from CSV."""
    layers = _gold_from_stored_dedupe(spark, source_dir, "location-report", [GOLD_LOCATIONS])
    return layers.read(GOLD_LOCATIONS)


def vendor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold vendors report built from the stored deduplicated table, read back from CSV."""
    layers = _gold_from_stored_dedupe(spark, source_dir, "vendor-report", [GOLD_VENDORS])
    return layers.read(GOLD_VENDORS)


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the deduplicated table, build both Gold CSV reports from it; manifest."""
    layers = _gold_from_stored_dedupe(spark, source_dir, "gold-publish")
    return layers.manifest([GOLD_LOCATIONS, GOLD_VENDORS])


def vendor_location_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, total fares and total tips per vendor and pickup location."""
    return reports.vendor_location_report(_flow(spark, source_dir).deduped)


def location_pair_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, total fares and mean distance per pickup and drop-off zone pair."""
    return reports.location_pair_stats(_flow(spark, source_dir).deduped)


def daily_vendor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendors report per wall-clock pickup date."""
    return reports.daily_vendor_report(_flow(spark, source_dir).deduped)


def zone_hour_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, fares and mean distance per pickup zone and pickup hour."""
    return reports.zone_hour_demand(_flow(spark, source_dir).deduped)


def top_pickup_zones_by_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup locations with the largest total fares, ranked."""
    return reports.top_pickup_zones_by_fares(_flow(spark, source_dir).pickup_stats())


def hot_zone_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and deduplicated trips per pickup location and each zone's share, exposing skew."""
    flow = _flow(spark, source_dir)
    return reports.hot_zone_share(flow.merged, flow.deduped)


# Bronze and whole-flow jobs ---------------------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both raw feeds as Bronze Parquet, text unchanged; manifest."""
    flow = _flow(spark, source_dir)
    return _layers(spark, "bronze-ingest").bronze_ingest(flow.yellow, flow.green)


def trip_etl_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole Bronze, Silver and Gold flow under a fresh root; eight-row manifest."""
    return full_refresh_from_dir(spark, source_dir, storage.fresh_location(spark, "full-refresh"))


# Profiling --------------------------------------------------------------------------

def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw feeds, valid and invalid trips and both Gold reports."""
    return _flow(spark, source_dir).stage_counts()


def passenger_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw passenger-count text before validation, so zero, NULL and junk show."""
    return profiling.frequency(_flow(spark, source_dir).merged, "PassengerCount")


def vendor_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows per vendor after the default, before deduplication."""
    return profiling.frequency(_flow(spark, source_dir).valid, "VendorId")


def _conformed_feeds(flow: TripFlow) -> list[tuple[str, DataFrame]]:
    return [("yellow", flow.conformed_yellow), ("green", flow.conformed_green)]


def sample_trips(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """Bernoulli 10% sample of each conformed feed."""
    return profiling.sample_feeds(_conformed_feeds(_flow(spark, source_dir)), 0.1, seed)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten rows of each conformed feed."""
    return profiling.preview_feeds(_conformed_feeds(_flow(spark, source_dir)), 10)


def discovery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage counts and value frequencies stacked into one table; writes nothing."""
    flow = _flow(spark, source_dir)
    return profiling.discovery_profile(flow.merged_tagged, _conformed_feeds(flow)).profile


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every raw column of both feeds, with each feed's row count."""
    flow = _flow(spark, source_dir)
    return profiling.raw_null_profile([("yellow", flow.yellow), ("green", flow.green)])


def feed_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw feed's column set checked against its layout, with its row count."""
    flow = _flow(spark, source_dir)
    return (profiling.feed_contract_check("yellow", flow.yellow, YELLOW_COLUMNS)
            .unionByName(profiling.feed_contract_check("green", flow.green, GREEN_COLUMNS)))


def out_of_period_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated trips picked up outside January 2021, with whole days off the month."""
    return profiling.out_of_period_trips(_flow(spark, source_dir).deduped)


def suspicious_trip_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips that look wrong: negative totals, bad times, missing zones, extreme distances."""
    return profiling.suspicious_trip_flags(_flow(spark, source_dir).deduped)


def approx_distinct_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct trip keys among valid trips, with the exact row count."""
    return profiling.approx_distinct_keys(_flow(spark, source_dir).valid)


def approx_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile distance per pickup location."""
    return profiling.approx_distance_quantiles(_flow(spark, source_dir).deduped)


def sampled_vendor_estimate(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """Vendor trip, fare and tip totals estimated from a 10% Bernoulli sample."""
    return profiling.sampled_vendor_estimate(_flow(spark, source_dir).deduped, 0.1, seed)


def gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-checks between the stored layers, each as expected versus actual.

    The Silver tables are stored once under a fresh root and every check reads
    them back, so each figure comes from the layer a consumer would read.
    """
    flow = _flow(spark, source_dir)
    layers = _layers(spark, "gold-reconciliation")
    valid, invalid = layers.silver_validate(flow.merged)
    deduped = layers.silver_dedupe(valid)

    def scalar(df: DataFrame, agg):
        return df.agg(agg).scalar()

    count = F.count(F.lit(1))
    pickups, vendors = reports.pickup_stats(deduped), reports.vendor_report(deduped)
    return profiling.reconciliation(spark, [
        ("split_complete", scalar(flow.merged, count), scalar(valid, count) + scalar(invalid, count)),
        ("dedupe_within_valid", scalar(valid.select(*TRIP_KEY).distinct(), count), scalar(deduped, count)),
        ("fares_agree", scalar(pickups, F.sum("TotalFares")), scalar(vendors, F.sum("TotalFares"))),
        ("tips_agree", scalar(pickups, F.sum("TotalTips")), scalar(vendors, F.sum("TotalTips"))),
    ])


# Sinks ------------------------------------------------------------------------------

def parquet_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows written to a new Parquet dataset and read back with the stored schema."""
    path = storage.fresh_location(spark, "parquet-roundtrip")
    sinks.write_parquet(_flow(spark, source_dir).merged, path, mode="errorifexists")
    return sinks.read_parquet(spark, path)


def csv_sink_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor report written as headed CSV and read back with its schema."""
    path = storage.fresh_location(spark, "csv-roundtrip")
    sinks.write_csv(_flow(spark, source_dir).vendor_report(), path, mode="errorifexists")
    return sinks.read_csv(spark, path, VENDORS_SCHEMA)


def layer_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store yellow rows at a path, replace them with the merged rows; read back."""
    flow = _flow(spark, source_dir)
    path = storage.fresh_location(spark, "layer-overwrite")
    sinks.write_parquet(flow.conformed_yellow, path, mode="errorifexists")
    sinks.write_parquet(flow.merged, path, mode="overwrite")
    return sinks.read_parquet(spark, path)



# Raw CSV lines of separate feed files --------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(feeds.feed_lines_path(source_dir))


def csv_feed_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every raw file in long form: one row per header column."""
    return csv_lines.parse_long(_lines(spark, source_dir))


def csv_layout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw file: detected layout and counts of data, blank, short and long lines."""
    return csv_lines.layout_audit(_lines(spark, source_dir))


def csv_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines whose field count differs from their file's header."""
    return csv_lines.malformed_lines(_lines(spark, source_dir))


def feed_lines_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every raw file, parsed by its own header, on the canonical text columns."""
    return csv_lines.conform_lines(_lines(spark, source_dir))
