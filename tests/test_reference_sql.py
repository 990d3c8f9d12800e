"""Each job equals its DuckDB reference statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import duck_rows, same_rows
from tripmill.plans import arrivals, arrivals_sql, dispatch, dispatch_sql, quarantine
from tripmill.plans import queries as q
from tripmill.plans import reference_sql as sql

CASES = {
    "conform_yellow": (q.conform_yellow, sql.CONFORM_YELLOW_SQL),
    "conform_green": (q.conform_green, sql.CONFORM_GREEN_SQL),
    "silver_conform": (q.silver_conform, sql.MERGED_TRIPS_SQL),
    "cast_columns": (q.cast_columns, sql.CAST_COLUMNS_SQL),
    "valid_trips": (q.valid_trips, sql.VALID_TRIPS_SQL),
    "invalid_trips": (q.invalid_trips, sql.INVALID_TRIPS_SQL),
    "silver_validate": (q.silver_validate, sql.SILVER_VALIDATE_SQL),
    "invalid_reason_counts": (q.invalid_reason_counts, sql.INVALID_REASON_COUNTS_SQL),
    "field_parse_failures": (q.field_parse_failures, sql.FIELD_PARSE_FAILURES_SQL),
    "silver_dedupe": (q.silver_dedupe, sql.DEDUPED_TRIPS_SQL),
    "dedupe_discards": (q.dedupe_discards, sql.DEDUPE_DISCARDS_SQL),
    "duplicate_key_profile": (q.duplicate_key_profile, sql.DUPLICATE_KEY_PROFILE_SQL),
    "duplicate_summary": (q.duplicate_summary, sql.DUPLICATE_SUMMARY_SQL),
    "pickup_stats": (q.pickup_stats, sql.PICKUP_STATS_SQL),
    "dropoff_stats": (q.dropoff_stats, sql.DROPOFF_STATS_SQL),
    "location_report": (q.location_report, sql.LOCATION_REPORT_SQL),
    "vendor_report": (q.vendor_report, sql.VENDOR_REPORT_SQL),
    "gold_publish": (q.gold_publish, sql.GOLD_PUBLISH_SQL),
    "vendor_location_report": (q.vendor_location_report, sql.VENDOR_LOCATION_REPORT_SQL),
    "location_pair_stats": (q.location_pair_stats, sql.LOCATION_PAIR_STATS_SQL),
    "daily_vendor_report": (q.daily_vendor_report, sql.DAILY_VENDOR_REPORT_SQL),
    "top_pickup_zones_by_fares": (q.top_pickup_zones_by_fares, sql.TOP_PICKUP_ZONES_BY_FARES_SQL),
    "zone_hour_demand": (q.zone_hour_demand, sql.ZONE_HOUR_DEMAND_SQL),
    "hot_zone_share": (q.hot_zone_share, sql.HOT_ZONE_SHARE_SQL),
    "bronze_ingest": (q.bronze_ingest, sql.BRONZE_INGEST_SQL),
    "trip_etl_full_refresh": (q.trip_etl_full_refresh, sql.TRIP_ETL_MANIFEST_SQL),
    "stage_counts": (q.stage_counts, sql.STAGE_COUNTS_SQL),
    "passenger_frequency": (q.passenger_frequency, sql.PASSENGER_FREQUENCY_SQL),
    "vendor_frequency": (q.vendor_frequency, sql.VENDOR_FREQUENCY_SQL),
    "discovery_profile": (q.discovery_profile, sql.DISCOVERY_PROFILE_SQL),
    "raw_null_profile": (q.raw_null_profile, sql.RAW_NULL_PROFILE_SQL),
    "feed_contract_check": (q.feed_contract_check, sql.FEED_CONTRACT_CHECK_SQL),
    "out_of_period_trips": (q.out_of_period_trips, sql.OUT_OF_PERIOD_TRIPS_SQL),
    "suspicious_trip_flags": (q.suspicious_trip_flags, sql.SUSPICIOUS_TRIP_FLAGS_SQL),
    "gold_reconciliation": (q.gold_reconciliation, sql.GOLD_RECONCILIATION_SQL),
    "parquet_roundtrip": (q.parquet_roundtrip, sql.MERGED_TRIPS_SQL),
    "layer_overwrite": (q.layer_overwrite, sql.MERGED_TRIPS_SQL),
    "csv_sink_roundtrip": (q.csv_sink_roundtrip, sql.VENDOR_REPORT_SQL),
    "csv_feed_parse": (q.csv_feed_parse, sql.CSV_FEED_PARSE_SQL),
    "csv_layout_audit": (q.csv_layout_audit, sql.CSV_LAYOUT_AUDIT_SQL),
    "csv_malformed_lines": (q.csv_malformed_lines, sql.CSV_MALFORMED_LINES_SQL),
    "feed_lines_conform": (q.feed_lines_conform, sql.FEED_LINES_CONFORM_SQL),
    "quarantine_reprocess": (quarantine.quarantine_reprocess, arrivals_sql.QUARANTINE_REPROCESS_SQL),
    "late_arrival_profile": (arrivals.late_arrival_profile, arrivals_sql.LATE_ARRIVAL_PROFILE_SQL),
    "nightly_trip_load": (arrivals.nightly_trip_load, arrivals_sql.NIGHTLY_TRIP_LOAD_SQL),
    "load_withdrawal": (arrivals.load_withdrawal, arrivals_sql.LOAD_WITHDRAWAL_SQL),
    "trip_version_history": (arrivals.trip_version_history, arrivals_sql.TRIP_VERSION_HISTORY_SQL),
    "peak_trips_in_progress": (dispatch.peak_trips_in_progress, dispatch_sql.PEAK_TRIPS_IN_PROGRESS_SQL),
    "zone_next_pickup_wait": (dispatch.zone_next_pickup_wait, dispatch_sql.ZONE_NEXT_PICKUP_WAIT_SQL),
    "zone_demand_forecast": (dispatch.zone_demand_forecast, dispatch_sql.ZONE_DEMAND_FORECAST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, folder, name):
    job, statement = CASES[name]
    source = f"{data_root}/{folder}"
    got = job(spark, source).collect()
    _, expected = duck_rows(statement, source)
    ok, why = same_rows(got, expected)
    assert ok, f"{name} on {folder}: {why}"


def test_job_columns_are_stable(spark, data_root):
    source = f"{data_root}/sf0.001"
    assert q.vendor_report(spark, source).columns == [
        "VendorId", "TotalFares", "TotalTips", "AverageFare", "AverageTips"]
    assert q.location_report(spark, source).columns == [
        "LocationId", "TotalFares", "TotalTips", "AverageDistance", "LocationType"]
    assert [f.dataType.simpleString() for f in q.silver_dedupe(spark, source).schema] == [
        "int", "timestamp_ntz", "timestamp_ntz", "int", "int", "int",
        "decimal(12,2)", "decimal(12,2)", "decimal(12,2)"]
