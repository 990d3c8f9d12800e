"""Reference SQL for DuckDB stating what each job returns.

These are independent, single-node statements of the same rules, written for
DuckDB over views named ``yellow_tripdata``, ``green_tripdata`` and
``feed_lines``. The test suite runs each one next to the Spark job of the
same name and compares the rows. They are specifications, not the
implementation: the Spark jobs never run them.

Each constant is built from shared CTE fragments: raw feeds -> merged text ->
parsed -> valid -> deduplicated.
"""

from __future__ import annotations

# Characters removed from both ends of a field before parsing.
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '[+-]?[0-9]+') THEN TRY_CAST({_t(c)} AS INTEGER) END"


def _whole(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_t(c)}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_replace({_t(c)}, '\\.0+$', '') AS INTEGER) END")


def _dec(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_t(c)}, '-?[0-9]+(\\.[0-9]{{0,2}})?') "
            f"THEN TRY_CAST({_t(c)} AS DECIMAL(12,2)) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_t(c)}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({_t(c)} AS TIMESTAMP) END")


_PARSE = {
    "VendorId": _int, "PickUpDateTime": _ts, "DropOffDateTime": _ts,
    "PickUpLocationId": _int, "DropOffLocationId": _int, "PassengerCount": _whole,
    "TripDistance": _dec, "TipAmount": _dec, "TotalAmount": _dec,
}
_COLS = list(_PARSE)
_OTHERS = [c for c in _COLS if c != "PassengerCount"]
_KEY = "VendorId, PickUpDateTime, DropOffDateTime, PickUpLocationId, DropOffLocationId"

_MERGED = """
merged AS (
  SELECT 'Y' AS Feed, VendorID AS VendorId, tpep_pickup_datetime AS PickUpDateTime,
         tpep_dropoff_datetime AS DropOffDateTime, PULocationID AS PickUpLocationId,
         DOLocationID AS DropOffLocationId, passenger_count AS PassengerCount,
         trip_distance AS TripDistance, tip_amount AS TipAmount, total_amount AS TotalAmount
  FROM yellow_tripdata
  UNION ALL
  SELECT 'G', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
         DOLocationID, passenger_count, trip_distance, tip_amount, total_amount
  FROM green_tripdata
)"""

_PARSED = (
    "parsed AS (\n  SELECT merged.*,\n"
    + ",\n".join(f"    {_PARSE[c](c)} AS p_{c}" for c in _COLS)
    + ",\n"
    + "    (" + " AND ".join(f"({c} IS NULL OR p_{c} IS NOT NULL)" for c in _COLS) + ") AS parse_ok,\n"
    + "    (coalesce(p_PassengerCount >= 1, false) AND "
    + " AND ".join(f"({c} IS NULL OR p_{c} IS NOT NULL)" for c in _OTHERS) + ") AS is_valid\n"
    + "  FROM merged\n)"
)

_VALID = (
    "valid AS (\n  SELECT Feed, coalesce(p_VendorId, 999) AS VendorId, "
    + ", ".join(f"p_{c} AS {c}" for c in _COLS[1:])
    + "\n  FROM parsed WHERE is_valid\n)"
)

_DEDUPED = f"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_KEY}
    ORDER BY TotalAmount DESC NULLS LAST, TipAmount DESC NULLS LAST,
             TripDistance DESC NULLS LAST, PassengerCount DESC NULLS LAST) AS rn
  FROM valid
),
deduped AS (SELECT {', '.join(_COLS)} FROM ranked WHERE rn = 1)"""

WITH_MERGED = "WITH " + _MERGED
WITH_PARSED = WITH_MERGED + ",\n" + _PARSED
WITH_VALID = WITH_PARSED + ",\n" + _VALID
WITH_DEDUPED = WITH_VALID + "," + _DEDUPED


def _total(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE)"


def _mean(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE) / nullif(count({c}), 0)"


_TEXT_COLS = ", ".join(_COLS)

# Conformed feeds and the merged table, text unchanged.
CONFORM_YELLOW_SQL = WITH_MERGED + f"\nSELECT {_TEXT_COLS} FROM merged WHERE Feed = 'Y'"
CONFORM_GREEN_SQL = WITH_MERGED + f"\nSELECT {_TEXT_COLS} FROM merged WHERE Feed = 'G'"
MERGED_TRIPS_SQL = WITH_MERGED + f"\nSELECT {_TEXT_COLS} FROM merged"

# Typed merged rows with the parse flag.
CAST_COLUMNS_SQL = WITH_PARSED + "\nSELECT " + ", ".join(f"p_{c} AS {c}" for c in _COLS) + ", parse_ok FROM parsed"

VALID_TRIPS_SQL = WITH_VALID + f"\nSELECT {_TEXT_COLS} FROM valid"
INVALID_TRIPS_SQL = WITH_PARSED + f"\nSELECT {_TEXT_COLS} FROM parsed WHERE NOT is_valid"
DEDUPED_TRIPS_SQL = WITH_DEDUPED + f"\nSELECT {_TEXT_COLS} FROM deduped"

PICKUP_STATS_SQL = WITH_DEDUPED + f"""
SELECT PickUpLocationId AS LocationId, {_total('TotalAmount')} AS TotalFares,
       {_total('TipAmount')} AS TotalTips, {_mean('TripDistance')} AS AverageDistance,
       'PickUp' AS LocationType
FROM deduped GROUP BY PickUpLocationId"""

DROPOFF_STATS_SQL = WITH_DEDUPED + f"""
SELECT DropOffLocationId AS LocationId, 0.0::DOUBLE AS TotalFares, 0.0::DOUBLE AS TotalTips,
       {_mean('TripDistance')} AS AverageDistance, 'DropOff' AS LocationType
FROM deduped GROUP BY DropOffLocationId"""

LOCATION_REPORT_SQL = WITH_DEDUPED + f"""
SELECT PickUpLocationId AS LocationId, {_total('TotalAmount')} AS TotalFares,
       {_total('TipAmount')} AS TotalTips, {_mean('TripDistance')} AS AverageDistance,
       'PickUp' AS LocationType
FROM deduped GROUP BY PickUpLocationId
UNION ALL
SELECT DropOffLocationId, 0.0::DOUBLE, 0.0::DOUBLE, {_mean('TripDistance')}, 'DropOff'
FROM deduped GROUP BY DropOffLocationId"""

VENDOR_REPORT_SQL = WITH_DEDUPED + f"""
SELECT VendorId, {_total('TotalAmount')} AS TotalFares, {_total('TipAmount')} AS TotalTips,
       {_mean('TotalAmount')} AS AverageFare, {_mean('TipAmount')} AS AverageTips
FROM deduped GROUP BY VendorId"""

VENDOR_LOCATION_REPORT_SQL = WITH_DEDUPED + f"""
SELECT VendorId, PickUpLocationId, count(*) AS Trips, {_total('TotalAmount')} AS TotalFares,
       {_total('TipAmount')} AS TotalTips
FROM deduped GROUP BY VendorId, PickUpLocationId"""

LOCATION_PAIR_STATS_SQL = WITH_DEDUPED + f"""
SELECT PickUpLocationId, DropOffLocationId, count(*) AS Trips,
       {_total('TotalAmount')} AS TotalFares, {_mean('TripDistance')} AS AverageDistance
FROM deduped GROUP BY PickUpLocationId, DropOffLocationId"""

DAILY_VENDOR_REPORT_SQL = WITH_DEDUPED + f"""
SELECT CAST(PickUpDateTime AS DATE) AS PickUpDate, VendorId, count(*) AS Trips,
       {_total('TotalAmount')} AS TotalFares, {_total('TipAmount')} AS TotalTips,
       {_mean('TotalAmount')} AS AverageFare, {_mean('TipAmount')} AS AverageTips
FROM deduped GROUP BY CAST(PickUpDateTime AS DATE), VendorId"""

ZONE_HOUR_DEMAND_SQL = WITH_DEDUPED + f"""
SELECT PickUpLocationId, date_trunc('hour', PickUpDateTime) AS PickUpHour, count(*) AS Trips,
       {_total('TotalAmount')} AS TotalFares, {_mean('TripDistance')} AS AverageDistance
FROM deduped GROUP BY PickUpLocationId, date_trunc('hour', PickUpDateTime)"""

TOP_PICKUP_ZONES_BY_FARES_SQL = WITH_DEDUPED + f"""
, pickups AS (
  SELECT PickUpLocationId AS LocationId, {_total('TotalAmount')} AS TotalFares,
         {_total('TipAmount')} AS TotalTips, {_mean('TripDistance')} AS AverageDistance
  FROM deduped GROUP BY PickUpLocationId
)
SELECT CAST(row_number() OVER (ORDER BY TotalFares DESC, LocationId ASC) AS INTEGER) AS rank,
       LocationId, TotalFares, TotalTips, AverageDistance
FROM pickups WHERE TotalFares IS NOT NULL AND LocationId IS NOT NULL
ORDER BY TotalFares DESC, LocationId ASC LIMIT 10"""

STAGE_COUNTS_SQL = WITH_DEDUPED + """
SELECT 'yellow' AS Stage, count(*) AS RowCount FROM yellow_tripdata
UNION ALL SELECT 'green', count(*) FROM green_tripdata
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'invalid', count(*) FROM parsed WHERE NOT is_valid
UNION ALL SELECT 'locations', count(*) FROM (SELECT PickUpLocationId FROM deduped GROUP BY 1)
UNION ALL SELECT 'vendors', count(*) FROM (SELECT VendorId FROM deduped GROUP BY 1)"""

PASSENGER_FREQUENCY_SQL = WITH_MERGED + """
SELECT PassengerCount, count(*) AS RowCount FROM merged GROUP BY PassengerCount"""

VENDOR_FREQUENCY_SQL = WITH_VALID + """
SELECT VendorId, count(*) AS RowCount FROM valid GROUP BY VendorId"""

DISCOVERY_PROFILE_SQL = WITH_DEDUPED + """
SELECT 'yellow' AS Stage, NULL::VARCHAR AS ColumnName, NULL::VARCHAR AS Value, count(*) AS RowCount
FROM yellow_tripdata
UNION ALL SELECT 'green', NULL, NULL, count(*) FROM green_tripdata
UNION ALL SELECT 'valid', NULL, NULL, count(*) FROM valid
UNION ALL SELECT 'invalid', NULL, NULL, count(*) FROM parsed WHERE NOT is_valid
UNION ALL SELECT 'locations', NULL, NULL, count(*) FROM (SELECT PickUpLocationId FROM deduped GROUP BY 1)
UNION ALL SELECT 'vendors', NULL, NULL, count(*) FROM (SELECT VendorId FROM deduped GROUP BY 1)
UNION ALL SELECT 'merged', 'PassengerCount', PassengerCount, count(*) FROM merged GROUP BY PassengerCount
UNION ALL SELECT 'valid', 'VendorId', CAST(VendorId AS VARCHAR), count(*) FROM valid GROUP BY VendorId"""

INVALID_REASON_COUNTS_SQL = WITH_PARSED + f"""
SELECT reason, count(*) AS RowCount FROM (
  SELECT CASE
    WHEN PassengerCount IS NULL OR {_t('PassengerCount')} = '' THEN 'passenger_missing'
    WHEN NOT regexp_full_match({_t('PassengerCount')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'passenger_unparseable'
    WHEN NOT regexp_full_match({_t('PassengerCount')}, '[+-]?[0-9]+(\\.0+)?') THEN 'passenger_fractional'
    WHEN p_PassengerCount IS NULL THEN 'passenger_unparseable'
    WHEN p_PassengerCount < 1 THEN 'passenger_below_one'
    ELSE 'field_unparseable' END AS reason
  FROM parsed WHERE NOT is_valid
) GROUP BY reason"""

FIELD_PARSE_FAILURES_SQL = WITH_PARSED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND p_{c} IS NULL) AS unparseable_rows FROM parsed"
    for c in _COLS)

DUPLICATE_KEY_PROFILE_SQL = WITH_VALID + f"""
SELECT {_KEY}, count(*) AS rows, count(DISTINCT TotalAmount) AS distinct_totals,
       min(Feed) <> max(Feed) AS spans_feeds
FROM valid GROUP BY {_KEY} HAVING count(*) >= 2"""

DUPLICATE_SUMMARY_SQL = WITH_DEDUPED + f"""
, prof AS (
  SELECT count(*) AS rows, count(DISTINCT TotalAmount) AS distinct_totals,
         min(Feed) <> max(Feed) AS spans_feeds
  FROM valid GROUP BY {_KEY} HAVING count(*) >= 2
)
SELECT count(*) AS duplicated_keys,
       count(*) FILTER (WHERE distinct_totals > 1) AS disagreeing_keys,
       count(*) FILTER (WHERE spans_feeds) AS cross_feed_keys,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM deduped) AS removed_rows
FROM prof"""

DEDUPE_DISCARDS_SQL = WITH_DEDUPED + f"""
SELECT {_TEXT_COLS} FROM ranked WHERE rn > 1"""

OUT_OF_PERIOD_TRIPS_SQL = WITH_DEDUPED + f"""
SELECT {_TEXT_COLS},
  CAST(floor(CASE WHEN PickUpDateTime < TIMESTAMP '2021-01-01 00:00:00'
     THEN date_diff('second', PickUpDateTime, TIMESTAMP '2021-01-01 00:00:00')
     ELSE date_diff('second', TIMESTAMP '2021-02-01 00:00:00', PickUpDateTime) END / 86400.0) AS INTEGER) AS days_off
FROM deduped
WHERE PickUpDateTime < TIMESTAMP '2021-01-01 00:00:00' OR PickUpDateTime >= TIMESTAMP '2021-02-01 00:00:00'"""

SUSPICIOUS_TRIP_FLAGS_SQL = WITH_DEDUPED + f"""
SELECT * FROM (
  SELECT {_KEY},
    coalesce(TotalAmount < 0, false) AS negative_total,
    NOT coalesce(DropOffDateTime > PickUpDateTime, false) AS bad_times,
    (PickUpLocationId IS NULL OR DropOffLocationId IS NULL) AS missing_zone,
    coalesce(TripDistance > 1000, false) AS extreme_distance
  FROM deduped
) WHERE negative_total OR bad_times OR missing_zone OR extreme_distance"""

HOT_ZONE_SHARE_SQL = WITH_DEDUPED + f"""
, raw AS (
  SELECT p_PickUpLocationId AS PickUpLocationId, count(*) AS raw_trips
  FROM parsed WHERE PickUpLocationId IS NULL OR p_PickUpLocationId IS NOT NULL
  GROUP BY p_PickUpLocationId
), dd AS (
  SELECT PickUpLocationId, count(*) AS dedup_trips FROM deduped GROUP BY PickUpLocationId
)
SELECT coalesce(raw.PickUpLocationId, dd.PickUpLocationId) AS PickUpLocationId,
       coalesce(raw_trips, 0) AS raw_trips, coalesce(dedup_trips, 0) AS dedup_trips,
       coalesce(dedup_trips, 0) / (SELECT count(*) FROM deduped)::DOUBLE AS share
FROM raw FULL OUTER JOIN dd ON raw.PickUpLocationId IS NOT DISTINCT FROM dd.PickUpLocationId"""

GOLD_RECONCILIATION_SQL = WITH_DEDUPED + f"""
, pickups AS (
  SELECT {_total('TotalAmount')} AS f, {_total('TipAmount')} AS t FROM deduped GROUP BY PickUpLocationId
), vendors AS (
  SELECT {_total('TotalAmount')} AS f, {_total('TipAmount')} AS t FROM deduped GROUP BY VendorId
), checks AS (
  SELECT 'split_complete' AS "check", (SELECT count(*) FROM merged)::DOUBLE AS expected,
         ((SELECT count(*) FROM valid) + (SELECT count(*) FROM parsed WHERE NOT is_valid))::DOUBLE AS actual
  UNION ALL SELECT 'dedupe_within_valid',
         (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM valid))::DOUBLE,
         (SELECT count(*) FROM deduped)::DOUBLE
  UNION ALL SELECT 'fares_agree', (SELECT sum(f) FROM pickups), (SELECT sum(f) FROM vendors)
  UNION ALL SELECT 'tips_agree', (SELECT sum(t) FROM pickups), (SELECT sum(t) FROM vendors)
)
SELECT "check", expected, actual,
       coalesce(abs(expected - actual) <= 1e-9 * greatest(abs(expected), abs(actual), 1e-300),
                expected IS NULL AND actual IS NULL) AS passed
FROM checks"""

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'yellow' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
     f"count(*) AS total_rows FROM yellow_tripdata" for c in (
         "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
         "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
         "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
         "improvement_surcharge", "total_amount", "congestion_surcharge")]
    + [f"SELECT 'green', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), count(*) FROM green_tripdata"
       for c in (
           "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
           "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
           "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
           "improvement_surcharge", "total_amount", "payment_type", "trip_type",
           "congestion_surcharge")])

APPROX_DISTINCT_TRIP_KEYS_SQL = WITH_VALID + f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM valid)) AS approx_keys,
       count(*) AS valid_rows FROM valid"""

# Manifests of the stored-layer jobs: dataset names with their row counts.
BRONZE_INGEST_SQL = """
SELECT 'bronze/yellow' AS dataset, count(*) AS row_count FROM yellow_tripdata
UNION ALL SELECT 'bronze/green', count(*) FROM green_tripdata"""

SILVER_VALIDATE_SQL = WITH_PARSED + """
SELECT 'silver/valid' AS dataset, count(*) FILTER (WHERE is_valid) AS row_count FROM parsed
UNION ALL SELECT 'silver/invalid', count(*) FILTER (WHERE NOT is_valid) FROM parsed"""

GOLD_PUBLISH_SQL = WITH_DEDUPED + """
SELECT 'gold/locations' AS dataset,
       (SELECT count(*) FROM (SELECT PickUpLocationId FROM deduped GROUP BY 1))
     + (SELECT count(*) FROM (SELECT DropOffLocationId FROM deduped GROUP BY 1)) AS row_count
UNION ALL SELECT 'gold/vendors', (SELECT count(*) FROM (SELECT VendorId FROM deduped GROUP BY 1))"""

TRIP_ETL_MANIFEST_SQL = WITH_DEDUPED + """
SELECT 'bronze/yellow' AS dataset, (SELECT count(*) FROM yellow_tripdata) AS row_count
UNION ALL SELECT 'bronze/green', (SELECT count(*) FROM green_tripdata)
UNION ALL SELECT 'silver/merged', (SELECT count(*) FROM merged)
UNION ALL SELECT 'silver/valid', (SELECT count(*) FROM valid)
UNION ALL SELECT 'silver/invalid', (SELECT count(*) FROM parsed WHERE NOT is_valid)
UNION ALL SELECT 'silver/deduped', (SELECT count(*) FROM deduped)
UNION ALL SELECT 'gold/locations',
    (SELECT count(*) FROM (SELECT PickUpLocationId FROM deduped GROUP BY 1))
  + (SELECT count(*) FROM (SELECT DropOffLocationId FROM deduped GROUP BY 1))
UNION ALL SELECT 'gold/vendors', (SELECT count(*) FROM (SELECT VendorId FROM deduped GROUP BY 1))"""


# Raw CSV lines: split at commas outside double quotes (commas inside quoted
# parts are protected with chr(1) first), unquote, empty -> NULL.
_YELLOW_SORTED = sorted(c.lower() for c in (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge"))
_GREEN_SORTED = sorted(c.lower() for c in (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge"))


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


_FIELDS = (
    "list_transform(string_split(array_to_string(list_transform(string_split(line, chr(34)), "
    "lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), chr(34)), ','), "
    "lambda f: nullif(replace(CASE WHEN length(f) >= 2 AND starts_with(f, chr(34)) "
    "AND ends_with(f, chr(34)) THEN f[2:-2] ELSE f END, chr(1), ','), ''))"
)

WITH_RECORDS = f"""WITH
lines_parsed AS (
  SELECT file_name, line_no, line, {_FIELDS} AS fields FROM feed_lines
), heads AS (
  SELECT file_name, fields AS header, len(fields) AS expected_count,
         CASE WHEN list_sort(list_transform(fields, lambda h: lower(h))) = {_list(_YELLOW_SORTED)} THEN 'yellow'
              WHEN list_sort(list_transform(fields, lambda h: lower(h))) = {_list(_GREEN_SORTED)} THEN 'green'
              ELSE 'unknown' END AS layout
  FROM lines_parsed WHERE line_no = 1
), recs AS (
  SELECT r.file_name, r.line_no, r.line, r.fields, len(r.fields) AS field_count,
         h.header, h.expected_count, h.layout
  FROM lines_parsed r JOIN heads h USING (file_name)
  WHERE r.line_no > 1 AND r.line <> ''
)"""

CSV_FEED_PARSE_SQL = WITH_RECORDS + """
SELECT file_name, line_no, header[i] AS column_name, fields[i] AS value
FROM recs, LATERAL (SELECT unnest(range(1, expected_count + 1)) AS i)"""

CSV_LAYOUT_AUDIT_SQL = WITH_RECORDS + """
SELECT h.file_name, h.layout,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '') AS data_rows,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line = '') AS blank_lines,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '' AND len(l.fields) < h.expected_count) AS short_rows,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '' AND len(l.fields) > h.expected_count) AS long_rows
FROM heads h JOIN lines_parsed l USING (file_name)
GROUP BY h.file_name, h.layout"""

CSV_MALFORMED_LINES_SQL = WITH_RECORDS + """
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count,
       CAST(expected_count AS INTEGER) AS expected_count
FROM recs WHERE field_count <> expected_count"""


def _pos(*names: str) -> str:
    parts = [f"coalesce(list_position(list_transform(header, lambda h: lower(h)), '{n}'), 0)" for n in names]
    return parts[0] if len(parts) == 1 else f"greatest({', '.join(parts)})"


_LINE_SOURCES = {
    "VendorId": ("vendorid",),
    "PickUpDateTime": ("lpep_pickup_datetime", "tpep_pickup_datetime"),
    "DropOffDateTime": ("lpep_dropoff_datetime", "tpep_dropoff_datetime"),
    "PickUpLocationId": ("pulocationid",),
    "DropOffLocationId": ("dolocationid",),
    "PassengerCount": ("passenger_count",),
    "TripDistance": ("trip_distance",),
    "TipAmount": ("tip_amount",),
    "TotalAmount": ("total_amount",),
}

FEED_LINES_CONFORM_SQL = WITH_RECORDS + "\nSELECT file_name, CAST(line_no AS INTEGER) AS line_no, " + ", ".join(
    f"CASE WHEN {_pos(*src)} > 0 THEN fields[{_pos(*src)}] END AS {c}" for c, src in _LINE_SOURCES.items()
) + "\nFROM recs WHERE layout <> 'unknown'"

SILVER_MANIFEST_SQL = WITH_DEDUPED + """
SELECT 'silver/valid' AS dataset, (SELECT count(*) FROM valid) AS row_count
UNION ALL SELECT 'silver/invalid', (SELECT count(*) FROM parsed WHERE NOT is_valid)
UNION ALL SELECT 'silver/deduped', (SELECT count(*) FROM deduped)"""

# Raw column names of the yellow and green feeds, as expected of each feed.
_YELLOW_NAMES = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge")
_GREEN_NAMES = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge")

FEED_CONTRACT_CHECK_SQL = f"""
WITH expected AS (
  SELECT 'yellow' AS feed, unnest({_list(_YELLOW_NAMES)}) AS name
  UNION ALL SELECT 'green', unnest({_list(_GREEN_NAMES)})
), actual AS (
  SELECT CASE table_name WHEN 'yellow_tripdata' THEN 'yellow' ELSE 'green' END AS feed,
         column_name AS name
  FROM information_schema.columns WHERE table_name IN ('yellow_tripdata', 'green_tripdata')
), missing AS (
  SELECT feed, list_sort(list(name)) AS names
  FROM (SELECT feed, name FROM expected EXCEPT SELECT feed, name FROM actual) GROUP BY feed
), extra AS (
  SELECT feed, list_sort(list(name)) AS names
  FROM (SELECT feed, name FROM actual EXCEPT SELECT feed, name FROM expected) GROUP BY feed
), counts AS (
  SELECT 'yellow' AS feed, count(*) AS row_count FROM yellow_tripdata
  UNION ALL SELECT 'green', count(*) FROM green_tripdata
)
SELECT c.feed, m.names IS NULL AND x.names IS NULL AS columns_match,
       coalesce(m.names, []::VARCHAR[]) AS missing_columns,
       coalesce(x.names, []::VARCHAR[]) AS extra_columns, c.row_count
FROM counts c LEFT JOIN missing m USING (feed) LEFT JOIN extra x USING (feed)"""
