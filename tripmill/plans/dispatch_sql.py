"""Reference SQL for the dispatchers' jobs; see ``reference_sql``."""

from __future__ import annotations

from tripmill.plans import reference_sql as sql

_TIMED = sql.WITH_DEDUPED + ",\ntimed AS (SELECT * FROM deduped WHERE DropOffDateTime > PickUpDateTime)"

# The number under way can only grow at a pickup, so the hour's start and its pickups are the moments to look at.
PEAK_TRIPS_IN_PROGRESS_SQL = _TIMED + """,
hours AS (SELECT VendorId, date_trunc('hour', PickUpDateTime) AS HourStart, count(*) AS Started FROM timed GROUP BY ALL),
moments AS (
  SELECT VendorId, HourStart, HourStart AS moment FROM hours
  UNION SELECT VendorId, date_trunc('hour', PickUpDateTime), PickUpDateTime FROM timed
),
begun AS (SELECT VendorId, PickUpDateTime AS moment, count(*) AS n FROM timed GROUP BY ALL),
ended AS (SELECT VendorId, DropOffDateTime AS moment, count(*) AS n FROM timed GROUP BY ALL),
begun_by AS (SELECT VendorId, moment, sum(n) OVER (PARTITION BY VendorId ORDER BY moment) AS n FROM begun),
ended_by AS (SELECT VendorId, moment, sum(n) OVER (PARTITION BY VendorId ORDER BY moment) AS n FROM ended),
levels AS (
  SELECT m.*, coalesce(b.n, 0) - coalesce(e.n, 0) AS level
  FROM moments m ASOF LEFT JOIN begun_by b ON m.VendorId = b.VendorId AND m.moment >= b.moment
  ASOF LEFT JOIN ended_by e ON m.VendorId = e.VendorId AND m.moment >= e.moment
)
SELECT VendorId, HourStart, Started, CAST(level AS BIGINT) AS Peak, moment AS PeakAt
FROM levels JOIN hours USING (VendorId, HourStart)
QUALIFY row_number() OVER (PARTITION BY VendorId, HourStart ORDER BY level DESC, moment) = 1"""

ZONE_NEXT_PICKUP_WAIT_SQL = _TIMED + """,
waits AS (
  SELECT d.DropOffLocationId AS LocationId, hour(d.DropOffDateTime) AS DropOffHour,
         date_diff('second', d.DropOffDateTime, p.PickUpDateTime) AS wait
  FROM (SELECT * FROM timed WHERE DropOffLocationId IS NOT NULL) d
  ASOF LEFT JOIN timed p ON d.DropOffLocationId = p.PickUpLocationId AND d.DropOffDateTime <= p.PickUpDateTime
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY LocationId, DropOffHour ORDER BY wait NULLS LAST) AS place,
         count(*) OVER (PARTITION BY LocationId, DropOffHour) AS DropOffs
  FROM waits
)
SELECT LocationId, CAST(DropOffHour AS INTEGER) AS DropOffHour, DropOffs, wait AS HalfWithinSeconds
FROM placed WHERE place = (DropOffs + 1) // 2"""

ZONE_DEMAND_FORECAST_SQL = sql.WITH_DEDUPED + """,
past AS (
  SELECT PickUpLocationId AS zone, dayofweek(PickUpDateTime) AS weekday, hour(PickUpDateTime) AS hour, count(*) AS n
  FROM deduped WHERE PickUpLocationId IS NOT NULL AND PickUpDateTime >= '2021-01-01' AND PickUpDateTime < '2021-01-25' GROUP BY ALL
),
zones AS (SELECT zone, sum(n) AS n FROM past GROUP BY zone),
slots AS (SELECT weekday, hour, sum(n) AS n FROM past GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2021-01-25 00:00:00', TIMESTAMP '2021-01-31 23:00:00', INTERVAL 1 HOUR)) AS at),
found AS (SELECT PickUpLocationId AS zone, date_trunc('hour', PickUpDateTime) AS at, count(*) AS n FROM deduped GROUP BY ALL)
SELECT z.zone AS PickUpLocationId, h.at::DATE AS PickUpDate, CAST(hour(h.at) AS INTEGER) AS PickUpHour, coalesce(f.n, 0) AS Trips,
       (coalesce(p.n, 0) + 3.0 * z.n * coalesce(s.n, 0) / (SELECT sum(n) FROM past) / w.weeks) / (w.weeks + 3.0) AS Forecast
FROM zones z CROSS JOIN hours h
CROSS JOIN LATERAL (SELECT CASE WHEN dayofweek(h.at) IN (5, 6, 0) THEN 4 ELSE 3 END AS weeks) w
LEFT JOIN past p ON p.zone = z.zone AND p.weekday = dayofweek(h.at) AND p.hour = hour(h.at)
LEFT JOIN slots s ON s.weekday = dayofweek(h.at) AND s.hour = hour(h.at)
LEFT JOIN found f ON f.zone = z.zone AND f.at = h.at"""
