"""Reference SQL for the jobs over received trips and the quarantine; see ``reference_sql``.

The rules for parsing, validating and deduplicating are those of the feeds,
read from other tables.
"""

from __future__ import annotations

from tripmill.plans import reference_sql as sql

_KEY = "VendorId, PickUpDateTime, DropOffDateTime, PickUpLocationId, DropOffLocationId"
_MEASURES = "PassengerCount, TripDistance, TipAmount, TotalAmount"
_BEST = "TotalAmount DESC NULLS LAST, TipAmount DESC NULLS LAST, TripDistance DESC NULLS LAST, PassengerCount DESC NULLS LAST"

# Valid arrivals; the time of receipt travels in the place of the feed's tag.
_WITH_RECEIVED = "WITH merged AS (SELECT * REPLACE (received_at AS feed) FROM trip_arrivals),\n" + sql._PARSED + ",\n" + sql._VALID

LATE_ARRIVAL_PROFILE_SQL = _WITH_RECEIVED + """,
late AS (
  SELECT PickUpDateTime::DATE AS PickUpDate, date_diff('second', PickUpDateTime, Feed) AS delay FROM valid
),
hours AS (SELECT *, CAST(ceil(greatest(delay, 0) / 3600.0) AS BIGINT) AS hours FROM late),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY PickUpDate ORDER BY hours) AS place, count(*) OVER (PARTITION BY PickUpDate) AS trips FROM hours
)
SELECT PickUpDate, count(*) AS Trips, count(*) FILTER (delay >= 86400) AS LateTrips,
       CASE WHEN PickUpDate IS NOT NULL THEN min(hours) FILTER (100 * place >= 99 * trips) END AS Hours99,
       CASE WHEN PickUpDate IS NOT NULL THEN max(hours) END AS HoursAll
FROM placed GROUP BY PickUpDate"""

# The whole table as it stood after each date, built anew for every date.
NIGHTLY_TRIP_LOAD_SQL = _WITH_RECEIVED + f""",
dates AS (SELECT DISTINCT received_at::DATE AS LoadDate FROM trip_arrivals),
ranked AS (
  SELECT LoadDate, valid.*, row_number() OVER (PARTITION BY LoadDate, {_KEY} ORDER BY {_BEST}) AS rn
  FROM dates JOIN valid ON Feed::DATE <= LoadDate
)
SELECT LoadDate, VendorId, count(*) AS Trips, CAST(sum(TotalAmount) AS DOUBLE) AS TotalFares, CAST(sum(TipAmount) AS DOUBLE) AS TotalTips,
       CAST(sum(TotalAmount) AS DOUBLE) / nullif(count(TotalAmount), 0) AS AverageFare,
       CAST(sum(TipAmount) AS DOUBLE) / nullif(count(TipAmount), 0) AS AverageTips
FROM ranked WHERE rn = 1 GROUP BY LoadDate, VendorId"""

LOAD_WITHDRAWAL_SQL = _WITH_RECEIVED + f""",
kept AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_BEST}) = 1),
rest AS (
  SELECT * FROM valid WHERE Feed::DATE != '2021-01-21' QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_BEST}) = 1
),
gone AS (SELECT {_KEY}, {_MEASURES} FROM kept EXCEPT SELECT {_KEY}, {_MEASURES} FROM rest)
SELECT g.VendorId, g.PickUpDateTime, g.DropOffDateTime, g.PickUpLocationId, g.DropOffLocationId,
       CASE WHEN r.VendorId IS NULL THEN 'removed' ELSE 'replaced' END AS Change,
       r.PassengerCount, r.TripDistance, r.TipAmount, r.TotalAmount
FROM gone g LEFT JOIN rest r ON {' AND '.join(f'g.{c} IS NOT DISTINCT FROM r.{c}' for c in _KEY.split(', '))}"""

# A copy starts a version if it beats every copy received before it.
TRIP_VERSION_HISTORY_SQL = _WITH_RECEIVED + f""",
scored AS (
  SELECT *, {{'a': coalesce(TotalAmount, -1e10), 'b': coalesce(TipAmount, -1e10), 'c': coalesce(TripDistance, -1e10), 'd': PassengerCount}} AS score FROM valid
),
copies AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY {_KEY}, Feed ORDER BY score DESC) = 1),
better AS (
  SELECT *, max(score) OVER (PARTITION BY {_KEY} ORDER BY Feed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM copies
)
SELECT {_KEY}, CAST(row_number() OVER w AS INTEGER) AS Version, {_MEASURES}, Feed AS ValidFrom, lead(Feed) OVER w AS ValidTo
FROM better WHERE before IS NULL OR score > before WINDOW w AS (PARTITION BY {_KEY} ORDER BY Feed)"""


def _rewritten(column: str) -> str:
    text = sql._t(column)
    if sql._PARSE[column] is sql._whole:
        return column
    if sql._PARSE[column] is sql._ts:
        text = (f"CASE WHEN regexp_full_match({text}, '../../.... ..:..') THEN substr({text}, 7, 4) || '-' || substr({text}, 1, 2) || '-' "
                f"|| substr({text}, 4, 2) || substr({text}, 11) || ':00' ELSE {text} END")
    if sql._PARSE[column] is sql._dec:
        text = f"CASE WHEN regexp_matches({text}, '^-?\\$[0-9]') THEN replace({text}, '$', '') ELSE {text} END"
        text = f"replace({text}, ',', '.')"
    return f"nullif({text}, 'N/A')"


QUARANTINE_REPROCESS_SQL = sql.WITH_DEDUPED + f""",
reread AS (SELECT {', '.join(f'{_rewritten(c)} AS {c}' for c in sql._COLS)} FROM parsed WHERE NOT is_valid),
{sql._PARSED.replace('merged', 'reread').replace('parsed AS', 'reparsed AS', 1)}
SELECT coalesce(r.p_VendorId, 999) AS VendorId, {', '.join(f'r.p_{c} AS {c}' for c in sql._COLS[1:])},
       NOT EXISTS (SELECT 1 FROM deduped d WHERE d.VendorId = coalesce(r.p_VendorId, 999)
                   AND {' AND '.join(f'd.{c} IS NOT DISTINCT FROM r.p_{c}' for c in _KEY.split(', ')[1:])}) AS NewKey
FROM reparsed r WHERE r.is_valid"""
