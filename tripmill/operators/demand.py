"""Where and when taxis are needed: trips under way, waits for the next trip, and a forecast.

Vendors and zones are few and uneven: one of them may have a third of all
trips. So nothing here puts a vendor's or a zone's trips in order in one task.
Trips are first counted by second; order within an hour is settled hour by
hour, and only one row for each hour is put in order over the whole period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weeks of the general pattern that count beside a zone's own weeks in its forecast.
PATTERN_WEEKS = 3.0

_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def start_of_hour(time: str) -> Column:
    """The wall-clock hour in which a time without zone lies."""
    return F.col(time) - F.make_dt_interval(mins=F.minute(time), secs=F.second(time))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips with both times whose drop-off comes after their pickup."""
    return trips.where(F.col("DropOffDateTime") > F.col("PickUpDateTime"))


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per vendor and hour with pickups: trips started, and the most under way at one second.

    A trip is under way from its pickup second up to its drop-off second,
    which is no longer part of it. ``PeakAt`` is the first second of the hour
    with the largest number. Trips begun in earlier hours count as well.
    """
    # The third row makes sure that the hour's first second is looked at, too.
    changes = timed_trips(trips).select("VendorId", F.stack(
        F.lit(3), F.col("PickUpDateTime"), F.lit(1), F.lit(1), F.col("DropOffDateTime"), F.lit(-1), F.lit(0),
        start_of_hour("PickUpDateTime"), F.lit(0), F.lit(0)).alias("At", "Change", "Start"))
    seconds = changes.groupBy("VendorId", start_of_hour("At").alias("HourStart"), "At").agg(
        F.sum("Change").alias("Change"), F.sum("Start").alias("Started"))
    hour = Window.partitionBy("VendorId", "HourStart").orderBy("At").rowsBetween(*_SO_FAR)
    into_hour = F.timestamp_diff("SECOND", "HourStart", "At")
    hours = seconds.withColumn("Level", F.sum("Change").over(hour)).groupBy("VendorId", "HourStart").agg(
        F.sum("Started").alias("Started"), F.sum("Change").alias("Change"),
        F.max(F.struct("Level", (-into_hour).alias("Early"), "At")).alias("Top"))
    carried = F.sum("Change").over(Window.partitionBy("VendorId").orderBy("HourStart").rowsBetween(*_BEFORE))
    return hours.withColumn("Carried", F.coalesce(carried, F.lit(0))).where("Started > 0").select(
        "VendorId", "HourStart", "Started", (F.col("Carried") + F.col("Top.Level")).alias("Peak"), F.col("Top.At").alias("PeakAt"))


def next_pickup_waits(trips: DataFrame) -> DataFrame:
    """Per drop-off zone and hour of day: drop-offs, and the seconds within which half were followed by a pickup there.

    ``HalfWithinSeconds`` is NULL if more than half had no later pickup in the
    zone. ``trips`` is read twice, so it should be a stored table.
    """
    moments = timed_trips(trips).select(F.stack(
        F.lit(2), F.col("DropOffLocationId"), F.col("DropOffDateTime"), F.lit(1), F.lit(None).cast("timestamp_ntz"),
        F.col("PickUpLocationId"), F.col("PickUpDateTime"), F.lit(0), F.col("PickUpDateTime"),
    ).alias("LocationId", "At", "DropOff", "PickUp")).where("LocationId IS NOT NULL")
    place = ["LocationId", "HourStart"]
    seconds = moments.groupBy("LocationId", start_of_hour("At").alias("HourStart"), "At").agg(
        F.sum("DropOff").alias("DropOffs"), F.max("PickUp").alias("PickUp"))
    # Latest first, so the smallest pickup so far is the next one.
    in_hour = F.min("PickUp").over(Window.partitionBy(*place).orderBy(F.desc("At")).rowsBetween(*_SO_FAR))
    later = F.min("PickUp").over(Window.partitionBy("LocationId").orderBy(F.desc("HourStart")).rowsBetween(*_BEFORE))
    hours = moments.groupBy("LocationId", start_of_hour("At").alias("HourStart")).agg(F.min("PickUp").alias("PickUp"))
    waits = seconds.withColumn("Next", in_hour).where("DropOffs > 0").join(hours.select(*place, later.alias("Later")), place)
    wait = F.timestamp_diff("SECOND", "At", F.coalesce("Next", "Later"))
    counts = waits.groupBy("LocationId", F.hour("At").alias("DropOffHour"), wait.alias("Wait")).agg(F.sum("DropOffs").alias("DropOffs"))
    group = Window.partitionBy("LocationId", "DropOffHour")
    so_far = F.sum("DropOffs").over(group.orderBy(F.asc_nulls_last("Wait")).rowsBetween(*_SO_FAR))
    half = 2 * so_far >= F.sum("DropOffs").over(group)
    return counts.withColumn("Half", half).groupBy("LocationId", "DropOffHour").agg(
        F.sum("DropOffs").alias("DropOffs"), F.min(F.when(F.col("Half"), F.struct(F.col("Wait").isNull(), "Wait")))["Wait"].alias("HalfWithinSeconds"))


def forecast_week(trips: DataFrame, learn_from: dt.date, week_start: dt.date, pattern_weeks: float = PATTERN_WEEKS) -> DataFrame:
    """Pickups of each zone in each hour of the week from ``week_start``: counted, and as expected from the days before.

    Days from ``learn_from`` up to ``week_start``, at least a week, are learned
    from. An hour's forecast is the zone's mean for that weekday and hour,
    taken together with ``pattern_weeks`` weeks as they would be if the zone's
    trips were spread over the week like everyone's: quiet zones lean on the
    general pattern, busy ones on their own. Every zone with a trip in those
    days has all 168 hours.
    """
    learned = (week_start - learn_from).days
    if learned < 7:
        raise ValueError("a forecast needs at least a week to learn from")
    day = F.datediff(F.to_date("PickUpDateTime"), F.lit(week_start))
    slot = (F.pmod(day, F.lit(7)) * 24 + F.hour("PickUpDateTime")).alias("Slot")
    counts = trips.where(F.col("PickUpLocationId").isNotNull() & day.between(-learned, 6)).groupBy("PickUpLocationId", slot).agg(
        F.count_if(day < 0).alias("Past"), F.count_if(day >= 0).alias("Trips"))
    # At most 168 counts a zone; the hours without trips are filled in.
    by_slot = F.map_from_entries(F.collect_list(F.struct("Slot", F.struct("Past", "Trips"))))
    zones = counts.groupBy("PickUpLocationId").agg(F.sum("Past").alias("ZonePast"), by_slot.alias("Counts")).where("ZonePast > 0")
    slots = zones.select("PickUpLocationId", "ZonePast", "Counts", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("Slot")).select(
        "PickUpLocationId", "ZonePast", "Slot", *(F.coalesce(F.col("Counts")[F.col("Slot")][c], F.lit(0)).alias(c) for c in ("Past", "Trips")))
    general = slots.withColumn("SlotPast", F.sum("Past").over(Window.partitionBy("Slot")))
    share = F.col("SlotPast") / F.sum("SlotPast").over(Window.partitionBy("PickUpLocationId"))
    weekday = F.floor(F.col("Slot") / 24).cast("int")
    weeks = F.floor((F.lit(learned) + weekday) / 7)  # how often the weekday was seen
    forecast = (F.col("Past") + pattern_weeks * F.col("ZonePast") * share / weeks) / (weeks + pattern_weeks)
    return general.select("PickUpLocationId", F.date_add(F.lit(week_start), weekday).alias("PickUpDate"),
                          (F.col("Slot") % 24).alias("PickUpHour"), "Trips", forecast.alias("Forecast"))
