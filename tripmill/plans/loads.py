"""Silver and Gold layers that grow load by load.

A load is whatever arrives together: one night's trips, or one micro-batch of
a stream. Its valid and invalid trips are stored in a folder of their own, so
loading it again replaces it. The deduplicated table is stored as the change
that each load makes to it: the trips that come in, and the copies that leave
because a better one arrived. So a new load writes and shuffles about as many
trips as it brings, however many are stored. A load that is repeated or taken
back has its change worked out anew, from all valid trips of the days that it
falls on. Gold reports add up stored sums of the changes and never read all
trips again.

Layout under the root::

    silver/valid/Load=<load>/PickUpDay=<day>     Parquet
    silver/invalid/Load=<load>                   CSV with header, original text
    silver/deduped/Load=<load>/PickUpDay=<day>   Parquet, trips that came in (Kept above 0) or left (below 0)
    silver/sums/Load=<load>                      Parquet, partial sums of the reports
    silver/totals                                Parquet, the sums of all loads added up
    silver/withdrawn/Load=<load>                 Parquet, what taking a load back changed
    gold/locations gold/vendors                  CSV with header
    gold/vendor_history/Load=<load>              Parquet, the vendors report after each load

A load that stopped part way is completed by running it again: its valid trips
are stored last, so until then the layers know which days it fell on before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.operators import dedupe, report_sums, validate
from tripmill.plans.layers import GOLD_LOCATIONS, GOLD_VENDORS, SILVER_DEDUPED, SILVER_INVALID, SILVER_VALID, Layers
from tripmill.schema import CANONICAL_COLUMNS, SURVIVOR_ORDER, TEXT_SCHEMA, TRIP_KEY, TYPED_SCHEMA, VENDORS_SCHEMA
from tripmill.sources import sinks

LOAD = "Load"
DAY = "PickUpDay"
#: The day of trips without a pickup time, or with one outside the years 2000 to 2099.
NO_DAY = "other"
#: How often a trip comes into the deduplicated table with a load; below 0 if it leaves.
KEPT = "Kept"
#: The original text of a load's invalid trips, while the load is taken in.
REJECTED = "Rejected"
#: Up to so many new trips are sent to all tasks to find their stored copies.
FEW_TRIPS = 100_000
SILVER_SUMS = "silver/sums"
SILVER_TOTALS = "silver/totals"
SILVER_WITHDRAWN = "silver/withdrawn"
GOLD_VENDOR_HISTORY = "gold/vendor_history"

_BY_LOAD = T.StructType([*TYPED_SCHEMA, T.StructField(LOAD, T.StringType()), T.StructField(DAY, T.StringType())])
_CHANGES = T.StructType([*TYPED_SCHEMA, T.StructField(KEPT, T.IntegerType()), *_BY_LOAD[-2:]])
_SUMS = f"{KEPT} int, Report string, Id int, Trips bigint, " + "".join(
    f"Sum_{m} decimal(22,2), Count_{m} bigint, " for m in report_sums.MEASURES) + f"{LOAD} string"
_HISTORY = T.StructType([VENDORS_SCHEMA["VendorId"], T.StructField("Trips", T.LongType()), *VENDORS_SCHEMA[1:], T.StructField(LOAD, T.StringType())])


def pickup_day() -> Column:
    """The pickup date as text; at most 36,526 different values, whatever the trips hold."""
    time = F.col("PickUpDateTime")
    return F.when(F.year(time).between(2000, 2099), F.date_format(time, "yyyy-MM-dd")).otherwise(NO_DAY)


@dataclass(frozen=True)
class TripLoads:
    """The stored layers under one root, and the loads that they are made of."""

    spark: SparkSession
    root: str

    @property
    def layers(self) -> Layers:
        return Layers(self.spark, self.root)

    def _path(self, dataset: str, load: str | None = None) -> str:
        return self.layers.path(dataset) + ("" if load is None else f"/{LOAD}={load}")

    # Reading ------------------------------------------------------------------
    def valid(self) -> DataFrame:
        """Valid trips of all loads, with the load and pickup day that each is stored under."""
        return sinks.read_parquet_if_stored(self.spark, self._path(SILVER_VALID), _BY_LOAD)

    def invalid(self) -> DataFrame:
        """Quarantined trips of all loads, as original text."""
        return sinks.read_csv(self.spark, self._path(SILVER_INVALID), TEXT_SCHEMA).select(*CANONICAL_COLUMNS)

    def deduped(self) -> DataFrame:
        """The deduplicated trips of all loads."""
        return _in_force(self._changes()).select(*CANONICAL_COLUMNS)

    def vendor_history(self) -> DataFrame:
        """The vendors report as it stood after each load."""
        return sinks.read_parquet(self.spark, self._path(GOLD_VENDOR_HISTORY), _HISTORY)

    # Loading ------------------------------------------------------------------
    def load(self, trips: DataFrame, load: str) -> None:
        """Store one load's trips (canonical text columns) and bring all layers up to date.

        If the load was stored before, its earlier trips are taken out.
        """
        changes = self._changes()
        before = _days(self.valid().select(LOAD, DAY).unionByName(changes.select(LOAD, DAY)).where(F.col(LOAD) == load))
        with _persisted(_with_day(validate.valid_trips(trips, rejected=REJECTED))) as checked:
            valid = checked.where(F.col(REJECTED).isNull()).drop(REJECTED)
            counts = {row[DAY]: row["count"] for row in valid.groupBy(DAY).count().collect()}
            touched = (F.col(LOAD) != load) & F.col(DAY).isin([*(counts.keys() | before)])
            others = changes.where(touched).drop(LOAD)
            with _persisted(others if before else _copies_of(valid, counts, others)) as stored:
                # Other loads' changes may rest on trips that this load had before, so then all copies are compared.
                rivals = self.valid().where(touched).drop(LOAD) if before else _in_force(stored)
                kept = dedupe.dedupe_trips(valid.unionByName(rivals), key=(*TRIP_KEY, DAY)).withColumn(KEPT, F.lit(1))
                change = _add_up(kept.unionByName(stored.withColumn(KEPT, -F.col(KEPT)))).where(F.col(KEPT) != 0)
                change.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(self._path(SILVER_DEDUPED, load))
            written = sinks.read_parquet(self.spark, self._path(SILVER_DEDUPED, load), _CHANGES)
            sinks.write_parquet(report_sums.report_sums(written, KEPT), self._path(SILVER_SUMS, load), mode="overwrite")
            self._publish(load)
            sinks.write_csv(validate.invalid_trips(checked, rejected=REJECTED), self._path(SILVER_INVALID, load), mode="overwrite")
            valid.write.mode("overwrite").partitionBy(DAY).parquet(self._path(SILVER_VALID, load))

    def first_fill(self, trips: DataFrame) -> None:
        """Store many loads at once under a new root; ``trips`` names each trip's load in ``Load``.

        The layers are those that loading them one by one gives, without the
        history of reports.
        """
        valid = _with_day(validate.valid_trips(trips, keep=(LOAD,)))
        valid.write.partitionBy(LOAD, DAY).parquet(self._path(SILVER_VALID))
        sinks.write_csv(validate.invalid_trips(trips, keep=(LOAD,)), self._path(SILVER_INVALID), partition_by=(LOAD,))
        kept = dedupe.dedupe_trips(self.valid(), key=(*TRIP_KEY, DAY)).withColumn(KEPT, F.lit(1))
        kept.hint("rebalance", LOAD, DAY).write.partitionBy(LOAD, DAY).parquet(self._path(SILVER_DEDUPED))
        report_sums.report_sums(self._changes(), LOAD, KEPT).write.partitionBy(LOAD).parquet(self._path(SILVER_SUMS))
        self._publish()

    def withdraw(self, load: str) -> DataFrame:
        """Take a load out of all layers; returns the deduplicated trips that this changes.

        ``Change`` is ``removed`` where no other load holds a copy of the trip,
        and ``replaced`` where the best remaining copy, given by the measures,
        differs from the one kept before.
        """
        copy = F.struct(*SURVIVOR_ORDER)
        rows = self.valid().where(F.col(DAY).isin(list(self._days_of(load))))
        best = rows.groupBy(*TRIP_KEY).agg(F.max(copy).alias("before"), F.max(F.when(F.col(LOAD) != load, copy)).alias("after"))
        changes = best.where(~F.col("before").eqNullSafe(F.col("after"))).select(
            *TRIP_KEY, F.when(F.col("after").isNull(), "removed").otherwise("replaced").alias("Change"),
            *[F.col(f"after.{c}").alias(c) for c in CANONICAL_COLUMNS if c not in TRIP_KEY])
        sinks.write_parquet(changes, self._path(SILVER_WITHDRAWN, load), mode="overwrite")
        self.load(self.spark.createDataFrame([], TEXT_SCHEMA), load)
        return sinks.read_parquet(self.spark, self._path(SILVER_WITHDRAWN, load), changes.schema)

    def _days_of(self, load: str) -> set[str]:
        """Pickup days of the stored trips of a load."""
        return _days(self.valid().where(F.col(LOAD) == load))

    def _changes(self) -> DataFrame:
        """The changes that all loads make to the deduplicated table."""
        return sinks.read_parquet_if_stored(self.spark, self._path(SILVER_DEDUPED), _CHANGES)

    def _sums(self) -> DataFrame:
        """The sums of the deduplicated trips, from those of all changes."""
        def total(column: str) -> Column:
            return F.sum(F.col(KEPT) * F.col(column))

        sums = [f(m) for m in report_sums.MEASURES for f in (
            lambda m: F.when(total(f"Count_{m}") > 0, total(f"Sum_{m}")).alias(f"Sum_{m}"), lambda m: total(f"Count_{m}").alias(f"Count_{m}"))]
        changes = self.spark.read.schema(_SUMS).parquet(self._path(SILVER_SUMS))
        return changes.groupBy("Report", "Id").agg(total("Trips").alias("Trips"), *sums).where("Trips > 0")

    def _publish(self, load: str | None = None) -> None:
        """Write both Gold reports, and the vendors report into the history of ``load``.

        The sums of all changes are added up once and stored. Every report reads that small table.
        """
        sums, path = self._sums(), self._path(SILVER_TOTALS)
        sinks.write_parquet(sums, path, mode="overwrite")
        totals = sinks.read_parquet(self.spark, path, sums.schema)
        vendors = report_sums.vendor_report(totals)
        sinks.write_csv(vendors.drop("Trips"), self._path(GOLD_VENDORS), mode="overwrite")
        sinks.write_csv(report_sums.location_report(totals), self._path(GOLD_LOCATIONS), mode="overwrite")
        if load is not None:
            sinks.write_parquet(vendors, self._path(GOLD_VENDOR_HISTORY, load), mode="overwrite")


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _with_day(valid: DataFrame) -> DataFrame:
    return valid.withColumn(DAY, pickup_day())


def _days(valid: DataFrame) -> set[str]:
    """The pickup days of the trips; see :func:`pickup_day` for how many there can be."""
    return {row[0] for row in valid.select(DAY).distinct().collect()}


def _in_force(changes: DataFrame) -> DataFrame:
    """The trips that came in with one of the changes and did not leave with another."""
    return _add_up(changes).where(F.col(KEPT) > 0).drop(KEPT)


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*CANONICAL_COLUMNS, DAY).agg(F.sum(KEPT).cast("int").alias(KEPT))


def _copies_of(trips: DataFrame, counts: dict[str, int], stored: DataFrame) -> DataFrame:
    """The stored rows with the key of one of the trips, of which ``counts`` tells how many fall on each day.

    Days with few of the trips, such as late ones, are looked through where
    they are stored; only days with many of them are shuffled.
    """
    few, total = [], 0
    for day, count in sorted(counts.items(), key=lambda item: item[1]):
        total += count
        if total <= FEW_TRIPS:
            few.append(day)
    found = []
    for days, send in ((few, F.broadcast), (list(counts.keys() - set(few)), lambda keys: keys)):
        if days or not found:
            keys, rows = (df.where(F.col(DAY).isin(days)) for df in (trips.select(*TRIP_KEY, DAY), stored))
            found.append(rows.join(send(keys), dedupe.null_safe_join_condition(rows, keys, TRIP_KEY), "left_semi"))
    return reduce(DataFrame.unionByName, found)
