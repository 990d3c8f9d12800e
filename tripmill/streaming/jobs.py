"""Structured Streaming versions of the layer jobs.

Raw feed files landing in a folder are read as file streams (every column
text, schema fixed by the feed layout). Each job is its own streaming query
with its own checkpoint, so any of them can be stopped at any point and
restarted from its saved progress:

* Bronze and Silver use Spark's file sinks, which commit each micro-batch
  exactly once through the sink's metadata log;
* deduplication takes each micro-batch in as a load of its own (see
  ``tripmill.plans.loads``): the stored layers and both Gold reports are
  brought up to date for the days that its trips fall on, and no state is kept
  in the stream itself;
* hour counts are stored for each micro-batch and added up when they are read.
  An hour closes a lateness allowance after its end; later trips still count
  and are told apart as late.

A micro-batch that is repeated after a stop replaces what it stored before.

``available_now=True`` drains what has landed and stops, which is how a
scheduled job catches up; ``processing_time`` keeps a query running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators import conform, validate
from tripmill.plans.layers import BRONZE_GREEN, BRONZE_YELLOW, GOLD_LOCATIONS, GOLD_VENDORS, SILVER_INVALID, SILVER_VALID, Layers
from tripmill.plans.loads import TripLoads
from tripmill.schema import GREEN, YELLOW, FeedLayout
from tripmill.sources import sinks, storage

HOUR_COUNTS = "gold/hour_counts"
BATCH = "Batch"
_HOUR_COUNTS = T.StructType([
    T.StructField("PickUpDate", T.DateType()), T.StructField("PickUpHour", T.IntegerType()),
    T.StructField("Trips", T.LongType()), T.StructField("LateTrips", T.LongType()), T.StructField(BATCH, T.LongType())])

#: Share of a micro-batch's trips picked up by the time that the stream has reached; the rest may have wrong dates.
ON_TIME = 0.99


def layout_schema(layout: FeedLayout) -> T.StructType:
    """All-text schema of a raw feed layout."""
    return T.StructType([T.StructField(c, T.StringType()) for c in layout.columns])


def feed_stream(spark: SparkSession, path: str, layout: FeedLayout, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw rows of feed files landing at ``path`` (a folder or a glob).

    A CSV file whose header differs from the layout stops the stream before
    its batch is written.
    """
    reader = spark.readStream.schema(layout_schema(layout))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).option("emptyValue", None).csv(path)
    return reader.format(fmt).load(path)


@dataclass
class StreamingFlow:
    """The streaming Bronze, Silver and Gold jobs of one pair of landing paths."""

    spark: SparkSession
    yellow_source: str
    green_source: str
    root: str
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None

    @property
    def layers(self) -> Layers:
        return Layers(self.spark, self.root)

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    def _stream(self, layout: FeedLayout) -> DataFrame:
        source = self.yellow_source if layout is YELLOW else self.green_source
        return feed_stream(self.spark, source, layout, self.fmt, self.max_files_per_trigger)

    def merged(self) -> DataFrame:
        return conform.merge_feeds(conform.conform_feed(self._stream(YELLOW), YELLOW),
                                   conform.conform_feed(self._stream(GREEN), GREEN))

    @staticmethod
    def _trigger(writer, available_now: bool, processing_time: str):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)

    def _file_sink(self, df: DataFrame, name: str, dataset: str, fmt: str,
                   available_now: bool, processing_time: str) -> StreamingQuery:
        writer = (df.writeStream.format(fmt).outputMode("append")
                  .option("checkpointLocation", self.checkpoint(name)))
        if fmt == "csv":
            writer = (writer.option("header", True).option("nullValue", "")
                      .option("emptyValue", '""')
                      .option("ignoreLeadingWhiteSpace", False)
                      .option("ignoreTrailingWhiteSpace", False))
        return self._trigger(writer, available_now, processing_time).start(self.layers.path(dataset))

    # Jobs --------------------------------------------------------------------------
    def start_bronze(self, available_now: bool = True,
                     processing_time: str = "1 minute") -> list[StreamingQuery]:
        """Append arriving raw rows, unchanged, to bronze/yellow and bronze/green."""
        return [
            self._file_sink(self._stream(YELLOW), "bronze_yellow", BRONZE_YELLOW, "parquet",
                            available_now, processing_time),
            self._file_sink(self._stream(GREEN), "bronze_green", BRONZE_GREEN, "parquet",
                            available_now, processing_time),
        ]

    def start_silver(self, available_now: bool = True,
                     processing_time: str = "1 minute") -> list[StreamingQuery]:
        """Route arriving trips: typed valid rows and original-text invalid rows."""
        return [
            self._file_sink(validate.valid_trips(self.merged()), "silver_valid", SILVER_VALID,
                            "parquet", available_now, processing_time),
            self._file_sink(validate.invalid_trips(self.merged()), "silver_invalid", SILVER_INVALID,
                            "csv", available_now, processing_time),
        ]

    @property
    def loads(self) -> TripLoads:
        """The layers that :meth:`start_dedupe` keeps up to date."""
        return TripLoads(self.spark, f"{self.root.rstrip('/')}/loads")

    def start_dedupe(self, available_now: bool = True,
                     processing_time: str = "1 minute") -> StreamingQuery:
        """Keep the best row per trip key and both Gold reports current, batch by batch."""
        writer = (self.merged().writeStream.option("checkpointLocation", self.checkpoint("loads"))
                  .foreachBatch(lambda trips, batch: self.loads.load(trips, f"{batch:012d}")))
        return self._trigger(writer, available_now, processing_time).start()

    def start_hour_counts(self, allowance_hours: int = 2, available_now: bool = True,
                          processing_time: str = "1 minute") -> StreamingQuery:
        """Count valid trips per pickup date and hour, and how many came after their hour had closed."""
        path = self.layers.path(HOUR_COUNTS)

        def count(trips: DataFrame, batch: int) -> None:
            stored = sinks.read_parquet_if_stored(trips.sparkSession, path, _HOUR_COUNTS).where(F.col(BATCH) < batch)
            reached = stored.groupBy(BATCH).agg(F.percentile(_hour_number(), ON_TIME, F.col("Trips")).alias("hour")).agg(F.max("hour")).first()[0]
            late = F.coalesce(_hour_number() + 1 + allowance_hours <= F.lit(reached), F.lit(False))
            hours = trips.groupBy(F.to_date("PickUpDateTime").alias("PickUpDate"), F.hour("PickUpDateTime").alias("PickUpHour")).agg(
                F.count(F.lit(1)).alias("Trips"))
            sinks.write_parquet(hours.withColumn("LateTrips", F.when(late, F.col("Trips")).otherwise(0)), f"{path}/{BATCH}={batch}", mode="overwrite")

        writer = (validate.valid_trips(self.merged()).writeStream.foreachBatch(count)
                  .option("checkpointLocation", self.checkpoint("hour_counts")))
        return self._trigger(writer, available_now, processing_time).start()

    # Reading results -----------------------------------------------------------
    def hour_counts(self) -> DataFrame:
        """Trips per pickup date and hour over all batches; NULL pickup times form one row."""
        counts = sinks.read_parquet(self.spark, self.layers.path(HOUR_COUNTS), _HOUR_COUNTS)
        return counts.groupBy("PickUpDate", "PickUpHour").agg(F.sum("Trips").alias("Trips"), F.sum("LateTrips").alias("LateTrips"))


def _hour_number() -> Column:
    return F.unix_date("PickUpDate") * 24 + F.col("PickUpHour")


def drain(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``available_now`` queries to finish; re-raise the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def flow_for_dir(spark: SparkSession, source_dir: str, purpose: str) -> StreamingFlow:
    """Streaming flow over the feed files kept in ``source_dir``, writing under a fresh root."""
    base = source_dir.rstrip("/")
    yellow = f"{base}/{YELLOW.name}_tripdata*.parquet"
    green = f"{base}/{GREEN.name}_tripdata*.parquet"
    return StreamingFlow(spark, yellow, green, storage.fresh_location(spark, purpose))


# Jobs over a source folder, drained once ------------------------------------------

def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the feed files of a folder to Bronze as a stream, drained; manifest of both datasets."""
    flow = flow_for_dir(spark, source_dir, "stream-bronze")
    drain(flow.start_bronze())
    return flow.layers.manifest([BRONZE_YELLOW, BRONZE_GREEN])


def stream_silver_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route streamed trips to Silver valid (typed) and invalid (text), drained; manifest."""
    flow = flow_for_dir(spark, source_dir, "stream-silver")
    drain(flow.start_silver())
    return flow.layers.manifest([SILVER_VALID, SILVER_INVALID])


def stream_dedupe_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream trips into the deduplicated table, drained; the stored table."""
    flow = flow_for_dir(spark, source_dir, "stream-dedupe")
    drain(flow.start_dedupe())
    return flow.loads.deduped()


def stream_vendor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Gold vendors report kept current by the dedupe stream, read after draining."""
    flow = flow_for_dir(spark, source_dir, "stream-vendors")
    drain(flow.start_dedupe())
    return flow.loads.layers.read(GOLD_VENDORS)


def stream_location_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Gold locations report kept current by the dedupe stream, read after draining."""
    flow = flow_for_dir(spark, source_dir, "stream-locations")
    drain(flow.start_dedupe())
    return flow.loads.layers.read(GOLD_LOCATIONS)


def stream_daily_counts_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips per pickup date and hour, and those that came after their hour had closed."""
    flow = flow_for_dir(spark, source_dir, "stream-hours")
    drain(flow.start_hour_counts())
    return flow.hour_counts()
