"""The Bronze -> Silver -> Gold flow as one lazily composed plan.

:class:`TripFlow` holds the two raw feeds and derives every stage from them
in the fixed order conform -> merge -> split -> type -> default vendor ->
deduplicate -> aggregate. Nothing runs until an action; each stage is a
DataFrame that Catalyst optimises together with whatever consumes it, so a
report that needs three columns reads three columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import conform, dedupe, profiling, reports, validate
from tripmill.schema import GREEN, YELLOW
from tripmill.sources import feeds


class TripFlow:
    """All derived stages of one pair of raw feeds."""

    def __init__(self, yellow: DataFrame, green: DataFrame):
        self.yellow = yellow
        self.green = green

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> TripFlow:
        """Raw feeds stored as ``yellow_tripdata`` and ``green_tripdata`` in one folder."""
        return cls(feeds.read_feed(spark, feeds.feed_path(source_dir, YELLOW), fmt),
                   feeds.read_feed(spark, feeds.feed_path(source_dir, GREEN), fmt))

    @classmethod
    def from_paths(cls, spark: SparkSession, yellow_path: str, green_path: str,
                   fmt: str = "csv") -> TripFlow:
        """Raw feeds at two explicit paths (CSV files by default)."""
        return cls(feeds.read_feed(spark, yellow_path, fmt), feeds.read_feed(spark, green_path, fmt))

    # Silver: conform and merge -------------------------------------------------
    @cached_property
    def conformed_yellow(self) -> DataFrame:
        """Yellow rows on the nine canonical text columns."""
        return conform.conform_feed(self.yellow, YELLOW)

    @cached_property
    def conformed_green(self) -> DataFrame:
        """Green rows on the nine canonical text columns."""
        return conform.conform_feed(self.green, GREEN)

    @cached_property
    def merged(self) -> DataFrame:
        """Both feeds on the nine canonical text columns, stacked."""
        return conform.merge_feeds(self.conformed_yellow, self.conformed_green)

    @cached_property
    def merged_tagged(self) -> DataFrame:
        """The merged rows with a leading ``Feed`` tag ('Y' or 'G')."""
        return conform.conform_and_merge(self.yellow, self.green, with_feed=True)

    # Silver: validate ----------------------------------------------------------
    @cached_property
    def valid(self) -> DataFrame:
        """Valid trips, typed, with the default vendor: the Silver valid table."""
        return validate.valid_trips(self.merged)

    @cached_property
    def invalid(self) -> DataFrame:
        """Invalid trips with their original text: the Silver quarantine."""
        return validate.invalid_trips(self.merged)

    @cached_property
    def valid_tagged(self) -> DataFrame:
        """Valid trips with the feed each came from."""
        return validate.valid_trips(self.merged_tagged, keep=("Feed",))

    # Silver: deduplicate ------------------------------------------------------
    @cached_property
    def deduped(self) -> DataFrame:
        """One valid trip per trip key: the Silver deduplicated table."""
        return dedupe.dedupe_trips(self.valid)

    # Gold ----------------------------------------------------------------------
    def pickup_stats(self) -> DataFrame:
        return reports.pickup_stats(self.deduped)

    def dropoff_stats(self) -> DataFrame:
        return reports.dropoff_stats(self.deduped)

    def location_report(self) -> DataFrame:
        return reports.location_report(self.deduped)

    def vendor_report(self) -> DataFrame:
        return reports.vendor_report(self.deduped)

    def stage_counts(self) -> DataFrame:
        """Rows of the raw feeds, valid and invalid trips, and both Gold reports."""
        return profiling.stage_counts(self.merged_tagged)
