"""Stored Bronze, Silver and Gold layers under one output root.

Each layer is written once and the next layer reads the stored result back,
so no raw file is scanned more than once per run and deduplication runs
exactly once: every report describes the same survivors. Writes replace only
the job's own eight datasets; anything else under the root is left alone.

Layout under the root::

    bronze/yellow  bronze/green                  Parquet, raw text columns
    silver/merged  silver/valid  silver/deduped  Parquet
    silver/invalid                               CSV with header, original text
    gold/locations gold/vendors                  CSV with header

A stopped run is recovered by running again: every dataset is rewritten in
overwrite mode, so none keeps rows of the stopped run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators import conform, dedupe, reports, validate
from tripmill.schema import GREEN, LOCATIONS_SCHEMA, TEXT_SCHEMA, TYPED_SCHEMA, VENDORS_SCHEMA, YELLOW
from tripmill.sources import feeds, sinks

BRONZE_YELLOW = "bronze/yellow"
BRONZE_GREEN = "bronze/green"
SILVER_MERGED = "silver/merged"
SILVER_VALID = "silver/valid"
SILVER_INVALID = "silver/invalid"
SILVER_DEDUPED = "silver/deduped"
GOLD_LOCATIONS = "gold/locations"
GOLD_VENDORS = "gold/vendors"

# Silver Parquet schemas are fixed, so reading them back needs no footer scan.
KNOWN_PARQUET_SCHEMAS = {SILVER_MERGED: TEXT_SCHEMA, SILVER_VALID: TYPED_SCHEMA,
                         SILVER_DEDUPED: TYPED_SCHEMA}

ALL_DATASETS = (BRONZE_YELLOW, BRONZE_GREEN, SILVER_MERGED, SILVER_VALID, SILVER_INVALID,
                SILVER_DEDUPED, GOLD_LOCATIONS, GOLD_VENDORS)


@dataclass(frozen=True)
class Layers:
    """Paths of the stored datasets under one output root."""

    spark: SparkSession
    root: str

    def path(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{dataset}"

    # Reading stored datasets -------------------------------------------------
    def read(self, dataset: str) -> DataFrame:
        """A stored dataset, read with its known schema (Bronze keeps the feed's own)."""
        if dataset == SILVER_INVALID:
            return sinks.read_csv(self.spark, self.path(dataset), TEXT_SCHEMA)
        if dataset in (GOLD_LOCATIONS, GOLD_VENDORS):
            schema = LOCATIONS_SCHEMA if dataset == GOLD_LOCATIONS else VENDORS_SCHEMA
            return sinks.read_csv(self.spark, self.path(dataset), schema)
        if dataset in KNOWN_PARQUET_SCHEMAS:
            return sinks.read_parquet(self.spark, self.path(dataset), KNOWN_PARQUET_SCHEMAS[dataset])
        return sinks.read_parquet(self.spark, self.path(dataset))

    def manifest(self, datasets: Iterable[str]) -> DataFrame:
        """One ``(dataset, row_count)`` row per stored dataset, counted from storage."""
        parts = [self.read(d).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(d).alias("dataset"), "row_count") for d in datasets]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Writing layers ------------------------------------------------------------
    def bronze_ingest(self, yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
        """Land each raw feed unchanged as Parquet; returns the manifest."""
        sinks.write_parquet(yellow_raw, self.path(BRONZE_YELLOW), mode="overwrite")
        sinks.write_parquet(green_raw, self.path(BRONZE_GREEN), mode="overwrite")
        return self.manifest([BRONZE_YELLOW, BRONZE_GREEN])

    def silver_conform(self, yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
        """Conform and stack both feeds; store and return the merged table."""
        merged = conform.merge_feeds(conform.conform_feed(yellow_raw, YELLOW),
                                     conform.conform_feed(green_raw, GREEN))
        sinks.write_parquet(merged, self.path(SILVER_MERGED), mode="overwrite")
        return self.read(SILVER_MERGED)

    def silver_validate(self, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store valid trips (typed Parquet) and invalid ones (text CSV); return both."""
        sinks.write_parquet(validate.valid_trips(merged), self.path(SILVER_VALID), mode="overwrite")
        sinks.write_csv(validate.invalid_trips(merged), self.path(SILVER_INVALID), mode="overwrite")
        return self.read(SILVER_VALID), self.read(SILVER_INVALID)

    def silver_dedupe(self, valid: DataFrame) -> DataFrame:
        """Store and return the deduplicated valid trips."""
        sinks.write_parquet(dedupe.dedupe_trips(valid), self.path(SILVER_DEDUPED), mode="overwrite")
        return self.read(SILVER_DEDUPED)

    def gold_publish(self, deduped: DataFrame,
                     datasets: Iterable[str] = (GOLD_LOCATIONS, GOLD_VENDORS)) -> DataFrame:
        """Write the Gold reports as headed CSV; returns their manifest.

        Each report has one row per location or vendor; adaptive execution
        folds its final shuffle to as few files as its size warrants.
        """
        builders = {GOLD_LOCATIONS: reports.location_report, GOLD_VENDORS: reports.vendor_report}
        datasets = list(datasets)
        for dataset in datasets:
            sinks.write_csv(builders[dataset](deduped), self.path(dataset), mode="overwrite")
        return self.manifest(datasets)


def full_refresh(spark: SparkSession, yellow_path: str, green_path: str, root: str,
                 fmt: str = "csv") -> DataFrame:
    """Run Bronze, Silver and Gold as one repeatable full refresh under ``root``.

    Both inputs are opened and their columns checked before anything is
    written, so a missing input or a feed in place of the other fails the run
    with every existing dataset intact. Silver is built from
    the stored Bronze Parquet (columnar, pruned to nine columns) and Gold from
    the stored deduplicated table. Returns the eight-row manifest.
    """
    yellow_raw = feeds.read_feed(spark, yellow_path, fmt)
    green_raw = feeds.read_feed(spark, green_path, fmt)
    conform.conform_and_merge(yellow_raw, green_raw)  # fails when a needed column is missing
    layers = Layers(spark, root)
    layers.bronze_ingest(yellow_raw, green_raw)
    merged = layers.silver_conform(layers.read(BRONZE_YELLOW), layers.read(BRONZE_GREEN))
    valid, _ = layers.silver_validate(merged)
    deduped = layers.silver_dedupe(valid)
    layers.gold_publish(deduped)
    return layers.manifest(ALL_DATASETS)


def full_refresh_from_dir(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """:func:`full_refresh` over the Parquet feeds kept in one source folder."""
    return full_refresh(spark, feeds.feed_path(source_dir, YELLOW),
                        feeds.feed_path(source_dir, GREEN), root, fmt="parquet")
