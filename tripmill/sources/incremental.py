"""Ingesting newly arrived raw CSV files, each exactly once, across runs.

State lives beside the data under one target folder::

    data/ingest_run=<run id>/   conformed records of the files of one run
    ledger/                     one row per ingested file: file_name, ingest_run

A run (1) lists the files present, (2) drops those already in the ledger,
(3) writes the records of the rest under a brand-new run id and (4) appends
their names to the ledger. The ledger append is the commit: readers only see
data of runs that reached the ledger. A run stopped before its commit leaves
an orphaned run folder that no reader sees, and the next run ingests those
files again under its own id, so no record is lost or doubled whatever the
arrival order, the number of runs or where a run stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.schema import CANONICAL_COLUMNS
from tripmill.sources import csv_lines

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("ingest_run", T.StringType()),
])


@dataclass(frozen=True)
class FileIngest:
    """Exactly-once ingestion of feed files into one target folder."""

    spark: SparkSession
    target: str

    @property
    def data_path(self) -> str:
        return f"{self.target.rstrip('/')}/data"

    @property
    def ledger_path(self) -> str:
        return f"{self.target.rstrip('/')}/ledger"

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise

    def ledger(self) -> DataFrame:
        """Committed files with the run that ingested them."""
        if not self._exists(self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def pending_files(self, lines: DataFrame) -> DataFrame:
        """Feed files present in ``lines`` that no committed run ingested.

        A file that belongs to neither feed never enters the ledger, so it is
        taken up once its header is mended.
        """
        heads = csv_lines.headers(lines)
        present = heads.where(csv_lines.is_feed(F.col("header"))).select("file_name").distinct()
        return present.join(self.ledger().select("file_name"), "file_name", "left_anti")

    def stage(self, lines: DataFrame) -> tuple[str, DataFrame]:
        """Write the records of pending files under a new run id; nothing is committed.

        Returns the run id and the (materialised) list of staged files.
        """
        run = "r" + uuid.uuid4().hex
        staged_path = f"{self.target.rstrip('/')}/staging/ingest_run={run}"
        self.pending_files(lines).write.mode("errorifexists").parquet(staged_path)
        files = self.spark.read.parquet(staged_path)
        records = csv_lines.conform_lines(lines.join(files, "file_name", "left_semi"))
        records.write.mode("errorifexists").parquet(f"{self.data_path}/ingest_run={run}")
        return run, files

    def commit(self, run: str, files: DataFrame) -> None:
        """Record the staged files of ``run`` in the ledger.

        The entries of one run go to a single file, so the commit appears
        whole or not at all; it holds one short row per file of the run, a
        tiny fraction of the data the run ingests.
        """
        (files.select("file_name", F.lit(run).alias("ingest_run"))
         .coalesce(1).write.mode("append").parquet(self.ledger_path))

    def run(self, lines: DataFrame) -> DataFrame:
        """One ingestion run over the files currently in ``lines``; returns the files it took."""
        run, files = self.stage(lines)
        self.commit(run, files)
        return files

    def read(self) -> DataFrame:
        """The ingested records of every committed run, without the run column."""
        if not self._exists(self.data_path):
            return self.spark.createDataFrame([], csv_lines_schema())
        committed = self.ledger().select("ingest_run").distinct()
        data = self.spark.read.parquet(self.data_path)
        return data.join(committed, "ingest_run", "left_semi").drop("ingest_run")


def csv_lines_schema() -> T.StructType:
    """Schema of conformed feed-file records."""
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS]
    return T.StructType(fields)
