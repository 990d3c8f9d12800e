"""Writing and reading back stored datasets: Parquet, CSV and JDBC.

Every writer takes an explicit save mode. ``errorifexists`` refuses to touch
an existing path; ``overwrite`` replaces exactly the target dataset and
nothing beside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; expected one of {WRITE_MODES}")
    return mode


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as an unpartitioned Parquet dataset at ``path``."""
    df.write.mode(_check_mode(mode)).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              header: bool = True, single_file: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as comma-separated text, NULL as an empty field.

    Text is written exactly: no outer white space is trimmed. Times are
    written as ``yyyy-MM-dd HH:mm:ss``. ``single_file`` folds the output into
    one part file and is meant only for small report tables. ``partition_by``
    names columns whose values become folders.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(_check_mode(mode))
        .option("header", header)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .partitionBy(*partition_by)
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`, exactly as it was written.

    With a schema, columns are typed, and a header that differs from its names
    fails the read. An empty field reads back as NULL and a quoted empty field as empty
    text (the NUL character stands in as the null marker, so no real text
    matches it). Records may span lines, so text with line breaks survives;
    each file is then read by one task, and the files written by
    :func:`write_csv` are one per writing task.
    """
    reader = (spark.read.option("header", header)
              .option("multiLine", True)
              .option("nullValue", "\u0000")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet dataset, with its stored schema unless one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_parquet_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet dataset, or no rows if nothing was ever stored at ``path``."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_jdbc(df: DataFrame, url: str, table: str,
               properties: Mapping[str, str] | None = None,
               mode: str = "errorifexists") -> None:
    """Load ``df`` into a database table through JDBC.

    The default mode creates a new table and fails, leaving the existing table
    unchanged, when one of that name exists. Credentials travel only in
    ``properties``.
    """
    df.write.jdbc(url, table, mode=_check_mode(mode), properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table through JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
