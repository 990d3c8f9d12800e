"""Reading raw trip feeds.

A raw feed is read with its header and every column as nullable text: nothing
is inferred, so a malformed value can never fail the read and is judged later
by the validation rules.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import GREEN, YELLOW, FeedLayout


CSV_OPTIONS = {"header": True, "mode": "PERMISSIVE", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: The headers of up to so many files are sent to all tasks, so the lines need no shuffle to meet them.
FEW_FILES = 50_000


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated feed files with a header line, all columns as text.

    Each value belongs to the column that its own file's header names, ignoring
    case, whatever the order of the other files. The result has the columns of
    all files, NULL where a file lacks one. Only a column that trips are made of
    is missing from the result if one file lacks it, so conforming the feed
    fails. Blank lines are skipped, short rows are padded with NULL and
    surplus fields are dropped; quoted values may hold commas, doubled quotes
    and line breaks. Empty fields, quoted or not, become NULL.

    The lines are first looked through for headers and for quotes left open.
    Tasks share large files, unless a quoted value may run over several lines:
    then each file is read by one task.
    """
    times = [layout.sources["PickUpDateTime"].lower() for layout in (YELLOW, GREEN)]
    line = F.lower("value")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.when(line.contains(times[0]) | line.contains(times[1]), line).alias("header"),
        ((F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("open"))
    files = lines.groupBy("file").agg(F.min("header").alias("header"), F.max("open").alias("open"))
    found = files.groupBy("header").agg(F.max("open").alias("open"), F.count(F.lit(1)).alias("files")).collect()
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", None).option("multiLine", any(row["open"] for row in found))
    if len(found) < 2:
        return reader.csv(path)
    columns = {row["header"]: [name.lower() for name in _names(row["header"])] for row in found}
    names = list(dict.fromkeys(name for own in columns.values() for name in own))
    needed = {name.lower() for layout in (YELLOW, GREEN) for name in layout.sources.values()}
    names = [name for name in names if name not in needed or all(name in own for own in columns.values())]
    if any(row["open"] for row in found):
        lists = files.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
        parts = [reader.csv([unquote(file) for file in row["files"]]).toDF(*columns[row["header"]]) for row in lists]
        return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts).select(*names)
    headers = files.select("file", "header")
    few = sum(row["files"] for row in found) <= FEW_FILES
    return _read_by_header(spark, path, F.broadcast(headers) if few else headers, columns, names)


def _names(header: str | None) -> list[str]:
    """The names in a header line; none for files without a header that names a trip's times."""
    return next(csv.reader([header])) if header else []


def _read_by_header(spark: SparkSession, path: str, headers: DataFrame, columns: dict[str, list[str]], names: list[str]) -> DataFrame:
    """Records of files with different headers, each placed by its own file's header."""
    width = max(map(len, columns.values()))
    options = {name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"}
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value").where("value != ''")
    lines = lines.join(headers, "file").where(F.lower("value") != F.col("header"))
    fields = lines.select("header", F.from_csv("value", ", ".join(f"f{k} string" for k in range(width)), options).alias("fields"))

    def value(name: str) -> Column:
        places = [(header, own.index(name)) for header, own in columns.items() if name in own]
        found = F.coalesce(*[F.when(F.col("header") == header, F.col(f"fields.f{place}")) for header, place in places])
        return F.nullif(found, F.lit("")).alias(name)

    return fields.select(*map(value, names))


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed that was already landed as Parquet, every column as text."""
    df = spark.read.parquet(path)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed stored as ``csv`` files or as a ``parquet`` dataset."""
    if fmt == "csv":
        return read_feed_csv(spark, path)
    if fmt == "parquet":
        return read_feed_table(spark, path)
    raise ValueError(f"unsupported feed format {fmt!r}; expected 'csv' or 'parquet'")


def feed_path(source_dir: str, layout: FeedLayout) -> str:
    """Where a source folder keeps one feed: ``<dir>/<name>_tripdata.parquet``."""
    return f"{source_dir.rstrip('/')}/{layout.name}_tripdata.parquet"


def feed_lines_path(source_dir: str) -> str:
    """Where a source folder keeps the raw CSV lines of separate feed files."""
    return f"{source_dir.rstrip('/')}/feed_lines.parquet"


def arrivals_path(source_dir: str) -> str:
    """Where a source folder keeps the trips of both feeds with their time of receipt."""
    return f"{source_dir.rstrip('/')}/trip_arrivals.parquet"
