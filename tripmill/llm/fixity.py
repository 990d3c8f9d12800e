"""Fixity audits of web archives: hash trees that lead to damaged records.

The records of an archive file are the leaves of its tree. The nodes above
them cover ordered ranges of offsets, each level wider than the one below, up
to the root. Two replicas are compared from their roots down, and only where
the nodes differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.sources.storage import fresh_location

#: Bytes that a node of each level covers, from the leaves up.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)
#: Pages stored in one archive file.
PAGES_EACH = 5000


def warc_record(url: Column, body: Column) -> Column:
    """A WARC 1.1 resource record with the given target and content; NULLs are empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame, pages_each: int = PAGES_EACH) -> DataFrame:
    """Lay pages out in archive files by id: archive, offset, length, record.

    ``pages`` has page_id, url and html. A file holds the pages of
    ``pages_each`` consecutive ids.
    """
    rows = pages.select("page_id", F.floor(F.col("page_id") / pages_each).alias("archive"), warc_record(F.col("url"), F.col("html")).alias("record"))
    rows = rows.withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("archive").orderBy("page_id", "length", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record")


def _parents(nodes: DataFrame, width: int | None) -> DataFrame:
    """Nodes over the ranges of ``width`` bytes that hold the given ones; the root for None."""
    start = F.lit(0).cast("long") if width is None else F.col("offset") - F.pmod("offset", F.lit(width))
    joined = F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("offset", "digest"))), lambda n: F.concat_ws(":", n.offset, n.digest)))
    return nodes.groupBy("archive", start.alias("start")).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed("start", "offset")


def build_tree(records: DataFrame) -> list[DataFrame]:
    """Hash tree over (archive, offset, record): its levels from the records to the roots.

    The levels are stored in the shared folder; they hold digests only.
    """
    spark, folder = records.sparkSession, fresh_location(records.sparkSession, "hash-tree")
    level = records.select("archive", "offset", F.sha2(F.coalesce("record", F.lit("")), 256).alias("digest"))
    levels = []
    for number, width in enumerate((0, *RANGES, None)):
        level = level if width == 0 else _parents(levels[-1], width)
        level.write.parquet(f"{folder}/{number}")
        levels.append(spark.read.schema("archive long, offset long, digest string").parquet(f"{folder}/{number}"))
    return levels


def compare_trees(primary: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records that differ between two trees: archive, offset and damage.

    ``damage`` is changed, missing (from the replica) or extra. Below the roots,
    only nodes under differing ones are compared. Records that repeat an offset
    are told apart by their digests.
    """
    spark, folder = primary[0].sparkSession, fresh_location(primary[0].sparkSession, "differing-nodes")
    differing = above = None
    for width, ours, theirs in zip((None, *reversed(RANGES), 0), reversed(primary), reversed(replica)):
        nodes = ours.withColumn("own", F.lit(True)).unionAll(theirs.withColumn("own", F.lit(False)))
        if differing is not None:
            parent = F.lit(0).cast("long") if above is None else F.col("offset") - F.pmod("offset", F.lit(above))
            nodes = nodes.withColumn("parent", parent).join(
                differing.select("archive", F.col("offset").alias("parent")), ["archive", "parent"], "left_semi")
        differing = nodes.groupBy("archive", "offset").agg(
            F.array_sort(F.collect_list(F.when(F.col("own"), F.col("digest")))).alias("ours"),
            F.array_sort(F.collect_list(F.when(~F.col("own"), F.col("digest")))).alias("theirs")).where("ours != theirs")
        differing.write.parquet(f"{folder}/{width}")  # few nodes; without this, each level's plan would hold those above it twice
        differing = spark.read.schema(differing.schema).parquet(f"{folder}/{width}")
        above = width
    return differing.select("archive", "offset", F.when(F.size("theirs") == 0, "missing").when(F.size("ours") == 0, "extra").otherwise("changed").alias("damage"))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of a replica, given both sides' (archive, offset, record)."""
    return compare_trees(build_tree(primary), build_tree(replica))
