"""Exact duplicates: rows whose texts are equal but for the case of A to Z."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmill.llm.cuckoo import CuckooIndex
from tripmill.llm.words import text_bytes

#: Digests that a map task gathers before it hands them on.
GATHERED = 100_000


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8, with A to Z in lower case; NULL counts as empty."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    view, ends = memoryview(data), offsets.tolist()
    return pa.array([hashlib.sha256(view[a:b]).digest() for a, b in zip(ends, ends[1:])], pa.binary())


def _merged(limit: int | None):
    """One row for each digest of a task's rows; of the ids the largest stays live."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            found = list(index)
            return pa.RecordBatch.from_arrays([
                pa.array([key for key, _ in found], pa.binary()),
                pa.array([value[0] for _, value in found], pa.int64()),
                pa.array([value[1] for _, value in found], pa.int64())], ["digest", "keep_id", "group_size"])

        index = CuckooIndex()
        for batch in batches:
            for key, row_id, count in zip(*(column.to_pylist() for column in batch.columns)):
                live = index.find(key)
                if live is None:
                    index.insert(key, (row_id, count))
                    continue
                if live[0] is None or (row_id is not None and row_id > live[0]):
                    live, row_id = (row_id, live[1]), live[0]
                index.delete(key)
                index.insert(key, (live[0], live[1] + count))
            if limit and len(index) >= limit:
                yield rows()
                index = CuckooIndex()
        yield rows()

    return merge


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest of (digest, id): digest, keep_id, group_size.

    Every task keeps a cuckoo-filter index of live digests. Tasks first merge
    the rows they read, so a digest that fills a third of the table reaches its
    final task as one row from each of them.
    """
    schema = "digest binary, keep_id long, group_size long"
    rows = digests.toDF("digest", "keep_id").withColumn("group_size", F.lit(1).cast("long"))
    return (rows.mapInArrow(_merged(GATHERED), schema)
            .repartition("digest").mapInArrow(_merged(None), schema))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: doc_id, keep_id, group_size, kept and the digest of its text.

    Of rows with equal texts, the one with the largest id is kept. NULL texts
    are equal to empty ones. A NULL id is kept only in a group without other
    ids. Rows that repeat the kept id are all kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("digest"))
    groups = digest_groups(rows.select("digest", F.col("doc_id").cast("long")))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    If ``row_column`` names a stored column of unique numbers, exactly one row
    of each group stays, also where ids are NULL or repeat.
    """
    if row_column:
        rows = docs.select(F.col(row_column).alias("row"), F.col(id_column).cast("long").alias("doc_id"), text_digest(F.col(text_column)).alias("digest"))
        copies = rows.join(digest_groups(rows.select("digest", "doc_id")).where("group_size > 1"), "digest")
        stays = copies.where("doc_id <=> keep_id").groupBy("digest").agg(F.min("row").alias("stays"))
        dropped = copies.join(stays, "digest").where("row != stays").select(F.col("row").alias(row_column))
        return docs.join(dropped, row_column, "left_anti")
    dropped = exact_duplicates(docs, id_column, text_column).where("not kept").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti")
