"""A distributed positional inverted index, and benchmark passages found with it.

Documents are indexed in segments of a few megabytes: for every word of a
segment, the list of places where it stands. A phrase is found in a segment by
taking the places of its rarest word and looking for each other word at its own
distance from there. Every segment answers for its own documents, so the index
and a search over it spread over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.words import ALPHANUMERIC, split_words, text_bytes
from tripmill.sources.storage import fresh_location

#: Bytes of text in a segment of the index.
SEGMENT_BYTES = 2 << 20
#: Bytes of benchmark text searched for in one pass over the index.
BLOCK_BYTES = 16 << 20
#: Consecutive words that count as taken from a benchmark item.
WINDOW = 10
#: Places a word may be away from its own in a proximity match.
SLOP = 2
#: Places compared at once.
_COMPARED = 1 << 18

_INDEX = "segment long, doc_ids array<long>, n_words array<long>, terms binary, ends binary, places binary"
_FOUND = "segment long, row int, item string, places array<int>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        _, offsets = text_bytes(batch.column(1))
        row = 0
        while row < batch.num_rows:
            upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEGMENT_BYTES, "right")) - 1)
            part = batch.slice(row, upto - row)
            words = split_words(part.column(1), ALPHANUMERIC, fold=True)
            places = np.argsort(words.hashes, kind="stable").astype(np.int32)
            ordered = words.hashes[places]
            last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)[:len(ordered)])
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([words.counts()], pa.list_(pa.int64())), pa.array([ordered[last].tobytes()], pa.binary()),
                pa.array([(last + 1).astype(np.int32).tobytes()], pa.binary()), pa.array([places.tobytes()], pa.binary())],
                ["segment", "doc_ids", "n_words", "terms", "ends", "places"])
            number += 1
            row = upto


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings of all words of whole texts, one row for each segment.

    Words are runs of digits, letters and characters outside ASCII; A to Z
    count as a to z. Texts that are NULL or empty are indexed without words.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(_segments, _INDEX)


@dataclass
class Phrases:
    """Word sequences of one length, with the item that each comes from."""

    words: np.ndarray  # (phrases, length)
    items: np.ndarray


def benchmark_phrases(texts: list[str | None], window: int = WINDOW) -> list[Phrases]:
    """All windows of each text; a text of fewer words is one window."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, fold=True)
    by_length: dict[int, list[tuple[int, int]]] = {}
    for item, (start, end) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        length = min(window, end - start)
        if length:
            by_length.setdefault(length, []).extend((item, k) for k in range(start, end - length + 1))
    return [Phrases(words.hashes[np.array([k for _, k in at])[:, None] + np.arange(length)], np.array([item for item, _ in at]))
            for length, at in by_length.items()]


def _matches(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, first: np.ndarray,
             slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases found in a segment: item, first place, and whether word for word."""
    length = phrases.words.shape[1]
    rank = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    there = (terms[rank] == phrases.words).all(1)
    rank, items = rank[there], phrases.items[there]
    if not len(rank):
        return
    begins = np.concatenate(([0], ends[:-1]))
    sizes = (ends - begins)[rank]
    rarest = sizes.argmin(1)
    row = np.arange(len(rank))
    size, begin = sizes[row, rarest], begins[rank[row, rarest]]
    keys = (np.repeat(np.arange(len(terms)), ends - begins) << 32) + places
    total = np.cumsum(size)
    # A list of places longer than one comparison is cut as well.
    for since in range(0, int(total[-1]), _COMPARED):
        at = np.arange(since, min(since + _COMPARED, int(total[-1])))
        phrase = np.searchsorted(total, at, "right")
        start = places[begin[phrase] + at - (total - size)[phrase]] - rarest[phrase]
        start_doc = np.searchsorted(first, start, "right")
        fits = (start >= 0) & (start + length <= first[np.minimum(start_doc, len(first) - 1)])
        phrase, start = phrase[fits], start[fits]
        exact = np.ones(len(phrase), bool)
        for k in range(length):
            wanted = (rank[phrase, k] << 32) + start + k
            after = np.searchsorted(keys, wanted)
            away = np.minimum(np.abs(keys[np.minimum(after, len(keys) - 1)] - wanted), np.abs(keys[np.maximum(after - 1, 0)] - wanted))
            near = away <= slop
            phrase, start, exact = phrase[near], start[near], exact[near] & (away[near] == 0)
        yield items[phrase], start, exact


def _search(phrases: list[Phrases], names: list[str | None], slop: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                segment, counts, *packed = (column[k].as_py() for column in batch.columns)
                terms, ends, places = (np.frombuffer(part, kind) for part, kind in zip(packed, (np.uint64, np.int32, np.int32)))
                if not len(terms):
                    continue
                first = np.concatenate(([0], np.cumsum(counts)))
                found: dict[tuple[int, str | None], set[int]] = {}
                for some in phrases:
                    length = some.words.shape[1]
                    for items, starts, exact in _matches(some, terms, ends, places, first, slop):
                        rows = np.searchsorted(first, starts, "right") - 1
                        for item, start, row, same in zip(items.tolist(), starts.tolist(), rows.tolist(), exact.tolist()):
                            hit = found.setdefault((row, names[item]), set())
                            if same:
                                hit.update(range(start, start + length))
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([segment] * len(found), pa.int64()), pa.array([row for row, _ in found], pa.int32()),
                        pa.array([item for _, item in found], pa.string()),
                        pa.array([sorted(hit) for hit in found.values()], pa.list_(pa.int32()))], ["segment", "row", "item", "places"])

    return search


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document, its words that lie in passages of benchmark items.

    ``items`` has the columns item_id and text. A passage is ``window``
    consecutive words of an item, or a whole item of fewer words. Returns
    doc_id, n_words, n_hit (words inside any passage), items (ids whose
    passages occur, sorted as text) and near_items (those that occur with words
    up to ``slop`` places off, word-for-word ones included).

    The index is stored in the shared folder and searched for the items in
    blocks of bounded size; what one block finds is stored before the next is
    made, so the driver and the tasks hold the phrases of one block. Rows without text have no words; an item without an
    id marks words but is not listed; repeated rows count separately.
    """
    spark = docs.sparkSession
    path, found_path = fresh_location(spark, "positional-index"), fresh_location(spark, "benchmark-passages")
    build_index(docs, id_column, text_column).write.option("compression", "zstd").parquet(path)
    index = spark.read.schema(_INDEX).parquet(path)
    rows = items.select(F.col("item_id").cast("string").alias("item"), F.col("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = benchmark_phrases([row["text"] for row in part], window)
        index.select("segment", "n_words", "terms", "ends", "places").mapInArrow(
            _search(phrases, [row["item"] for row in part], slop), _FOUND).write.mode("append").parquet(found_path)
    by_doc = spark.read.schema(_FOUND).parquet(found_path).groupBy("segment", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("places") > 0, F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc"))
    none = F.array().cast("array<string>")
    return every.join(by_doc, ["segment", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without any passage of a benchmark item, with all their columns.

    Rows are dropped by ``id_column``, which must be unique and not NULL.
    """
    hit = find_benchmark_text(docs, items, slop=0, id_column=id_column, text_column=text_column).where("n_hit > 0")
    return docs.join(hit.select(F.col("doc_id").alias(id_column)).distinct(), id_column, "left_anti")
