"""Ranked lexical search: the documents that fit the words of each query item best.

Tasks go through their documents block by block. Every query term has a bitmap
of the block's documents that hold it, and the most that it can add to a score
there. The bitmaps of an item's terms give each document a mask of the terms
that it matches. Documents with equal masks form a group with one highest
possible score. Groups are scored from the highest down, until no other group
can reach the documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.llm.words import ALPHANUMERIC, bound_batches, pieces, split_words
from tripmill.sources.storage import fresh_location

#: Documents listed for each item.
TOP = 50
#: Terms of the items searched for in one pass over the documents.
BLOCK_TERMS = 1 << 16
#: Groups of partial results for each item.
SHARES = 64

#: Stands for a NULL id, which comes last among equals.
_LAST = np.iinfo(np.int64).max


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC, fold=True)
            owner, term = np.unique(np.stack([words.owner(), words.hashes.view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([piece.column("item_id").take(pa.array(owner)), pa.array(term)], ["item_id", "term"])


@dataclass
class Postings:
    """Which query terms each document of a block holds: entries by document, then term."""

    lengths: np.ndarray
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _postings(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Postings:
    lengths, keys, counts, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for piece in pieces(batch, "text"):
        words = split_words(piece.column("text"), ALPHANUMERIC, fold=True)
        term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[term] == words.hashes
        key, count = np.unique((words.owner()[known] + rows) * len(vocabulary) + term[known], return_counts=True)
        lengths.append(words.counts())
        keys.append(key)
        counts.append(count)
        rows += piece.num_rows
    document, term = np.divmod(np.concatenate(keys), len(vocabulary))
    return Postings(np.concatenate(lengths), document, term, np.concatenate(counts))


def _statistics(vocabulary: np.ndarray) -> Callable:
    """Documents with each term; for NULL, documents with any term, and all their terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            found = _postings(batch, vocabulary)
            holders += np.bincount(found.term, minlength=len(vocabulary))
            documents += int((found.lengths > 0).sum())
            words += int(found.lengths.sum())
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([
            pa.array([None, *at.tolist()], pa.int32()), pa.array([documents, *holders[at].tolist()], pa.int64()),
            pa.array([words] + [0] * len(at), pa.int64())], ["term", "documents", "words"])

    return count


class _Block:
    """A block of documents, with bitmaps of the query terms that they hold."""

    def __init__(self, found: Postings, ids: np.ndarray, terms: int, documents: int, words: int) -> None:
        self.ids, self.size, self.document, self.term = ids, len(ids), found.document, found.term
        length = 50 + 50 * found.lengths * documents // words
        self.gain = 1_000_000_000 * found.count // (1000 * found.count + 20 * length[found.document])
        self.first = np.searchsorted(found.document, np.arange(self.size + 1))
        order = np.argsort(found.term, kind="stable")
        term, holder = found.term[order], found.document[order]
        width = (self.size + 7) // 8
        cell = term * width + (holder >> 3)
        begins = np.flatnonzero(np.diff(cell, prepend=-1))
        bitmaps = np.zeros(terms * width, np.uint8)
        bitmaps[cell[begins]] = np.bitwise_or.reduceat((128 >> (holder & 7)).astype(np.uint8), begins)
        self.bitmaps = bitmaps.reshape(terms, width)
        self.most = np.zeros(terms, np.int64)
        begins = np.flatnonzero(np.diff(term, prepend=-1))
        self.most[term[begins]] = np.maximum.reduceat(self.gain[order], begins)

    def groups(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents by their mask of matched terms, from the highest possible score down.

        Returns the documents, where each group begins and its highest score.
        Groups that can't reach ``least`` are left out.
        """
        holds = np.unpackbits(self.bitmaps[terms], axis=1, count=self.size)
        highest = (self.most[terms] * weights).astype(float) @ holds  # whole numbers below 2 ** 53
        at = np.flatnonzero(highest >= least)
        masks = np.packbits(holds[:, at], axis=0)
        order = np.lexsort((*masks, -highest[at]))
        new = np.ones(len(at), bool)
        new[1:] = (masks[:, order[1:]] != masks[:, order[:-1]]).any(axis=0)
        begins = np.flatnonzero(new)
        return at[order], begins, highest[at[order[begins]]]

    def scores(self, documents: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        since, sizes = self.first[documents], self.first[documents + 1] - self.first[documents]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(since - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.gain[at] * weight_of[self.term[at]], begins)


def _search(names: list[str | None], queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, documents: int, words: int, top: int) -> Callable:
    """The best documents of each item among those of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        weight_of = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found = _postings(batch, vocabulary)
            if not len(found.term):
                continue
            block = _Block(found, batch.column("doc_id").fill_null(_LAST).to_numpy(), len(vocabulary), documents, words)
            for item, terms in enumerate(queries):
                scores, ids = best[item]
                least = int(scores[-1]) if len(scores) == top else 1
                order, begins, highest = block.groups(terms, weights[terms], least)
                weight_of[terms] = weights[terms]
                ends, done = np.append(begins[1:], len(order)), 0
                while done < len(begins) and highest[done] >= least:
                    upto = int(np.searchsorted(ends, ends[done] + top)) + 1  # groups with about as many documents as are listed
                    some = order[begins[done]:ends[min(upto, len(ends)) - 1]]
                    scores, ids = np.concatenate([scores, block.scores(some, weight_of)]), np.concatenate([ids, block.ids[some]])
                    chosen = np.lexsort((ids, -scores))[:top]
                    chosen = chosen[scores[chosen] > 0]
                    scores, ids = scores[chosen], ids[chosen]
                    least, done = int(scores[-1]) if len(scores) == top else 1, upto
                weight_of[terms] = 0
                best[item] = scores, ids
        sizes = [len(scores) for scores, _ in best]
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in best)])
        yield pa.RecordBatch.from_arrays([
            pa.array([name for name, size in zip(names, sizes) for _ in range(size)], pa.string()),
            pa.array(ids, mask=ids == _LAST), pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for scores, _ in best)]))], ["item_id", "doc_id", "score"])

    return search


def _blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    """Items and their terms, read from the cluster in blocks of bounded size."""
    names, queries, size = [], [], 0
    for row in items.toLocalIterator():
        if size and size + len(row["terms"]) > block_terms:
            yield names, queries
            names, queries, size = [], [], 0
        names.append(row["item_id"])
        queries.append(np.array(row["terms"], np.int64).view(np.uint64))
        size += len(row["terms"])
    if names:
        yield names, queries


def _ranked(found: DataFrame, top: int, *keys) -> DataFrame:
    """The best rows of each key with their ranks."""
    order = Window.partitionBy("item_id", *keys).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``top`` documents for each item: item_id, rank, doc_id and score.

    ``items`` has item_id and text. Terms are runs of letters and digits, with
    A to Z in lower case. A term counts more the fewer documents hold it, the
    more often it occurs and the shorter the document is. Only documents with a
    score above 0 are listed; equal scores are ranked by id, NULL last. NULL
    and empty texts match nothing. The rows of a repeated item id count as one
    text; documents with a repeated id are ranked separately.

    All documents are searched for a block of items at a time.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder, kind = fresh_location(spark, "search"), items.schema["item_id"].dataType
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    queries = items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(_distinct_terms, "item_id string, term bigint")
    queries = queries.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    found = spark.createDataFrame([], "item_id string, doc_id bigint, score bigint")
    for number, (names, terms) in enumerate(_blocks(queries, block_terms)):
        vocabulary = np.unique(np.concatenate(terms))
        counted = rows.select("text").mapInArrow(_statistics(vocabulary), "term int, documents bigint, words bigint").groupBy("term").agg(
            F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
        holders = {r["term"]: r["documents"] for r in counted}
        documents, words = holders.get(None, 0), sum(r["words"] for r in counted)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(k, 0) + 1))) for k in range(len(vocabulary))])
        places = [np.searchsorted(vocabulary, own) for own in terms]
        rows.mapInArrow(_search(names, places, vocabulary, weights, documents, words, top), found.schema).write.parquet(f"{folder}/{number}")
        found = found.unionAll(spark.read.schema(found.schema).parquet(f"{folder}/{number}"))
    # Each task lists its own best; they are thinned out in shares before all of an item's meet.
    best = _ranked(_ranked(found, top, F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))), top)
    return best.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
