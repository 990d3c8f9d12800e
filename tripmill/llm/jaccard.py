"""Near duplicates: documents linked by the overlap of their word shingles.

Most shingles occur in one document only, and a document with many of those is
similar to no other. Shingles are therefore counted first. Sets that share one
of their rarest shingles form clusters, and within these, blocks of sets are
compared by a sparse matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.components import connected_components
from tripmill.llm.shingles import ShingleSets, SimilarityBound, overlaps, shingle_sets
from tripmill.llm.words import bound_batches, pieces
from tripmill.sources.storage import fresh_location

#: Words in a shingle, and the least share of common shingles in percent.
SHINGLE_WORDS = 5
PERCENT = 80
#: Sets and shingles compared with as many others in one matrix product.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1 << 20
#: A shingle is common if at least one in so many sets of a batch holds it, in one of so many batches.
COMMON_SHARE = 32
COMMON_LEAST = 16
#: What a common shingle counts as; others count as less.
COMMON = 255

_PARCELS = "bucket int, origin int, nodes binary, spare binary, counts binary, marks binary, holders binary"


def _summaries(length: int) -> Callable:
    """Size and key of each document's set; the first of a batch also lists the batch's common shingles."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), length)
                sizes.append(sets.sizes())
                keys.append(sets.keys())
                items.append(sets.items)
            items = np.sort(np.concatenate(items))
            far = max(COMMON_LEAST, batch.num_rows // COMMON_SHARE) - 1
            common = np.unique(items[far:][items[far:] == items[:-far]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(keys)),
                pa.array([common, *[None] * batch.num_rows][:batch.num_rows], pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "node", "common"])

    return summarize


def _parcels(to: np.ndarray, buckets: int, origin: int, node: np.ndarray, spare: np.ndarray, marks: np.ndarray, holders: np.ndarray) -> pa.RecordBatch:
    """Pack marks of sets for the buckets that they go to; marks of a set must be next to each other."""
    order = np.argsort(to.astype(np.uint16 if buckets < 1 << 16 else np.int64), kind="stable")
    to, node, marks, holders = to[order], node[order], marks[order], holders[order]
    begins = np.flatnonzero(np.append(True, (to[1:] != to[:-1]) | (node[1:] != node[:-1]))[:len(to)])
    counts = np.diff(begins, append=len(to)).astype(np.int32)
    node, spare = node[begins], spare[order[begins]].astype(np.int32)
    ends = np.searchsorted(to, np.arange(buckets + 1))
    runs = np.searchsorted(begins, ends)
    full = np.flatnonzero(np.diff(ends)).tolist()
    cut = lambda part, at: pa.array([part[at[k]:at[k + 1]].tobytes() for k in full], pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array(full, pa.int32()), pa.array([origin] * len(full), pa.int32()), cut(node, runs), cut(spare, runs), cut(counts, runs),
        cut(marks, ends), cut(holders, ends)], ["bucket", "origin", "nodes", "spare", "counts", "marks", "holders"])


def _unpacked_marks(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Set, spare, mark and holders of each mark in the parcels."""
    parts = [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (
        ("nodes", np.int64), ("spare", np.int32), ("counts", np.int32), ("marks", np.uint32), ("holders", np.uint8))]
    return np.repeat(parts[0], parts[2]), np.repeat(parts[1], parts[2]), parts[3], parts[4]


def _marks(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(32)).astype(np.uint32)


def _sent(length: int, bound: SimilarityBound, common: np.ndarray, buckets: int) -> Callable:
    """Shingles of each distinct set, on their way to be counted.

    Of the common ones, only as many go as a set with few others needs.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for batch in batches:
            items, nodes, spares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), length)
                keys, rows = np.unique(sets.keys(), return_index=True)
                sets = sets.take(rows[~np.isin(keys, known) & (keys != 0)])
                known = np.union1d(known, keys)
                owner, sizes = sets.owner(), sets.sizes()
                usual = np.flatnonzero(np.isin(sets.items, common))
                usual = usual[np.lexsort((sets.items[usual] % np.uint64(buckets), _marks(sets.items[usual]), owner[usual]))]
                held = np.bincount(owner[usual], minlength=len(sizes))
                place = np.arange(len(usual)) - (np.cumsum(held) - held)[owner[usual]]
                stays = np.ones(len(owner), bool)
                stays[usual[place >= (bound.deciding(sizes) - sizes + held)[owner[usual]]]] = False
                spare = bound.deciding(sizes) - np.bincount(owner[stays], minlength=len(sizes))
                items.append(sets.items[stays])
                nodes.append(sets.keys()[owner[stays]])
                spares.append(spare[owner[stays]])
            item = np.concatenate(items)
            yield _parcels(item % np.uint64(buckets), buckets, 0, np.concatenate(nodes), np.concatenate(spares), _marks(item), np.zeros(len(item), np.uint8))

    return send


def _counted(common: np.ndarray, buckets: int) -> Callable:
    """Shingles that several sets hold, with the number of these, on their way back to their sets."""

    def count(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        node, spare, mark, _ = _unpacked_marks(table)
        order = np.lexsort((node, mark))
        order = order[np.append(True, (np.diff(mark[order]) != 0) | (np.diff(node[order]) != 0))]  # equal sets of several tasks
        mark = mark[order]
        begins = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
        sizes = np.diff(begins, append=len(mark))
        holders = np.minimum(sizes, COMMON - 1).astype(np.uint8)
        holders[np.isin(mark[begins], _marks(common[common % np.uint64(buckets) == bucket]))] = COMMON
        holders = np.repeat(holders, sizes)
        order, mark, holders = (part[holders > 1] for part in (order, mark, holders))
        by_set = np.argsort(node[order], kind="stable")
        order, mark, holders = order[by_set], mark[by_set], holders[by_set]
        return pa.Table.from_batches([_parcels(node[order] % buckets, buckets, bucket, node[order], spare[order], mark, holders)])

    return count


def _rarest(table: pa.Table) -> pa.Table:
    """The shingles by which each set can meet similar ones: its rarest, apart from those it holds alone."""
    node, spare, mark, holders = _unpacked_marks(table)
    sizes = [len(part) // 4 for part in table.column("marks").to_pylist()]
    bucket = np.repeat(table.column("origin").to_numpy(), sizes)
    order = np.lexsort((bucket, mark, holders, node))
    node, spare, mark, bucket = node[order], spare[order], mark[order], bucket[order]
    begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    sizes = np.diff(begins, append=len(node))
    # Shingles that were sent but didn't come back are held by one set alone and come first.
    chosen = np.arange(len(node)) - np.repeat(begins, sizes) < spare + np.repeat(sizes, sizes)
    node, mark, bucket = node[chosen], mark[chosen], bucket[chosen]
    order = np.argsort(bucket, kind="stable")
    full, begins = np.unique(bucket[order], return_index=True)
    cut = lambda part: pa.array([some.tobytes() for some in np.split(part[order], begins[1:])][:len(full)], pa.binary())
    return pa.table({"bucket": pa.array(full, pa.int32()), "marks": cut(mark), "nodes": cut(node)})


def _meetings(table: pa.Table) -> pa.Table:
    """Sets that share one of their rarest shingles, each paired with the least of them."""
    mark = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32)
    node = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64)
    order = np.argsort(mark)
    mark, node = mark[order], node[order]
    begins = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    least = np.repeat(np.minimum.reduceat(node, begins), np.diff(np.append(begins, len(mark))))
    pairs = np.unique(np.stack([least, node], 1)[least != node], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _packed_sets(length: int) -> Callable:
    """Each document's shingles, cut to their first 40 bits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), length)
                high, ends = sets.items.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:], sets.first.tolist()
                items = pa.array([high[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                packed = piece.drop_columns(["text"]).append_column("items", items)
                yield packed.filter(pa.array(sets.keys() == piece.column("node").to_numpy()))  # ids can repeat

    return pack


def _unpacked(packed: list[bytes]) -> ShingleSets:
    first = np.cumsum([0, *(len(items) // 5 for items in packed)])
    items = np.zeros((first[-1], 8), np.uint8)
    items[:, 3:] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 5)
    return ShingleSets(first, items.view("<u8").ravel())


def _linked(bound: SimilarityBound) -> Callable:
    """Links between the sets of two blocks, as few as keep them connected."""

    def link(table: pa.Table) -> pa.Table:
        own = np.array(table.column("block").to_pylist())
        sides, nodes = [], np.array(table.column("node").to_pylist())
        packed = table.column("items").to_pylist()
        one, other = table.column("one")[0].as_py(), table.column("other")[0].as_py()
        rows = [np.flatnonzero(own == one), np.flatnonzero(own == other)]
        for part in rows[:1 + (one != other)]:
            sides.append(_unpacked([packed[k] for k in part]))
        sides = [sides[0], sides[-1]]
        overlap = overlaps(*sides)
        linked = bound.linked(overlap, sides[0].sizes()[:, None] + sides[1].sizes() - overlap)
        left, right = (part[at] for part, at in zip(rows, np.nonzero(linked)))
        least = np.arange(len(nodes))
        while True:  # the least row that links lead to
            near = np.minimum(least[left], least[right])
            now = least.copy()
            np.minimum.at(now, left, near)
            np.minimum.at(now, right, near)
            now = now[now]
            if (now == least).all():
                break
            least = now
        joined = np.flatnonzero(least != np.arange(len(nodes)))
        return pa.table({"a": nodes[least[joined]], "b": nodes[joined]})

    return link


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles, component_id.

    Two documents are linked when the overlap of their sets of word shingles is
    at least ``percent`` of the union. ``component_id`` is the smallest id in a
    document's group. A text without words, or NULL, has an empty set and
    stands alone. All links between different sets count; equal sets are
    compared only once.

    Ids may be NULL or repeat; each row is judged by its own text, and NULL ids
    name no group unless all its ids are NULL.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = fresh_location(spark, "near-duplicates")
    bound, buckets = SimilarityBound(percent), int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id, text = F.col(id_column).cast("long"), F.col(text_column)
    rows = docs.select(F.xxhash64(doc_id, text).alias("row"), doc_id.alias("doc_id"), text.alias("text"))
    rows.mapInArrow(_summaries(shingle_words), "row long, doc_id long, n_shingles long, node long, common array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # A batch lists at most COMMON_SHARE times the shingles of its mean set, which bounds the whole list as well.
    batches = sets.where("common is not null").count()
    common = sets.select(F.explode("common").alias("item")).groupBy("item").count().where(F.col("count") * COMMON_SHARE >= batches).collect()
    common = np.array([r["item"] for r in common], np.int64).view(np.uint64)
    counted = rows.select("text").mapInArrow(_sent(shingle_words, bound, common, buckets), _PARCELS).groupBy("bucket").applyInArrow(
        _counted(common, buckets), _PARCELS)
    met = counted.groupBy("bucket").applyInArrow(_rarest, "bucket int, marks binary, nodes binary").groupBy("bucket").applyInArrow(_meetings, "a long, b long")
    clusters = connected_components(met).toDF("node", "cluster")

    chosen = sets.where("node != 0").groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles")).join(clusters, "node")
    blocks = chosen.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = chosen.join(blocks, "cluster").select(
        "row", "node", "cluster", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    packed = rows.join(placed, "row").select("node", "cluster", "blocks", "block", "text").mapInArrow(
        _packed_sets(shingle_words), "node long, cluster long, blocks int, block int, items binary")
    paired = packed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "node", "items")
    links = paired.groupBy("cluster", "one", "other").applyInArrow(_linked(bound), "a long, b long")

    groups = connected_components(links)
    named = sets.where("node != 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named.join(least, "group").select("node", "component_id").write.parquet(f"{folder}/names")
    names = spark.read.schema("node long, component_id long").parquet(f"{folder}/names")
    return sets.join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """The row with the smallest id from each group of near duplicates, with all its columns.

    Ids must be unique and not NULL, unless ``row_column`` names a stored column
    of unique numbers; a NULL id then counts as the largest.
    """
    if row_column:
        groups = near_duplicates(docs, id_column=row_column, text_column=text_column).select(F.col("doc_id").alias("row"), "component_id")
        ids = docs.select(F.col(row_column).alias("row"), F.col(id_column).alias("id"))
        linked = groups.where("row != component_id").select("component_id").distinct()
        members = groups.join(linked, "component_id").join(ids, "row")
        stays = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("stays"))
        dropped = members.join(stays, "component_id").where("row != stays").select(F.col("row").alias(row_column))
        return docs.join(dropped, row_column, "left_anti")
    dropped = near_duplicates(docs, id_column=id_column, text_column=text_column).where("doc_id != component_id")
    return docs.join(dropped.select(F.col("doc_id").alias(id_column)), id_column, "left_anti")
