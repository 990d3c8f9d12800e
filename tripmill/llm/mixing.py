"""Mixing sources to target weights, by a low-discrepancy schedule.

The words of each source, in shuffled documents, are cut into blocks of equal
size. The training sequence takes one block in each slot. Slot k draws from
the source at the k-th van der Corput point on the sources' cumulative
weights, so any stretch of slots holds the sources in nearly the right shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmill.sources.storage import fresh_location

#: Words in a block.
BLOCK_WORDS = 4096
#: Bits of an order that name the part of a group in which its rows are summed.
PART_BITS = 12

_SIZES = "row bigint, doc_id bigint, source string, size bigint"
_SOURCES = "number int, source string, source_size bigint, target double, words bigint, slots bigint, first_slot bigint"


def count_words(text: Column) -> Column:
    """Words of a text, parted by white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int) -> DataFrame:
    """Words to take from each source, and its slots in the schedule.

    ``sizes`` has source and size. Sources in the order of their names, NULL
    last, get the weights in turn and share ``share`` times all words. None
    gives more than ``most`` times its own; the others share what it can't.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name))
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    sources = sources.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn]).withColumn("limit", most * F.col("source_size"))
    # Words for each unit of weight if just the sources before this one were at their limits; the true level is the largest.
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level)
    sources = sources.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
    sources = sources.withColumn("words", F.floor("target")).withColumn("slots", F.ceil(F.col("words") / block_words))
    first = F.coalesce(F.sum("slots").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return sources.withColumn("first_slot", first).select("number", "source", "source_size", "target", "words", "slots", "first_slot")


def running_total(rows: DataFrame, group: str, order: Column, amount: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the group.

    ``order`` is spread over all 64-bit numbers. Its first bits cut each group
    into parts whose sums are added up first, so no task holds a whole group.
    """
    rows = rows.select("*", order.alias("_order"), amount.alias("_amount"), F.shiftright(order, 64 - PART_BITS).alias("_part"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").agg(F.sum("_amount").alias("_sum")).select(
        group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_part").orderBy("_order", "_amount", *[c for c in ("row",) if c in rows.columns])
    total = F.coalesce(F.sum("_amount").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("_total", total).join(parts, [group, "_part"]).withColumn(
        "before", F.col("_offset") + F.col("_total")).drop("_order", "_amount", "_part", "_total", "_offset")


def schedule(sources: DataFrame) -> DataFrame:
    """Slots of the training sequence: number (the source), slot, and the slot's rank in its source.

    Place x on the cumulative weights belongs to the slot whose number has the
    bits of x in reverse. Numbers whose point lies beyond the last source are
    left out, so each source gets exactly its slots.
    """
    bits = max(1, int(sources.agg(F.sum("slots")).first()[0] or 0).bit_length())
    runs = sources.where("slots > 0").select("number", "first_slot", "slots", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(1000))).alias("since"))
    upto = F.least(F.col("since") + 999, F.col("slots") - 1)
    places = runs.repartition("number", "since").select("number", F.explode(F.sequence(F.col("first_slot") + F.col("since"), F.col("first_slot") + upto)).alias("place"))
    slots = places.select("number", F.conv(F.reverse(F.lpad(F.bin("place"), bits, "0")), 2, 10).cast("long").alias("slot"))
    spread = F.shiftleft(F.col("slot"), 63 - bits)
    return running_total(slots, "number", spread, F.lit(1)).withColumnRenamed("before", "rank")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Which words of each document the mix takes, and when.

    Returns a row for each document: doc_id, source, size (its words),
    source_size, target (words to take from its source) and parts. Each part
    has the slot of the training sequence that it belongs to, its first word in
    the document and its number of words. A source is taken from the start
    again once it is used up, in another order; no word is taken more than
    ``most`` times, rounded up. The order depends on ids alone, so the same
    documents give the same mix. NULL texts have no words and no parts; ids may
    be NULL or repeat. Sources are told apart as text, NULL being one of them.
    """
    spark, folder = docs.sparkSession, fresh_location(docs.sparkSession, "mix")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                count_words(F.col(text_column)).alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.schema(_SIZES).parquet(f"{folder}/sizes")
    source_targets(sizes, weights, share, most, block_words).write.parquet(f"{folder}/sources")
    sources = spark.read.schema(_SOURCES).parquet(f"{folder}/sources")
    named = sizes.withColumnRenamed("source", "name").join(sources, F.col("name").eqNullSafe(F.col("source"))).drop("name")

    # Each source's documents in shuffled order, again for each time that it is used up.
    rounds = F.ceil(F.col("words") / F.col("source_size")).cast("int")
    taken = named.where("size > 0 and words > 0").withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1)))
    taken = taken.withColumn("turn", F.concat_ws(" ", "number", "round"))
    taken = running_total(taken, "turn", F.xxhash64("doc_id", "round"), F.col("size"))
    taken = taken.withColumn("since", F.col("before") + F.col("round") * F.col("source_size"))
    taken = taken.withColumn("upto", F.least(F.col("since") + F.col("size"), "words")).where("since < upto")

    first, last = (F.floor(place / block_words) for place in (F.col("since"), F.col("upto") - 1))
    parts = taken.select("row", "number", "since", "upto", F.explode(F.sequence(first, last)).alias("rank"))
    start = F.greatest(F.col("rank") * block_words, "since")
    end = F.least((F.col("rank") + 1) * block_words, "upto")
    parts = parts.join(schedule(sources), ["number", "rank"]).groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("slot", (start - F.col("since")).alias("start"), (end - start).alias("words")))).alias("parts"))
    none = F.array().cast("array<struct<slot: bigint, start: bigint, words: bigint>>")
    return named.join(parts, "row", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("parts", none).alias("parts"))
