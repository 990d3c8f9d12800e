"""Deterministic deduplication on the trip key, and its audit views.

The survivor of each key is the row that is largest by the survivor order
(NULL lowest). Taking the maximum of a struct is an associative aggregate, so
Spark combines it map-side before the shuffle: a key repeated millions of
times (a stuck meter) reaches its reducer as one partial row per map task, and
the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.expand import repeat_rows
from tripmill.schema import CANONICAL_COLUMNS, SURVIVOR_ORDER, TRIP_KEY


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             columns: Sequence[str]) -> Column:
    """Equality of ``columns`` across two frames, NULL equal to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def dedupe_trips(df: DataFrame, key: Sequence[str] = TRIP_KEY,
                 order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """One row per distinct ``key`` (NULL equal to NULL): the largest by ``order``.

    Columns outside the key and the order break remaining ties, so the
    survivor is fully determined. The output keeps the input's column order.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = list(order) + rest
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    return (df.groupBy(*key).agg(best)
            .select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c)
                      for c in df.columns]))


def distinct_row_counts(df: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Each distinct row with its multiplicity ``_copies`` (map-side combined)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def dedupe_discards(valid: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS,
                    key: Sequence[str] = TRIP_KEY, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """The multiset difference ``valid - dedupe_trips(valid)``: the rows deduplication removes.

    Works on distinct rows with their counts (one map-side combined
    aggregate), from which the survivors are also taken. Survivors are matched
    back on all columns, a key unique per distinct row, so even a hot trip key
    spreads evenly; each distinct row is then emitted ``copies - kept`` times.
    ``valid`` is used on both sides of that join, so it should be a stored table.
    """
    counts = distinct_row_counts(valid, columns)
    kept = dedupe_trips(counts.select(*columns), key, order).withColumn("_kept", F.lit(1))
    c, k = counts.alias("v"), kept.alias("d")
    joined = c.join(k, null_safe_join_condition(c, k, columns), "left")
    removed = joined.select(
        *[c[col].alias(col) for col in columns],
        (F.col("_copies") - F.coalesce(F.col("_kept"), F.lit(0))).alias("_removed"))
    return repeat_rows(removed.where(F.col("_removed") > 0), "_removed").select(*columns)


def duplicate_key_profile(valid: DataFrame, key: Sequence[str] = TRIP_KEY,
                          feed_col: str = "Feed") -> DataFrame:
    """Trip keys held by two or more valid rows.

    ``rows`` counts them, ``distinct_totals`` counts distinct non-NULL
    ``TotalAmount`` values and ``spans_feeds`` tells whether more than one
    feed reported the key. All three aggregates combine map-side.
    """
    return (valid.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("TotalAmount").alias("distinct_totals"),
                 (F.min(feed_col) != F.max(feed_col)).alias("spans_feeds"))
            .where(F.col("rows") >= 2))


def duplicate_summary(profile: DataFrame) -> DataFrame:
    """One row summarising a duplicate key profile and the rows that deduplication removes.

    It keeps one row of each key, so all but one of a key's rows are removed.
    """
    return profile.agg(
        F.count(F.lit(1)).alias("duplicated_keys"),
        F.count_if(F.col("distinct_totals") > 1).alias("disagreeing_keys"),
        F.count_if(F.col("spans_feeds")).alias("cross_feed_keys"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("removed_rows"))
