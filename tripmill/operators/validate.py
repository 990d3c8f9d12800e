"""Typing, validating and quarantining merged trips.

One never-NULL predicate (:func:`tripmill.functions.parse.is_valid`) and its
complement split the merged rows, so every row lands in exactly one of the
valid and invalid tables. Valid rows are typed and get the default vendor;
invalid rows keep their original text for audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions import parse
from tripmill.schema import CANONICAL_COLUMNS, DEFAULT_VENDOR


def fill_nulls(df: DataFrame, column: str, value) -> DataFrame:
    """Replace NULL in ``column`` with ``value``, cast to the column's own type."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def cast_trips(merged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every merged row typed, NULL where text does not parse, plus ``parse_ok``.

    ``parse_ok`` is TRUE when every non-NULL text parsed. No vendor default is
    applied. Columns named in ``keep`` are carried through in front.
    """
    return merged.select(*keep, *parse.typed_columns(), parse.all_parse().alias("parse_ok"))


def select_rows(df: DataFrame, predicate: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``predicate`` is TRUE, computed in one projection.

    The predicate and the output columns are computed side by side, where they
    share their common subexpressions, so every field is parsed once. The rows
    are then chosen by a generator (each yields a one-element array when it
    qualifies, nothing otherwise) rather than a filter, which would be pushed
    below the projection and parse every field again.
    """
    chosen = df.select(F.coalesce(predicate, F.lit(False)).alias("_chosen"), F.struct(*columns).alias("_row"))
    return chosen.select(F.inline(F.when(F.col("_chosen"), F.array("_row"))))


def valid_trips(merged: DataFrame, keep: tuple[str, ...] = (), rejected: str | None = None) -> DataFrame:
    """Merged rows that pass validation, typed, with missing vendors set to 999.

    With ``rejected``, the other rows come along, with their original text in
    a column of that name that is NULL for valid trips. A caller that needs
    both then checks the merged rows once (see :func:`invalid_trips`).
    """
    columns = [F.col(k) for k in keep] + parse.typed_columns()
    if rejected is None:
        typed = select_rows(merged, parse.is_valid(), columns)
    else:
        typed = merged.select(*columns, F.when(~parse.is_valid(), F.struct(*CANONICAL_COLUMNS)).alias(rejected))
    return fill_nulls(typed, "VendorId", DEFAULT_VENDOR)


def invalid_trips(merged: DataFrame, keep: tuple[str, ...] = (), rejected: str | None = None) -> DataFrame:
    """Merged rows that fail validation, with their nine original text values.

    With ``rejected``, ``merged`` is a result of :func:`valid_trips` that holds them in this column.
    """
    if rejected is not None:
        return merged.where(F.col(rejected).isNotNull()).select(*keep, f"{rejected}.*")
    return select_rows(merged, ~parse.is_valid(), [F.col(c) for c in (*keep, *CANONICAL_COLUMNS)])


def invalid_reason_counts(invalid: DataFrame) -> DataFrame:
    """Invalid rows counted by the first validation rule they fail."""
    return (invalid.select(parse.invalid_reason().alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("RowCount")))


def field_parse_failures(merged: DataFrame) -> DataFrame:
    """Per canonical column: rows holding NULL and rows holding unparseable text.

    One pass over the merged rows computes all eighteen counts; the result is
    then unpivoted to one row per column.
    """
    aggs = []
    for c in CANONICAL_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        # A passenger count is a whole number whatever its size.
        bad = ~F.col(c).rlike(parse.WHOLE_NUMBER_PATTERN) if c == "PassengerCount" else parse.unparseable(c)
        aggs.append(F.count_if(bad).alias(f"{c}__bad"))
    wide = merged.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("null_rows"),
                 F.col(f"{c}__bad").alias("unparseable_rows"))
        for c in CANONICAL_COLUMNS
    ])).alias("r")
    return wide.select(stacked).select("r.*")
