"""Bringing quarantined trips back that failed only on a known notation.

Some sources write times as ``MM/dd/yyyy HH:mm``, amounts as ``$14.30`` or
``12,50``, and missing values as ``N/A``. Trips that are valid once these are
read as meant join the valid ones; the others stay quarantined, text unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import parse
from tripmill.operators import validate
from tripmill.operators.dedupe import null_safe_join_condition
from tripmill.plans.flow import TripFlow
from tripmill.plans.layers import SILVER_DEDUPED, SILVER_INVALID, SILVER_MERGED, SILVER_VALID, Layers
from tripmill.schema import CANONICAL_COLUMNS, TRIP_KEY
from tripmill.sources import sinks, storage

SILVER_RECOVERED = "silver/recovered"

_SHORT_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"


def standard_notation(name: str) -> Column:
    """The text of a canonical column with known other notations rewritten.

    Each of them holds a slash, a dollar sign or a comma, so other text is left as it is.
    """
    text, kind = parse.clean(name), parse.COLUMN_KINDS[name]
    if kind == "whole":
        return F.col(name)
    if kind == "timestamp":
        text = F.regexp_replace(text, _SHORT_TIME, "$3-$1-$2 $4:00")
    if kind == "decimal":
        text = F.translate(F.regexp_replace(text, r"^(-?)\$([0-9])", "$1$2"), ",", ".")
    other = reduce(Column.__or__, [F.col(name).contains(sign) for sign in ("/$," if kind == "decimal" else "/")])
    return F.when(other, F.nullif(text, F.lit("N/A"))).otherwise(F.col(name))


def _reread(trips: DataFrame) -> DataFrame:
    """Trips in standard notation, with their own text in ``original``."""
    return trips.select(F.struct(*CANONICAL_COLUMNS).alias("original"), *[standard_notation(c).alias(c) for c in CANONICAL_COLUMNS])


def repairable_trips(trips: DataFrame) -> DataFrame:
    """Trips that are valid in standard notation, typed, with the default vendor."""
    return validate.valid_trips(_reread(trips))


def unrepairable_trips(trips: DataFrame) -> DataFrame:
    """Trips that stay invalid in any known notation, with their original text."""
    return validate.select_rows(_reread(trips), ~parse.is_valid(), [F.col(f"original.{c}").alias(c) for c in CANONICAL_COLUMNS])


def reprocess_quarantine(layers: Layers) -> DataFrame:
    """Recover trips from the stored quarantine and bring all layers up to date.

    Returns the recovered trips; ``NewKey`` tells whether no valid trip had the
    same key before. The valid and invalid tables are written anew from the
    merged trips, so a run that stopped part way is completed by another. Run
    again after that, it recovers nothing and changes nothing.
    """
    recovered, known = repairable_trips(layers.read(SILVER_INVALID)), layers.read(SILVER_DEDUPED).select(*TRIP_KEY, F.lit(True).alias("known"))
    found = recovered.join(known, null_safe_join_condition(recovered, known, TRIP_KEY), "left").select(
        *[recovered[c] for c in CANONICAL_COLUMNS], F.col("known").isNull().alias("NewKey"))
    sinks.write_parquet(found, layers.path(SILVER_RECOVERED), mode="overwrite")
    merged = layers.read(SILVER_MERGED)
    sinks.write_parquet(repairable_trips(merged), layers.path(SILVER_VALID), mode="overwrite")
    sinks.write_csv(unrepairable_trips(merged), layers.path(SILVER_INVALID), mode="overwrite")
    layers.gold_publish(layers.silver_dedupe(layers.read(SILVER_VALID)))
    return sinks.read_parquet(layers.spark, layers.path(SILVER_RECOVERED), found.schema)


def quarantine_reprocess(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips recovered from the quarantine of both feeds."""
    flow, layers = TripFlow.from_dir(spark, source_dir), Layers(spark, storage.fresh_location(spark, "reprocess-quarantine"))
    valid, _ = layers.silver_validate(layers.silver_conform(flow.yellow, flow.green))
    layers.silver_dedupe(valid)
    return reprocess_quarantine(layers)
