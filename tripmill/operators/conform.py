"""Conforming raw feeds to the canonical trip columns and stacking them.

Conforming is a single projection: each canonical column is the feed's source
column, text unchanged, so Catalyst collapses it into the scan and prunes the
other raw columns down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.schema import CANONICAL_COLUMNS, FeedLayout, feed_layout


def resolve_columns(df: DataFrame, wanted: dict[str, str]) -> dict[str, str]:
    """Map each wanted target to the frame's actual column, matching names ignoring case.

    Raises ``ValueError`` naming every source column that is absent.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = sorted(src for src in wanted.values() if src.lower() not in by_lower)
    if missing:
        raise ValueError(f"missing source columns: {', '.join(missing)}")
    return {dst: by_lower[src.lower()] for dst, src in wanted.items()}


def conform_feed(df: DataFrame, feed: str | FeedLayout, with_feed: bool = False) -> DataFrame:
    """Map a raw feed to the nine canonical text columns, in canonical order.

    ``feed`` is the tag ``'Y'`` or ``'G'`` (or a layout). Text is copied
    unchanged and all other raw columns are dropped. With ``with_feed`` a
    leading ``Feed`` column carries the feed's tag.
    """
    layout = feed if isinstance(feed, FeedLayout) else feed_layout(feed)
    actual = resolve_columns(df, layout.sources)
    cols = [F.col(f"`{actual[c]}`").cast("string").alias(c) for c in CANONICAL_COLUMNS]
    if with_feed:
        cols.insert(0, F.lit(layout.tag).alias("Feed"))
    return df.select(*cols)


def merge_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeats are kept and differing columns fail."""
    return first.unionByName(second)


def conform_and_merge(yellow: DataFrame, green: DataFrame, with_feed: bool = False) -> DataFrame:
    """Both raw feeds conformed and stacked: the merged Silver rows."""
    return merge_feeds(conform_feed(yellow, "Y", with_feed), conform_feed(green, "G", with_feed))
