"""Turning a row count back into rows without a hot task.

A row that stands for ``n`` identical rows first becomes ``ceil(n / chunk)``
rows, which are spread over the cluster by hash; each of those then becomes at
most ``chunk`` rows. So a single large count is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish)."""
    cols = df.columns
    n = F.col(count_col).cast("long")
    zero, one, most = (F.lit(k).cast("long") for k in (0, 1, chunk))
    chunks = df.where(n >= 1).withColumn("_chunk", F.explode(F.sequence(zero, F.floor((n - 1) / chunk).cast("long"))))
    size = F.least(most, n - F.col("_chunk") * chunk)
    return chunks.repartition(*cols, "_chunk").select(*cols, F.explode(F.sequence(one, size)).alias("_i")).select(*cols)
