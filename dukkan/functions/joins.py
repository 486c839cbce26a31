"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds above which a lookup table is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and their text are few enough, else leave it to a shuffle join.

    Used for the catalogue-sized tables (products, categories, coupons) that a
    hot product or coupon would otherwise skew in a sort-merge join. The check
    reads at most ``max_rows + 1`` rows of the already-pruned projection. It is
    made anew for every join, since a table may grow between two jobs.
    """
    width = F.octet_length(F.to_json(F.struct(*[df[c] for c in df.columns])))
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= BROADCAST_BYTES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when a scan arrives in fewer partitions.

    A table stored as one large file with one row group is read by one task;
    CPU-heavy steps (JSON parsing, signature hashing) then run on one core.
    Inputs that already have enough partitions are returned unchanged, so on
    a cluster reading many files this adds nothing.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
