"""Ordering helpers: exact sequence numbers, first row per key and paging.

A plain ``row_number().over(Window.partitionBy(k).orderBy(...))`` sends every
row of a key to one task, and a window without ``partitionBy`` sends the whole
table to one task. ``sequence_by`` gives the same numbers while splitting each
group into buckets taken from a prefix of the sort key: rows are numbered
inside (group, bucket), bucket sizes are counted (a small table), and each
bucket's offset is the running total of the earlier buckets of its group
(a table with one row per bucket, joined back on the bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def time_bucket(ts: Column, seconds: int = 3600, descending: bool = False) -> Column:
    """Non-null bucket that grows with ``ts`` (ascending, nulls first) or with
    ``ts desc`` (nulls last), matching Spark's default null order for each."""
    base = F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")
    if descending:
        return F.coalesce(-base, F.lit(_LONG_MAX))
    return F.coalesce(base, F.lit(_LONG_MIN))


def value_bucket(col: Column, width: int, descending: bool = False) -> Column:
    """Non-null bucket of a numeric sort key: ``floor(col / width)``."""
    base = F.floor(col / F.lit(width)).cast("long")
    if descending:
        return F.coalesce(-base, F.lit(_LONG_MAX))
    return F.coalesce(base, F.lit(_LONG_MIN))


def sequence_by(
    df: DataFrame,
    order_by: Sequence[Column],
    bucket: Column | None = None,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order within each ``partition_by`` group.

    ``bucket`` must be non-null and non-decreasing along ``order_by`` (use
    ``time_bucket`` or ``value_bucket`` on the first sort column). The result
    equals ``row_number()`` over the same window, as a bigint, but no task holds
    more than one bucket of one group.

    Without ``bucket`` the buckets are balanced ranges of the whole sort key:
    the input is range-partitioned on (group, sort key), which samples split
    points so every range holds about the same number of rows however the
    keys are skewed (one group with a third of the rows, or many rows with one
    timestamp), and the range number becomes the bucket. The tagged input is
    written once to the shared checkpoint folder so both uses of it see the
    same ranges.
    """
    keys = list(partition_by)
    if bucket is None:
        from dukkan.sources.sinks import materialize

        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        split = df.repartitionByRange(ranges, *[F.col(k) for k in keys], *order_by)
        tagged = materialize(split.withColumn("_bucket", F.spark_partition_id().cast("long")), "ranked_input")
    else:
        tagged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Row number and bucket size come from one sorted pass over (group, bucket).
    local = tagged.withColumn("_local", F.row_number().over(within)).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.filter(F.col("_local") == 1).select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = local["_bucket"] == offsets["_o_bucket"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"_o_{k}"])
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_n", "_offset", "_o_bucket", *[f"_o_{k}" for k in keys]
    )


def total_before(df: DataFrame, position: str, amount: str, name: str, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add the sum of ``amount`` over all rows in front of each row, where ``position`` numbers the rows from 1.

    Rows are summed inside buckets of neighbouring positions; only one total per bucket is
    put in order, and added to the rows of later buckets.
    """
    cut = df.withColumn("_bucket", F.floor((F.col(position) - 1) / rows_per_bucket))
    sums = cut.groupBy("_bucket").agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_local", F.coalesce(F.sum(amount).over(within), F.lit(0))).join(offsets, "_bucket")
    return summed.withColumn(name, F.col("_offset") + F.col("_local")).drop("_bucket", "_offset", "_local")


def number_small(df: DataFrame, order_by: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Number the rows of a result already cut to a few rows (a top-k or one page)."""
    w = Window.orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """First ``k`` rows in order with positions 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no task sorts the whole input.
    """
    return number_small(df.orderBy(*order_by).limit(k), order_by, name)


def paginate(df: DataFrame, order_by: Sequence[Column], limit: int, page: int, name: str = "position") -> DataFrame:
    """One page of a sorted result; positions count over the whole order from 1."""
    if limit < 1 or page < 1:
        raise ValueError("limit and page must be at least 1")
    skip = (page - 1) * limit
    cut = df.orderBy(*order_by).limit(skip + limit)
    numbered = number_small(cut, order_by, name)
    return numbered.filter(F.col(name) > F.lit(skip))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_cols: Sequence[str], nulls_last: bool = False) -> DataFrame:
    """The first row of each key by ascending ``order_by`` (nulls first, or last if asked).

    Written as an aggregate (``min_by`` over a struct) so Spark combines rows
    map-side before the shuffle; a key with millions of rows costs one small
    partial result per task instead of one large sort.
    """
    order = F.struct(*[x for c in order_by for x in ([F.col(c).isNull(), F.col(c)] if nulls_last else [F.col(c)])])
    payload = F.struct(*[F.col(c) for c in value_cols])
    agg = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in value_cols])
