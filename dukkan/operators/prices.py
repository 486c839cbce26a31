"""The price history of products, and what was sold at each price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.functions.expressions import REVENUE_STATUSES, sum_money
from dukkan.functions.joins import broadcast_if_small
from dukkan.functions.schemas import MONEY
from dukkan.operators.maintenance import judge_patches


def price_stretches(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Each product's prices in order, from its stored price on, with the time each was in force.

    Of several accepted changes at one time the last request counts; a change
    to the price already in force starts no new stretch.
    """
    changes = judge_patches(patches).filter("accepted").select(
        "product_id", "ts", "request_id", F.col("changes")["price_sar"].try_cast(MONEY).alias("price_sar")
    ).filter("price_sar IS NOT NULL")
    last = changes.groupBy("product_id", F.col("ts").alias("valid_from")).agg(F.max_by("price_sar", "request_id").alias("price_sar"))
    stored = products.select(F.col("id").alias("product_id"), F.lit(None).cast("timestamp").alias("valid_from"), "price_sar")
    prices = stored.unionByName(last.join(stored.select("product_id"), "product_id", "left_semi"))
    in_order = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = prices.withColumn("before", F.lag("price_sar").over(in_order)).filter(
        F.col("valid_from").isNull() | (F.col("price_sar") != F.col("before"))
    )
    return changed.select(
        "product_id", F.row_number().over(in_order).cast("long").alias("version"), "price_sar", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def price_history(stretches: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, revenue and lines sold at another price for each stretch of ``price_stretches``; zeros where nothing was sold."""
    sold = orders.filter(F.col("status").isin(REVENUE_STATUSES) & F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("sold_at")
    )
    lines = items.select("order_id", "product_id", "unit_price_sar", "total_price_sar").join(sold, "order_id")
    s = broadcast_if_small(stretches.select("product_id", "version", "price_sar", "valid_from", "valid_to"))
    in_force = (F.col("valid_from").isNull() | (F.col("sold_at") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("sold_at") < F.col("valid_to"))
    )
    sums = lines.join(s, "product_id").filter(in_force).groupBy("product_id", "version").agg(
        F.count(F.lit(1)).alias("lines"), sum_money(F.col("total_price_sar")).alias("revenue"),
        F.count_if(F.col("unit_price_sar") != F.col("price_sar")).alias("other_price"),
    )
    zero = F.lit(0).cast("long")
    return stretches.join(sums, ["product_id", "version"], "left").select(
        "product_id", "version", "price_sar", "valid_from", "valid_to", F.coalesce("lines", zero).alias("lines"),
        F.coalesce("revenue", zero.cast(MONEY)).alias("revenue"), F.coalesce("other_price", zero).alias("other_price"),
    )


PRICE_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, ts, TRY_CAST(regexp_extract(path, '([^/]*)$', 1) AS BIGINT) AS product_id,
         CASE WHEN json_valid(body) THEN body::JSON END AS b
  FROM api_requests WHERE method = 'PUT' AND regexp_full_match(path, '/api/admin/products/[^/]+')
),
c AS (
  SELECT product_id, ts, TRY_CAST(b->>'$.price_sar' AS DECIMAL(18,2)) AS price
  FROM r
  WHERE json_type(b) = 'OBJECT' AND TRY_CAST(b->>'$.price_sar' AS DECIMAL(18,2)) IS NOT NULL
    AND NOT (list_contains(json_keys(b), 'name_ar') AND b->>'$.name_ar' IS NULL)
  QUALIFY row_number() OVER (PARTITION BY product_id, ts ORDER BY request_id DESC) = 1
),
a AS (
  SELECT id AS product_id, NULL::TIMESTAMPTZ AS ts, price_sar AS price FROM products
  UNION ALL SELECT c.product_id, c.ts, c.price FROM c WHERE c.product_id IN (SELECT id FROM products)
),
d AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY ts NULLS FIRST) AS prev FROM a),
s AS (
  SELECT product_id, price, ts AS valid_from, row_number() OVER w AS version, lead(ts) OVER w AS valid_to
  FROM d WHERE ts IS NULL OR price <> prev WINDOW w AS (PARTITION BY product_id ORDER BY ts NULLS FIRST)
),
l AS (
  SELECT i.product_id, i.unit_price_sar, i.total_price_sar, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE o.status IN ('paid', 'processing', 'completed') AND o.created_at IS NOT NULL
)
SELECT s.product_id, s.version, s.price AS price_sar, s.valid_from AT TIME ZONE 'UTC' AS valid_from, s.valid_to AT TIME ZONE 'UTC' AS valid_to,
       count(l.product_id) AS lines, coalesce(sum(l.total_price_sar), 0)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (WHERE l.unit_price_sar <> s.price) AS other_price
FROM s LEFT JOIN l ON l.product_id = s.product_id AND (s.valid_from IS NULL OR l.created_at >= s.valid_from)
                  AND (s.valid_to IS NULL OR l.created_at < s.valid_to)
GROUP BY ALL
"""
