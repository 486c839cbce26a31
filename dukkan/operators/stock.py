"""Licence stock: faults in the links between order lines and keys, and what to buy next."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import DEFAULT_AS_OF, REVENUE_STATUSES, ts_lit
from dukkan.sources.sinks import materialize


def licence_link_audit(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Keys that fulfilment lost, gave out twice or linked to the wrong line, and lines sent without a key.

    One row per finding (finding, key_id, item_id). A line can have several:
    missing_key, shared_key (another line names the same key), wrong_product,
    wrong_order, not_sold, sent_without_key. A lost_key is sold, but no line names it.

    Lines are counted per key before keys and lines meet, so lost and shared keys
    both come from one table with a row per key.
    """
    lines = items.select(F.col("license_key_id").alias("key_id"), F.col("id").alias("item_id"), "order_id", "product_id")
    uses = lines.filter("key_id IS NOT NULL").groupBy("key_id").agg(F.count("item_id").alias("uses"))
    stored = keys.select(
        F.col("id").alias("key_id"), F.col("product_id").alias("key_product"), F.col("order_id").alias("key_order"), "status",
        F.lit(True).alias("stored"),
    )
    known = stored.join(uses, "key_id", "full")
    lost = known.filter((F.col("status") == "sold") & F.col("uses").isNull()).select(
        F.lit("lost_key").alias("finding"), "key_id", F.lit(None).cast("long").alias("item_id")
    )
    exists = F.col("stored").isNotNull()
    findings = {
        "missing_key": ~exists,
        "shared_key": F.col("uses") > 1,
        "wrong_product": exists & ~F.col("key_product").eqNullSafe(F.col("product_id")),
        "wrong_order": exists & (F.col("key_order").isNull() | ~F.col("key_order").eqNullSafe(F.col("order_id"))),
        "not_sold": exists & ~F.col("status").eqNullSafe(F.lit("sold")),
    }
    named = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in findings.items()]))
    linked = lines.join(known, "key_id").select(F.explode(named).alias("finding"), "key_id", "item_id")
    unlinked = items.filter(F.col("license_key_id").isNull() & F.col("license_sent")).select(
        F.lit("sent_without_key").alias("finding"), F.col("license_key_id").alias("key_id"), F.col("id").alias("item_id")
    )
    return linked.unionByName(unlinked).unionByName(lost)


LICENCE_LINK_AUDIT_SQL = """
WITH l AS (
  SELECT i.id AS item_id, i.license_key_id AS key_id, i.order_id, i.product_id,
         count(*) OVER (PARTITION BY i.license_key_id) AS uses,
         k.id AS stored, k.product_id AS key_product, k.order_id AS key_order, k.status
  FROM order_items i LEFT JOIN license_keys k ON k.id = i.license_key_id
  WHERE i.license_key_id IS NOT NULL
)
SELECT 'missing_key' AS finding, key_id, item_id FROM l WHERE stored IS NULL
UNION ALL SELECT 'shared_key', key_id, item_id FROM l WHERE uses > 1
UNION ALL SELECT 'wrong_product', key_id, item_id FROM l WHERE stored IS NOT NULL AND key_product IS DISTINCT FROM product_id
UNION ALL SELECT 'wrong_order', key_id, item_id FROM l WHERE stored IS NOT NULL AND (key_order IS NULL OR key_order IS DISTINCT FROM order_id)
UNION ALL SELECT 'not_sold', key_id, item_id FROM l WHERE stored IS NOT NULL AND status IS DISTINCT FROM 'sold'
UNION ALL SELECT 'sent_without_key', NULL, id FROM order_items WHERE license_sent AND license_key_id IS NULL
UNION ALL SELECT 'lost_key', id, NULL FROM license_keys k
          WHERE status = 'sold' AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.license_key_id = k.id)
"""


def restock_plan(products: DataFrame, keys: DataFrame, items: DataFrame, orders: DataFrame,
                 as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keys to buy per active product, to serve waiting lines and another month of sales like the last.

    Waiting lines are unsent lines without a key in processing orders. Lines and keys are
    counted per product before they join the products.
    """
    end = ts_lit(as_of)
    month = end - F.expr("INTERVAL 1 MONTH")
    picked = orders.filter(F.col("status").isin(REVENUE_STATUSES)).select(
        F.col("id").alias("order_id"), "status", ((F.col("created_at") >= month) & (F.col("created_at") < end)).alias("recent")
    )
    waiting = (F.col("status") == "processing") & (F.col("license_sent") == F.lit(False)) & F.col("license_key_id").isNull()
    lines = items.join(picked, "order_id").groupBy("product_id").agg(
        F.count_if(waiting).alias("waiting_lines"), F.count_if("recent").alias("sold_lines")
    )
    stock = keys.filter(F.col("status") == "available").groupBy("product_id").agg(F.count("id").alias("available_keys"))
    plan = products.filter("is_active").select(F.col("id").alias("product_id")).join(stock, "product_id", "left").join(lines, "product_id", "left")
    plan = plan.fillna(0).select("product_id", "available_keys", "waiting_lines", "sold_lines")
    short = F.col("waiting_lines") + F.col("sold_lines") - F.col("available_keys")
    return plan.withColumn("keys_to_buy", F.greatest(short, F.lit(0).cast("long")))


RESTOCK_PLAN_SQL = """
SELECT p.id AS product_id, k.n AS available_keys, w.n AS waiting_lines, s.n AS sold_lines, greatest(w.n + s.n - k.n, 0)::BIGINT AS keys_to_buy
FROM products p,
LATERAL (SELECT count(*) AS n FROM license_keys k WHERE k.product_id = p.id AND k.status = 'available') k,
LATERAL (SELECT count(*) AS n FROM order_items i JOIN shop_orders o ON o.id = i.order_id
         WHERE i.product_id = p.id AND o.status = 'processing' AND i.license_sent = false AND i.license_key_id IS NULL) w,
LATERAL (SELECT count(*) AS n FROM order_items i JOIN shop_orders o ON o.id = i.order_id
         WHERE i.product_id = p.id AND o.status IN ('paid', 'processing', 'completed')
           AND o.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00') s
WHERE p.is_active
"""


FORECAST_MONTHS = 6  # months of sales from which a product's share is taken
TREND_MONTHS = 3     # steps between months from which the shop's growth is taken


def _forecast(totals: dict[int, int], last: int):
    """Forecast of the month after the one ``last`` months ago, from that month and the five before it."""
    seen = range(last, last + FORECAST_MONTHS)
    growth = (totals[last] - totals[last + TREND_MONTHS]) / TREND_MONTHS
    level = max(0.0, totals[last] + growth) / max(1, sum(totals[m] for m in seen))
    return sum((F.col(f"m{m}") for m in seen), F.lit(0)) * F.lit(level)


def demand_forecast(products: DataFrame, items: DataFrame, orders: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Licence sales per active product in the last month, their forecast from earlier months, and next month's forecast.

    ``as_of`` is the first of a month. A month's forecast is the shop's expected
    number of lines (the month before, plus the average growth of the last
    three) times the product's share of the last six months' lines. Most products
    sell a few licences a month, so the share is much steadier than last month's number.
    """
    end = ts_lit(as_of)
    month = F.lit(as_of.year * 12 + as_of.month) - F.year("created_at") * 12 - F.month("created_at")
    months = range(1, FORECAST_MONTHS + 2)
    sold = orders.filter(F.col("status").isin(REVENUE_STATUSES) & (F.col("created_at") < end)).select(
        F.col("id").alias("order_id"), month.alias("ago")
    ).filter(F.col("ago") <= months[-1])
    per_product = items.select("order_id", "product_id").join(sold, "order_id").groupBy("product_id").agg(
        *[F.count_if(F.col("ago") == m).alias(f"m{m}") for m in months]
    )
    active = products.filter("is_active").select(F.col("id").alias("product_id"))
    counts = materialize(active.join(per_product, "product_id", "left").fillna(0), "monthly_sales")
    row = counts.agg(*[F.sum(f"m{m}").alias(f"m{m}") for m in months]).first()
    totals = {m: row[f"m{m}"] or 0 for m in months}
    return counts.select("product_id", F.col("m1").alias("last_sold"), _forecast(totals, 2).alias("last_forecast"), _forecast(totals, 1).alias("next_forecast"))
