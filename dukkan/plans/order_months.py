"""Publish orders with their lines and payments in month partitions.

Lines and payments are stored under the month of their order, so a report over a range of
orders reads the same few months of all three tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import REVENUE_STATUSES, sum_money
from dukkan.sources.sinks import write_shop_table
from dukkan.sources.tables import Tables

MONTHLY_TABLES = ["shop_orders", "order_items", "payments"]
UNKNOWN = "unknown"  # rows whose order does not exist or has no creation time


def publish_months(tables: Tables, root: str) -> Tables:
    """Write the three tables by month under ``root``; returns all tables, these read from there."""
    orders = tables.shop_orders.withColumn("month", F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(UNKNOWN)))
    months = orders.select(F.col("id").alias("_order"), "month")
    for name in MONTHLY_TABLES:
        rows = tables.read(name)
        if name != "shop_orders":
            rows = rows.join(months, F.col("order_id") == F.col("_order"), "left").drop("_order")
            rows = rows.withColumn("month", F.coalesce("month", F.lit(UNKNOWN)))
        write_shop_table(orders if name == "shop_orders" else rows, root, name, "errorifexists")
    return Tables(tables.spark, tables.root, dict.fromkeys(MONTHLY_TABLES, root))


def month_totals(tables: Tables) -> DataFrame:
    """Rows of each table, revenue and VAT per month of tables that are stored by month."""
    paid = F.col("status").isin(REVENUE_STATUSES)
    parts = []
    for name, count in zip(MONTHLY_TABLES, ("orders", "lines", "payments"), strict=True):
        sums = [sum_money(F.when(paid, F.col(c))) if name == "shop_orders" else F.lit(0) for c in ("total_sar", "vat_amount_sar")]
        rows = tables.read(name).groupBy("month").agg(F.count(F.lit(1)).alias(count), sums[0].alias("revenue"), sums[1].alias("vat"))
        parts.append(rows)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "lines", "payments")]
    return union.groupBy("month").agg(*counts, *[sum_money(F.col(c)).alias(c) for c in ("revenue", "vat")])


ORDER_MONTHS_SQL = """
WITH o AS (SELECT *, coalesce(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS month FROM shop_orders),
counted AS (
  SELECT month, COUNT(*) AS orders, 0 AS lines, 0 AS payments,
         SUM(total_sar) FILTER (WHERE status IN ('paid', 'processing', 'completed')) AS revenue,
         SUM(vat_amount_sar) FILTER (WHERE status IN ('paid', 'processing', 'completed')) AS vat
  FROM o GROUP BY month
  UNION ALL
  SELECT coalesce(o.month, 'unknown'), 0, COUNT(*), 0, 0, 0 FROM order_items i LEFT JOIN o ON o.id = i.order_id GROUP BY 1
  UNION ALL
  SELECT coalesce(o.month, 'unknown'), 0, 0, COUNT(*), 0, 0 FROM payments p LEFT JOIN o ON o.id = p.order_id GROUP BY 1
)
SELECT month, SUM(orders)::BIGINT AS orders, SUM(lines)::BIGINT AS lines, SUM(payments)::BIGINT AS payments,
       coalesce(SUM(revenue), 0)::DECIMAL(18,2) AS revenue, coalesce(SUM(vat), 0)::DECIMAL(18,2) AS vat
FROM counted GROUP BY month
"""
