"""Revenue, VAT, customer and stock reports, and data audits.

Every report aggregates before it joins, so a shuffle carries one partial
row per key and task, never raw rows of a hot key (a product or coupon that
dominates the data). Time filters are plain comparisons on the stored
timestamp and reach the Parquet scan as pushed filters.

The ``*_SQL`` constants state, in DuckDB SQL over the stored tables, what the
job of the same name returns with its default parameters.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import (
    DEFAULT_AS_OF,
    REVENUE_STATUSES,
    SOLD_STATUSES,
    sum_money,
    ts_lit,
)
from dukkan.functions.ranking import sequence_by, top_k, value_bucket

LOW_STOCK_THRESHOLD = 5


def default_report_range(as_of: _dt.datetime = DEFAULT_AS_OF) -> tuple[_dt.date, _dt.date]:
    """The report's default range: 30 days back to the as-of date, 31 dates in all."""
    end = as_of.date()
    return end - _dt.timedelta(days=30), end


def _in_range(ts_col, start: _dt.date, end: _dt.date):
    """Both dates inclusive: start 00:00 up to, not including, the day after end."""
    lo = _dt.datetime.combine(start, _dt.time())
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time())
    return (ts_col >= ts_lit(lo)) & (ts_col < ts_lit(hi))


def _only_months(rows: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Leave out the months outside a range where the table is stored by the month of its orders."""
    return rows.filter(F.col("month").between(f"{start:%Y-%m}", f"{end:%Y-%m}")) if "month" in rows.columns else rows


# ---------------------------------------------------------------- daily revenue

def daily_revenue(orders: DataFrame, start: _dt.date, end: _dt.date, with_vat: bool = True) -> DataFrame:
    """Orders, revenue (VAT included) and VAT per UTC date of revenue orders; empty days absent."""
    orders = _only_months(orders, start, end)
    picked = orders.filter(F.col("status").isin(REVENUE_STATUSES) & _in_range(F.col("created_at"), start, end))
    aggs = [F.count(F.lit(1)).alias("orders"), sum_money(F.col("total_sar")).alias("revenue")]
    if with_vat:
        aggs.append(sum_money(F.col("vat_amount_sar")).alias("vat"))
    return picked.groupBy(F.to_date("created_at").alias("date")).agg(*aggs)


DAILY_REVENUE_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
       COUNT(*)::BIGINT AS orders,
       SUM(total_sar)::DECIMAL(18,2) AS revenue,
       SUM(vat_amount_sar)::DECIMAL(18,2) AS vat
FROM shop_orders
WHERE status IN ('paid', 'processing', 'completed')
  AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'
GROUP BY 1
"""


def period_totals(orders: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row: count, revenue and VAT of revenue orders in the range; zeros when empty."""
    orders = _only_months(orders, start, end)
    picked = orders.filter(F.col("status").isin(REVENUE_STATUSES) & _in_range(F.col("created_at"), start, end))
    return picked.agg(
        F.count(F.lit(1)).alias("orders"),
        sum_money(F.col("total_sar")).alias("revenue"),
        sum_money(F.col("vat_amount_sar")).alias("vat"),
    )


PERIOD_TOTALS_SQL = """
SELECT COUNT(*)::BIGINT AS orders,
       COALESCE(SUM(total_sar), 0)::DECIMAL(18,2) AS revenue,
       COALESCE(SUM(vat_amount_sar), 0)::DECIMAL(18,2) AS vat
FROM shop_orders
WHERE status IN ('paid', 'processing', 'completed')
  AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'
"""


# ---------------------------------------------------------------- dashboard

def dashboard_stats(
    orders: DataFrame,
    keys: DataFrame,
    users: DataFrame,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    match_year: bool = False,
) -> DataFrame:
    """One row of dashboard figures.

    The shop compares only the month number, so "this month" sums that month
    of every year; ``match_year`` also requires the as-of year. The three
    inputs are unioned into one narrow stream and reduced by a single global
    aggregate: one scan each, no join, and empty inputs give zeros.
    """
    month_cond = F.month("created_at") == F.lit(as_of.month)
    if match_year:
        month_cond = month_cond & (F.year("created_at") == F.lit(as_of.year))
    o = orders.select(
        F.lit("o").alias("kind"),
        F.when(F.col("status").isin(REVENUE_STATUSES) & month_cond, F.col("total_sar")).alias("amount"),
        (F.col("status").isin(REVENUE_STATUSES) & month_cond).alias("hit"),
    )
    k = keys.select(F.lit("k").alias("kind"), F.lit(None).cast("decimal(18,2)").alias("amount"),
                    (F.col("status") == "available").alias("hit"))
    u = users.select(F.lit("u").alias("kind"), F.lit(None).cast("decimal(18,2)").alias("amount"),
                     (F.col("role") == "customer").alias("hit"))
    stream = o.unionByName(k).unionByName(u)
    return stream.agg(
        F.count_if((F.col("kind") == "o") & F.coalesce(F.col("hit"), F.lit(False))).alias("month_orders"),
        sum_money(F.col("amount")).alias("month_revenue"),
        F.count_if((F.col("kind") == "k") & F.coalesce(F.col("hit"), F.lit(False))).alias("available_keys"),
        F.count_if((F.col("kind") == "u") & F.coalesce(F.col("hit"), F.lit(False))).alias("customers"),
    )


DASHBOARD_STATS_SQL = """
SELECT
  (SELECT COUNT(*) FROM shop_orders WHERE status IN ('paid','processing','completed')
     AND month(created_at AT TIME ZONE 'UTC') = 7)::BIGINT AS month_orders,
  (SELECT COALESCE(SUM(total_sar), 0) FROM shop_orders WHERE status IN ('paid','processing','completed')
     AND month(created_at AT TIME ZONE 'UTC') = 7)::DECIMAL(18,2) AS month_revenue,
  (SELECT COUNT(*) FROM license_keys WHERE status = 'available')::BIGINT AS available_keys,
  (SELECT COUNT(*) FROM shop_users WHERE role = 'customer')::BIGINT AS customers
"""

DASHBOARD_STATS_SAME_YEAR_SQL = """
SELECT
  (SELECT COUNT(*) FROM shop_orders WHERE status IN ('paid','processing','completed')
     AND month(created_at AT TIME ZONE 'UTC') = 7 AND year(created_at AT TIME ZONE 'UTC') = 2026)::BIGINT AS month_orders,
  (SELECT COALESCE(SUM(total_sar), 0) FROM shop_orders WHERE status IN ('paid','processing','completed')
     AND month(created_at AT TIME ZONE 'UTC') = 7 AND year(created_at AT TIME ZONE 'UTC') = 2026)::DECIMAL(18,2) AS month_revenue,
  (SELECT COUNT(*) FROM license_keys WHERE status = 'available')::BIGINT AS available_keys,
  (SELECT COUNT(*) FROM shop_users WHERE role = 'customer')::BIGINT AS customers
"""


def recent_orders(orders: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` newest orders of any status, ties by id."""
    order = [F.col("created_at").desc(), F.col("id").asc()]
    return top_k(orders.select("id", "order_number", "status", "total_sar", "created_at"), order, k).select(
        "id", "order_number", "status", "total_sar", "position"
    )


RECENT_ORDERS_SQL = """
SELECT id, order_number, status, total_sar,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id ASC)::BIGINT AS position
FROM shop_orders
ORDER BY created_at DESC NULLS LAST, id ASC
LIMIT 8
"""


# ---------------------------------------------------------------- order summary view

def order_view(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (order, payment attempt), with the order's customer and line count on every row.

    Lines are counted per order before the join, so the join never multiplies
    lines by payments.
    """
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    pay = payments.select(
        F.col("order_id").alias("p_order_id"), F.col("id").alias("payment_id"),
        F.col("status").alias("payment_status"), "payment_method",
    )
    o = orders.select(
        F.col("id").alias("order_id"), "order_number", "customer_name", "customer_email", "total_sar", "status", "created_at"
    )
    joined = o.join(pay, o["order_id"] == pay["p_order_id"], "left").drop("p_order_id")
    joined = joined.join(counts, "order_id", "left")
    return joined.select(
        *o.columns, "payment_id", "payment_status", "payment_method",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
    )


def order_summary(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """The order view without customer, total and creation time."""
    return order_view(orders, payments, items).drop("customer_name", "customer_email", "total_sar", "created_at")


ORDER_SUMMARY_SQL = """
SELECT o.id AS order_id, o.order_number, o.status, p.id AS payment_id, p.status AS payment_status,
       p.payment_method, COALESCE(c.n, 0)::BIGINT AS item_count
FROM shop_orders o
LEFT JOIN payments p ON p.order_id = o.id
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY order_id) c ON c.order_id = o.id
"""


# ---------------------------------------------------------------- stock

def key_counts(keys: DataFrame) -> DataFrame:
    """Available, sold and total keys per product id (total includes failed keys)."""
    return keys.groupBy("product_id").agg(
        F.count_if(F.col("status") == "available").alias("available_keys"),
        F.count_if(F.col("status") == "sold").alias("sold_keys"),
        F.count(F.lit(1)).alias("total_keys"),
    )


def license_inventory(products: DataFrame, keys: DataFrame, active_only: bool = True, with_position: bool = True) -> DataFrame:
    """Key stock per product, fewest available first; products without keys show zeros."""
    prods = products.filter(F.col("is_active")) if active_only else products
    counts = key_counts(keys)
    joined = prods.select("id", "sku", "name_ar", "price_sar", "is_active").join(
        counts, prods["id"] == counts["product_id"], "left"
    ).drop("product_id")
    joined = joined.select(
        "id", "sku", "name_ar", "price_sar", "is_active",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("available_keys", "sold_keys", "total_keys")],
    )
    if not with_position:
        return joined
    return sequence_by(
        joined,
        [F.col("available_keys").asc(), F.col("id").asc()],
        value_bucket(F.col("available_keys"), 1),
    )


LICENSE_INVENTORY_SQL = """
WITH c AS (
  SELECT p.id, p.sku, p.name_ar, p.price_sar,
         COUNT(*) FILTER (WHERE k.status = 'available')::BIGINT AS available_keys,
         COUNT(*) FILTER (WHERE k.status = 'sold')::BIGINT AS sold_keys,
         COUNT(k.id)::BIGINT AS total_keys
  FROM products p LEFT JOIN license_keys k ON k.product_id = p.id
  WHERE p.is_active
  GROUP BY p.id, p.sku, p.name_ar, p.price_sar
)
SELECT *, row_number() OVER (ORDER BY available_keys, id)::BIGINT AS position FROM c
"""

LICENSE_INVENTORY_ALL_SQL = """
SELECT p.id, p.is_active,
       COUNT(*) FILTER (WHERE k.status = 'available')::BIGINT AS available_keys,
       COUNT(*) FILTER (WHERE k.status = 'sold')::BIGINT AS sold_keys,
       COUNT(k.id)::BIGINT AS total_keys
FROM products p LEFT JOIN license_keys k ON k.product_id = p.id
GROUP BY p.id, p.is_active
"""


def low_stock_page(products: DataFrame, keys: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Every active product with key counts and ``low`` when fewer than ``threshold`` are available."""
    inv = license_inventory(products, keys, active_only=True)
    return inv.select(
        "id", "available_keys", "sold_keys", "total_keys",
        (F.col("available_keys") < F.lit(threshold)).alias("low"), "position",
    )


LOW_STOCK_PAGE_SQL = """
WITH c AS (
  SELECT p.id,
         COUNT(*) FILTER (WHERE k.status = 'available')::BIGINT AS available_keys,
         COUNT(*) FILTER (WHERE k.status = 'sold')::BIGINT AS sold_keys,
         COUNT(k.id)::BIGINT AS total_keys
  FROM products p LEFT JOIN license_keys k ON k.product_id = p.id
  WHERE p.is_active
  GROUP BY p.id
)
SELECT id, available_keys, sold_keys, total_keys, available_keys < 5 AS low,
       row_number() OVER (ORDER BY available_keys, id)::BIGINT AS position
FROM c
"""


def low_stock_dashboard(products: DataFrame, keys: DataFrame, k: int = 8, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """The ``k`` products, active or not, with the fewest available keys."""
    inv = license_inventory(products, keys, active_only=False, with_position=False)
    top = top_k(inv.select("id", "name_ar", "available_keys"), [F.col("available_keys").asc(), F.col("id").asc()], k)
    return top.select("id", "name_ar", "available_keys", (F.col("available_keys") < F.lit(threshold)).alias("low"), "position")


LOW_STOCK_DASHBOARD_SQL = """
WITH c AS (
  SELECT p.id, p.name_ar, COUNT(*) FILTER (WHERE k.status = 'available')::BIGINT AS available_keys
  FROM products p LEFT JOIN license_keys k ON k.product_id = p.id
  GROUP BY p.id, p.name_ar
)
SELECT id, name_ar, available_keys, available_keys < 5 AS low,
       row_number() OVER (ORDER BY available_keys, id)::BIGINT AS position
FROM c ORDER BY available_keys, id LIMIT 8
"""


# ---------------------------------------------------------------- customers and products

def customer_spend(users: DataFrame, orders: DataFrame, limit: int = 100) -> DataFrame:
    """Sold-order count and spend of the ``limit`` newest customers.

    The newest customers are picked first (a top-k), so only their orders are
    aggregated; the semi-join side is bounded by ``limit`` rows.
    """
    newest = top_k(
        users.filter(F.col("role") == "customer").select("id", "name", "email", "created_at"),
        [F.col("created_at").desc(), F.col("id").asc()],
        limit,
    )
    ids = F.broadcast(newest.select(F.col("id").alias("user_id")))
    spend = (
        orders.filter(F.col("status").isin(SOLD_STATUSES))
        .join(ids, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("order_count"), sum_money(F.col("total_sar")).alias("total_spent"))
    )
    joined = newest.join(spend, newest["id"] == spend["user_id"], "left")
    return joined.select(
        "id", "name", "email",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("total_spent"), F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("total_spent"),
        "position",
    )


CUSTOMER_SPEND_SQL = """
WITH c AS (
  SELECT id, name, email, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id)::BIGINT AS position
  FROM shop_users WHERE role = 'customer'
  ORDER BY created_at DESC NULLS LAST, id LIMIT 100
)
SELECT c.id, c.name, c.email,
       COUNT(o.id)::BIGINT AS order_count,
       COALESCE(SUM(o.total_sar), 0)::DECIMAL(18,2) AS total_spent,
       c.position
FROM c LEFT JOIN shop_orders o ON o.user_id = c.id AND o.status IN ('processing', 'completed')
GROUP BY c.id, c.name, c.email, c.position
"""


def top_products(items: DataFrame, products: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """All-time best sellers by number of sold lines (not units), with the current name."""
    sold = orders.filter(F.col("status").isin(SOLD_STATUSES)).select(F.col("id").alias("order_id"))
    counts = (
        items.select("order_id", "product_id")
        .join(sold, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sold_count"))
    )
    named = counts.join(products.select(F.col("id").alias("product_id"), "name_ar"), "product_id", "inner")
    return top_k(named, [F.col("sold_count").desc(), F.col("product_id").asc()], k).select(
        "product_id", "name_ar", "sold_count", "position"
    )


TOP_PRODUCTS_SQL = """
SELECT i.product_id, p.name_ar, COUNT(*)::BIGINT AS sold_count,
       row_number() OVER (ORDER BY COUNT(*) DESC, i.product_id)::BIGINT AS position
FROM order_items i
JOIN shop_orders o ON o.id = i.order_id AND o.status IN ('processing', 'completed')
JOIN products p ON p.id = i.product_id
GROUP BY i.product_id, p.name_ar
ORDER BY sold_count DESC, i.product_id LIMIT 5
"""


def top_products_by_revenue(items: DataFrame, orders: DataFrame, start: _dt.date, end: _dt.date, k: int = 8) -> DataFrame:
    """Best product names (as stored on the line) by line revenue of sold orders in range."""
    items = _only_months(items, start, end)
    sold = _only_months(orders, start, end).filter(
        F.col("status").isin(SOLD_STATUSES) & _in_range(F.col("created_at"), start, end)
    ).select(F.col("id").alias("order_id"))
    agg = (
        items.select("order_id", "product_name", "total_price_sar")
        .join(sold, "order_id", "left_semi")
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("line_count"), sum_money(F.col("total_price_sar")).alias("revenue"))
    )
    return top_k(agg, [F.col("revenue").desc(), F.col("product_name").asc()], k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT i.product_name, COUNT(*)::BIGINT AS line_count, SUM(i.total_price_sar)::DECIMAL(18,2) AS revenue,
       row_number() OVER (ORDER BY SUM(i.total_price_sar) DESC, i.product_name)::BIGINT AS position
FROM order_items i
JOIN shop_orders o ON o.id = i.order_id
WHERE o.status IN ('processing', 'completed')
  AND o.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND o.created_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'
GROUP BY i.product_name
ORDER BY revenue DESC, i.product_name LIMIT 8
"""


# ---------------------------------------------------------------- audits

def payment_amount_audit(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid payments whose amount differs from their order's total."""
    paid = payments.filter(F.col("status") == "paid").select(
        F.col("id").alias("payment_id"), "order_id", "amount_sar"
    )
    o = orders.select(F.col("id").alias("order_id"), "total_sar")
    joined = paid.join(o, "order_id", "inner").filter(F.col("amount_sar") != F.col("total_sar"))
    return joined.select(
        "payment_id", "order_id", "amount_sar", "total_sar",
        (F.col("amount_sar") - F.col("total_sar")).cast("decimal(18,2)").alias("difference"),
    )


PAYMENT_AMOUNT_AUDIT_SQL = """
SELECT p.id AS payment_id, p.order_id, p.amount_sar, o.total_sar,
       (p.amount_sar - o.total_sar)::DECIMAL(18,2) AS difference
FROM payments p JOIN shop_orders o ON o.id = p.order_id
WHERE p.status = 'paid' AND p.amount_sar <> o.total_sar
"""


def duplicate_key_audit(keys: DataFrame) -> DataFrame:
    """Key values stored more than once (exact text), with sold copies and product spread."""
    agg = keys.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("status") == "sold").alias("sold_copies"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return agg.filter(F.col("copies") >= 2)


DUPLICATE_KEY_AUDIT_SQL = """
SELECT key_value, COUNT(*)::BIGINT AS copies,
       COUNT(*) FILTER (WHERE status = 'sold')::BIGINT AS sold_copies,
       COUNT(DISTINCT product_id)::BIGINT AS product_count
FROM license_keys GROUP BY key_value HAVING COUNT(*) >= 2
"""


def coupon_usage_audit(coupons: DataFrame, orders: DataFrame) -> DataFrame:
    """Each coupon's stored use counter next to the orders that typed it and that got its discount."""
    typed = (
        orders.filter(F.col("coupon_code").isNotNull())
        .groupBy(F.upper("coupon_code").alias("code"))
        .agg(
            F.count(F.lit(1)).alias("typed_orders"),
            F.count_if(F.col("coupon_discount") > 0).alias("discounted_orders"),
        )
    )
    joined = coupons.select("code", "used_count").join(typed, "code", "left")
    return joined.select(
        "code", "used_count",
        F.coalesce(F.col("discounted_orders"), F.lit(0)).cast("long").alias("discounted_orders"),
        F.coalesce(F.col("typed_orders"), F.lit(0)).cast("long").alias("typed_orders"),
    )


COUPON_USAGE_AUDIT_SQL = """
SELECT c.code, c.used_count,
       COUNT(o.id) FILTER (WHERE o.coupon_discount > 0)::BIGINT AS discounted_orders,
       COUNT(o.id)::BIGINT AS typed_orders
FROM coupons c LEFT JOIN shop_orders o ON upper(o.coupon_code) = c.code
GROUP BY c.code, c.used_count
"""


def delivery_backlog(orders: DataFrame, items: DataFrame, email_logs: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Paid or processing orders with their waiting lines, failed licence mails and hours waited."""
    waiting = orders.filter(F.col("status").isin("paid", "processing")).select(
        F.col("id").alias("order_id"), "status", "updated_at"
    )
    lines = items.groupBy("order_id").agg(
        F.count_if(F.col("license_sent") == F.lit(False)).alias("unsent_lines"),
        F.count_if((F.col("license_sent") == F.lit(False)) & F.col("license_key_id").isNotNull()).alias("keyed_lines"),
    )
    fails = (
        email_logs.filter((F.col("type") == "license_delivery") & (F.col("status") == "failed"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("failed_mails"))
    )
    hours = F.floor((F.lit(int(as_of.replace(tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)) - F.unix_micros("updated_at"))
                    / F.lit(3_600_000_000))
    out = waiting.join(lines, "order_id", "left").join(fails, "order_id", "left")
    return out.select(
        "order_id", "status",
        F.coalesce(F.col("unsent_lines"), F.lit(0)).cast("long").alias("unsent_lines"),
        F.coalesce(F.col("keyed_lines"), F.lit(0)).cast("long").alias("keyed_lines"),
        F.coalesce(F.col("failed_mails"), F.lit(0)).cast("long").alias("failed_mails"),
        hours.cast("long").alias("waiting_hours"),
    )


DELIVERY_BACKLOG_SQL = """
SELECT o.id AS order_id, o.status,
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.id AND i.license_sent = false)::BIGINT AS unsent_lines,
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.id AND i.license_sent = false
          AND i.license_key_id IS NOT NULL)::BIGINT AS keyed_lines,
       (SELECT COUNT(*) FROM email_logs e WHERE e.order_id = o.id AND e.type = 'license_delivery'
          AND e.status = 'failed')::BIGINT AS failed_mails,
       floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(o.updated_at)) / 3600000000)::BIGINT AS waiting_hours
FROM shop_orders o
WHERE o.status IN ('paid', 'processing')
"""
