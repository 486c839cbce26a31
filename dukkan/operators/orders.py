"""Order search, tracking, access audit, order lines and nested order documents.

Orders, lines, payments and keys all grow with the business, so joins among
them are left to Spark's planner (sort-merge, or broadcast when adaptive
execution measures a side as small). Per-order nesting uses
``collect_list`` of a handful of lines per order, never a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.functions.expressions import SOLD_STATUSES, contains_like
from dukkan.functions.ranking import first_per_key, paginate, sequence_by
from dukkan.sources.requests import query_param, route



# ---------------------------------------------------------------- tracking and access

def tracking_probes(requests: DataFrame) -> DataFrame:
    """Order-tracking requests: order number from the path, email from the query string."""
    probes = route(requests, "GET", prefix="/api/orders/track/")
    return probes.select(
        "request_id",
        F.expr("substring(path, 19)").alias("number"),
        query_param(F.col("query"), "email").alias("email"),
    )


def track_orders(probes: DataFrame, orders: DataFrame) -> DataFrame:
    """Answer each probe (request_id, number, email): the order whose number matches exactly
    and whose email matches ignoring case; a probe without email is not found."""
    o = orders.select(
        F.col("order_number").alias("o_number"), F.lower("customer_email").alias("o_email"),
        "order_number", "customer_name", "status", "total_sar", "created_at",
    )
    p = probes.withColumn("p_email", F.lower("email"))
    joined = p.join(
        o, (p["number"] == o["o_number"]) & (p["p_email"] == o["o_email"]), "left"
    )
    return joined.select(
        "request_id",
        F.col("o_number").isNotNull().alias("found"),
        "order_number", "customer_name", "status", "total_sar", "created_at",
    )


TRACK_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'GET' AND starts_with(path, '/api/orders/track/')),
p AS (
  SELECT request_id, substr(path, 19) AS number,
         CASE WHEN regexp_matches(query, '(^|&)email=') THEN regexp_extract(query, '(?:^|&)email=([^&]*)', 1) END AS email
  FROM r
)
SELECT p.request_id, o.order_number IS NOT NULL AS found, o.order_number, o.customer_name, o.status, o.total_sar,
       o.created_at AT TIME ZONE 'UTC' AS created_at
FROM p LEFT JOIN shop_orders o ON o.order_number = p.number AND lower(o.customer_email) = lower(p.email)
"""


def order_view_requests(requests: DataFrame) -> DataFrame:
    """Requests to read one order by number (GET /api/orders/<number>, not /api/orders/my)."""
    views = route(requests, "GET", pattern=r"^/api/orders/[^/]+$").filter(F.col("path") != F.lit("/api/orders/my"))
    return views.select("request_id", F.expr("substring(path, 13)").alias("order_number"), F.col("user_id").alias("viewer_id"))


def visible_orders(views: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Label each (viewer, order number) request allowed, forbidden or not_found.

    Allowed means the viewer is an admin, owns the order, or the order is a
    guest order (no user): anyone holding its number can read it.
    """
    roles = users.select(F.col("id").alias("u_id"), F.col("role").alias("viewer_role"))
    o = orders.select(F.col("order_number").alias("o_number"), F.col("user_id").alias("owner_id"))
    joined = views.join(o, views["order_number"] == o["o_number"], "left").join(
        roles, views["viewer_id"] == roles["u_id"], "left"
    )
    label = (
        F.when(F.col("o_number").isNull(), F.lit("not_found"))
        .when(
            (F.col("viewer_role") == F.lit("admin"))
            | F.col("owner_id").isNull()
            | (F.col("owner_id") == F.col("viewer_id")),
            F.lit("allowed"),
        )
        .otherwise(F.lit("forbidden"))
    )
    return joined.select("request_id", "order_number", "viewer_id", label.alias("label"))


VISIBLE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'GET' AND regexp_full_match(path, '/api/orders/[^/]+') AND path <> '/api/orders/my'),
v AS (SELECT request_id, substr(path, 13) AS order_number, user_id AS viewer_id FROM r)
SELECT v.request_id, v.order_number, v.viewer_id,
       CASE WHEN o.order_number IS NULL THEN 'not_found'
            WHEN u.role = 'admin' OR o.user_id IS NULL OR o.user_id = v.viewer_id THEN 'allowed'
            ELSE 'forbidden' END AS label
FROM v LEFT JOIN shop_orders o ON o.order_number = v.order_number
LEFT JOIN shop_users u ON u.id = v.viewer_id
"""


# ---------------------------------------------------------------- admin search

def _order_match(status: str | None, search: str | None):
    cond = F.lit(True)
    if status:
        cond = cond & (F.col("status") == F.lit(status))
    if search:
        cond = cond & (contains_like(F.col("customer_email"), search) | contains_like(F.col("order_number"), search))
    return cond


def search_orders(
    orders: DataFrame,
    payments: DataFrame | None = None,
    status: str | None = None,
    search: str | None = None,
    limit: int | None = 20,
    page: int = 1,
) -> DataFrame:
    """Admin order search, newest first.

    With ``payments`` (the API form) each order repeats once per payment
    attempt; without (the page form) one row per order. Positions count over
    all matches; ``limit=None`` returns every match.
    """
    picked = orders.filter(_order_match(status, search)).select(
        F.col("id").alias("order_id"), "order_number", "customer_name", "customer_email",
        "total_sar", "status", "created_at",
    )
    order = [F.col("created_at").desc(), F.col("order_id").asc()]
    if payments is not None:
        pay = payments.select(
            F.col("order_id").alias("p_order_id"), F.col("id").alias("payment_id"), F.col("status").alias("payment_status")
        )
        picked = picked.join(pay, picked["order_id"] == pay["p_order_id"], "left").drop("p_order_id")
        order = order + [F.col("payment_id").asc_nulls_first()]
    if limit is not None:
        return paginate(picked, order, limit, page)
    return sequence_by(picked, order)


SEARCH_ORDERS_ADMIN_SQL = """
SELECT o.id AS order_id, p.id AS payment_id, o.order_number, o.customer_email, o.total_sar,
       p.status AS payment_status,
       row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id, p.id ASC NULLS FIRST)::BIGINT AS position
FROM shop_orders o LEFT JOIN payments p ON p.order_id = o.id
WHERE o.status = 'completed'
  AND (translate(o.customer_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%sara%'
    OR translate(o.order_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%sara%')
"""

SEARCH_ORDERS_PAGE_SQL = """
SELECT id, order_number, status, created_at AT TIME ZONE 'UTC' AS created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, id)::BIGINT AS position
FROM shop_orders
WHERE translate(customer_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ord-2026%'
   OR translate(order_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ord-2026%'
ORDER BY created_at DESC NULLS LAST, id LIMIT 30
"""


# ---------------------------------------------------------------- customer views

def customer_orders(user_ids: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each listed user's orders, newest first, one row per payment attempt (orders without one kept)."""
    mine = orders.join(user_ids.select(F.col("user_id")).distinct(), "user_id", "left_semi").select(
        "user_id", F.col("id").alias("order_id"), "status", "created_at"
    )
    pay = payments.select(
        F.col("order_id").alias("p_order_id"), F.col("id").alias("payment_id"), F.col("status").alias("payment_status")
    )
    joined = mine.join(pay, mine["order_id"] == pay["p_order_id"], "left").drop("p_order_id")
    numbered = sequence_by(
        joined,
        [F.col("created_at").desc(), F.col("order_id").asc(), F.col("payment_id").asc_nulls_first()],
        partition_by=["user_id"],
    )
    return numbered.select("user_id", "order_id", "payment_id", "status", "payment_status", "position")


CUSTOMER_ORDERS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM api_requests
           WHERE method = 'GET' AND path = '/api/orders/my' AND user_id IS NOT NULL)
SELECT o.user_id, o.id AS order_id, p.id AS payment_id, o.status, p.status AS payment_status,
       row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC NULLS LAST, o.id, p.id ASC NULLS FIRST)::BIGINT AS position
FROM shop_orders o JOIN u ON u.user_id = o.user_id
LEFT JOIN payments p ON p.order_id = o.id
"""


def order_lines(items: DataFrame, orders: DataFrame, keys: DataFrame, mask: bool = True) -> DataFrame:
    """Order lines with their licence key.

    Masked (the customer's view), the key shows only when the order is
    processing or completed and the line was sent; unmasked (the admin's
    view), the linked key always shows. Lines of missing orders are dropped.
    """
    o = orders.select(F.col("id").alias("o_id"), F.col("status").alias("order_status"))
    k = keys.select(F.col("id").alias("k_id"), F.col("key_value"))
    joined = items.join(o, items["order_id"] == o["o_id"], "inner").join(
        k, items["license_key_id"] == k["k_id"], "left"
    )
    if mask:
        shown = F.when(
            F.col("order_status").isin(SOLD_STATUSES) & (F.col("license_sent") == F.lit(True)), F.col("key_value")
        )
    else:
        shown = F.col("key_value")
    return joined.select(
        "id", "order_id", "product_id", "product_name", "quantity", "total_price_sar", "license_sent",
        "license_key_id", shown.alias("license_key"),
    )


ORDER_LINES_MASKED_SQL = """
SELECT i.id, i.order_id, i.product_name, i.quantity, i.total_price_sar,
       CASE WHEN o.status IN ('processing', 'completed') AND i.license_sent THEN k.key_value END AS license_key
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN license_keys k ON k.id = i.license_key_id
"""

ORDER_LINES_ADMIN_SQL = """
SELECT i.id, i.order_id, i.license_sent, k.key_value AS license_key
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
LEFT JOIN license_keys k ON k.id = i.license_key_id
"""


def first_payment_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with its earliest payment attempt (ties by lowest id), or nulls."""
    first = first_per_key(payments, ["order_id"], ["created_at", "id"], ["id", "status", "amount_sar"], nulls_last=True)
    first = first.select(
        F.col("order_id").alias("p_order_id"), F.col("id").alias("payment_id"),
        F.col("status").alias("payment_status"), "amount_sar",
    )
    o = orders.select(F.col("id").alias("order_id"))
    return o.join(first, o["order_id"] == first["p_order_id"], "left").drop("p_order_id")


FIRST_PAYMENT_PER_ORDER_SQL = """
WITH f AS (
  SELECT order_id, id, status, amount_sar,
         row_number() OVER (PARTITION BY order_id ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM payments
)
SELECT o.id AS order_id, f.id AS payment_id, f.status AS payment_status, f.amount_sar
FROM shop_orders o LEFT JOIN f ON f.order_id = o.id AND f.rn = 1
"""


_CUSTOMER_LINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_price_sar", T.DecimalType(18, 2)),
    T.StructField("license_key", T.StringType()),
])
_ADMIN_LINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("license_sent", T.BooleanType()),
    T.StructField("license_key", T.StringType()),
])


def order_documents(orders: DataFrame, items: DataFrame, keys: DataFrame, payments: DataFrame, admin: bool = False) -> DataFrame:
    """One nested document per order: header, its lines sorted by id, and its first payment.

    The first payment is the one with the lowest id. Customers see masked keys
    and only the payment's provider, method, status and amount; admins see
    unmasked keys, the sent flag and the payment's ids.
    """
    lines = order_lines(items, orders, keys, mask=not admin)
    line_type = _ADMIN_LINE if admin else _CUSTOMER_LINE
    fields = [f.name for f in line_type.fields]
    nested = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fields]))).alias("lines")
    )
    first = first_per_key(
        payments, ["order_id"], ["id"], ["id", "provider", "provider_payment_id", "payment_method", "status", "amount_sar"]
    ).select(
        F.col("order_id").alias("p_order_id"), F.col("id").alias("payment_id"),
        F.col("provider").alias("payment_provider"), "provider_payment_id",
        "payment_method", F.col("status").alias("payment_status"), F.col("amount_sar").alias("payment_amount"),
    )
    o = orders.select(F.col("id").alias("order_id"), "order_number", "status", "total_sar")
    joined = o.join(nested, "order_id", "left").join(first, o["order_id"] == first["p_order_id"], "left")
    all_lines = F.coalesce(F.col("lines"), F.array().cast(T.ArrayType(line_type)))
    if admin:
        return joined.select(
            "order_id", F.size(all_lines).cast("int").alias("line_count"), all_lines.alias("lines"),
            "payment_id", "provider_payment_id", "payment_status",
        )
    return joined.select(
        "order_id", "order_number", "status", "total_sar",
        F.size(all_lines).cast("int").alias("line_count"), all_lines.alias("lines"),
        "payment_status", "payment_provider", "payment_method", "payment_amount",
    )


def resend_candidates(orders: DataFrame, items: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose linked key is sold (what a resend would mail), and orders that have none.

    Returns ``(candidates, rejected)``: candidates are (order_id, item_id,
    product_name, license_key); rejected are the order ids with no candidate.
    """
    sold = keys.filter(F.col("status") == "sold").select(F.col("id").alias("k_id"), "key_value")
    o = orders.select(F.col("id").alias("order_id"))
    cands = (
        items.join(o, "order_id", "left_semi")
        .join(sold, items["license_key_id"] == sold["k_id"], "inner")
        .select("order_id", F.col("id").alias("item_id"), "product_name", F.col("key_value").alias("license_key"))
    )
    rejected = o.join(cands.select("order_id"), "order_id", "left_anti")
    return cands, rejected


RESEND_CANDIDATES_SQL = """
SELECT i.order_id, i.id AS item_id, i.product_name, k.key_value AS license_key
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
JOIN license_keys k ON k.id = i.license_key_id
WHERE k.status = 'sold'
"""

EXPORT_ORDER_DOCUMENTS_SQL = """
SELECT o.id AS order_id, o.order_number, o.status, o.total_sar,
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.id)::INTEGER AS line_count,
       (SELECT p.status FROM payments p WHERE p.order_id = o.id ORDER BY p.id LIMIT 1) AS payment_status
FROM shop_orders o
"""
