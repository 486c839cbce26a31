"""Customers across accounts and guest orders: who they are, what they buy together, how they visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukkan.functions.components import connected_components
from dukkan.functions.expressions import REVENUE_STATUSES, SOLD_STATUSES, sum_money
from dukkan.sources.sinks import materialize

BASKET_BLOCK = 256  # products of a basket that one task pairs with all others of the basket
VISIT_GAP_SECONDS = 30 * 60


def normal_email(email: Column) -> Column:
    """An email in lower case without spaces at either end; null if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


# ---------------------------------------------------------------- one customer per person

def customer_records(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts and orders as records of one shape; those without an email are left out."""
    accounts = users.select(
        F.lit("shop_users").alias("table_name"), F.col("id").alias("row_id"), normal_email(F.col("email")).alias("email"), F.col("id").alias("user_id"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("decimal(18,2)").alias("total_sar"),
    )
    bought = orders.select(
        F.lit("shop_orders").alias("table_name"), F.col("id").alias("row_id"), normal_email(F.col("customer_email")).alias("email"), "user_id",
        "status", "total_sar",
    )
    return accounts.unionByName(bought).where("email IS NOT NULL")


def merge_customers(records: DataFrame) -> DataFrame:
    """The customer of each email: (email, customer), where customer is the first email in code-point order.

    Emails belong together if records with one account carry both, directly or through others.
    """
    # Marks put accounts behind all emails, so the smallest node of a component is its first email.
    links = records.where("user_id IS NOT NULL").select(
        F.concat(F.lit("0"), "email").alias("a"), F.concat(F.lit("1"), F.col("user_id").cast("string")).alias("b")
    )
    linked = connected_components(links.distinct()).where("node LIKE '0%'")
    roots = linked.select(F.substring("node", 2, 2**31 - 1).alias("email"), F.substring("root", 2, 2**31 - 1).alias("customer"))
    return records.select("email").distinct().join(roots, "email", "left").select("email", F.coalesce("customer", "email").alias("customer"))


def customer_profiles(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts, orders, guest orders and spend of each customer.

    Records are summed per email first, so an email with very many orders joins as one row.
    """
    is_order = F.col("table_name") == "shop_orders"
    sold = F.when(F.col("status").isin(SOLD_STATUSES), F.col("total_sar"))
    per_email = records.groupBy("email").agg(
        F.count_if(~is_order).alias("accounts"), F.count_if(is_order).alias("orders"),
        F.count_if(is_order & F.col("user_id").isNull()).alias("guest_orders"), F.sum(sold).alias("spent"),
    )
    sums = [F.sum(c).alias(c) for c in ("accounts", "orders", "guest_orders")]
    return per_email.join(customers, "email").groupBy(F.col("customer").alias("email")).agg(*sums, sum_money(F.col("spent")).alias("spent"))


CUSTOMER_PROFILES_SQL = """
WITH RECURSIVE records AS (
  SELECT nullif(lower(trim(email, ' ')), '') AS email, id AS user_id, 1 AS account, NULL::VARCHAR AS status, 0::DECIMAL(18,2) AS total FROM shop_users
  UNION ALL
  SELECT nullif(lower(trim(customer_email, ' ')), ''), user_id, 0, status, total_sar FROM shop_orders
),
r AS (SELECT * FROM records WHERE email IS NOT NULL),
links AS (SELECT DISTINCT a.email AS a, b.email AS b FROM r a JOIN r b ON a.user_id = b.user_id),
reach(a, b) AS (SELECT email, email FROM r UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
c AS (SELECT a AS email, min(b) AS customer FROM reach GROUP BY a)
SELECT customer AS email, SUM(account)::BIGINT AS accounts, SUM(1 - account)::BIGINT AS orders,
       (COUNT(*) FILTER (WHERE account = 0 AND user_id IS NULL))::BIGINT AS guest_orders,
       coalesce(SUM(total) FILTER (WHERE status IN ('processing', 'completed')), 0)::DECIMAL(18,2) AS spent
FROM r JOIN c USING (email) GROUP BY customer
"""


# ---------------------------------------------------------------- bought together

def also_bought(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` active products that most of its buyers also bought.

    Customers are told apart by email. All pairs of a customer's products count. A large basket is
    split into blocks, which meet the whole basket in different tasks, and pairs are summed within
    each task before they are shuffled.
    """
    buyers = orders.where(F.col("status").isin(SOLD_STATUSES)).select(F.col("id").alias("order_id"), normal_email(F.col("customer_email")).alias("customer"))
    bought = items.join(buyers.where("customer IS NOT NULL"), "order_id").select("customer", "product_id").distinct()
    bought = materialize(bought, "baskets")
    sizes = bought.groupBy("customer").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    split = materialize(bought.join(sizes, "customer", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), "blocks")
    one = split.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int")).drop("blocks")
    active = products.where("is_active").select(F.col("id").alias("product_id"))
    other = split.join(active, "product_id").select(
        "customer", F.col("product_id").alias("other_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    pairs = one.join(other, ["customer", "block"]).where("product_id <> other_id")
    counted = pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("customers"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_id"))
    return counted.withColumn("position", place.cast("long")).where(F.col("position") <= k).select("product_id", "position", "other_id", "customers")


ALSO_BOUGHT_SQL = """
WITH b AS (
  SELECT DISTINCT lower(trim(o.customer_email, ' ')) AS customer, i.product_id
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE o.status IN ('processing', 'completed') AND trim(o.customer_email, ' ') <> ''
),
n AS (
  SELECT x.product_id, y.product_id AS other_id, COUNT(*)::BIGINT AS customers
  FROM b x JOIN b y ON x.customer = y.customer AND x.product_id <> y.product_id JOIN products p ON p.id = y.product_id AND p.is_active
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_id)::BIGINT AS position FROM n)
SELECT product_id, position, other_id, customers FROM r WHERE position <= 5
"""


# ---------------------------------------------------------------- visits

def number_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Number each client's visits: a request more than the gap after the one before begins a new one.

    Requests are cut into balanced ranges of (client, time), so a client with very many
    requests is spread over tasks. Visits are numbered within each range. Then each range's numbers are
    moved on by those of the client's earlier ranges, less one wherever a visit crosses a border.
    """
    ranges = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = requests.repartitionByRange(ranges, "client_ip", "ts", "request_id").withColumn("_range", F.spark_partition_id())
    placed = materialize(placed, "requests_in_order")
    inside = Window.partitionBy("client_ip", "_range").orderBy("ts", "request_id")
    apart = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > gap_seconds * 1_000_000
    begins = F.coalesce(apart(F.col("ts"), F.lag("ts").over(inside)), F.lit(True))
    local = placed.withColumn("_begins", begins.cast("long")).withColumn("_visit", F.sum("_begins").over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    parts = local.groupBy("client_ip", "_range").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("_visit").alias("visits"))
    before = Window.partitionBy("client_ip").orderBy("_range")
    goes_on = (~apart(F.col("first"), F.lag("last").over(before))).cast("long")
    parts = parts.withColumn("step", F.coalesce(F.lag("visits").over(before) - goes_on, F.lit(0)))
    moved = parts.select("client_ip", "_range", F.row_number().over(before).alias("part"), F.sum("step").over(before).alias("_before"))
    # Only a client's first range needs no move, so there are fewer rows than ranges.
    moved = F.broadcast(moved.where("part > 1").drop("part"))
    numbered = local.join(moved, ["client_ip", "_range"], "left")
    return numbered.withColumn("visit", F.col("_visit") + F.coalesce("_before", F.lit(0))).drop("_range", "_begins", "_visit", "_before")


def visit_funnel(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit with its requests, the products seen and how far it got.

    Copies of a request (equal request_id) count once.
    """
    get = F.col("method") == "GET"
    product = F.when(get & F.col("path").rlike(r"^/api/products/[0-9]+\z"), F.col("path"))
    seen = requests.select(
        "request_id", "client_ip", "ts", product.alias("product"), (get & (F.col("path") == "/api/products")).alias("lists"),
        ((F.col("method") == "POST") & (F.col("path") == "/api/payments/initiate")).alias("pays"),
    ).dropDuplicates(["request_id"])
    visits = number_visits(seen, gap_seconds).groupBy("client_ip", "visit").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.count_distinct("product").alias("products_viewed"), F.bool_or("pays").alias("pays"), F.bool_or("lists").alias("lists"),
    )
    stage = F.when(F.col("pays"), "checkout").when(F.col("products_viewed") > 0, "product").when(F.col("lists"), "catalogue").otherwise("other")
    return visits.select("client_ip", "started_at", "ended_at", "requests", "products_viewed", stage.alias("stage"))


VISIT_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL '30 minutes', true)::INT AS begins FROM r WINDOW w AS (PARTITION BY client_ip ORDER BY ts, request_id)),
v AS (SELECT *, SUM(begins) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS visit FROM b),
s AS (
  SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, COUNT(*)::BIGINT AS requests,
         (COUNT(DISTINCT path) FILTER (WHERE method = 'GET' AND regexp_full_match(path, '/api/products/[0-9]+')))::BIGINT AS products_viewed,
         bool_or(method = 'POST' AND path = '/api/payments/initiate') AS pays, bool_or(method = 'GET' AND path = '/api/products') AS lists
  FROM v GROUP BY client_ip, visit
)
SELECT client_ip, started_at, ended_at, requests, products_viewed,
       CASE WHEN pays THEN 'checkout' WHEN products_viewed > 0 THEN 'product' WHEN lists THEN 'catalogue' ELSE 'other' END AS stage
FROM s
"""


# ---------------------------------------------------------------- cohorts

def buyer_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, and what they buy in each later month.

    A customer is an email, with or without an account. Purchases are summed
    per customer and month first, so a customer with very many orders has one row a month.
    """
    bought = orders.filter(F.col("status").isin(REVENUE_STATUSES) & F.col("created_at").isNotNull()).select(
        normal_email(F.col("customer_email")).alias("email"), "total_sar",
        (F.year("created_at") * 12 + F.month("created_at") - 1).cast("long").alias("month"),
    ).filter("email IS NOT NULL")
    monthly = bought.groupBy("email", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_sar").alias("spent"))
    first = F.min("month").over(Window.partitionBy("email"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return monthly.withColumn("first", first).groupBy(cohort.alias("cohort"), (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("spent").cast("decimal(18,2)").alias("revenue")
    )


BUYER_COHORTS_SQL = """
WITH b AS (
  SELECT lower(trim(customer_email)) AS email, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month, total_sar
  FROM shop_orders
  WHERE status IN ('paid', 'processing', 'completed') AND created_at IS NOT NULL AND lower(trim(customer_email)) <> ''
),
f AS (SELECT *, min(month) OVER (PARTITION BY email) AS first FROM b)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month) AS months_later, count(DISTINCT email) AS customers,
       count(*) AS orders, sum(total_sar)::DECIMAL(18,2) AS revenue
FROM f GROUP BY 1, 2
"""
