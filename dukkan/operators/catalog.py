"""Catalogue search, category lists, admin product list and product detail records.

``products`` and ``categories`` keep the same size however much order data
grows, so their joins are broadcast by Spark's size check
(``spark.sql.autoBroadcastJoinThreshold``); nothing here joins a fact table
to another fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.functions.expressions import ascii_lower, contains_like
from dukkan.functions.joins import broadcast_if_small
from dukkan.functions.ranking import paginate, sequence_by, value_bucket
from dukkan.sources.requests import query_param, route

# Sort orders of the catalogue; anything else means the default display order.
CATALOG_SORTS = ("price_asc", "price_desc", "rating", "featured")


def _sort_order(sort: str):
    if sort == "price_asc":
        return [F.col("price_sar").asc(), F.col("id").asc()]
    if sort == "price_desc":
        return [F.col("price_sar").desc(), F.col("id").asc()]
    if sort == "rating":
        return [F.col("rating").desc(), F.col("id").asc()]
    return [F.col("is_featured").desc(), F.col("sort_order").asc(), F.col("id").asc()]


def _sort_bucket(sort: str):
    if sort == "price_asc":
        return value_bucket(F.col("price_sar"), 100)
    if sort == "price_desc":
        return value_bucket(F.col("price_sar"), 100, descending=True)
    if sort == "rating":
        return value_bucket(F.col("rating"), 1, descending=True)
    # featured first (desc, nulls last), then sort_order
    return F.when(F.col("is_featured"), F.lit(0)).when(F.col("is_featured").isNull(), F.lit(2)).otherwise(F.lit(1))


def search_catalog(
    products: DataFrame,
    categories: DataFrame,
    category: str | None = "all",
    search: str | None = None,
    featured: bool = False,
    sort: str = "featured",
    limit: int | None = None,
    page: int = 1,
) -> DataFrame:
    """Active products with their category slug and name, filtered and sorted like the shop front.

    The category's own active flag is ignored. ``search`` matches name, vendor
    or description with ASCII-only case folding; ``%`` and ``_`` stay
    wildcards. Positions count over all matches; with ``limit`` only the
    requested page is returned.
    """
    cats = categories.select(
        F.col("id").alias("c_id"), F.col("slug").alias("category_slug"), F.col("name_ar").alias("category_name")
    )
    picked = products.filter(F.col("is_active") == F.lit(True))
    if featured:
        picked = picked.filter(F.col("is_featured") == F.lit(True))
    if search:
        picked = picked.filter(
            contains_like(F.col("name_ar"), search)
            | contains_like(F.col("vendor"), search)
            | contains_like(F.col("description_ar"), search)
        )
    joined = picked.join(cats, picked["category_id"] == cats["c_id"], "inner").drop("c_id")
    if category and category != "all":
        joined = joined.filter(F.col("category_slug") == F.lit(category))
    sort = sort if sort in CATALOG_SORTS else "featured"
    order = _sort_order(sort)
    if limit is not None:
        return paginate(joined, order, limit, page)
    return sequence_by(joined, order, _sort_bucket(sort))


SEARCH_CATALOG_SQL = """
SELECT p.id, p.sku, p.name_ar, p.price_sar, c.slug AS category_slug, c.name_ar AS category_name,
       row_number() OVER (ORDER BY p.is_featured DESC NULLS LAST, p.sort_order ASC NULLS FIRST, p.id)::BIGINT AS position
FROM products p JOIN categories c ON c.id = p.category_id
WHERE p.is_active
  AND (translate(p.name_ar, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%office%'
    OR translate(p.vendor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%office%'
    OR translate(p.description_ar, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%office%')
"""

CATALOG_PAGE_SQL = """
WITH c AS (
  SELECT p.id, p.name_ar, p.price_sar,
         row_number() OVER (ORDER BY p.price_sar ASC NULLS FIRST, p.id)::BIGINT AS position
  FROM products p JOIN categories c ON c.id = p.category_id
  WHERE p.is_active AND c.slug = 'office'
)
SELECT * FROM c WHERE position BETWEEN 101 AND 200
"""


def active_categories(categories: DataFrame) -> DataFrame:
    """Active categories in display order (sort_order, then id)."""
    active = categories.filter(F.col("is_active") == F.lit(True))
    return sequence_by(
        active, [F.col("sort_order").asc(), F.col("id").asc()], value_bucket(F.col("sort_order"), 1)
    )


ACTIVE_CATEGORIES_SQL = """
SELECT id, slug, name_ar, sort_order,
       row_number() OVER (ORDER BY sort_order ASC NULLS FIRST, id)::BIGINT AS position
FROM categories WHERE is_active
"""


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product, active or not, with its category name, in display order."""
    cats = categories.select(F.col("id").alias("c_id"), F.col("name_ar").alias("category_name"))
    joined = products.join(cats, products["category_id"] == cats["c_id"], "inner").drop("c_id")
    return sequence_by(
        joined, [F.col("sort_order").asc(), F.col("id").asc()], value_bucket(F.col("sort_order"), 1)
    )


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.id, p.sku, p.name_ar, p.is_active, c.name_ar AS category_name,
       row_number() OVER (ORDER BY p.sort_order ASC NULLS FIRST, p.id)::BIGINT AS position
FROM products p JOIN categories c ON c.id = p.category_id
"""


def parse_features(features) -> "F.Column":
    """The stored JSON array of feature strings as a list; null, empty or unreadable text gives []."""
    parsed = F.from_json(features, T.ArrayType(T.StringType()))
    return F.coalesce(parsed, F.array().cast(T.ArrayType(T.StringType())))


def product_details(products: DataFrame, categories: DataFrame, keys: DataFrame) -> DataFrame:
    """Detail record of every active product: category slug, available stock, parsed features."""
    cats = categories.select(F.col("id").alias("c_id"), F.col("slug").alias("category_slug"))
    stock = (
        keys.filter(F.col("status") == "available")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("stock_count"))
    )
    active = products.filter(F.col("is_active") == F.lit(True))
    joined = active.join(cats, active["category_id"] == cats["c_id"], "inner").join(
        stock, active["id"] == stock["product_id"], "left"
    )
    count = F.coalesce(F.col("stock_count"), F.lit(0)).cast("long")
    return joined.select(
        "id", "category_slug", "price_sar",
        count.alias("stock_count"),
        (count > 0).alias("in_stock"),
        parse_features(F.col("features")).alias("features"),
    )


PRODUCT_DETAILS_SQL = """
SELECT p.id, c.slug AS category_slug, p.price_sar,
       coalesce(k.n, 0)::BIGINT AS stock_count, coalesce(k.n, 0) > 0 AS in_stock,
       coalesce(CASE WHEN json_valid(p.features) AND json_type(p.features) = 'ARRAY'
                     THEN from_json(p.features, '["VARCHAR"]') END, []::VARCHAR[]) AS features
FROM products p JOIN categories c ON c.id = p.category_id
LEFT JOIN (SELECT product_id, COUNT(*) AS n FROM license_keys WHERE status = 'available' GROUP BY product_id) k
  ON k.product_id = p.id
WHERE p.is_active
"""


# ---------------------------------------------------------------- demand

# The columns that a search looks at.
SEARCHED = ["name_ar", "vendor", "description_ar"]


def search_demand(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Every searched term with its searches, clients and the number of active products it finds (0: searched in vain).

    Terms are folded and match like those of ``search_catalog``. Requests are
    counted per term first, and only the different terms are compared with the catalogue.
    """
    searches = route(requests, "GET", path="/api/products").select(
        ascii_lower(query_param(F.col("query"), "search")).alias("term"), "client_ip"
    ).filter("term <> ''")
    per_client = searches.groupBy("term", "client_ip").agg(F.count(F.lit(1)).alias("searches"))
    terms = per_client.groupBy("term").agg(F.sum("searches").alias("searches"), F.count("client_ip").alias("clients"))
    catalogue = broadcast_if_small(products.filter("is_active").select(F.col("id").alias("product_id"), *[ascii_lower(F.col(c)).alias(c) for c in SEARCHED]))
    pattern = F.concat(F.lit("%"), F.replace("term", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    wild = F.col("term").rlike("[%_]")

    def holds(column: str):
        # A term without wildcards needs no pattern to be compiled for each pair.
        return F.coalesce(F.when(wild, F.like(F.col(column), pattern)).otherwise(F.contains(F.col(column), F.col("term"))), F.lit(False))

    found = terms.select("term").join(catalogue, holds("name_ar") | holds("vendor") | holds("description_ar"))
    hits = found.groupBy("term").agg(F.count("product_id").alias("products"))
    return terms.join(hits, "term", "left").fillna(0, ["products"])


_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SEARCH_DEMAND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'GET' AND path = '/api/products'),
p AS (SELECT client_ip, list_filter(string_split(query, '&'), lambda x: starts_with(x, 'search='))[1] AS part FROM r),
t AS (
  SELECT {_FOLD.format("substr(part, 8)")} AS term, count(*) AS searches, count(DISTINCT client_ip) AS clients
  FROM p WHERE length(part) > 7 GROUP BY 1
)
SELECT term, searches, clients,
       (SELECT count(*) FROM products p
        WHERE p.is_active AND ({" OR ".join(f"{_FOLD.format('p.' + c)} LIKE '%' || t.term || '%'" for c in SEARCHED)})) AS products
FROM t
"""
