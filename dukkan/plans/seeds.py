"""Seed rows the shop loads at start-up, inserted only where absent.

Stored rows always win: a seed row is added only when no stored row has its
key, so loading twice changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukkan.functions.schemas import SCHEMAS
from dukkan.operators.maintenance import insert_if_absent

# Default catalogue categories: slug, Arabic name, English name, icon, display order.
SEED_CATEGORIES = [
    ("desktop-licences", "تراخيص سطح المكتب", "Desktop licences", "💻", 10),
    ("documents", "برامج المستندات", "Document software", "📝", 20),
    ("backup", "النسخ الاحتياطي", "Backup and recovery", "💾", 30),
]

# Default products: SKU, category slug, Arabic name, English name, vendor, price.
SEED_PRODUCTS = [
    ("DESK-START-1Y", "desktop-licences", "رخصة سطح المكتب الأساسية", "Desktop starter licence", "House brand", Decimal("149.00")),
    ("DOCS-HOME-1Y", "documents", "حزمة المستندات المنزلية", "Home document suite", "House brand", Decimal("89.00")),
    ("BACKUP-ONE-1Y", "backup", "نسخ احتياطي لجهاز واحد", "Backup for one device", "House brand", Decimal("59.00")),
]

# Default settings (key, value) that carry no shop identity.
SEED_SETTINGS = [
    ("cr_number", ""),
    ("vat_number", ""),
    ("vat_rate", "15"),
    ("auto_deliver_keys", "true"),
]

# Default coupon: code, type, value, maximum uses.
SEED_COUPONS = [("FIRSTKEY5", "percent", Decimal("5.00"), 100)]

ADMIN_NAME = "Shop administrator"


def _rows(spark: SparkSession, table: str, cols: list[str], rows: list[tuple]) -> DataFrame:
    schema = SCHEMAS[table]
    sub = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame(rows, sub)


def seed_rows(spark: SparkSession, admin_email: str) -> dict[str, DataFrame]:
    """The seed rows of each table, before de-duplication against stored rows."""
    return {
        "categories": _rows(spark, "categories", ["slug", "name_ar", "name_en", "icon", "sort_order"], SEED_CATEGORIES),
        "products": spark.createDataFrame(
            SEED_PRODUCTS, "sku string, slug string, name_ar string, name_en string, vendor string, price_sar decimal(18,2)"
        ),
        "settings": _rows(spark, "settings", ["key_name", "value"], SEED_SETTINGS),
        "coupons": _rows(spark, "coupons", ["code", "discount_type", "discount_value", "max_uses"], SEED_COUPONS),
        "shop_users": _rows(spark, "shop_users", ["name", "email", "role"], [(ADMIN_NAME, admin_email, "admin")]),
    }


def plan_seed_load(stored: dict[str, DataFrame], seeds: dict[str, DataFrame], id_bases: dict[str, int]) -> dict[str, DataFrame]:
    """Rows to insert per table, with ids above the stored ones.

    Categories are keyed on slug, products on sku, settings on key_name, coupons on
    code; the admin is added only when no stored user has the admin role. A product
    goes to the category with its slug, stored or added here.
    """
    out = {}
    keys = {"categories": ["slug"], "settings": ["key_name"], "coupons": ["code"]}
    for table, key in keys.items():
        fresh = insert_if_absent(stored[table], seeds[table], key)
        if table != "settings":
            # Seed sets are a handful of fixed rows, so one ordered window over them is enough.
            fresh = fresh.withColumn("id", (F.lit(id_bases[table]) + F.row_number().over(Window.orderBy(*key))).cast("long"))
        out[table] = fresh
    slugs = stored["categories"].select("slug", "id").unionByName(out["categories"].select("slug", "id"))
    categories = slugs.groupBy("slug").agg(F.min("id").alias("category_id"))
    products = insert_if_absent(stored["products"], seeds["products"], ["sku"]).join(categories, "slug").drop("slug")
    out["products"] = products.withColumn("id", (F.lit(id_bases["products"]) + F.row_number().over(Window.orderBy("sku"))).cast("long"))
    admins = stored["shop_users"].filter(F.col("role") == "admin").select(F.lit("admin").alias("role")).limit(1)
    out["shop_users"] = seeds["shop_users"].join(admins, "role", "left_anti").withColumn(
        "id", F.lit(id_bases["shop_users"] + 1).cast("long")
    )
    return out



def _values(rows: list[str]) -> str:
    return ", ".join("(" + "'" + r.replace("'", "''") + "')" for r in rows)


# Expected result of the seed job over the stored tables (DuckDB): seeds offered and inserted per table.
SEED_INSERT_IF_ABSENT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/settings'),
c AS (SELECT body->>'$.key' AS k FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
stored_settings AS (SELECT DISTINCT k FROM c WHERE k IS NOT NULL AND k <> '')
SELECT 'categories' AS table_name, {len(SEED_CATEGORIES)}::BIGINT AS seeds,
       (SELECT COUNT(*) FROM (VALUES {_values([c[0] for c in SEED_CATEGORIES])}) v(slug)
        WHERE slug NOT IN (SELECT slug FROM categories WHERE slug IS NOT NULL))::BIGINT AS inserted
UNION ALL
SELECT 'products', {len(SEED_PRODUCTS)},
       (SELECT COUNT(*) FROM (VALUES {_values([p[0] for p in SEED_PRODUCTS])}) v(sku)
        WHERE sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL))
UNION ALL
SELECT 'settings', {len(SEED_SETTINGS)},
       (SELECT COUNT(*) FROM (VALUES {_values([s[0] for s in SEED_SETTINGS])}) v(k)
        WHERE k NOT IN (SELECT k FROM stored_settings))
UNION ALL
SELECT 'coupons', {len(SEED_COUPONS)},
       (SELECT COUNT(*) FROM (VALUES {_values([c[0] for c in SEED_COUPONS])}) v(code)
        WHERE code NOT IN (SELECT code FROM coupons WHERE code IS NOT NULL))
UNION ALL
SELECT 'shop_users', 1, CASE WHEN EXISTS (SELECT 1 FROM shop_users WHERE role = 'admin') THEN 0 ELSE 1 END
"""
