"""Constraint-checked loads and updates: key imports, product creation and patches,
settings, declared deletes, seed loads and table validation.

Operators return new or changed rows (and rejected rows with a reason); the
jobs write them as snapshots. Where the shop handles requests one by one,
"first accepted wins" and "last change wins" become aggregates (``min_by`` /
``max_by`` over a (ts, request_id) struct), which Spark combines map-side, so
a key repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.functions.expressions import (
    is_json_object,
    non_empty,
    trim_whitespace,
    whole_number,
)
from dukkan.functions.ranking import sequence_by
from dukkan.functions.schemas import ENUMS, FOREIGN_KEYS, MONEY, NOT_NULL, UNIQUE
from dukkan.sources.requests import last_path_segment, route

_STRING_MAP = T.MapType(T.StringType(), T.StringType())


def _truthy_number_text(text: Column) -> Column:
    """JavaScript truthiness of a JSON scalar read as text: present, not empty, not numeric zero, not false."""
    as_dec = text.try_cast("decimal(38,9)")
    return non_empty(text) & ~F.coalesce(as_dec == F.lit(0), F.lit(False)) & (text != F.lit("false"))


# ---------------------------------------------------------------- licence keys

_IMPORT = T.StructType([T.StructField("productId", T.StringType()), T.StructField("keys", T.ArrayType(T.StringType()))])


def key_import_requests(requests: DataFrame) -> DataFrame:
    """Admin key uploads (POST /api/admin/licenses/import), once per request, with parsed product id and key list."""
    reqs = route(requests, "POST", path="/api/admin/licenses/import")
    body = F.from_json("body", _IMPORT)
    parsed = is_json_object(F.col("body"))
    return reqs.select(
        "request_id", "ts", parsed.alias("parsed"),
        F.when(parsed, body["productId"]).alias("product_text"),
        F.when(parsed, body["keys"]).alias("keys"),
    )


def read_key_lines(imports: DataFrame, min_length: int = 6) -> DataFrame:
    """Key lines the way the admin page keeps them: trimmed, and only if at least ``min_length`` characters.

    One row per (request_id, position), position counting array entries from 1.
    """
    exploded = imports.filter("parsed").select(
        "request_id", whole_number(F.col("product_text")).alias("product_id"),
        F.posexplode("keys").alias("pos", "raw"),
    )
    trimmed = exploded.withColumn("key_value", trim_whitespace(F.col("raw")))
    return trimmed.filter(F.length("key_value") >= min_length).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "product_id", "key_value"
    )


def import_license_keys(imports: DataFrame, products: DataFrame, key_id_base: int) -> tuple[DataFrame, DataFrame]:
    """Import uploaded keys: trim, skip blanks, append as available stock.

    A request without a parseable body, a product id, or a non-empty key list
    is rejected with zero counts. Otherwise every non-blank key is added when
    the product exists (duplicates kept) and counted as failed when it does
    not. Returns ``(report, new_keys)``; new key ids continue above
    ``key_id_base`` in (ts, request_id, position) order, with one batch id per
    request.
    """
    accepted = (
        F.col("parsed") & _truthy_number_text(F.col("product_text"))
        & F.col("keys").isNotNull() & (F.size("keys") > 0)
    )
    reqs = imports.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn(
        "product_id", whole_number(F.col("product_text"))
    )
    keys = reqs.filter("accepted").select(
        "request_id", "ts", "product_id", F.posexplode("keys").alias("pos", "raw")
    ).withColumn("key_value", trim_whitespace(F.col("raw"))).filter(
        F.col("key_value").isNotNull() & (F.col("key_value") != F.lit(""))
    )
    known = products.select(F.col("id").alias("known_id"))
    keys = keys.join(known, keys["product_id"] == known["known_id"], "left")
    counts = keys.groupBy("request_id").agg(
        F.count_if(F.col("known_id").isNotNull()).alias("added"),
        F.count_if(F.col("known_id").isNull()).alias("failed"),
    )
    report = reqs.join(counts, "request_id", "left").select(
        "request_id", "product_id", "accepted",
        F.coalesce(F.col("added"), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"),
    )
    added = sequence_by(
        keys.filter(F.col("known_id").isNotNull()),
        [F.col("ts").asc(), F.col("request_id").asc(), F.col("pos").asc()],
        name="seq",
    )
    new_keys = added.select(
        (F.lit(key_id_base) + F.col("seq")).cast("long").alias("id"), "product_id", "key_value",
        F.lit("available").alias("status"), F.lit("manual").alias("source"),
        F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("timestamp").alias("sold_at"),
        F.format_string("manual-%d-%d", F.unix_millis("ts"), F.col("request_id")).alias("batch_id"),
        F.col("ts").alias("created_at"),
    )
    return report, new_keys


def read_key_file(spark, path: str, min_length: int = 6) -> DataFrame:
    """Read an uploaded key file: one key per line, trimmed, kept if at least ``min_length`` characters."""
    lines = spark.read.text(path)
    trimmed = lines.select(trim_whitespace(F.col("value")).alias("key_value"))
    return trimmed.filter(F.length("key_value") >= min_length)


# ---------------------------------------------------------------- products

_NEW_PRODUCT = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "sku", "category_id", "vendor", "name_ar", "name_en", "description_ar", "price_sar",
        "original_price_sar", "badge", "badge_label_ar", "supplier_sku", "stock_mode", "is_featured",
    )
] + [T.StructField("features", T.ArrayType(T.StringType()))])


def product_requests(requests: DataFrame) -> DataFrame:
    """Admin product creations (POST /api/admin/products), once per request, parsed."""
    reqs = route(requests, "POST", path="/api/admin/products")
    body = F.from_json("body", _NEW_PRODUCT)
    parsed = is_json_object(F.col("body"))
    return reqs.select("request_id", "ts", parsed.alias("parsed"), *[
        F.when(parsed, body[f.name]).alias(f.name) for f in _NEW_PRODUCT.fields
    ])


def create_products(products: DataFrame, categories: DataFrame, rows: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """Validate product creations in (ts, request_id) order and build the new products.

    Reasons: missing (unparsed body, or sku, name_ar, category_id or price_sar
    absent, empty or zero), unknown_category, duplicate_sku (equal, case-
    sensitive, to a stored sku or one accepted earlier). Defaults: name_en
    from name_ar; vendor, description and badge label empty; badge new; stock
    mode manual; features the given list as JSON text or []; featured only if
    truthy; active; rating 5.0. Returns ``(outcomes, new_products)``.
    """
    present = (
        F.col("parsed") & non_empty(F.col("sku")) & non_empty(F.col("name_ar"))
        & _truthy_number_text(F.col("category_id")) & _truthy_number_text(F.col("price_sar"))
        & (F.col("price_sar").try_cast(MONEY) != 0)  # also where a tiny price rounds to nothing
    )
    cats = categories.select(F.col("id").alias("cat_id"))
    r = rows.withColumn("category", whole_number(F.col("category_id")))
    r = r.join(cats, r["category"] == cats["cat_id"], "left")
    stored = products.select(F.col("sku").alias("stored_sku")).distinct()
    r = r.join(stored, r["sku"] == stored["stored_sku"], "left")
    candidate = present & F.col("cat_id").isNotNull()
    firsts = r.filter(candidate & F.col("stored_sku").isNull()).groupBy(F.col("sku").alias("f_sku")).agg(
        F.min_by("request_id", F.struct("ts", "request_id")).alias("first_request")
    )
    r = r.join(firsts, r["sku"] == firsts["f_sku"], "left")
    reason = (
        F.when(~F.coalesce(present, F.lit(False)), F.lit("missing"))
        .when(F.col("cat_id").isNull(), F.lit("unknown_category"))
        .when(F.col("stored_sku").isNotNull() | (F.col("request_id") != F.col("first_request")), F.lit("duplicate_sku"))
    )

    def or_default(col: str, default: Column) -> Column:
        return F.when(non_empty(F.col(col)), F.col(col)).otherwise(default)

    truthy = F.coalesce(
        F.lower(F.col("is_featured")).isin("true", "1") | (F.col("is_featured").try_cast("double") > 0), F.lit(False)
    ) & ~F.col("is_featured").isin("false", "0", "")
    out = r.select(
        "request_id", "ts", reason.alias("reason"),
        F.col("sku"), F.col("category").alias("category_id"),
        or_default("vendor", F.lit("")).alias("vendor"),
        F.col("name_ar"),
        or_default("name_en", F.col("name_ar")).alias("name_en"),
        or_default("description_ar", F.lit("")).alias("description_ar"),
        or_default("badge", F.lit("new")).alias("badge"),
        or_default("badge_label_ar", F.lit("")).alias("badge_label_ar"),
        F.col("price_sar").try_cast(MONEY).alias("price_sar"),
        F.when(_truthy_number_text(F.col("original_price_sar")), F.col("original_price_sar").try_cast(MONEY)).alias("original_price_sar"),
        F.coalesce(F.to_json(F.col("features")), F.lit("[]")).alias("features"),
        F.when(non_empty(F.col("supplier_sku")), F.col("supplier_sku")).alias("supplier_sku"),
        or_default("stock_mode", F.lit("manual")).alias("stock_mode"),
        F.coalesce(truthy, F.lit(False)).alias("is_featured"),
    ).withColumn("accepted", F.col("reason").isNull())
    numbered = sequence_by(
        out.filter("accepted"), [F.col("ts").asc(), F.col("request_id").asc()], name="seq"
    )
    new_products = numbered.select(
        (F.lit(id_base) + F.col("seq")).cast("long").alias("id"), "sku", "category_id", "vendor", "name_ar", "name_en",
        "description_ar", F.lit("📦").alias("icon"), "badge", "badge_label_ar", "price_sar", "original_price_sar",
        "features", F.lit("lifetime").alias("duration_type"), "supplier_sku", "stock_mode",
        F.lit(5.0).alias("rating"), F.lit(0).alias("review_count"), F.lit(True).alias("is_active"),
        "is_featured", F.lit(0).alias("sort_order"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    outcomes = out.select(
        "request_id", "accepted", "reason", "sku", "name_en", "vendor", "badge", "stock_mode", "price_sar"
    )
    return outcomes, new_products


PATCHABLE = ["name_ar", "price_sar", "original_price_sar", "badge", "badge_label_ar", "is_active", "is_featured"]
PATCHABLE_OUTPUT = ["id", *PATCHABLE, "updated_at"]
_MONEY_FIELDS = {"price_sar", "original_price_sar"}
_BOOL_FIELDS = {"is_active", "is_featured"}


def product_patches(requests: DataFrame) -> DataFrame:
    """Admin product patches (PUT /api/admin/products/<id>), once per request, as a field map."""
    reqs = route(requests, "PUT", pattern=r"^/api/admin/products/[^/]+$")
    return reqs.select(
        "request_id", "ts", whole_number(last_path_segment(F.col("path"))).alias("product_id"),
        is_json_object(F.col("body")).alias("parsed"),
        F.from_json("body", _STRING_MAP).alias("changes"),
    )


def _typed(field: str, text: Column) -> Column:
    if field in _MONEY_FIELDS:
        return text.try_cast(MONEY)
    if field in _BOOL_FIELDS:
        low = F.lower(text)
        return F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
    return text


def _unreadable(changes: Column) -> Column:
    """Whether a price is no amount or rounds to nothing, or a flag is neither true nor false. An empty text is neither."""
    typed = sorted(_MONEY_FIELDS | _BOOL_FIELDS)
    bad = [changes[f].isNotNull() & _typed(f, changes[f]).isNull() for f in typed]
    bad += [(_typed(f, changes[f]) == 0) & (changes[f].try_cast("double") != 0) for f in sorted(_MONEY_FIELDS)]
    return reduce(Column.__or__, [F.coalesce(b, F.lit(False)) for b in bad])


def judge_patches(patches: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to each patch.

    A patch is rejected when its body does not parse, it names no patchable
    field, it sets name_ar or price_sar to null, or a price or flag can't be read.
    """
    names = F.map_keys(F.col("changes"))
    has_any = F.exists(names, lambda k: k.isin(*PATCHABLE))
    nulls_required = F.lit(False)
    for f in ("name_ar", "price_sar"):
        nulls_required = nulls_required | (
            F.coalesce(F.map_contains_key(F.col("changes"), f), F.lit(False)) & F.col("changes")[f].isNull()
        )
    reason = (
        F.when(~F.col("parsed") | F.col("changes").isNull(), F.lit("bad_json"))
        .when(~F.coalesce(has_any, F.lit(False)), F.lit("no_fields"))
        .when(nulls_required, F.lit("required_null"))
        .when(_unreadable(F.col("changes")), F.lit("bad_value"))
    )
    return patches.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def patch_products(products: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates; absent fields keep, explicit nulls clear, the last accepted change per field wins.

    Patches that ``judge_patches`` rejects change nothing. Returns ``(outcomes,
    changed_products)``: changed products carry all columns after the patch
    and updated_at of their last accepted request. Unknown ids change nothing.
    """
    judged = judge_patches(patches)
    outcomes = judged.select("request_id", "product_id", "accepted", "reason")
    entries = judged.filter("accepted").select(
        "product_id", "ts", "request_id", F.explode("changes").alias("field", "value")
    ).filter(F.col("field").isin(*PATCHABLE))
    latest = entries.groupBy("product_id", "field").agg(
        F.max_by("value", F.struct("ts", "request_id")).alias("value"), F.max("ts").alias("ts")
    )
    per_product = latest.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("patch"),
        F.max("ts").alias("patched_at"),
    )
    j = products.join(per_product, products["id"] == per_product["product_id"], "inner")
    cols = []
    for c in products.columns:
        if c in PATCHABLE:
            cols.append(
                F.when(F.map_contains_key(F.col("patch"), c), _typed(c, F.col("patch")[c]).cast(products.schema[c].dataType))
                .otherwise(F.col(c)).alias(c)
            )
        elif c == "updated_at":
            cols.append(F.col("patched_at").alias("updated_at"))
        else:
            cols.append(F.col(c))
    return outcomes, j.select(*cols)


# ---------------------------------------------------------------- settings

_SETTING = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def settings_changes(requests: DataFrame) -> DataFrame:
    """Setting changes (POST /api/settings), once per request, whose body parses."""
    reqs = route(requests, "POST", path="/api/settings").filter(is_json_object(F.col("body")))
    body = F.from_json("body", _SETTING)
    return reqs.select("request_id", "ts", body["key"].alias("key"), body["value"].alias("value"))


def upsert_settings(settings: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Insert or overwrite settings by key; the last change by (ts, request_id) wins, empty keys are rejected.

    ``settings`` (key_name, value, updated_at) may be None for an empty table.
    """
    valid = changes.filter(non_empty(F.col("key")))
    last = valid.groupBy(F.col("key").alias("key_name")).agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "request_id")).alias("_last")
    ).select("key_name", F.col("_last.value").alias("value"), F.col("_last.ts").alias("updated_at"))
    if settings is None:
        return last
    return settings.join(last.select("key_name"), "key_name", "left_anti").unionByName(last)


def settings_map(settings: DataFrame) -> DataFrame:
    """All settings folded into one key-to-value map (null values kept). Settings are a small keyed table."""
    return settings.agg(
        F.map_from_entries(F.collect_list(F.struct("key_name", "value"))).alias("settings")
    )


SETTINGS_CHANGE_APPLY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/settings'),
c AS (SELECT request_id, ts, body->>'$.key' AS k, body->>'$.value' AS v FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts DESC, request_id DESC) AS rn
           FROM c WHERE k IS NOT NULL AND k <> '')
SELECT k AS key_name, v AS value, ts AT TIME ZONE 'UTC' AS updated_at FROM ranked WHERE rn = 1
"""


# ---------------------------------------------------------------- deletes

def apply_deletes(users: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame,
                  user_ids: DataFrame, order_ids: DataFrame) -> dict[str, DataFrame]:
    """Apply the schema's delete rules to requested user and order deletions, as a change set.

    Deleting a user always succeeds and sets user_id to null on that user's
    orders. Deleting an order is refused while a payment references it;
    otherwise the order and all its lines go. Returns the report and the
    change set: deleted user, order and line ids, and the orders whose
    user_id was nulled (``dukkan.sources.sinks.apply_changes`` folds them
    into the tables). Nothing is rewritten that the deletes do not touch.
    """
    uids = user_ids.select(F.col("id").alias("uid")).distinct()
    oids = order_ids.select(F.col("id").alias("oid")).distinct()
    refused = oids.join(payments.select(F.col("order_id").alias("oid")).distinct(), "oid", "left_semi")
    deletable = oids.join(refused, "oid", "left_anti")
    nulled = orders.join(uids, orders["user_id"] == uids["uid"], "left_semi")
    user_report = uids.join(
        nulled.groupBy(F.col("user_id").alias("uid")).agg(F.count(F.lit(1)).alias("affected")), "uid", "left"
    ).select(
        F.lit("shop_users").alias("table_name"), F.col("uid").alias("row_id"), F.lit("deleted").alias("outcome"),
        F.coalesce(F.col("affected"), F.lit(0)).cast("long").alias("affected"),
    )
    deleted_lines = items.join(deletable, items["order_id"] == deletable["oid"], "left_semi")
    line_counts = deleted_lines.groupBy(F.col("order_id").alias("oid")).agg(F.count(F.lit(1)).alias("affected"))
    order_report = oids.join(refused.withColumn("is_refused", F.lit(True)), "oid", "left").join(
        line_counts, "oid", "left"
    ).select(
        F.lit("shop_orders").alias("table_name"), F.col("oid").alias("row_id"),
        F.when(F.col("is_refused"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(F.col("is_refused"), F.lit(0)).otherwise(F.coalesce(F.col("affected"), F.lit(0))).cast("long").alias("affected"),
    )
    existing_users = users.join(uids, users["id"] == uids["uid"], "left_semi").select("id")
    orders_changed = nulled.join(deletable, nulled["id"] == deletable["oid"], "left_anti").withColumn(
        "user_id", F.lit(None).cast("long")
    )
    return {
        "report": user_report.unionByName(order_report),
        "shop_users_deleted": existing_users,
        "shop_orders_deleted": deletable.select(F.col("oid").alias("id")),
        "order_items_deleted": deleted_lines.select("id"),
        "shop_orders_changed": orders_changed,
    }


CASCADE_DELETES_SQL = """
SELECT 'shop_users' AS table_name, u.id AS row_id, 'deleted' AS outcome,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.user_id = u.id)::BIGINT AS affected
FROM shop_users u WHERE NOT u.is_active
UNION ALL
SELECT 'shop_orders', o.id,
       CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id) THEN 'refused' ELSE 'deleted' END,
       CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id) THEN 0
            ELSE (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.id) END::BIGINT
FROM shop_orders o WHERE o.status = 'cancelled'
"""


# ---------------------------------------------------------------- seeds

def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose keys are not stored in ``target``; stored rows always win."""
    return rows.join(target.select(*keys).distinct(), keys, "left_anti")


# ---------------------------------------------------------------- validation

def judge_table(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons`` to every row of a stored table: the declared rules it breaks, as ``rule:column``.

    Of rows that share an id one keeps it, and of other unique values the row with the
    smallest id; the rest are repeats. Null and enumeration rules cost no extra scan,
    a unique column costs one aggregate and a foreign key one join.
    """
    columns = df.columns
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(name, [])]
    checks += [F.when(~F.col(c).isin(*allowed), F.lit(f"enum:{c}")) for c, allowed in ENUMS.get(name, {}).items()]
    df = df.withColumn("_row", F.monotonically_increasing_id())
    judged = df
    for col in UNIQUE.get(name, []):
        holder = F.col("_row") if col == "id" else F.col("id")
        repeated = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(f"_key_{col}")).agg(
            F.min(holder).alias(f"_first_{col}"), F.count(F.lit(1)).alias("_n")
        ).where("_n > 1").drop("_n")
        judged = judged.join(repeated, F.col(col) == F.col(f"_key_{col}"), "left")
        checks.append(F.when(holder > F.col(f"_first_{col}"), F.lit(f"unique:{col}")))
    for child, col, parent in FOREIGN_KEYS:
        if child == name and parent in parents:
            ids = parents[parent].select(F.col("id").alias(f"_parent_{col}")).distinct()
            judged = judged.join(ids, F.col(col) == F.col(f"_parent_{col}"), "left")
            checks.append(F.when(F.col(col).isNotNull() & F.col(f"_parent_{col}").isNull(), F.lit(f"foreign_key:{col}")))
    return judged.select(*columns, F.array_compact(F.array(*checks)).alias("reasons"))


def violations(name: str, judged: DataFrame) -> DataFrame:
    """Every violation of a judged table once, as (table_name, row_id, rule, column)."""
    parts = F.split("reason", ":")
    return judged.select(F.col("id").alias("row_id"), F.explode("reasons").alias("reason")).distinct().select(
        F.lit(name).alias("table_name"), "row_id", parts[0].alias("rule"), parts[1].alias("column")
    )


# ---------------------------------------------------------------- expected-result SQL (DuckDB, stored tables)

_WS = r"'^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$'"


def _whole_sql(text: str) -> str:
    dec = f"TRY_CAST({text} AS DECIMAL(38,9))"
    return f"CASE WHEN {dec} = floor({dec}) THEN TRY_CAST({dec} AS BIGINT) END"


def _truthy_sql(text: str) -> str:
    return (f"(coalesce({text}, '') <> '' AND NOT coalesce(TRY_CAST({text} AS DECIMAL(38,9)) = 0, false) "
            f"AND {text} <> 'false')")


_IMPORT_CTES = f"""
r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/admin/licenses/import'),
p AS (
  SELECT request_id, ts, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM r
),
q AS (
  SELECT request_id, ts, ok,
         CASE WHEN ok THEN body->>'$.productId' END AS pid_text,
         CASE WHEN ok AND json_type(body->'$.keys') = 'ARRAY' THEN body->'$.keys' END AS keys
  FROM p
),
entries AS (
  SELECT request_id, ts, pid_text, i, regexp_replace(keys->>('$[' || i || ']'), {_WS}, '', 'g') AS key_value
  FROM (SELECT *, unnest(range(json_array_length(keys)::BIGINT)) AS i FROM q WHERE keys IS NOT NULL)
)
"""

READ_KEY_LINES_SQL = "WITH" + _IMPORT_CTES + f"""
SELECT request_id, (i + 1)::INTEGER AS position, {_whole_sql('pid_text')} AS product_id, key_value
FROM entries WHERE length(key_value) >= 6
"""

LICENSE_KEY_IMPORT_SQL = "WITH" + _IMPORT_CTES + f""",
judged AS (
  SELECT request_id, {_whole_sql('pid_text')} AS product_id,
         ok AND {_truthy_sql('pid_text')} AND coalesce(json_array_length(keys), 0) > 0 AS accepted
  FROM q
),
counts AS (
  SELECT e.request_id,
         COUNT(*) FILTER (WHERE pr.id IS NOT NULL) AS added,
         COUNT(*) FILTER (WHERE pr.id IS NULL) AS failed
  FROM entries e JOIN judged j ON j.request_id = e.request_id AND j.accepted
  LEFT JOIN products pr ON pr.id = j.product_id
  WHERE coalesce(e.key_value, '') <> ''
  GROUP BY e.request_id
)
SELECT j.request_id, j.product_id, coalesce(j.accepted, false) AS accepted,
       coalesce(c.added, 0)::BIGINT AS added, coalesce(c.failed, 0)::BIGINT AS failed
FROM judged j LEFT JOIN counts c USING (request_id)
"""

PRODUCT_CREATION_LOAD_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/admin/products'),
p AS (
  SELECT request_id, ts, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM r
),
f AS (
  SELECT request_id, ts, ok,
         CASE WHEN ok THEN body->>'$.sku' END AS sku,
         CASE WHEN ok THEN body->>'$.name_ar' END AS name_ar,
         CASE WHEN ok THEN body->>'$.name_en' END AS name_en,
         CASE WHEN ok THEN body->>'$.vendor' END AS vendor,
         CASE WHEN ok THEN body->>'$.badge' END AS badge,
         CASE WHEN ok THEN body->>'$.stock_mode' END AS stock_mode,
         CASE WHEN ok THEN body->>'$.category_id' END AS category_text,
         CASE WHEN ok THEN body->>'$.price_sar' END AS price_text
  FROM p
),
g AS (
  SELECT f.*, ok AND coalesce(sku, '') <> '' AND coalesce(f.name_ar, '') <> ''
              AND {_truthy_sql('category_text')} AND {_truthy_sql('price_text')}
              AND TRY_CAST(price_text AS DECIMAL(18,2)) <> 0 AS present,
         c.id IS NOT NULL AS known_category,
         sku IN (SELECT sku FROM products WHERE sku IS NOT NULL) AS stored_sku
  FROM f LEFT JOIN categories c ON c.id = {_whole_sql('category_text')}
),
h AS (
  SELECT g.*, CASE WHEN present AND known_category AND NOT stored_sku
                   THEN row_number() OVER (PARTITION BY sku, present AND known_category AND NOT stored_sku
                                           ORDER BY ts, request_id) END AS rk
  FROM g
),
o AS (
  SELECT h.*, CASE WHEN NOT coalesce(present, false) THEN 'missing'
                   WHEN NOT known_category THEN 'unknown_category'
                   WHEN stored_sku OR coalesce(rk, 2) > 1 THEN 'duplicate_sku' END AS reason
  FROM h
)
SELECT request_id, reason IS NULL AS accepted, reason, sku,
       CASE WHEN coalesce(name_en, '') <> '' THEN name_en ELSE name_ar END AS name_en,
       CASE WHEN coalesce(vendor, '') <> '' THEN vendor ELSE '' END AS vendor,
       CASE WHEN coalesce(badge, '') <> '' THEN badge ELSE 'new' END AS badge,
       CASE WHEN coalesce(stock_mode, '') <> '' THEN stock_mode ELSE 'manual' END AS stock_mode,
       TRY_CAST(price_text AS DECIMAL(18,2)) AS price_sar
FROM o
"""

PRODUCT_PATCH_APPLY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'PUT' AND regexp_full_match(path, '/api/admin/products/[^/]+')),
p AS (
  SELECT request_id, ts, body, {_whole_sql("regexp_extract(path, '([^/]*)$', 1)")} AS product_id,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM r
),
k AS (SELECT *, CASE WHEN ok THEN json_keys(body) END AS names FROM p),
a AS (
  SELECT * FROM k
  WHERE ok
    AND len(list_intersect(names, ['name_ar','price_sar','original_price_sar','badge','badge_label_ar','is_active','is_featured'])) > 0
    AND NOT (list_contains(names, 'name_ar') AND body->>'$.name_ar' IS NULL)
    AND NOT (list_contains(names, 'price_sar') AND body->>'$.price_sar' IS NULL)
),
fields AS (SELECT unnest(['name_ar','price_sar','original_price_sar','badge','badge_label_ar','is_active','is_featured']) AS field),
e AS (
  SELECT a.product_id, a.ts, a.request_id, fields.field, a.body->>('$.' || fields.field) AS value
  FROM a, fields WHERE list_contains(a.names, fields.field)
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, field ORDER BY ts DESC, request_id DESC) AS rn FROM e)
  WHERE rn = 1
),
pv AS (
  SELECT product_id, max(ts) AS patched_at,
         bool_or(field = 'name_ar') AS has_name_ar, max(value) FILTER (WHERE field = 'name_ar') AS v_name_ar,
         bool_or(field = 'price_sar') AS has_price_sar, max(value) FILTER (WHERE field = 'price_sar') AS v_price_sar,
         bool_or(field = 'original_price_sar') AS has_original_price_sar,
         max(value) FILTER (WHERE field = 'original_price_sar') AS v_original_price_sar,
         bool_or(field = 'badge') AS has_badge, max(value) FILTER (WHERE field = 'badge') AS v_badge,
         bool_or(field = 'badge_label_ar') AS has_badge_label_ar, max(value) FILTER (WHERE field = 'badge_label_ar') AS v_badge_label_ar,
         bool_or(field = 'is_active') AS has_is_active, max(value) FILTER (WHERE field = 'is_active') AS v_is_active,
         bool_or(field = 'is_featured') AS has_is_featured, max(value) FILTER (WHERE field = 'is_featured') AS v_is_featured
  FROM last GROUP BY product_id
)
SELECT pr.id,
       CASE WHEN has_name_ar THEN v_name_ar ELSE pr.name_ar END AS name_ar,
       CASE WHEN has_price_sar THEN TRY_CAST(v_price_sar AS DECIMAL(18,2)) ELSE pr.price_sar END AS price_sar,
       CASE WHEN has_original_price_sar THEN TRY_CAST(v_original_price_sar AS DECIMAL(18,2)) ELSE pr.original_price_sar END AS original_price_sar,
       CASE WHEN has_badge THEN v_badge ELSE pr.badge END AS badge,
       CASE WHEN has_badge_label_ar THEN v_badge_label_ar ELSE pr.badge_label_ar END AS badge_label_ar,
       CASE WHEN has_is_active THEN (CASE WHEN lower(v_is_active) IN ('true', '1') THEN true
                                          WHEN lower(v_is_active) IN ('false', '0') THEN false END)
            ELSE pr.is_active END AS is_active,
       CASE WHEN has_is_featured THEN (CASE WHEN lower(v_is_featured) IN ('true', '1') THEN true
                                            WHEN lower(v_is_featured) IN ('false', '0') THEN false END)
            ELSE pr.is_featured END AS is_featured,
       patched_at AT TIME ZONE 'UTC' AS updated_at
FROM products pr JOIN pv ON pv.product_id = pr.id
"""

SETTINGS_MAP_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/settings'),
c AS (SELECT request_id, ts, body->>'$.key' AS k, body->>'$.value' AS v FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts DESC, request_id DESC) AS rn
           FROM c WHERE k IS NOT NULL AND k <> '')
SELECT map_from_entries(coalesce(list((k, v)), [])) AS settings FROM ranked WHERE rn = 1
"""


def _constraint_sql() -> str:
    from dukkan.functions.schemas import SHOP_TABLES

    parts = []
    for table in SHOP_TABLES:
        for col in NOT_NULL.get(table, []):
            parts.append(f"SELECT '{table}', id, 'not_null', '{col}' FROM {table} WHERE {col} IS NULL")
        for col, allowed in ENUMS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', id, 'enum', '{col}' FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
        for col in UNIQUE.get(table, []):
            parts.append(
                f"SELECT '{table}', id, 'unique', '{col}' FROM (SELECT id, row_number() OVER (PARTITION BY {col} ORDER BY id) AS rn "
                f"FROM {table} WHERE {col} IS NOT NULL) WHERE rn > 1"
            )
    for child, col, parent in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', id, 'foreign_key', '{col}' FROM {child} c WHERE {col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
        )
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) AS v(table_name, row_id, rule, \"column\")"


TABLE_CONSTRAINT_VALIDATION_SQL = _constraint_sql()


# ---------------------------------------------------------------- defaults and ids

def apply_defaults(df: DataFrame, table: str, as_of, fields: Column | None = None) -> DataFrame:
    """Complete a partial load to the table's full schema.

    Columns the load omits take their declared default (timestamps default to
    ``as_of``); columns it carries keep their values, so an explicit null
    stays null. Columns without a default are added as nulls. Where each row names its
    own columns, ``fields`` is a map from their names to texts. ``as_of`` is a time or a column.
    """
    from dukkan.functions.expressions import ts_lit
    from dukkan.functions.schemas import DEFAULTS, NOW, SCHEMAS

    defaults = DEFAULTS.get(table, {})
    cols = []
    now = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    for field in SCHEMAS[table].fields:
        value = defaults.get(field.name)
        value = (now if value == NOW else F.lit(value)).cast(field.dataType)
        if fields is not None:
            value = F.when(F.map_contains_key(fields, field.name), fields[field.name].try_cast(field.dataType)).otherwise(value)
        elif field.name in df.columns:
            value = F.col(field.name).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def assign_ids(batch: DataFrame, id_base: int, order_by: list[Column], bucket: Column | None = None,
               name: str = "id") -> DataFrame:
    """Give new rows increasing ids above ``id_base`` in ``order_by`` order.

    Numbering runs over balanced ranges of the sort key (or over ``bucket``, a
    non-decreasing prefix of it; see ``dukkan.functions.ranking``), so it never
    sends the whole batch to one task. Pass the highest id ever issued as ``id_base`` so deleted ids
    are not reused.
    """
    numbered = sequence_by(batch, order_by, bucket, name="_seq")
    return numbered.withColumn(name, (F.lit(id_base) + F.col("_seq")).cast("long")).drop("_seq")


def check_unique(batch: DataFrame, existing: DataFrame, keys: list[str], order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows whose key is new and rows that repeat a stored key or an earlier batch row.

    Keys compare case-sensitively; a row with a null key part passes. The
    first batch row of a key (by ``order_by``) wins, found with an aggregate
    so a much-repeated key never gathers in one window task. Returns
    ``(accepted, rejected)``, rejected with a ``reason``.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
    tagged = batch.join(stored, keys, "left")
    firsts = tagged.filter(has_key).groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first")
    )
    tagged = tagged.join(firsts, keys, "left")
    reason = (
        F.when(~has_key, F.lit(None))
        .when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit("duplicate_stored"))
        .when(F.struct(*[F.col(c) for c in order_by]) != F.col("_first"), F.lit("duplicate_in_batch"))
    )
    judged = tagged.withColumn("reason", reason).drop("_stored", "_first")
    return judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull())


def check_foreign_keys(child: DataFrame, parent: DataFrame, column: str, parent_key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``column`` names a parent row (or is null) and orphans."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    present = child.filter(F.col(column).isNull()).unionByName(
        child.join(parents, F.col(column) == F.col("_pk"), "left_semi")
    )
    orphans = child.filter(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_pk"), "left_anti")
    return present, orphans.withColumn("reason", F.lit(f"unknown_{column}"))


def validate_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Check a load against the table's NOT NULL and enumeration rules.

    Returns ``(accepted, rejected)``; rejected rows carry ``reasons``, a list
    such as ``["not_null:email", "enum:role"]``. A null passes an enumeration
    check.
    """
    checks = []
    for col in NOT_NULL.get(table, []):
        if col in df.columns:
            checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for col, allowed in ENUMS.get(table, {}).items():
        if col in df.columns:
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), F.lit(f"enum:{col}")))
    reasons = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    judged = df.withColumn("reasons", reasons)
    return judged.filter(F.size("reasons") == 0).drop("reasons"), judged.filter(F.size("reasons") > 0)
