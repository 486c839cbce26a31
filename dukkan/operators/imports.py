"""Load rows from another shop system into several tables at once.

All rows are staged in one table and judged by one plan, whichever table they are for. References
and unique values become rows of (table, value), so a rule costs one join for all tables
together. A unique value goes to the first row that passes all other rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import is_json_object, whole_number
from dukkan.functions.schemas import DEFAULTS, ENUMS, FOREIGN_KEYS, NOT_NULL, SCHEMAS, UNIQUE
from dukkan.operators.maintenance import apply_defaults, assign_ids
from dukkan.sources.tables import Tables

# The tables that rows may be loaded into, with the column that tells a row's kind or state.
TARGETS = {
    "products": "stock_mode", "coupons": "discount_type", "shop_users": "role", "shop_orders": "status", "order_items": None,
    "license_keys": "status", "payments": "status",
}
_KEYS = {table: next((c for c in UNIQUE[table] if c != "id"), None) for table in TARGETS}


def _per_table(value) -> Column:
    """``value(table)`` for the table that a row is for; null where that is None."""
    cases = [(table, value(table)) for table in TARGETS]
    return F.coalesce(*[F.when(F.col("table_name") == table, v) for table, v in cases if v is not None], F.lit(None))


def _missing(table: str) -> Column:
    """Whether a required column is absent, null or unreadable."""
    types = SCHEMAS[table]
    return reduce(Column.__or__, [F.col("fields")[c].try_cast(types[c].dataType).isNull() for c in NOT_NULL[table] if c != "id"])


def _outside_enum(table: str) -> Column | None:
    rules = [F.coalesce(~F.col("fields")[c].isin(allowed), F.lit(False)) for c, allowed in ENUMS.get(table, {}).items()]
    return reduce(Column.__or__, rules) if rules else None


def _references(table: str) -> Column | None:
    links = [
        F.struct(F.lit(parent).alias("parent"), F.coalesce(whole_number(F.col("fields")[c]).cast("string"), F.col("fields")[c]).alias("value"))
        for child, c, parent in FOREIGN_KEYS
        if child == table
    ]
    return F.array(*links) if links else None


def _stored(tables: Tables, columns: dict[str, str], name: str) -> DataFrame:
    """The stored values of one column per table, as texts."""
    parts = [tables.read(t).select(F.lit(t).alias(name), F.col(c).cast("string").alias("value")) for t, c in columns.items()]
    return reduce(DataFrame.unionByName, parts)


def judge_import(rows: DataFrame, tables: Tables) -> DataFrame:
    """Give every row its outcome: ``reason`` (null if accepted), ``state`` and the parsed ``fields``.

    The first reason that applies counts: unknown_table, bad_json, not_null (a required column is
    absent or null), enum (compared with case), foreign_key (no such parent is stored), unique
    (the value is stored, or an earlier row took it, by staged_at and row_id). ``state`` is
    the kind or status that an accepted row gets.
    """
    fields = F.when(is_json_object(F.col("body")), F.from_json("body", "map<string,string>"))
    read = rows.withColumn("fields", fields)
    early = (
        F.when(~F.coalesce(F.col("table_name").isin(list(TARGETS)), F.lit(False)), F.lit("unknown_table"))
        .when(F.col("fields").isNull(), F.lit("bad_json"))
        .when(_per_table(_missing), F.lit("not_null"))
        .when(_per_table(_outside_enum), F.lit("enum"))
    )
    read = read.withColumn("early", early)
    passed = read.where("early IS NULL")

    links = passed.select("row_id", F.explode(_per_table(_references)).alias("link")).select("row_id", "link.*").where("value IS NOT NULL")
    parents = _stored(tables, {parent: "id" for _, _, parent in FOREIGN_KEYS}, "parent")
    # Few different references have no parent, so the table of these is small beside the links.
    orphans = links.select("parent", "value").distinct().join(parents, ["parent", "value"], "left_anti")
    broken = links.join(orphans, ["parent", "value"], "left_semi").select("row_id").distinct().withColumn("orphan", F.lit(True))

    key = _per_table(lambda t: F.col("fields")[_KEYS[t]] if _KEYS[t] else None)
    keyed = passed.join(broken, "row_id", "left_anti").select("row_id", "staged_at", "table_name", key.alias("value")).where("value IS NOT NULL")
    first = keyed.groupBy("table_name", "value").agg(F.min(F.struct("staged_at", "row_id")).alias("first"))
    free = first.join(_stored(tables, {t: c for t, c in _KEYS.items() if c}, "table_name"), ["table_name", "value"], "left_anti")
    holders = free.select(F.col("first.row_id").alias("row_id"), F.lit(True).alias("holds"))

    reason = F.coalesce(
        "early",
        F.when(F.col("orphan"), F.lit("foreign_key")),
        F.when(key.isNotNull() & F.col("holds").isNull(), F.lit("unique")),
    )
    default = lambda t: F.lit(DEFAULTS[t][TARGETS[t]])
    state = _per_table(lambda t: F.when(F.map_contains_key("fields", TARGETS[t]), F.col("fields")[TARGETS[t]]).otherwise(default(t)) if TARGETS[t] else None)
    judged = read.join(broken, "row_id", "left").join(holders, "row_id", "left").withColumn("reason", reason)
    return judged.select(*rows.columns, "fields", "reason", F.when(F.col("reason").isNull(), state).alias("state"))


def imported_rows(judged: DataFrame, table: str, id_base: int) -> DataFrame:
    """The accepted rows of one table with their defaults and new ids above ``id_base``, in staging order."""
    accepted = judged.where((F.col("table_name") == table) & F.col("reason").isNull())
    numbered = assign_ids(accepted, id_base, [F.col("staged_at").asc(), F.col("row_id").asc()], name="new_id")
    fields = F.map_concat(F.map_filter("fields", lambda k, _: k != "id"), F.create_map(F.lit("id"), F.col("new_id").cast("string")))
    return apply_defaults(numbered.withColumn("fields", fields), table, F.col("staged_at"), F.col("fields"))


def _import_sql() -> str:
    text = lambda c: f"(j->>'$.{c}')"
    case = lambda value: "CASE table_name " + " ".join(f"WHEN '{t}' THEN {value(t)}" for t in TARGETS if value(t)) + " END"
    missing = case(lambda t: "(" + " OR ".join(f"{text(c)} IS NULL" for c in NOT_NULL[t] if c != "id") + ")")
    enums = case(lambda t: " OR ".join(f"coalesce({text(c)} NOT IN ({', '.join(map(repr, v))}), false)" for c, v in ENUMS.get(t, {}).items()))
    orphan = case(lambda t: " OR ".join(
        f"({text(c)} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.id::VARCHAR = {text(c)}))" for child, c, p in FOREIGN_KEYS if child == t
    ))
    stored = case(lambda t: _KEYS[t] and f"EXISTS (SELECT 1 FROM {t} WHERE {t}.{_KEYS[t]} = key)")
    state = case(lambda t: TARGETS[t] and f"CASE WHEN json_exists(j, '$.{TARGETS[t]}') THEN {text(TARGETS[t])} ELSE '{DEFAULTS[t][TARGETS[t]]}' END")
    return f"""
WITH r AS (
  SELECT row_id, staged_at, table_name,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END THEN body::JSON END AS j
  FROM import_rows
),
e AS (
  SELECT *, {case(lambda t: _KEYS[t] and text(_KEYS[t]))} AS key,
         CASE WHEN table_name NOT IN ({', '.join(map(repr, TARGETS))}) THEN 'unknown_table' WHEN j IS NULL THEN 'bad_json'
              WHEN {missing} THEN 'not_null' WHEN {enums} THEN 'enum' WHEN {orphan} THEN 'foreign_key' END AS early
  FROM r
),
u AS (SELECT *, {stored} AS stored, row_number() OVER (PARTITION BY table_name, key, early IS NULL ORDER BY staged_at, row_id) AS turn FROM e),
f AS (SELECT *, coalesce(early, CASE WHEN key IS NOT NULL AND (stored OR turn > 1) THEN 'unique' END) AS reason FROM u)
SELECT row_id, table_name, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN {state} END AS state FROM f
"""


IMPORT_ROWS_LOAD_SQL = _import_sql()
