"""Typed scans of the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dukkan.functions.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one shop table with its declared schema (never inferred).

    With ``strict`` the file footers are compared with the declared schema
    first and a mismatch raises ``SchemaMismatch``; only metadata is read. A
    table stored in month partitions also has the column ``month``, and filters on it
    leave out the files of other months.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        stored = spark.read.parquet(path).schema
        declared = {f.name: f.dataType for f in schema.fields}
        found = {f.name: f.dataType for f in stored.fields if f.name != "month"}
        problems = []
        for col, dtype in declared.items():
            if col not in found:
                problems.append(f"missing column {col}")
            elif found[col] != dtype:
                problems.append(f"{col} is {found[col].simpleString()}, declared {dtype.simpleString()}")
        for col in found:
            if col not in declared:
                problems.append(f"unexpected column {col}")
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    table = spark.read.schema(schema).parquet(path)
    if "month" in table.columns:  # folder names would be read as dates
        table = spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.StringType())])).parquet(path)
    return table


class Tables:
    """Lazy access to the shop tables under one folder: ``Tables(spark, root).products``.

    Tables named in ``elsewhere`` are read from the folders given there.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.elsewhere = elsewhere or {}
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.load(name)
        return self._cache[name]

    def load(self, name: str) -> DataFrame:
        return read_table(self.spark, self.elsewhere.get(name, self.root), name)

    def read(self, name: str) -> DataFrame:
        return getattr(self, name)


TYPED_TABLE_SCAN_SQL = """
SELECT id, order_number, status, total_sar, created_at AT TIME ZONE 'UTC' AS created_at FROM shop_orders
"""


def register_views(spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None) -> list[str]:
    """Expose the shop tables and its two views as temporary views for SQL users.

    ``v_order_summary`` is one row per (order, payment attempt) with the order's number, customer,
    total, status, creation time and line count and the payment's status and method;
    ``v_license_inventory`` is key stock per product, active or not. ``elsewhere`` names the
    folders of tables that are not under ``root``, such as tables in month partitions.
    """
    from dukkan.functions.schemas import SHOP_TABLES
    from dukkan.operators.reports import license_inventory, order_view

    t = Tables(spark, root, elsewhere)
    names = []
    for name in SHOP_TABLES:
        t.read(name).createOrReplaceTempView(name)
        names.append(name)
    order_view(t.shop_orders, t.payments, t.order_items).createOrReplaceTempView("v_order_summary")
    license_inventory(t.products, t.license_keys, active_only=False, with_position=False).createOrReplaceTempView(
        "v_license_inventory"
    )
    return names + ["v_order_summary", "v_license_inventory"]


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a file stream reads one table.

    A table stored as a folder of part files streams from that folder; a
    table stored as a single Parquet file streams from its parent folder,
    limited to that file name.
    """
    path = table_path(root, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single:
        return root.rstrip("/"), f"{name}.parquet"
    return path, "*.parquet"
