"""The admin home page and the admin reports page, each as one job with one tidy result.

Each section of a page becomes rows of a long table tagged with ``section``,
so the whole page is computed by one Spark job and read with one scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import DEFAULT_AS_OF, status_label_ar
from dukkan.operators import reports

_PAGE_COLUMNS = {
    "section": "string", "position": "bigint", "item_id": "bigint", "label": "string",
    "day": "date", "n": "bigint", "amount": "decimal(18,2)", "vat": "decimal(18,2)", "flag": "boolean",
}


def _shape(df: DataFrame, section: str, **cols) -> DataFrame:
    out = []
    for name, dtype in _PAGE_COLUMNS.items():
        if name == "section":
            out.append(F.lit(section).alias(name))
        elif name in cols:
            out.append(cols[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def admin_dashboard(orders: DataFrame, keys: DataFrame, users: DataFrame, products: DataFrame,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard figures, the eight lowest-stock products and the eight newest orders."""
    stats = reports.dashboard_stats(orders, keys, users, as_of)
    figures = _shape(
        stats.select(F.explode(F.array(
            F.struct(F.lit("month_orders").alias("k"), F.col("month_orders").alias("n"), F.lit(None).cast("decimal(18,2)").alias("a")),
            F.struct(F.lit("month_revenue").alias("k"), F.lit(None).cast("long").alias("n"), F.col("month_revenue").alias("a")),
            F.struct(F.lit("available_keys").alias("k"), F.col("available_keys").alias("n"), F.lit(None).cast("decimal(18,2)").alias("a")),
            F.struct(F.lit("customers").alias("k"), F.col("customers").alias("n"), F.lit(None).cast("decimal(18,2)").alias("a")),
        )).alias("f")),
        "figures", label=F.col("f.k"), n=F.col("f.n"), amount=F.col("f.a"),
    )
    low = _shape(
        reports.low_stock_dashboard(products, keys), "low_stock",
        position=F.col("position"), item_id=F.col("id"), label=F.col("name_ar"),
        n=F.col("available_keys"), flag=F.col("low"),
    )
    recent = _shape(
        reports.recent_orders(orders), "recent_orders",
        position=F.col("position"), item_id=F.col("id"),
        label=F.concat_ws(" ", F.col("order_number"), status_label_ar(F.col("status"))),
        amount=F.col("total_sar"),
    )
    return figures.unionByName(low).unionByName(recent)


def admin_reports_page(orders: DataFrame, items: DataFrame, start: _dt.date | None = None,
                       end: _dt.date | None = None, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily rows without VAT, the period totals and the eight best product names for a range."""
    if start is None or end is None:
        start, end = reports.default_report_range(as_of)
    daily = _shape(
        reports.daily_revenue(orders, start, end, with_vat=False), "daily",
        day=F.col("date"), n=F.col("orders"), amount=F.col("revenue"),
    )
    totals = _shape(
        reports.period_totals(orders, start, end), "totals",
        n=F.col("orders"), amount=F.col("revenue"), vat=F.col("vat"),
    )
    top = _shape(
        reports.top_products_by_revenue(items, orders, start, end), "top_products",
        position=F.col("position"), label=F.col("product_name"), n=F.col("line_count"), amount=F.col("revenue"),
    )
    return daily.unionByName(totals).unionByName(top)
