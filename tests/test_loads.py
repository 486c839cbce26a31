"""Month partitions and the load of another system's rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from dukkan.operators import imports, reports
from dukkan.plans.order_months import publish_months
from dukkan.sources.tables import Tables, read_table, register_views
from tests.conftest import table

T0 = dt.datetime(2026, 6, 1)


def test_range_reports_read_only_their_months(spark, small_dir, workdir):
    stored = Tables(spark, small_dir)
    published = publish_months(stored, workdir)
    start, end = reports.default_report_range()
    for report in (
        lambda t: reports.daily_revenue(t.shop_orders, start, end),
        lambda t: reports.period_totals(t.shop_orders, start, end),
        lambda t: reports.top_products_by_revenue(t.order_items, t.shop_orders, start, end),
    ):
        assert sorted(map(tuple, report(published).collect())) == sorted(map(tuple, report(stored).collect()))
    daily = reports.daily_revenue(published.shop_orders, start, end)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: [") :].split("]")[0]
    assert "month" in filters and "2026-06" in filters
    assert read_table(spark, workdir, "shop_orders", strict=True).count() == stored.shop_orders.count()


def test_views_over_month_partitions(spark, small_dir, workdir):
    register_views(spark, small_dir, publish_months(Tables(spark, small_dir), workdir).elsewhere)
    view = spark.table("v_order_summary")
    assert view.columns == [
        "order_id", "order_number", "customer_name", "customer_email", "total_sar", "status", "created_at",
        "payment_id", "payment_status", "payment_method", "item_count",
    ]
    assert view.select("order_id").distinct().count() == read_table(spark, small_dir, "shop_orders").count()


class Stored:
    """Tables made in a test, read like stored ones."""

    def __init__(self, spark, rows):
        self.read = lambda name: table(spark, name, rows.get(name, []))


def test_every_imported_row_has_one_outcome(spark):
    stored = Stored(spark, {
        "categories": [{"id": 1}], "products": [{"id": 7, "sku": "OLD"}], "shop_users": [{"id": 3, "email": "old@example.com"}], "shop_orders": [{"id": 5, "order_number": "N1"}],
    })
    user = lambda **more: ("shop_users", json.dumps({"name": "n", "email": "new@example.com"} | more))
    product = lambda **more: ("products", json.dumps({"sku": "NEW", "name_ar": "n", "category_id": 1, "price_sar": 9.5} | more))
    cases = [
        (("invoices", "{"), "unknown_table", None),
        (("products", '{"sku": '), "bad_json", None),
        (("products", "[1]"), "bad_json", None),
        (user(name=None, role="boss"), "not_null", None),
        (("order_items", '{"order_id": 5}'), "not_null", None),
        (user(role="Admin"), "enum", None),
        (product(category_id=2), "foreign_key", None),  # holds the SKU first, but fails another rule
        (product(), None, "manual"),
        (product(), "unique", None),
        (product(sku="new", stock_mode=None), None, None),
        (product(sku="OLD"), "unique", None),
        (user(email="old@example.com"), "unique", None),
        (user(id=3, is_active=False), None, "customer"),
        (("license_keys", '{"product_id": 7, "key_value": "MADE-UP", "order_id": 999}'), None, "available"),
        (("payments", '{"order_id": 6, "amount_sar": 1}'), "foreign_key", None),
        (("payments", '{"order_id": 5, "amount_sar": 1, "status": "paid"}'), None, "paid"),
        (("order_items", '{"order_id": 5, "product_id": 7, "product_name": "n", "unit_price_sar": 1, "total_price_sar": 1, "quantity": null}'), None, None),
    ]
    # The order of staging decides, not the order of ids.
    rows = [{"row_id": 100 - i, "staged_at": T0 + dt.timedelta(hours=i), "table_name": t, "body": b} for i, ((t, b), *_) in enumerate(cases)]
    judged = imports.judge_import(table(spark, "import_rows", rows), stored)
    found = {r.row_id: (r.reason, r.state) for r in judged.collect()}
    assert found == {100 - i: tuple(outcome) for i, (_, *outcome) in enumerate(cases)}
    added = {r.sku: r for r in imports.imported_rows(judged, "products", 7).collect()}
    assert {sku: (r.id, str(r.price_sar), r.stock_mode, r.rating) for sku, r in added.items()} == {"NEW": (8, "9.50", "manual", 5.0), "new": (9, "9.50", None, 5.0)}
    assert added["NEW"].created_at == T0 + dt.timedelta(hours=7)
    assert [(r.id, r.is_active) for r in imports.imported_rows(judged, "shop_users", 3).collect()] == [(4, False)]
    assert [r.quantity for r in imports.imported_rows(judged, "order_items", 0).collect()] == [None]
