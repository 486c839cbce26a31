"""Nested order documents, the seed load and the admin pages, checked against brute force and their parts."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from dukkan.operators import orders, reports
from dukkan.plans import pages, seeds
from dukkan.sources import sinks
from dukkan.sources.tables import Tables
from tests.conftest import table


def _shop(spark):
    o = table(spark, "shop_orders", [
        {"id": 1, "order_number": "N1", "status": "completed", "total_sar": Decimal("10.00")},
        {"id": 2, "order_number": "N2", "status": "refunded", "total_sar": Decimal("20.00")},
        {"id": 3, "order_number": "N3", "status": "pending", "total_sar": Decimal("30.00")},
    ])
    i = table(spark, "order_items", [
        {"id": 12, "order_id": 1, "product_id": 5, "product_name": "B", "quantity": 1,
         "total_price_sar": Decimal("4.00"), "license_key_id": 100, "license_sent": True},
        {"id": 11, "order_id": 1, "product_id": 5, "product_name": "A", "quantity": 2,
         "total_price_sar": Decimal("6.00"), "license_key_id": None, "license_sent": False},
        {"id": 21, "order_id": 2, "product_id": 5, "product_name": "C", "quantity": 1,
         "total_price_sar": Decimal("20.00"), "license_key_id": 101, "license_sent": True},
        {"id": 99, "order_id": 42, "product_id": 5, "product_name": "orphan", "quantity": 1,
         "total_price_sar": Decimal("1.00"), "license_key_id": None, "license_sent": False},
    ])
    k = table(spark, "license_keys", [
        {"id": 100, "product_id": 5, "key_value": "K100", "status": "sold"},
        {"id": 101, "product_id": 5, "key_value": "K101", "status": "sold"},
    ])
    p = table(spark, "payments", [
        {"id": 7, "order_id": 1, "provider": "moyasar", "provider_payment_id": "pay_7", "payment_method": "card",
         "status": "paid", "amount_sar": Decimal("10.00")},
        {"id": 3, "order_id": 1, "provider": "moyasar", "provider_payment_id": "pay_3", "payment_method": None,
         "status": "failed", "amount_sar": Decimal("10.00")},
    ])
    return o, i, k, p


def test_customer_documents_equal_brute_force(spark):
    o, i, k, p = _shop(spark)
    got = {r.order_id: r for r in orders.order_documents(o, i, k, p).collect()}
    keys = {r.id: r.key_value for r in k.collect()}
    status = {r.id: r.status for r in o.collect()}
    for oid in (1, 2, 3):
        lines = sorted((r for r in i.collect() if r.order_id == oid), key=lambda r: r.id)
        want = [(r.id, r.product_name, r.quantity, r.total_price_sar,
                 keys.get(r.license_key_id) if status[oid] in ("processing", "completed") and r.license_sent else None)
                for r in lines]
        doc = got[oid]
        assert [tuple(x) for x in doc.lines] == want
        assert doc.line_count == len(want)
    # The first payment is the lowest id: the failed attempt 3, not the paid 7.
    assert (got[1].payment_status, got[1].payment_provider, got[1].payment_method, got[1].payment_amount) == (
        "failed", "moyasar", None, Decimal("10.00"))
    assert got[3].payment_status is None and got[3].lines == []


def test_admin_documents_show_keys_and_full_first_payment(spark):
    o, i, k, p = _shop(spark)
    got = {r.order_id: r for r in orders.order_documents(o, i, k, p, admin=True).collect()}
    assert [tuple(x) for x in got[2].lines] == [(21, "C", True, "K101")]
    assert (got[1].payment_id, got[1].provider_payment_id, got[1].payment_status) == (3, "pay_3", "failed")
    assert got[3].line_count == 0 and got[3].payment_id is None


def test_exported_documents_keep_null_fields_and_round_trip(spark, workdir):
    o, i, k, p = _shop(spark)
    docs = orders.order_documents(o, i, k, p)
    sinks.export_json(docs, f"{workdir}/docs")
    texts = [line for f in sorted(os.listdir(f"{workdir}/docs")) if f.endswith(".json")
             for line in open(f"{workdir}/docs/{f}")]
    parsed = [json.loads(t) for t in texts]
    assert all(set(d) == set(docs.columns) for d in parsed)
    assert any(d["payment_status"] is None for d in parsed)
    back = spark.read.schema(docs.schema).json(f"{workdir}/docs")
    assert sorted(back.collect()) == sorted(docs.collect())


def test_seed_load_is_idempotent_and_stored_rows_win(spark):
    stored = {
        "categories": table(spark, "categories", [{"id": 1, "slug": "documents", "name_ar": "stored name"}]),
        "products": table(spark, "products", [{"id": 5, "sku": "BACKUP-ONE-1Y", "category_id": 1, "name_ar": "stored name"}]),
        "settings": spark.createDataFrame([("vat_rate", "16", None)], "key_name string, value string, updated_at timestamp"),
        "coupons": table(spark, "coupons", []),
        "shop_users": table(spark, "shop_users", [{"id": 9, "name": "boss", "email": "boss@example.test", "role": "admin"}]),
    }
    seed = seeds.seed_rows(spark, admin_email="admin@example.test")
    plan = seeds.plan_seed_load(stored, seed, {"categories": 1, "products": 5, "coupons": 0, "shop_users": 9})
    slugs = sorted(r.slug for r in plan["categories"].collect())
    assert "documents" not in slugs and len(slugs) == len(seeds.SEED_CATEGORIES) - 1
    assert min(r.id for r in plan["categories"].collect()) == 2
    # The stored product wins; the one for documents goes to the stored category.
    products = {r.sku: (r.id, r.category_id) for r in plan["products"].collect()}
    assert "BACKUP-ONE-1Y" not in products and sorted(p[0] for p in products.values()) == [6, 7]
    assert products["DOCS-HOME-1Y"][1] == 1
    assert "vat_rate" not in {r.key_name for r in plan["settings"].collect()}
    assert plan["shop_users"].count() == 0
    # Loading again on top of the result inserts nothing.
    after = {
        "categories": stored["categories"].unionByName(plan["categories"], allowMissingColumns=True),
        "products": stored["products"].unionByName(plan["products"], allowMissingColumns=True),
        "settings": stored["settings"].unionByName(plan["settings"], allowMissingColumns=True),
        "coupons": stored["coupons"].unionByName(plan["coupons"], allowMissingColumns=True),
        "shop_users": stored["shop_users"],
    }
    again = seeds.plan_seed_load(after, seed, {"categories": 9, "products": 9, "coupons": 9, "shop_users": 9})
    assert all(df.count() == 0 for df in again.values())


def test_admin_pages_are_made_of_the_reports(spark, small_dir):
    t = Tables(spark, small_dir)
    start, end = reports.default_report_range()
    page = pages.admin_reports_page(t.shop_orders, t.order_items)
    daily = {(r.day, r.n, r.amount) for r in page.filter("section = 'daily'").collect()}
    assert daily == {(r.date, r.orders, r.revenue) for r in reports.daily_revenue(t.shop_orders, start, end).collect()}
    totals = page.filter("section = 'totals'").collect()[0]
    want = reports.period_totals(t.shop_orders, start, end).collect()[0]
    assert (totals.n, totals.amount, totals.vat) == (want.orders, want.revenue, want.vat)
    top = [(r.position, r.label) for r in page.filter("section = 'top_products'").orderBy("position").collect()]
    assert top == [(r.position, r.product_name) for r in
                   reports.top_products_by_revenue(t.order_items, t.shop_orders, start, end).orderBy("position").collect()]

    board = pages.admin_dashboard(t.shop_orders, t.license_keys, t.shop_users, t.products)
    figures = {r.label: (r.n, r.amount) for r in board.filter("section = 'figures'").collect()}
    stats = reports.dashboard_stats(t.shop_orders, t.license_keys, t.shop_users).collect()[0]
    assert figures["month_orders"][0] == stats.month_orders and figures["month_revenue"][1] == stats.month_revenue
    recent = board.filter("section = 'recent_orders'").orderBy("position").collect()
    con = duckdb.connect()
    newest = con.execute(
        f"SELECT id FROM read_parquet('{small_dir}/shop_orders.parquet') ORDER BY created_at DESC NULLS LAST, id LIMIT 8"
    ).fetchall()
    assert [r.item_id for r in recent] == [n[0] for n in newest]
    assert board.filter(F.col("section") == "low_stock").count() == 8


def test_month_boundary_uses_utc(spark):
    o = table(spark, "shop_orders", [
        {"id": 1, "order_number": "a", "status": "paid", "total_sar": Decimal("1.00"),
         "created_at": dt.datetime(2026, 6, 30, 23, 30)},
    ])
    stats = reports.dashboard_stats(o, table(spark, "license_keys", []), table(spark, "shop_users", [])).collect()[0]
    assert stats.month_orders == 0
