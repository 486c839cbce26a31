"""Catalogue search, reports, maintenance loads, readers and writers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dukkan.functions.ranking import first_per_key, sequence_by, time_bucket, value_bucket
from dukkan.operators import catalog, maintenance, reports
from dukkan.sources import sinks
from dukkan.sources.tables import SchemaMismatch, read_table
from tests.conftest import table

T0 = dt.datetime(2026, 6, 30, 23, 59, 59)


def test_search_folds_ascii_only_and_keeps_wildcards(spark):
    products = table(spark, "products", [
        {"id": 1, "sku": "a", "category_id": 1, "name_ar": "Acme Suite", "price_sar": Decimal("1"), "is_active": True},
        {"id": 2, "sku": "b", "category_id": 1, "name_ar": "Other", "vendor": "Acme", "price_sar": Decimal("1"),
         "is_active": True},
        {"id": 3, "sku": "c", "category_id": 1, "name_ar": "É-tool", "price_sar": Decimal("1"), "is_active": True},
        {"id": 4, "sku": "d", "category_id": 1, "name_ar": "back\\slash 100%", "price_sar": Decimal("1"), "is_active": True},
        {"id": 5, "sku": "e", "category_id": 1, "name_ar": "Acme", "price_sar": Decimal("1"), "is_active": False},
        {"id": 6, "sku": "f", "category_id": 1, "name_ar": None, "vendor": None, "price_sar": Decimal("1"),
         "is_active": True},
    ])
    cats = table(spark, "categories", [{"id": 1, "slug": "tools", "name_ar": "T", "is_active": False}])

    def ids(term):
        return sorted(r.id for r in catalog.search_catalog(products, cats, search=term).collect())

    assert ids("ACME") == [1, 2]
    assert ids("a_me") == [1, 2]
    assert ids("é") == []
    assert ids("É") == [3]
    assert ids("\\") == [4]
    assert ids("100%") == [4]


def test_catalog_page_positions_count_over_all_candidates(spark):
    rows = [{"id": i, "sku": f"s{i}", "category_id": 1, "name_ar": "n", "price_sar": Decimal(str(100 - i % 7)),
             "is_active": True} for i in range(1, 26)]
    products = table(spark, "products", rows)
    cats = table(spark, "categories", [{"id": 1, "slug": "office", "name_ar": "O", "is_active": True}])
    page = catalog.search_catalog(products, cats, category="office", sort="price_asc", limit=10, page=3).collect()
    full = sorted(rows, key=lambda r: (r["price_sar"], r["id"]))
    assert [(r.id, r.position) for r in page] == [(r["id"], i + 21) for i, r in enumerate(full[20:])]
    with pytest.raises(ValueError):
        catalog.search_catalog(products, cats, limit=10, page=0)


def test_report_range_includes_last_second_only(spark):
    orders = table(spark, "shop_orders", [
        {"id": 1, "order_number": "a", "status": "paid", "total_sar": Decimal("10.00"), "vat_amount_sar": Decimal("1.30"),
         "created_at": T0},
        {"id": 2, "order_number": "b", "status": "completed", "total_sar": Decimal("20.00"),
         "vat_amount_sar": Decimal("2.61"), "created_at": T0 + dt.timedelta(seconds=1)},
        {"id": 3, "order_number": "c", "status": "pending", "total_sar": Decimal("5.00"), "vat_amount_sar": Decimal("0"),
         "created_at": T0},
    ])
    start, end = reports.default_report_range(dt.datetime(2026, 6, 30))
    daily = reports.daily_revenue(orders, start, end).collect()
    assert [(r.date, r.orders, r.revenue, r.vat) for r in daily] == [
        (dt.date(2026, 6, 30), 1, Decimal("10.00"), Decimal("1.30"))]
    totals = reports.period_totals(orders, start, end).collect()[0]
    assert (totals.orders, totals.revenue, totals.vat) == (1, Decimal("10.00"), Decimal("1.30"))
    empty = reports.period_totals(orders.limit(0), start, end).collect()[0]
    assert (empty.orders, empty.revenue, empty.vat) == (0, Decimal("0.00"), Decimal("0.00"))


def test_dashboard_month_ignores_year_unless_asked(spark):
    orders = table(spark, "shop_orders", [
        {"id": 1, "order_number": "a", "status": "paid", "total_sar": Decimal("10.00"),
         "created_at": dt.datetime(2000, 7, 3)},
        {"id": 2, "order_number": "b", "status": "processing", "total_sar": Decimal("5.00"),
         "created_at": dt.datetime(2026, 7, 1, 0, 0, 0)},
    ])
    keys = table(spark, "license_keys", [])
    users = table(spark, "shop_users", [{"id": 1, "name": "u", "email": "u@example.test", "role": "customer",
                                         "is_active": False}])
    any_year = reports.dashboard_stats(orders, keys, users).collect()[0]
    same_year = reports.dashboard_stats(orders, keys, users, match_year=True).collect()[0]
    assert (any_year.month_orders, any_year.month_revenue, any_year.available_keys, any_year.customers) == (
        2, Decimal("15.00"), 0, 1)
    assert (same_year.month_orders, same_year.month_revenue) == (1, Decimal("5.00"))


def test_inventory_zero_keys_failed_keys_and_low_threshold(spark):
    products = table(spark, "products", [
        {"id": i, "sku": f"s{i}", "name_ar": "n", "price_sar": Decimal("1"), "is_active": True} for i in (1, 2, 3, 4)
    ])
    keys = table(spark, "license_keys",
                 [{"id": 10, "product_id": 2, "key_value": "x", "status": "failed"}]
                 + [{"id": 100 + i, "product_id": 3, "key_value": f"k{i}", "status": "available"} for i in range(4)]
                 + [{"id": 200 + i, "product_id": 4, "key_value": f"k{i}", "status": "available"} for i in range(5)])
    page = {r.id: (r.available_keys, r.sold_keys, r.total_keys, r.low, r.position)
            for r in reports.low_stock_page(products, keys).collect()}
    assert page == {1: (0, 0, 0, True, 1), 2: (0, 0, 1, True, 2), 3: (4, 0, 4, True, 3), 4: (5, 0, 5, False, 4)}


def test_sequence_by_equals_row_number_under_skew(spark):
    rng = random.Random(1)
    rows = [(i, "hot" if rng.random() < 0.7 else rng.choice(["a", "b", None]),
             dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randint(0, 50000)) if rng.random() > 0.05 else None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp string, ts timestamp")
    order = [F.col("ts").desc(), F.col("id").asc()]
    got = sequence_by(df, order, time_bucket(F.col("ts"), 3600, descending=True), partition_by=["grp"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())
    asc = sequence_by(df, [F.col("id").asc()], value_bucket(F.col("id"), 97))
    assert sorted((r.id, r.position) for r in asc.collect()) == [(i, i + 1) for i in range(3000)]


def test_first_per_key_takes_earliest_then_lowest_id(spark):
    df = spark.createDataFrame(
        [(1, 5, dt.datetime(2026, 1, 2)), (1, 3, dt.datetime(2026, 1, 2)), (1, 9, dt.datetime(2026, 1, 1)),
         (2, 4, None), (2, 1, dt.datetime(2026, 1, 1))],
        "order_id long, id long, created_at timestamp",
    )
    got = {r.order_id: r.id for r in first_per_key(df, ["order_id"], ["created_at", "id"], ["id"]).collect()}
    assert got == {1: 9, 2: 4}


def _requests(spark, rows):
    out = []
    for i, (method, path, body) in enumerate(rows):
        out.append({"request_id": i + 1, "ts": dt.datetime(2026, 2, 1) + dt.timedelta(minutes=i), "client_ip": "10.1.1.1",
                    "method": method, "path": path, "status_code": 200,
                    "body": body if body is None or isinstance(body, str) else json.dumps(body, ensure_ascii=False)})
    return table(spark, "api_requests", out)


def test_key_import_trims_skips_blanks_and_keeps_duplicates(spark):
    products = table(spark, "products", [{"id": 7, "sku": "s", "name_ar": "n", "price_sar": Decimal("1")}])
    # Made-up uploads, including padded, blank and unparseable ones.
    reqs = _requests(spark, [
        ("POST", "/api/admin/licenses/import", {"productId": 7, "keys": ["  KEY-AAAA\r", "\t \t", "KEY-AAAA", "abc"]}),
        ("POST", "/api/admin/licenses/import", {"productId": 8, "keys": ["KEY-B"]}),
        ("POST", "/api/admin/licenses/import", {"productId": 0, "keys": ["KEY-C"]}),
        ("POST", "/api/admin/licenses/import", {"productId": 7, "keys": []}),
        ("POST", "/api/admin/licenses/import", "{oops"),
    ])
    imports = maintenance.key_import_requests(reqs)
    report, new_keys = maintenance.import_license_keys(imports, products, key_id_base=500)
    got = {r.request_id: (r.accepted, r.added, r.failed) for r in report.collect()}
    assert got == {1: (True, 3, 0), 2: (True, 0, 1), 3: (False, 0, 0), 4: (False, 0, 0), 5: (False, 0, 0)}
    keys = sorted((r.id, r.key_value, r.status, r.source) for r in new_keys.collect())
    assert keys == [(501, "KEY-AAAA", "available", "manual"), (502, "KEY-AAAA", "available", "manual"),
                    (503, "abc", "available", "manual")]
    lines = sorted((r.request_id, r.position, r.key_value) for r in maintenance.read_key_lines(imports).collect())
    # "KEY-B" and "KEY-C" have five characters, one short of the page's rule; bad bodies give nothing.
    assert lines == [(1, 1, "KEY-AAAA"), (1, 3, "KEY-AAAA")]


def test_patch_tells_absent_from_null(spark):
    products = table(spark, "products", [
        {"id": 1, "sku": "s", "name_ar": "old", "price_sar": Decimal("5.00"), "badge": "hot", "is_active": True},
        {"id": 2, "sku": "t", "name_ar": "keep", "price_sar": Decimal("6.00"), "badge": "new", "is_active": True},
    ])
    reqs = _requests(spark, [
        ("PUT", "/api/admin/products/1", {"price_sar": 7.5}),
        ("PUT", "/api/admin/products/1", {"badge": None, "is_active": 0}),
        ("PUT", "/api/admin/products/2", {"name_ar": None}),
        ("PUT", "/api/admin/products/2", {"unknown": 1}),
        ("PUT", "/api/admin/products/99", {"badge": "x"}),
    ])
    outcomes, changed = maintenance.patch_products(products, maintenance.product_patches(reqs))
    assert {r.request_id: r.accepted for r in outcomes.collect()} == {1: True, 2: True, 3: False, 4: False, 5: True}
    rows = {r.id: r for r in changed.collect()}
    assert set(rows) == {1}
    assert (rows[1].name_ar, rows[1].price_sar, rows[1].badge, rows[1].is_active) == ("old", Decimal("7.50"), None, False)


def test_settings_last_change_wins_and_empty_keys_are_ignored(spark):
    reqs = _requests(spark, [
        ("POST", "/api/settings", {"key": "vat_rate", "value": "15"}),
        ("POST", "/api/settings", {"key": "", "value": "x"}),
        ("POST", "/api/settings", {"key": "vat_rate", "value": None}),
        ("POST", "/api/settings", {"key": "Vat_Rate", "value": "16"}),
    ])
    settings = maintenance.upsert_settings(None, maintenance.settings_changes(reqs))
    assert sorted((r.key_name, r.value) for r in settings.collect()) == [("Vat_Rate", "16"), ("vat_rate", None)]
    folded = maintenance.settings_map(settings).collect()[0].settings
    assert folded == {"Vat_Rate": "16", "vat_rate": None}


def test_validation_flags_null_enum_unique_and_orphans(spark):
    orders = table(spark, "shop_orders", [
        {"id": 1, "order_number": "A", "customer_email": "e", "customer_name": "n", "subtotal_sar": Decimal("1"),
         "total_sar": Decimal("1"), "status": None},
        {"id": 2, "order_number": "A", "customer_email": "e", "customer_name": "n", "subtotal_sar": Decimal("1"),
         "total_sar": Decimal("1"), "status": "lost", "user_id": 77},
        {"id": 3, "order_number": "a", "customer_email": None, "customer_name": "n", "subtotal_sar": Decimal("1"),
         "total_sar": Decimal("1"), "status": "paid"},
    ])
    users = table(spark, "shop_users", [])
    got = maintenance.violations("shop_orders", maintenance.judge_table("shop_orders", orders, {"shop_users": users}))
    assert sorted((r.row_id, r.rule, r.column) for r in got.collect()) == [
        (2, "enum", "status"), (2, "foreign_key", "user_id"), (2, "unique", "order_number"),
        (3, "not_null", "customer_email")]


def test_cascade_rules(spark):
    users = table(spark, "shop_users", [{"id": 1, "name": "u", "email": "u@example.test"},
                                        {"id": 2, "name": "v", "email": "v@example.test"}])
    orders = table(spark, "shop_orders", [
        {"id": 10, "order_number": "a", "user_id": 1, "status": "cancelled"},
        {"id": 11, "order_number": "b", "user_id": 1, "status": "cancelled"},
        {"id": 12, "order_number": "c", "user_id": 2, "status": "paid"},
    ])
    items = table(spark, "order_items", [{"id": 100, "order_id": 10}, {"id": 101, "order_id": 10},
                                         {"id": 102, "order_id": 11}])
    payments = table(spark, "payments", [{"id": 1, "order_id": 11, "amount_sar": Decimal("1")}])
    out = maintenance.apply_deletes(users, orders, items, payments, users.filter("id = 1").select("id"),
                                    orders.filter("status = 'cancelled'").select("id"))
    assert sorted((r.table_name, r.row_id, r.outcome, r.affected) for r in out["report"].collect()) == [
        ("shop_orders", 10, "deleted", 2), ("shop_orders", 11, "refused", 0), ("shop_users", 1, "deleted", 2)]
    new_orders = sinks.apply_changes(orders, out["shop_orders_changed"], out["shop_orders_deleted"])
    assert sorted((r.id, r.user_id) for r in new_orders.collect()) == [(11, None), (12, 2)]
    assert sorted(r.id for r in sinks.apply_changes(items, deleted=out["order_items_deleted"]).collect()) == [102]
    assert sorted(r.id for r in sinks.apply_changes(users, deleted=out["shop_users_deleted"]).collect()) == [2]


def test_snapshot_commit_json_nulls_and_strict_scan(spark, workdir, small_dir):
    df = spark.createDataFrame([(1, None)], "id long, note string")
    sinks.export_json(df, f"{workdir}/docs")
    text = "".join(open(os.path.join(f"{workdir}/docs", f)).read()
                   for f in os.listdir(f"{workdir}/docs") if f.endswith(".json"))
    assert '"note":null' in text
    written = sinks.write_snapshot(spark, {"t": df}, f"{workdir}/snap")
    assert written["t"].count() == 1 and sinks.is_committed(spark, f"{workdir}/snap")
    assert not sinks.is_committed(spark, f"{workdir}/missing")
    read_table(spark, small_dir, "shop_orders", strict=True)
    bad = f"{workdir}/bad"
    spark.read.parquet(f"{small_dir}/shop_orders.parquet").withColumn("total_sar", F.col("total_sar").cast("double")) \
        .write.parquet(f"{bad}/shop_orders.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "shop_orders", strict=True)


def test_defaults_fill_only_omitted_columns(spark):
    from dukkan.operators.maintenance import apply_defaults

    partial = spark.createDataFrame([(1, "X", None)], "id long, code string, max_uses int")
    row = apply_defaults(partial, "coupons", dt.datetime(2026, 7, 1)).collect()[0]
    assert (row.code, row.max_uses, row.used_count, row.discount_type, row.is_active, row.created_at) == (
        "X", None, 0, "percent", True, dt.datetime(2026, 7, 1))
    assert row.discount_value is None


def test_views_are_registered(spark, small_dir):
    from dukkan.sources.tables import register_views

    names = register_views(spark, small_dir)
    assert "v_order_summary" in names
    n = spark.sql("SELECT COUNT(*) AS n FROM v_license_inventory").collect()[0].n
    assert n == spark.sql("SELECT COUNT(*) AS n FROM products").collect()[0].n


def test_check_unique_and_foreign_keys(spark):
    from dukkan.operators.maintenance import check_foreign_keys, check_unique

    stored = spark.createDataFrame([("A",)], "sku string")
    batch = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B"), (4, "b"), (5, None)], "seq long, sku string")
    ok, bad = check_unique(batch, stored, ["sku"], ["seq"])
    assert sorted(r.seq for r in ok.collect()) == [2, 4, 5]
    assert sorted((r.seq, r.reason) for r in bad.collect()) == [(1, "duplicate_stored"), (3, "duplicate_in_batch")]
    parents = spark.createDataFrame([(1,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "id long, category_id long")
    present, orphans = check_foreign_keys(child, parents, "category_id")
    assert sorted(r.id for r in present.collect()) == [10, 12]
    assert [(r.id, r.reason) for r in orphans.collect()] == [(11, "unknown_category_id")]


def test_balanced_sequence_equals_row_number_when_one_group_and_one_instant_dominate(spark):
    rng = random.Random(4)
    instant = dt.datetime(2025, 11, 27, 12, 0, 0)
    rows = [(i, "WELCOME10" if rng.random() < 0.5 else rng.choice(["A", "B", None]),
             instant if rng.random() < 0.7 else instant + dt.timedelta(seconds=rng.randint(1, 5000)))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, code string, ts timestamp")
    order = [F.col("ts").asc(), F.col("id").asc()]
    got = sequence_by(df, order, partition_by=["code"], name="rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("code").orderBy(*order)).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_status_labels_fall_back_to_the_status(spark):
    from dukkan.functions.expressions import status_label_ar

    df = spark.createDataFrame([("completed",), ("on_hold",), (None,)], "status string")
    assert [r.l for r in df.select(status_label_ar(F.col("status")).alias("l")).collect()] == ["مكتمل", "on_hold", None]


def test_validation_job_splits_only_tables_with_violations(spark, workdir, small_dir):
    from dukkan.plans import jobs

    root = f"{workdir}/shop"
    for name in ("categories", "products", "coupons", "shop_users", "order_items", "license_keys", "payments",
                 "email_logs"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    # One made-up bad row: an unknown status.
    orders.withColumn("status", F.when(F.col("id") == orders.agg(F.min("id")).first()[0], F.lit("lost"))
                      .otherwise(F.col("status"))).write.parquet(f"{root}/shop_orders.parquet")
    found = jobs.table_constraint_validation_job(spark, root).collect()
    assert [(r.table_name, r.rule, r.column) for r in found] == [("shop_orders", "enum", "status")]


def test_order_summary_repeats_line_count_per_payment(spark):
    orders = table(spark, "shop_orders", [{"id": 1, "order_number": "a", "status": "paid"},
                                          {"id": 2, "order_number": "b", "status": "pending"}])
    payments = table(spark, "payments", [{"id": 10, "order_id": 1, "status": "failed", "amount_sar": Decimal("1")},
                                         {"id": 11, "order_id": 1, "status": "paid", "amount_sar": Decimal("1")}])
    items = table(spark, "order_items", [{"id": i, "order_id": 1} for i in (100, 101, 102)])
    got = sorted((r.order_id, r.payment_id, r.item_count) for r in reports.order_summary(orders, payments, items).collect())
    assert got == [(1, 10, 3), (1, 11, 3), (2, None, 0)]


def test_paid_only_customer_counts_as_revenue_but_not_spend(spark):
    users = table(spark, "shop_users", [{"id": 1, "name": "u", "email": "u@example.test", "role": "customer",
                                         "created_at": dt.datetime(2026, 1, 1)}])
    orders = table(spark, "shop_orders", [{"id": 5, "order_number": "a", "user_id": 1, "status": "paid",
                                           "total_sar": Decimal("50.00"), "vat_amount_sar": Decimal("6.52"),
                                           "created_at": dt.datetime(2026, 6, 20)}])
    spend = reports.customer_spend(users, orders).collect()[0]
    assert (spend.order_count, spend.total_spent) == (0, Decimal("0.00"))
    start, end = reports.default_report_range()
    assert reports.period_totals(orders, start, end).collect()[0].revenue == Decimal("50.00")


def test_rows_are_written_where_they_are_read(spark, workdir, small_dir):
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet").withColumn("month", F.date_format("created_at", "yyyy-MM"))
    path = sinks.write_shop_table(orders, workdir, "shop_orders")
    sinks.write_shop_table(orders.orderBy("id").limit(3), workdir, "shop_orders")
    sinks.write_shop_table(spark.read.parquet(f"{small_dir}/coupons.parquet"), workdir, "coupons")
    assert all(len(d) == len("month=2026-01") for d in os.listdir(path) if d.startswith("month="))
    back = read_table(spark, workdir, "shop_orders")
    assert back.count() == orders.count() + 3 and back.schema["month"].dataType.simpleString() == "string"
    assert read_table(spark, workdir, "coupons").count() > 0

def test_validate_rows_lists_every_reason(spark):
    from dukkan.operators.maintenance import validate_rows

    users = table(spark, "shop_users", [
        {"id": 1, "name": "a", "email": "a@example.test", "role": "customer"},
        {"id": 2, "name": None, "email": "b@example.test", "role": "owner"},
        {"id": 3, "name": "c", "email": "c@example.test", "role": None},
    ])
    ok, bad = validate_rows(users, "shop_users")
    assert sorted(r.id for r in ok.collect()) == [1, 3]
    assert [(r.id, sorted(r.reasons)) for r in bad.collect()] == [(2, ["enum:role", "not_null:name"])]
