"""Stock audits, price history, cohorts, search demand and timelines on hand-built rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from dukkan.functions.ranking import total_before
from dukkan.operators import catalog, customers, maintenance, prices, stock, timelines
from tests.conftest import table

T0 = dt.datetime(2026, 6, 10, 9, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_totals_before_each_row_cross_buckets(spark):
    amounts = [3, 1, 4, 1, 5, 9, 2]
    df = spark.createDataFrame([(i + 1, a) for i, a in enumerate(amounts)], "position int, amount int")
    got = {r.position: r.before for r in total_before(df, "position", "amount", "before", rows_per_bucket=3).collect()}
    assert got == {i + 1: sum(amounts[:i]) for i in range(len(amounts))}


def test_every_kind_of_broken_licence_link_is_found(spark):
    keys = table(spark, "license_keys", [
        {"id": 1, "product_id": 1, "order_id": 1, "status": "sold"},
        {"id": 2, "product_id": 1, "order_id": 2, "status": "sold"},
        {"id": 3, "product_id": 9, "order_id": None, "status": None},
        {"id": 4, "product_id": 1, "order_id": 4, "status": "sold"},
        {"id": 5, "product_id": 1, "status": "available"},
    ])
    items = table(spark, "order_items", [
        {"id": 10, "order_id": 1, "product_id": 1, "license_key_id": 1, "license_sent": True},
        {"id": 20, "order_id": 2, "product_id": 1, "license_key_id": 2},
        {"id": 21, "order_id": 3, "product_id": 1, "license_key_id": 2},
        {"id": 30, "order_id": 3, "product_id": 1, "license_key_id": 3},
        {"id": 40, "order_id": 3, "product_id": 1, "license_key_id": 77},
        {"id": 50, "order_id": 3, "product_id": 1, "license_sent": True},
        {"id": 51, "order_id": 3, "product_id": 1, "license_sent": None},
    ])
    assert _rows(stock.licence_link_audit(items, keys)) == sorted([
        ("shared_key", 2, 20), ("shared_key", 2, 21), ("wrong_order", 2, 21),
        ("wrong_product", 3, 30), ("wrong_order", 3, 30), ("not_sold", 3, 30),
        ("missing_key", 77, 40), ("sent_without_key", None, 50), ("lost_key", 4, None),
    ], key=repr)


def test_restock_covers_waiting_lines_and_a_month_of_sales(spark):
    products = table(spark, "products", [{"id": i, "is_active": i != 3} for i in (1, 2, 3)])
    orders = table(spark, "shop_orders", [
        {"id": 1, "status": "processing", "created_at": T0}, {"id": 2, "status": "completed", "created_at": dt.datetime(2026, 5, 31, 23)},
        {"id": 3, "status": "failed", "created_at": T0}, {"id": 4, "status": "processing", "created_at": None},
    ])
    items = table(spark, "order_items", [
        {"id": i, "order_id": o, "product_id": 1, "license_sent": False} for i, o in enumerate([1, 1, 2, 3, 4])
    ])
    keys = table(spark, "license_keys", [{"id": 1, "product_id": 1, "status": "available"}, {"id": 2, "product_id": 2, "status": "available"}])
    got = stock.restock_plan(products, keys, items, orders)
    assert _rows(got) == [(1, 1, 3, 2, 4), (2, 1, 0, 0, 0)]


def _request(i, ts, method, path, body=None, query=None, ip="10.0.0.1"):
    return {"request_id": i, "ts": ts, "method": method, "path": path, "client_ip": ip, "query": query,
            "body": None if body is None else json.dumps(body)}


def test_price_history_ignores_repeats_and_rejected_changes(spark):
    hour = dt.timedelta(hours=1)
    path = "/api/admin/products/1"
    requests = table(spark, "api_requests", [
        _request(1, T0, "PUT", path, {"price_sar": 20}),
        _request(2, T0, "PUT", path, {"price_sar": 30}),  # the last of one time counts
        _request(3, T0 + hour, "PUT", path, {"price_sar": "30.00"}),  # already in force
        _request(4, T0 + hour, "PUT", "/api/admin/products/2", {"price_sar": None}),
        _request(5, T0 + 2 * hour, "PUT", path, {"price_sar": 10}),
        _request(6, T0 + 2 * hour, "PUT", "/api/admin/products/99", {"price_sar": 10}),
    ])
    products = table(spark, "products", [{"id": 1, "price_sar": Decimal("10.00")}, {"id": 2, "price_sar": Decimal("5.00")}])
    times = [T0 - hour, T0, T0 + 2 * hour, None]
    orders = table(spark, "shop_orders", [{"id": i, "status": "paid", "created_at": t} for i, t in enumerate(times)])
    items = table(spark, "order_items", [
        {"id": i, "order_id": i, "product_id": 1, "unit_price_sar": Decimal("10.00"), "total_price_sar": Decimal("20.00")} for i in range(4)
    ])
    got = prices.price_history(prices.price_stretches(products, maintenance.product_patches(requests)), items, orders)
    ten, thirty, twenty = Decimal("10.00"), Decimal("30.00"), Decimal("20.00")
    assert _rows(got) == sorted([
        (1, 1, ten, None, T0, 1, twenty, 0), (1, 2, thirty, T0, T0 + 2 * hour, 1, twenty, 1),
        (1, 3, ten, T0 + 2 * hour, None, 1, twenty, 0), (2, 1, Decimal("5.00"), None, None, 0, Decimal("0.00"), 0),
    ], key=repr)


def test_cohorts_count_each_buyer_once(spark):
    def order(i, email, year, month, status="paid"):
        return {"id": i, "customer_email": email, "created_at": dt.datetime(year, month, 5), "status": status, "total_sar": Decimal("1.00")}

    orders = table(spark, "shop_orders", [
        order(1, " Ann@example.test", 2025, 12), order(2, "ann@example.test ", 2026, 1), order(3, "ANN@example.test", 2026, 1),
        order(4, "bob@example.test", 2025, 12), order(5, "bob@example.test", 2025, 11, "failed"), order(6, "  ", 2025, 12),
    ])
    two = Decimal("2.00")
    assert _rows(customers.buyer_cohorts(orders)) == [("2025-12", 0, 2, 2, two), ("2025-12", 1, 1, 2, two)]
    assert customers.buyer_cohorts(orders.limit(0)).count() == 0


def test_search_terms_match_like_the_catalogue(spark):
    products = table(spark, "products", [
        {"id": 1, "name_ar": "Office 100%", "is_active": True}, {"id": 2, "name_ar": "x", "vendor": "OFFICE\\Pro", "is_active": True},
        {"id": 3, "name_ar": "Office", "is_active": False},
    ])
    queries = ["search=Office", "page=1&search=oFFICE&search=x", "search=", "research=office", None, "search=of_ice", "search=e\\p", "search=É"]
    requests = [_request(i, T0, "GET", "/api/products", query=q, ip=f"10.0.0.{i % 2}") for i, q in enumerate(queries)]
    got = catalog.search_demand(table(spark, "api_requests", requests + requests[:1]), products)
    assert _rows(got) == sorted([("office", 2, 2, 2), ("of_ice", 1, 1, 2), ("e\\p", 1, 1, 1), ("É", 1, 1, 0)], key=repr)


def test_timeline_orders_events_of_one_time_by_kind(spark):
    orders = table(spark, "shop_orders", [{"id": 1, "order_number": "A", "created_at": T0}, {"id": 2, "order_number": "A", "created_at": None}])
    payments = table(spark, "payments", [{"id": 5, "order_id": 1, "provider_payment_id": "p", "created_at": T0}])
    responses = table(spark, "gateway_responses", [{"order_id": 3, "received_at": T0}])
    paid = spark.createDataFrame([("p", None, T0, 8), ("p", 2, T0, 9)], "payment_id string, order_id long, received_at timestamp, event_id long")
    items = table(spark, "order_items", [{"id": 6, "order_id": 1, "license_sent": True}])
    mails = table(spark, "email_logs", [{"id": 7, "order_id": 1, "status": "sent", "sent_at": T0 - dt.timedelta(1)}])
    requests = table(spark, "api_requests", [_request(4, T0, "GET", "/api/orders/track/A")] * 2)
    got = timelines.order_timelines(orders, payments, responses, paid, items, mails, requests).select("order_id", "position", "kind", "source_id")
    assert _rows(got) == [
        (1, 1, "mail_sent", 7), (1, 2, "ordered", 1), (1, 3, "payment_started", 5), (1, 4, "paid", 8), (1, 5, "tracked", 4),
        (2, 1, "paid", 9), (2, 2, "tracked", 4),
    ]


def test_forecast_beats_last_month_and_sees_no_later_orders(spark):
    """200 products with a steady demand of their own, over eight months."""
    rng = random.Random(1)
    rates = {p: rng.choice([0.5, 1, 2, 8]) for p in range(1, 201)}
    orders, items, sold = [], [], {}
    for m in range(8):
        start = dt.datetime(2025 + (m + 10) // 12, (m + 10) % 12 + 1, 1)
        orders.append({"id": m, "status": "completed", "created_at": start + dt.timedelta(days=rng.randint(0, 27))})
        for p, rate in rates.items():
            n = sum(rng.random() < rate / 20 for _ in range(20))
            sold[p, m] = n
            items += [{"id": len(items) + i, "order_id": m, "product_id": p} for i in range(n)]
    products = table(spark, "products", [{"id": p, "is_active": p != 200} for p in range(1, 202)])
    lines, headers = table(spark, "order_items", items), table(spark, "shop_orders", orders)
    got = {r.product_id: r for r in stock.demand_forecast(products, lines, headers).collect()}
    assert sorted(got) == [*range(1, 200), 201]
    assert all(got[p].last_sold == sold[p, 7] for p in range(1, 200))
    assert (got[201].last_sold, got[201].last_forecast, got[201].next_forecast) == (0, 0.0, 0.0)
    error = sum((got[p].last_forecast - sold[p, 7]) ** 2 for p in range(1, 200))
    assert error < sum((sold[p, 6] - sold[p, 7]) ** 2 for p in range(1, 200))
    earlier = stock.demand_forecast(products, lines, headers.filter("created_at < '2026-06-01'")).collect()
    assert {r.product_id: r.last_forecast for r in earlier} == {p: r.last_forecast for p, r in got.items()}
    assert all(r.last_forecast == 0 for r in stock.demand_forecast(products, lines, headers.limit(0)).collect())
