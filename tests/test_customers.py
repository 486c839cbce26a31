"""Customers, joint purchases, visits and reconciliation against plain loops on skewed rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from dukkan.operators import customers, reconciliation
from tests.conftest import table

T0 = dt.datetime(2026, 6, 1)


def test_chains_of_emails_and_accounts_end_in_one_customer(spark):
    users = [{"id": i, "email": f" U{i}@example.com ", "name": "n"} for i in range(12)] + [{"id": 50, "email": "  ", "name": "n"}]
    orders = [{"id": 100 + i, "user_id": i, "customer_email": f"u{i + 1}@EXAMPLE.com", "status": "completed", "total_sar": Decimal(10)} for i in range(8)]
    orders += [{"id": 200 + i, "customer_email": "u3@example.com", "status": "pending", "total_sar": Decimal(5)} for i in range(300)]
    orders += [{"id": 600, "user_id": 99, "customer_email": "z@example.com"}, {"id": 601, "user_id": 99, "customer_email": "y@example.com"}]
    orders += [{"id": 602, "user_id": 50, "customer_email": ""}, {"id": 603, "customer_email": "lonely@example.com", "status": "processing"}]
    records = customers.customer_records(table(spark, "shop_users", users), table(spark, "shop_orders", orders))
    merged = customers.merge_customers(records)
    found = {tuple(r) for r in customers.customer_profiles(records, merged).collect()}
    assert found == {
        ("u0@example.com", 9, 308, 300, Decimal("80.00")), *[(f"u{i}@example.com", 1, 0, 0, Decimal("0.00")) for i in (9, 10, 11)],
        ("y@example.com", 0, 2, 0, Decimal("0.00")), ("lonely@example.com", 0, 1, 1, Decimal("0.00")),
    }


def test_joint_purchases_match_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_BLOCK", 4)  # large baskets are split
    rng = random.Random(3)
    baskets = {f"c{i}@example.com": {rng.randint(1, 60) for _ in range(50 if i == 0 else 4)} for i in range(60)}
    orders, items = [], []
    for i, (email, basket) in enumerate(baskets.items()):
        orders += [{"id": 2 * i, "customer_email": email, "status": "completed"}, {"id": 2 * i + 1, "customer_email": email.upper(), "status": "processing"}]
        items += [{"id": len(items), "order_id": 2 * i + rng.randint(0, 1), "product_id": p} for p in [*basket, min(basket)]]
    orders += [{"id": 900, "customer_email": " ", "status": "completed"}, {"id": 901, "customer_email": "c1@example.com", "status": "pending"}]
    items += [{"id": 5000 + p, "order_id": o, "product_id": p} for o in (900, 901) for p in (1, 2, 3)]
    products = [{"id": p, "is_active": p % 7 != 0} for p in range(1, 61)]
    shared = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2) if pair[1] % 7)
    best = defaultdict(list)
    for (product, other), n in sorted(shared.items(), key=lambda x: (-x[1], x[0][1])):
        best[product].append((other, n))
    expected = {(p, i + 1, *other) for p, others in best.items() for i, other in enumerate(others[:5])}
    found = customers.also_bought(table(spark, "order_items", items), table(spark, "shop_orders", orders), table(spark, "products", products))
    assert {tuple(r) for r in found.collect()} == expected


def test_visits_match_a_plain_loop(spark):
    rng = random.Random(4)
    rows, clock = [], defaultdict(lambda: T0)
    for i in range(3000):
        client = "203.0.113.45" if i % 3 == 0 else f"198.51.100.{rng.randint(1, 60)}"  # one client sends a third of all requests
        clock[client] += dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 30, 31]), microseconds=rng.choice([0, 0, 1]))
        path = rng.choice(["/api/products", "/api/products/7", "/api/products/8", "/api/products/8x", "/api/payments/initiate", "/"])
        rows.append({"request_id": i, "ts": clock[client], "client_ip": client, "method": rng.choice(["GET", "POST"]), "path": path})
    expected, last = [], {}
    for r in sorted(rows, key=lambda r: (r["client_ip"], r["ts"], r["request_id"])):
        visit = last.get(r["client_ip"])
        if visit is None or r["ts"] - visit[-1]["ts"] > dt.timedelta(minutes=30):
            visit = last[r["client_ip"]] = []
            expected.append(visit)
        visit.append(r)

    def summary(visit):
        calls = {(r["method"], r["path"]) for r in visit}
        seen = len(calls & {("GET", "/api/products/7"), ("GET", "/api/products/8")})
        stage = "checkout" if ("POST", "/api/payments/initiate") in calls else "product" if seen else "catalogue" if ("GET", "/api/products") in calls else "other"
        return visit[0]["client_ip"], visit[0]["ts"], visit[-1]["ts"], len(visit), seen, stage

    log = table(spark, "api_requests", rows + rows[:40])
    assert Counter(map(tuple, customers.visit_funnel(log).collect())) == Counter(map(summary, expected))
    assert customers.visit_funnel(log.limit(0)).count() == 0


def test_every_finding_of_the_reconciliation(spark):
    pay = lambda i, pid, status, amount=10: {"id": i, "order_id": i, "provider_payment_id": pid, "status": status, "amount_sar": Decimal(amount)}
    payments = [pay(1, "a", "paid"), pay(2, "b", "initiated"), pay(3, "c", "refunded"), pay(4, "d", "paid"), pay(5, "e", "initiated"), pay(6, None, "paid"), pay(7, "a", "failed")]
    answers = [{"order_id": o, "provider_payment_id": p, "received_at": T0} for o, p in ((2, "b"), (30, "f"), (20, "f"), (31, "g"), (32, ""))]
    events = [("a", 1, 10), ("a", 1, None), ("b", 2, 10), ("d", 4, 10), ("d", 4, 11), ("h", 8, 10), ("h", 9, 10), ("", 3, 1)]
    events = spark.createDataFrame(
        [(p, T0 - dt.timedelta(hours=i), i, o, a and Decimal(a)) for i, (p, o, a) in enumerate(events)],
        "payment_id string, received_at timestamp, event_id long, order_id long, amount_sar decimal(18,2)",
    )
    answers = table(spark, "gateway_responses", answers)
    report = reconciliation.reconcile(answers, table(spark, "payments", payments), events)
    assert {tuple(r) for r in report.collect()} == {
        ("a", 1, "paid", 2, "matched"), ("b", 2, "initiated", 1, "unapplied"), ("c", 3, "refunded", 0, "unconfirmed"), ("d", 4, "paid", 2, "amount"),
        ("e", 5, "initiated", 0, "matched"), ("f", 20, None, 0, "unrecorded"), ("g", 31, None, 0, "unrecorded"), ("h", 9, None, 2, "unknown"),
    }
    orders = table(spark, "shop_orders", [{"id": 20, "total_sar": Decimal(77)}])
    added = reconciliation.missing_payments(report, answers, orders, 100).collect()
    assert [(r.id, r.order_id, r.provider_payment_id, r.amount_sar, r.status) for r in added] == [(101, 20, "f", Decimal(77), "initiated")]
    assert set(added[0].asDict()) == set(table(spark, "payments", []).columns)
    assert report.where(F.col("provider_payment_id") == "").count() == 0
