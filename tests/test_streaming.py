"""Streams over several arrival-ordered files, with a restart, equal the batch result."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os
import random
import shutil
from decimal import Decimal
from dukkan.streaming import rate_limits
from tests.conftest import table
from tests.helpers import as_bag

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)
# Made-up signing secret for the tests.
SECRET = "stream_test_secret"


def _write_tables(spark, root: str) -> None:
    rng = random.Random(3)
    orders, items, keys, payments = [], [], [], []
    for o in range(1, 41):
        orders.append({"id": o, "order_number": f"ORD-T-{o:05d}", "customer_email": f"c{o}@example.test",
                       "customer_name": f"C{o}", "total_sar": Decimal("10.00"), "status": "pending"})
        payments.append({"id": o, "order_id": o, "provider_payment_id": f"pay_{o}", "amount_sar": Decimal("10.00"),
                         "status": "paid" if o % 9 == 0 else "initiated"})
        for line in range(rng.randint(1, 3)):
            items.append({"id": o * 10 + line, "order_id": o, "product_id": rng.choice([1, 1, 1, 2]),
                          "product_name": "P", "license_sent": False})
    for k in range(45):
        keys.append({"id": 100 + k, "product_id": 1 if k < 35 else 2, "key_value": f"K{k}", "status": "available"})
    tables = {
        "shop_orders": table(spark, "shop_orders", orders),
        "order_items": table(spark, "order_items", items),
        "license_keys": table(spark, "license_keys", keys),
        "payments": table(spark, "payments", payments),
        "products": table(spark, "products", [{"id": 1, "sku": "A", "name_ar": "A", "price_sar": Decimal("1.00")},
                                              {"id": 2, "sku": "B", "name_ar": "B", "price_sar": Decimal("1.00")}]),
        "email_logs": table(spark, "email_logs", [{"id": 1, "order_id": 1, "recipient": "c1@example.test"}]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def _store_late_order(spark, root: str) -> None:
    """An order, its payment, its line and the only key of its product, stored after the stream has begun."""
    late = {
        "shop_orders": {"id": 41, "order_number": "ORD-T-00041", "customer_email": "late@example.test",
                        "customer_name": "Late", "total_sar": Decimal("10.00"), "status": "pending"},
        "payments": {"id": 41, "order_id": 41, "provider_payment_id": "pay_41", "amount_sar": Decimal("10.00"), "status": "initiated"},
        "order_items": {"id": 410, "order_id": 41, "product_id": 3, "product_name": "P", "license_sent": False},
        "license_keys": {"id": 300, "product_id": 3, "key_value": "late key", "status": "available"},
    }
    for name, row in late.items():
        table(spark, name, [row]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def _event_rows():
    rng = random.Random(5)
    rows, eid = [], 0
    for o in range(1, 41):
        for _ in range(rng.randint(1, 3)):  # gateway retries of the same payment
            eid += 1
            body = json.dumps({"id": f"evt{eid}", "type": "payment_paid",
                               "data": {"id": f"pay_{o}", "amount": 1000, "metadata": {"order_id": str(o)}}})
            sig = hmac.new(SECRET.encode(), body.encode(), hashlib.sha256).hexdigest()
            if rng.random() < 0.1:
                sig = "0" * 64
            rows.append({"event_id": eid, "received_at": T0 + dt.timedelta(minutes=rng.randint(0, 600)),
                         "channel": "webhook", "body": body, "signature": sig})
    rows.append(dict(rows[3]))  # an exact copy of a row
    # The payment of an order that the shop stores while the stream runs.
    eid += 1
    body = json.dumps({"id": "pay_41", "status": "paid", "amount": 1000})
    rows.append({"event_id": eid, "received_at": T0 + dt.timedelta(hours=12), "channel": "callback", "body": body})
    # Made up for the test: second payments of orders 1 to 6 on the next day, and a forged event for a handled payment.
    for o in range(1, 7):
        eid += 1
        body = json.dumps({"id": f"second{o}", "status": "paid", "amount": 1000, "metadata": {"order_id": str(o)}})
        rows.append({"event_id": eid, "received_at": T0 + dt.timedelta(days=1, minutes=o), "channel": "callback", "body": body})
    forged = dict(rows[0], event_id=eid + 1, received_at=T0 + dt.timedelta(days=2), signature="f" * 64)
    rows += [forged, dict(forged)]
    rows.sort(key=lambda r: (r["received_at"], r["event_id"]))
    return rows


def test_rate_limit_stream_with_restart_equals_batch(spark, workdir):
    rng = random.Random(9)
    rows = []
    for i in range(2000):
        client = "203.0.113.45" if rng.random() < 0.6 else f"10.0.0.{rng.randint(1, 5)}"
        path = rng.choice(["/api/products", "/api/payments/webhook", "/api/orders/my", "/wp-login.php"])
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 3 * 3600))
        rows.append({"request_id": i, "ts": ts, "client_ip": client, "method": "GET", "path": path, "status_code": 200})
    rows.append(dict(rows[10]))  # an exact copy
    rows.sort(key=lambda r: r["ts"])
    late = {"request_id": 99999, "ts": T0, "client_ip": "10.0.0.1", "method": "GET", "path": "/api/products",
            "status_code": 200}
    landing = f"{workdir}/landing"
    table(spark, "api_requests", rows[:1000]).coalesce(1).write.parquet(f"{landing}/a")
    out, ck = f"{workdir}/updates", f"{workdir}/ck"
    rate_limits.start_rate_limit_stream(spark, f"{landing}/a", out, ck).awaitTermination()
    # The rest, plus a row logged two hours late, arrive after a restart.
    table(spark, "api_requests", rows[1000:] + [late]).coalesce(1).write.parquet(f"{landing}/b")
    for f in os.listdir(f"{landing}/b"):
        if f.endswith(".parquet"):
            shutil.copy(f"{landing}/b/{f}", f"{landing}/a/late-{f}")
    rate_limits.start_rate_limit_stream(spark, f"{landing}/a", out, ck).awaitTermination()
    got = rate_limits.read_rate_limit_report(spark, out)
    want = rate_limits.rate_limit_report(table(spark, "api_requests", rows + [late]))
    assert as_bag(got.collect()) == as_bag(want.collect())
