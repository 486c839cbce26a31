"""Tables with committed changes, and the fulfilment run that is built on them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from dukkan.functions.schemas import SCHEMAS
from dukkan.plans import jobs
from dukkan.plans.fulfilment_run import run_fulfilment
from dukkan.sources import table_log
from dukkan.sources.table_log import TableLog
from dukkan.sources.tables import table_path
from tests.conftest import table

T0 = dt.datetime(2026, 6, 1)


def store(spark, root: str, rows: dict[str, list[dict]]) -> None:
    for name in ("api_requests", "products", "license_keys", "payment_events", "payments", "shop_orders", "order_items", "email_logs", "shop_users"):
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(table_path(root, name))


def state(tables: TableLog, names=("license_keys", "payments", "shop_orders", "order_items", "email_logs")) -> dict:
    return {name: sorted(map(tuple, tables.read(name).collect()), key=str) for name in names}


def test_commits_are_read_as_one_table(spark, workdir, monkeypatch):
    monkeypatch.setattr(table_log, "FOLD_EVERY", 2)
    store(spark, workdir, {"shop_users": [{"id": i, "name": f"n{i}"} for i in range(4)]})
    log = f"{workdir}/log"
    expected = {i: f"n{i}" for i in range(4)}
    for step in range(1, 5):
        tables = TableLog(spark, workdir, log)
        assert tables.version == step - 1
        new = [{"id": step % 5, "name": f"v{step}"}, {"id": 10 + step, "name": "new"}]
        gone = table(spark, "shop_users", [{"id": 9 + step}, {"id": 77}])
        tables.commit({"shop_users": table(spark, "shop_users", new)}, {"shop_users": gone})
        expected.pop(9 + step, None)
        expected |= {r["id"]: r["name"] for r in new}
        assert {r.id: r.name for r in tables.latest().shop_users.collect()} == expected
    assert {r.id: r.name for r in TableLog(spark, workdir, log, version=1).shop_users.collect()} == {0: "n0", 1: "v1", 2: "n2", 3: "n3", 11: "new"}
    assert TableLog(spark, workdir, log, version=0).shop_users.count() == 4
    with pytest.raises(PySparkException):  # another job has committed since
        tables.commit({"shop_users": table(spark, "shop_users", [{"id": 1}])})


def test_fulfilment_stages_build_on_each_other(spark, workdir):
    event = lambda i, pid, order: {
        "event_id": i, "received_at": T0 + dt.timedelta(hours=i), "channel": "callback",
        "body": json.dumps({"id": pid, "status": "paid", "amount": 1000, "metadata": {"order_id": str(order)}}),
    }
    order = lambda i, status: {"id": i, "order_number": f"O{i}", "status": status, "customer_email": "a@example.com", "total_sar": Decimal(10), "created_at": T0}
    line = lambda i, order_id, key=None: {"id": i, "order_id": order_id, "product_id": 5, "license_key_id": key, "license_sent": False}
    store(spark, workdir, {
        "products": [{"id": 5, "sku": "s", "stock_mode": "manual"}],
        "api_requests": [{
            "request_id": 1, "ts": T0, "method": "POST", "path": "/api/admin/licenses/import", "body": json.dumps({"productId": 5, "keys": ["MADE-UP-1", " "]}),
        }],
        "shop_orders": [order(1, "pending"), order(2, "pending"), order(3, "processing"), order(4, "pending")],
        "order_items": [line(10, 1), line(11, 1), line(20, 2), line(30, 3, 7), line(40, 4)],
        "license_keys": [{"id": 7, "product_id": 5, "key_value": "OLD", "status": "sold", "order_id": 3}],
        "payments": [{"id": 1, "order_id": 1, "provider_payment_id": "p1", "status": "initiated"}],
        "payment_events": [event(1, "p1", 1), event(2, "p2", 2), event(3, "p1", 1)],
        "email_logs": [{"id": 1, "order_id": 3, "recipient": "a@example.com", "type": "license_delivery", "status": "sent", "sent_at": T0}],
    })
    first = TableLog(spark, workdir, f"{workdir}/log")
    # The one imported key goes to the order that was paid first.
    expected = [(1, "pending", "processing", 1, 2), (2, "pending", "processing", 0, 1), (3, "processing", "completed", 0, 0)]
    assert sorted(map(tuple, run_fulfilment(first, None).collect())) == expected
    after = state(first.latest())
    assert run_fulfilment(first.latest(), None).count() == 0
    assert state(first.latest()) == after
    used = [r.license_key_id for r in first.latest().order_items.collect() if r.license_key_id]
    assert len(used) == len(set(used)) == 2


def test_deletes_and_deliveries_read_back_as_tables(spark, data_root, monkeypatch, workdir):
    small_dir = f"{data_root}/sf0.01"
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: f"{workdir}/{job}")
    report = jobs.cascade_deletes_job(spark, small_dir).collect()
    left = TableLog(spark, small_dir, f"{workdir}/cascade_deletes")
    gone = {r.row_id for r in report if (r.table_name, r.outcome) == ("shop_orders", "deleted")}
    assert not {r.id for r in left.shop_orders.collect()} & gone
    assert not {r.order_id for r in left.order_items.collect()} & gone
    users = {r.row_id for r in report if r.table_name == "shop_users"}
    assert users and not {r.id for r in left.shop_users.collect()} & users
    done = {r.order_id for r in jobs.licence_delivery_apply_job(spark, small_dir).collect()}
    after = TableLog(spark, small_dir, f"{workdir}/licence_delivery_apply")
    orders = {r.id: r.status for r in after.shop_orders.collect()}
    assert done and {orders[i] for i in done} == {"completed"} and len(orders) == left.latest().shop_orders.count() + len(gone)
    assert after.order_items.schema.names == SCHEMAS["order_items"].names
