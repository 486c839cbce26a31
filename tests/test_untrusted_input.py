"""Request and event bodies come from outside; none may pass by mistake or end a job.

The bodies below are made up and deliberately broken for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dukkan.functions.expressions import is_json_object, percent_of, round_money
from dukkan.functions.joins import broadcast_if_small
from dukkan.functions.ranking import first_per_key
from dukkan.operators import maintenance
from dukkan.sources import sinks
from tests.conftest import table

BODIES = {
    '{"a":1}': True,
    ' {"a":{"b":[1]}} ': True,
    '{"a":1,"a":2}': True,
    "{}": True,
    '{"a":1} junk': False,
    '{"a":1}{': False,
    '{"a":1},{"b":2}': False,
    "{'a':1}": False,
    "[1]": False,
    "1": False,
    "": False,
    '{"a":': False,
}


def test_only_whole_json_objects_are_valid(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES] + [(None,)], "body string")
    found = {r.body: r.ok for r in rows.select("body", is_json_object(F.col("body")).alias("ok")).collect()}
    assert found == BODIES | {None: False}


@pytest.mark.parametrize(("total", "discount"), [("10.005", "5.00"), ("10.01", "5.01"), ("1" + "0" * 17, "5" + "0" * 16), ("9" * 30, None)])
def test_percentage_keeps_the_given_amount(spark, total, discount):
    value = spark.range(1).select(round_money(percent_of(F.lit(total), F.lit(Decimal("50.00")))).alias("d")).first().d
    assert value == (None if discount is None or len(discount) > 16 else Decimal(discount))


def test_missing_time_is_not_the_earliest(spark):
    rows = spark.createDataFrame([(1, None, 7), (1, datetime(2026, 1, 1), 8)], "k long, at timestamp, v long")
    assert first_per_key(rows, ["k"], ["at"], ["v"], nulls_last=True).first().v == 8


def test_a_rewritten_batch_is_not_committed_half_way(spark, workdir):
    path = f"{workdir}/batch"
    assert not sinks.is_committed(spark, path)
    sinks.write_snapshot(spark, {"t": spark.range(3)}, path, replace=True)
    assert sinks.is_committed(spark, path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sinks.write_snapshot(spark, {"t": spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).alias("x"))}, path, replace=True)
    assert not sinks.is_committed(spark, path)


def test_released_steps_are_deleted(spark):
    step = sinks.materialize(spark.range(5), "test")
    assert step.count() == 5
    folder = step.inputFiles()[0].rsplit("/", 1)[0]
    sinks.release(step)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)


def test_repeated_and_missing_ids_split_row_by_row(spark):
    users = table(spark, "shop_users", [
        {"id": 1, "name": "A", "email": "a@example.test", "role": "customer"},
        {"id": 1, "name": "A", "email": "a@example.test", "role": "customer"},
        {"id": None, "name": "B", "email": "b@example.test", "role": "customer"},
        {"id": 2, "name": "C", "email": "a@example.test", "role": "pirate"},
    ])
    judged = maintenance.judge_table("shop_users", users, {"shop_users": users})
    assert judged.count() == 4
    assert sorted((r.id or 0, sorted(r.reasons)) for r in judged.collect()) == [
        (0, ["not_null:id"]), (1, []), (1, ["unique:id"]), (2, ["enum:role", "unique:email"]),
    ]


def test_broadcast_check_follows_a_growing_table(spark, workdir):
    path = f"{workdir}/lookup"
    spark.range(5).write.parquet(path)
    hinted = lambda: "ResolvedHint" in broadcast_if_small(spark.read.parquet(path), 10)._jdf.queryExecution().analyzed().toString()
    assert hinted()
    spark.range(20).write.mode("append").parquet(path)
    assert not hinted()


def test_prices_and_flags_that_cannot_be_read_are_rejected(spark):
    put = [{"price_sar": ""}, {"is_active": ""}, {"price_sar": 0.001}, {"original_price_sar": "x"}, {"price_sar": 12.5}, {"original_price_sar": None}]
    post = [{"price_sar": p} for p in (0.001, "", 0, "x", 12.5)]
    requests = [{"request_id": i, "method": "PUT", "path": "/api/admin/products/1", "body": json.dumps(b)} for i, b in enumerate(put)]
    new = {"sku": "s", "name_ar": "n", "category_id": 1}
    requests += [{"request_id": 50 + i, "method": "POST", "path": "/api/admin/products", "body": json.dumps(new | b)} for i, b in enumerate(post)]
    requests = table(spark, "api_requests", requests)
    products = table(spark, "products", [{"id": 1, "sku": "old", "price_sar": Decimal(9), "is_active": True}])
    outcomes, changed = maintenance.patch_products(products, maintenance.product_patches(requests))
    assert {r.request_id: r.reason for r in outcomes.collect()} == {**dict.fromkeys(range(4), "bad_value"), 4: None, 5: None}
    assert [(r.price_sar, r.is_active) for r in changed.collect()] == [(Decimal("12.50"), True)]
    outcomes, _ = maintenance.create_products(products, table(spark, "categories", [{"id": 1}]), maintenance.product_requests(requests), 1)
    assert {r.request_id: r.reason for r in outcomes.collect()} == {**dict.fromkeys(range(50, 54), "missing"), 54: None}
