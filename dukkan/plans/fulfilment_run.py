"""Fulfilment in three committed stages: import keys, apply payments, apply licence receipts.

Each stage reads the tables as the stage before has committed them, so keys imported in a
run already serve its orders. What a run has done is part of the tables: imported requests are
recorded, payments are stored as paid and orders as completed. So a second run
over the same requests, events and receipts changes nothing, and a run that failed
can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.operators import fulfilment, maintenance
from dukkan.plans.checkout_batch import max_id, max_ids
from dukkan.plans.payment_batch import run_payment_batch, table_changes
from dukkan.sources.sinks import materialize
from dukkan.sources.table_log import TableLog


def import_keys(tables: TableLog) -> None:
    """Import the keys of requests that no earlier run has handled."""
    requests = maintenance.key_import_requests(tables.api_requests)
    requests = requests.join(tables.key_imports.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    report, new_keys = maintenance.import_license_keys(requests, tables.products, max_id(tables.license_keys))
    done = report.select(F.col("request_id").alias("id"), "added", "failed")
    tables.commit({"license_keys": new_keys, "key_imports": done})


def apply_paid_events(tables: TableLog, secret: str | None) -> DataFrame:
    """Apply the gateway's paid events; returns the ids of the orders that they pay for."""
    bases = max_ids({"payments": tables.payments, "email_logs": tables.email_logs})
    outputs = run_payment_batch(tables, tables.payment_events, secret, bases)
    kept = {name: outputs[name] for name in ("report", "quarantined_events", "set_aside_events")}
    return tables.commit(table_changes(outputs), reports=kept)["report"].select("order_id")


def apply_receipts(tables: TableLog) -> DataFrame:
    """Complete the orders whose licence mail was sent; returns their ids."""
    report, orders, items = fulfilment.apply_deliveries(tables.email_logs, tables.shop_orders, tables.order_items)
    return tables.commit({"shop_orders": orders, "order_items": items}, reports={"delivery_report": report})["delivery_report"].select("order_id")


def run_fulfilment(before: TableLog, secret: str | None) -> DataFrame:
    """Run the three stages on the latest tables; one row per order that was paid for or completed.

    Columns: order_id, status_before, status_after, keys_gained (lines that have a key now and had
    none), unsent_lines (lines not sent yet).
    """
    import_keys(before)
    paid = apply_paid_events(before.latest(), secret)
    completed = apply_receipts(before.latest())
    after = before.latest()
    touched = materialize(paid.unionByName(completed).distinct(), "orders_touched")

    def lines(tables: TableLog) -> DataFrame:
        return tables.order_items.join(touched, "order_id", "left_semi")

    had_key = lines(before).where("license_key_id IS NOT NULL").select("id", F.lit(True).alias("had_key"))
    counts = (
        lines(after)
        .join(had_key, "id", "left")
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("license_key_id").isNotNull() & F.col("had_key").isNull()).alias("keys_gained"),
            F.count_if(~F.col("license_sent")).alias("unsent_lines"),
        )
    )
    status = lambda tables, name: tables.shop_orders.select(F.col("id").alias("order_id"), F.col("status").alias(name))
    return (
        touched.join(status(before, "status_before"), "order_id")
        .join(status(after, "status_after"), "order_id")
        .join(counts, "order_id", "left")
        .select("order_id", "status_before", "status_after", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("keys_gained", "unsent_lines")])
    )
