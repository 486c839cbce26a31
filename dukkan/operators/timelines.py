"""Everything that happened to an order, in one timeline per order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.ranking import sequence_by
from dukkan.sources.events import EVENT_CTES
from dukkan.sources.requests import route

# Kinds of events; events of one time are put in this order.
KINDS = ["ordered", "payment_started", "gateway_answered", "paid", "key_sent", "mail_sent", "tracked"]

TRACK_PATH = "/api/orders/track/"


def paid_order_events(paid: DataFrame, payments: DataFrame) -> DataFrame:
    """Valid paid events with their order: the one they name, else that of the stored payment."""
    stored = payments.filter("provider_payment_id IS NOT NULL").groupBy(F.col("provider_payment_id").alias("payment_id")).agg(
        F.min_by("order_id", "id").alias("stored_order")
    )
    return paid.filter("payment_id IS NOT NULL").join(stored, "payment_id", "left").withColumn("order_id", F.coalesce("order_id", "stored_order"))


def order_timelines(orders: DataFrame, payments: DataFrame, responses: DataFrame, paid: DataFrame, items: DataFrame,
                    mails: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per event of an existing order that has a time: (order_id, position, happened_at, kind, source_id).

    ``paid`` are valid paid gateway events. Tracking requests count for every order with
    exactly the number in their path. Positions count from 1 by time, kind and
    source_id; an order that a monitor tracks all day is numbered over several tasks.
    """
    tracked = route(requests, "GET", prefix=TRACK_PATH).select(
        F.substring("path", len(TRACK_PATH) + 1, 2**31 - 1).alias("order_number"), "ts", "request_id"
    ).join(orders.select("order_number", F.col("id").alias("order_id")), "order_number")
    sources = {
        "ordered": (orders, "id", "created_at", "id"),
        "payment_started": (payments, "order_id", "created_at", "id"),
        "gateway_answered": (responses, "order_id", "received_at", "order_id"),
        "paid": (paid_order_events(paid, payments), "order_id", "received_at", "event_id"),
        "key_sent": (items.filter("license_sent"), "order_id", "license_sent_at", "id"),
        "mail_sent": (mails.filter("status = 'sent'"), "order_id", "sent_at", "id"),
        "tracked": (tracked, "order_id", "ts", "request_id"),
    }
    events = reduce(DataFrame.unionByName, [
        rows.select(
            F.col(order).alias("order_id"), F.col(time).alias("happened_at"), F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"), F.col(source).cast("long").alias("source_id"),
        )
        for kind, (rows, order, time, source) in sources.items()
    ])
    known = orders.select(F.col("id").alias("order_id"))
    events = events.filter("happened_at IS NOT NULL").join(known, "order_id", "left_semi")
    numbered = sequence_by(events, [F.col("happened_at").asc(), F.col("rank").asc(), F.col("source_id").asc()], partition_by=["order_id"])
    return numbered.select("order_id", "position", "happened_at", "kind", "source_id")


ORDER_TIMELINES_SQL = "WITH" + EVENT_CTES + """,
stored AS (SELECT provider_payment_id AS pid, arg_min(order_id, id) AS oid FROM payments WHERE provider_payment_id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'GET' AND starts_with(path, '/api/orders/track/')),
t AS (
  SELECT id AS order_id, created_at AS happened, 1 AS k, 'ordered' AS kind, id AS source_id FROM shop_orders
  UNION ALL SELECT order_id, created_at, 2, 'payment_started', id FROM payments
  UNION ALL SELECT order_id, received_at, 3, 'gateway_answered', order_id FROM gateway_responses
  UNION ALL SELECT coalesce(p.order_id, s.oid), p.received_at, 4, 'paid', p.event_id
            FROM parsed p LEFT JOIN stored s ON s.pid = p.payment_id
            WHERE p.sig_ok AND NOT p.bad_json AND p.is_paid AND p.payment_id IS NOT NULL
  UNION ALL SELECT order_id, license_sent_at, 5, 'key_sent', id FROM order_items WHERE license_sent
  UNION ALL SELECT order_id, sent_at, 6, 'mail_sent', id FROM email_logs WHERE status = 'sent'
  UNION ALL SELECT o.id, r.ts, 7, 'tracked', r.request_id FROM r JOIN shop_orders o ON o.order_number = substr(r.path, 19)
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY happened, k, source_id) AS position,
       happened AT TIME ZONE 'UTC' AS happened_at, kind, source_id
FROM t WHERE happened IS NOT NULL AND order_id IN (SELECT id FROM shop_orders)
"""
