"""Reconcile the gateway's answers and paid events with the recorded payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.expressions import non_empty
from dukkan.functions.ranking import sequence_by
from dukkan.sources.events import EVENT_CTES

PROVED = ["paid", "refunded"]  # statuses that a paid event must stand behind


def reconcile(answers: DataFrame, payments: DataFrame, paid_events: DataFrame) -> DataFrame:
    """One row per provider payment id of any source, with the first finding that applies.

    unknown: only events have the id; unrecorded: no payment row; unapplied: paid by the gateway, not in
    the shop; unconfirmed: paid in the shop without a paid event; amount: an event's
    amount differs from the payment's; else matched. The three sources are one stream of rows and meet in
    one aggregate, without a join. Of several payment rows the one with the lowest id counts, of
    several answers the one with the lowest order.
    """
    sources = [
        payments.select(F.col("provider_payment_id").alias("pid"), F.struct("id", "order_id", "status", "amount_sar").alias("payment")),
        answers.select(F.col("provider_payment_id").alias("pid"), F.struct("order_id").alias("answer")),
        paid_events.select(F.col("payment_id").alias("pid"), F.struct("received_at", "event_id", "order_id", "amount_sar").alias("event")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).where(non_empty(F.col("pid")))
    found = rows.groupBy("pid").agg(
        F.min("payment").alias("payment"), F.min("answer").alias("answer"), F.min("event").alias("event"), F.count("event").alias("paid_events"),
        F.min("event.amount_sar").alias("least"), F.max("event.amount_sar").alias("most"),
    )
    amount, proved = F.col("payment.amount_sar"), F.col("payment.status").isin(PROVED)
    finding = (
        F.when(F.col("payment").isNull() & F.col("answer").isNull(), "unknown")
        .when(F.col("payment").isNull(), "unrecorded")
        .when((F.col("paid_events") > 0) & ~F.coalesce(proved, F.lit(False)), "unapplied")
        .when(proved & (F.col("paid_events") == 0), "unconfirmed")
        .when((F.col("least") != amount) | (F.col("most") != amount), "amount")
        .otherwise("matched")
    )
    return found.select(
        F.col("pid").alias("provider_payment_id"), F.coalesce("payment.order_id", "answer.order_id", "event.order_id").alias("order_id"),
        F.col("payment.status").alias("payment_status"), "paid_events", finding.alias("finding"),
    )


def missing_payments(report: DataFrame, answers: DataFrame, orders: DataFrame, id_base: int) -> DataFrame:
    """Initiated payment rows for the gateway's unrecorded answers whose order exists, with new ids above ``id_base``."""
    given = answers.groupBy("provider_payment_id").agg(F.min(F.struct("order_id", "received_at")).alias("answer"))
    open_answers = report.where("finding = 'unrecorded'").select("provider_payment_id").join(given, "provider_payment_id")
    known = orders.select(F.col("id").alias("order_id"), "total_sar")
    rows = open_answers.select("provider_payment_id", "answer.*").join(known, "order_id")
    time = F.col("received_at")
    return sequence_by(rows, [time.asc(), F.col("provider_payment_id").asc()], name="seq").select(
        (F.lit(id_base) + F.col("seq")).alias("id"), "order_id", F.lit("moyasar").alias("provider"), "provider_payment_id",
        F.col("total_sar").alias("amount_sar"), F.lit(None).cast("string").alias("payment_method"), F.lit("initiated").alias("status"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("webhook_payload", "string"), ("refund_id", "string"), ("refund_reason", "string"), ("refund_at", "timestamp"))],
        time.alias("created_at"), time.alias("updated_at"),
    )


GATEWAY_RECONCILIATION_SQL = f"""
WITH {EVENT_CTES},
ev AS (SELECT * FROM parsed WHERE sig_ok AND NOT bad_json AND is_paid AND payment_id <> ''),
e1 AS (SELECT payment_id, COUNT(*)::BIGINT AS paid_events, arg_min(struct_pack(o := order_id), (received_at, event_id)).o AS order_id,
              min(amount_sar) AS least, max(amount_sar) AS most FROM ev GROUP BY 1),
p1 AS (SELECT DISTINCT ON (provider_payment_id) * FROM payments WHERE provider_payment_id <> '' ORDER BY provider_payment_id, id),
a1 AS (SELECT provider_payment_id, min(order_id) AS order_id FROM gateway_responses WHERE provider_payment_id <> '' GROUP BY 1),
ids AS (SELECT payment_id AS pid FROM e1 UNION SELECT provider_payment_id FROM p1 UNION SELECT provider_payment_id FROM a1)
SELECT pid AS provider_payment_id, coalesce(p1.order_id, a1.order_id, e1.order_id) AS order_id, p1.status AS payment_status,
       coalesce(paid_events, 0) AS paid_events,
       CASE WHEN p1.id IS NULL AND a1.provider_payment_id IS NULL THEN 'unknown'
            WHEN p1.id IS NULL THEN 'unrecorded'
            WHEN paid_events > 0 AND coalesce(p1.status NOT IN ('paid', 'refunded'), true) THEN 'unapplied'
            WHEN p1.status IN ('paid', 'refunded') AND paid_events IS NULL THEN 'unconfirmed'
            WHEN least <> p1.amount_sar OR most <> p1.amount_sar THEN 'amount' ELSE 'matched' END AS finding
FROM ids LEFT JOIN p1 ON p1.provider_payment_id = pid LEFT JOIN a1 ON a1.provider_payment_id = pid LEFT JOIN e1 ON e1.payment_id = pid
"""
