"""Jobs over a folder of shop tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one Parquet file per table (``products.parquet``,
``shop_orders.parquet`` ...). The parameters each job fixes (as-of time,
search terms, page) are the shop's defaults; the operators they call take
them as arguments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.functions.expressions import DEFAULT_AS_OF
from dukkan.functions.schemas import SHOP_TABLES
from dukkan.operators import accounts, catalog, checkout, customers, fulfilment, imports, maintenance, orders, prices, reconciliation, reports, stock, timelines
from dukkan.plans import checkout_batch, pages, payment_batch, seeds
from dukkan.plans.fulfilment_run import run_fulfilment
from dukkan.plans.order_months import month_totals, publish_months
from dukkan.session import new_run_dir
from dukkan.sources import sinks
from dukkan.sources.carts import parse_carts, read_carts
from dukkan.sources.events import (
    distinct_events,
    event_quarantine_report,
    paid_events,
    parse_payment_events,
    verify_event_signatures,
    webhook_secret,
)
from dukkan.sources.requests import route
from dukkan.sources.table_log import TableLog
from dukkan.sources.tables import Tables, read_table, register_views, stream_location
from dukkan.streaming import payments as payment_stream
from dukkan.streaming import rate_limits


# ---------------------------------------------------------------- reports

def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    start, end = reports.default_report_range(DEFAULT_AS_OF)
    return reports.daily_revenue(t.shop_orders, start, end)


def period_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    start, end = reports.default_report_range(DEFAULT_AS_OF)
    return reports.period_totals(t.shop_orders, start, end)


def dashboard_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.dashboard_stats(t.shop_orders, t.license_keys, t.shop_users, DEFAULT_AS_OF)


def dashboard_stats_same_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.dashboard_stats(t.shop_orders, t.license_keys, t.shop_users, DEFAULT_AS_OF, match_year=True)


def recent_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_orders(Tables(spark, root).shop_orders)


def order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.order_summary(t.shop_orders, t.payments, t.order_items)


def license_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.license_inventory(t.products, t.license_keys).select(
        "id", "sku", "name_ar", "price_sar", "available_keys", "sold_keys", "total_keys", "position"
    )


def license_inventory_all_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.license_inventory(t.products, t.license_keys, active_only=False, with_position=False).select(
        "id", "is_active", "available_keys", "sold_keys", "total_keys"
    )


def low_stock_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.low_stock_dashboard(t.products, t.license_keys)


def low_stock_page_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.low_stock_page(t.products, t.license_keys)


def customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.customer_spend(t.shop_users, t.shop_orders)


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_products(t.order_items, t.products, t.shop_orders)


def top_products_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    start, end = reports.default_report_range(DEFAULT_AS_OF)
    return reports.top_products_by_revenue(t.order_items, t.shop_orders, start, end)


def payment_amount_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.payment_amount_audit(t.payments, t.shop_orders)


def duplicate_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_key_audit(Tables(spark, root).license_keys)


def coupon_usage_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.coupon_usage_audit(t.coupons, t.shop_orders)


def delivery_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.delivery_backlog(t.shop_orders, t.order_items, t.email_logs, DEFAULT_AS_OF)


def order_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish orders, lines and payments by order month, with the SQL views over them; totals per month."""
    run_dir = new_run_dir(spark, "order_months")
    published = publish_months(Tables(spark, root), run_dir)
    register_views(spark, root, published.elsewhere)
    return month_totals(published)


# ---------------------------------------------------------------- customers

def customer_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person; which customer each account and order belongs to is written alongside."""
    t = Tables(spark, root)
    records = customers.customer_records(t.shop_users, t.shop_orders)
    merged = sinks.materialize(customers.merge_customers(records), "customers")
    members = records.join(merged, "email").select("table_name", "row_id", "customer")
    written = sinks.write_snapshot(
        spark, {"customer_profiles": customers.customer_profiles(records, merged), "customer_records": members}, new_run_dir(spark, "customer_profiles")
    )
    return written["customer_profiles"]


def also_bought_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers.also_bought(t.order_items, t.shop_orders, t.products)


def visit_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.visit_funnel(Tables(spark, root).api_requests)


def buyer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.buyer_cohorts(Tables(spark, root).shop_orders)


def order_timelines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all timelines in ranges of orders, so that reading one order's skips the files and row groups of others."""
    t = Tables(spark, root)
    paid, _ = paid_events(t.payment_events, webhook_secret(spark))
    rows = timelines.order_timelines(
        t.shop_orders, t.payments, t.gateway_responses, paid, t.order_items, t.email_logs, t.api_requests
    )
    in_ranges = rows.repartitionByRange("order_id", "position").sortWithinPartitions("order_id", "position")
    return sinks.write_snapshot(spark, {"order_timelines": in_ranges}, new_run_dir(spark, "order_timelines"))["order_timelines"]


# ---------------------------------------------------------------- stock and demand

def licence_link_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.licence_link_audit(t.order_items, t.license_keys)


def restock_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.restock_plan(t.products, t.license_keys, t.order_items, t.shop_orders, DEFAULT_AS_OF)


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """June's licence sales with their forecast from the months before, and July's forecast."""
    t = Tables(spark, root)
    forecast = stock.demand_forecast(t.products, t.order_items, t.shop_orders, DEFAULT_AS_OF)
    return forecast.toDF("product_id", "june_sold", "june_forecast", "july_forecast")


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stretches = sinks.materialize(prices.price_stretches(t.products, maintenance.product_patches(t.api_requests)), "price_stretches")
    return prices.price_history(stretches, t.order_items, t.shop_orders)


def search_demand_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.search_demand(t.api_requests, t.products)


# ---------------------------------------------------------------- catalogue

def search_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Text search 'office' over all categories in the default display order."""
    t = Tables(spark, root)
    return catalog.search_catalog(t.products, t.categories, category="all", search="office", sort="featured").select(
        "id", "sku", "name_ar", "price_sar", "category_slug", "category_name", "position"
    )


def catalog_page_job(spark: SparkSession, root: str) -> DataFrame:
    """Second page of 100 of the 'office' category, cheapest first."""
    t = Tables(spark, root)
    return catalog.search_catalog(
        t.products, t.categories, category="office", sort="price_asc", limit=100, page=2
    ).select("id", "name_ar", "price_sar", "position")


def active_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.active_categories(Tables(spark, root).categories).select(
        "id", "slug", "name_ar", "sort_order", "position"
    )


def products_with_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.products_with_category(t.products, t.categories).select(
        "id", "sku", "name_ar", "is_active", "category_name", "position"
    )


def product_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_details(t.products, t.categories, t.license_keys)


# ---------------------------------------------------------------- accounts

def user_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of every user who requested their profile."""
    t = Tables(spark, root)
    requesters = route(t.api_requests, "GET", path="/api/auth/profile").select("user_id")
    return accounts.user_profiles(t.shop_users, requesters)


def login_recording_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.record_logins(t.shop_users, accounts.login_events(t.api_requests))


def user_signup_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Register logged sign-ups; appends the new accounts to a committed snapshot."""
    t = Tables(spark, root)
    id_base = t.shop_users.agg(F.max("id")).first()[0] or 0
    outcomes, new_users = accounts.register_users(t.shop_users, accounts.signup_requests(t.api_requests), id_base)
    written = sinks.write_snapshot(
        spark, {"shop_users_added": new_users, "signup_outcomes": outcomes}, new_run_dir(spark, "user_signup_load")
    )
    return written["signup_outcomes"]


# ---------------------------------------------------------------- orders

def track_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.track_orders(orders.tracking_probes(t.api_requests), t.shop_orders)


def visible_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.visible_orders(orders.order_view_requests(t.api_requests), t.shop_orders, t.shop_users)


def search_orders_admin_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders matching 'sara', one row per payment attempt, every match numbered."""
    t = Tables(spark, root)
    return orders.search_orders(t.shop_orders, t.payments, status="completed", search="sara", limit=None).select(
        "order_id", "payment_id", "order_number", "customer_email", "total_sar", "payment_status", "position"
    )


def search_orders_page_job(spark: SparkSession, root: str) -> DataFrame:
    """First page (30 rows) of orders matching 'ord-2026', without payments."""
    t = Tables(spark, root)
    return orders.search_orders(t.shop_orders, None, search="ord-2026", limit=30, page=1).select(
        F.col("order_id").alias("id"), "order_number", "status", "created_at", "position"
    )


def customer_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    users = route(t.api_requests, "GET", path="/api/orders/my").filter(F.col("user_id").isNotNull()).select("user_id")
    return orders.customer_orders(users, t.shop_orders, t.payments)


def order_lines_masked_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.order_lines(t.order_items, t.shop_orders, t.license_keys, mask=True).select(
        "id", "order_id", "product_name", "quantity", "total_price_sar", "license_key"
    )


def order_lines_admin_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.order_lines(t.order_items, t.shop_orders, t.license_keys, mask=False).select(
        "id", "order_id", "license_sent", "license_key"
    )


def first_payment_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.first_payment_per_order(t.shop_orders, t.payments)


def order_documents_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.order_documents(t.shop_orders, t.order_items, t.license_keys, t.payments, admin=False)


def order_documents_admin_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.order_documents(t.shop_orders, t.order_items, t.license_keys, t.payments, admin=True)


def export_order_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write customer order documents as JSON (null fields kept) and return them flattened."""
    t = Tables(spark, root)
    docs = orders.order_documents(t.shop_orders, t.order_items, t.license_keys, t.payments, admin=False)
    path = new_run_dir(spark, "export_order_documents") + "/order_documents"
    sinks.export_json(docs, path)
    written = spark.read.schema(docs.schema).json(path)
    return written.select("order_id", "order_number", "status", "total_sar", "line_count", "payment_status")


def resend_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines a resend would mail; orders with no sold key are written as rejected resends."""
    t = Tables(spark, root)
    cands, rejected = orders.resend_candidates(t.shop_orders, t.order_items, t.license_keys)
    written = sinks.write_snapshot(
        spark,
        {"resend_candidates": cands, "rejected_resends": rejected.withColumn("reason", F.lit("no_sold_key"))},
        new_run_dir(spark, "resend_candidates"),
    )
    return written["resend_candidates"]


# ---------------------------------------------------------------- checkout

def read_carts_job(spark: SparkSession, root: str) -> DataFrame:
    return read_carts(Tables(spark, root).carts)


def validate_carts_job(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every cart; rejected carts go to a quarantine with their reason."""
    t = Tables(spark, root)
    validated = sinks.materialize(checkout.validate_carts(parse_carts(t.carts), t.products), "validated_carts")
    outcomes = validated.select("cart_id", "accepted", "reason")
    rejected = validated.filter(~F.col("accepted"))
    written = sinks.write_snapshot(
        spark,
        {"cart_outcomes": outcomes, "rejected_carts": rejected.select("cart_id", "received_at", "body", "reason")},
        new_run_dir(spark, "validate_carts"),
    )
    return written["cart_outcomes"]


def price_lines_job(spark: SparkSession, root: str) -> DataFrame:
    frames = checkout_batch.price_and_total(Tables(spark, root))
    return frames.lines.select(
        "cart_id", "position", "product_id", "quantity", "unit_price_sar", "line_total_sar", "subtotal_sar"
    )


def quote_coupons_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checkout.quote_coupons(checkout.coupon_quote_requests(t.api_requests), t.coupons)


def redeem_coupons_job(spark: SparkSession, root: str) -> DataFrame:
    """Coupon redemptions of accepted carts; the new use counters are written alongside."""
    frames = checkout_batch.price_and_total(Tables(spark, root), materialize_totals=True)
    written = sinks.write_snapshot(
        spark,
        {"redemptions": frames.redemptions.select("cart_id", "coupon_code", "redeemed", "discount_sar"),
         "coupons_used_count": frames.coupon_counts},
        new_run_dir(spark, "redeem_coupons"),
    )
    return written["redemptions"]


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    frames = checkout_batch.price_and_total(Tables(spark, root))
    return frames.totals.select("cart_id", "subtotal_sar", "discount_sar", "vat_rate", "vat_amount_sar", "total_sar")


def create_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """New pending orders and lines for accepted carts, written as appended rows."""
    t = Tables(spark, root)
    frames = checkout_batch.price_and_total(t, materialize_totals=True)
    headers, lines = checkout_batch.build_orders(t, frames)
    headers = sinks.materialize(headers, "new_orders")
    written = sinks.write_snapshot(
        spark, {"shop_orders_added": headers, "order_items_added": lines}, new_run_dir(spark, "create_orders")
    )
    return written["shop_orders_added"].select(
        "cart_id", F.col("id").alias("order_id"), "order_number", "user_id", "customer_email",
        "customer_country", "coupon_code", "status", "total_sar",
    )


def initiate_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment requests for pending orders without a payment; initiated rows for orders the gateway answered.

    Gateway answers are read from a ``gateway_responses`` table in the same
    folder when it exists; the requests and new payment rows are committed together.
    """
    t = Tables(spark, root)
    try:
        # Resolving a missing path fails here, when the scan is defined.
        answers = read_table(spark, root, "gateway_responses").select("order_id", "provider_payment_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        answers = None
    requests, rows = checkout.initiate_payments(
        t.shop_orders, t.payments, answers, checkout_batch.max_id(t.payments) if answers is not None else 0
    )
    written = sinks.write_snapshot(
        spark, {"payment_requests": requests, "payments_added": rows}, new_run_dir(spark, "initiate_payments")
    )
    return written["payment_requests"]


def confirmation_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checkout.confirmation_outbox(t.shop_orders, t.order_items)


def checkout_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole checkout batch, commit every output, and return the per-cart summary."""
    t = Tables(spark, root)
    outputs = checkout_batch.run_checkout_batch(spark, t)
    written = sinks.write_snapshot(spark, outputs, new_run_dir(spark, "checkout_batch"))
    return written["checkout_summary"]


# ---------------------------------------------------------------- payments and fulfilment

def parse_payment_events_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_payment_events(distinct_events(Tables(spark, root).payment_events))


def verify_event_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Check webhook signatures; events that fail go to a quarantine with the reason."""
    t = Tables(spark, root)
    checked = verify_event_signatures(distinct_events(t.payment_events), webhook_secret(spark))
    written = sinks.write_snapshot(
        spark,
        {
            "event_signatures": checked.select("event_id", "channel", "valid"),
            "quarantined_events": checked.filter(~F.col("valid")).select(
                "event_id", "received_at", "channel", "body", "signature", F.col("invalid_reason").alias("reason")
            ),
        },
        new_run_dir(spark, "verify_event_signatures"),
    )
    return written["event_signatures"]


def event_quarantine_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected gateway events per day, channel and reason."""
    return event_quarantine_report(Tables(spark, root).payment_events, webhook_secret(spark))


def apply_payments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    good, _ = paid_events(t.payment_events, webhook_secret(spark))
    applied, _ = fulfilment.apply_payments(good, t.payments, t.shop_orders)
    return applied.select("payment_id", "order_id", "payment_method", "previous_status", "amount_mismatch", "known_payment")


def unfulfilled_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fulfilment.unfulfilled_lines(t.order_items, t.shop_orders, t.products)


def allocate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Allocate keys to every waiting line of processing orders; sold keys and linked lines are written."""
    t = Tables(spark, root)
    waiting = fulfilment.unfulfilled_lines(t.order_items, t.shop_orders, t.products)
    demand = waiting.join(
        t.shop_orders.select(F.col("id").alias("order_id"), F.col("updated_at").alias("demand_time")), "order_id"
    ).select("item_id", "order_id", "product_id", "demand_time")
    allocations = sinks.materialize(fulfilment.allocate_keys(demand, t.license_keys), "allocations")
    sold, linked = fulfilment.allocation_updates(allocations, t.license_keys, t.order_items, as_of=DEFAULT_AS_OF)
    written = sinks.write_snapshot(
        spark,
        {"allocations": allocations.drop("demand_time"), "license_keys_sold": sold, "order_items_linked": linked},
        new_run_dir(spark, "allocate_keys"),
    )
    return written["allocations"]


def licence_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fulfilment.licence_outbox(t.order_items, t.shop_orders, t.license_keys)


def mark_delivered_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fulfilment.mark_delivered(t.email_logs, t.order_items, t.shop_orders)


def licence_delivery_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply sent licence mails; the changed orders and lines are committed as the tables' next version."""
    t = TableLog(spark, root, new_run_dir(spark, "licence_delivery_apply"))
    report, updated_orders, updated_items = fulfilment.apply_deliveries(t.email_logs, t.shop_orders, t.order_items)
    changed = {"shop_orders": updated_orders, "order_items": updated_items}
    return t.commit(changed, reports={"delivery_report": report})["delivery_report"]


def licence_resend_job(spark: SparkSession, root: str) -> DataFrame:
    """Resend licence mails for every processing order; queued mails are written to an outbox."""
    t = Tables(spark, root)
    processing = t.shop_orders.filter(F.col("status") == "processing")
    cands, _ = orders.resend_candidates(processing, t.order_items, t.license_keys)
    outcomes, outbox = fulfilment.licence_resend(processing, cands)
    written = sinks.write_snapshot(
        spark, {"resend_outcomes": outcomes, "licence_outbox": outbox}, new_run_dir(spark, "licence_resend")
    )
    return written["resend_outcomes"]


def payment_events_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every valid paid event: payments, orders, key allocation and licence mails, all committed together."""
    t = Tables(spark, root)
    bases = checkout_batch.max_ids({"payments": t.payments, "email_logs": t.email_logs})
    outputs = payment_batch.run_payment_batch(t, t.payment_events, webhook_secret(spark), bases)
    written = sinks.write_snapshot(spark, outputs, new_run_dir(spark, "payment_events_batch"))
    return written["report"]


def gateway_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the gateway's answers and paid events with the payments; add the payment rows that the shop missed."""
    t = TableLog(spark, root, new_run_dir(spark, "gateway_reconciliation"))
    good, _ = paid_events(t.payment_events, webhook_secret(spark))
    report = sinks.materialize(reconciliation.reconcile(t.gateway_responses, t.payments, good), "reconciled")
    missing = reconciliation.missing_payments(report, t.gateway_responses, t.shop_orders, checkout_batch.max_id(t.payments))
    return t.commit({"payments": missing}, reports={"findings": report})["findings"]


def fulfilment_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Import keys, apply payments and apply licence receipts, each stage on what the one before has committed."""
    return run_fulfilment(TableLog(spark, root, new_run_dir(spark, "fulfilment_run")), webhook_secret(spark))


# ---------------------------------------------------------------- maintenance

def read_key_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.read_key_lines(maintenance.key_import_requests(Tables(spark, root).api_requests))


def license_key_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Import uploaded keys; the new stock rows are written next to the per-request report."""
    t = Tables(spark, root)
    report, new_keys = maintenance.import_license_keys(
        maintenance.key_import_requests(t.api_requests), t.products, checkout_batch.max_id(t.license_keys)
    )
    written = sinks.write_snapshot(
        spark, {"import_report": report, "license_keys_added": new_keys}, new_run_dir(spark, "license_key_import")
    )
    return written["import_report"]


def product_creation_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    outcomes, new_products = maintenance.create_products(
        t.products, t.categories, maintenance.product_requests(t.api_requests), checkout_batch.max_id(t.products)
    )
    written = sinks.write_snapshot(
        spark, {"product_outcomes": outcomes, "products_added": new_products}, new_run_dir(spark, "product_creation_load")
    )
    return written["product_outcomes"]


def product_patch_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply logged product patches and write a new products snapshot (the input is never overwritten)."""
    t = Tables(spark, root)
    _, changed = maintenance.patch_products(t.products, maintenance.product_patches(t.api_requests))
    changed = sinks.materialize(changed, "patched_products")
    written = sinks.write_snapshot(
        spark,
        {"products_changed": changed, "products": payment_batch.overlay(t.products, changed)},
        new_run_dir(spark, "product_patch_apply"),
    )
    return written["products_changed"].select(*maintenance.PATCHABLE_OUTPUT)


def settings_change_apply_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return maintenance.upsert_settings(None, maintenance.settings_changes(t.api_requests))


def settings_map_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return maintenance.settings_map(maintenance.upsert_settings(None, maintenance.settings_changes(t.api_requests)))


def import_rows_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load rows of another shop system: accepted rows join their tables, rejected ones go to a quarantine."""
    t = TableLog(spark, root, new_run_dir(spark, "import_rows_load"))
    judged = sinks.materialize(imports.judge_import(t.import_rows, t), "judged_rows")
    bases = checkout_batch.max_ids({name: t.read(name) for name in imports.TARGETS})
    added = {name: imports.imported_rows(judged, name, base) for name, base in bases.items()}
    outcomes = judged.select("row_id", "table_name", F.col("reason").isNull().alias("accepted"), "reason", "state")
    rejected = judged.where("reason IS NOT NULL").select("row_id", "staged_at", "table_name", "body", "reason")
    return t.commit(added, reports={"import_outcomes": outcomes, "rejected_rows": rejected})["import_outcomes"]


def cascade_deletes_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete every inactive user and every cancelled order under the declared rules, as the tables' next version."""
    t = TableLog(spark, root, new_run_dir(spark, "cascade_deletes"))
    out = maintenance.apply_deletes(
        t.shop_users, t.shop_orders, t.order_items, t.payments,
        t.shop_users.filter(F.col("is_active") == F.lit(False)).select("id"),
        t.shop_orders.filter(F.col("status") == "cancelled").select("id"),
    )
    gone = {name: out[f"{name}_deleted"] for name in ("shop_users", "shop_orders", "order_items")}
    return t.commit({"shop_orders": out["shop_orders_changed"]}, gone, {"report": out["report"]})["report"]


def seed_insert_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the default seeds where absent; report per table how many seeds were inserted and kept."""
    t = Tables(spark, root)
    settings = maintenance.upsert_settings(None, maintenance.settings_changes(t.api_requests))
    stored = {"categories": t.categories, "products": t.products, "settings": settings, "coupons": t.coupons, "shop_users": t.shop_users}
    seed = seeds.seed_rows(spark, admin_email="admin@example.com")
    bases = checkout_batch.max_ids({name: t.read(name) for name in ("categories", "products", "coupons", "shop_users")})
    plan = seeds.plan_seed_load(stored, seed, bases)
    sizes = {"categories": len(seeds.SEED_CATEGORIES), "products": len(seeds.SEED_PRODUCTS), "settings": len(seeds.SEED_SETTINGS),
             "coupons": len(seeds.SEED_COUPONS), "shop_users": 1}
    report = None
    for table, rows in plan.items():
        part = rows.agg(F.count(F.lit(1)).alias("inserted")).select(
            F.lit(table).alias("table_name"), F.lit(sizes[table]).cast("long").alias("seeds"),
            F.col("inserted").cast("long"),
        )
        report = part if report is None else report.unionByName(part)
    written = sinks.write_snapshot(
        spark, {"seed_report": report, **{f"{k}_added": v for k, v in plan.items()}}, new_run_dir(spark, "seed_insert_if_absent")
    )
    return written["seed_report"]


def table_constraint_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """List every constraint violation of the stored tables; write accepted and rejected rows separately.

    Each table is written once, under ``tables/<name>/accepted=true`` and
    ``accepted=false``, with the reasons of rejected rows.
    """
    t = Tables(spark, root)
    tables = {name: t.read(name) for name in SHOP_TABLES}
    judged = {name: maintenance.judge_table(name, df, tables) for name, df in tables.items()}
    judged = {name: df.withColumn("accepted", F.size("reasons") == 0) for name, df in judged.items()}
    run_dir = new_run_dir(spark, "table_constraint_validation")
    written = sinks.write_snapshot(spark, judged, f"{run_dir}/tables", partition_by=["accepted"])
    found = [maintenance.violations(name, df.where(~F.col("accepted"))) for name, df in written.items()]
    return sinks.write_snapshot(spark, {"violations": reduce(DataFrame.unionByName, found)}, run_dir)["violations"]


def typed_table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan shop_orders with its declared schema, failing on a mismatch instead of inferring."""
    return read_table(spark, root, "shop_orders", strict=True).select("id", "order_number", "status", "total_sar", "created_at")


# ---------------------------------------------------------------- streaming

def rate_limit_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request log through the windowed counter until it is consumed, then read the final report."""
    work = new_run_dir(spark, "rate_limit_report")
    source, pattern = stream_location(spark, root, "api_requests")
    # A stored log's part files are not in time order, so all of them form the first micro-batch.
    query = rate_limits.start_rate_limit_stream(
        spark, source, f"{work}/updates", f"{work}/checkpoint", file_pattern=pattern, files_per_batch=None
    )
    query.awaitTermination()
    return rate_limits.read_rate_limit_report(spark, f"{work}/updates")


def payment_events_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the gateway log through payment processing until it is consumed, then read the applied payments."""
    work = new_run_dir(spark, "payment_events_stream")
    source, pattern = stream_location(spark, root, "payment_events")
    # A stored log's part files are not in arrival order, so all of them form the first micro-batch.
    query = payment_stream.start_payment_stream(
        spark, source, root, work, webhook_secret(spark), file_pattern=pattern, files_per_batch=None
    )
    query.awaitTermination()
    return payment_stream.read_stream_report(spark, work)


# ---------------------------------------------------------------- admin pages

def admin_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pages.admin_dashboard(t.shop_orders, t.license_keys, t.shop_users, t.products, DEFAULT_AS_OF)


def admin_reports_page_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pages.admin_reports_page(t.shop_orders, t.order_items, as_of=DEFAULT_AS_OF)
