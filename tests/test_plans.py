"""Plan shape of the read-only jobs: built-in expressions only, no cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from dukkan.plans import jobs

READ_ONLY = [
    "daily_revenue", "period_totals", "dashboard_stats", "recent_orders", "order_summary", "license_inventory",
    "low_stock_dashboard", "customer_spend", "top_products", "top_products_by_revenue", "payment_amount_audit",
    "duplicate_key_audit", "coupon_usage_audit", "delivery_backlog", "search_catalog", "catalog_page",
    "product_details", "user_profiles", "login_recording", "track_orders", "visible_orders", "search_orders_admin",
    "customer_orders", "order_documents", "resend_candidates", "read_carts", "quote_coupons", "initiate_payments",
    "confirmation_outbox", "parse_payment_events", "apply_payments", "unfulfilled_lines", "licence_outbox",
    "mark_delivered", "read_key_lines", "settings_map", "event_quarantine_report", "admin_dashboard",
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_uses_only_built_in_operators(spark, small_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, small_dir)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    assert not [word for word in FORBIDDEN if word in plan]


def test_report_filters_reach_the_scan(spark, small_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.daily_revenue_job(spark, small_dir).explain(mode="formatted")
    plan = buf.getvalue()
    assert "PushedFilters: [IsNotNull(created_at), In(status" in plan
    assert "ReadSchema: struct<vat_amount_sar:decimal(18,2),total_sar:decimal(18,2),status:string,created_at:timestamp>" in plan
