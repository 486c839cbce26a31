"""Declared schemas and integrity rules of the shop tables.

Types follow the shop's data model: ids are 64-bit, money is decimal(18,2)
riyals, VAT rates decimal(7,2), flags boolean and timestamps UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(7, 2)

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_B, _D, _TS = T.BooleanType(), T.DoubleType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(
        ("id", _L), ("slug", _S), ("name_ar", _S), ("name_en", _S), ("icon", _S),
        ("sort_order", _I), ("is_active", _B),
    ),
    "products": _struct(
        ("id", _L), ("sku", _S), ("category_id", _L), ("vendor", _S), ("name_ar", _S),
        ("name_en", _S), ("description_ar", _S), ("icon", _S), ("badge", _S),
        ("badge_label_ar", _S), ("price_sar", MONEY), ("original_price_sar", MONEY),
        ("features", _S), ("duration_type", _S), ("supplier_sku", _S), ("stock_mode", _S),
        ("rating", _D), ("review_count", _I), ("is_active", _B), ("is_featured", _B),
        ("sort_order", _I), ("created_at", _TS), ("updated_at", _TS),
    ),
    "coupons": _struct(
        ("id", _L), ("code", _S), ("discount_type", _S), ("discount_value", MONEY),
        ("max_uses", _I), ("used_count", _I), ("min_order_sar", MONEY), ("expires_at", _TS),
        ("is_active", _B), ("created_at", _TS),
    ),
    "shop_users": _struct(
        ("id", _L), ("name", _S), ("email", _S), ("phone", _S), ("role", _S),
        ("company_name", _S), ("vat_number", _S), ("is_active", _B), ("last_login", _TS),
        ("created_at", _TS),
    ),
    "shop_orders": _struct(
        ("id", _L), ("order_number", _S), ("user_id", _L), ("customer_name", _S),
        ("customer_email", _S), ("customer_phone", _S), ("customer_country", _S),
        ("subtotal_sar", MONEY), ("discount_sar", MONEY), ("vat_rate", RATE),
        ("vat_amount_sar", MONEY), ("total_sar", MONEY), ("coupon_code", _S),
        ("coupon_discount", MONEY), ("status", _S), ("invoice_number", _S), ("ip_address", _S),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "order_items": _struct(
        ("id", _L), ("order_id", _L), ("product_id", _L), ("product_name", _S),
        ("product_sku", _S), ("quantity", _I), ("unit_price_sar", MONEY),
        ("total_price_sar", MONEY), ("license_key_id", _L), ("license_sent", _B),
        ("license_sent_at", _TS),
    ),
    "license_keys": _struct(
        ("id", _L), ("product_id", _L), ("key_value", _S), ("status", _S), ("source", _S),
        ("order_id", _L), ("sold_at", _TS), ("batch_id", _S), ("created_at", _TS),
    ),
    "payments": _struct(
        ("id", _L), ("order_id", _L), ("provider", _S), ("provider_payment_id", _S),
        ("amount_sar", MONEY), ("payment_method", _S), ("status", _S), ("webhook_payload", _S),
        ("refund_id", _S), ("refund_reason", _S), ("refund_at", _TS), ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "payment_events": _struct(
        ("event_id", _L), ("received_at", _TS), ("channel", _S), ("body", _S), ("signature", _S),
    ),
    "carts": _struct(
        ("cart_id", _L), ("received_at", _TS), ("client_ip", _S), ("user_id", _L), ("body", _S),
    ),
    "email_logs": _struct(
        ("id", _L), ("order_id", _L), ("recipient", _S), ("subject", _S), ("type", _S),
        ("status", _S), ("error", _S), ("sent_at", _TS), ("created_at", _TS),
    ),
    "api_requests": _struct(
        ("request_id", _L), ("ts", _TS), ("client_ip", _S), ("user_id", _L), ("method", _S),
        ("path", _S), ("query", _S), ("status_code", _I), ("body", _S), ("user_agent", _S),
    ),
    "settings": _struct(("key_name", _S), ("value", _S), ("updated_at", _TS)),
    # Gateway answers to payment requests: the provider's payment id per order.
    "gateway_responses": _struct(("order_id", _L), ("provider_payment_id", _S), ("received_at", _TS)),
    # Rows from another shop system: a JSON object of column values for a row of the named table.
    "import_rows": _struct(("row_id", _L), ("staged_at", _TS), ("table_name", _S), ("body", _S)),
    # Key imports that were carried out: id is the request's id.
    "key_imports": _struct(("id", _L), ("added", _L), ("failed", _L)),
}

# Tables that only exist as committed changes, without a stored base.
LOGGED_ONLY = {"key_imports"}

# Columns each stored table promises to fill.
NOT_NULL: dict[str, list[str]] = {
    "categories": ["id", "name_ar", "slug"],
    "products": ["category_id", "id", "name_ar", "price_sar", "sku"],
    "coupons": ["code", "discount_value", "id"],
    "shop_users": ["email", "id", "name"],
    "shop_orders": ["customer_email", "customer_name", "id", "order_number", "subtotal_sar", "total_sar"],
    "order_items": ["id", "order_id", "product_id", "product_name", "total_price_sar", "unit_price_sar"],
    "license_keys": ["id", "key_value", "product_id"],
    "payments": ["amount_sar", "id", "order_id"],
    "email_logs": ["id", "recipient"],
}

# Enumerated columns and their allowed values (a null passes).
ENUMS: dict[str, dict[str, list[str]]] = {
    "shop_users": {"role": ["customer", "admin", "reseller"]},
    "products": {
        "duration_type": ["lifetime", "annual", "monthly"],
        "stock_mode": ["api", "manual", "unlimited"],
    },
    "license_keys": {
        "status": ["available", "sold", "failed"],
        "source": ["supplier", "manual", "import"],
    },
    "shop_orders": {
        "status": ["pending", "paid", "processing", "completed", "failed", "refunded", "cancelled"],
    },
    "payments": {"status": ["initiated", "paid", "failed", "refunded"]},
    "coupons": {"discount_type": ["percent", "fixed"]},
    "email_logs": {
        "type": ["order_confirmation", "license_delivery"],
        "status": ["sent", "failed", "pending"],
    },
}

# Unique columns besides the id, compared case-sensitively.
UNIQUE: dict[str, list[str]] = {
    "categories": ["id", "slug"],
    "products": ["id", "sku"],
    "coupons": ["id", "code"],
    "shop_users": ["id", "email"],
    "shop_orders": ["id", "order_number"],
    "order_items": ["id"],
    "license_keys": ["id"],
    "payments": ["id"],
    "email_logs": ["id"],
}

# Declared foreign keys: (child table, column, parent table). Other links
# (license_keys.order_id, order_items.license_key_id, email_logs.order_id)
# carry no constraint.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("products", "category_id", "categories"),
    ("license_keys", "product_id", "products"),
    ("shop_orders", "user_id", "shop_users"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "shop_orders"),
]

SHOP_TABLES = [
    "categories", "products", "coupons", "shop_users", "shop_orders", "order_items",
    "license_keys", "payments", "email_logs",
]

# Declared column defaults, applied only to columns a load omits ("now" is the load's as-of time).
NOW = "now"
DEFAULTS: dict[str, dict[str, object]] = {
    "shop_users": {"role": "customer", "is_active": True, "created_at": NOW},
    "categories": {"sort_order": 0, "is_active": True},
    "products": {
        "icon": "📦", "badge": "new", "duration_type": "lifetime", "stock_mode": "manual", "rating": 5.0,
        "review_count": 0, "is_active": True, "is_featured": False, "sort_order": 0, "created_at": NOW,
        "updated_at": NOW,
    },
    "license_keys": {"status": "available", "source": "manual", "created_at": NOW},
    "shop_orders": {
        "customer_country": "SA", "discount_sar": "0.00", "vat_rate": "15.00", "vat_amount_sar": "0.00",
        "coupon_discount": "0.00", "status": "pending", "created_at": NOW, "updated_at": NOW,
    },
    "order_items": {"quantity": 1, "license_sent": False},
    "payments": {"provider": "moyasar", "status": "initiated", "created_at": NOW, "updated_at": NOW},
    "coupons": {
        "discount_type": "percent", "max_uses": 1000, "used_count": 0, "min_order_sar": "0.00", "is_active": True,
        "created_at": NOW,
    },
    "settings": {"updated_at": NOW},
    "email_logs": {"status": "pending", "created_at": NOW},
}
