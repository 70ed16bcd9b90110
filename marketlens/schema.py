"""Declared schemas of the marketplace tables and the rules each one carries.

The rules are data: the integrity jobs, the loader and the table reset all read
them from here, so a new rule is one line in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_MAX = "99999999.99"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "members": _struct(
        ("customer_id", L), ("customer_email", S), ("first_name", S), ("last_name", S),
        ("customer_address", S), ("birth_date", D), ("customer_phone", S), ("is_seller", B),
        ("created_at", TS), ("updated_at", TS)),
    "categories": _struct(
        ("category_id", L), ("category_name", S), ("parent_id", L), ("created_at", TS)),
    "products": _struct(
        ("product_id", L), ("product_name", S), ("product_description", S), ("category_id", L),
        ("product_brand", S), ("product_model", S), ("created_at", TS)),
    "posts": _struct(
        ("post_id", L), ("product_id", L), ("seller_id", L), ("post_price", MONEY),
        ("post_status", S), ("created_at", TS), ("updated_at", TS)),
    "purchases": _struct(
        ("sale_id", L), ("buyer_id", L), ("post_id", L), ("quantity", I), ("unit_price", MONEY),
        ("sale_date", D), ("sale_status", S)),
    "item_history": _struct(
        ("post_id", L), ("snapshot_date", D), ("post_price", MONEY), ("post_status", S),
        ("recorded_at", TS)),
    "payment_methods": _struct(
        ("payment_method_id", L), ("customer_id", L), ("payment_type", S), ("payment_token", S),
        ("created_at", TS), ("updated_at", TS)),
    "payments": _struct(
        ("transaction_id", L), ("sale_id", L), ("payment_method_id", L),
        ("transaction_amount", MONEY), ("transaction_status", S), ("transaction_date", TS)),
    "carriers": _struct(
        ("carrier_id", L), ("carrier_name", S), ("service_type", S), ("shipping_cost", MONEY),
        ("estimated_delivery_days", I)),
    "shipments": _struct(
        ("tracking_id", L), ("sale_id", L), ("carrier_id", L), ("tracking_number", S),
        ("delivery_status", S), ("shipping_date", D), ("estimated_delivery", D),
        ("actual_delivery", D), ("created_at", TS), ("updated_at", TS)),
    "api_responses": _struct(
        ("response_id", L), ("run_stamp", S), ("endpoint", S), ("request_url", S), ("term", S),
        ("page_offset", I), ("item_id", S), ("status", I), ("body", S), ("fetched_at", TS)),
    "indicator_lines": _struct(("file_name", S), ("line_no", I), ("line", S)),
}

MARKETPLACE_TABLES = [
    "members", "categories", "products", "posts", "purchases", "item_history",
    "payment_methods", "payments", "carriers", "shipments",
]

# Primary key columns of each table.
PRIMARY_KEYS: dict[str, list[str]] = {
    "members": ["customer_id"],
    "categories": ["category_id"],
    "products": ["product_id"],
    "posts": ["post_id"],
    "purchases": ["sale_id"],
    "item_history": ["post_id", "snapshot_date"],
    "payment_methods": ["payment_method_id"],
    "payments": ["transaction_id"],
    "carriers": ["carrier_id"],
    "shipments": ["tracking_id"],
}

# Columns declared NOT NULL without a default.
REQUIRED: dict[str, list[str]] = {
    "members": ["customer_email", "first_name", "last_name"],
    "categories": ["category_name"],
    "products": ["product_name", "category_id"],
    "posts": ["product_id", "seller_id", "post_price", "post_status"],
    "purchases": ["buyer_id", "post_id", "quantity", "unit_price", "sale_status"],
    "item_history": ["post_id", "snapshot_date", "post_price", "post_status"],
    "payment_methods": ["customer_id", "payment_type", "payment_token"],
    "payments": ["sale_id", "payment_method_id", "transaction_amount", "transaction_status"],
    "carriers": ["carrier_name", "service_type", "shipping_cost", "estimated_delivery_days"],
    "shipments": ["sale_id", "carrier_id", "tracking_number", "delivery_status"],
}

# Text columns declared unique (compared ignoring case, accents and outer space).
UNIQUE: dict[str, list[str]] = {
    "members": ["customer_email"],
    "categories": ["category_name"],
    "carriers": ["carrier_name"],
    "shipments": ["tracking_number"],
}

# Columns that must be greater than zero.
POSITIVE: dict[str, list[str]] = {
    "posts": ["post_price"],
    "purchases": ["quantity", "unit_price"],
}

# Enumerated columns and their domains, as declared.
ENUMS: dict[str, dict[str, list[str]]] = {
    "posts": {"post_status": ["active", "inactive"]},
    "item_history": {"post_status": ["active", "inactive"]},
    "purchases": {"sale_status": ["pending", "completed", "cancelled", "refunded"]},
    "payment_methods": {"payment_type": ["credit_card", "debit_card", "mercado_pago", "bank_transfer"]},
    "payments": {"transaction_status": ["pending", "completed", "failed", "refunded"]},
    "shipments": {"delivery_status": ["processing", "shipped", "in_transit", "delivered", "delayed"]},
}

# Declared maximum text lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "members": {"customer_email": 255, "first_name": 100, "last_name": 100, "customer_phone": 20},
    "categories": {"category_name": 255},
    "products": {"product_name": 255, "product_brand": 100, "product_model": 100},
    "payment_methods": {"payment_token": 255},
    "carriers": {"carrier_name": 255, "service_type": 100},
    "shipments": {"tracking_number": 255},
}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("categories", "parent_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("posts", "product_id", "products", "product_id"),
    ("posts", "seller_id", "members", "customer_id"),
    ("purchases", "buyer_id", "members", "customer_id"),
    ("purchases", "post_id", "posts", "post_id"),
    ("item_history", "post_id", "posts", "post_id"),
    ("payment_methods", "customer_id", "members", "customer_id"),
    ("payments", "sale_id", "purchases", "sale_id"),
    ("payments", "payment_method_id", "payment_methods", "payment_method_id"),
    ("shipments", "sale_id", "purchases", "sale_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id"),
]

# Stored columns the tables declare beyond the exported ones: (table, column, type, after).
STORED_COLUMNS: list[tuple[str, str, T.DataType, str]] = [
    ("purchases", "sale_total", MONEY, "unit_price"),
    ("categories", "hierarchy_path", S, "parent_id"),
]

# Column defaults applied on load: "false", "today" (load date) or "now" (load time).
DEFAULTS: dict[str, dict[str, str]] = {
    "members": {"is_seller": "false", "created_at": "now", "updated_at": "now"},
    "categories": {"created_at": "now"},
    "products": {"created_at": "now"},
    "posts": {"created_at": "now", "updated_at": "now"},
    "purchases": {"sale_date": "today"},
    "item_history": {"recorded_at": "now"},
    "payment_methods": {"created_at": "now", "updated_at": "now"},
    "payments": {"transaction_date": "now"},
    "shipments": {"created_at": "now", "updated_at": "now"},
}
