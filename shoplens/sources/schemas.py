"""Declared schemas and integrity rules of the shop database.

The shop stores four tables (customers, products, orders, order lines); the
raw exports carry the ``shop_`` prefix.  Change batches arrive in the
``incoming_*`` tables, ``stock_adjustments`` and ``customer_signups``; the
product listing export is ``product_listings``, every field as text.

Everything a rule needs (keys, required columns, widths, value ranges, the
status domain, defaults, references) is data here, so that the quality jobs
and the validated-change jobs check exactly the same rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
    ("city", STR), ("state", STR), ("join_date", DATE), ("is_premium", BOOL),
)
PRODUCTS = _struct(
    ("product_id", LONG), ("product_name", STR), ("category", STR), ("brand", STR),
    ("unit_price", PRICE), ("stock_qty", INT),
)
ORDERS = _struct(
    ("order_id", LONG), ("customer_id", LONG), ("order_date", DATE), ("status", STR),
    ("total_amount", TOTAL),
)
ORDER_ITEMS = _struct(
    ("item_id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT),
    ("unit_price", PRICE), ("discount_pct", DISCOUNT),
)
LISTINGS = _struct(
    ("line_no", LONG), ("product_id", STR), ("title", STR), ("brand", STR), ("category", STR),
    ("initial_price", STR), ("final_price", STR), ("currency", STR), ("rating", STR),
    ("reviews_count", STR), ("seller", STR),
)
INCOMING_ORDERS = _struct(
    ("order_id", LONG), ("batch_id", LONG), ("customer_id", LONG), ("order_date", DATE),
    ("status", STR), ("total_amount", TOTAL), ("received_at", TS),
)
INCOMING_ORDER_ITEMS = _struct(
    ("item_id", LONG), ("batch_id", LONG), ("order_id", LONG), ("product_id", LONG),
    ("quantity", INT), ("unit_price", PRICE), ("discount_pct", DISCOUNT), ("received_at", TS),
)
STOCK_ADJUSTMENTS = _struct(
    ("batch_id", LONG), ("product_id", LONG), ("qty_change", INT), ("received_at", TS),
)
CUSTOMER_SIGNUPS = T.StructType(
    list(CUSTOMERS.fields) + [T.StructField("batch_id", LONG), T.StructField("received_at", TS)]
)

# Stored table name -> declared schema.
SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "product_listings": LISTINGS,
    "incoming_orders": INCOMING_ORDERS,
    "incoming_order_items": INCOMING_ORDER_ITEMS,
    "stock_adjustments": STOCK_ADJUSTMENTS,
    "customer_signups": CUSTOMER_SIGNUPS,
}

# Names the typed tables get when loaded into a namespace.
NAMESPACE_NAMES = {
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_orders": "orders",
    "shop_order_items": "order_items",
}

# ---------------------------------------------------------------- rules
# Primary key of each shop table.
PRIMARY_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_items": "item_id",
}

# Columns declared NOT NULL (besides the key).
REQUIRED = {
    "shop_customers": ["first_name", "last_name", "email", "city", "state", "join_date"],
    "shop_products": ["product_name", "category", "brand", "unit_price", "stock_qty"],
    "shop_orders": ["customer_id", "order_date", "status", "total_amount"],
    "shop_order_items": ["order_id", "product_id", "quantity", "unit_price"],
}

# Declared text widths, in characters.
WIDTHS = {
    "shop_customers": {"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50},
    "shop_products": {"product_name": 100, "category": 50, "brand": 50},
    "shop_orders": {"status": 20},
}

# Value ranges as (column, lower, lower_inclusive, upper, upper_inclusive);
# None means unbounded.  Only a definite FALSE violates, NULL passes.
RANGES = {
    "shop_products": [("unit_price", 0, False, None, False), ("stock_qty", 0, True, None, False)],
    "shop_orders": [("total_amount", 0, True, None, False)],
    "shop_order_items": [
        ("quantity", 0, False, None, False),
        ("unit_price", 0, False, None, False),
        ("discount_pct", 0, True, 100, True),
    ],
}

# Allowed order statuses, compared byte for byte.
ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]

# Column defaults used when a value is omitted.
DEFAULTS = {
    "shop_customers": {"is_premium": False},
    "shop_products": {"stock_qty": 0},
    "shop_orders": {"status": "Pending"},
    "shop_order_items": {"discount_pct": 0},
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
]
