"""Declared schemas of the point-of-sale tables.

Every table is read with one of these schemas; nothing is inferred. Keys are
64-bit, money is exact decimal and timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

OPTIONS = T.StructType(
    [
        T.StructField("size", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("sweetness", T.StringType()),
        T.StructField("ice", T.StringType()),
        T.StructField("toppings", T.ArrayType(T.StringType())),
    ]
)

REQUEST_ITEM = T.StructType(
    [
        T.StructField("menu_item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _struct(columns: str) -> T.StructType:
    """A flat schema from "name TYPE, name TYPE" (flat types only)."""
    fields = []
    for part in columns.replace(",(", "(").split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip())))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "employees": _struct("id BIGINT, permission STRING, actions STRING, changes STRING"),
    "ingredients": _struct("id BIGINT, name STRING, unit STRING, availability BOOLEAN"),
    "inventory": _struct(
        "id BIGINT, ingredient_id BIGINT, quantity DECIMAL(12,3), threshold DECIMAL(12,3)"
    ),
    "menu_items": _struct("id BIGINT, name STRING, price DECIMAL(8,2), availability BOOLEAN"),
    "menu_item_ingredients": _struct("id BIGINT, menu_item_id BIGINT, ingredient_id BIGINT"),
    "pos_orders": _struct(
        "id BIGINT, order_time TIMESTAMP_NTZ, total_amount DECIMAL(10,2), cashier BIGINT,"
        " order_source STRING"
    ),
    "order_items": _struct(
        "id BIGINT, order_id BIGINT, quantity INT, price_charged DECIMAL(8,2), menu_item_id BIGINT"
    ),
    "order_payments": _struct(
        "order_id BIGINT, business_date DATE, method STRING, amount DECIMAL(12,2),"
        " created_at TIMESTAMP_NTZ"
    ),
    "order_voids": _struct(
        "order_id BIGINT, business_date DATE, voided_at TIMESTAMP_NTZ, manager_id BIGINT"
    ),
    "order_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("request_time", T.TimestampNTZType()),
            T.StructField("cashier_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("items", T.ArrayType(REQUEST_ITEM)),
            T.StructField("note", T.StringType()),
        ]
    ),
    "cart_events": T.StructType(
        [
            T.StructField("cart_id", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField("event_time", T.TimestampNTZType()),
            T.StructField("source", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("menu_item_id", T.LongType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("customization", OPTIONS),
            T.StructField("new_customization", OPTIONS),
        ]
    ),
    "manager_actions": _struct(
        "seq BIGINT, action_time TIMESTAMP_NTZ, manager_id BIGINT, kind STRING, target_id BIGINT,"
        " business_date DATE, name STRING, unit STRING, price DECIMAL(8,2),"
        " quantity DECIMAL(12,3), delta DECIMAL(12,3), threshold DECIMAL(12,3),"
        " availability BOOLEAN, ingredient_text STRING, permission STRING, actions STRING,"
        " changes STRING, signature STRING"
    ),
}

# The register's stored state: one row per closed (or once closed) business date,
# and the archive of every close.
_MEASURES = (
    "sales DECIMAL(12,2), returns_amount DECIMAL(12,2), returns_count BIGINT, voids BIGINT,"
    " discards BIGINT, cash_payments DECIMAL(12,2), card_payments DECIMAL(12,2),"
    " other_payments DECIMAL(12,2), tax DECIMAL(12,2), total_cash DECIMAL(12,2),"
    " discounts DECIMAL(12,2), service_charges DECIMAL(12,2)"
)
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "report_daily_totals": _struct(
        "business_date DATE, " + _MEASURES + ", z_generated BOOLEAN,"
        " z_generated_at TIMESTAMP_NTZ, z_signature STRING"
    ),
    "z_report_archive": _struct(
        "id BIGINT, business_date DATE, generated_at TIMESTAMP_NTZ, signature STRING, " + _MEASURES
    ),
}

# Tables that grow with the business, with the column that names their month when
# they are written partitioned.
FACT_TIME_COLUMNS: dict[str, str] = {
    "pos_orders": "order_time",
    "order_payments": "business_date",
    "order_voids": "business_date",
    "order_requests": "received_at",
    "cart_events": "event_time",
    "manager_actions": "action_time",
}

# Catalogue tables: a fixed size whatever the volume of sales.
CATALOGUE_TABLES = ("employees", "ingredients", "inventory", "menu_items", "menu_item_ingredients")

BASE_TABLES = tuple(SCHEMAS)
