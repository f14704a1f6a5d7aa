"""Declared schemas of the store tables and the raw batches it receives.

The store keeps seven tables.  Every key is a 64-bit integer, money is
DECIMAL(10,2) and never floating point, and only ``product.description`` may
be NULL.  Product edits, sign-ups and order submissions arrive as typed-in text
and are validated before they touch the store; changes to orders arrive as a log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
FLAG = T.BooleanType()
TIME = T.TimestampNTZType()


def _struct(*columns: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in columns])


# Table name -> declared schema of the stored table.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "department": _struct(("department_id", ID), ("department_name", TEXT)),
    "category": _struct(("category_id", ID), ("category_name", TEXT), ("department_id", ID)),
    "product": _struct(("product_id", ID), ("product_name", TEXT), ("description", TEXT),
                       ("price", MONEY), ("stock_quantity", INT), ("category_id", ID),
                       ("is_deleted", FLAG)),
    "shopper": _struct(("customer_id", ID), ("first_name", TEXT), ("last_name", TEXT),
                       ("email", TEXT), ("password_hash", TEXT)),
    "staff": _struct(("employee_id", ID), ("first_name", TEXT), ("last_name", TEXT),
                     ("email", TEXT), ("password_hash", TEXT), ("role", TEXT)),
    "purchase": _struct(("order_id", ID), ("customer_id", ID), ("order_date", TIME),
                        ("total_price", MONEY), ("is_deleted", FLAG)),
    "order_line": _struct(("order_item_id", ID), ("order_id", ID), ("product_id", ID),
                          ("quantity", INT), ("unit_price", MONEY)),
}

# One line of an order submission.
REQUEST_LINE = _struct(("product_id", ID), ("quantity", INT), ("unit_price", MONEY))

# Raw batches: product edits as typed, account sign-ups, order submissions and the log of order changes.
BATCH_SCHEMAS: dict[str, T.StructType] = {
    "product_change": _struct(("seq", ID), ("action", TEXT), ("product_id", ID),
                              ("product_name", TEXT), ("description", TEXT), ("price", TEXT),
                              ("stock_quantity", TEXT), ("category_id", TEXT), ("changed_at", TIME)),
    "signup": _struct(("seq", ID), ("account_type", TEXT), ("first_name", TEXT), ("last_name", TEXT),
                      ("email", TEXT), ("password_hash", TEXT), ("role", TEXT), ("submitted_at", TIME)),
    "order_request": _struct(("order_ref", ID), ("seq", ID), ("customer_id", ID), ("order_date", TIME),
                             ("total_price", MONEY), ("submitted_at", TIME),
                             ("lines", T.ArrayType(REQUEST_LINE, True))),
    "order_change": _struct(("seq", ID), ("order_id", ID), ("action", TEXT), ("order_item_id", ID),
                            ("old_quantity", INT), ("new_quantity", INT), ("changed_at", TIME)),
}

ALL_SCHEMAS = {**STORE_SCHEMAS, **BATCH_SCHEMAS}

# Parents before children: the order in which a multi-table batch is loaded.
LOAD_ORDER = ["department", "category", "product", "shopper", "staff", "purchase", "order_line"]

# Primary key (first column) of every stored table.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in STORE_SCHEMAS.items()}

# Declared maximum lengths in characters of the bounded text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "department": {"department_name": 100},
    "category": {"category_name": 100},
    "product": {"product_name": 150},
    "shopper": {"first_name": 100, "last_name": 100, "email": 255, "password_hash": 255},
    "staff": {"first_name": 100, "last_name": 100, "email": 255, "password_hash": 255, "role": 50},
}

# The only column of the store that may hold NULL.
NULLABLE_COLUMNS = {("product", "description")}


def required_columns(table: str) -> list[str]:
    return [f.name for f in STORE_SCHEMAS[table].fields if (table, f.name) not in NULLABLE_COLUMNS]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# The five declared references (all ON UPDATE CASCADE ON DELETE RESTRICT).
FOREIGN_KEYS = [
    ForeignKey("category", "department_id", "department", "department_id"),
    ForeignKey("product", "category_id", "category", "category_id"),
    ForeignKey("purchase", "customer_id", "shopper", "customer_id"),
    ForeignKey("order_line", "order_id", "purchase", "order_id"),
    ForeignKey("order_line", "product_id", "product", "product_id"),
]

# Columns filled by the store when an insert omits them.
DEFAULTS = {
    "product": {"stock_quantity": 0, "is_deleted": False},
    "purchase": {"total_price": "0.00", "is_deleted": False},
}

# Staff roles offered by the registration form.
OFFERED_ROLES = ["sales", "manager", "admin"]
