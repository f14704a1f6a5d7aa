"""Column functions over amounts and names; all exact, none floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity × unit_price as an exact decimal: INT × DECIMAL(10,2) is DECIMAL(21,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def customer_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First and last name joined by one space; NULL when either is NULL (unlike concat_ws)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)
