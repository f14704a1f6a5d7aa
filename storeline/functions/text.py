"""Column functions over text: comparison keys, typed-in number parsing, e-mail shape.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store text compares ignoring case and accents with spaces significant.
COLLATION = "UNICODE_CI_AI"

# A plain signed decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A plain signed integer.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# One non-empty local part, a single '@', a dotted domain, no white space.
EMAIL_SHAPE = r"^[^@\s\p{Z}]+@[^@\s\p{Z}.][^@\s\p{Z}]*\.[^@\s\p{Z}]*[^@\s\p{Z}.]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under the store's case- and accent-insensitive collation.

    Grouping, joining or de-duplicating on this column merges 'GARDEN' with
    'garden' and 'Men’s' with "men's", but keeps 'Garden ' apart.
    """
    return F.collate(_col(c), COLLATION)


def plain(c: Column | str) -> Column:
    """Back to the default binary collation, for output columns."""
    return F.collate(_col(c), "UTF8_BINARY")


def char_length(c: Column | str) -> Column:
    """Length in characters (not bytes), spaces counted."""
    return F.char_length(_col(c))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Typed-in text -> DECIMAL(precision, scale), or NULL when it is not one.

    The text is trimmed of spaces, must be a plain signed decimal number, and is
    rounded half away from zero to ``scale`` places; values that then overflow
    the type give NULL.  '1.005' gives 1.01; '1,299.00', 'abc' and '' give NULL.
    """
    s = F.trim(_col(c))
    # One cast rounds the exact text once (HALF_UP) and gives NULL on overflow.
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(f"DECIMAL({precision},{scale})"))


def parse_int(c: Column | str) -> Column:
    """Typed-in text -> 32-bit INT, or NULL.  '1.5', '' and '99999999999' give NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("INT"))


def parse_bigint(c: Column | str) -> Column:
    """Typed-in text -> 64-bit BIGINT, or NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("BIGINT"))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_well_formed_email(c: Column | str) -> Column:
    """True when the address has the shape local@domain.tld with no white space."""
    c = _col(c)
    return F.coalesce(c.rlike(EMAIL_SHAPE), F.lit(False))


def normalized_action(c: Column | str) -> Column:
    """'  Add', 'UPDATE' -> 'add', 'update'."""
    return F.lower(F.trim(_col(c)))
