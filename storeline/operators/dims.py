"""Joins of products to their category and department.

category and department are dimension tables, and product grows with the
catalog rather than with trade.  The joins are written as plain equi-joins:
the planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond it, so nothing here assumes a dimension fits in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import ci
from storeline.operators.rows import active_rows


def category_departments(category: DataFrame, department: DataFrame) -> DataFrame:
    """Categories whose department exists, with the department's name."""
    return category.join(department, "department_id", "inner")


def active_catalog(product: DataFrame, category: DataFrame, department: DataFrame) -> DataFrame:
    """Live products whose category and department exist, with both names."""
    return (active_rows(product)
            .join(category.select("category_id", "category_name", "department_id"), "category_id")
            .join(department.select("department_id", "department_name"), "department_id"))


def active_product_departments(product: DataFrame, category: DataFrame, department: DataFrame) -> DataFrame:
    """product_id -> department_id for live products with an existing category and department.

    The narrow mapping under every department-level sales figure.
    """
    return (active_rows(product).select("product_id", "category_id")
            .join(category.select("category_id", "department_id"), "category_id")
            .join(department.select("department_id"), "department_id")
            .select("product_id", "category_id", "department_id"))


def department_groups(department: DataFrame) -> DataFrame:
    """department_id -> its name group under the store collation.

    Department names are not unique ('GARDEN', 'Garden'); reports merge
    namesakes, so figures are aggregated by department_id first and only the
    small per-department result is re-grouped by name.
    """
    return department.select("department_id", "department_name",
                             ci("department_name").alias("department_key"))


def regroup_by_department_name(per_department: DataFrame, department: DataFrame,
                               sums: dict[str, str], extra_keys: list[str] | None = None) -> DataFrame:
    """Merge per-department_id figures into per-name-group figures.

    ``per_department`` holds department_id, ``extra_keys`` and the additive
    columns named in ``sums`` (column -> output SQL type; a second sum would
    otherwise widen the decimal again).  The output carries one spelling of the
    name (the smallest), the extra keys and the summed columns.
    """
    keys = ["department_key", *(extra_keys or [])]
    joined = per_department.join(department_groups(department), "department_id")
    return (joined.groupBy(*keys)
            .agg(F.min("department_name").alias("department_name"),
                 *[F.sum(c).cast(t).alias(c) for c, t in sums.items()])
            .select("department_name", *(extra_keys or []), *sums))


# Row bound under which a dimension is broadcast; settable per session.
BROADCAST_ROWS_CONF = "storeline.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 5_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only after checking its size.

    The dimension's rows are counted first (one job over the dimension alone).
    At or under the bound in ``storeline.broadcast.maxRows`` it is broadcast,
    so the fact side is never shuffled for the join; above it the join is a
    plain shuffle join, where adaptive execution splits skewed keys.  Without
    this check the planner, lacking statistics, can over-estimate a joined
    dimension and broadcast the fact side instead.
    """
    bound = int(fact.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    if dim.count() <= bound:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
