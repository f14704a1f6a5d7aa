"""The store's reports: sales by department, popular products, customer orders, customer retention.

Each report is a pure function of the store; :func:`generate_report` picks one
by name and exports it as a timestamped CSV file.

Counting rules shared by the reports:

* an order line counts once per ``order_item_id`` (re-delivered copies are
  dropped);
* sales and popularity ignore the order header, so lines of soft-deleted or
  absent orders still count, while lines of soft-deleted products do not;
* department names are grouped ignoring case and accents, so namesake
  departments merge into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.money import customer_name, line_amount, zero_if_null
from storeline.operators.dims import active_product_departments, join_dimension, regroup_by_department_name
from storeline.operators.rows import active_rows, distinct_lines
from storeline.session import new_work_dir, work_root
from storeline.sources.export import export_csv
from storeline.sources.store import Store, read_store

REPORT_SCHEMAS = {
    "sales_by_department": "department_name STRING, total_sales DECIMAL(31,2)",
    "popular_products": "product_name STRING, price DECIMAL(10,2), total_ordered BIGINT",
    "customer_orders": "customer_name STRING, number_of_orders BIGINT, total_spent DECIMAL(20,2)",
    "customer_retention": "cohort_month DATE, months_since INT, customers BIGINT, revenue DECIMAL(20,2)",
}


def sales_by_department(store: Store) -> DataFrame:
    """department_name, total_sales = Σ quantity × unit_price over counted lines.

    Plan: join the lines to the narrow product -> department mapping (a
    broadcast when its checked size allows), drop re-delivered copies with one
    shuffle of three narrow columns, sum per department_id with map-side
    partial aggregation (so a hot product or department costs nothing extra),
    and only then merge namesake departments on the tiny per-department result.
    """
    mapping = active_product_departments(store.product, store.category, store.department)
    lines = join_dimension(store.order_line.select("order_item_id", "product_id", line_amount().alias("amount")),
                           mapping.select("product_id", "department_id"), "product_id").dropDuplicates(["order_item_id"])
    per_department = lines.groupBy("department_id").agg(F.sum("amount").alias("total_sales"))
    return regroup_by_department_name(per_department, store.department,
                                      {"total_sales": "decimal(31,2)"})


def units_per_product(order_line: DataFrame) -> DataFrame:
    """product_id, units: quantity summed over distinct lines (partial aggregation first)."""
    return (distinct_lines(order_line, "product_id", "quantity")
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))


def popular_products(store: Store, ordered: bool = True) -> DataFrame:
    """product_name, price, total_ordered for every live product, unsold ones with 0.

    Lines are aggregated per product before the join (product_id is the
    product's key, so this equals the join-then-group formulation), which turns
    the fact-to-dimension join into a dimension-to-dimension join.  Ordered by
    total_ordered descending, then product_id.
    """
    units = units_per_product(store.order_line)
    joined = (active_rows(store.product).select("product_id", "product_name", "price")
              .join(units, "product_id", "left")
              .withColumn("total_ordered", zero_if_null("units").cast("bigint")))
    if ordered:
        joined = joined.orderBy(F.desc("total_ordered"), F.asc("product_id"))
    return joined.select("product_name", "price", "total_ordered")


def customer_orders(store: Store, ordered: bool = True) -> DataFrame:
    """customer_name, number_of_orders, total_spent per shopper.

    Same result as left-joining shoppers to orders and keeping rows whose order
    is live or absent: a shopper with no orders shows 0 and NULL, a shopper
    whose orders are all soft-deleted disappears.  Orders are first reduced to
    one row per customer (partial aggregation absorbs a hot customer), then
    joined to shoppers key-to-key.  total_spent is the stored header total,
    never recomputed from lines.
    """
    per_customer = (store.purchase
                    .groupBy("customer_id")
                    # order_id is the purchase key, so counting live rows counts
                    # distinct live orders without a separate distinct stage.
                    .agg(F.count(F.when(~F.col("is_deleted"), F.col("order_id")))
                         .alias("number_of_orders"),
                         F.sum(F.when(~F.col("is_deleted"), F.col("total_price"))).alias("total_spent"),
                         F.count(F.lit(1)).alias("_orders")))
    joined = (store.shopper.select("customer_id", "first_name", "last_name")
              .join(per_customer, "customer_id", "left")
              .where(F.col("_orders").isNull() | (F.col("number_of_orders") > 0))
              .select("customer_id",
                      customer_name().alias("customer_name"),
                      zero_if_null("number_of_orders").cast("bigint").alias("number_of_orders"),
                      F.col("total_spent").cast("decimal(20,2)").alias("total_spent")))
    if ordered:
        joined = joined.orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id"))
    return joined.select("customer_name", "number_of_orders", "total_spent")


def customer_retention(store: Store) -> DataFrame:
    """cohort_month, months_since, customers, revenue over live orders of existing shoppers.

    A customer's cohort is the month of their first order.  Orders are reduced to
    one row per customer and month first, so the window over a customer holds
    no more rows than months.
    """
    month = F.trunc("order_date", "month")
    per_month = (active_rows(store.purchase).groupBy("customer_id", month.alias("month"))
                 .agg(F.sum("total_price").alias("spent"))
                 .join(store.shopper.select("customer_id"), "customer_id", "left_semi"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (per_month.withColumn("cohort_month", cohort)
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("spent").cast("decimal(20,2)").alias("revenue"))
            .orderBy("cohort_month", "months_since"))


REPORTS = {
    "sales_by_department": sales_by_department,
    "popular_products": popular_products,
    "customer_orders": customer_orders,
    "customer_retention": customer_retention,
}


def run_report(store: Store, report_type: str) -> DataFrame:
    """The named report; an unknown name raises ValueError."""
    try:
        build = REPORTS[report_type]
    except KeyError:
        raise ValueError(f"unknown report {report_type!r}; expected one of {sorted(REPORTS)}") from None
    return build(store)


def generate_report(spark: SparkSession, store_dir: str, report_type: str,
                    export_dir: str | None = None, now: dt.datetime | None = None,
                    single_file: bool = False) -> tuple[DataFrame, str]:
    """Run one report by name over the store at ``store_dir`` and export it as CSV.

    The report is computed once and checkpointed in the shared checkpoint
    folder (which keeps its row order); the export and the returned DataFrame
    both read the stored rows.  ``single_file`` exports one CSV file.  Returns the report and the exported path.
    """
    build = run_report(read_store(spark, store_dir), report_type)
    work_root(spark)
    report = build.checkpoint(eager=True)
    out_dir = export_dir or new_work_dir(spark, "exports")
    return report, export_csv(report, report_type, out_dir, now, single_file=single_file)


def sales_by_department_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Department sales, exported as sales_by_department_<timestamp>.csv."""
    return generate_report(spark, store_dir, "sales_by_department")[0]


def popular_products_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units per live product, most ordered first, exported as popular_products_<timestamp>.csv."""
    return generate_report(spark, store_dir, "popular_products")[0]


def customer_orders_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live orders and stored spend per shopper, exported as customer_orders_<timestamp>.csv."""
    return generate_report(spark, store_dir, "customer_orders")[0]


def customer_retention_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Monthly cohorts and their later orders, exported as one file customer_retention_<timestamp>.csv."""
    return generate_report(spark, store_dir, "customer_retention", single_file=True)[0]


def generate_default_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The report entry point with its default choice, the department sales report."""
    return generate_report(spark, store_dir, "sales_by_department")[0]


# Reference SQL (DuckDB) stating each report over the store tables.
# ci(x) there is lower(strip_accents(replace(x, '’', ''''))).
SALES_BY_DEPARTMENT_SQL = """
SELECT min(d.department_name) AS department_name,
       CAST(sum(CAST(l.quantity AS DECIMAL(38,0)) * l.unit_price) AS DECIMAL(31,2)) AS total_sales
FROM (SELECT DISTINCT * FROM order_line) l
JOIN product p ON l.product_id = p.product_id
JOIN category c ON p.category_id = c.category_id
JOIN department d ON c.department_id = d.department_id
WHERE NOT p.is_deleted
GROUP BY lower(strip_accents(replace(d.department_name, '’', '''')))
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS m, total_price FROM purchase
           WHERE NOT is_deleted AND customer_id IN (SELECT customer_id FROM shopper)),
c AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY customer_id)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM o JOIN c USING (customer_id) GROUP BY 1, 2 ORDER BY 1, 2
"""
