"""The figures behind the reports, kept current from one run to the next.

Sales and popularity are sums over order lines per product, and spend is a sum
over orders per customer.  Those sums are stored.  A later run adds the sums of
new rows, takes off those of rows that changed or went, and never reads the
history again.  What can change without a sale (a product's category, a soft
delete, a department's name) is looked up when the figures are drawn from the
sums, so it needs no correction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.money import line_amount
from storeline.functions.text import ci
from storeline.operators.dims import active_product_departments
from storeline.operators.rows import active_rows, distinct_lines
from storeline.operators.sizes import stored
from storeline.plans.refresh import BATCHES, refresh_store
from storeline.session import new_work_dir
from storeline.sources.store import Store, read_table

FIGURE = "decimal(31,2)"
_LINE_SUMS = {"lines": "bigint", "units": "bigint", "amount": FIGURE}
_ORDER_SUMS = {"orders": "bigint", "spent": FIGURE}


@dataclass
class Sums:
    """Per product the lines, units and amount sold; per customer the live orders and their stored totals."""

    products: DataFrame
    customers: DataFrame

    def store(self, folder: str) -> "Sums":
        return Sums(stored(self.products, f"{folder}/products"), stored(self.customers, f"{folder}/customers"))


def _summed(rows: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    return rows.groupBy(key).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])


def sums_of(order_line: DataFrame, purchase: DataFrame) -> Sums:
    """The sums over some lines and orders; re-delivered lines count once, soft-deleted orders not at all."""
    lines = distinct_lines(order_line, "product_id", "quantity", "unit_price").select(
        "product_id", F.lit(1).alias("lines"), F.col("quantity").alias("units"), line_amount().alias("amount"))
    orders = active_rows(purchase).select("customer_id", F.lit(1).alias("orders"), F.col("total_price").alias("spent"))
    return Sums(_summed(lines, "product_id", _LINE_SUMS), _summed(orders, "customer_id", _ORDER_SUMS))


def adjusted(before: Sums, added: Sums, removed: Sums | None = None) -> Sums:
    """``before`` with the sums of new rows and without those of rows that are gone or had other values."""
    def adjust(name: str, key: str, sums: dict[str, str]) -> DataFrame:
        rows = getattr(before, name).unionByName(getattr(added, name))
        if removed is not None:
            rows = rows.unionByName(getattr(removed, name).select(key, *[(-F.col(c)).alias(c) for c in sums]))
        return _summed(rows, key, sums)
    return Sums(adjust("products", "product_id", _LINE_SUMS), adjust("customers", "customer_id", _ORDER_SUMS))


def report_figures(store: Store, sums: Sums) -> DataFrame:
    """report, subject_id and value: every figure of the three reports that is not NULL.

    A department's figure stands under the smallest id of all departments that share its name.
    """
    name = ci("department_name").alias("name")
    names = store.department.select("department_id", name).join(
        store.department.groupBy(name).agg(F.min("department_id").alias("subject_id")), "name").select("department_id", "subject_id")
    sales = (active_product_departments(store.product, store.category, store.department)
             .join(sums.products.where("lines > 0"), "product_id").join(names, "department_id")
             .groupBy("subject_id").agg(F.sum("amount").cast(FIGURE).alias("value")))
    units = (active_rows(store.product).select("product_id").join(sums.products, "product_id", "left")
             .select(F.col("product_id").alias("subject_id"), F.coalesce("units", F.lit(0)).cast(FIGURE).alias("value")))
    spent = (store.shopper.select("customer_id").join(sums.customers.where("orders > 0"), "customer_id")
             .select(F.col("customer_id").alias("subject_id"), F.col("spent").alias("value")))
    figures = {"sales_by_department": sales, "popular_products": units, "customer_orders": spent}
    parts = [rows.select(F.lit(report).alias("report"), "subject_id", "value") for report, rows in figures.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def figure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """report, subject_id, old_value and new_value of the figures that differ; NULL where there is none."""
    return (before.withColumnRenamed("value", "old_value")
            .join(after.withColumnRenamed("value", "new_value"), ["report", "subject_id"], "full")
            .where("NOT (old_value <=> new_value)").select("report", "subject_id", "old_value", "new_value"))


def report_changes(spark: SparkSession, store_dir: str, batches: dict[str, DataFrame], out_dir: str,
                   sums: Sums | None = None) -> tuple[DataFrame, Sums]:
    """Refresh the store with ``batches``; (the report figures that this changed, the sums to start the next run from).

    ``sums`` are those that the run before returned; without them the history is read once.
    """
    run = refresh_store(spark, store_dir, batches, out_dir)
    before = sums or sums_of(run.before.order_line, run.before.purchase).store(f"{out_dir}/sums_before")
    after = adjusted(before, sums_of(run.new_rows["order_line"], run.new_rows["purchase"])).store(f"{out_dir}/sums")
    figures = stored(report_figures(run.after, after), f"{out_dir}/figures")
    return figure_changes(report_figures(run.before, before), figures), after


def report_changes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply the batches waiting at ``store_dir`` and save the reports' new figures; every figure that changed."""
    batches = {name: read_table(spark, store_dir, name) for name in BATCHES}
    return report_changes(spark, store_dir, batches, new_work_dir(spark, "report_changes"))[0]
