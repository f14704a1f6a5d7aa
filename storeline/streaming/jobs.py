"""Streaming versions of the store's jobs, on Structured Streaming.

Every job reads its feed with ``readStream`` from a landing path (a folder or
a glob of Parquet files, taken in arrival order), keeps its progress in a
checkpoint under ``out_dir`` and writes through a ``foreachBatch`` sink into
an :class:`~storeline.streaming.epochs.EpochLog`, so a stop at any point and
a restart give the same final result with nothing counted twice.

* Department sales: a stream-static join to the product mapping, Spark's
  streaming ``dropDuplicates`` on order_item_id (seen ids live in the
  checkpointed state store) and a streaming aggregation per department_id in
  complete mode; each batch records the new running totals.
* Requests per hour: event-time watermark of six hours on submitted_at,
  de-duplication of re-delivered copies within the watermark, and windowed
  counts per (hour, order_ref) in update mode.
* Early cancellations: a join of two streams within a day, with watermarks.
* Order placement: streaming ``dropDuplicates`` on seq and on order_ref, which
  tells first submissions from copies and retries.  Each micro-batch goes
  through the batch job and reads nothing that earlier ones wrote except the
  largest ids so far.
* Account registration and product changes re-run the batch job on each
  micro-batch against the state committed so far (e-mails accepted, current
  catalog), which the log keeps.

Timestamps are TIMESTAMP_NTZ in the store; watermarks need TIMESTAMP, so the
jobs read them in the session time zone (UTC in the recommended settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions.money import line_amount
from storeline.operators.dims import active_product_departments, join_dimension, regroup_by_department_name
from storeline.operators.ids import max_id
from storeline.plans.placing import place_orders
from storeline.plans.product_changes import PRODUCT_COLUMNS, apply_product_changes
from storeline.plans.registration import CUSTOMER_FIELDS, STAFF_FIELDS, register
from storeline.schema import ALL_SCHEMAS
from storeline.session import new_work_dir, work_root
from storeline.sources.store import read_table
from storeline.streaming.epochs import EpochLog


# Most files that one micro-batch takes: a backlog is worked off in few large batches.
FILES_PER_BATCH = 200


def _stream(spark: SparkSession, name: str, source: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(ALL_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _run(query_writer, out_dir: str) -> None:
    """Process everything available now, then stop; progress stays in the checkpoint."""
    q = (query_writer.option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _schema(ddl_pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl_pairs])


# Department sales ----------------------------------------------------------

DEPARTMENT_TOTALS = _schema([("department_id", T.LongType()), ("total_sales", T.DecimalType(31, 2))])


def sales_by_department_stream(spark: SparkSession, store_dir: str, source: str, out_dir: str,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep department sales current while order lines stream in; returns the latest totals."""
    log = EpochLog(spark, f"{out_dir}/log")
    mapping = active_product_departments(read_table(spark, store_dir, "product"),
                                         read_table(spark, store_dir, "category"),
                                         read_table(spark, store_dir, "department"))
    lines = join_dimension(_stream(spark, "order_line", source, files_per_batch)
                           .select("order_item_id", "product_id", line_amount().alias("amount")),
                           mapping.select("product_id", "department_id"), "product_id").dropDuplicates(["order_item_id"])
    totals = (lines.groupBy("department_id")
              .agg(F.sum("amount").cast("decimal(31,2)").alias("total_sales")))
    _run(totals.writeStream.outputMode("complete")
         .foreachBatch(lambda df, epoch: log.write(epoch, {"totals": df})), out_dir)
    return department_sales_result(spark, store_dir, out_dir)


def department_sales_result(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """department_name, total_sales from the newest committed running totals."""
    latest = EpochLog(spark, f"{out_dir}/log").latest("totals", DEPARTMENT_TOTALS)
    if latest is None:
        latest = spark.createDataFrame([], DEPARTMENT_TOTALS)
    return regroup_by_department_name(latest, read_table(spark, store_dir, "department"),
                                      {"total_sales": "decimal(31,2)"})


# Requests per hour ---------------------------------------------------------

HOURLY = _schema([("window_start", T.TimestampNTZType()), ("order_ref", T.LongType()), ("n", T.LongType())])


def order_requests_per_hour_stream(spark: SparkSession, source: str, out_dir: str,
                                   files_per_batch: int = FILES_PER_BATCH, lateness: str = "6 hours") -> DataFrame:
    """Submissions per hour of submitted_at, counting rows up to ``lateness`` late."""
    log = EpochLog(spark, f"{out_dir}/log")
    requests = (_stream(spark, "order_request", source, files_per_batch)
                .select("seq", "order_ref", F.col("submitted_at").cast("timestamp").alias("event_time"))
                .withWatermark("event_time", lateness)
                .dropDuplicatesWithinWatermark(["seq"]))
    per_ref = (requests.groupBy(F.window("event_time", "1 hour").alias("w"), "order_ref")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "order_ref", "n"))
    _run(per_ref.writeStream.outputMode("update")
         .foreachBatch(lambda df, epoch: log.write(epoch, {"per_ref": df})), out_dir)
    return requests_per_hour_result(spark, out_dir)


def requests_per_hour_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, requests, order_refs from the newest count of every (hour, order_ref)."""
    rows = EpochLog(spark, f"{out_dir}/log").read("per_ref", HOURLY)
    newest = (rows.groupBy("window_start", "order_ref")
              .agg(F.max_by("n", "epoch").alias("n")))
    return (newest.groupBy("window_start")
            .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("order_refs")))


# Order placement -----------------------------------------------------------

PLACED = _schema([("order_id", T.LongType()), ("order_ref", T.LongType()), ("seq", T.LongType()),
                  ("customer_id", T.LongType()), ("order_date", T.TimestampNTZType()),
                  ("total_price", T.DecimalType(10, 2)), ("line_count", T.IntegerType())])
PLACED_LINES = _schema([("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
                        ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(10, 2))])
ID_MAXIMA = _schema([("order_id", T.LongType()), ("order_item_id", T.LongType())])
REJECTED_ORDERS = _schema([("seq", T.LongType()), ("order_ref", T.LongType()), ("reason", T.StringType())])


def first_seen(requests: DataFrame) -> DataFrame:
    """``submission`` for every new seq of the stream ``requests``, and ``order_ref`` alone for every new order_ref.

    One streaming ``dropDuplicates`` keeps both kinds of keys in the checkpoint, so a
    restart goes on with them, and copies and references of earlier micro-batches
    are told without reading what those wrote.
    """
    submission = F.struct(*requests.columns)
    empty = F.lit(None).cast(requests.schema)
    rows = F.array(F.struct(F.lit(False).alias("is_ref"), F.col("seq").alias("key"), submission.alias("submission")),
                   F.struct(F.lit(True).alias("is_ref"), F.col("order_ref").alias("key"), empty.alias("submission")))
    return requests.select(F.explode(rows).alias("r")).select("r.*").dropDuplicates(["is_ref", "key"])


def flag_repeated_submissions(batch: DataFrame) -> DataFrame:
    """The submissions of a micro-batch of :func:`first_seen`; ``repeated`` if an earlier one had the same order_ref."""
    new = batch.where("is_ref").select(F.col("key").alias("_ref"), F.lit(False).alias("_repeated"))
    submissions = batch.where("NOT is_ref").select("submission.*")
    return (submissions.join(new, F.col("order_ref").eqNullSafe(F.col("_ref")), "left")
            .withColumn("repeated", F.coalesce("_repeated", F.lit(True))).drop("_ref", "_repeated"))


def place_orders_stream(spark: SparkSession, store_dir: str, source: str, out_dir: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Place submissions as they arrive, all or nothing each; returns every placed header."""
    log = EpochLog(spark, f"{out_dir}/log")
    shopper = read_table(spark, store_dir, "shopper")
    product = read_table(spark, store_dir, "product")
    purchase = read_table(spark, store_dir, "purchase")
    order_line = read_table(spark, store_dir, "order_line")
    start = (max_id(purchase, "order_id"), max_id(order_line, "order_item_id"))
    work_root(spark)

    def place_batch(batch: DataFrame, epoch: int) -> None:
        if log.is_committed(epoch):
            return
        # The state operators run once per micro-batch, whatever is done with their rows.
        batch = flag_repeated_submissions(batch.checkpoint(eager=True)).checkpoint(eager=True)
        before = log.of_epoch(epoch - 1, "ids", ID_MAXIMA)
        order_base, item_base = before.first() if before is not None else start
        result = place_orders(batch.where("NOT repeated").drop("repeated"), shopper, product, purchase, order_line,
                              order_base, item_base)
        headers = result.headers.checkpoint(eager=True)
        lines = result.order_line_rows().checkpoint(eager=True)
        retries = batch.where("repeated").select("seq", "order_ref", F.lit("retry").alias("reason"))
        maxima = spark.createDataFrame([(max(order_base, max_id(headers, "order_id")),
                                         max(item_base, max_id(lines, "order_item_id")))], ID_MAXIMA)
        log.write(epoch, {"placed": headers, "lines": lines, "ids": maxima,
                          "quarantine": result.rejected.unionByName(retries)})

    _run(first_seen(_stream(spark, "order_request", source, files_per_batch))
         .writeStream.outputMode("append").foreachBatch(place_batch), out_dir)
    return placed_orders_result(spark, out_dir)


def placed_orders_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochLog(spark, f"{out_dir}/log").read("placed", PLACED).select(
        "seq", "order_id", "order_ref", "customer_id", "order_date", "total_price", "line_count")


# Early cancellations -------------------------------------------------------

CANCELLED = _schema([("seq", T.LongType()), ("order_id", T.LongType()), ("customer_id", T.LongType()),
                     ("order_date", T.TimestampNTZType()), ("total_price", T.DecimalType(10, 2)),
                     ("deleted_at", T.TimestampNTZType())])


def early_cancellations_stream(spark: SparkSession, orders: str, changes: str, out_dir: str,
                               files_per_batch: int = FILES_PER_BATCH, orders_late: str = "22 days",
                               changes_late: str = "2 days") -> DataFrame:
    """Orders deleted within 24 hours of being placed, from a stream of orders and one of their changes.

    Either side of a match may come first: unmatched rows wait in the checkpointed
    state until the watermarks rule out a partner.  Orders may be back-dated by
    less than ``orders_late`` and changes logged late by less than ``changes_late``.
    """
    log = EpochLog(spark, f"{out_dir}/log")
    placed = (_stream(spark, "purchase", orders, files_per_batch)
              .select("order_id", "customer_id", "total_price", F.col("order_date").cast("timestamp").alias("placed_at"))
              .withWatermark("placed_at", orders_late))
    deletes = (_stream(spark, "order_change", changes, files_per_batch).where("action = 'delete'")
               .select("seq", F.col("order_id").alias("_order_id"), F.col("changed_at").cast("timestamp").alias("gone_at"))
               .withWatermark("gone_at", changes_late))
    early = placed.join(deletes, F.expr(
        "order_id = _order_id AND gone_at >= placed_at AND gone_at <= placed_at + INTERVAL 24 HOURS"))
    rows = early.select("seq", "order_id", "customer_id", F.col("placed_at").cast("timestamp_ntz").alias("order_date"),
                        "total_price", F.col("gone_at").cast("timestamp_ntz").alias("deleted_at"))
    _run(rows.writeStream.outputMode("append")
         .foreachBatch(lambda df, epoch: log.write(epoch, {"cancelled": df})), out_dir)
    return early_cancellations_result(spark, out_dir)


def early_cancellations_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every early cancellation found so far; later copies of a change count once."""
    return (EpochLog(spark, f"{out_dir}/log").read("cancelled", CANCELLED)
            .select(*CANCELLED.fieldNames()).dropDuplicates(["seq"]))


# Account registration ------------------------------------------------------

ACCEPTED_ACCOUNTS = _schema([("seq", T.LongType()), ("account_type", T.StringType()),
                             ("account_id", T.LongType()), ("first_name", T.StringType()),
                             ("last_name", T.StringType()), ("email", T.StringType()),
                             ("password_hash", T.StringType()), ("role", T.StringType())])
REJECTED_ACCOUNTS = _schema([("seq", T.LongType()), ("email", T.StringType()), ("reason", T.StringType())])


def register_accounts_stream(spark: SparkSession, store_dir: str, source: str, out_dir: str,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Register customer and employee sign-ups as they arrive; returns every accepted request."""
    log = EpochLog(spark, f"{out_dir}/log")
    shopper = read_table(spark, store_dir, "shopper")
    staff = read_table(spark, store_dir, "staff")

    def register_batch(batch: DataFrame, epoch: int) -> None:
        if log.is_committed(epoch):
            return
        accepted = log.read("accepted", ACCEPTED_ACCOUNTS)
        out, rejected = [], []
        for kind, table, key, fields in (("customer", shopper, "customer_id", CUSTOMER_FIELDS),
                                         ("employee", staff, "employee_id", STAFF_FIELDS)):
            # Only ids (to continue numbering) and e-mails (to refuse taken ones) are needed.
            earlier = (accepted.where(F.col("account_type") == kind)
                       .select(F.col("account_id").alias(key), "email"))
            accounts = table.select(key, "email").unionByName(earlier)
            result = register(batch.where(F.col("account_type") == kind), accounts, key, fields)
            role = F.col("role") if "role" in fields else F.lit(None).cast("string").alias("role")
            out.append(result.accepted.select("seq", F.lit(kind).alias("account_type"),
                                              F.col(key).alias("account_id"), *CUSTOMER_FIELDS, role))
            rejected.append(result.rejected)
        log.write(epoch, {"accepted": out[0].unionByName(out[1]),
                          "quarantine": rejected[0].unionByName(rejected[1])})

    _run(_stream(spark, "signup", source, files_per_batch).writeStream.foreachBatch(register_batch), out_dir)
    return registered_accounts_result(spark, out_dir)


def registered_accounts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return (EpochLog(spark, f"{out_dir}/log").read("accepted", ACCEPTED_ACCOUNTS)
            .select("seq", "account_type", "account_id", "first_name", "last_name", "email", "role"))


# Product changes -----------------------------------------------------------

CATALOG = _schema([("product_id", T.LongType()), ("source_seq", T.LongType()), ("product_name", T.StringType()),
                   ("description", T.StringType()), ("price", T.DecimalType(10, 2)),
                   ("stock_quantity", T.IntegerType()), ("category_id", T.LongType()),
                   ("is_deleted", T.BooleanType())])
REJECTED_CHANGES = _schema([("seq", T.LongType()), ("action", T.StringType()), ("product_id", T.LongType()),
                            ("reason", T.StringType())])


PRODUCT_ID_MAX = _schema([("product_id", T.LongType())])


def product_changes_stream(spark: SparkSession, store_dir: str, source: str, out_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge the product change feed into the catalog batch by batch; returns the latest catalog.

    Each batch writes only the products it touched (their new state, added
    products included) and the largest product id so far; the catalog is the
    base table overlaid with the newest version of every touched product.
    """
    log = EpochLog(spark, f"{out_dir}/log")
    category = read_table(spark, store_dir, "category")
    base = read_table(spark, store_dir, "product")
    start_id = max_id(base, "product_id")

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        if log.is_committed(epoch):
            return
        named = batch.where(F.col("product_id").isNotNull()).select("product_id").distinct()
        current = _current_catalog(spark, base, log).join(named, "product_id", "left_semi")
        latest = log.latest("max_id", PRODUCT_ID_MAX)
        top = latest.first().product_id if latest is not None else start_id
        result = apply_product_changes(current.select(*PRODUCT_COLUMNS), batch, category, base_id=top)
        added = result.accepted.select("product_id", F.col("seq").alias("source_seq")).checkpoint(eager=True)
        origins = current.select("product_id", "source_seq").unionByName(added)
        touched = result.table.join(origins, "product_id", "left").select(*CATALOG.fieldNames())
        new_top = added.agg(F.max("product_id")).first()[0]
        log.write(epoch, {"changes": touched, "quarantine": result.rejected,
                          "max_id": spark.createDataFrame([(max(top, new_top or 0),)], PRODUCT_ID_MAX)})

    _run(_stream(spark, "product_change", source, files_per_batch).writeStream.foreachBatch(merge_batch),
         out_dir)
    return catalog_result(spark, store_dir, out_dir)


def _current_catalog(spark: SparkSession, base: DataFrame, log: EpochLog) -> DataFrame:
    """The base catalog overlaid with the newest committed version of each touched product."""
    changes = log.read("changes", CATALOG)
    newest = (changes.groupBy("product_id")
              .agg(F.max_by(F.struct(*CATALOG.fieldNames()[1:]), "epoch").alias("r"))
              .select("product_id", "r.*"))
    untouched = (base.join(newest.select("product_id"), "product_id", "left_anti")
                 .select("product_id", F.lit(None).cast("bigint").alias("source_seq"), *PRODUCT_COLUMNS[1:]))
    return untouched.unionByName(newest.select(*CATALOG.fieldNames()))


def catalog_result(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    return _current_catalog(spark, read_table(spark, store_dir, "product"), EpochLog(spark, f"{out_dir}/log"))


# Query entry points: stream the store folder's own feed table, into a new work folder.

def _feed(store_dir: str, table: str) -> str:
    return f"{store_dir.rstrip('/')}/{table}*.parquet"


def sales_by_department_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return sales_by_department_stream(spark, store_dir, _feed(store_dir, "order_line"),
                                      new_work_dir(spark, "sales_by_department_stream"))


def order_requests_per_hour_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_requests_per_hour_stream(spark, _feed(store_dir, "order_request"),
                                          new_work_dir(spark, "order_requests_per_hour_stream"))


def early_cancellations_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return early_cancellations_stream(spark, _feed(store_dir, "purchase"), _feed(store_dir, "order_change"),
                                      new_work_dir(spark, "early_cancellations_stream"))


def place_orders_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return place_orders_stream(spark, store_dir, _feed(store_dir, "order_request"),
                               new_work_dir(spark, "place_orders_stream"))


def register_accounts_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return register_accounts_stream(spark, store_dir, _feed(store_dir, "signup"),
                                    new_work_dir(spark, "register_accounts_stream"))


def product_changes_stream_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return product_changes_stream(spark, store_dir, _feed(store_dir, "product_change"),
                                  new_work_dir(spark, "product_changes_stream"))


# Reference SQL (DuckDB) for the streams whose final result is exact.
ORDER_REQUESTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', submitted_at) AS window_start, count(DISTINCT seq) AS requests,
       count(DISTINCT order_ref) AS order_refs
FROM order_request GROUP BY 1
"""

EARLY_CANCELLATIONS_SQL = """
SELECT DISTINCT c.seq, c.order_id, p.customer_id, p.order_date, p.total_price, c.changed_at AS deleted_at
FROM order_change c JOIN purchase p USING (order_id)
WHERE c.action = 'delete' AND c.changed_at BETWEEN p.order_date AND p.order_date + INTERVAL 24 HOURS
"""
