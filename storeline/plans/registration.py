"""Account registration from the sign-up request batch.

A request is invalid when a required field is missing or over its declared
length.  A valid request is rejected when an existing account of its kind
holds its e-mail, or when a valid request with a lower seq has the same
e-mail (compared ignoring case and accents).  Accepted requests get ids
max + 1, + 2, ... in seq order.  Customer and staff accounts are separate:
an address held by a shopper does not block a staff account.

The "first request per e-mail" rule is a grouped ``min(seq)`` (partially
aggregated, so a single address sent a million times is one partial row per
task) followed by a semi-join on the unique seq, never a window over one
e-mail's requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import char_length, ci
from storeline.operators.ids import assign_ids, max_id
from storeline.schema import STORE_SCHEMAS
from storeline.session import new_work_dir, work_root
from storeline.sources.store import read_table, write_snapshot, write_table

CUSTOMER_FIELDS = ["first_name", "last_name", "email", "password_hash"]
STAFF_FIELDS = [*CUSTOMER_FIELDS, "role"]


@dataclass
class Registration:
    accepted: DataFrame
    rejected: DataFrame


def _invalid_reason(with_role: bool) -> Column:
    checks = [
        (F.col("first_name").isNull() | (char_length("first_name") > 100), "invalid_first_name"),
        (F.col("last_name").isNull() | (char_length("last_name") > 100), "invalid_last_name"),
        (F.col("email").isNull() | (char_length("email") > 255), "invalid_email"),
        (F.col("password_hash").isNull(), "missing_password_hash"),
    ]
    if with_role:
        checks.append((F.col("role").isNull() | (char_length("role") > 50), "invalid_role"))
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def register(requests: DataFrame, accounts: DataFrame, key: str, fields: list[str]) -> Registration:
    """Accept requests whose e-mail is new to ``accounts`` and first among valid requests.

    ``requests`` holds seq and ``fields``; ``accounts`` is the existing table
    with id column ``key``.  Accepted rows: key, seq, fields.  Rejected rows:
    seq, email, reason.
    """
    work_root(requests.sparkSession)
    checked = requests.select("seq", *fields).withColumn("reason", _invalid_reason("role" in fields))
    valid = checked.where(F.col("reason").isNull()).withColumn("_email", ci("email"))
    # Only the addresses that the batch names are compared with each other, not those of all accounts.
    taken = (accounts.where(F.col("email").isNotNull()).select(ci("email").alias("_email"))
             .join(valid.select("_email"), "_email", "left_semi").distinct())
    first_seq = valid.groupBy("_email").agg(F.min("seq").alias("seq")).select("seq")
    judged = (valid
              .join(taken.withColumn("_taken", F.lit(True)), "_email", "left")
              .join(first_seq.withColumn("_first", F.lit(True)), "seq", "left")
              .withColumn("reason", F.when(F.col("_taken"), F.lit("email_taken"))
                          .when(F.col("_first").isNull(), F.lit("email_repeated")))
              .select("seq", *fields, "reason").checkpoint())
    accepted = assign_ids(judged.where(F.col("reason").isNull()).select("seq", *fields),
                          ["seq"], max_id(accounts, key), key)
    rejected = (checked.where(F.col("reason").isNotNull()).select("seq", "email", "reason")
                .unionByName(judged.where(F.col("reason").isNotNull()).select("seq", "email", "reason")))
    return Registration(accepted.select(key, "seq", *fields), rejected)


def register_customers(signup: DataFrame, shopper: DataFrame) -> Registration:
    """New customer accounts from the customer sign-ups."""
    requests = signup.where(F.col("account_type") == "customer")
    return register(requests, shopper, "customer_id", CUSTOMER_FIELDS)


def register_employees(signup: DataFrame, staff: DataFrame) -> Registration:
    """New staff accounts from the employee sign-ups; any role text up to 50 characters."""
    requests = signup.where(F.col("account_type") == "employee")
    return register(requests, staff, "employee_id", STAFF_FIELDS)


def write_registration(spark: SparkSession, result: Registration, table: str, store_dir: str, out_dir: str) -> str:
    """The account table with the new accounts as one committed snapshot, plus accepted requests and quarantine.

    Only new rows are written: the snapshot names the accounts stored in
    ``store_dir`` and never rewrites them.
    """
    write_table(result.accepted, f"{out_dir}/accepted.parquet")
    write_table(result.rejected, f"{out_dir}/quarantine.parquet")
    accepted = spark.read.parquet(f"{out_dir}/accepted.parquet")
    return write_snapshot(spark, {table: accepted.select(*STORE_SCHEMAS[table].names)}, out_dir, store_dir)


def register_customers_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Accepted customer sign-ups with their new ids; the grown account table and the quarantine are written."""
    result = register_customers(read_table(spark, store_dir, "signup"), read_table(spark, store_dir, "shopper"))
    out = write_registration(spark, result, "shopper", store_dir, new_work_dir(spark, "shopper"))
    return spark.read.parquet(f"{out}/accepted.parquet")


def register_employees_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Accepted employee sign-ups with their new ids; the grown account table and the quarantine are written."""
    result = register_employees(read_table(spark, store_dir, "signup"), read_table(spark, store_dir, "staff"))
    out = write_registration(spark, result, "staff", store_dir, new_work_dir(spark, "staff"))
    return spark.read.parquet(f"{out}/accepted.parquet")


# Reference SQL (DuckDB); ci(x) is lower(strip_accents(replace(x, '’', ''''))).
def _registration_sql(kind: str, table: str, key: str, fields: list[str], role_check: str) -> str:
    cols = ", ".join(fields)
    return f"""
WITH valid AS (
  SELECT seq, {cols}, lower(strip_accents(replace(email, '’', ''''))) AS k FROM signup
  WHERE account_type = '{kind}'
    AND first_name IS NOT NULL AND length(first_name) <= 100
    AND last_name IS NOT NULL AND length(last_name) <= 100
    AND email IS NOT NULL AND length(email) <= 255 AND password_hash IS NOT NULL {role_check}),
ok AS (
  SELECT * FROM valid v
  WHERE v.k NOT IN (SELECT lower(strip_accents(replace(email, '’', ''''))) FROM {table} WHERE email IS NOT NULL)
    AND v.seq = (SELECT min(seq) FROM valid w WHERE w.k = v.k))
SELECT (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY seq) AS {key}, seq, {cols}
FROM ok
"""


REGISTER_CUSTOMERS_SQL = _registration_sql("customer", "shopper", "customer_id", CUSTOMER_FIELDS, "")
REGISTER_EMPLOYEES_SQL = _registration_sql("employee", "staff", "employee_id", STAFF_FIELDS,
                                           "AND role IS NOT NULL AND length(role) <= 50")
