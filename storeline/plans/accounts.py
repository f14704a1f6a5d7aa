"""Account look-ups: resolving e-mail addresses to customer and staff accounts.

E-mails compare under the store collation (case and accents ignored, spaces
significant); NULL never matches.  Stored e-mails are not guaranteed unique,
so a look-up may return several accounts for one address.  Password hashes
are never part of a look-up's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.text import ci
from storeline.sources.store import read_table


def signups_of_type(signup: DataFrame, account_type: str) -> DataFrame:
    return signup.where(F.col("account_type") == F.lit(account_type))


def match_emails(requests: DataFrame, accounts: DataFrame, account_columns: list[str]) -> DataFrame:
    """Pairs (request seq, account) with equal e-mails; an equi-join on the collation key."""
    left = requests.select("seq", ci("email").alias("_email")).where(F.col("_email").isNotNull())
    right = accounts.select(*account_columns, ci("email").alias("_email")).where(F.col("_email").isNotNull())
    return left.join(right, "_email").select("seq", *account_columns)


def customers_by_email(signup: DataFrame, shopper: DataFrame) -> DataFrame:
    """seq, customer_id, first_name, last_name, email for customer sign-ups matching a shopper."""
    return match_emails(signups_of_type(signup, "customer"), shopper,
                        ["customer_id", "first_name", "last_name", "email"])


def employees_by_email(signup: DataFrame, staff: DataFrame) -> DataFrame:
    """seq, employee_id, first_name, last_name, email, role for employee sign-ups matching staff."""
    return match_emails(signups_of_type(signup, "employee"), staff,
                        ["employee_id", "first_name", "last_name", "email", "role"])


def unregistered_emails(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose e-mail no account holds yet (a NULL e-mail is never taken)."""
    taken = accounts.where(F.col("email").isNotNull()).select(ci("email").alias("_email")).distinct()
    return (requests.withColumn("_email", ci("email"))
            .join(taken, "_email", "left_anti").drop("_email"))


def shared_account_emails(shopper: DataFrame, staff: DataFrame) -> DataFrame:
    """customer_id, employee_id and the shopper's e-mail for addresses held by both."""
    customers = shopper.select("customer_id", "email", ci("email").alias("_email"))
    employees = staff.select("employee_id", ci("email").alias("_email"))
    return (customers.where(F.col("_email").isNotNull())
            .join(employees, "_email")
            .select("customer_id", "employee_id", "email"))


def customers_by_email_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers_by_email(read_table(spark, store_dir, "signup"), read_table(spark, store_dir, "shopper"))


def employees_by_email_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return employees_by_email(read_table(spark, store_dir, "signup"), read_table(spark, store_dir, "staff"))


def shared_account_emails_query(spark: SparkSession, store_dir: str) -> DataFrame:
    return shared_account_emails(read_table(spark, store_dir, "shopper"), read_table(spark, store_dir, "staff"))


# Reference SQL (DuckDB); ci(x) is lower(strip_accents(replace(x, '’', ''''))).
CUSTOMERS_BY_EMAIL_SQL = """
SELECT s.seq, c.customer_id, c.first_name, c.last_name, c.email
FROM signup s JOIN shopper c
  ON lower(strip_accents(replace(s.email, '’', ''''))) = lower(strip_accents(replace(c.email, '’', '''')))
WHERE s.account_type = 'customer'
"""

EMPLOYEES_BY_EMAIL_SQL = """
SELECT s.seq, e.employee_id, e.first_name, e.last_name, e.email, e.role
FROM signup s JOIN staff e
  ON lower(strip_accents(replace(s.email, '’', ''''))) = lower(strip_accents(replace(e.email, '’', '''')))
WHERE s.account_type = 'employee'
"""

SHARED_ACCOUNT_EMAILS_SQL = """
SELECT c.customer_id, e.employee_id, c.email
FROM shopper c JOIN staff e
  ON lower(strip_accents(replace(c.email, '’', ''''))) = lower(strip_accents(replace(e.email, '’', '''')))
"""
