"""Building blocks: id numbering, size-checked dimension joins, the text collation."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeline.functions.text import ci, is_well_formed_email
from storeline.operators.dims import BROADCAST_ROWS_CONF, join_dimension


def test_dimension_join_broadcasts_only_under_the_bound(spark):
    fact = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("d"))
    dim = spark.range(0, 7).select(F.col("id").alias("d"), F.lit("x").alias("name"))
    small = join_dimension(fact, dim, "d")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in small
    spark.conf.set(BROADCAST_ROWS_CONF, "3")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = join_dimension(fact, dim, "d")
        assert "BroadcastExchange" not in big._jdf.queryExecution().executedPlan().toString()
        assert big.count() == 1000
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_collation_ignores_case_accents_and_apostrophe_form_but_not_spaces(spark):
    pairs = [("GARDEN", "garden", True), ("Men’s Outerwear", "men's outerwear", True), ("Éclair", "eclair", True),
             ("Garden ", "Garden", False), (" Rugs", "Rugs", False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a STRING, b STRING")
    got = [r[0] for r in df.select(ci("a") == ci("b")).collect()]
    assert got == [same for _, _, same in pairs]


def test_email_shape(spark):
    # Made-up addresses for the test.
    cases = {"a@b.co": True, "a.b@c.d.e": True, "ab.c": False, "a@b": False, "@b.co": False, "a@@b.co": False,
             "a b@c.de": False, "a@.bc": False, "a@bc.": False, " a@b.co": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "e STRING")
    got = {r.e: r.ok for r in df.select("e", is_well_formed_email("e").alias("ok")).collect()}
    assert got == cases


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    from storeline.operators import sizes
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 10)
    assert sizes.in_parts(spark.range(1000), 1000, "id").rdd.getNumPartitions() == 100
