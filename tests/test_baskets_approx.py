"""Basket analytics and approximate dashboards against exact answers."""

from __future__ import annotations

import pytest

from storeline.plans import approx, baskets
from storeline.sources.store import read_store, read_table
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (baskets.product_pair_co_purchase_query, baskets.PRODUCT_PAIR_CO_PURCHASE_SQL),
    (baskets.product_association_rules_query, baskets.PRODUCT_ASSOCIATION_RULES_SQL),
    (baskets.product_co_purchase_components_query, baskets.PRODUCT_CO_PURCHASE_COMPONENTS_SQL),
    (approx.approx_top_products_query, approx.APPROX_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_exact_sql(spark, query, sql, scale):
    store_dir = data_dir(scale)
    assert assert_same_rows(query(spark, store_dir), duck_for(store_dir), sql) > 0


def test_pairs_split_large_baskets_like_small_ones(spark):
    from pyspark.sql import functions as F

    from storeline.operators.pairs import group_pairs
    # One giant basket of 50 products and two small ones; chunks of 7 force many blocks.
    rows = [(1, p) for p in range(50)] + [(2, 3), (2, 4), (3, 5)]
    items = spark.createDataFrame(rows, "order_id BIGINT, product_id BIGINT")
    got = sorted(tuple(r) for r in group_pairs(items, "order_id", "product_id", chunk_size=7).collect())
    want = sorted((g, a, b) for g, a in rows for h, b in rows if g == h and a < b)
    assert got == want
    assert items.where(F.col("order_id") == 1).count() == 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    store_dir = data_dir(scale)
    got = {r.department_name.lower(): r.customers
           for r in approx.approx_distinct_customers_by_department_query(spark, store_dir).collect()}
    exact = dict(duck_rows(duck_for(store_dir), """
        WITH l AS (SELECT DISTINCT * FROM order_line)
        SELECT lower(min(d.department_name)), count(DISTINCT o.customer_id)
        FROM l JOIN product p ON l.product_id = p.product_id JOIN category c ON p.category_id = c.category_id
        JOIN department d ON c.department_id = d.department_id JOIN purchase o ON o.order_id = l.order_id
        WHERE NOT p.is_deleted GROUP BY lower(strip_accents(replace(d.department_name, '’', '''')))"""))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    store_dir = data_dir(scale)
    totals = sorted(r.total_price for r in read_table(spark, store_dir, "purchase").where("NOT is_deleted").collect())
    n = len(totals)
    got = {r.probability: r.total_price for r in approx.approx_order_total_quantiles_query(spark, store_dir).collect()}
    assert sorted(got) == approx.QUANTILES
    values = [got[p] for p in approx.QUANTILES]
    assert values == sorted(values)
    for p, v in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_components_share_ids_within_orders(spark, small_dir):
    from pyspark.sql import functions as F
    lines = read_table(spark, small_dir, "order_line")
    comp = baskets.product_co_purchase_components(lines)
    joined = (lines.join(comp, "product_id").groupBy("order_id")
              .agg(F.count_distinct("component_id").alias("n")))
    assert joined.where("n > 1").count() == 0


def test_pairs_are_counted_in_more_tasks_when_there_are_more(spark, small_dir, monkeypatch):
    from storeline.operators import sizes
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 1000)
    pairs = baskets.product_pair_co_purchase(read_table(spark, small_dir, "order_line"))
    assert pairs.rdd.getNumPartitions() > 50
