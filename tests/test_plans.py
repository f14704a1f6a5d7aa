"""Plan checks: the batch jobs stay JVM-side and never form all-pairs products."""

from __future__ import annotations

import pytest

from storeline.plans import approx, baskets, orders, quality, reports
from storeline.sources.store import read_store

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
LINE_JOBS = [baskets.product_pair_co_purchase, baskets.product_association_rules, approx.approx_top_products]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LINE_JOBS, ids=[j.__name__ for j in LINE_JOBS])
def test_line_jobs_have_clean_plans(spark, small_dir, job):
    plan = _plan(job(read_store(spark, small_dir).order_line))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.sales_by_department(read_store(spark, small_dir)))
    assert "description" not in plan and "product_name" not in plan
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint,is_deleted:boolean>" in plan
