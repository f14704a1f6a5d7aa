"""Connected components on graphs of awkward shape, and size-checked broadcasts."""

from __future__ import annotations

from storeline.operators.components import connected_components
from storeline.operators.sizes import BROADCAST_BYTES_CONF, broadcast_if_small


def _components(spark, nodes, edges):
    return dict(connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                     spark.createDataFrame(edges, "src long, dst long")).collect())


def test_long_chain_with_the_smallest_id_at_the_far_end(spark):
    chain = [*range(2, 151), 1]
    got = _components(spark, chain, list(zip(chain, chain[1:])))
    assert set(got.values()) == {1} and len(got) == 150


def test_loops_repeats_lone_nodes_and_null_ends(spark):
    got = _components(spark, [5, 6, 7, 8, 9], [(6, 5), (5, 6), (7, 7), (9, 8), (None, 7)])
    assert got == {5: 5, 6: 5, 7: 7, 8: 8, 9: 8}


def test_no_edges_and_no_nodes(spark):
    assert _components(spark, [3], []) == {3: 3}
    assert _components(spark, [], []) == {}


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    assert "ResolvedHint" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString()
    spark.conf.set(BROADCAST_BYTES_CONF, "100")
    try:
        assert "ResolvedHint" not in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
