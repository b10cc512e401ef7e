"""Adjacency parsing and PageRank on a small invented graph with a cycle,
a repeated edge, blank fields, a blank line and an isolated node."""

import pytest
from cinegraft.operators.graph import degrees, pagerank
from cinegraft.plans.graphs import adjacency_rows
from cinegraft.operators.graph import edges_from_rows, vertices_from_rows

LINES = ["b, c", "a, b, b, c", ", c, a,", "", "d", 'e, "x, y", "say ""hi"""']


def graph(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    rows = adjacency_rows(df)
    edges = edges_from_rows(rows)
    return vertices_from_rows(rows, edges), edges


def test_edges_and_vertices(spark):
    v, e = graph(spark, LINES[:5])
    assert sorted(tuple(r) for r in e.collect()) == [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a")]
    assert sorted(r.node for r in v.collect()) == ["a", "b", "c", "d"]


def test_quoted_fields(spark):
    _, e = graph(spark, LINES[5:])
    assert sorted(tuple(r) for r in e.collect()) == [("e", 'say "hi"'), ("e", "x, y")]


def test_degrees(spark):
    v, e = graph(spark, LINES[:5])
    got = {r.node: (r.out_degree, r.in_degree, r.dangling) for r in degrees(v, e).collect()}
    assert got == {"a": (2, 1, False), "b": (1, 1, False), "c": (1, 2, False), "d": (0, 0, True)}


def test_pagerank_exact_values(spark, scratch):
    v, e = graph(spark, LINES[:5])
    ranks = {r.node: r.rank for r in pagerank(v, e, tol=1e-6, state_path=f"{scratch}/pr").collect()}
    expected = {"a": 0.369324, "b": 0.204582, "c": 0.378476, "d": 0.047619}
    assert all(abs(ranks[k] - expected[k]) < 1e-5 for k in expected)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_pagerank_resumes(spark, scratch):
    v, e = graph(spark, LINES[:5])
    with pytest.raises(RuntimeError):  # stopped before it converged; its rounds are kept
        pagerank(v, e, tol=1e-6, max_iter=3, state_path=f"{scratch}/pr")
    resumed = {r.node: r.rank for r in pagerank(v, e, tol=1e-6, state_path=f"{scratch}/pr").collect()}
    fresh = {r.node: r.rank for r in pagerank(v, e, tol=1e-6, state_path=f"{scratch}/pr2").collect()}
    assert all(abs(resumed[k] - fresh[k]) < 1e-8 for k in fresh)


def test_a_round_moves_values_and_no_edges(spark):
    from cinegraft.operators.graph import given_values, placed_by_source

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = placed_by_source(spark.createDataFrame([("a", "b", 0.4), ("a", "c", 0.4), ("b", "a", 0.8)], "src string, dst string, w double"))
        edges.count()
        joined = given_values(edges, spark.createDataFrame([("a", 1.0), ("b", 2.0)], "node string, x double"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
        assert sorted(tuple(r) for r in joined.collect()) == [("a", 1.6), ("b", 0.4), ("c", 0.4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        edges.unpersist()
