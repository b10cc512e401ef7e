"""PageRank of the adjacency graph against the exact solution of its linear system."""

import os

import numpy as np

from cinegraft.plans import graphs


def exact_ranks(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    m = np.zeros((n, n))
    for s, t in edges:
        m[idx[t], idx[s]] += 1.0 / out[idx[s]]
    dangling = (out == 0).astype(float)
    # r = (1-d)/N + d (M r + (dangling . r)/N)
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {node: r[i] for node, i in idx.items()}


def test_exact_and_approximate_pagerank(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    vertices, edges = graphs.link_graph(spark, root)
    nodes = [r.node for r in vertices.collect()]
    truth = exact_ranks(nodes, [(r.src, r.dst) for r in edges.collect()])
    n = len(nodes)

    got = {r.node: r.rank for r in graphs.link_pagerank(spark, root, f"{scratch}/exact").collect()}
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) <= 1e-3 * truth[k] for k in truth)
    assert abs(sum(got.values()) - 1) < 1e-9

    approx = {r.node: r.rank for r in graphs.approx_link_pagerank(spark, root, f"{scratch}/approx").collect()}
    for k, t in truth.items():
        if t >= 10 / n:
            assert abs(approx[k] - t) <= 0.05 * t
        else:
            assert abs(approx[k] - t) <= 1 / n
    assert abs(sum(approx.values()) - 1) < 0.01
