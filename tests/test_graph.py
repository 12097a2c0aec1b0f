import numpy as np

from fareloom.operators.graph import pagerank


def brute_force(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * (r @ p + r[out == 0].sum() / n)
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_power_iteration_with_dangling_nodes_and_self_loops(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 5), (3, 3, 2), (3, 4, 1), (5, 1, 4), (1, 6, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, w long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = brute_force(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
