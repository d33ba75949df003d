"""Network algorithms against brute-force versions on a small made-up center graph."""

from collections import defaultdict, deque

import numpy as np

from tripmart.operators import network

# Made-up legs: (trip, source center, destination center); includes a self-link,
# a dead end (E), a separate component (X, Y) and a repeated lane.
LEGS = [
    ("t1", "A", "B"), ("t1", "B", "C"), ("t2", "A", "B"), ("t3", "C", "A"), ("t4", "C", "D"),
    ("t5", "D", "E"), ("t6", "B", "B"), ("t7", "X", "Y"), ("t8", "Y", "X"), ("t8", "Y", "X"),
    ("t9", "F", "A"),
]


def _frame(spark):
    return spark.createDataFrame(LEGS, "trip_uuid string, source_center string, destination_center string")


def _nodes():
    return sorted({c for _, s, d in LEGS for c in (s, d)})


def test_components_match_union_find(spark):
    df = _frame(spark)
    got = {r.location_id: r.component_id for r in
           network.connected_components(network.center_nodes(df), network.directed_edges(df)).collect()}
    adj = defaultdict(set)
    for _, s, d in LEGS:
        adj[s].add(d)
        adj[d].add(s)
    want = {}
    for n in _nodes():
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        want[n] = min(seen)
    assert got == want


def test_hops_match_breadth_first_search(spark):
    df = _frame(spark)
    # A, B, C and Y each source two rows; the tie goes to the smallest id.
    assert network.busiest_source(df) == "A"
    got = {r.location_id: r.hops for r in
           network.hop_distances(network.center_nodes(df), network.directed_edges(df), "A").collect()}
    adj = defaultdict(set)
    for _, s, d in LEGS:
        adj[s].add(d)
    want, todo = {"A": 0}, deque(["A"])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                todo.append(v)
    assert got == want


def test_page_rank_matches_dense_power_iteration(spark):
    df = _frame(spark)
    got = {r.location_id: r.rank for r in
           network.page_rank(network.center_nodes(df), network.lane_trip_weights(df)).collect()}
    nodes = _nodes()
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in {(s, d) for _, s, d in LEGS if s != d}:
        w[idx[u], idx[v]] = len({t for t, s, d in LEGS if s == u and d == v})
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                contrib += r[u] * w[u] / out[u]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - r[i]) < 1e-8


def test_long_chain_is_one_component(spark):
    # A path of 700 centers in an order unrelated to their ids.
    n = 700
    path = [f"c{(i * 271) % n:04d}" for i in range(n)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(c,) for c in path], "location_id string")
    got = network.connected_components(nodes, edges).collect()
    assert len(got) == n and {r.component_id for r in got} == {"c0000"}
