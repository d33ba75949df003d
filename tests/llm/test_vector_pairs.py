import numpy as np

from tripmart.llm import vector_pairs
from tripmart.llm.links import components
from tripmart.llm.vector_pairs import near_duplicate_vectors


def brute_force(ids, vectors, labels):
    x = np.array(vectors, float)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(close, False)
    return close.sum(axis=1), np.array(ids)[components(len(ids), [np.nonzero(close)])]


def test_clusters_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([c + rng.normal(scale=0.25, size=(25, 8)) for c in centres] + [rng.normal(size=(100, 8))])
    x = np.concatenate([x, x[:40] * 1.0]).astype("float32")
    labels = [int(v) for v in rng.integers(0, 2, len(x))]
    links, roots = brute_force(range(len(x)), x, labels)
    df = spark.createDataFrame(
        [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(x, labels))], "vec_id long, embedding array<float>, label int"
    )
    for rows, per_centre in ((2048, 16_384), (30, 50)):
        monkeypatch.setattr(vector_pairs, "NODE_ROWS", rows)
        monkeypatch.setattr(vector_pairs, "ROWS_PER_CENTRE", per_centre)
        got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
        assert [got[i].n_links for i in range(len(x))] == links.tolist()
        assert [got[i].component_id for i in range(len(x))] == roots.tolist()
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (4, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [1.0, 2.0], 2), (5, [1.0, 2.0], None), (6, [0.0, 0.0], 1), (7, None, 1),
        (8, [1.0, None], 1), (9, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [], 1), (12, [1.0, 2.0, 0.0], 1), (2, [1.0, 2.0], 1),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(df).collect())
    assert got[:4] == [(2, 2, 2, True), (2, 2, 2, True), (3, 0, 3, True), (4, 2, 2, False)]
    assert got[4:] == [(i, 0, i, True) for i in range(5, 13)]
    assert near_duplicate_vectors(df.limit(0)).count() == 0
