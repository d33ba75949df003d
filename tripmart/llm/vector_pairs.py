"""Near-duplicate vectors above an exact cosine threshold, within equal labels.

Unit vectors at cosine c lie sqrt(2 - 2c) apart, so this is a search for all pairs
within a distance.  Vectors are gathered around a few centres into nodes of bounded
size, and each node holds a cover tree: nested levels of centres whose radii halve, with
the farthest descendant of every centre.  Two nodes, and then two centres of any level,
are compared only if their distance does not exceed both reaches plus the threshold.
What is left is decided by the cosine itself.  Equal vectors are one item with a size.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.links import components
from tripmart.operators.network import smallest_reachable
from tripmart.session import checkpoint_root

NODE_ROWS = 2048
ROWS_PER_CENTRE = 16_384
MOST_CENTRES = 256
RADII = (1.0, 0.5, 0.25)
SLACK = 1e-9  # rounding of distances; only ever keeps more pairs


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels (centres, parents, reach, owner) over unit vectors, from the root down.

    ``centres`` are row numbers, a superset of the level above; ``parents`` index that
    level; ``reach`` is the distance to the farthest descendant; ``owner`` gives each
    point's centre.
    """
    centres = [0]
    nearest, owner = _distances(points, points[:1])[:, 0], np.zeros(len(points), np.int64)
    levels = [(np.array(centres), np.zeros(1, np.int64), owner)]
    for radius in RADII:
        above = owner.copy()
        while (far := int(np.argmax(nearest))) not in centres and nearest[far] > radius:
            away = _distances(points, points[far : far + 1])[:, 0]
            closer = away < nearest
            nearest[closer], owner = away[closer], np.where(closer, len(centres), owner)
            centres.append(far)
        levels.append((np.array(centres), above[centres], owner))
    # From the leaves up, a point belongs to its centre's parent.
    tree, below = [], None
    for rows, parents, nearest_owner in reversed(levels):
        owner = nearest_owner if below is None else below[1][below[2]]
        reach = np.zeros(len(rows))
        np.maximum.at(reach, owner, np.sqrt(np.maximum(0, 2 - 2 * (points * points[rows[owner]]).sum(axis=1))))
        below = (rows, parents, owner)
        tree.append((rows, parents, reach, owner))
    return tree[::-1]


def close_pairs(a: np.ndarray, tree_a: list, b: np.ndarray, tree_b: list, cosine: float) -> np.ndarray:
    """Matrix of pairs with at least this cosine, by descending both trees together."""
    limit = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    live = np.ones((1, 1), bool)
    for (rows_a, up_a, reach_a, own_a), (rows_b, up_b, reach_b, own_b) in zip(tree_a, tree_b):
        live = live[np.ix_(up_a, up_b)]
        live &= _distances(a[rows_a], b[rows_b]) <= reach_a[:, None] + reach_b + limit
        if not live.any():
            return np.zeros((len(a), len(b)), bool)
    found = live[np.ix_(own_a, own_b)]
    i, j = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    found[np.ix_(i, j)] &= a[i] @ b[j].T >= cosine
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _nodes(items: DataFrame) -> DataFrame:
    """Items gathered into nodes: (grp, node, middle, reach, held) with ``held`` packed arrays."""
    count = items.count()
    wanted = min(MOST_CENTRES, max(1, -(-count // ROWS_PER_CENTRE)))
    centres = [r["embedding"] for r in items.orderBy("h1", "h2").limit(wanted).select("embedding").collect()]

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), np.int32)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            same = [i for i, c in enumerate(centres) if len(c) == size]
            if same:
                at = np.flatnonzero(sizes == size)
                near = _unit(np.stack(vectors.iloc[at])) @ _unit(np.array([centres[i] for i in same])).T
                out[at] = np.array(same)[near.argmax(axis=1)]
        return pd.Series(out)

    placed = items.withColumn("centre", nearest("embedding")).checkpoint()
    shares = placed.groupBy("grp", "centre").agg(F.ceil(F.count(F.lit(1)) / NODE_ROWS).cast("int").alias("shares"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        points = _unit(np.stack(rows.embedding))
        tree = cover_tree(points)
        held = (points, rows["size"].to_numpy(), rows.first_id.to_numpy(), tree)
        return pd.DataFrame({
            "grp": rows.grp.iloc[:1], "node": [int(rows.first_id.min())], "middle": [points[0]],
            "reach": [float(tree[0][2][0])], "held": [pickle.dumps(held)],
        })

    return (
        placed.join(shares, ["grp", "centre"])
        .withColumn("share", F.pmod("h1", "shares"))
        .groupBy("grp", "centre", "share")
        .applyInPandas(pack, "grp string, node long, middle array<double>, reach double, held binary")
    )


def _linked_items(nodes: DataFrame, cosine: float) -> DataFrame:
    """(item, linked, root) for every item of a node pair that has links there.

    ``linked`` counts vectors it is linked with; ``root`` is an item connected with it.
    """
    limit = float(np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK)
    brief = nodes.drop("held")
    other = brief.select("grp", *[F.col(c).alias(f"{c}_b") for c in ("node", "middle", "reach")])
    gap = F.aggregate(
        F.zip_with("middle", "middle_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x
    )
    pairs = brief.join(other, "grp").filter(
        (F.col("node") <= F.col("node_b")) & (F.sqrt(gap) <= F.col("reach") + F.col("reach_b") + limit)
    )
    full = (
        pairs.select("node", "node_b")
        .join(nodes.select("node", F.col("held").alias("a")), "node")
        .join(nodes.select(F.col("node").alias("node_b"), F.col("held").alias("b")), "node_b")
        .select(F.col("node").alias("node_a"), "node_b", "a", "b")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node_a, node_b, packed_a, packed_b in batch.itertuples(index=False):
                (a, size_a, id_a, tree_a), (b, size_b, id_b, tree_b) = pickle.loads(packed_a), pickle.loads(packed_b)
                found = close_pairs(a, tree_a, b, tree_b, cosine)
                if node_a == node_b:
                    np.fill_diagonal(found, False)
                    ids, linked = id_a, found @ size_a
                    i, j = np.nonzero(found)
                else:
                    ids = np.concatenate([id_a, id_b])
                    linked = np.concatenate([found @ size_b, size_a @ found])
                    i, j = np.nonzero(found)
                    j = j + len(a)
                roots = components(len(ids), [(i, j)])
                with_links = np.flatnonzero(linked)
                yield pd.DataFrame({"item": ids[with_links], "linked": linked[with_links], "root": ids[roots[with_links]]})

    return full.mapInPandas(compare, "item long, linked long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least ``cosine``.
    ``component_id`` is the smallest vec_id reachable by links and ``kept`` marks it.
    Vectors without a label, of zero length, or with missing or non-finite components
    link with nothing, as do vectors of different length.  Rows repeating a vec_id count
    as vectors of their own; rows with a NULL vec_id are returned without links.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    group = F.concat_ws(" ", F.col("label").cast("string"), F.size("embedding"))
    # Two hashes name a vector's content, so equal vectors need not be compared.
    marked = (
        rows.withColumn("grp", F.when(usable, group))
        .withColumn("h1", F.when(usable, F.xxhash64("grp", "embedding")))
        .withColumn("h2", F.when(usable, F.xxhash64("embedding", "grp")))
    )
    items = (
        marked.filter("grp IS NOT NULL")
        .groupBy("grp", "h1", "h2")
        .agg(F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    if items.isEmpty():
        named = items.select("h1", "h2", F.lit(0).alias("links"), F.col("first_id").alias("root"))
    else:
        found = _linked_items(_nodes(items).checkpoint(), cosine).checkpoint()
        roots = smallest_reachable(found.select(F.col("item").alias("src"), F.col("root").alias("dst")))
        linked = found.groupBy("item").agg(F.sum("linked").alias("linked"))
        named = (
            items.join(linked, F.col("first_id") == F.col("item"), "left")
            .join(roots, F.col("first_id") == F.col("node"), "left")
            .select(
                "h1", "h2",
                (F.coalesce("linked", F.lit(0)) + F.col("size") - 1).alias("links"),
                F.coalesce("root", "first_id").alias("root"),
            )
        )
    component = F.coalesce("root", "vec_id")
    return marked.select("vec_id", "h1", "h2").join(named, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
