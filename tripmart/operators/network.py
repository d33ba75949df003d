"""The center network: connected groups, hop distances and importance ranks.

Nodes are centers and edges are legs of cleaned trip rows.  Each algorithm is an
iterative DataFrame job: one round is a join of the edge list with the current
node values and a grouped aggregate, so work and memory spread over the cluster
by node id.  Every round ends with ``checkpoint`` into the session's shared
checkpoint folder, which cuts the growing lineage and survives lost executors.
Only one number per round (a count or a sum) comes back to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

BROADCAST_NODES = 200_000


def _fixed(df: DataFrame) -> DataFrame:
    """Materialise a round's result in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def center_nodes(clean: DataFrame) -> DataFrame:
    """Every center seen at either end of the rows: (location_id)."""
    ends = F.array(F.col("source_center"), F.col("destination_center"))
    return clean.select(F.explode(ends).alias("location_id")).distinct()


def directed_edges(clean: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) center pairs of the rows."""
    return clean.select(
        F.col("source_center").alias("src"), F.col("destination_center").alias("dst")
    ).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, ignoring direction: (node, root).

    ``links`` has columns ``src`` and ``dst`` of one orderable type; self-links and
    repeats are harmless, links with a NULL end are ignored.  Nodes that are their own
    root are left out, so nodes absent from the result are components of their own or
    the smallest of theirs.

    Alternating star contraction: one half-step points every larger neighbour of a node
    at the smallest node around it, the other does the same for smaller neighbours.
    Paths halve in length, so a chain of n nodes settles in about log n rounds, and the
    number of links never grows.  Each round is two grouped minimums and two joins.
    """
    checkpoint_root(links.sparkSession)
    down = (F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = _fixed(
        links.filter(F.col("src") != F.col("dst")).select(*down).distinct()
    )
    seen = None
    while True:
        size = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).collect()[0]
        if size[0] == 0 or size == seen:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        seen = size
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = (
            both.join(lowest, "src")
            .filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
            .distinct()
        )
        large = _fixed(large)
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (
            large.join(lowest, "src")
            .select(
                F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"),
                F.col("low").alias("dst"),
            )
            .distinct()
        )
        current = _fixed(small)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node, ignoring direction: (location_id, component_id).

    ``component_id`` is the smallest node id (by code point) reachable from the node.
    """
    roots = smallest_reachable(edges.select("src", "dst"))
    return nodes.join(roots, F.col("location_id") == F.col("node"), "left").select(
        "location_id", F.coalesce("root", "location_id").alias("component_id")
    )


def hop_distances(nodes: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable node: (location_id, hops)."""
    checkpoint_root(nodes.sparkSession)
    out_edges = _fixed(edges.filter(F.col("src") != F.col("dst")))
    frontier = _fixed(
        nodes.filter(F.col("location_id") == F.lit(start)).select(
            "location_id", F.lit(0).alias("hops")
        )
    )
    reached = frontier
    while True:
        step = (
            frontier.join(out_edges, frontier.location_id == out_edges.src)
            .select(F.col("dst").alias("location_id"), (F.col("hops") + 1).alias("hops"))
            .join(reached.select("location_id"), "location_id", "left_anti")
            .groupBy("location_id")
            .agg(F.min("hops").alias("hops"))
        )
        frontier = _fixed(step)
        if frontier.limit(1).count() == 0:
            break
        reached = _fixed(reached.unionByName(frontier))
    return reached


def busiest_source(clean: DataFrame) -> str | None:
    """The source center with the most rows (repeats counted), ties by smallest id."""
    top = (
        clean.groupBy("source_center")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("source_center").asc())
        .limit(1)
        .collect()
    )
    return top[0]["source_center"] if top else None


def lane_trip_weights(clean: DataFrame) -> DataFrame:
    """Directed lane weights: distinct trips per (src, dst), self-links left out."""
    return (
        clean.filter(F.col("source_center") != F.col("destination_center"))
        .select(F.col("source_center").alias("src"), F.col("destination_center").alias("dst"), "trip_uuid")
        .distinct()
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def page_rank(
    nodes: DataFrame,
    weights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_round: int = 10,
) -> DataFrame:
    """Stationary weighted PageRank: (location_id, rank), ranks summing to 1.

    rank(v) = (1-d)/n + d * (sum over u of rank(u) w(u,v)/W(u) + D/n), where W(u) is
    u's outgoing weight and D the total rank of nodes without outgoing edges.

    Rank lost at nodes without outgoing edges is spread evenly, like the teleport
    term, so the ranks are proportional to the solution of y = d P'y + 1 (P' the
    lane transition matrix, zero columns at dead ends).  Iterating that needs no
    per-step global sum: a step is one join of the lanes with y and one grouped sum,
    and it reads the previous step once, so ``steps_per_round`` steps are chained
    lazily and each round is cut by a checkpoint.  Rounds stop when the relative L1
    change falls below ``tolerance``; the result is normalised to sum to 1.
    """
    checkpoint_root(nodes.sparkSession)
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = _fixed(
        weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = _fixed(nodes.select("location_id").repartition(parts, "location_id"))
    trans = _fixed(trans.repartition(parts, "dst"))
    # One rank per center: shipped whole to every task when the node count is bounded.
    small = ids.limit(BROADCAST_NODES + 1).count() <= BROADCAST_NODES
    y = _fixed(ids.select("location_id", F.lit(1.0).alias("y")))

    def step(current: DataFrame) -> DataFrame:
        ranks = current.withColumnRenamed("location_id", "src")
        contrib = (
            trans.join(F.broadcast(ranks) if small else ranks, "src")
            .groupBy(F.col("dst").alias("location_id"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        )
        return ids.join(contrib, "location_id", "left").select(
            "location_id", (F.lit(1.0) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("y")
        )

    while True:
        new = y
        for _ in range(steps_per_round):
            new = step(new)
        new = _fixed(new)
        change = (
            new.alias("a")
            .join(y.alias("b"), "location_id")
            .agg(
                F.sum(F.abs(F.col("a.y") - F.col("b.y"))).alias("d"),
                F.sum(F.col("a.y")).alias("total"),
            )
            .collect()[0]
        )
        y = new
        if change["total"] is None or change["d"] <= tolerance * change["total"]:
            break
    total = y.agg(F.sum("y")).scalar()
    return y.select("location_id", (F.col("y") / total).alias("rank"))
