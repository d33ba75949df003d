from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm.sharding import Shard, even_tree, number_in_groups, shard_of, with_own_region, write_shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    tree = even_tree(8)
    rows = keys.select(
        shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), with_own_region(tree)).alias("new")
    ).collect()
    counts = [sum(r.old == n for r in rows) for n in range(8)]
    assert sum(counts) == 20_000 and min(counts) > 2_250 and max(counts) < 2_750
    assert {r.new for r in rows if r.new != r.old} == {8}
    assert 1_900 < sum(r.new == 8 for r in rows) < 2_550


def test_a_changed_weight_moves_rows_only_with_its_subtrees(spark):
    tree = [Shard(0, "a", "1", 2), Shard(1, "a", "1"), Shard(2, "a", "2"), Shard(3, "b", "1"), Shard(4, "b", "1", 0)]
    heavier = [*tree[:2], Shard(2, "a", "2", 3), *tree[3:]]
    rows = spark.range(20_000).select(
        shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new")
    ).collect()
    share = [sum(r.old == n for r in rows) / 20_000 for n in range(5)]
    assert share == pytest.approx([0.4, 0.2, 0.2, 0.2, 0], abs=0.02)
    # Nothing leaves the heavier rack, and nothing enters the other region.
    assert all(r.new == 2 for r in rows if r.old == 2)
    assert all(r.new == r.old for r in rows if r.new == 3)


def test_places_have_no_gaps_in_hot_repeated_and_null_groups(spark):
    values = [None] * 300 + [1] * 900 + [2] + list(range(3, 40))
    rows = spark.createDataFrame([(v, i % 5, "x") for i, v in enumerate(values)], "g int, at int, key string").repartition(7)
    held = defaultdict(list)
    for r in number_in_groups(rows, "g", "slot").collect():
        held[r.g].append(r.slot)
    assert {g: len(s) for g, s in held.items()} == {g: values.count(g) for g in set(values)}
    assert all(sorted(s) == list(range(len(s))) for s in held.values())
    assert number_in_groups(rows.limit(0), "g", "slot").count() == 0


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (7, "")], "doc_id long, text string")
    write_shards(docs, f"{scratch}/out", even_tree(3))
    back = spark.read.parquet(f"{scratch}/out")
    assert back.select("doc_id", "text").exceptAll(docs).count() == 0 and back.count() == 4
    assert back.filter("doc_id = 1").select("shard").distinct().count() == 1


def test_trees_without_a_usable_shard_are_refused():
    with pytest.raises(ValueError, match="weight"):
        shard_of(F.lit(1), [Shard(0, "a", "1", 0)])
    with pytest.raises(ValueError, match="differ"):
        shard_of(F.lit(1), [Shard(0, "a", "1"), Shard(0, "b", "1")])
