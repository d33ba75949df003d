"""Data-quality checks standing in for the constraints Parquet tables cannot enforce.

Every check returns the violating rows (empty when the data is sound), so a
load can gate its writes on them and a scheduled job can report them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import JUNK_TOKENS, ROUTE_TYPES


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, plus one row for NULL keys, with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col(key).isNull())
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
        )
    )


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Primary-key violations of several tables: (table_name, key_value, row_count)."""
    parts = [check_primary_key(df, key, name) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with NULL in any of ``cols`` (an empty string passes)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.filter(cond)


def check_domain(df: DataFrame, col: str, values: list[str] = ROUTE_TYPES) -> DataFrame:
    """Rows whose ``col`` is set and not exactly one of ``values`` (NULL passes)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``key`` of ``parent``."""
    keys = parent.select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_foreign_keys(
    fact: DataFrame,
    dim_location: DataFrame,
    dim_trip: DataFrame,
    dim_time: DataFrame,
    dim_cutoff: DataFrame,
) -> DataFrame:
    """Fact references that resolve to no dimension row: (trip_uuid, column_name, missing_value).

    Location references are checked by themselves, as their dimension is small; trip, time
    and cutoff references are checked together in one anti join.  Dimension keys take part as
    two 64-bit hashes, which are much shorter than the keys.
    """
    def refs(cols: list[str]) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_value")) for c in cols]
        )
        return fact.select("trip_uuid", F.inline(entries)).filter(F.col("missing_value").isNotNull())

    loc_keys = dim_location.select(F.col("location_id").alias("missing_value")).distinct()
    bad_loc = refs(["source_location_id", "destination_location_id"]).join(
        loc_keys, "missing_value", "left_anti"
    )

    def hashes(column_name: Column, value: Column) -> list[Column]:
        return [F.xxhash64(F.lit(seed), column_name, value) for seed in (1, 2)]

    parents = {"trip_uuid": dim_trip, "time_id": dim_time, "cutoff_id": dim_cutoff}
    held = reduce(
        DataFrame.unionByName,
        [
            df.filter(F.col(c).isNotNull()).select(*[h.alias(f"__held_{i}") for i, h in enumerate(hashes(F.lit(c), F.col(c)))])
            for c, df in parents.items()
        ],
    )
    same = [h == F.col(f"__held_{i}") for i, h in enumerate(hashes(F.col("column_name"), F.col("missing_value")))]
    bad_other = refs(list(parents)).join(held, same, "left_anti")
    return bad_loc.unionByName(bad_other).select("trip_uuid", "column_name", "missing_value")


def trip_attribute_conflicts(staged: DataFrame, stored_trip: DataFrame, file: str | None = None) -> DataFrame:
    """New trips that would break the trip dimension.

    ``attribute_sets`` counts distinct (route_schedule_uuid, route_type) pairs over a
    trip's staged rows, NULL counting as a value; ``bad_route_type`` flags a route type
    outside the domain.  Pairs are combined map-side first, so the shuffle carries one
    row per (trip, pair) however many raw rows a trip has.

    With ``file``, a column that ranks landed files, every file is judged by itself and a
    trip stays new until its first file without a conflict.
    """
    keys = ["trip_uuid", *([file] if file else [])]
    bad = F.col("route_type").isNotNull() & ~F.col("route_type").isin(ROUTE_TYPES)
    pairs = staged.groupBy(*keys, "route_schedule_uuid", "route_type").agg(F.max(bad).alias("bad"))
    new_pairs = pairs.join(stored_trip.select("trip_uuid"), "trip_uuid", "left_anti")
    judged = new_pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attribute_sets"), F.max("bad").alias("bad_route_type")
    )
    conflict = (F.col("attribute_sets") > 1) | F.col("bad_route_type")
    if file:
        # One row per trip and file.
        first_sound = F.min(F.when(~conflict, F.col(file))).over(Window.partitionBy("trip_uuid"))
        judged = judged.withColumn("first_sound", first_sound).filter(
            F.col("first_sound").isNull() | (F.col(file) < F.col("first_sound"))
        ).drop("first_sound")
    return judged.filter(conflict)


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per trip (NULL is a group), row count minus distinct rows, where above 0."""
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.filter(F.col("n") > 1)
        .groupBy("trip_uuid")
        .agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows"))
    )


def orphan_dimension_rows(dim_time: DataFrame, dim_cutoff: DataFrame, fact: DataFrame) -> DataFrame:
    """Per dimension, rows that no fact row references, and the table's row count."""

    def one(dim: DataFrame, key: str, name: str) -> DataFrame:
        used = fact.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn(
            "__used", F.lit(True)
        )
        marked = dim.select(key).join(used, key, "left")
        return marked.agg(
            F.lit(name).alias("table_name"),
            F.count(F.when(F.col("__used").isNull(), 1)).alias("orphan_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )

    return one(dim_time, "time_id", "dim_time").unionByName(one(dim_cutoff, "cutoff_id", "dim_cutoff"))


def trips_missing_facts(dim_trip: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored trips with no fact row, with the number of trip rows holding each."""
    return (
        dim_trip.select("trip_uuid")
        .join(fact.select("trip_uuid"), "trip_uuid", "left_anti")
        .groupBy("trip_uuid")
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )


def majority_attributes(rows: DataFrame) -> DataFrame:
    """Per trip, the (route_schedule_uuid, route_type) that most of its valid pairs agree on.

    A pair is valid when its route type is in the domain and its schedule is neither NULL nor a
    missing-value token.  Repeated rows count, and trips without an absolute majority are left out.
    """
    pair = F.struct("route_schedule_uuid", "route_type")
    valid = rows.filter(F.col("route_type").isin(ROUTE_TYPES) & ~F.col("route_schedule_uuid").isin(JUNK_TOKENS))
    return (
        valid.groupBy("trip_uuid", pair.alias("pair"))
        .count()
        .groupBy("trip_uuid")
        .agg(F.max(F.struct("count", "pair")).alias("most"), F.sum("count").alias("valid"))
        .filter("2 * most.count > valid")
        .select("trip_uuid", "most.pair.*")
    )
