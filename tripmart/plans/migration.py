"""Moves a stored warehouse from random time and cutoff ids to keys made of the values.

All three tables are written and checked elsewhere first.  They then go live in an order
that never leaves a fact row without its dimension row: new dimension rows are added beside
the old ones, the fact is replaced, and the old dimension rows go last.  A run that was
stopped is repeated with the same staging folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import cutoff_key, time_key
from tripmart.plans.loading import LoadCheckError, LoadInterrupted, mark_complete
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import STAR_TABLES
from tripmart.sources.tables import table_path


def rekeyed(dimension: DataFrame, key: Column) -> DataFrame:
    """Dimension rows under the key of their values; rows with equal values become one."""
    name, *values = dimension.columns
    return dimension.select(key.alias(name), *values).distinct()


def follow_keys(fact: DataFrame, dimension: DataFrame, key: Column) -> DataFrame:
    """Fact rows whose reference has become the new key of the dimension row it pointed to.

    NULL references and those that no dimension row has stay as they are.
    """
    name = dimension.columns[0]
    moves = dimension.select(name, key.alias("__new")).groupBy(name).agg(F.min("__new").alias("__new"))
    moved = fact.join(moves, name, "left").withColumn(name, F.coalesce("__new", name))
    return moved.select(*fact.columns)


def _lost_references(before: DataFrame, after: DataFrame, old: DataFrame, new: DataFrame) -> bool:
    """Whether more distinct references fail to resolve after than before."""
    name = old.columns[0]

    def open_ends(fact: DataFrame, dimension: DataFrame) -> DataFrame:
        return fact.select(name).filter(F.col(name).isNotNull()).distinct().join(dimension, name, "left_anti")

    return not open_ends(after, new).join(open_ends(before, old), name, "left_anti").isEmpty()


def migrate_keys(warehouse: Warehouse, staging: str, stop_after: str | None = None) -> None:
    """Give time and cutoff rows content keys, merge repeated rows and let the fact follow.

    Migrating again changes nothing.  ``staging`` is a folder for the finished tables;
    ``stop_after`` names a table after whose replacement the run raises ``LoadInterrupted``,
    to exercise recovery.
    """
    spark = warehouse.spark
    keys = {"dim_time": time_key(), "dim_cutoff": cutoff_key()}
    finished = Warehouse(spark, staging)
    if not finished.exists("_complete"):
        fact = stored = warehouse.read("fact_trip_metrics")
        for name, key in keys.items():
            old = warehouse.read(name)
            rekeyed(old, key).write.mode("overwrite").parquet(finished.path(name))
            fact = follow_keys(fact, old, key)
        fact.distinct().write.mode("overwrite").parquet(finished.path("fact_trip_metrics"))
        for name in keys:
            if _lost_references(stored, finished.read("fact_trip_metrics"), warehouse.read(name), finished.read(name)):
                raise LoadCheckError(f"references into {name} would be lost, nothing replaced")
        mark_complete(spark, staging)
    for name in keys:
        key = STAR_TABLES[name].names[0]
        warehouse.append(name, finished.read(name).join(warehouse.read(name).select(key), key, "left_anti"))
    for name in ("fact_trip_metrics", *keys):
        finished.read(name).write.mode("overwrite").parquet(table_path(warehouse.root, name))
        if stop_after == name:
            raise LoadInterrupted(f"migration stopped after replacing {name}")
