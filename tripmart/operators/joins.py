"""Joins of fact rows with the location dimension in both of its roles.

Nothing is broadcast by hand: Spark does so below its own size threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def role_pairs(fact: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Each fact row twice, once per role: (role, location_id, measures...), from one scan."""
    measures = measures or []
    roles = F.array(
        F.struct(F.lit("source").alias("role"), F.col("source_location_id").alias("location_id")),
        F.struct(
            F.lit("destination").alias("role"),
            F.col("destination_location_id").alias("location_id"),
        ),
    )
    return fact.select(*measures, F.inline(roles))


def with_location(pairs: DataFrame, locations: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join of (role, location_id) rows to location attributes.

    NULL or unknown ids pair with nothing; an id stored twice pairs twice.
    """
    return pairs.join(locations.select("location_id", *cols), "location_id", "inner")


def with_endpoints(fact: DataFrame, locations: DataFrame, col: str) -> DataFrame:
    """Fact rows paired with the source and the destination location attribute ``col``.

    Adds ``source_<col>`` and ``destination_<col>``; rows lacking either match drop.
    """
    loc = locations.select("location_id", col)
    src = loc.select(
        F.col("location_id").alias("source_location_id"), F.col(col).alias(f"source_{col}")
    )
    dst = loc.select(
        F.col("location_id").alias("destination_location_id"),
        F.col(col).alias(f"destination_{col}"),
    )
    return fact.join(src, "source_location_id", "inner").join(dst, "destination_location_id", "inner")


def with_stored_key(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rows with the key under which a stored dimension holds their values, NULL if it does not.

    Values are all columns of ``dimension`` after its key, and NULL equals NULL.  Where a
    table of older random keys holds values twice, the smallest key counts.
    """
    key, *values = dimension.columns
    known = dimension.groupBy(*[F.col(c).alias(f"__{c}") for c in values]).agg(F.min(key).alias(key))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in values])
    return rows.drop(key).join(known, same, "left").select(*[c for c in rows.columns if c != key], key)
