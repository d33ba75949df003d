"""Location names that are probably one place spelled in two ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _pieces(length: Column) -> list[tuple[Column, Column]]:
    """(start, size) of the parts, one more than edits, into which a name of this length is cut."""
    parts = EDITS + 1
    borders = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return [(a + 1, b - a) for a, b in zip(borders, borders[1:])]


def _nearby(part: int, start: Column, size: Column) -> Column:
    """What stands where a part may have moved to, as (part, piece) structs."""
    places = F.sequence(F.greatest(start - EDITS, F.lit(1)), start + EDITS)
    return F.transform(places, lambda at: F.struct(F.lit(part).alias("part"), F.substring("plain", at, size).alias("piece")))


def similar_names(places: DataFrame) -> DataFrame:
    """Pairs of names at most two edits apart in one state: (location_state, name_a, name_b, edits).

    ``places`` has location_name and location_state.  Both are compared in lower case without
    outer spaces, and rows that have nothing left of either are ignored.  Names stay as given.

    Two edits leave one of three parts of a name unharmed.  So only names that have such a part
    in common, at most two places apart, are compared, and no pair is missed.
    """
    names = (
        places.select(
            F.lower(F.trim("location_state")).alias("location_state"), F.col("location_name").alias("name"),
            F.lower(F.trim("location_name")).alias("plain"),
        )
        .filter("location_state != '' AND plain != ''")
        .distinct()
        .withColumn("length", F.length("plain"))
    )
    parts = [F.struct(F.lit(i).alias("part"), F.substring("plain", a, n).alias("piece")) for i, (a, n) in enumerate(_pieces(F.col("length")))]
    cut = names.select("location_state", F.col("name").alias("one"), F.col("plain").alias("plain_one"), F.col("length").alias("cut_length"), F.inline(F.array(*parts)))
    # Where the parts of a name not longer than this one could stand in it.
    lengths = names.withColumn("cut_length", F.explode(F.sequence(F.greatest(F.col("length") - EDITS, F.lit(1)), "length")))
    found = [_nearby(i, a, n) for i, (a, n) in enumerate(_pieces(F.col("cut_length")))]
    seen = lengths.select("location_state", "name", "plain", "cut_length", F.inline(F.array_distinct(F.concat(*found))))
    pairs = seen.join(cut, ["location_state", "cut_length", "part", "piece"]).filter("name != one")
    edits = F.levenshtein("plain", "plain_one", EDITS)
    return (
        pairs.select("location_state", F.least("name", "one").alias("name_a"), F.greatest("name", "one").alias("name_b"), edits.alias("edits"))
        .filter("edits >= 0")
        .distinct()
    )
