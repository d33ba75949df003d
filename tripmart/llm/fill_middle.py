"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two places between its units (a word with the white space before it).
An indexable skip list over the units finds both: each link of each lane knows how many
units and how many code points it passes.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 8


class UnitList:
    """A skip list of units by their lengths.

    The list is built once and never changed, so every eighth link, instead of a random
    one, begins a link of the lane above.
    """

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > FAN:
            units, points = self.lanes[-1]
            first = np.arange(0, len(units), FAN)
            self.lanes.append((np.add.reduceat(units, first), np.add.reduceat(points, first)))

    def points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        at = passed = 0
        for units, points in reversed(self.lanes):
            at *= FAN
            while rank and at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(points[at])
                at += 1
        return passed


def _rearranged(text: str, draws: tuple[int, int, int, int], fim_percent: int, spm_percent: int) -> tuple:
    ends = np.fromiter((m.end() for m in UNIT.finditer(text)), np.int64)
    n = len(ends)
    if not text or draws[2] % 100 >= fim_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = UnitList(np.diff(ends, prepend=0))
    low, high = (units.points_before(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draws[3] % 100 < spm_percent:
        return n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80, name: str = "fim"
) -> DataFrame:
    """``docs`` (doc_id, text) with a struct column: n, form, prefix_chars, middle_chars, output.

    ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix
    first (spm), the others with the prefix first (psm).  All choices follow from ``seed`` and
    doc_id, so rows that repeat an id are cut alike by rank.  Texts that hold a mark stay plain,
    as do empty ones; a NULL text counts as empty and a NULL doc_id as an empty one.  Texts may
    be of any length.  A column that is already called ``name`` is replaced.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(text: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [_rearranged(t, draws, fim_percent, spm_percent) for t, *draws in zip(text, a, b, c, d)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, first, 8), 16, 10).cast("long") for first in (1, 9, 17, 25)]
    return docs.withColumn(name, rearrange(F.coalesce(F.col("text").cast("string"), F.lit("")), *draws))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    first = F.substring(F.split_part(output, F.when(form == "spm", PREFIX).otherwise(SUFFIX), F.lit(1)), len(PREFIX) + 1, 2**31 - 1)
    second = F.split_part(F.split_part(output, F.when(form == "spm", PREFIX).otherwise(SUFFIX), F.lit(2)), F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
