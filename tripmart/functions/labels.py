"""Split a center label of the form ``Name (State)`` into name and state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_name(label: Column | str) -> Column:
    """Text before the first '(' with spaces (U+0020 only) removed at both ends."""
    label = F.col(label) if isinstance(label, str) else label
    return F.trim(F.split_part(label, F.lit("("), F.lit(1)))


def label_state(label: Column | str) -> Column:
    """Text between the first and second '(' with every ')' removed, then spaces trimmed.

    A label without '(' gives an empty state, never NULL.
    """
    label = F.col(label) if isinstance(label, str) else label
    return F.trim(F.replace(F.split_part(label, F.lit("("), F.lit(2)), F.lit(")"), F.lit("")))
