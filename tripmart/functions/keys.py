"""Content-hash surrogate keys for the time and cutoff dimensions.

A key is a prefix plus the lower-case hex SHA-256 of the UTF-8 text of the
key's values joined by '|'.  Timestamps are written ``yyyy-MM-dd
HH:mm:ss.SSSSSS``, booleans ``true``/``false``, integers in plain digits and
NULL as ``<null>``.  Equal tuples always get equal keys, so reloading the
same rows never adds a second dimension row, and fact rows can compute
their keys directly instead of joining back to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "<null>"

TIME_KEY_PREFIX = "TIME_"
CUTOFF_KEY_PREFIX = "CUTOFF_"

TIME_KEY_COLUMNS = ["trip_creation_time", "od_start_time", "od_end_time"]
CUTOFF_KEY_COLUMNS = ["is_cutoff", "cutoff_factor", "cutoff_timestamp"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        # Cast, not formatted: formatting would read wall-clock times in the session's zone.
        plain = c.cast("string")
        text = F.concat(plain.substr(1, 19), F.lit("."), F.rpad(plain.substr(21, 6), 6, "0"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def content_key(prefix: str, cols: list[tuple[Column, T.DataType]]) -> Column:
    """prefix || sha256(v1 '|' v2 '|' ...), each value rendered as text."""
    joined = F.concat_ws("|", *[_as_text(c, t) for c, t in cols])
    return F.concat(F.lit(prefix), F.sha2(joined, 256))


def time_key(
    creation: Column | str = "trip_creation_time",
    start: Column | str = "od_start_time",
    end: Column | str = "od_end_time",
) -> Column:
    ts = T.TimestampNTZType()
    return content_key(
        TIME_KEY_PREFIX,
        [(_col(c), ts) for c in (creation, start, end)],
    )


def cutoff_key(
    is_cutoff: Column | str = "is_cutoff",
    factor: Column | str = "cutoff_factor",
    ts: Column | str = "cutoff_timestamp",
) -> Column:
    return content_key(
        CUTOFF_KEY_PREFIX,
        [
            (_col(is_cutoff), T.BooleanType()),
            (_col(factor), T.IntegerType()),
            (_col(ts), T.TimestampNTZType()),
        ],
    )
