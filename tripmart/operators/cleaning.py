"""Cleaning of raw trip rows: staging, time normalisation and row screens.

All of these are narrow row-level plans (projections and filters), so a
cleaning run over the whole export is one pass with no shuffle, except the
reject summary, which is a single partially aggregated count.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timestamps import FORM_CLOCK, parse_trip_time, time_text_form
from tripmart.schemas import JUNK_TOKENS, RAW_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS


class BadTimestampsError(ValueError):
    """Raised when a load is configured to fail on unreadable time values."""


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def stage_trips(raw: DataFrame, key: str = "trip_uuid") -> DataFrame:
    """Keep the 22 load columns of raw rows whose trip key is present (not NULL)."""
    return raw.select(*RAW_COLUMNS).filter(F.col(key).isNotNull())


def parsed_name(c: str) -> str:
    return f"__parsed_{c}"


def with_parsed_times(
    staged: DataFrame, run_date: _dt.date | str, cols: list[str] = TIME_COLUMNS
) -> DataFrame:
    """Add a parsed timestamp column next to each time text column, plus a bad-row flag.

    The parse sits in a one-row ``inline`` generator: filters on the parsed values cannot
    be pushed below a generator, so it is never copied into later filters.
    """
    times = F.struct(*[parse_trip_time(c, run_date).alias(parsed_name(c)) for c in cols])
    parsed = staged.select(*staged.columns, F.inline(F.array(times)))
    bad = _any([F.col(c).isNotNull() & F.col(parsed_name(c)).isNull() for c in cols])
    return parsed.withColumn("__bad_time", bad)


def normalize_timestamps(
    staged: DataFrame,
    run_date: _dt.date | str,
    on_error: str = "quarantine",
    cols: list[str] = TIME_COLUMNS,
) -> DataFrame:
    """Turn the four time text columns into timestamp_ntz, clock strings anchored on ``run_date``.

    Rows with any present but unreadable time are set aside (``on_error="quarantine"``),
    or the call raises ``BadTimestampsError`` before anything downstream runs
    (``on_error="fail"``).  Unreadable values are detected on the staged rows, before
    any incomplete or junk row is deleted, so filter order cannot hide them.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = with_parsed_times(staged, run_date, cols)
    if on_error == "fail":
        sample = parsed.filter("__bad_time").select(*cols).limit(5).collect()
        if sample:
            raise BadTimestampsError(f"unreadable time values, for example {sample}")
    good = parsed.filter(~F.col("__bad_time"))
    return good.select(
        *[F.col(parsed_name(c)).alias(c) if c in cols else F.col(c) for c in staged.columns]
    )


def quarantine_bad_timestamps(
    staged: DataFrame, run_date: _dt.date | str, cols: list[str] = TIME_COLUMNS
) -> DataFrame:
    """One row per (staged row, time column) whose value is present but unreadable."""
    parsed = with_parsed_times(staged, run_date, cols).filter("__bad_time")
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("bad_value"),
                (F.col(c).isNotNull() & F.col(parsed_name(c)).isNull()).alias("bad"),
            )
            for c in cols
        ]
    )
    return (
        parsed.select("trip_uuid", F.inline(entries))
        .filter("bad")
        .select("trip_uuid", "column_name", "bad_value")
    )


def drop_incomplete(df: DataFrame, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """Keep rows with a value in every listed column."""
    return df.na.drop(how="any", subset=cols)


def junk_condition(cols: list[str] = TEXT_COLUMNS, tokens: list[str] = JUNK_TOKENS) -> Column:
    """True when any listed text column equals a missing-value token exactly (NULL is not a token)."""
    return _any([F.coalesce(F.col(c).isin(tokens), F.lit(False)) for c in cols])


def drop_junk_tokens(
    df: DataFrame, cols: list[str] = TEXT_COLUMNS, tokens: list[str] = JUNK_TOKENS
) -> DataFrame:
    """Remove rows where a text column is exactly a missing-value token; NULLs are kept."""
    return df.filter(~junk_condition(cols, tokens))


def clean_trips(
    raw: DataFrame, run_date: _dt.date | str, on_error: str = "quarantine"
) -> DataFrame:
    """Cleaned staging rows: keyed, normalised, complete and free of junk tokens.

    Repeated rows stay repeated.  Route types outside the domain are not removed here.
    """
    staged = stage_trips(raw)
    normalized = normalize_timestamps(staged, run_date, on_error)
    return drop_junk_tokens(drop_incomplete(normalized))


def clean_trips_with_forms(raw: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Cleaned rows plus, per time column, whether its text was a clock string (date lost).

    Adds boolean columns ``<time column>_is_clock``.  Used by reports that must leave
    out dates that were only anchored on the run date.
    """
    staged = stage_trips(raw).withColumns(
        {f"{c}_is_clock": time_text_form(c) == FORM_CLOCK for c in TIME_COLUMNS}
    )
    parsed = with_parsed_times(staged, run_date).filter(~F.col("__bad_time"))
    normalized = parsed.select(
        *[
            F.col(parsed_name(c)).alias(c) if c in TIME_COLUMNS else F.col(c)
            for c in staged.columns
        ]
    )
    return drop_junk_tokens(drop_incomplete(normalized, RAW_COLUMNS))


def reject_reason(parsed: DataFrame) -> Column:
    """First failing cleaning rule of a row of ``with_parsed_times`` output."""
    return (
        F.when(F.col("trip_uuid").isNull(), F.lit("null_key"))
        .when(F.col("__bad_time"), F.lit("bad_time"))
        .when(_any([F.col(c).isNull() for c in RAW_COLUMNS]), F.lit("incomplete"))
        .when(junk_condition(), F.lit("junk_token"))
        .otherwise(F.lit("kept"))
    )


def cleaning_rejects_by_reason(raw: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Rows removed per first failing rule (null_key, bad_time, incomplete, junk_token) and kept."""
    parsed = with_parsed_times(raw.select(*RAW_COLUMNS), run_date)
    return (
        parsed.select(reject_reason(parsed).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
