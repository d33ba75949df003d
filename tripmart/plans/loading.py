"""The daily load: clean a raw export and append new rows to all five star tables.

Steps, all as Spark plans:

1. Stage keyed raw rows, read their four time columns and store them as Parquet; all that
   follows comes from this one pass over the export.
2. Set aside every row of a new trip whose rows disagree on schedule or route type, or
   carry a route type outside the domain (they would break the trip dimension's key or
   domain).
3. Set aside rows with unreadable times (or fail before any write, when so configured).
4. Build the new rows of each table (insert-only: stored keys are skipped).
5. Store them in the shared checkpoint folder, so the rows to append stay fixed while
   tables change underneath them.
6. Check keys, route-type domain and foreign keys of the new rows; write
   nothing when a check fails.
7. Append dimensions first, then the fact, and return rows per table.

A rerun with the same input and run date appends nothing, and a rerun after
a run that stopped part-way completes it: every build skips rows already
stored, and keys are content hashes rather than random ids.

A batch may hold several landed files.  With a column that ranks them, the result is
that of loading them one after the other.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.keys import cutoff_key, time_key
from tripmart.operators.cleaning import (
    BadTimestampsError,
    parsed_name,
    drop_incomplete,
    drop_junk_tokens,
    with_parsed_times,
)
from tripmart.operators.quality import (
    check_domain,
    check_foreign_keys,
    check_not_null,
    trip_attribute_conflicts,
)
from tripmart.operators.star import (
    build_dim_cutoff,
    build_dim_location,
    build_dim_time,
    build_dim_trip,
    build_fact_trip_metrics,
    first_file_rows,
    trip_survivor_rows,
)
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import PRIMARY_KEYS, RAW_COLUMNS, STAR_TABLES, TIME_COLUMNS
from tripmart.session import checkpoint_root, computed_once
from tripmart.sources.tables import conform

SUMMARY_SCHEMA = "table_name string, rows_inserted bigint"


class LoadCheckError(RuntimeError):
    """The new rows of a load broke a key, domain or foreign-key check; nothing was written."""


class LoadInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a load that stopped part-way."""


def empty_star_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], schema) for name, schema in STAR_TABLES.items()}


def prepare_load(
    raw: DataFrame,
    stored: dict[str, DataFrame],
    run_date: _dt.date | str,
    on_error: str = "quarantine",
    file: str | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Plan the new rows of all five tables for one raw batch, without writing to any.

    Returns ``(new_rows, quarantined)``: the new rows per table, and the complete raw rows
    set aside, each once with its reason.  If ``file`` ranks landed files, new locations and
    facts keep the file that brought them in a column of that name.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    files = [file] if file else []
    staged = raw.select(*RAW_COLUMNS, *files).filter(F.col("trip_uuid").isNotNull())
    parsed = computed_once(with_parsed_times(staged, run_date), "parsed")
    attributes = computed_once(
        parsed.select("trip_uuid", *files, "route_schedule_uuid", "route_type").distinct(), "trip-attributes"
    )
    conflicts = computed_once(
        trip_attribute_conflicts(attributes, stored["dim_trip"], file).select("trip_uuid", *files), "trip-conflicts"
    )
    kept = parsed.join(conflicts, conflicts.columns, "left_anti")
    if on_error == "fail":
        sample = kept.filter("__bad_time").select(*TIME_COLUMNS).limit(5).collect()
        if sample:
            raise BadTimestampsError(f"unreadable time values, for example {sample}")
    normalized = kept.filter(~F.col("__bad_time")).select(
        *[F.col(parsed_name(c)).alias(c) if c in TIME_COLUMNS else F.col(c) for c in staged.columns]
    )
    clean = drop_junk_tokens(drop_incomplete(normalized))

    sound = attributes.join(conflicts, conflicts.columns, "left_anti")
    first_sound = first_file_rows(sound, "trip_uuid", file) if file else sound
    first_clean = first_file_rows(clean, "trip_uuid", file) if file else clean
    new_rows = {
        "dim_location": build_dim_location(clean, stored["dim_location"], file),
        "dim_trip": build_dim_trip(first_sound, stored["dim_trip"]),
        "dim_time": build_dim_time(clean, stored["dim_time"]),
        "dim_cutoff": build_dim_cutoff(clean, stored["dim_cutoff"]),
        "fact_trip_metrics": build_fact_trip_metrics(
            trip_survivor_rows(first_clean), stored["fact_trip_metrics"]
        ),
    }
    if file:
        brought_by = first_clean.groupBy("trip_uuid").agg(F.min(file).alias(file))
        new_rows["fact_trip_metrics"] = new_rows["fact_trip_metrics"].join(brought_by, "trip_uuid")
    conflicting = parsed.join(conflicts, conflicts.columns, "left_semi")
    quarantined = conflicting.select(F.lit("trip_conflict").alias("reason"), *RAW_COLUMNS).unionByName(
        kept.filter("__bad_time").select(F.lit("bad_time").alias("reason"), *RAW_COLUMNS)
    )
    return new_rows, quarantined


def check_new_rows(new_rows: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Violations among the new rows: (check, table_name, detail); empty when all pass."""
    keys = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("detail"))
            for name, df in new_rows.items()
        ],
    )
    # Short hashes cross the shuffle first; the long keys follow only where a hash repeats.
    digest = F.xxhash64("detail").alias("digest")
    suspects = computed_once(
        keys.groupBy("table_name", digest, F.col("detail").isNull().alias("missing")).count().filter("count > 1 OR missing"),
        "suspect-keys",
    )
    suspect = keys.select("*", digest).join(suspects.select("table_name", "digest"), ["table_name", "digest"], "left_semi")
    repeated = suspect.groupBy("table_name", "detail").count().filter("count > 1 OR detail IS NULL")
    parents = {
        name: stored[name].select(PRIMARY_KEYS[name]).unionByName(new_rows[name].select(PRIMARY_KEYS[name]))
        for name in STAR_TABLES
        if name != "fact_trip_metrics"
    }
    return (
        repeated.selectExpr("'primary_key' AS check", "table_name", "detail")
        .unionByName(
            check_domain(new_rows["dim_trip"], "route_type").selectExpr(
                "'route_type_domain' AS check", "'dim_trip' AS table_name", "route_type AS detail"
            )
        )
        .unionByName(
            check_not_null(new_rows["dim_location"], ["location_name"]).selectExpr(
                "'not_null' AS check", "'dim_location' AS table_name", "location_id AS detail"
            )
        )
        .unionByName(
            check_foreign_keys(new_rows["fact_trip_metrics"], **parents).selectExpr(
                "'foreign_key' AS check",
                "'fact_trip_metrics' AS table_name",
                "concat(column_name, '=', missing_value) AS detail",
            )
        )
    )


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stage_new_rows(
    spark: SparkSession, new_rows: dict[str, DataFrame], staging: str
) -> dict[str, DataFrame]:
    """Write each table's new rows under ``staging``, which cuts their lineage like a checkpoint.

    Columns that the table lacks are written too, but not read back.
    """
    for name, df in new_rows.items():
        table = STAR_TABLES[name]
        more = [field for field in df.schema.fields if field.name not in table.names]
        conform(df, T.StructType([*table.fields, *more])).write.mode("overwrite").parquet(f"{staging}/{name}.parquet")
    return read_staged(spark, staging)


# Columns that follow from a row's other ones.
CONTENT_KEYS = {"dim_time": time_key, "dim_cutoff": cutoff_key}


def fix_new_rows(new_rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's new rows, computed once; content keys are not stored but computed from their rows."""
    fixed = {}
    for name, df in new_rows.items():
        key = PRIMARY_KEYS[name]
        if name in CONTENT_KEYS:
            fixed[name] = computed_once(df.drop(key), name).select(CONTENT_KEYS[name]().alias(key), "*")
        else:
            fixed[name] = computed_once(df, name)
    return fixed


def mark_complete(spark: SparkSession, staging: str) -> None:
    """Fix a checked batch's rows for good.

    A rerun of the batch reads them back instead of recomputing against tables it may
    already have changed.
    """
    spark.range(1).write.mode("overwrite").parquet(f"{staging}/_complete.parquet")


def content_name(rows: DataFrame) -> str:
    """A name that depends on the rows alone, in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return hashlib.md5(repr(tuple(rows.agg(F.count(F.lit(1)), *sums).collect()[0])).encode()).hexdigest()


def read_staged(spark: SparkSession, staging: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(schema).parquet(f"{staging}/{name}.parquet")
        for name, schema in STAR_TABLES.items()
    }


def run_daily_load(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    run_date: _dt.date | str | None = None,
    on_error: str = "quarantine",
    stop_after: str | None = None,
    staging: str | None = None,
    create: bool = True,
    file: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load one raw batch into ``warehouse`` insert-only; returns (table_name, rows_inserted).

    ``run_date`` is today unless given.

    Without ``staging`` the new rows are fixed in a new scratch folder; a rerun recomputes
    them against the tables, which skips whatever an interrupted run already wrote.
    With ``staging`` (a folder per input batch, as a stream uses) the new rows are
    written there once; a rerun of the batch reuses them and appends only rows the
    tables still lack, so ``rows_inserted`` always describes the whole batch.

    ``file`` names a column of ``raw`` that ranks the landed files in it.

    Rows set aside are kept per load.  ``load_id`` names the load, and its retry must use the
    same name; without one, the set-aside rows name it themselves, so a repeated load that
    sets aside the very same rows on the same run date adds none.

    ``stop_after`` names a table after whose append the run raises ``LoadInterrupted``;
    it exists to exercise recovery, which is simply running the load again.
    """
    checkpoint_root(spark)
    run_date = run_date or _dt.date.today()
    if create:
        warehouse.create()
    stored = warehouse.tables()
    resumed = staging is not None and _exists(spark, f"{staging}/_complete.parquet")
    if resumed:
        fixed = read_staged(spark, staging)
    else:
        new_rows, quarantined = prepare_load(raw, stored, run_date, on_error, file)
        if staging is None:
            fixed = fix_new_rows(new_rows)
        else:
            fixed = stage_new_rows(spark, new_rows, staging)
        violations = check_new_rows(fixed, stored).limit(20).collect()
        if violations:
            raise LoadCheckError(f"new rows fail checks, nothing written: {violations}")
        set_aside = computed_once(quarantined, "set-aside")
        batch = load_id or content_name(set_aside)
        warehouse.write_quarantine(set_aside.select("*", F.lit(str(run_date)).alias("run_date"), F.lit(batch).alias("batch")))
        if staging is not None:
            mark_complete(spark, staging)
    new = {row["table_name"]: row["rows_inserted"] for row in load_summary(fixed).collect()}
    for name in STAR_TABLES:
        rows = fixed[name]
        if not new[name]:
            continue
        if resumed:
            key = PRIMARY_KEYS[name]
            rows = rows.join(warehouse.read(name).select(key), key, "left_anti")
        warehouse.append(name, rows)
        if stop_after == name:
            raise LoadInterrupted(f"load stopped after appending {name}")
    return load_summary(fixed)


def load_summary(fixed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_inserted) of a load's fixed new rows, as one lazy aggregate."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_inserted"))
        for name, df in fixed.items()
    ]
    return reduce(DataFrame.unionByName, parts)
