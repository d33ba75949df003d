"""Readers for raw trip exports, landed trip files and stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import FEED_SCHEMA, RAW_SCHEMA, STAR_TABLES
from tripmart.sources.csv_exports import read_csv_records, readable_rows


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of one Parquet table; warehouse tables get their declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    if name in STAR_TABLES:
        return conform(df, STAR_TABLES[name])
    return df


def _cast_to(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.IntegerType) and isinstance(source, T.StringType):
        # Text numbers go through decimal so '14.0' reads as 14; a true fraction fails.
        dec = c.cast("decimal(38,18)")
        return F.when(dec == F.floor(dec), dec.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("not an integer: "), c))
        )
    return c.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Undeclared columns are dropped; a declared column missing from the source
    reads as NULL (for tables written before that column existed).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_cast_to(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Spread inputs that arrive as few large row groups (or unsplittable compressed CSV)
# over at least this many tasks before CPU-heavy cleaning; 0 (the default) leaves the
# scan's own split alone, which is right for large inputs of many files.
MIN_PARTITIONS_CONF = "spark.tripmart.minInputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``spark.tripmart.minInputPartitions`` tasks when its scan has fewer."""
    want = int(df.sparkSession.conf.get(MIN_PARTITIONS_CONF, "0") or 0)
    if want and df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_trip_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw trip export with the 22 declared load columns, times still text.

    ``fmt`` is ``parquet`` or ``csv``.  Of CSV files only the readable records are returned;
    ``tripmart.plans.csv_load`` loads such files and keeps the others.
    """
    if fmt == "csv":
        return spread(readable_rows(read_csv_records(spark, path)))
    return spread(conform(spark.read.format(fmt).load(path), RAW_SCHEMA))


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed trip files: the 22 load columns plus source_file and landed_at."""
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return spread(conform(df, FEED_SCHEMA))


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip export table of a data folder, all of its columns."""
    return spark.read.parquet(table_path(folder, "trip_data"))


def trip_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip export of a data folder with the declared 22-column schema."""
    return read_trip_export(spark, table_path(folder, "trip_data"))


def trip_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trip rows of a data folder with file name and landing time."""
    return read_landed(spark, table_path(folder, "trip_feed"))
