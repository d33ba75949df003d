"""A star-schema warehouse kept as Parquet tables under one root folder.

Tables live at ``<root>/<name>.parquet``, the same layout as the input data
folders, and are always read with their declared schema.  A table written
before a column existed reads that column as NULL, which is how the state
column was added to the location dimension.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.schemas import RAW_SCHEMA, STAR_TABLES
from tripmart.sources.tables import conform, table_path

# Content keys are hexadecimal text; zstd halves it, Spark's default codec leaves it as it is.
CODEC = "zstd"

QUARANTINE = "quarantine"
UNREADABLE = "quarantine_unreadable"
# Complete raw rows, so that they can be corrected and loaded again.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType(), True),
        *RAW_SCHEMA.fields,
        T.StructField("run_date", T.StringType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)
RELEASED = "quarantine_released"
RELEASED_SCHEMA = T.StructType([QUARANTINE_SCHEMA[c] for c in ("trip_uuid", "reason", "run_date", "batch")])


class Warehouse:
    """Path-based access to the five star tables (and the load quarantine) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create(self) -> None:
        """Create every missing star table as an empty typed table; existing tables are left alone."""
        for name, schema in STAR_TABLES.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = STAR_TABLES[name]
        return conform(self.spark.read.schema(schema).parquet(self.path(name)), schema)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in STAR_TABLES}

    def append(self, name: str, df: DataFrame) -> None:
        conform(df, STAR_TABLES[name]).write.mode("append").option("compression", CODEC).parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame, staging_root: str) -> None:
        """Replace a table's rows only after the new rows are completely written elsewhere.

        ``rows`` is first written to ``staging_root``; the table is then overwritten from
        that finished copy, so a failure at any point leaves either the old table or a
        complete copy to finish from.
        """
        staged_path = f"{staging_root.rstrip('/')}/{name}.parquet"
        conform(rows, STAR_TABLES[name]).write.mode("overwrite").parquet(staged_path)
        finished = self.spark.read.schema(STAR_TABLES[name]).parquet(staged_path)
        finished.write.mode("overwrite").parquet(self.path(name))

    def write_quarantine(self, rows: DataFrame) -> None:
        """Store the rows that a load (``run_date``, ``batch``) set aside; its retry replaces them."""
        self._write_set_aside(QUARANTINE, conform(rows, QUARANTINE_SCHEMA))

    def write_unreadable(self, records: DataFrame) -> None:
        """Store records that have no typed form, as text, in the same way."""
        self._write_set_aside(UNREADABLE, records)

    def _write_set_aside(self, name: str, rows: DataFrame) -> None:
        (
            rows.write.mode("overwrite")
            .option("compression", CODEC)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date", "batch")
            .parquet(self.path(name))
        )

    def read_quarantine(self) -> DataFrame:
        """Rows still set aside: those of released trips are kept in the table but left out."""
        rows = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.path(QUARANTINE))
        if not self.exists(RELEASED):
            return rows
        released = self.spark.read.schema(RELEASED_SCHEMA).parquet(self.path(RELEASED))
        return rows.join(released, released.columns, "left_anti").select(*QUARANTINE_SCHEMA.names)

    def release(self, rows: DataFrame) -> None:
        """Note that set-aside rows were loaded after all: whole trips of a load and reason."""
        rows.select(*RELEASED_SCHEMA.names).distinct().write.mode("append").parquet(self.path(RELEASED))

    @classmethod
    def seeded(cls, spark: SparkSession, source_folder: str, root: str) -> "Warehouse":
        """A new warehouse at ``root`` holding a copy of the star tables stored in ``source_folder``."""
        wh = cls(spark, root)
        for name, schema in STAR_TABLES.items():
            src = conform(spark.read.parquet(table_path(source_folder, name)), schema)
            src.write.mode("errorifexists").option("compression", CODEC).parquet(wh.path(name))
        return wh
