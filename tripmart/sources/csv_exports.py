"""Trip exports delivered as CSV, whose number columns may hold anything.

Every value is first read as text.  A record is unreadable when a column cannot hold its
value (no number, or a fraction in an integer column), or when values are missing at its
end; it is kept with the first such column in load order and that column's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import RAW_COLUMNS, RAW_FIELDS

RECORD = "record"


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a text in a column's type, NULL when it has none there.  ``14.0`` is 14."""
    if isinstance(kind, T.IntegerType):
        number = text.try_cast("decimal(38,18)")
        return F.when(number == F.floor(number), number.try_cast(kind))
    return text.try_cast(kind)


def read_csv_records(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """The load columns as text, with bad_column and bad_value, which are NULL for readable records.

    Columns are taken by the names in the header, which every file must have alike.  Text keeps
    its blanks, quotes and line breaks; an empty value is NULL and a quoted empty one is empty
    text.  Values missing at the end have a NULL bad_value, and empty ones right before them
    count as missing too.  A record of too many values has itself as bad_value, under ``record``.

    Quoted line breaks mean that a file cannot be split: large exports should be many files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("lineSep", line_end).option("escape", '"')
    # What an empty value reads as; it must differ from the text of a quoted one.
    reader = reader.option("nullValue", "\0")
    names = reader.csv(path).columns
    if missing := set(RAW_COLUMNS) - set(names):
        raise ValueError(f"the export lacks the columns {sorted(missing)}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, RECORD]])
    rows = reader.schema(schema).option("enforceSchema", False).option("columnNameOfCorruptRecord", RECORD).csv(path)

    last = F.greatest(F.lit(-1), *[F.when(F.col(f"`{name}`").isNotNull(), F.lit(at)) for at, name in enumerate(names)])
    uneven = F.col(RECORD).isNotNull()
    problems = [
        F.when(
            (F.col(name).isNotNull() & _typed(F.col(name), kind).isNull()) | (uneven & (last < names.index(name))),
            F.struct(F.lit(name).alias("column"), F.col(name).alias("value")),
        )
        for name, kind in RAW_FIELDS
    ]
    other = F.when(uneven, F.struct(F.lit(RECORD).alias("column"), F.col(RECORD).alias("value")))
    return rows.withColumn("bad", F.coalesce(*problems, other)).select(
        *RAW_COLUMNS, F.col("bad.column").alias("bad_column"), F.col("bad.value").alias("bad_value")
    )


def readable_rows(records: DataFrame) -> DataFrame:
    """Readable records of ``read_csv_records`` with the declared column types."""
    return records.filter("bad_column IS NULL").select(*[_typed(F.col(name), kind).alias(name) for name, kind in RAW_FIELDS])
