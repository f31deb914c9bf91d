"""CSV export and import of review tables.

Header CSV with double-quote quoting, inner quotes doubled and newlines kept
inside fields. Reading uses an explicit schema and ``multiLine`` so a quoted
field with a newline stays one row; such files are not splittable, so a job
that reads them repeatedly should write Parquet after the first read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coachlens.functions.text import na_to_null
from coachlens.schema import RAW_CSV

_COMMON = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files; null as an empty field, an empty text as a quoted empty field."""
    df.write.options(**_COMMON).option("quoteAll", "false").option("emptyValue", '""').csv(path)


# Stands for a quoted empty field while reading, so it is told apart from an empty (null) field.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with the given schema (never inferred).

    An unquoted empty field is null and a quoted empty field is an empty text.
    """
    raw = (spark.read.schema(schema).options(**_COMMON).option("multiLine", "true")
           .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scraper checkpoint CSV files as sixteen text columns, pandas missing tokens as null."""
    raw = read_csv(spark, path, RAW_CSV)
    return raw.select(*[na_to_null(F.col(c)).alias(c) for c in raw.columns])


def export_reviews_csv(spark: SparkSession, store: DataFrame, path: str) -> DataFrame:
    """Write the review table as CSV files and return them read back with the table's schema."""
    write_csv(store, path)
    return read_csv(spark, path, store.schema)
