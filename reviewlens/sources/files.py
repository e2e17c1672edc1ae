"""CSV and JDBC exchange for the stored tables.

CSV exports must read back exactly: quotes are doubled (RFC 4180) rather than
backslash-escaped, white space is never trimmed, records may span lines, null is
written as a marker distinct from the empty string, and timestamps carry
microseconds and an offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text standing for null in CSV exports; an empty field is the empty string.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(name)).alias(name) if kind == "string" else name
                       for name, kind in df.dtypes))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV export of ``df``. Texts that start with a
    backslash get another one, so none of them looks like the null marker."""
    escaped = _map_texts(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text))
                         .otherwise(text))
    escaped.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headered CSV export with a declared schema (records may span lines)."""
    stored = (spark.read.schema(schema).options(**CSV_OPTIONS)
              .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return _map_texts(stored, lambda text: F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1))
                      .otherwise(text))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Replace (``overwrite``) or extend (``append``) a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table (or a parenthesised query) whole; with a numeric partition column the
    read is split into ``partitions`` parallel range queries."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
