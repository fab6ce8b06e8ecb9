"""Relational database sources over JDBC: partitioned table reads and query results as JSON rows.

A table is read in parallel ranges of a numeric key: the least and greatest
key are asked of the database first, and Spark issues one range query per
partition (``key >= lo AND key < hi``, the first range also taking nulls and
the last open-ended), so no row is lost or repeated at a range bound.
Connection properties (driver, user, password) are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple:
    """(least, greatest) key of ``table``, computed by the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row["lo"], row["hi"]


def read_table_in_ranges(spark: SparkSession, url: str, table: str, key: str = "id", ranges: int = 8,
                         properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Every row of ``table``, read by ``ranges`` parallel range queries on ``key``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, ranges), properties=props)


def query_json_rows(spark: SparkSession, url: str, query: str, key: str = "id",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Runs ``query`` on the database; each result row as a JSON object keyed by column name.

    Decimal columns keep their exact digits in the JSON text.
    """
    rows = spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()
    return rows_as_json(rows, key)


def rows_as_json(rows: DataFrame, key: str = "id") -> DataFrame:
    """``key`` and ``row_json``: every column of the row, by name, as one JSON object."""
    return rows.select(F.col(key).cast("bigint").alias(key),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("row_json"))
