"""Source tables read from the mirrored database through Spark's JDBC reader.

The mirror's source database is read only for reconciliation and drift
checks.  Large tables are read in parallel slices of the key range; counts
are pushed to the database as a query so only one row travels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                      key: str = "id", slices: int | None = None, key_range: tuple[int, int] | None = None) -> DataFrame:
    """A source table as a DataFrame, read in ``slices`` parallel ranges of
    ``key`` when ``key_range`` (lowest, highest) is given."""
    props = dict(properties or {})
    if slices and key_range:
        lo, hi = key_range
        return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                               numPartitions=slices, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def source_row_count(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """One row ``rows``: the table's row count, computed by the database."""
    query = f"(SELECT COUNT(*) AS rows FROM {table}) AS counted"
    return spark.read.jdbc(url, query, properties=dict(properties or {}))
