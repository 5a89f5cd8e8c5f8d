"""Named input tables stored as one Parquet file or folder each in a folder.

The folder holds the raw inputs of the lakehouse: the two message logs
(``change_messages``, ``trip_messages``), the mirrored source tables
(``src_customers``, ``src_drivers``), the ``zones`` lookup, the stored
``health_runs`` history and stored ``offset_marks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.settings import prepare_session


class InputTables:
    """Reads ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a (lazy) DataFrame; each table is resolved once."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self.path(name))
        return self._tables[name]

    @property
    def change_messages(self) -> DataFrame:
        return self.read("change_messages")

    @property
    def trip_messages(self) -> DataFrame:
        return self.read("trip_messages")

    @property
    def src_customers(self) -> DataFrame:
        return self.read("src_customers")

    @property
    def src_drivers(self) -> DataFrame:
        return self.read("src_drivers")

    @property
    def zones(self) -> DataFrame:
        return self.read("zones")

    @property
    def health_runs(self) -> DataFrame:
        return self.read("health_runs")

    @property
    def offset_marks(self) -> DataFrame:
        return self.read("offset_marks")
