"""Session settings and the shared working folder.

Jobs call :func:`prepare_session` before building plans.  It pins the
session time zone to UTC (every time in the data model is UTC) and makes
JSON objects with a repeated key keep the last value, as JSON readers
usually do, instead of failing the whole record.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on."""
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@lru_cache(maxsize=None)
def _single_machine_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="tidemark-")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints written by jobs.

    This is the folder that ``spark.checkpoint.dir`` names.  A session whose
    driver and executors are one process (master ``local`` or ``local[n]``)
    may leave it unset and gets a new temporary folder; on a cluster a
    missing setting is an error, because executors would not find each
    other's files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _single_machine_folder(context.applicationId)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/tidemark-runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut the lineage of ``df``: write it as Parquet in a new folder under
    :func:`shared_folder` and read it back.

    Every later use sees the same rows, even for plans with nondeterministic
    steps, lost executors do not force a recompute of the stages above, and
    later reads still prune columns and know the table's size.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
