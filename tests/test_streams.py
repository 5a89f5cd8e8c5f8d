"""Streaming ingestion equals the batch result and resumes after a stop."""

import os
import tempfile

from pyspark.sql import functions as F

from tidemark.operators.envelope import change_bronze
from tidemark.operators.log import distinct_coordinates
from tidemark.plans import cdc
from tidemark.sources.lakehouse import Lakehouse


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _rows(df, cols):
    return _sorted(df.select(*cols).collect())


def test_bronze_images_are_exact_text(spark, sf001):
    import json

    rows = cdc.cdc_bronze(spark, sf001).where("after_json IS NOT NULL").select("after_json", "value_json").collect()
    assert rows
    for r in rows:
        assert r["after_json"] in r["value_json"]
        assert json.loads(r["after_json"]) == json.loads(r["value_json"])["payload"]["after"]


def test_bronze_rerun_adds_nothing(spark, sf0001):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    log = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    topics = ["appsrv.public.customers", "appsrv.public.drivers"]
    cdc.ingest_changes(lake, log, topics, cdc.utc_now())
    n = cdc.read_bronze(lake).count()
    cdc.ingest_changes(lake, log, topics, cdc.utc_now())
    assert cdc.read_bronze(lake).count() == n == change_bronze(log, F.current_timestamp()).count()
    assert os.path.isdir(lake.path("cdc_bronze"))
