"""Jobs that load delivered spreadsheet exports, kept as rows of the table ``workbook_files``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import store, tables
from tillroll.sources.schemas import WORKBOOK_FILES
from tillroll.sources.workbooks import sync_workbooks


def _synced(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    path = tables.table_path(data_dir, "workbook_files")
    files = tables.read_declared(spark, path, WORKBOOK_FILES)
    folder = f"{store.store_root(spark)}/workbooks/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    return sync_workbooks(files.withColumn("size_bytes", F.octet_length("content").cast("long")), folder)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed lines of every delivered workbook. Files delivered twice are loaded twice."""
    return _synced(spark, data_dir)[1]


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered file held, which were unreadable, and which are copies of another."""
    return _synced(spark, data_dir)[0].drop("problem")
