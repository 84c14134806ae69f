"""Table readers reject a stored layout that differs from the declared schema."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillroll.sources import tables
from tillroll.sources.schemas import INVOICE_VOIDS


def write(spark, rows, schema) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "invoice_voids.parquet"))
    return folder


def test_declared_layout_reads(spark):
    folder = write(spark, [("536365", dt.datetime(2021, 3, 1), None)], INVOICE_VOIDS)
    df = tables.invoice_voids(spark, folder)
    assert df.schema == INVOICE_VOIDS and df.count() == 1


def test_missing_column_fails(spark):
    folder = write(spark, [("536365", None)], "invoice_no string, reason string")
    with pytest.raises(tables.SchemaMismatch, match="missing column voided_at"):
        tables.invoice_voids(spark, folder)


def test_retyped_column_fails(spark):
    folder = write(spark, [(536365, dt.datetime(2021, 3, 1), None)],
                   "invoice_no bigint, voided_at timestamp_ntz, reason string")
    with pytest.raises(tables.SchemaMismatch, match="invoice_no is bigint"):
        tables.invoice_voids(spark, folder)


def test_register_views_for_sql(spark, small_dir):
    names = tables.register_views(spark, small_dir, ("invoice_lines", "countries"))
    assert names == ["invoice_lines", "countries"]
    n = spark.sql("SELECT count(*) AS n FROM invoice_lines").first()["n"]
    assert n == tables.invoice_lines(spark, small_dir).count()
    assert {t.name for t in spark.catalog.listTables()} >= {"invoice_lines", "countries"}


def test_materialized_stage_as_view(spark):
    from tillroll.sources import store

    stage = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stage")
    store.materialize(spark, stage, lambda: spark.range(3), view_name="three_rows")
    assert spark.sql("SELECT sum(id) AS s FROM three_rows").first()["s"] == 3


def test_ingestion_stores_lines_and_incomplete_report(spark, odd_dir):
    from tillroll.plans import retail
    from tillroll.sources import store

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(store.STORE_ROOT_CONF, root)
    try:
        lines = retail.ingest_invoice_lines(spark, odd_dir)
        assert lines.count() == tables.invoice_lines(spark, odd_dir).count()
        ingest = os.path.join(root, "ingest")
        (key,) = os.listdir(ingest)
        report_dir = store.committed_attempt(spark, os.path.join(ingest, key, "incomplete_report"))
        report = spark.read.parquet(report_dir).first()
        want = retail.incomplete_lines_report(spark, odd_dir).first()
        assert report == want and report["n_incomplete"] > 0
    finally:
        spark.conf.unset(store.STORE_ROOT_CONF)


def test_fingerprint_follows_input_files(spark):
    from tillroll.sources import store

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "invoice_voids.parquet")
    spark.createDataFrame([("1", dt.datetime(2021, 3, 1), None)], INVOICE_VOIDS).write.parquet(path)
    first = store.fingerprint(spark, [path])
    assert store.fingerprint(spark, [path]) == first
    other = os.path.join(folder, "other.parquet")
    spark.createDataFrame([("1", dt.datetime(2021, 3, 1), None), ("2", dt.datetime(2021, 3, 2), None)],
                          INVOICE_VOIDS).write.parquet(other)
    assert store.fingerprint(spark, [other]) != first
