"""Committed stages, versioned tables and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import retail as ops
from tillroll.sources import store
from tillroll.sources.schemas import INVOICE_LINES, INVOICE_VOIDS, PRICE_BARS
from tillroll.streaming import merge


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_materialize_builds_once_and_ignores_uncommitted(spark):
    stage = os.path.join(fresh_dir(), "stage")
    os.makedirs(os.path.join(stage, "attempt=00000000000000000001-stale"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert store.materialize(spark, stage, build).count() == 5
    assert store.materialize(spark, stage, build).count() == 5
    assert len(calls) == 1
    assert not store.committed_attempt(spark, stage).endswith("stale")


def test_a_replaced_file_in_a_subfolder_changes_the_fingerprint(spark):
    folder = fresh_dir()
    spark.range(8).selectExpr("id", "id % 2 as half").write.partitionBy("half").parquet(f"{folder}/table")
    before = store.fingerprint(spark, [f"{folder}/table"])
    assert store.fingerprint(spark, [f"{folder}/table"]) == before
    found = store.input_files(spark, f"{folder}/table").where("path like '%half=1%'").first()
    # As long as before, but written later.
    os.utime(found["path"].removeprefix("file:"), (1_000_000_000, 1_000_000_000))
    assert store.fingerprint(spark, [f"{folder}/table"]) != before


def bar(symbol, day, close, loaded):
    return (symbol, dt.date(2020, 1, day), 1.0, 2.0, 0.5, close, 10, close,
            dt.datetime(2020, 2, 1) + dt.timedelta(days=loaded))


def test_upsert_bars_latest_wins_and_replay_is_skipped(spark):
    table = os.path.join(fresh_dir(), "bars")
    first = spark.createDataFrame([bar("S", 2, 1.0, 1), bar("S", 3, 1.1, 1)], PRICE_BARS)
    newer = spark.createDataFrame([bar("S", 2, 1.5, 5)], PRICE_BARS)
    older = spark.createDataFrame([bar("S", 3, 9.9, -1)], PRICE_BARS)
    merge.upsert_bars(spark, table, first, "b1")
    merge.upsert_bars(spark, table, newer, "b2")
    merge.upsert_bars(spark, table, older, "b3")
    again = merge.upsert_bars(spark, table, newer, "b2")
    got = {r["date"].day: r["close"] for r in again.collect()}
    assert got == {2: 1.5, 3: 1.1}
    assert store.committed_tags(spark, f"{table}/versions") == {"b1", "b2", "b3"}


def test_bar_upsert_rewrites_only_touched_months(spark):
    table = os.path.join(fresh_dir(), "bars")
    jan = spark.createDataFrame([bar("S", 2, 1.0, 1)], PRICE_BARS)
    feb = spark.createDataFrame(
        [("S", dt.date(2020, 2, 3), 1.0, 2.0, 0.5, 1.2, 10, 1.2, dt.datetime(2020, 3, 1))], PRICE_BARS)
    merge.upsert_bars(spark, table, jan.unionByName(feb), "both")
    before = store.current_keyed_parts(spark, table)
    restated = spark.createDataFrame(
        [("S", dt.date(2020, 2, 3), 1.0, 2.0, 0.5, 1.3, 10, 1.3, dt.datetime(2020, 3, 5))], PRICE_BARS)
    merge.upsert_bars(spark, table, restated, "feb-restated")
    after = store.current_keyed_parts(spark, table)
    assert after["2020-01"] == before["2020-01"]
    assert after["2020-02"] != before["2020-02"]
    closes = {r["date"]: r["close"] for r in merge.read_bars(spark, table).collect()}
    assert closes == {dt.date(2020, 1, 2): 1.0, dt.date(2020, 2, 3): 1.3}


def line(no, code, q, cust, loaded_day):
    return (no, code, "X", q, dt.datetime(2021, 3, 1), Decimal("2.000"), cust, "UK",
            dt.datetime(2021, 3, loaded_day))


def test_late_lines_merge_into_invoices_once(spark):
    table = os.path.join(fresh_dir(), "invoices")
    voids = spark.createDataFrame([], INVOICE_VOIDS)
    early = spark.createDataFrame([line("1", "A", 1, 7, 1), line("2", "B", 2, None, 1)], INVOICE_LINES)
    late = spark.createDataFrame([line("1", "B", 3, 7, 9), line("2", "B", None, None, 9)], INVOICE_LINES)
    merge.merge_lines_into_invoices(spark, table, ops.clean_transactions(early, voids), "early")
    merge.merge_lines_into_invoices(spark, table, ops.clean_transactions(late, voids), "late")
    state = merge.merge_lines_into_invoices(spark, table, ops.clean_transactions(late, voids), "late")
    got = {r["invoice_no"]: r for r in merge.invoice_view(state).collect()}
    whole = ops.build_invoices(ops.clean_transactions(early.unionByName(late), voids))
    want = {r["invoice_no"]: r for r in whole.collect()}
    assert got == want
    assert got["1"]["line_items"] == 2 and got["1"]["item_quantity"] == 4
    assert got["2"]["item_quantity"] == 2 and got["2"]["line_items"] == 1


def test_void_after_line_updates_status(spark):
    table = os.path.join(fresh_dir(), "clean")
    no_voids = spark.createDataFrame([], INVOICE_VOIDS)
    batch = spark.createDataFrame([line("9", "A", 1, 1, 1), line("8", "A", 1, 1, 1)], INVOICE_LINES)
    merge.apply_line_batch(spark, table, batch, no_voids, "l1")
    voids = spark.createDataFrame([("9", dt.datetime(2021, 4, 1), None)], INVOICE_VOIDS)
    merge.apply_void_batch(spark, table, voids, "v1")
    out = merge.apply_void_batch(spark, table, voids, "v1")
    status = {r["invoice_no"]: r["invoice_status"] for r in out.collect()}
    assert status == {"9": "Cancelled", "8": None}
    assert out.where(F.col("invoice_no") == "9").count() == 1


def test_void_known_before_its_lines_rewrites_nothing(spark):
    table = os.path.join(fresh_dir(), "clean")
    voids = spark.createDataFrame([("9", dt.datetime(2021, 3, 1), None)], INVOICE_VOIDS)
    batch = spark.createDataFrame([line("9", "A", 1, 1, 1), line("8", "A", 1, 1, 1)], INVOICE_LINES)
    merge.apply_line_batch(spark, table, batch, voids, "l1")
    before = store.current_parts(spark, table)
    out = merge.apply_void_batch(spark, table, voids, "v1")
    assert store.current_parts(spark, table) == before
    assert {r["invoice_no"]: r["invoice_status"] for r in out.collect()} == {"9": "Cancelled", "8": None}


def test_late_line_rewrites_only_its_block_of_invoices(spark):
    table = os.path.join(fresh_dir(), "invoices")
    voids = spark.createDataFrame([], INVOICE_VOIDS)
    first = spark.createDataFrame(
        [line("536001", "A", 1, 7, 1), line("581002", "B", 2, 8, 1), line("C581003", "B", -1, 8, 1)],
        INVOICE_LINES)
    merge.merge_lines_into_invoices(spark, table, ops.clean_transactions(first, voids), "first")
    before = store.current_keyed_parts(spark, table)
    late = spark.createDataFrame([line("581002", "C", 4, 8, 20)], INVOICE_LINES)
    state = merge.merge_lines_into_invoices(spark, table, ops.clean_transactions(late, voids), "late")
    after = store.current_keyed_parts(spark, table)
    assert set(before) == {"n53", "n58"}
    assert after["n53"] == before["n53"] and after["n58"] != before["n58"]
    got = {r["invoice_no"]: (r["line_items"], r["item_quantity"])
           for r in merge.invoice_view(state).collect()}
    assert got == {"536001": (1, 1), "581002": (2, 6), "C581003": (1, -1)}
