"""Streaming jobs over landing folders written by the test (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tillroll.operators import retail as ops
from tillroll.sources.schemas import INVOICE_LINES, INVOICE_VOIDS, PRICE_BARS
from tillroll.streaming import jobs, merge


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def deliver(spark, rows, schema, landing: str, name: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, name))


def bar(day, close, loaded_day):
    return ("S", dt.date(2020, 1, day), 1.0, 2.0, 0.5, close, 10, close,
            dt.datetime(2020, 1, loaded_day, 18))


def test_latest_bars_stream_restarts_without_double_application(spark):
    root = fresh_dir()
    landing, table, ck = f"{root}/landing", f"{root}/bars", f"{root}/ck"
    deliver(spark, [bar(2, 1.0, 2), bar(3, 1.1, 3)], PRICE_BARS, landing, "d1")
    deliver(spark, [bar(2, 1.5, 9)], PRICE_BARS, landing, "d2")
    jobs.run_to_end(jobs.start_latest_bars(spark, f"{landing}/*", table, ck))
    # An older restatement arrives after the restart: it must not win.
    deliver(spark, [bar(3, 9.9, 1), bar(4, 1.2, 4)], PRICE_BARS, landing, "d3")
    jobs.run_to_end(jobs.start_latest_bars(spark, f"{landing}/*", table, ck))
    jobs.run_to_end(jobs.start_latest_bars(spark, f"{landing}/*", table, ck))
    got = {r["date"].day: r["close"] for r in merge.read_bars(spark, table).collect()}
    assert got == {2: 1.5, 3: 1.1, 4: 1.2}


def line(no, qty, price, country, day, hour=9, loaded_day=None):
    return (no, "10001", "CUP", qty, dt.datetime(2021, 3, day, hour), Decimal(price), 7, country,
            dt.datetime(2021, 3, loaded_day or day, 23))


def test_running_revenue_equals_batch(spark):
    root = fresh_dir()
    landing, table, ck = f"{root}/landing", f"{root}/revenue", f"{root}/ck"
    voids = spark.createDataFrame([("536002", dt.datetime(2021, 3, 5), None)], INVOICE_VOIDS)
    first = [line("536001", 2, "1.500", "EIRE", 1), line("536002", 5, "1.000", "France", 1)]
    second = [line("536003", 1, "2.000", "France", 2), line("C536001", -1, "1.500", "EIRE", 2)]
    deliver(spark, first, INVOICE_LINES, landing, "d1")
    jobs.run_to_end(jobs.start_revenue_by_country(spark, f"{landing}/*", voids, table, ck))
    deliver(spark, second, INVOICE_LINES, landing, "d2")
    jobs.run_to_end(jobs.start_revenue_by_country(spark, f"{landing}/*", voids, table, ck))
    from tillroll.sources import store

    got = {r["country"]: float(r["revenue"]) for r in store.read_current(spark, table).collect()}
    batch = spark.createDataFrame(first + second, INVOICE_LINES)
    invoices = ops.build_invoices(ops.clean_transactions(batch, voids))
    want = {r["country"]: float(r["revenue"])
            for r in ops.revenue_by_country(ops.regular_invoices(invoices)).collect()}
    assert got == want == {"Ireland": 3.0, "France": 2.0}


def test_an_invoice_table_refuses_a_new_checkpoint(spark):
    root = fresh_dir()
    voids = spark.createDataFrame([], INVOICE_VOIDS)
    deliver(spark, [line("1", 1, "1.000", "UK", 1)], INVOICE_LINES, f"{root}/landing", "d1")
    start = lambda ck: jobs.start_invoices(spark, f"{root}/landing/*", voids, f"{root}/table", f"{root}/{ck}")
    jobs.run_to_end(start("ck"))
    deliver(spark, [line("1", 2, "1.000", "UK", 1)], INVOICE_LINES, f"{root}/landing", "d2")
    jobs.run_to_end(start("ck"))
    with pytest.raises(StreamingQueryException, match="count twice"):
        jobs.run_to_end(start("other"))
    assert [r.item_quantity for r in merge.read_invoice_state(spark, f"{root}/table").collect()] == [3]


@pytest.mark.parametrize("files", [1, 4])
def test_daily_sales_close_after_lateness(spark, files):
    root = fresh_dir()
    landing, sink, ck = f"{root}/landing", f"{root}/daily", f"{root}/ck"
    voids = spark.createDataFrame([], INVOICE_VOIDS)
    deliver(spark, [line("1", 1, "1.000", "UK", 1), line("2", 2, "1.000", "UK", 2)],
            INVOICE_LINES, landing, "d1")
    deliver(spark, [line("3", 4, "1.000", "UK", 10)], INVOICE_LINES, landing, "d2")
    deliver(spark, [line("6", 32, "1.000", "UK", 11)], INVOICE_LINES, landing, "d2b")
    # Loaded ten days after its invoice: it does not count, whatever the batch it comes in.
    deliver(spark, [line("4", 8, "1.000", "UK", 1, hour=12, loaded_day=11)], INVOICE_LINES, landing, "d3")
    deliver(spark, [line("5", 16, "1.000", "UK", 20)], INVOICE_LINES, landing, "d4")
    jobs.run_to_end(jobs.start_daily_sales(spark, f"{landing}/*", voids, sink, ck, max_files_per_trigger=files))
    jobs.run_to_end(jobs.start_late_sales(spark, f"{landing}/*", voids, f"{root}/late", f"{root}/ck_late"))
    assert [r.invoice_no for r in spark.read.parquet(f"{root}/late").collect()] == ["4"]
    days = {r["sales_date"]: (r["lines"], float(r["revenue"]))
            for r in spark.read.parquet(sink).collect()}
    assert days[dt.date(2021, 3, 1)] == (1, 1.0)
    assert days[dt.date(2021, 3, 2)] == (1, 2.0)
    # Every line is counted, late, or of a day that is still open.
    assert days.keys() == {dt.date(2021, 3, day) for day in (1, 2, 10, 11)}
