"""Partner products and weekly demand: against SQL on the table sets, and on small made-up sales."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest
from tillroll.operators import demand


def sales(spark, rows):
    return spark.createDataFrame(
        [(code, dt.datetime.fromisoformat(day), units, 1.0) for code, day, units in rows],
        "stock_code string, invoice_date timestamp_ntz, quantity int, unit_price double")


def test_weeks_are_filled_and_the_open_week_left_out(spark):
    rows = [("a", "2022-01-03", 2), ("a", "2022-01-09T23:59", 3), ("a", "2022-01-24", 4), ("b", "2022-01-30", 1),
            ("b", "2022-02-05", 9), ("c", "2022-02-01", 5), ("a", "2022-01-25", -8)]
    weeks = sorted((r.stock_code, str(r.week_start), r.units) for r in demand.weekly_units(sales(spark, rows)).collect())
    assert weeks == [("a", "2022-01-03", 5), ("a", "2022-01-10", 0), ("a", "2022-01-17", 0), ("a", "2022-01-24", 4),
                     ("b", "2022-01-24", 1)]
    sunday = sales(spark, [*rows, ("b", "2022-02-06", 1)])
    assert demand.weekly_units(sunday).where("week_start = '2022-01-31'").count() == 3


def test_forecast_continues_a_known_recursion(spark):
    units = [40.0]
    for _ in range(6):
        units.append(10 + 0.5 * units[-1])
    monday = dt.date(2022, 1, 3)
    rows = [("a", monday + dt.timedelta(7 * k), u) for k, u in enumerate(units)]
    rows += [("even", monday + dt.timedelta(7 * k), 3.0) for k in range(5)] + [("new", monday, 8.0)]
    found = {(r.stock_code, r.step): r for r in demand.forecast_demand(
        spark.createDataFrame(rows, "stock_code string, week_start date, units double")).collect()}
    assert len(found) == 12
    after = 10 + 0.5 * units[-1]
    assert found["a", 1].forecast == pytest.approx(after) and found["a", 2].forecast == pytest.approx(10 + after / 2)
    assert found["a", 4].week_start == monday + dt.timedelta(7 * 10)
    assert found["even", 4].lo95 == found["even", 4].hi95 == 3
    assert found["new", 1].forecast == 8 and found["new", 1].lo95 is None
