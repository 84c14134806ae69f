"""Price jobs agree with their equivalent SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_query
from tillroll.operators.prices import market_beta
from tillroll.plans import prices as jobs

CASES = [
    ("latest_price_bars", jobs.LATEST_PRICE_BARS_SQL),
    ("validate_price_bars", jobs.VALIDATE_PRICE_BARS_SQL),
    ("price_history", jobs.PRICE_HISTORY_SQL),
    ("recent_window", jobs.RECENT_WINDOW_SQL),
    ("bollinger_bands", jobs.BOLLINGER_BANDS_SQL),
    ("recent_bollinger_bands", jobs.RECENT_BOLLINGER_BANDS_SQL),
    ("log_returns", jobs.LOG_RETURNS_SQL),
    ("market_beta", jobs.MARKET_BETA_SQL),
    ("chronological_split", jobs.CHRONOLOGICAL_SPLIT_SQL),
    ("autocorrelation", jobs.AUTOCORRELATION_SQL),
    ("fit_ar1_css", jobs.FIT_AR1_CSS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_price_job_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_query(odd_dir, sql))


def test_forecast_job_runs_every_symbol(spark, odd_dir):
    models = jobs.PriceStages(spark, odd_dir).ar1
    statuses = {r["status"] for r in models.collect()}
    assert statuses <= {"fitted", "too_short", "constant"}
    accuracy = jobs.price_forecast_job(spark, odd_dir).collect()
    fitted = models.where("status = 'fitted'").count()
    assert 0 < len(accuracy) <= fitted


def test_beta_is_null_where_it_has_no_meaning(spark):
    days = [dt.date(2020, 1, d) for d in range(1, 6)]
    returns = {"UP": [None, 1.0, 3.0, -1.0, 2.0], "HALF": [None, 0.5, 1.5, -0.5, 1.0], "EVEN": [None, 1.0, 1.0, 1.0, 1.0],
               "NEW": [None, None, None, None, 4.0], "NONE": [None] * 5}
    rows = [(s, day, r) for s, values in returns.items() for day, r in zip(days, values, strict=True)]
    found = {r.symbol: r for r in market_beta(
        spark.createDataFrame(rows, "symbol string, date date, log_return double")).collect()}
    assert found["UP"].beta == pytest.approx(2 * found["HALF"].beta)
    assert found["UP"].r_squared == pytest.approx(found["HALF"].r_squared)
    assert found["EVEN"].beta == pytest.approx(0) and found["EVEN"].r_squared is None
    assert (found["NEW"].beta, found["NEW"].n_obs, found["NONE"].alpha, found["NONE"].n_obs) == (None, 1, None, 0)
