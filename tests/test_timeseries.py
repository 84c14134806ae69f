"""Time-series operators on small series built here, with known answers.

The twelve prices are made up for the test; expected values were worked
out by hand and with NumPy from the formulas in the operator docstrings.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import arima, prices, timeseries as ts

PRICES = [100, 102, 101, 105, 107, 106, 110, 108, 112, 115, 113, 118]


def bars_frame(spark, series: dict[str, list[float]]):
    rows = []
    start = dt.date(2020, 1, 1)
    for symbol, values in series.items():
        for i, p in enumerate(values):
            d = start + dt.timedelta(days=i)
            rows.append((symbol, d, float(p), float(p), float(p), float(p), 1000, float(p),
                         dt.datetime(2021, 1, 1)))
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "volume bigint, adj_close double, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def bars(spark):
    return bars_frame(spark, {"AAAA": PRICES})


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_bollinger_last_bar(bars):
    bands = prices.bollinger_bands(bars, n=5).orderBy(F.desc("date")).first()
    assert bands["lower"] == pytest.approx(106.578822, abs=1e-6)
    assert bands["middle"] == pytest.approx(113.2, abs=1e-9)
    assert bands["upper"] == pytest.approx(119.821178, abs=1e-6)
    first = prices.bollinger_bands(bars, n=5).orderBy("date").first()
    assert first["middle"] is None


def test_autocorrelation_first_lags(bars):
    acf = {r["lag"]: r["acf"] for r in ts.autocorrelation(bars).collect()}
    assert [acf[k] for k in (1, 2, 3)] == pytest.approx([0.630613, 0.512686, 0.235291], abs=1e-6)
    assert max(acf) == min(11, math.floor(10 * math.log10(12)))


def test_partial_autocorrelation_first_lags(bars):
    pacf = {r["lag"]: r["pacf"] for r in ts.partial_autocorrelation(bars).collect()}
    assert [pacf[k] for k in (1, 2, 3)] == pytest.approx([0.630613, 0.190947, -0.252763], abs=1e-6)


def test_adf_statistic_with_one_lag(bars):
    row = ts.adf_test(bars, lags=1).first()
    assert row["statistic"] == pytest.approx(-4.396403, abs=1e-6)
    assert row["lag_order"] == 1
    assert 0.01 <= row["p_value"] <= 0.99


def test_adf_statistic_does_not_depend_on_the_price_level():
    x = np.cumsum(np.random.default_rng(3).normal(size=300)) + 50
    statistic, rows = ts.adf_regression(x, 6)
    assert ts.adf_regression(x / 1e6, 6) == (pytest.approx(statistic, rel=1e-6), rows)
    assert ts.adf_regression(np.full(300, 0.01), 6)[0] is None


def test_log_returns_and_split(bars):
    r = prices.log_returns(bars)
    values = by_date(r, "log_return")
    assert values[0] is None
    assert values[1:4] == pytest.approx([1.980263, -0.985230, 3.883983], abs=1e-6)
    split = prices.chronological_split(r)
    labels = by_date(split, "split")
    assert labels.count("train") == 10 and labels.count("test") == 2


def test_css_fit_holdout_and_accuracy(bars):
    split = prices.chronological_split(prices.log_returns(bars))
    css = ts.fit_ar1_css(split).first()
    assert css["phi"] == pytest.approx(-0.634698, abs=1e-6)
    assert css["mean"] == pytest.approx(1.467311, abs=1e-6)
    models = ts.fit_ar1_css(split).withColumn("last_value", F.lit(None).cast("double"))
    last = split.where("split = 'train'").orderBy(F.desc("date")).first()["log_return"]
    models = models.withColumn("last_value", F.lit(last))
    holdout = ts.holdout_forecast(models, split)
    assert by_date(holdout, "forecast") == pytest.approx([0.720897, 1.941058], abs=1e-6)
    acc = ts.forecast_accuracy(holdout).first()
    assert acc["me"] == pytest.approx(-0.043353, abs=1e-6)
    assert acc["rmse"] == pytest.approx(2.432362, abs=1e-6)
    assert acc["mae"] == pytest.approx(2.431975, abs=1e-6)
    assert acc["mpe"] == pytest.approx(98.129322, abs=1e-5)
    assert acc["mape"] == pytest.approx(98.129322, abs=1e-5)


def exact_ar1_loglik(y: np.ndarray, phi: float, mu: float) -> float:
    m = len(y)
    s = (1 - phi ** 2) * (y[0] - mu) ** 2 + np.sum((y[1:] - mu - phi * (y[:-1] - mu)) ** 2)
    return -m / 2 * math.log(s / m) + math.log(1 - phi ** 2) / 2


def test_exact_ar1_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(7)
    n, phi, mu = 2000, 0.6, 5.0
    y = np.empty(n)
    y[0] = mu
    for t in range(1, n):
        y[t] = mu + phi * (y[t - 1] - mu) + rng.normal()
    prices_ = list(100 * np.exp(np.cumsum(y) / 100))
    series = {"ARONE": prices_, "FLAT": [50.0] * 40, "TINY": [10.0, 11.0, 12.0]}
    bars = bars_frame(spark, series)
    split = prices.chronological_split(prices.log_returns(bars), train_fraction=1.0)
    fits = {r["symbol"]: r for r in ts.fit_ar1(split).collect()}
    fit = fits["ARONE"]
    assert fit["phi"] == pytest.approx(phi, abs=0.05)
    assert fit["mean"] == pytest.approx(mu, abs=0.3)
    assert fit["status"] == "fitted"
    # The grid optimum is at least as good as any nearby point.
    train = [r["log_return"] for r in split.where("symbol = 'ARONE'").orderBy("date").collect()][1:]
    train = np.asarray(train)
    best = exact_ar1_loglik(train, fit["phi"], fit["mean"])
    for dphi in (-1e-3, 1e-3):
        for dmu in (-1e-3, 1e-3):
            assert best >= exact_ar1_loglik(train, fit["phi"] + dphi, fit["mean"] + dmu) - 1e-9
    assert fits["FLAT"]["phi"] is None and fits["FLAT"]["status"] == "constant"
    assert fits["TINY"]["phi"] is None and fits["TINY"]["status"] == "too_short"


def test_forecast_intervals_closed_form(spark):
    models = spark.createDataFrame(
        [("S", 0.5, 1.0, 2.0, 3.0)], "symbol string, phi double, mean double, sigma2 double, last_value double"
    )
    rows = ts.forecast_intervals(models, h=3).orderBy("step").collect()
    assert [r["forecast"] for r in rows] == pytest.approx([2.0, 1.5, 1.25])
    var1 = 2.0
    assert rows[0]["hi95"] - rows[0]["forecast"] == pytest.approx(1.959964 * math.sqrt(var1))


def test_differencing_and_arima_search(spark):
    rng = np.random.default_rng(3)
    walk = list(100 + np.cumsum(rng.normal(size=400)))
    noise = list(50 + rng.normal(size=400))
    extra = {f"WN{i}": list(50 + rng.normal(size=300)) for i in range(10)}
    bars = bars_frame(spark, {"WALK": walk, "NOISE": noise, "FLAT": [5.0] * 30, **extra})
    d = {r["symbol"]: r for r in arima.differencing_order(bars, "adj_close").collect()}
    assert d["WALK"]["d"] >= 1
    # KPSS rejects about 5 percent of white-noise series at its 5 percent level.
    assert sum(d[f"WN{i}"]["d"] == 0 for i in range(10)) >= 8
    assert d["FLAT"]["status"] == "constant"
    bars = bars_frame(spark, {"NOISE": noise, "FLAT": [5.0] * 30})
    orders = {r["symbol"]: r for r in arima.select_arima(bars, "adj_close").collect()}
    assert orders["NOISE"]["status"] == "fitted"
    assert orders["FLAT"]["status"] == "constant"
    fc = arima.auto_arima_forecast(bars, "adj_close", h=5).where("symbol = 'NOISE'").orderBy("step").collect()
    assert len(fc) == 5
    assert all(r["lo95"] < r["lo80"] < r["forecast"] < r["hi80"] < r["hi95"] for r in fc)
    assert fc[0]["forecast"] == pytest.approx(50.0, abs=1.0)


def test_order_search_works_out_errors_and_roots_in_few_steps(monkeypatch):
    rng = np.random.default_rng(3)
    w = rng.normal(size=60)
    for p, q in [(0, 1), (2, 2), (1, 3), (0, 5), (1, 7)]:
        phi, theta = rng.uniform(-0.4, 0.4, p), rng.uniform(-0.4, 0.4, q)
        errors: list[float] = []
        for t in range(p, len(w)):
            errors.append(w[t] - 0.1 - sum(phi[i] * (w[t - 1 - i] - 0.1) for i in range(p))
                          - sum(theta[j] * errors[-1 - j] for j in range(min(q, t - p))))
        assert arima.css_residuals(w, phi, theta, 0.1) == pytest.approx(errors, abs=1e-12)
    cases = [rng.normal(size=n) * 0.6 for n in range(6) for _ in range(50)]
    want = [all(abs(z) > 1.01 for z in np.roots([*(-c[::-1]), 1.0])) for c in cases]
    # Finding all roots of each candidate took much of the search.
    monkeypatch.setattr(np, "roots", None)
    assert [arima._roots_ok(c, -1.0) for c in cases] == want


def test_latest_bar_wins_in_any_order(spark):
    schema = ("symbol string, date date, open double, high double, low double, close double, "
              "volume bigint, adj_close double, loaded_at timestamp_ntz")
    d = dt.date(2020, 1, 2)
    old = ("X", d, 1.0, 2.0, 0.5, 1.5, 10, 1.5, dt.datetime(2020, 1, 2, 18))
    new = ("X", d, 1.0, 2.0, 0.5, 1.6, None, 1.4, dt.datetime(2020, 1, 9, 18))
    a = prices.latest_price_bars(spark.createDataFrame([old, new, old], schema)).collect()
    b = prices.latest_price_bars(spark.createDataFrame([new, old], schema)).collect()
    assert a == b and len(a) == 1 and a[0]["close"] == 1.6 and a[0]["volume"] is None
