"""Price-series jobs over a folder of tables.

The price feed (``price_bars``) is merged into a stored bars table keyed by
(symbol, date), where the latest delivery of a bar wins; every diagnostic
and forecast reads that table. Returns with their train/test labels and the
fitted models are stored stages of the forecast job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import arima
from tillroll.operators import prices as pops
from tillroll.operators import timeseries as ts
from tillroll.sources import store, tables
from tillroll.streaming.merge import upsert_bars


class PriceStages:
    """Stored stages of the price jobs for one price feed."""

    def __init__(self, spark: SparkSession, data_dir: str, train_fraction: float = 0.9):
        self.spark = spark
        self.data_dir = data_dir
        self.path = tables.table_path(data_dir, "price_bars")
        self.key = store.fingerprint(spark, [self.path])
        self.root = f"{store.store_root(spark)}/prices/{self.key}"
        self.train_fraction = train_fraction

    @cached_property
    def latest(self) -> DataFrame:
        feed = tables.price_bars(self.spark, self.data_dir)
        return upsert_bars(self.spark, f"{self.root}/bars", feed, batch_id=self.key)

    @cached_property
    def validated(self) -> tuple[DataFrame, DataFrame]:
        valid, bad = pops.validate_price_bars(self.latest)
        stored_bad = store.materialize(self.spark, f"{self.root}/quarantine", lambda: bad)
        return valid, stored_bad

    @cached_property
    def returns(self) -> DataFrame:
        return pops.log_returns(self.latest)

    @cached_property
    def split(self) -> DataFrame:
        return store.materialize(
            self.spark, f"{self.root}/returns_split_{self.train_fraction}",
            lambda: pops.chronological_split(self.returns, self.train_fraction),
        )

    @cached_property
    def ar1(self) -> DataFrame:
        return store.materialize(
            self.spark, f"{self.root}/ar1_models_{self.train_fraction}", lambda: ts.fit_ar1(self.split)
        )

    @cached_property
    def holdout(self) -> DataFrame:
        return store.materialize(
            self.spark, f"{self.root}/ar1_holdout_{self.train_fraction}",
            lambda: ts.holdout_forecast(self.ar1, self.split),
        )

    @cached_property
    def intervals(self) -> DataFrame:
        return store.materialize(
            self.spark, f"{self.root}/ar1_intervals_{self.train_fraction}",
            lambda: ts.forecast_intervals(self.ar1),
        )


def latest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).latest


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid latest bars; bad ticks are stored in a quarantine table with their rule."""
    valid, _ = PriceStages(spark, data_dir).validated
    return valid


def quarantined_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bars that fail validation, each with the rules it failed."""
    _, bad = PriceStages(spark, data_dir).validated
    return bad


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.price_history(PriceStages(spark, data_dir).latest)


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return pops.recent_window(PriceStages(spark, data_dir).latest)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = pops.bollinger_bands(PriceStages(spark, data_dir).latest)
    return bands.select("symbol", "date", "typical", "lower", "middle", "upper")


def recent_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands over each full history, kept only for the symbol's last six months."""
    latest = PriceStages(spark, data_dir).latest
    bands = pops.bollinger_bands(latest)
    recent = pops.recent_window(latest).select("symbol", "date")
    return bands.join(recent, ["symbol", "date"], "left_semi").select(
        "symbol", "date", "close", "lower", "middle", "upper"
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).returns


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta, alpha and explained share of each symbol's returns against all symbols' mean."""
    return pops.market_beta(PriceStages(spark, data_dir).returns)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).split


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.autocorrelation(PriceStages(spark, data_dir).latest)


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.partial_autocorrelation(PriceStages(spark, data_dir).latest)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.adf_test(PriceStages(spark, data_dir).latest)


def fit_ar1_css(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.fit_ar1_css(PriceStages(spark, data_dir).split)


def fit_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).ar1.drop("status")


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).holdout


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return PriceStages(spark, data_dir).intervals


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.forecast_accuracy(PriceStages(spark, data_dir).holdout)


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars to stored returns, models (with a status per symbol), holdout and intervals.

    Returns the holdout accuracy per symbol.
    """
    stages = PriceStages(spark, data_dir)
    _ = stages.intervals
    return ts.forecast_accuracy(stages.holdout)


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.differencing_order(PriceStages(spark, data_dir).latest, "adj_close")


def select_arima_order(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = PriceStages(spark, data_dir)
    train = stages.split.where((F.col("split") == "train") & F.col("log_return").isNotNull())
    return arima.select_arima(train, "log_return")


def auto_arima_forecast(spark: SparkSession, data_dir: str, h: int = 15) -> DataFrame:
    stages = PriceStages(spark, data_dir)
    train = stages.split.where((F.col("split") == "train") & F.col("log_return").isNotNull())
    return arima.auto_arima_forecast(train, "log_return", h)


# ---------------------------------------------------------------- equivalent SQL

LATEST_PRICE_BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume, adj_close, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY loaded_at DESC) AS r
  FROM price_bars) x
WHERE r = 1
"""

VALIDATE_PRICE_BARS_SQL = f"""
SELECT * FROM ({LATEST_PRICE_BARS_SQL}) b
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
"""

QUARANTINED_PRICE_BARS_SQL = f"""
SELECT *, CASE
    WHEN (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AND high < low
      THEN 'non_positive_price,high_below_low'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    ELSE 'high_below_low' END AS failed_rule
FROM ({LATEST_PRICE_BARS_SQL}) b
WHERE NOT (open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low)
"""

PRICE_HISTORY_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, adj_close FROM ({LATEST_PRICE_BARS_SQL}) b
WHERE date >= DATE '2019-01-01' AND date < DATE '2021-01-01'
"""

RECENT_WINDOW_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, adj_close FROM (
  SELECT *, max(date) OVER (PARTITION BY symbol) AS last_date FROM ({LATEST_PRICE_BARS_SQL}) b) x
WHERE date >= CAST(date_trunc('month', last_date) - INTERVAL 5 MONTH AS DATE)
"""

BOLLINGER_BANDS_SQL = f"""
WITH b AS (SELECT *, (high + low + close) / 3.0 AS typical FROM ({LATEST_PRICE_BARS_SQL}) x),
w AS (
  SELECT symbol, date, close, typical,
         avg(typical) OVER win AS m, stddev_pop(typical) OVER win AS sd, count(*) OVER win AS c
  FROM b WINDOW win AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, typical,
       CASE WHEN c >= 20 THEN m - 2 * sd END AS lower,
       CASE WHEN c >= 20 THEN m END AS middle,
       CASE WHEN c >= 20 THEN m + 2 * sd END AS upper
FROM w
"""

RECENT_BOLLINGER_BANDS_SQL = f"""
WITH b AS (SELECT *, (high + low + close) / 3.0 AS typical FROM ({LATEST_PRICE_BARS_SQL}) x),
w AS (
  SELECT symbol, date, close,
         avg(typical) OVER win AS m, stddev_pop(typical) OVER win AS sd, count(*) OVER win AS c,
         max(date) OVER (PARTITION BY symbol) AS last_date
  FROM b WINDOW win AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, close,
       CASE WHEN c >= 20 THEN m - 2 * sd END AS lower,
       CASE WHEN c >= 20 THEN m END AS middle,
       CASE WHEN c >= 20 THEN m + 2 * sd END AS upper
FROM w WHERE date >= CAST(date_trunc('month', last_date) - INTERVAL 5 MONTH AS DATE)
"""

LOG_RETURNS_SQL = f"""
SELECT symbol, date, adj_close,
       CASE WHEN adj_close > 0 AND prev > 0 THEN 100 * (ln(adj_close) - ln(prev)) END AS log_return
FROM (SELECT *, lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev
      FROM ({LATEST_PRICE_BARS_SQL}) b) x
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT symbol, date, log_return, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= floor(n * 0.9) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS position,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM ({LOG_RETURNS_SQL}) r) x
"""

AUTOCORRELATION_SQL = f"""
WITH b AS (SELECT symbol, date, adj_close AS x FROM ({LATEST_PRICE_BARS_SQL}) l WHERE adj_close IS NOT NULL),
s AS (SELECT symbol, count(*) AS n, avg(x) AS mu, min(x) = max(x) AS flat FROM b GROUP BY symbol),
z AS MATERIALIZED (SELECT b.symbol, row_number() OVER (PARTITION BY b.symbol ORDER BY date) AS t,
                           x - mu AS z
                    FROM b JOIN s USING (symbol)),
lags AS (SELECT symbol, n, flat, unnest(range(1, CAST(least(n - 1, floor(10 * log10(n))) AS BIGINT) + 1)) AS k
         FROM s WHERE n >= 2),
den AS (SELECT symbol, sum(z * z) AS d FROM z GROUP BY symbol),
pairs AS MATERIALIZED (SELECT l.symbol, l.k, a.z, a.t - l.k AS t_lag
          FROM lags l JOIN z a ON a.symbol = l.symbol WHERE a.t > l.k),
num AS (SELECT p.symbol, p.k, sum(p.z * b.z) AS s
        FROM pairs p JOIN z b ON b.symbol = p.symbol AND b.t = p.t_lag
        GROUP BY p.symbol, p.k)
SELECT l.symbol, CAST(l.k AS INTEGER) AS lag,
       CASE WHEN l.flat THEN NULL ELSE num.s / den.d END AS acf,
       1.96 / sqrt(l.n) AS bound
FROM lags l JOIN den USING (symbol) LEFT JOIN num ON num.symbol = l.symbol AND num.k = l.k
"""

FIT_AR1_CSS_SQL = f"""
WITH t AS (SELECT * FROM ({CHRONOLOGICAL_SPLIT_SQL}) s WHERE split = 'train'),
p AS (SELECT symbol, log_return AS y,
             lag(log_return) OVER (PARTITION BY symbol ORDER BY position) AS x,
             lag(position) OVER (PARTITION BY symbol ORDER BY position) AS pp, position
      FROM t),
g AS (SELECT symbol, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
      FROM p WHERE pp = position - 1 AND x IS NOT NULL AND y IS NOT NULL GROUP BY symbol)
SELECT symbol,
       CASE WHEN n >= 3 AND sxx > 0 THEN b END AS phi,
       CASE WHEN n >= 3 AND sxx > 0 THEN a END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN a / (1 - b) END AS mean,
       CASE WHEN n >= 3 AND sxx > 0 THEN (syy - sxy * sxy / sxx) / n END AS sigma2,
       CAST(coalesce(n, 0) AS INTEGER) AS n_pairs
FROM (SELECT DISTINCT symbol FROM ({CHRONOLOGICAL_SPLIT_SQL}) s) LEFT JOIN g USING (symbol)
"""

MARKET_BETA_SQL = f"""
WITH r AS MATERIALIZED (SELECT symbol, date, log_return AS r FROM ({LOG_RETURNS_SQL}) x),
m AS (SELECT date, avg(r) AS m FROM r GROUP BY 1),
c AS (
  SELECT symbol, r, m, avg(r) OVER s AS mean_r, avg(CASE WHEN r IS NOT NULL THEN m END) OVER s AS mean_m
  FROM r JOIN m USING (date) WINDOW s AS (PARTITION BY symbol)
),
s AS (
  SELECT symbol, count(r) AS n, any_value(mean_r) AS mean_r, any_value(mean_m) AS mean_m,
         sum((r - mean_r) * (m - mean_m)) AS rm, sum((r - mean_r) ** 2) AS rr,
         sum(CASE WHEN r IS NOT NULL THEN (m - mean_m) ** 2 END) AS mm
  FROM c GROUP BY 1
)
SELECT symbol, CASE WHEN n > 1 THEN rm / nullif(mm, 0) END AS beta,
       CASE WHEN n > 1 THEN mean_r - rm / nullif(mm, 0) * mean_m END AS alpha,
       CASE WHEN n > 1 THEN rm * rm / nullif(mm * rr, 0) END AS r_squared, CAST(n AS INTEGER) AS n_obs
FROM s
"""
