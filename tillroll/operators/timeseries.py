"""Time-series diagnostics and AR(1) forecasting over many series at once.

Inputs are long tables keyed by ``symbol`` and ordered by ``date``; every
computation is per symbol, so the work partitions by symbol and a series
never affects another.

- Conditional least-squares AR(1) is ``regr_*`` aggregates over lagged pairs.
- Exact maximum-likelihood AR(1) reduces each series to a few sufficient
  statistics with one aggregation, then maximizes the profile likelihood
  over phi with a coarse-to-fine grid, all as column arithmetic.
- Forecasts, intervals and accuracy are closed forms and aggregates.
- The correlogram (ACF and PACF) and the ADF regression are small NumPy
  kernels in grouped pandas functions, one series at a time.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle

from tillroll.functions.joins import spread_by_key

# Ship this module's kernels to Python workers by value, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Normal quantiles of the two-sided 80 and 95 percent prediction intervals.
Z80 = 1.281552
Z95 = 1.959964

# Dickey-Fuller critical values with constant and trend (Fuller 1976, Table
# 8.5.2), as tabulated in R's tseries package: rows are sample sizes, columns
# the probabilities below.
ADF_SAMPLE_SIZES = (25, 50, 100, 250, 500, 100000)
ADF_PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
ADF_CRITICAL_VALUES = (
    (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
)


def sample_acf(x: np.ndarray) -> np.ndarray:
    """``r[1..L]`` with ``L = min(n - 1, floor(10 log10 n))``; NaN for a constant series."""
    n = len(x)
    lags = min(n - 1, int(math.floor(10 * math.log10(n))))
    if lags < 1:
        return np.empty(0)
    if np.ptp(x) == 0:
        return np.full(lags, np.nan)
    z = x - x.mean()
    return np.array([z[k:] @ z[:-k] for k in range(1, lags + 1)]) / (z @ z)


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations ``r[1..L]`` (Durbin 1960)."""
    lags = len(r)
    phi = np.zeros(lags)
    pacf = np.full(lags, np.nan)
    if lags == 0 or not np.all(np.isfinite(r)):
        return pacf
    for k in range(lags):
        if k == 0:
            pkk = r[0]
        else:
            num = r[k] - np.dot(phi[:k], r[k - 1::-1])
            den = 1.0 - np.dot(phi[:k], r[:k])
            if den == 0:
                break
            pkk = num / den
            phi[:k] = phi[:k] - pkk * phi[k - 1::-1]
        phi[k] = pkk
        pacf[k] = pkk
    return pacf


CORRELOGRAM_SCHEMA = "symbol string, lag int, acf double, pacf double, bound double"


def correlogram(series: DataFrame, value: str = "adj_close") -> DataFrame:
    """ACF and PACF per symbol and lag, with the 95 percent bound 1.96 / sqrt(n).

    One shuffle brings each symbol's non-null values together (a series is
    bounded by its calendar span); the lag products run in NumPy, O(n L)
    per series. Symbols with fewer than two values give no rows.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values("date")["v"].to_numpy(dtype=float)
        r = sample_acf(x) if len(x) >= 2 else np.empty(0)
        p = durbin_levinson(r)
        lags = np.arange(1, len(r) + 1, dtype="int32")

        def clean(a):
            return [None if not np.isfinite(v) else float(v) for v in a]

        return pd.DataFrame({
            "symbol": [pdf["symbol"].iloc[0]] * len(r), "lag": lags,
            "acf": clean(r), "pacf": clean(p),
            "bound": [1.96 / math.sqrt(len(x))] * len(r),
        })

    rows = series.where(F.col(value).isNotNull()).select("symbol", "date", F.col(value).alias("v"))
    return spread_by_key(rows, "symbol").groupBy("symbol").applyInPandas(run, CORRELOGRAM_SCHEMA)


def autocorrelation(series: DataFrame, value: str = "adj_close") -> DataFrame:
    """Sample autocorrelation per symbol and lag with its 95 percent bound.

    ``r[k] = sum_{t>k} z[t] z[t-k] / sum_t z[t]^2`` with ``z = x - mean(x)``
    (not the correlation of x with its lag); null for a constant series.
    """
    return correlogram(series, value).select("symbol", "lag", "acf", "bound")


def partial_autocorrelation(series: DataFrame, value: str = "adj_close") -> DataFrame:
    """Sample partial autocorrelation per symbol and lag (Durbin-Levinson on the ACF)."""
    return correlogram(series, value).select("symbol", "lag", "pacf", "bound")


# ---------------------------------------------------------------- ADF test


def adf_p_value(statistic: float, n_obs: int) -> float:
    """Interpolated p-value of the constant-and-trend ADF statistic, clamped to 0.01..0.99."""
    table = np.asarray(ADF_CRITICAL_VALUES)
    sizes = np.asarray(ADF_SAMPLE_SIZES, dtype=float)
    at_n = np.array([np.interp(n_obs, sizes, table[:, j]) for j in range(table.shape[1])])
    return float(np.interp(statistic, at_n, np.asarray(ADF_PROBABILITIES)))


def adf_regression(x: np.ndarray, k: int) -> tuple[float | None, int]:
    """t-ratio of x[t] in dx[t] ~ 1 + t + x[t] + dx[t-1..t-k]; returns (statistic, rows)."""
    n = len(x)
    d = np.diff(x)  # d[t] = x[t+1] - x[t], t = 1..n-1 (stored 0-based)
    ts = np.arange(k + 1, n)  # 1-based t = k+1 .. n-1
    rows = len(ts)
    if rows <= k + 3:
        return None, max(rows, 0)
    y = d[ts - 1]
    cols = [np.ones(rows), ts.astype(float), x[ts - 1]]
    for j in range(1, k + 1):
        cols.append(d[ts - 1 - j])
    X = np.column_stack(cols)
    # Columns of equal length: whether the design is singular does not depend on the price level.
    length = np.linalg.norm(X, axis=0)
    X = X / np.where(length > 0, length, 1.0)
    if np.linalg.matrix_rank(X) < X.shape[1]:
        return None, rows
    q, r = np.linalg.qr(X)
    beta = np.linalg.solve(r, q.T @ y)
    resid = y - X @ beta
    sigma2 = float(resid @ resid) / (rows - k - 3)
    se = math.sqrt(sigma2) * float(np.linalg.norm(np.linalg.inv(r)[2]))
    if se == 0.0:
        return None, rows
    return float(beta[2] / se), rows


ADF_SCHEMA = "symbol string, statistic double, lag_order int, p_value double, n_obs int"


def cube_root(n: int) -> int:
    """Largest whole number whose cube is at most ``n``; 0 below 1."""
    root = round(max(n, 0) ** (1.0 / 3.0))
    return root - 1 if root**3 > max(n, 0) else root


def adf_test(series: DataFrame, value: str = "adj_close", lags: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with constant and trend, one row per symbol.

    The lag order defaults to ``floor((n - 1)^(1/3))``. Each symbol's
    regression runs in a grouped pandas function over its own rows.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf["v"].to_numpy(dtype=float)
        n = len(x)
        k = lags if lags is not None else cube_root(n - 1)
        stat, rows = adf_regression(x, k) if n > 2 else (None, 0)
        p = adf_p_value(stat, rows) if stat is not None else None
        return pd.DataFrame(
            {"symbol": [pdf["symbol"].iloc[0]], "statistic": [stat], "lag_order": [k],
             "p_value": [p], "n_obs": [rows]}
        )

    rows = series.where(F.col(value).isNotNull()).select("symbol", "date", F.col(value).alias("v"))
    return spread_by_key(rows, "symbol").groupBy("symbol").applyInPandas(run, ADF_SCHEMA)


# ---------------------------------------------------------------- AR(1) fits


def training_pairs(split: DataFrame, value: str = "log_return") -> DataFrame:
    """Consecutive training rows (by position) whose two values are both non-null."""
    train = split.where(F.col("split") == "train")
    prev_pos = F.lag("position").over(Window.partitionBy("symbol").orderBy("position"))
    prev_val = F.lag(value).over(Window.partitionBy("symbol").orderBy("position"))
    return (
        train.select("symbol", "position", F.col(value).alias("y"),
                     prev_val.alias("x"), prev_pos.alias("_pp"))
        .where((F.col("_pp") == F.col("position") - 1) & F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def fit_ar1_css(split: DataFrame, value: str = "log_return") -> DataFrame:
    """Conditional least squares AR(1) with a mean: OLS of each return on the previous.

    Every symbol of ``split`` gets a row; without enough pairs its estimates are null.
    """
    pairs = training_pairs(split, value)
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
    )
    stats = split.select("symbol").distinct().join(stats, "symbol", "left").fillna(0, "n_pairs")
    ok = (F.col("n_pairs") >= 3) & (F.col("_sxx") > 0)
    phi = F.when(ok, F.col("_slope"))
    icpt = F.when(ok, F.col("_icpt"))
    return stats.select(
        "symbol",
        phi.alias("phi"),
        icpt.alias("intercept"),
        F.when(ok, F.try_divide(F.col("_icpt"), 1 - F.col("_slope"))).alias("mean"),
        F.when(ok, (F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx")) / F.col("n_pairs")).alias("sigma2"),
        F.col("n_pairs").cast("int").alias("n_pairs"),
    )


# Coarse-to-fine search for the exact AR(1) phi: half-widths of the grids.
GRID_STEPS = 400
GRID_HALF_WIDTHS = (1.0, 0.005, 2.5e-5, 1.25e-7)


def _ar1_stats(split: DataFrame, value: str) -> DataFrame:
    """Sufficient statistics of the exact AR(1) likelihood per symbol.

    Values are centred on the series mean first, so the sums stay well
    conditioned. ``t`` numbers the non-null training values 1..m.
    """
    train = split.where((F.col("split") == "train") & F.col(value).isNotNull())
    w = Window.partitionBy("symbol").orderBy("position")
    seq = train.select(
        "symbol",
        F.col(value).alias("y"),
        F.row_number().over(w).alias("t"),
        F.avg(value).over(Window.partitionBy("symbol")).alias("ybar"),
    ).withColumn("u", F.col("y") - F.col("ybar"))
    seq = seq.withColumn("u_prev", F.lag("u").over(Window.partitionBy("symbol").orderBy("t")))
    later = F.col("t") >= 2
    return seq.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("m"),
        F.first("ybar").alias("ybar"),
        F.min_by("u", "t").alias("u1"),
        F.max_by("y", "t").alias("last_value"),
        (F.max("y") == F.min("y")).alias("constant"),
        F.sum(F.when(later, F.col("u"))).alias("s_cur"),
        F.sum(F.when(later, F.col("u_prev"))).alias("s_prev"),
        F.sum(F.when(later, F.col("u") * F.col("u"))).alias("q_cur"),
        F.sum(F.when(later, F.col("u_prev") * F.col("u_prev"))).alias("q_prev"),
        F.sum(F.when(later, F.col("u") * F.col("u_prev"))).alias("c"),
    )


def _with_profile(df: DataFrame, phi: str) -> DataFrame:
    """Add ``_mu`` (mean in centred units), ``_S`` and ``_ll`` (profile log-likelihood) at ``phi``.

    Built column by column so that each intermediate is computed once
    rather than inlined into every later expression.
    """
    p = F.col(phi)
    m, u1 = F.col("m"), F.col("u1")
    return (
        df.withColumn("_omp2", 1 - p * p)
        .withColumn("_sa", F.col("s_cur") - p * F.col("s_prev"))
        .withColumn("_sa2", F.col("q_cur") - 2 * p * F.col("c") + p * p * F.col("q_prev"))
        .withColumn(
            "_mu",
            (F.col("_omp2") * u1 + (1 - p) * F.col("_sa"))
            / (F.col("_omp2") + (m - 1) * (1 - p) * (1 - p)),
        )
        .withColumn(
            "_S",
            F.col("_omp2") * (u1 - F.col("_mu")) * (u1 - F.col("_mu"))
            + F.col("_sa2")
            - 2 * F.col("_mu") * (1 - p) * F.col("_sa")
            + (m - 1) * F.col("_mu") * F.col("_mu") * (1 - p) * (1 - p),
        )
        .withColumn("_ll", -m / 2.0 * F.log(F.col("_S") / m) + F.log(F.col("_omp2")) / 2.0)
    )


AR1_STATS = ("m", "ybar", "u1", "last_value", "s_cur", "s_prev", "q_cur", "q_prev", "c")


def _grid_search(stats: DataFrame, centre: Column, half_width: float, steps: int) -> DataFrame:
    """Best phi on an even grid around ``centre``, clipped inside (-1, 1).

    The statistics are constant within a symbol, so they ride through the
    aggregation with ``first`` instead of a join back: each refinement is one
    narrow explode and one aggregation on data already partitioned by symbol.
    """
    grid = F.explode(F.sequence(F.lit(0), F.lit(steps)))
    lo = F.greatest(centre - half_width, F.lit(-1 + 1e-9))
    hi = F.least(centre + half_width, F.lit(1 - 1e-9))
    candidates = stats.withColumn("_g", grid).withColumn(
        "_phi", lo + (hi - lo) * F.col("_g") / F.lit(float(steps))
    )
    scored = _with_profile(candidates, "_phi").where(F.col("_ll").isNotNull() & ~F.isnan("_ll"))
    return scored.groupBy("symbol").agg(
        F.max_by("_phi", "_ll").alias("phi"), *[F.first(c).alias(c) for c in AR1_STATS]
    )


def fit_ar1(split: DataFrame, value: str = "log_return") -> DataFrame:
    """Exact maximum-likelihood AR(1) with a mean, per symbol.

    Maximizes ``-m/2 ln(S/m) + ln(1 - phi^2)/2`` with the mean profiled out
    in closed form, on four grids of ``GRID_STEPS`` intervals, each
    centred on the previous best phi and as wide as two of its steps (final
    step about 6e-10). Symbols with fewer than 3 values or a constant series get null
    estimates and a ``status``.
    """
    stats = _ar1_stats(split, value)
    fittable = (F.col("m") >= 3) & ~F.col("constant")
    work = stats.where(fittable).withColumn("phi", F.lit(0.0))
    for half_width in GRID_HALF_WIDTHS:
        work = _grid_search(work, F.col("phi"), half_width, GRID_STEPS)
    fitted = _with_profile(work, "phi").select(
        "symbol",
        "phi",
        (F.col("ybar") + F.col("_mu")).alias("mean"),
        (F.col("_S") / F.col("m")).alias("sigma2"),
        "m",
        "last_value",
    ).withColumn(
        "loglik",
        -F.col("m") / 2.0 * (F.log(2 * math.pi * F.col("sigma2")) + 1)
        + F.log(1 - F.col("phi") * F.col("phi")) / 2.0,
    )
    known = stats.select("symbol", "m", "last_value", fittable.alias("_ok"))
    models = (
        split.select("symbol").distinct().join(known, "symbol", "left")
        .fillna(0, "m").fillna(False, "_ok")
        .join(fitted.drop("m", "last_value"), "symbol", "left")
    )
    return models.select(
        "symbol",
        "phi",
        "mean",
        "sigma2",
        "loglik",
        (-2 * F.col("loglik") + 6).alias("aic"),
        F.col("m").cast("int").alias("n_obs"),
        "last_value",
        F.when(F.col("_ok") & F.col("phi").isNotNull(), F.lit("fitted"))
        .when(F.col("m") < 3, F.lit("too_short"))
        .otherwise(F.lit("constant")).alias("status"),
    )


def holdout_forecast(models: DataFrame, split: DataFrame, value: str = "log_return") -> DataFrame:
    """Multi-step AR(1) forecasts over each symbol's test rows from one origin."""
    test = split.where(F.col("split") == "test").select(
        "symbol", "date", F.col(value).alias("actual"),
        F.row_number().over(Window.partitionBy("symbol").orderBy("date")).alias("step"),
    )
    fitted = models.where(F.col("phi").isNotNull()).select("symbol", "phi", "mean", "last_value")
    joined = test.join(fitted, "symbol", "inner")
    forecast = F.col("mean") + F.pow(F.col("phi"), F.col("step")) * (F.col("last_value") - F.col("mean"))
    return joined.select(
        "symbol", "date", F.col("step").cast("int"), forecast.alias("forecast"), "actual"
    )


def forecast_intervals(models: DataFrame, h: int = 15) -> DataFrame:
    """``h`` forecasts after the training span with 80 and 95 percent intervals."""
    fitted = models.where(F.col("phi").isNotNull())
    steps = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h))))
    phi, step = F.col("phi"), F.col("step")
    mean = F.col("mean") + F.pow(phi, step) * (F.col("last_value") - F.col("mean"))
    sd = F.sqrt(F.col("sigma2") * (1 - F.pow(phi, 2 * step)) / (1 - phi * phi))
    return steps.select(
        "symbol",
        step.cast("int").alias("step"),
        mean.alias("forecast"),
        (mean - Z80 * sd).alias("lo80"),
        (mean + Z80 * sd).alias("hi80"),
        (mean - Z95 * sd).alias("lo95"),
        (mean + Z95 * sd).alias("hi95"),
    )


def forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE per symbol over rows with an actual value."""
    rows = predictions.where(F.col("actual").isNotNull()).withColumn(
        "e", F.col("actual") - F.col("forecast")
    )
    pct = F.when(F.col("actual") != 0, 100 * F.col("e") / F.col("actual"))
    return rows.groupBy("symbol").agg(
        F.avg("e").alias("me"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(pct).alias("mpe"),
        F.avg(F.abs(pct)).alias("mape"),
        F.count(F.lit(1)).cast("int").alias("n_test"),
    )
