"""Automatic ARIMA per series: differencing order, stepwise order search, forecasts.

Spark groups the rows of each symbol and runs a small NumPy kernel on them
with ``applyInPandas``; symbols are independent tasks, so the work spreads
over the cluster by symbol. A series is bounded by its calendar span (one
value per trading day), so one series always fits in a Python worker.

The kernel follows the usual automatic procedure (Hyndman and Khandakar
2008): the number of differences ``d`` comes from repeated KPSS level tests
at the 5 percent level; ARMA(p, q) models with or without a constant are
fitted to the differenced series by conditional sum of squares; a stepwise
search moves from the best of four starting models to the best neighbour
by AICc until no neighbour improves. Fits whose AR or MA polynomial has a
root near the unit circle are rejected. Series that are too short or
constant get a status instead of failing the job.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

from tillroll.functions.joins import spread_by_key

# Ship this module's kernels to Python workers by value, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 5 percent critical value of the KPSS level-stationarity statistic.
KPSS_CRITICAL_5PCT = 0.463

Z80 = 1.281552
Z95 = 1.959964


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level statistic with a Bartlett long-run variance, lag ``4 (n/100)^(1/4)``."""
    n = len(x)
    e = x - x.mean()
    partial = np.cumsum(e)
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    s2 = float(e @ e) / n
    for j in range(1, min(lags, n - 1) + 1):
        s2 += 2.0 * (1.0 - j / (lags + 1.0)) * float(e[j:] @ e[:-j]) / n
    if s2 <= 0:
        return 0.0
    return float(partial @ partial) / (n * n * s2)


def ndiffs(x: np.ndarray, max_d: int = 2) -> tuple[int, float | None]:
    """Differences needed until the KPSS test no longer rejects at 5 percent."""
    d = 0
    stat = None
    while True:
        if len(x) < 3 or np.ptp(x) == 0:
            return d, stat
        stat = kpss_statistic(x)
        if stat <= KPSS_CRITICAL_5PCT or d >= max_d:
            return d, stat
        x = np.diff(x)
        d += 1


def _roots_ok(coef: np.ndarray, sign: float) -> bool:
    """True when 1 + sign * sum c_i z^i has every root outside |z| = 1.01.

    Tested by the step-down recursion: every partial autocorrelation of the
    polynomial, scaled to the unit circle, must lie between -1 and 1.
    """
    phi = [-sign * c * 1.01 ** (i + 1) for i, c in enumerate(coef.tolist())]
    while phi:
        last = phi.pop()
        if not -1.0 < last < 1.0:
            return False
        phi = [(x + last * y) / (1.0 - last * last) for x, y in zip(phi, reversed(phi))]
    return True


def css_residuals(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, mu: float) -> np.ndarray:
    """Conditional residuals of an ARMA(p, q) with mean ``mu``; the first p are dropped.

    The AR part is vectorized; only the MA recursion loops.
    """
    p, q = len(phi), len(theta)
    z = w - mu
    n = len(z)
    a = z[p:].copy()
    for i in range(p):
        a -= phi[i] * z[p - 1 - i:n - 1 - i]
    if q == 0:
        return a
    e = []
    # The last errors are kept by name: this loop takes most of the time of an order search.
    e1 = e2 = e3 = e4 = e5 = 0.0
    if q <= 2:
        t1, t2 = theta.tolist() + [0.0] * (2 - q)
        for v in a.tolist():
            e1, e2 = v - t1 * e1 - t2 * e2, e1
            e.append(e1)
    elif q <= 5:
        t1, t2, t3, t4, t5 = theta.tolist() + [0.0] * (5 - q)
        for v in a.tolist():
            e1, e2, e3, e4, e5 = v - t1 * e1 - t2 * e2 - t3 * e3 - t4 * e4 - t5 * e5, e1, e2, e3, e4
            e.append(e1)
    else:
        th = theta.tolist()
        for t, v in enumerate(a.tolist()):
            for j in range(min(q, t)):
                v -= th[j] * e[t - 1 - j]
            e.append(v)
    return np.asarray(e)


def nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 400, tol: float = 1e-8):
    """Minimize ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = len(x0)
    if n == 0:
        return x0, f(x0)
    simplex = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    values = [f(x) for x in simplex]
    for _ in range(iters):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centre = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        reflected = centre + (centre - worst)
        fr = f(reflected)
        if fr < values[0]:
            expanded = centre + 2.0 * (centre - worst)
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = centre + 0.5 * (worst - centre)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (x - best) for x in simplex[1:]]
                values = [values[0]] + [f(x) for x in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], values[i]


def _ar_ols(w: np.ndarray, p: int, constant: bool, start: int):
    """Closed-form CSS fit of a pure AR(p) over t >= start: least squares on lags."""
    n = len(w)
    cols = [w[start - 1 - i:n - 1 - i] for i in range(p)]
    if constant:
        cols.append(np.ones(n - start))
    if not cols:
        return np.zeros(0), 0.0
    X = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(X, w[start:], rcond=None)
    phi = beta[:p]
    c = beta[p] if constant else 0.0
    denom = 1.0 - phi.sum()
    mu = c / denom if constant and denom != 0 else 0.0
    return phi, float(mu)


def fit_arma_css(w: np.ndarray, p: int, q: int, constant: bool, cond: int = 0) -> dict | None:
    """CSS fit of ARMA(p, q) (with a mean when ``constant``); None if it fails.

    The sum of squares runs over ``t >= max(p, cond)``, so models compared
    with the same ``cond`` are scored on the same observations. Pure AR
    models are solved by least squares; models with MA terms start the
    Nelder-Mead search from the AR solution with zero MA terms.
    """
    start = max(p, cond)
    n_eff = len(w) - start
    k = p + q + int(constant) + 1
    if n_eff - k - 1 <= 0:
        return None

    def unpack(x):
        phi, theta = x[:p], x[p:p + q]
        mu = x[p + q] if constant else 0.0
        return phi, theta, mu

    def sse(x):
        phi, theta, mu = unpack(x)
        if not (_roots_ok(phi, -1.0) and _roots_ok(theta, 1.0)):
            return 1e300
        e = css_residuals(w, phi, theta, mu)[start - p:]
        return float(e @ e)

    phi0, mu0 = _ar_ols(w, p, constant, start)
    if not constant:
        mu0 = 0.0
    elif not np.isfinite(mu0) or p == 0:
        mu0 = float(w.mean())
    x0 = np.concatenate((phi0, np.zeros(q), [mu0] if constant else []))
    if q == 0:
        x, value = x0, sse(x0)
    else:
        x, value = nelder_mead(sse, x0)
    if not np.isfinite(value) or value >= 1e299 or value <= 0:
        return None
    phi, theta, mu = unpack(x)
    sigma2 = value / n_eff
    loglik = -0.5 * n_eff * (math.log(2 * math.pi * sigma2) + 1)
    aic = -2 * loglik + 2 * k
    aicc = aic + 2 * k * (k + 1) / (n_eff - k - 1)
    return {"p": p, "q": q, "constant": constant, "phi": np.asarray(phi, dtype=float),
            "theta": np.asarray(theta, dtype=float), "mu": float(mu),
            "sigma2": sigma2, "loglik": loglik, "aic": aic, "aicc": aicc}


def stepwise_search(w: np.ndarray, d: int, max_p: int = 5, max_q: int = 5) -> dict | None:
    """Best ARMA on the differenced series by AICc, stepwise from four starts."""
    allow_constant = d <= 1
    tried: dict[tuple[int, int, bool], dict | None] = {}

    def fit(p, q, c):
        key = (p, q, c)
        if key not in tried:
            tried[key] = fit_arma_css(w, p, q, c, cond=max_p)
        return tried[key]

    starts = [(2, 2, allow_constant), (0, 0, allow_constant), (1, 0, allow_constant),
              (0, 1, allow_constant)]
    if allow_constant:
        starts.append((0, 0, False))
    best = None
    for s in starts:
        m = fit(*s)
        if m is not None and (best is None or m["aicc"] < best["aicc"]):
            best = m
    if best is None:
        return None
    for _ in range(100):
        moved = False
        p0, q0, c0 = best["p"], best["q"], best["constant"]
        neighbours = [(p0 + dp, q0 + dq, c0) for dp in (-1, 0, 1) for dq in (-1, 0, 1)
                      if (dp, dq) != (0, 0)]
        if allow_constant:
            neighbours.append((p0, q0, not c0))
        for p, q, c in neighbours:
            if 0 <= p <= max_p and 0 <= q <= max_q:
                m = fit(p, q, c)
                if m is not None and m["aicc"] < best["aicc"] - 1e-9:
                    best, moved = m, True
        if not moved:
            break
    best["d"] = d
    return best


def arima_forecast(x: np.ndarray, model: dict, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean forecasts and forecast variances for ``h`` steps after the series ``x``."""
    d, phi, theta, mu = model["d"], model["phi"], model["theta"], model["mu"]
    w = np.diff(x, n=d) if d else x.copy()
    e = css_residuals(w, phi, theta, mu)
    e_full = np.concatenate((np.zeros(len(w) - len(e)), e))
    z = list(w - mu)
    errs = list(e_full)
    p, q = len(phi), len(theta)
    for _ in range(h):
        v = sum(phi[i] * z[-1 - i] for i in range(p)) + sum(theta[j] * errs[-1 - j] for j in range(q))
        z.append(v)
        errs.append(0.0)
    w_fc = np.asarray(z[len(w):]) + mu
    levels = w_fc
    history = x.copy()
    for level in range(d, 0, -1):
        base = np.diff(history, n=level - 1)[-1] if level > 1 else history[-1]
        levels = base + np.cumsum(levels)
    # psi weights of phi(B)(1-B)^d x = theta(B) e
    ar = np.concatenate(([1.0], -np.asarray(phi, dtype=float)))
    for _ in range(d):
        ar = np.convolve(ar, [1.0, -1.0])
    star = -ar[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < q else 0.0
        for i in range(1, min(j, len(star)) + 1):
            v += star[i - 1] * psi[j - i]
        psi[j] = v
    var = model["sigma2"] * np.cumsum(psi * psi)
    return levels, var


ORDER_SCHEMA = (
    "symbol string, p int, d int, q int, include_mean boolean, ar array<double>, "
    "ma array<double>, mean double, sigma2 double, loglik double, aic double, aicc double, "
    "n_obs int, status string"
)

FORECAST_SCHEMA = (
    "symbol string, p int, d int, q int, step int, forecast double, lo80 double, hi80 double, "
    "lo95 double, hi95 double"
)

DIFF_SCHEMA = "symbol string, n_obs int, d int, kpss_stat double, status string"


def _series(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("date")["v"].to_numpy(dtype=float)


def _select(x: np.ndarray, max_p: int, max_q: int, max_d: int):
    if len(x) < 10:
        return None, "too_short"
    if np.ptp(x) == 0:
        return None, "constant"
    d, _ = ndiffs(x, max_d)
    w = np.diff(x, n=d) if d else x
    model = stepwise_search(w, d, max_p, max_q)
    return (model, "fitted") if model is not None else (None, "not_fitted")


def _rows(df: DataFrame, value: str) -> DataFrame:
    rows = df.where(F.col(value).isNotNull()).select("symbol", "date", F.col(value).alias("v"))
    return spread_by_key(rows, "symbol")


def differencing_order(df: DataFrame, value: str, max_d: int = 2) -> DataFrame:
    """Differences per symbol until the KPSS test stops rejecting, at most ``max_d``."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _series(pdf)
        if len(x) < 3:
            d, stat, status = 0, None, "too_short"
        elif np.ptp(x) == 0:
            d, stat, status = 0, None, "constant"
        else:
            d, stat = ndiffs(x, max_d)
            status = "ok"
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "n_obs": [len(x)], "d": [d],
                             "kpss_stat": [stat], "status": [status]})

    return _rows(df, value).groupBy("symbol").applyInPandas(run, DIFF_SCHEMA)


def select_arima(df: DataFrame, value: str, max_p: int = 5, max_q: int = 5,
                 max_d: int = 2) -> DataFrame:
    """Best non-seasonal ARIMA order per symbol by AICc, with its coefficients."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _series(pdf)
        model, status = _select(x, max_p, max_q, max_d)
        row = {"symbol": pdf["symbol"].iloc[0], "n_obs": len(x), "status": status}
        if model is None:
            row.update({"p": None, "d": None, "q": None, "include_mean": None, "ar": None,
                        "ma": None, "mean": None, "sigma2": None, "loglik": None, "aic": None,
                        "aicc": None})
        else:
            row.update({"p": model["p"], "d": model["d"], "q": model["q"],
                        "include_mean": model["constant"],
                        "ar": [float(v) for v in model["phi"]],
                        "ma": [float(v) for v in model["theta"]],
                        "mean": model["mu"], "sigma2": model["sigma2"],
                        "loglik": model["loglik"], "aic": model["aic"], "aicc": model["aicc"]})
        cols = [c.split()[0] for c in ORDER_SCHEMA.split(", ")]
        return pd.DataFrame([row])[cols]

    return _rows(df, value).groupBy("symbol").applyInPandas(run, ORDER_SCHEMA)


def auto_arima_forecast(df: DataFrame, value: str, h: int = 15, max_p: int = 5,
                        max_q: int = 5, max_d: int = 2) -> DataFrame:
    """``h``-step forecasts with 80 and 95 percent intervals from each symbol's chosen ARIMA."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _series(pdf)
        model, _ = _select(x, max_p, max_q, max_d)
        cols = [c.split()[0] for c in FORECAST_SCHEMA.split(", ")]
        if model is None:
            return pd.DataFrame(columns=cols)
        mean, var = arima_forecast(x, model, h)
        sd = np.sqrt(var)
        return pd.DataFrame({
            "symbol": pdf["symbol"].iloc[0], "p": model["p"], "d": model["d"], "q": model["q"],
            "step": np.arange(1, h + 1), "forecast": mean,
            "lo80": mean - Z80 * sd, "hi80": mean + Z80 * sd,
            "lo95": mean - Z95 * sd, "hi95": mean + Z95 * sd,
        })[cols]

    return _rows(df, value).groupBy("symbol").applyInPandas(run, FORECAST_SCHEMA)
