"""Daily price bars of many symbols: versions, validation, windows, returns, splits.

All operators work on a long table keyed by (symbol, date) and partition
their windows by symbol, so any number of series runs in parallel and no
series ever sees another.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import join_dimension

from tillroll.sources.schemas import BAR_COLUMNS

PRICE_FIELDS = ("open", "high", "low", "close", "volume", "adj_close")


def by_symbol(time_col: str = "date") -> Window:
    return Window.partitionBy("symbol").orderBy(time_col)


def latest_price_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the delivery with the greatest ``loaded_at``.

    Deliveries with equal (symbol, date, loaded_at) are equal rows, so the
    pick is deterministic. The result does not depend on the order or the
    number of times deliveries were applied.
    """
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "date", "loaded_at")]
    picked = bars.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*values, "loaded_at"), "loaded_at").alias("_bar")
    )
    return picked.select("symbol", "date", *[F.col(f"_bar.{c}").alias(c) for c in values],
                         F.col("_bar.loaded_at").alias("loaded_at"))


def bad_tick_rule(prefix: str = "") -> Column:
    """Comma-separated failed rules of a bar, null when the bar is valid."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    non_positive = (c("open") <= 0) | (c("high") <= 0) | (c("low") <= 0) | (c("close") <= 0)
    return F.nullif(
        F.concat_ws(
            ",",
            F.when(non_positive, F.lit("non_positive_price")),
            F.when(c("high") < c("low"), F.lit("high_below_low")),
        ),
        F.lit(""),
    )


def validate_price_bars(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into (valid, quarantined); quarantined rows carry ``failed_rule``."""
    ruled = latest.withColumn("failed_rule", bad_tick_rule())
    valid = ruled.where(F.col("failed_rule").isNull()).drop("failed_rule")
    bad = ruled.where(F.col("failed_rule").isNotNull())
    return valid, bad


def price_history(
    latest: DataFrame,
    symbols: Sequence[str] | None = None,
    start: str | date = "2019-01-01",
    end: str | date = "2021-01-01",
    fields: Sequence[str] = PRICE_FIELDS,
) -> DataFrame:
    """Chosen fields of chosen symbols with ``start <= date < end``."""
    out = latest.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    if symbols:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", "date", *fields)


def recent_window(latest: DataFrame, months: int = 6) -> DataFrame:
    """The last ``months`` calendar months of each symbol, from its own final bar."""
    last = F.max("date").over(Window.partitionBy("symbol"))
    start = F.add_months(F.trunc(last, "month"), -(months - 1))
    return latest.withColumn("_start", start).where(F.col("date") >= F.col("_start")).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "adj_close"
    )


def bollinger_bands(latest: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Moving mean of the typical price with bands of ``k`` population deviations."""
    frame = by_symbol().rowsBetween(1 - n, Window.currentRow)
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    with_typ = latest.withColumn("typical", typical)
    full = F.count(F.lit(1)).over(frame) >= n
    middle = F.avg("typical").over(frame)
    sd = F.stddev_pop("typical").over(frame)
    return with_typ.select(
        "symbol",
        "date",
        "close",
        "typical",
        F.when(full, middle - k * sd).alias("lower"),
        F.when(full, middle).alias("middle"),
        F.when(full, middle + k * sd).alias("upper"),
    )


def log_returns(latest: DataFrame, scale: float = 100.0, price: str = "adj_close") -> DataFrame:
    """``scale`` x change of the log price from the previous bar; null first and on bad prices."""
    prev = F.lag(price).over(by_symbol())
    ok = (F.col(price) > 0) & (prev > 0)
    return latest.select(
        "symbol",
        "date",
        F.col(price).alias("adj_close") if price != "adj_close" else F.col("adj_close"),
        F.when(ok, F.lit(scale) * (F.log(F.col(price)) - F.log(prev))).alias("log_return"),
    )


def chronological_split(series: DataFrame, train_fraction: float = 0.9,
                        value: str = "log_return") -> DataFrame:
    """Label the first ``floor(train_fraction * n)`` rows of each symbol 'train', the rest 'test'.

    ``n`` counts every row, the null first return included. The fraction is
    applied as an exact decimal so that ``floor`` never suffers from binary
    rounding.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    position = F.row_number().over(by_symbol())
    cut = F.floor(n * F.lit(Decimal(str(train_fraction))))
    return (
        series.withColumn("position", position.cast("int"))
        .withColumn("_cut", cut)
        .select(
            "symbol",
            "date",
            value,
            "position",
            F.when(F.col("position") <= F.col("_cut"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        )
    )


def market_beta(returns: DataFrame, value: str = "log_return") -> DataFrame:
    """How each symbol moves with the market: slope, intercept and explained share of its returns.

    The market's return is the plain mean over all symbols of a day. Slope and
    intercept are null with fewer than two returns or an even market, the
    explained share also for constant returns.
    """
    market = returns.groupBy("date").agg(F.avg(value).alias("market"))
    r, m = F.col(value), F.col("market")
    seen = F.when(r.isNotNull(), m)
    fits = join_dimension(returns.select("symbol", "date", value), market, "date").groupBy("symbol").agg(
        F.regr_slope(r, m).alias("beta"), F.regr_intercept(r, m).alias("alpha"), F.regr_r2(r, m).alias("r_squared"),
        F.count(r).cast("int").alias("n_obs"),
        (F.min(seen) < F.max(seen)).alias("market_moves"), (F.min(r) < F.max(r)).alias("moves"),
    )
    return fits.select(
        "symbol", *[F.when(F.col("market_moves"), F.col(c)).alias(c) for c in ("beta", "alpha")],
        F.when(F.col("market_moves") & F.col("moves"), F.col("r_squared")).alias("r_squared"), "n_obs")
