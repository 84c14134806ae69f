"""Weekly demand per product and its forecast by first-order autoregression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Standard deviations to either side of a 95 percent interval.
Z95 = 1.959964


def weekly_units(goods: DataFrame) -> DataFrame:
    """Units sold per ``stock_code`` and week, from its first week to the last complete one.

    ``week_start`` is a Monday. A week is complete when the latest line falls
    on its Sunday or later. Weeks without lines have 0 units. Returned goods,
    gifts and lines without quantity or price don't count.
    """
    sold = goods.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    last = sold.agg(F.date_sub(F.trunc(F.date_add(F.max("invoice_date").cast("date"), 1), "week"), 7)).scalar()
    weeks = (
        sold.groupBy("stock_code", F.trunc("invoice_date", "week").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .where(F.col("week") <= last)
    )
    # Each week brings the empty ones that follow it.
    following = F.lead("week").over(Window.partitionBy("stock_code").orderBy("week"))
    until = F.coalesce(F.date_sub(following, 7), last)
    return (
        weeks.withColumn("until", until)
        .select("stock_code", "week", "units", F.explode(F.expr("sequence(week, until, interval 7 days)")).alias("week_start"))
        .select("stock_code", "week_start",
                F.when(F.col("week_start") == F.col("week"), F.col("units")).otherwise(0).alias("units"))
    )


def forecast_demand(weekly: DataFrame, steps: int = 4) -> DataFrame:
    """Forecasts of the ``steps`` weeks after each product's last one, with 95 percent bounds.

    Units are regressed on those of the week before. With fewer than four
    weeks, or if all weeks before the last are equal, the forecast is the mean.
    The bounds are null for a product with a single week.
    """
    before = F.lag("units").over(Window.partitionBy("stock_code").orderBy("week_start"))
    y, x = F.col("units"), F.col("before")
    pair = F.when(x.isNotNull(), y)
    fits = (
        weekly.withColumn("before", before)
        .groupBy("stock_code")
        .agg(
            F.count(y).alias("n"), F.avg(y).alias("mean"),
            F.max("week_start").alias("last"), F.max_by(y, "week_start").alias("units"),
            (F.min(x) == F.max(x)).alias("constant"),
            F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
            F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"),
            F.avg(pair).alias("later_mean"), F.var_pop(pair).alias("later_variance"),
        )
        .withColumn("flat", (F.col("n") < 4) | F.col("constant"))
        .withColumn("phi", F.when(F.col("flat"), 0.0).otherwise(F.col("slope")))
        .withColumn("c", F.when(F.col("flat"), F.col("mean")).otherwise(F.col("intercept")))
    )
    phi, c = F.col("phi"), F.col("c")
    around_mean = F.col("later_variance") + (F.col("later_mean") - F.col("mean")) ** 2
    around_line = (F.col("syy") - F.col("sxy") ** 2 / F.nullif(F.col("sxx"), F.lit(0.0))) / (F.col("n") - 1)
    variance = F.when(F.col("n") > 1, F.greatest(F.when(F.col("flat"), around_mean).otherwise(around_line), F.lit(0.0)))
    # The forecast of a step and the growth of its variance both follow from the step before.
    ahead = F.expr(f"""aggregate(sequence(1, {steps}),
        array(named_struct('step', 0, 'forecast', cast(units as double), 'spread', 0D)),
        (done, step) -> concat(done, array(named_struct('step', step,
            'forecast', c + phi * element_at(done, -1).forecast,
            'spread', 1D + phi * phi * element_at(done, -1).spread))))""")
    half = Z95 * F.sqrt(F.col("variance") * F.col("spread"))
    return (
        fits.select("stock_code", "last", variance.alias("variance"), F.inline(F.slice(ahead, 2, steps)))
        .select("stock_code", "step", F.date_add("last", 7 * F.col("step")).alias("week_start"), "forecast",
                (F.col("forecast") - half).alias("lo95"), (F.col("forecast") + half).alias("hi95"))
    )
