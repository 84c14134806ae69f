"""Cases the stored tables lack: shares at a rounding limit, short series, cube roots."""

from decimal import Decimal

from tillroll.operators import retail, timeseries


def test_share_is_rounded_once(spark):
    # 49.999 of 1,000,000 is 0.0049999 percent, and 50 of them exactly half a hundredth.
    rows = [("a", "A", 1, Decimal("49.999")), ("b", "B", 1, Decimal("50.000")),
            ("c", "C", 1, Decimal("999900.001"))]
    goods = spark.createDataFrame(
        rows, "stock_code string, description string, quantity int, unit_price decimal(12,3)")
    shares = {r.stock_code: r.pct_of_total for r in retail.revenue_pareto(goods).collect()}
    assert shares == {"a": 0.0, "b": 0.01, "c": 99.99}


def test_cube_root_is_whole():
    assert [timeseries.cube_root(n) for n in (-1, 0, 1, 7, 8, 26, 27, 63, 64, 124, 125)] == [
        0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_symbols_without_returns_keep_a_row(spark):
    rows = [("ONE", 1, None, "train")] + [("MANY", k, float((k * 7) % 5), "train") for k in range(1, 20)]
    split = spark.createDataFrame(rows, "symbol string, position int, log_return double, split string")
    assert {r.symbol: r.n_pairs for r in timeseries.fit_ar1_css(split).collect()} == {"ONE": 0, "MANY": 18}
    fitted = {r.symbol: r for r in timeseries.fit_ar1(split).collect()}
    assert (fitted["ONE"].phi, fitted["ONE"].n_obs, fitted["ONE"].status) == (None, 0, "too_short")
    assert fitted["MANY"].status == "fitted"
