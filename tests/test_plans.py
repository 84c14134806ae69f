"""Physical-plan properties and partitioning invariance of the operators."""

from __future__ import annotations

import os

import pytest

from tillroll.functions.joins import gather_by_key
from tillroll.operators import prices, quality, retail as ops, timeseries as ts
from tillroll.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return tables.invoice_lines(spark, odd_dir)


@pytest.fixture(scope="module")
def voids(spark, odd_dir):
    return tables.invoice_voids(spark, odd_dir)


def retail_outputs(lines, voids):
    clean = ops.clean_transactions(lines, voids)
    invoices = ops.build_invoices(clean)
    regular = ops.regular_invoices(invoices)
    reg_lines = ops.regular_sales(clean)
    canonical = ops.canonicalize_descriptions(reg_lines, ops.product_catalog(reg_lines, "first"))
    goods = ops.exclude_service_codes(canonical)
    summary = ops.customer_summary(regular)
    return {
        "invoices": invoices,
        "revenue_by_country": ops.revenue_by_country(regular),
        "top_customers": ops.top_customers(summary),
        "largest_cancellations": ops.largest_cancellations(invoices),
        "description_conflicts": ops.description_conflicts(reg_lines),
        "revenue_pareto": ops.revenue_pareto(goods),
        "top_products_by_group": ops.top_products_by_group(goods),
        "purchase_frequency_buckets": ops.purchase_frequency_buckets(regular),
    }


def test_retail_plans_stay_in_the_jvm(lines, voids):
    for name, df in retail_outputs(lines, voids).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_invoices_shuffle_once_and_prune_columns(lines, voids):
    plan = plan_text(ops.build_invoices(ops.clean_transactions(lines, voids)))
    # One exchange for the distinct void numbers, one for the invoice key.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_global_top_k_trims_before_single_partition(lines, voids):
    plan = plan_text(retail_outputs(lines, voids)["top_customers"])
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_survive_repartitioning(lines, voids):
    def revenue(df):
        invoices = ops.build_invoices(ops.clean_transactions(df, voids))
        return sorted(ops.revenue_by_country(ops.regular_invoices(invoices)).collect())

    assert revenue(lines) == revenue(lines.repartition(7, "country"))
    assert revenue(lines) == revenue(lines.repartition(3))


def test_adding_a_series_changes_no_other(spark, odd_dir):
    bars = prices.latest_price_bars(tables.price_bars(spark, odd_dir))
    symbols = sorted(r["symbol"] for r in bars.select("symbol").distinct().collect())
    keep = bars.where(bars.symbol != symbols[0])

    def fits(df):
        split = prices.chronological_split(prices.log_returns(df))
        return {r["symbol"]: r for r in ts.fit_ar1(split).collect()}

    with_all, without = fits(bars), fits(keep)
    for s in symbols[1:]:
        assert with_all[s] == without[s]


def test_price_history_filters_reach_the_scan(spark, odd_dir):
    bars = tables.price_bars(spark, odd_dir)
    out = prices.price_history(bars, symbols=["ABCD"], start="2020-01-01", end="2020-07-01",
                               fields=("close",))
    plan = plan_text(out)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "symbol" in pushed and "date" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "volume" not in read_schema and "adj_close" not in read_schema


def test_approx_profile_is_one_pass_and_rollups_combine_map_side(lines, voids):
    approx_plan = plan_text(ops.approx_profile_columns(lines))
    assert "Expand" not in approx_plan
    assert approx_plan.count("Exchange") == 1
    invoices = ops.build_invoices(ops.clean_transactions(lines, voids))
    plan = plan_text(ops.customer_summary(ops.regular_invoices(invoices)))
    assert "partial_count" in plan and "partial_sum" in plan and "partial_min" in plan


def test_lines_are_not_grouped_before_their_shuffle(lines):
    clean = lines.selectExpr("*", "cast(null as string) as invoice_status")
    for df in (ops.build_invoices(clean), quality.deduplicate_lines(lines)):
        # The plan is printed from the top down.
        above, below = plan_text(df).split("Exchange hashpartitioning")
        assert "Aggregate" in above and "Aggregate" not in below


def test_gathered_partitions_follow_the_number_of_rows(spark):
    n = 10 * spark.sparkContext.defaultParallelism
    df = gather_by_key(spark.range(n * 7).selectExpr("id % 1000 as k"), "k", rows=7)
    assert df.rdd.getNumPartitions() == n
    assert df.selectExpr("k", "spark_partition_id() as p").distinct().count() == min(1000, n * 7)
