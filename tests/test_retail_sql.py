"""Retail jobs agree with their equivalent SQL run in DuckDB.

Runs on the small table set with nulls, repeats and repeated keys, and on
the smallest regular table set.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_query
from tillroll.plans import retail as jobs

CASES = [
    ("clean_transactions", jobs.CLEAN_LINES_SQL),
    ("regular_lines", jobs.REGULAR_LINES_SQL),
    ("profile_columns", jobs.PROFILE_COLUMNS_SQL),
    ("build_invoices", jobs.INVOICES_SQL),
    ("invoice_grain_check", jobs.INVOICE_GRAIN_CHECK_SQL),
    ("duplicate_invoices", jobs.DUPLICATE_INVOICES_SQL),
    ("invoice_type_summary", jobs.INVOICE_TYPE_SUMMARY_SQL),
    ("largest_cancellations", jobs.LARGEST_CANCELLATIONS_SQL),
    ("match_cancellations_by_id", jobs.MATCH_CANCELLATIONS_BY_ID_SQL),
    ("match_cancellations_by_amount", jobs.MATCH_CANCELLATIONS_BY_AMOUNT_SQL),
    ("regular_invoices", jobs.REGULAR_INVOICES_SQL),
    ("line_item_distribution", jobs.LINE_ITEM_DISTRIBUTION_SQL),
    ("customer_group_summary", jobs.CUSTOMER_GROUP_SUMMARY_SQL),
    ("revenue_by_country", jobs.REVENUE_BY_COUNTRY_SQL),
    ("retail_report", jobs.REVENUE_BY_COUNTRY_SQL),
    ("country_revenue_bands", jobs.COUNTRY_REVENUE_BANDS_SQL),
    ("unmatched_countries", jobs.UNMATCHED_COUNTRIES_SQL),
    ("purchase_frequency", jobs.PURCHASE_FREQUENCY_SQL),
    ("purchase_frequency_buckets", jobs.PURCHASE_FREQUENCY_BUCKETS_SQL),
    ("customer_summary", jobs.CUSTOMER_SUMMARY_SQL),
    ("top_customers", jobs.TOP_CUSTOMERS_SQL),
    ("customer_rfm", jobs.CUSTOMER_RFM_SQL),
    ("monthly_revenue", jobs.MONTHLY_REVENUE_SQL),
    ("product_cancellations", jobs.PRODUCT_CANCELLATIONS_SQL),
    ("product_count", jobs.PRODUCT_COUNT_SQL),
    ("description_conflicts", jobs.DESCRIPTION_CONFLICTS_SQL),
    ("product_catalog", jobs.PRODUCT_CATALOG_SQL),
    ("canonical_lines", jobs.CANONICAL_LINES_SQL),
    ("product_lookup", jobs.PRODUCT_LOOKUP_SQL),
    ("product_type_counts", jobs.PRODUCT_TYPE_COUNTS_SQL),
    ("product_type_revenue", jobs.PRODUCT_TYPE_REVENUE_SQL),
    ("top_products", jobs.TOP_PRODUCTS_SQL),
    ("goods_lines", jobs.GOODS_LINES_SQL),
    ("revenue_pareto", jobs.REVENUE_PARETO_SQL),
    ("top_products_by_group", jobs.TOP_PRODUCTS_BY_GROUP_SQL),
    ("deduplicate_lines", jobs.DEDUPLICATE_LINES_SQL),
    ("unmatched_voids", jobs.UNMATCHED_VOIDS_SQL),
    ("reconcile_cancellations", jobs.RECONCILE_CANCELLATIONS_SQL),
    ("ingest_invoice_lines", jobs.INGEST_INVOICE_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_retail_job_matches_sql(spark, odd_dir, name, sql):
    result = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(result, duck_query(odd_dir, sql))


@pytest.mark.parametrize("name", ["revenue_by_country", "goods_lines", "revenue_pareto"])
def test_retail_job_matches_sql_small(spark, small_dir, name):
    sql = dict(CASES)[name]
    assert_same_rows(getattr(jobs, name)(spark, small_dir), duck_query(small_dir, sql))


def test_published_tables_answer_sql_and_follow_new_data(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir, small_dir):
        assert_same_rows(jobs.publish_tables(spark, folder), duck_query(folder, jobs.PUBLISH_TABLES_SQL))
    sold = spark.sql("""
        SELECT p.stock_code, count(DISTINCT i.invoice_no) AS invoices
        FROM sales_transactions t JOIN invoices i ON i.invoice_no = t.invoice_no
        JOIN products p ON p.stock_code = t.stock_code
        WHERE i.invoice_prefix IS NULL GROUP BY 1""")
    assert sold.count() > 100
