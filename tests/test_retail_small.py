"""Retail operators on a twelve-line table built here (made up for the test).

It covers a repeated code on one invoice, a variation code, a minority
description, the EIRE alias, a service code, a tied description, a split
invoice, a null description, an all-null sum, a voided invoice, two
cancellations (one matching by number, one only by amount) and another
prefix letter. Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality, retail as ops
from tillroll.sources.schemas import INVOICE_LINES, INVOICE_VOIDS

ROWS = [
    ("536365", "15056", "PARASOL", 6, "2.50", 12353, "United Kingdom"),
    ("536365", "15056", "PARASOL", 2, "2.50", 12353, "United Kingdom"),
    ("536365", "16161A", "WRAP", 10, "0.40", 12353, "United Kingdom"),
    ("536366", "15056", "parasol damaged", 1, "2.50", None, "EIRE"),
    ("536366", "POST", "POSTAGE", 1, "18.00", None, "EIRE"),
    ("536367", "16161A", "GIFT WRAP", 5, "0.40", 12361, "France"),
    ("536367", "22000", None, -3, "0.00", None, "France"),
    ("536368", "15056", "PARASOL", None, "2.50", 12353, "United Kingdom"),
    ("581483", "23000", "PAPER BIRD", 100, "2.08", 12367, "United Kingdom"),
    ("C581484", "23000", "PAPER BIRD", -100, "2.08", 12367, "United Kingdom"),
    ("C536365", "15056", "PARASOL", -2, "2.50", 12353, "United Kingdom"),
    ("A563185", "B", "ADJUSTMENT", 1, "-50.00", None, "United Kingdom"),
]


@pytest.fixture(scope="module")
def lines(spark):
    start = dt.datetime(2011, 1, 3, 8, 0)
    data = [
        (no, code, desc, q, start + dt.timedelta(minutes=i), Decimal(price), cust, country,
         dt.datetime(2011, 1, 4))
        for i, (no, code, desc, q, price, cust, country) in enumerate(ROWS)
    ]
    return spark.createDataFrame(data, INVOICE_LINES)


@pytest.fixture(scope="module")
def voids(spark):
    data = [("581483", dt.datetime(2011, 2, 1), "customer request"),
            ("581483", dt.datetime(2011, 2, 2), None)]
    return spark.createDataFrame(data, INVOICE_VOIDS)


@pytest.fixture(scope="module")
def clean(lines, voids):
    return ops.clean_transactions(lines, voids)


@pytest.fixture(scope="module")
def invoices(clean):
    return ops.build_invoices(clean)


def as_float(v):
    return None if v is None else float(v)


def test_cleaning(clean):
    rows = clean.collect()
    assert len(rows) == 12
    assert {r["country"] for r in rows if r["invoice_no"] == "536366"} == {"Ireland"}
    assert {r["invoice_status"] for r in rows if r["invoice_no"] == "581483"} == {"Cancelled"}
    assert sum(r["invoice_status"] is not None for r in rows) == 1
    prefixes = {r["invoice_no"]: r["invoice_prefix"] for r in rows}
    assert prefixes["C581484"] == "C" and prefixes["A563185"] == "A" and prefixes["536365"] is None


def test_profile(lines):
    p = ops.profile_columns(lines).first().asDict()
    assert p["n_records"] == 12 and p["n_invoices"] == 8
    assert p["n_customers"] == 3 and p["n_missing_customers"] == 4
    assert p["n_stock_codes"] == 6
    assert p["n_descriptions"] == 7 and p["n_missing_descriptions"] == 1
    assert p["n_missing_quantity"] == 1 and p["n_missing_price"] == 0


def test_invoice_grain_and_totals(invoices):
    grain = ops.invoice_grain_check(invoices).first()
    assert (grain["n_rows"], grain["n_distinct_invoices"]) == (9, 8)
    dup = ops.duplicate_invoices(invoices).collect()
    assert {r["invoice_no"] for r in dup} == {"536367"} and len(dup) == 2
    inv = {r["invoice_no"]: r for r in invoices.collect() if r["invoice_no"] != "536367"}
    assert inv["536365"]["line_items"] == 2
    assert inv["536365"]["item_quantity"] == 18
    assert inv["536365"]["invoice_amount"] == Decimal("24.000")
    assert inv["536368"]["invoice_amount"] is None
    assert inv["536365"]["invoice_date"] == dt.datetime(2011, 1, 3, 8, 2)


def test_invoice_type_summary(invoices):
    s = {r["invoice_type"]: (r["invoices"], as_float(r["amounts"]))
         for r in ops.invoice_type_summary(invoices).collect()}
    assert s == {"Regular": (6, 254.5), "Cancellation": (2, -213.0), "A": (1, -50.0)}


def test_cancellation_matching(invoices):
    by_id = ops.match_cancellations_by_id(invoices).collect()
    assert [(r["cancel_no"], r["invoice_no"]) for r in by_id] == [("C536365", "536365")]
    amounts = invoices.sparkSession.createDataFrame([(Decimal("208.000"),)], "amount decimal(38,3)")
    hits = ops.match_cancellations_by_amount(invoices, amounts).collect()
    assert {r["invoice_no"] for r in hits} == {"581483", "C581484"}
    largest = ops.largest_cancellations(invoices, k=1).collect()
    assert [r["invoice_no"] for r in largest] == ["C581484"]
    rec = {r["cancel_no"]: (r["invoice_no"], r["match"])
           for r in quality.reconcile_cancellations(invoices).collect()}
    assert rec["C536365"] == ("536365", "id")
    assert rec["C581484"] == ("581483", "amount")


def test_regular_lines_and_groups(clean, invoices):
    regular = ops.regular_sales(clean)
    total = regular.agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("t")).first()["t"]
    assert regular.count() == 8 and float(total) == 46.5
    groups = {r["customer_group"]: (r["n_invoices"], as_float(r["invoice_amount"]))
              for r in ops.customer_group_summary(ops.regular_invoices(invoices)).collect()}
    assert groups == {"Retail": (2, 20.5), "Wholesale": (3, 26.0)}


def _sum(df):
    return float(df.agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("t")).first()["t"])


def test_catalog_ties_both_modes(clean):
    regular = ops.regular_sales(clean)
    all_ties = ops.product_catalog(regular, ties="all")
    assert all_ties.count() == 5
    assert {r["description"] for r in all_ties.where("stock_code = '16161A'").collect()} == {"WRAP", "GIFT WRAP"}
    assert all_ties.where("stock_code = '22000'").first()["description"] is None
    dup = regular.join(all_ties.withColumnRenamed("description", "d"), "stock_code")
    assert dup.count() == 10 and _sum(dup) == 52.5
    first = ops.product_catalog(regular, ties="first")
    assert first.count() == 4
    assert first.where("stock_code = '16161A'").first()["description"] == "GIFT WRAP"
    canonical = ops.canonicalize_descriptions(regular, first)
    assert canonical.count() == 8 and _sum(canonical) == 46.5


def test_product_types_and_service_codes(clean):
    regular = ops.regular_sales(clean)
    types = {r["product_type"]: r["n_products"]
             for r in ops.product_type_counts(ops.product_catalog(regular)).collect()}
    assert types == {"Regular": 2, "Variation": 3}
    goods = ops.exclude_service_codes(regular)
    assert goods.where("stock_code = 'POST'").count() == 0 and goods.count() == 7


def test_pareto_running_sums_with_ties(spark):
    rows = [("P1", "A", 5, "1.000"), ("P2", "B", 5, "1.000"), ("P3", "C", 1, "1.000")]
    data = [("1", code, desc, q, dt.datetime(2021, 3, 1), Decimal(p), 1, "UK", dt.datetime(2021, 3, 2))
            for code, desc, q, p in rows]
    goods = spark.createDataFrame(data, INVOICE_LINES)
    out = ops.revenue_pareto(goods).orderBy("sales_rank", "stock_code").collect()
    assert [r["sales_rank"] for r in out] == [1, 1, 3]
    assert [float(r["cum_revenue"]) for r in out] == [5.0, 10.0, 11.0]
    assert [r["pct_of_total"] for r in out] == [45.45, 45.45, 9.09]


def test_bands_and_labels(spark):
    revenue = spark.createDataFrame(
        [("X", Decimal("1234567.500")), ("Y", Decimal("-20.000")), ("Z", Decimal("49999.999"))],
        "country string, revenue decimal(38,3)",
    )
    countries = spark.createDataFrame([("X", "XX", "R"), ("Y", "YY", "R"), ("Z", "ZZ", "R")],
                                      "country string, iso2 string, region string")
    out = {r["country"]: (r["band"], r["label"])
           for r in ops.country_revenue_bands(revenue, countries).collect()}
    assert out == {"X": (6, "1.234.568 GBP"), "Y": (None, "-20 GBP"), "Z": (0, "50.000 GBP")}


def test_purchase_buckets(spark):
    counts = [1, 5, 6, 10, 11, 20, 21]
    rows = []
    for cust, n in enumerate(counts):
        rows += [(f"{cust}-{i}", None, cust, "UK", None, 1, 1, Decimal("1"), None) for i in range(n)]
    regular = spark.createDataFrame(
        rows, "invoice_no string, invoice_status string, customer_id bigint, country string, "
              "invoice_date timestamp_ntz, line_items bigint, item_quantity bigint, "
              "invoice_amount decimal(38,3), invoice_prefix string")
    got = {r["bucket"]: (r["label"], r["num_customers"])
           for r in ops.purchase_frequency_buckets(regular).collect()}
    assert got == {0: ("1", 1), 4: ("5", 1), 5: ("6-10", 2), 6: ("11-15", 1),
                   7: ("16-20", 1), 8: ("21+", 1)}
