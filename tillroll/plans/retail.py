"""End-to-end retail jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``, reads ``invoice_lines``,
``invoice_voids`` and (for the map) ``countries`` from ``data_dir`` and
returns a DataFrame. Stages that a data team keeps (cleaned lines,
invoices, the product catalogue) are stored in the committed-stage store
and reused by later jobs and reruns over the same input files.

The ``*_SQL`` constants state the same results in plain SQL over tables
named ``invoice_lines``, ``invoice_voids`` and ``countries``; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality, retail as ops
from tillroll.sources import store, tables
from tillroll.sources.schemas import INVOICE_LINES


class RetailStages:
    """The stored stages of the retail pipeline for one set of input files."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        inputs = [
            tables.table_path(data_dir, "invoice_lines"),
            tables.table_path(data_dir, "invoice_voids"),
        ]
        base = root or store.store_root(spark)
        self.root = f"{base}/retail/{store.fingerprint(spark, inputs)}"

    def stage_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def raw_lines(self) -> DataFrame:
        return tables.invoice_lines(self.spark, self.data_dir)

    @cached_property
    def voids(self) -> DataFrame:
        return tables.invoice_voids(self.spark, self.data_dir)

    @cached_property
    def cleaned(self) -> DataFrame:
        return store.materialize(
            self.spark,
            self.stage_dir("cleaned_lines"),
            lambda: ops.clean_transactions(self.raw_lines, self.voids),
        )

    @cached_property
    def invoices(self) -> DataFrame:
        return store.materialize(
            self.spark, self.stage_dir("invoices"), lambda: ops.build_invoices(self.cleaned)
        )

    @property
    def regular_invoices(self) -> DataFrame:
        return ops.regular_invoices(self.invoices)

    @property
    def regular_lines(self) -> DataFrame:
        return ops.regular_sales(self.cleaned)

    @cached_property
    def catalog(self) -> DataFrame:
        return store.materialize(
            self.spark,
            self.stage_dir("product_catalog"),
            lambda: ops.product_catalog(self.regular_lines, ties="all"),
        )

    @cached_property
    def catalog_first(self) -> DataFrame:
        """One description per code, stored so that joins see its real size."""
        return store.materialize(
            self.spark,
            self.stage_dir("product_catalog_first"),
            lambda: ops.product_catalog(self.regular_lines, ties="first"),
        )

    @cached_property
    def canonical_lines(self) -> DataFrame:
        return ops.canonicalize_descriptions(self.regular_lines, self.catalog_first)

    @cached_property
    def goods_lines(self) -> DataFrame:
        return store.materialize(
            self.spark,
            self.stage_dir("goods_lines"),
            lambda: ops.exclude_service_codes(self.canonical_lines),
        )

    def countries(self) -> DataFrame:
        return tables.countries(self.spark, self.data_dir)


# ---------------------------------------------------------------- ingestion


def ingest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines table: declared schema, layout check, incomplete-row report.

    Fails on a missing or retyped column. The count of lines with a null
    quantity or unit price is written beside the stored lines as a one-row
    report, and the lines are stored with a commit marker.
    """
    path = tables.table_path(data_dir, "invoice_lines")
    root = f"{store.store_root(spark)}/ingest/{store.fingerprint(spark, [path])}"
    lines = tables.read_declared(spark, path, INVOICE_LINES)
    store.materialize(spark, f"{root}/incomplete_report", lambda: quality.incomplete_line_report(lines))
    return store.materialize(spark, f"{root}/invoice_lines", lambda: lines)


def incomplete_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side report of ``ingest_invoice_lines``: lines lacking quantity or price."""
    return quality.incomplete_line_report(tables.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- lines


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).cleaned


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profile_columns(tables.invoice_lines(spark, data_dir))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_profile_columns(tables.invoice_lines(spark, data_dir))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.deduplicate_lines(tables.invoice_lines(spark, data_dir))


def unmatched_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_voids(
        tables.invoice_voids(spark, data_dir), tables.invoice_lines(spark, data_dir)
    )


def sample_lines(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return quality.sample_rows(tables.invoice_lines(spark, data_dir), n, seed)


def regular_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).regular_lines


# ---------------------------------------------------------------- invoices


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).invoices


def invoice_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_grain_check(RetailStages(spark, data_dir).invoices)


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_invoices(RetailStages(spark, data_dir).invoices)


def invoice_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.invoice_type_summary(RetailStages(spark, data_dir).invoices)


def largest_cancellations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.largest_cancellations(RetailStages(spark, data_dir).invoices, k)


def match_cancellations_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.match_cancellations_by_id(RetailStages(spark, data_dir).invoices)


def match_cancellations_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    invoices = RetailStages(spark, data_dir).invoices
    amounts = ops.cancellation_amounts(ops.largest_cancellations(invoices, k))
    return ops.match_cancellations_by_amount(invoices, amounts)


def reconcile_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_cancellations(RetailStages(spark, data_dir).invoices)


def regular_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).regular_invoices


def line_item_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_item_distribution(RetailStages(spark, data_dir).regular_invoices)


def customer_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_group_summary(RetailStages(spark, data_dir).regular_invoices)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_country(RetailStages(spark, data_dir).regular_invoices)


def retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines -> stored cleaned lines -> stored invoices -> revenue per country.

    Each stage commits atomically (a fresh attempt folder that gets a
    ``_SUCCESS`` marker only when complete); a restart reuses committed
    stages and rebuilds the rest.
    """
    stages = RetailStages(spark, data_dir)
    report = store.materialize(
        spark,
        stages.stage_dir("revenue_by_country"),
        lambda: ops.revenue_by_country(stages.regular_invoices),
    )
    return report


def country_revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = RetailStages(spark, data_dir)
    return ops.country_revenue_bands(
        ops.revenue_by_country(stages.regular_invoices), stages.countries()
    )


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = RetailStages(spark, data_dir)
    return ops.unmatched_countries(
        ops.revenue_by_country(stages.regular_invoices), stages.countries()
    )


# ---------------------------------------------------------------- customers


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_frequency(RetailStages(spark, data_dir).regular_invoices)


def purchase_frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_frequency_buckets(RetailStages(spark, data_dir).regular_invoices)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_summary(RetailStages(spark, data_dir).regular_invoices)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10, min_invoices: int = 4) -> DataFrame:
    summary = ops.customer_summary(RetailStages(spark, data_dir).regular_invoices)
    return ops.top_customers(summary, k, min_invoices)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (days), frequency and monetary value of each wholesale customer."""
    return ops.customer_rfm(RetailStages(spark, data_dir).regular_invoices)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular invoices and revenue per month, retail and wholesale apart."""
    return ops.monthly_revenue(RetailStages(spark, data_dir).regular_invoices)


# ---------------------------------------------------------------- products


def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and cancelled units per stock code, for codes with cancellations."""
    return ops.product_cancellations(RetailStages(spark, data_dir).cleaned)


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_count(RetailStages(spark, data_dir).regular_lines)


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.description_conflicts(RetailStages(spark, data_dir).regular_lines)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).catalog


def canonical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).canonical_lines


def product_lookup(spark: SparkSession, data_dir: str, families=(), codes=()) -> DataFrame:
    return ops.product_lookup(RetailStages(spark, data_dir).catalog, families, codes)


def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_type_counts(RetailStages(spark, data_dir).catalog)


def product_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_type_revenue(RetailStages(spark, data_dir).canonical_lines)


def top_products(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return ops.top_products(RetailStages(spark, data_dir).canonical_lines, n)


def goods_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailStages(spark, data_dir).goods_lines


def revenue_pareto(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ops.revenue_pareto(RetailStages(spark, data_dir).goods_lines, k)


def top_products_by_group(spark: SparkSession, data_dir: str, k: int = 10, group=None) -> DataFrame:
    return ops.top_products_by_group(RetailStages(spark, data_dir).goods_lines, k, group)


# ---------------------------------------------------------------- tables for SQL


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned transactions, invoices and products for SQL; one row per table.

    ``sales_transactions``, ``invoices`` and ``products`` become views in the
    catalogue over the stored Parquet data, so they outlive the session where
    the catalogue does. Publishing again points them at the newest data.
    """
    stages = RetailStages(spark, data_dir)
    published = {
        "sales_transactions": (stages.cleaned, "cleaned_lines"),
        "invoices": (stages.invoices, "invoices"),
        "products": (stages.catalog, "product_catalog"),
    }
    reports = []
    for name, (table, stage) in published.items():
        path = store.committed_attempt(spark, stages.stage_dir(stage)).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
        reports.append(spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.array(*map(F.lit, table.columns)).alias("column_names")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# ---------------------------------------------------------------- equivalent SQL

CLEAN_LINES_SQL = """
WITH void_numbers AS (
  SELECT DISTINCT invoice_no FROM invoice_voids WHERE invoice_no IS NOT NULL
)
SELECT l.invoice_no, l.stock_code, l.description, l.quantity, l.invoice_date,
       l.unit_price, l.customer_id,
       CASE WHEN l.country = 'EIRE' THEN 'Ireland' ELSE l.country END AS country,
       l.loaded_at,
       CASE WHEN v.invoice_no IS NOT NULL THEN 'Cancelled' END AS invoice_status,
       CASE WHEN regexp_full_match(substr(l.invoice_no, 1, 1), '[A-Za-z]')
            THEN substr(l.invoice_no, 1, 1) END AS invoice_prefix
FROM invoice_lines l LEFT JOIN void_numbers v ON l.invoice_no = v.invoice_no
"""

INVOICES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT invoice_no, invoice_status, customer_id, country,
       max(invoice_date) AS invoice_date,
       count(DISTINCT stock_code) AS line_items,
       CAST(sum(quantity) AS BIGINT) AS item_quantity,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,3)) AS invoice_amount,
       CASE WHEN regexp_full_match(substr(invoice_no, 1, 1), '[A-Za-z]')
            THEN substr(invoice_no, 1, 1) END AS invoice_prefix
FROM clean
GROUP BY invoice_no, invoice_status, customer_id, country
"""

REGULAR_INVOICES_SQL = f"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'Retail' ELSE 'Wholesale' END AS customer_group
FROM ({INVOICES_SQL}) i
WHERE invoice_prefix IS NULL AND invoice_status IS NULL
"""

REGULAR_LINES_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL}) c
WHERE invoice_prefix IS NULL AND invoice_status IS NULL
"""

PROFILE_COLUMNS_SQL = """
SELECT count(*) AS n_records,
       count(DISTINCT invoice_no) AS n_invoices,
       count(*) FILTER (WHERE invoice_no IS NULL) AS n_missing_invoices,
       count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS n_missing_customers,
       count(DISTINCT stock_code) AS n_stock_codes,
       count(*) FILTER (WHERE stock_code IS NULL) AS n_missing_stock_codes,
       count(DISTINCT description) AS n_descriptions,
       count(*) FILTER (WHERE description IS NULL) AS n_missing_descriptions,
       count(*) FILTER (WHERE quantity IS NULL) AS n_missing_quantity,
       count(*) FILTER (WHERE unit_price IS NULL) AS n_missing_price
FROM invoice_lines
"""

INVOICE_GRAIN_CHECK_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT invoice_no) AS n_distinct_invoices
FROM ({INVOICES_SQL}) i
"""

DUPLICATE_INVOICES_SQL = f"""
WITH inv AS ({INVOICES_SQL}),
counts AS (SELECT invoice_no, count(*) AS n_rows FROM inv GROUP BY invoice_no HAVING count(*) > 1)
SELECT c.n_rows, inv.* FROM counts c JOIN inv USING (invoice_no)
"""

INVOICE_TYPE_SUMMARY_SQL = f"""
SELECT invoice_prefix,
       CASE WHEN invoice_prefix IS NULL THEN 'Regular'
            WHEN invoice_prefix = 'C' THEN 'Cancellation'
            ELSE invoice_prefix END AS invoice_type,
       count(*) AS invoices,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS amounts
FROM ({INVOICES_SQL}) i
GROUP BY invoice_prefix
"""

LARGEST_CANCELLATIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY invoice_amount ASC) AS INTEGER) AS amount_rank, *
  FROM ({INVOICES_SQL}) i
  WHERE invoice_prefix = 'C' AND invoice_amount IS NOT NULL
) r WHERE amount_rank <= 10
"""

MATCH_CANCELLATIONS_BY_ID_SQL = f"""
WITH inv AS ({INVOICES_SQL})
SELECT c.invoice_no AS cancel_no, c.invoice_date AS cancel_date, c.invoice_amount AS cancel_amount,
       o.invoice_no, o.invoice_date, o.invoice_amount
FROM inv c JOIN inv o ON o.invoice_no = substr(c.invoice_no, 2)
WHERE c.invoice_prefix = 'C' AND o.invoice_amount IS NOT NULL
"""

MATCH_CANCELLATIONS_BY_AMOUNT_SQL = f"""
WITH inv AS ({INVOICES_SQL}),
top AS (
  SELECT DISTINCT abs(invoice_amount) AS amount FROM (
    SELECT invoice_amount, rank() OVER (ORDER BY invoice_amount) AS r
    FROM inv WHERE invoice_prefix = 'C' AND invoice_amount IS NOT NULL) x
  WHERE r <= 10
)
SELECT inv.* FROM inv WHERE abs(invoice_amount) IN (SELECT amount FROM top)
"""

LINE_ITEM_DISTRIBUTION_SQL = f"""
SELECT line_items,
       CASE WHEN customer_id IS NULL THEN 'Suspected retail' ELSE 'Suspected wholesale' END AS susp_group,
       count(*) AS num_invoices,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS invoice_amounts
FROM ({REGULAR_INVOICES_SQL}) r
GROUP BY 1, 2
"""

CUSTOMER_GROUP_SUMMARY_SQL = f"""
SELECT customer_group, count(*) AS n_invoices,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS invoice_amount
FROM ({REGULAR_INVOICES_SQL}) r
GROUP BY customer_group
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS revenue
FROM ({REGULAR_INVOICES_SQL}) r
GROUP BY country
"""

COUNTRY_REVENUE_BANDS_SQL = f"""
SELECT c.country, c.iso2, c.region, r.revenue,
       CASE WHEN r.revenue < 0 THEN NULL
            ELSE CAST(least(floor(r.revenue / 50000), 6) AS INTEGER) END AS band,
       CASE WHEN round(r.revenue, 0) < 0 THEN '-' ELSE '' END
         || replace(format('{{:,}}', CAST(abs(round(r.revenue, 0)) AS HUGEINT)), ',', '.')
         || ' GBP' AS label
FROM ({REVENUE_BY_COUNTRY_SQL}) r JOIN countries c ON c.country = r.country
WHERE r.revenue IS NOT NULL
"""

UNMATCHED_COUNTRIES_SQL = f"""
SELECT r.country, r.revenue
FROM ({REVENUE_BY_COUNTRY_SQL}) r
WHERE r.country NOT IN (SELECT country FROM countries)
"""

PURCHASE_FREQUENCY_SQL = f"""
SELECT num_invoices, count(*) AS num_customers FROM (
  SELECT customer_id, count(*) AS num_invoices
  FROM ({REGULAR_INVOICES_SQL}) r WHERE customer_id IS NOT NULL GROUP BY customer_id
) c GROUP BY num_invoices
"""

PURCHASE_FREQUENCY_BUCKETS_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS n
  FROM ({REGULAR_INVOICES_SQL}) r WHERE customer_id IS NOT NULL GROUP BY customer_id
), b AS (
  SELECT CAST(CASE WHEN n <= 5 THEN n - 1 WHEN n <= 10 THEN 5 WHEN n <= 15 THEN 6
                   WHEN n <= 20 THEN 7 ELSE 8 END AS INTEGER) AS bucket
  FROM c
)
SELECT bucket,
       ['1', '2', '3', '4', '5', '6-10', '11-15', '16-20', '21+'][bucket + 1] AS label,
       count(*) AS num_customers
FROM b GROUP BY bucket
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS num_invoices,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS amount_spent,
       min(invoice_date) AS first_purchase,
       CAST(sum(invoice_amount) AS DOUBLE) / count(*) AS avg_purchase_value
FROM ({REGULAR_INVOICES_SQL}) r
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY amount_spent DESC NULLS LAST) AS INTEGER) AS spend_rank
  FROM ({CUSTOMER_SUMMARY_SQL}) s
) r WHERE spend_rank <= 10 AND num_invoices >= 4
"""

CUSTOMER_RFM_SQL = f"""
WITH r AS ({REGULAR_INVOICES_SQL}),
ref AS (SELECT max(invoice_date) AS latest FROM r)
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), CAST(any_value(ref.latest) AS DATE)) AS INTEGER)
         AS recency_days,
       count(*) AS frequency,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS monetary,
       min(invoice_date) AS first_purchase,
       max(invoice_date) AS last_purchase
FROM r, ref
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, customer_group,
       count(*) AS invoices, CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS revenue
FROM ({REGULAR_INVOICES_SQL}) r
GROUP BY 1, 2
"""

PRODUCT_CANCELLATIONS_SQL = f"""
SELECT stock_code,
       CAST(sum(CASE WHEN invoice_prefix IS NULL AND invoice_status IS NULL AND quantity > 0
                     THEN quantity END) AS BIGINT) AS sold_quantity,
       CAST(sum(CASE WHEN invoice_prefix = 'C' THEN -quantity END) AS BIGINT) AS cancelled_quantity,
       count(*) FILTER (WHERE invoice_prefix = 'C') AS cancel_lines,
       CAST(sum(CASE WHEN invoice_prefix = 'C' THEN -quantity END) AS DOUBLE)
         / NULLIF(CAST(sum(CASE WHEN invoice_prefix IS NULL AND invoice_status IS NULL AND quantity > 0
                               THEN quantity END) AS DOUBLE), 0) AS cancel_rate
FROM ({CLEAN_LINES_SQL}) c
GROUP BY stock_code
HAVING count(*) FILTER (WHERE invoice_prefix = 'C') > 0
"""

PRODUCT_COUNT_SQL = f"""
SELECT count(DISTINCT stock_code) AS n_dist_products FROM ({REGULAR_LINES_SQL}) r
"""

DESCRIPTION_CONFLICTS_SQL = f"""
WITH counts AS (
  SELECT stock_code, description, count(*) AS n_rows
  FROM ({REGULAR_LINES_SQL}) r GROUP BY stock_code, description
), flagged AS (
  SELECT count(description) OVER (PARTITION BY stock_code) AS n_desc, stock_code, description, n_rows
  FROM counts
)
SELECT n_desc, stock_code, description, n_rows FROM flagged WHERE n_desc > 1
ORDER BY n_desc DESC, stock_code, n_rows DESC, description NULLS FIRST
LIMIT 100
"""

PRODUCT_CATALOG_SQL = f"""
WITH counts AS (
  SELECT stock_code, description, count(*) AS n_rows
  FROM ({REGULAR_LINES_SQL}) r GROUP BY stock_code, description
)
SELECT stock_code, description FROM (
  SELECT *, rank() OVER (PARTITION BY stock_code ORDER BY n_rows DESC) AS r FROM counts
) x WHERE r = 1
"""

CANONICAL_LINES_SQL = f"""
WITH reg AS ({REGULAR_LINES_SQL}),
counts AS (SELECT stock_code, description, count(*) AS n_rows FROM reg GROUP BY stock_code, description),
pick AS (
  SELECT stock_code, description FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code
                                 ORDER BY n_rows DESC, description ASC NULLS LAST) AS r
    FROM counts) x WHERE r = 1
)
SELECT reg.invoice_no, reg.stock_code, pick.description, reg.quantity, reg.invoice_date,
       reg.unit_price, reg.customer_id, reg.country, reg.loaded_at,
       reg.invoice_status, reg.invoice_prefix
FROM reg JOIN pick ON reg.stock_code = pick.stock_code
"""

PRODUCT_LOOKUP_SQL = f"""
SELECT stock_code, description FROM ({PRODUCT_CATALOG_SQL}) c
ORDER BY stock_code, description NULLS FIRST LIMIT 100
"""

PRODUCT_TYPE_COUNTS_SQL = f"""
SELECT CASE WHEN regexp_full_match(right(stock_code, 1), '[A-Za-z]') THEN 'Variation'
            ELSE 'Regular' END AS product_type,
       count(*) AS n_products
FROM ({PRODUCT_CATALOG_SQL}) c GROUP BY 1
"""

PRODUCT_TYPE_REVENUE_SQL = f"""
SELECT CASE WHEN regexp_full_match(right(stock_code, 1), '[A-Za-z]') THEN 'Variation'
            ELSE 'Regular' END AS product_type,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,3)) AS sales_amount
FROM ({CANONICAL_LINES_SQL}) c GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT stock_code, description,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,3)) AS sales_amount
FROM ({CANONICAL_LINES_SQL}) c
GROUP BY stock_code, description
ORDER BY sales_amount DESC NULLS LAST, stock_code, description NULLS FIRST
LIMIT 100
"""

GOODS_LINES_SQL = f"""
SELECT * FROM ({CANONICAL_LINES_SQL}) c
WHERE stock_code NOT IN ('DOT', 'POST', 'M', 'AMAZONFEE')
"""

REVENUE_PARETO_SQL = f"""
WITH p AS (
  SELECT stock_code, description,
         CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,3)) AS sales_amount,
         CAST(sum(quantity) AS BIGINT) AS sales_quantity,
         avg(CAST(unit_price AS DOUBLE)) AS avg_price
  FROM ({GOODS_LINES_SQL}) g GROUP BY stock_code, description
), s AS (
  SELECT *, round(CAST(sales_amount AS DOUBLE) * 100.0
                  / CAST(sum(sales_amount) OVER () AS DOUBLE), 2) AS pct_of_total
  FROM p
), w AS (
  SELECT stock_code, description, sales_amount, sales_quantity, avg_price, pct_of_total,
         CAST(sum(sales_amount) OVER o AS DECIMAL(38,3)) AS cum_revenue,
         sum(pct_of_total) OVER o AS cum_pct,
         CAST(rank() OVER (ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS sales_rank
  FROM s
  WINDOW o AS (ORDER BY sales_amount DESC NULLS LAST, stock_code, description NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM w WHERE sales_rank <= 100
"""

TOP_PRODUCTS_BY_GROUP_SQL = f"""
SELECT * FROM (
  SELECT customer_group, description, sales_amount,
         CAST(rank() OVER (PARTITION BY customer_group ORDER BY sales_amount DESC NULLS LAST) AS INTEGER)
           AS amount_rank
  FROM (
    SELECT CASE WHEN customer_id IS NULL THEN 'Retail' ELSE 'Wholesale' END AS customer_group,
           description,
           CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,3)) AS sales_amount
    FROM ({GOODS_LINES_SQL}) g GROUP BY 1, 2
  ) x
) r WHERE amount_rank <= 10
"""

DEDUPLICATE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       min(loaded_at) AS loaded_at, count(*) AS copies
FROM invoice_lines
GROUP BY ALL
"""

UNMATCHED_VOIDS_SQL = """
WITH v AS (SELECT invoice_no, count(*) AS n_voids FROM invoice_voids GROUP BY invoice_no),
numbers AS (SELECT DISTINCT invoice_no FROM invoice_lines)
SELECT v.invoice_no, v.n_voids,
       regexp_replace(v.invoice_no, '^\\s+|\\s+$', '', 'g') IN (SELECT invoice_no FROM numbers)
         AS trimmed_match
FROM v WHERE v.invoice_no NOT IN (SELECT invoice_no FROM numbers)
"""

RECONCILE_CANCELLATIONS_SQL = f"""
WITH inv AS ({INVOICES_SQL}),
c AS (SELECT * FROM inv WHERE invoice_prefix = 'C'),
ids AS (SELECT DISTINCT invoice_no FROM inv),
amount_match AS (
  SELECT cancel_no, customer_id, country, orig_no FROM (
    SELECT c.invoice_no AS cancel_no, c.customer_id, c.country, o.invoice_no AS orig_no,
           row_number() OVER (PARTITION BY c.invoice_no, c.customer_id, c.country
                              ORDER BY o.invoice_date DESC, o.invoice_no DESC) AS r
    FROM c JOIN inv o
      ON o.invoice_prefix IS NULL AND o.customer_id = c.customer_id
     AND o.invoice_amount = -c.invoice_amount AND o.invoice_date < c.invoice_date
  ) x WHERE r = 1
)
SELECT c.invoice_no AS cancel_no, c.customer_id, c.country, c.invoice_amount AS cancel_amount,
       CASE WHEN ids.invoice_no IS NOT NULL THEN ids.invoice_no ELSE a.orig_no END AS invoice_no,
       CASE WHEN ids.invoice_no IS NOT NULL THEN 'id'
            WHEN a.orig_no IS NOT NULL THEN 'amount' ELSE 'none' END AS match
FROM c
LEFT JOIN ids ON ids.invoice_no = substr(c.invoice_no, 2)
LEFT JOIN amount_match a
  ON a.cancel_no = c.invoice_no AND a.country = c.country
 AND a.customer_id IS NOT DISTINCT FROM c.customer_id
"""

INGEST_INVOICE_LINES_SQL = "SELECT * FROM invoice_lines"

INCOMPLETE_LINES_REPORT_SQL = """
SELECT count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE quantity IS NULL) AS n_missing_quantity,
       count(*) FILTER (WHERE unit_price IS NULL) AS n_missing_price,
       count(*) AS n_lines
FROM invoice_lines
"""

PUBLISH_TABLES_SQL = f"""
SELECT 'sales_transactions' AS table_name, count(*) AS n_rows,
       ['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id',
        'country', 'loaded_at', 'invoice_status', 'invoice_prefix'] AS column_names
FROM ({CLEAN_LINES_SQL}) t
UNION ALL
SELECT 'invoices', count(*), ['invoice_no', 'invoice_status', 'customer_id', 'country', 'invoice_date',
                              'line_items', 'item_quantity', 'invoice_amount', 'invoice_prefix']
FROM ({INVOICES_SQL}) i
UNION ALL
SELECT 'products', count(*), ['stock_code', 'description'] FROM ({PRODUCT_CATALOG_SQL}) p
"""
