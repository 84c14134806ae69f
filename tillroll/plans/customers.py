"""Customer jobs over a folder of tables: segments for targeting, and retention by first month.

The ``*_SQL`` constants state results in plain SQL; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers as ops
from tillroll.plans.retail import REGULAR_INVOICES_SQL, RetailStages
from tillroll.sources import store


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Raw lines to stored wholesale customers in ``k`` groups alike in recency, frequency and spend."""
    stages = RetailStages(spark, data_dir)
    return store.materialize(
        spark, stages.stage_dir(f"customer_segments_{k}"),
        lambda: ops.segment_customers(ops.customer_activity(stages.regular_invoices), k))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month."""
    return ops.cohort_retention(RetailStages(spark, data_dir).regular_invoices)


# ---------------------------------------------------------------- equivalent SQL

# The customers and measures that are segmented, without the segment.
CUSTOMER_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT customer_id, max(CAST(invoice_date AS DATE)) AS last, count(*) AS num_invoices,
         CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS amount_spent
  FROM ({REGULAR_INVOICES_SQL}) r WHERE customer_id IS NOT NULL
  GROUP BY 1 HAVING sum(invoice_amount) IS NOT NULL
)
SELECT customer_id, CAST(max(last) OVER () - last AS INTEGER) AS recency_days, num_invoices, amount_spent
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, invoice_amount
  FROM ({REGULAR_INVOICES_SQL}) i WHERE customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM r GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(invoice_amount) AS DECIMAL(38,3)) AS revenue
FROM r JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""
