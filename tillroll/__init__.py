"""tillroll: retail sales and price-series analytics on Apache Spark.

Every operator is a plain function that takes DataFrames and returns a
DataFrame. Operators never start a session and never collect rows; the
caller decides when to act. Sub-packages:

- ``sources``: declared schemas, table readers, spreadsheet ingestion and
  the committed-stage store used by the end-to-end jobs.
- ``functions``: reusable column expressions and join helpers.
- ``operators``: retail, basket, recommender and time-series operators.
- ``plans``: end-to-end jobs over a folder of tables, one per report.
- ``streaming``: Structured Streaming and incremental maintenance jobs.
"""

__version__ = "0.1.0"
