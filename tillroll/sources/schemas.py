"""Declared schemas of the input and intermediate tables.

Types are declared, never inferred: money is ``decimal(12,3)``, times are
``timestamp_ntz`` (wall-clock times without a zone) and ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INVOICE_VOIDS = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("voided_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Workbook header names of the invoice-line export, in sheet order, and the
# table column each one becomes.
WORKBOOK_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_voids": INVOICE_VOIDS,
    "price_bars": PRICE_BARS,
    "countries": COUNTRIES,
}

LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]
CLEAN_LINE_COLUMNS = LINE_COLUMNS + ["invoice_status", "invoice_prefix"]
INVOICE_KEY = ["invoice_no", "invoice_status", "customer_id", "country"]
INVOICE_COLUMNS = INVOICE_KEY + [
    "invoice_date",
    "line_items",
    "item_quantity",
    "invoice_amount",
    "invoice_prefix",
]
BAR_COLUMNS = [f.name for f in PRICE_BARS.fields]
