"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns: quantity x price keeps three decimals, sums get full precision.
AMOUNT_TYPE = "decimal(38,3)"

# Stock codes of postage, manual entries and marketplace fees: not goods.
SERVICE_CODES = ("DOT", "POST", "M", "AMAZONFEE")

# Country names the wholesaler's export writes differently from the map list.
COUNTRY_ALIASES = {"EIRE": "Ireland"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_letter(c: str | Column) -> Column:
    """True when the (one character) string is an ASCII letter of either case."""
    return col(c).rlike("^[A-Za-z]$")


def invoice_prefix(invoice_no: str | Column = "invoice_no") -> Column:
    """Leading ASCII letter of an invoice number, kept in its case; else null."""
    first = F.substring(col(invoice_no), 1, 1)
    return F.when(is_ascii_letter(first), first)


def product_type(stock_code: str | Column = "stock_code") -> Column:
    """'Variation' when the stock code ends in an ASCII letter, else 'Regular'."""
    last = F.substring(col(stock_code), -1, 1)
    return F.when(is_ascii_letter(last), F.lit("Variation")).otherwise(F.lit("Regular"))


def line_amount(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity x unit_price as a decimal; null when either is null."""
    return (col(quantity).cast("decimal(10,0)") * col(price)).cast(AMOUNT_TYPE)


def customer_group(customer_id: str | Column = "customer_id",
                   retail: str = "Retail", wholesale: str = "Wholesale") -> Column:
    """Anonymous buyers (null customer) are retail, known accounts wholesale."""
    return F.when(col(customer_id).isNull(), F.lit(retail)).otherwise(F.lit(wholesale))


def map_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace exact text values listed in ``mapping``; keep the others."""
    out = col(c)
    for old, new in mapping.items():
        out = F.when(col(c) == F.lit(old), F.lit(new)).otherwise(out)
    return out


def bucket_index(c: str | Column, splits: Sequence[float]) -> Column:
    """Index of the left-closed interval of ``splits`` that holds the value.

    ``splits`` must increase; values below the first split, and nulls, give
    null. As in MLlib's ``Bucketizer`` the last interval is closed on both
    sides, which only matters for a finite last split.
    """
    value = col(c)
    out = None
    n = len(splits) - 1
    for i in range(n):
        lo, hi = splits[i], splits[i + 1]
        inside = value >= F.lit(lo)
        if hi != float("inf"):
            inside = inside & ((value < F.lit(hi)) if i < n - 1 else (value <= F.lit(hi)))
        out = F.when(inside, F.lit(i)) if out is None else out.when(inside, F.lit(i))
    return out.cast("int")


def label_of(index: str | Column, labels: Sequence[str]) -> Column:
    """Label of a zero-based ordinal, null when out of range."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), col(index) + 1)


def thousands_label(amount: str | Column, suffix: str = " GBP", group_mark: str = ".") -> Column:
    """Amount rounded half away from zero to a whole unit, grouped in threes.

    ``format_number`` rounds half up on the decimal value and groups with
    commas; the commas are then swapped for ``group_mark``.
    """
    text = F.format_number(F.round(col(amount), 0), 0)
    return F.concat(F.translate(text, ",", group_mark), F.lit(suffix))
