"""Data-quality operators for the invoice-line export and the void list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import AMOUNT_TYPE
from tillroll.functions.joins import gather_by_key, join_dimension
from tillroll.sources.schemas import LINE_COLUMNS

WORKBOOK_COLUMNS = [c for c in LINE_COLUMNS if c != "loaded_at"]


def incomplete_line_report(lines: DataFrame) -> DataFrame:
    """One row: lines whose quantity or unit_price is null, and each count."""
    return lines.agg(
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull())
        .cast("bigint").alias("n_incomplete"),
        F.count_if(F.col("quantity").isNull()).cast("bigint").alias("n_missing_quantity"),
        F.count_if(F.col("unit_price").isNull()).cast("bigint").alias("n_missing_price"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct workbook line, with its first load time and copy count.

    Grouping treats nulls as equal, so two lines that differ only in being
    null in the same columns collapse. The lines of an invoice are shuffled
    together, where they compress well.
    """
    return gather_by_key(lines, "invoice_no", "invoice_date").groupBy(*WORKBOOK_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def _strip_space(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def unmatched_voids(voids: DataFrame, lines: DataFrame) -> DataFrame:
    """Void numbers that match no line's invoice number exactly.

    The void list is small; the lines are only semi-joined against it, so
    no distinct set of all invoice numbers is ever built.
    """
    per_text = voids.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n_voids"))
    line_numbers = lines.select("invoice_no")
    exact_hits = join_dimension(
        line_numbers, per_text.select("invoice_no"), "invoice_no", "left_semi"
    ).distinct()
    trimmed = per_text.select(_strip_space("invoice_no").alias("invoice_no")).distinct()
    trimmed_hits = (
        join_dimension(line_numbers, trimmed, "invoice_no", "left_semi")
        .distinct()
        .select(F.col("invoice_no").alias("_trimmed"), F.lit(True).alias("_hit"))
    )
    misses = join_dimension(per_text, exact_hits, "invoice_no", "left_anti")
    return (
        misses.withColumn("_trimmed", _strip_space("invoice_no"))
        .join(trimmed_hits, "_trimmed", "left")
        .select(
            "invoice_no",
            "n_voids",
            F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match"),
        )
    )


def reconcile_cancellations(invoices: DataFrame) -> DataFrame:
    """Match each cancellation invoice row to its original.

    First by number (the cancellation number without its letter names an
    existing invoice), otherwise by the same known customer, an earlier
    date and exactly the negated amount, taking the latest such invoice and
    then the greatest number. The amount match is an equi-join on
    (customer, amount), so it never pairs a cancellation with all of a
    customer's invoices.
    """
    cancels = invoices.where(F.col("invoice_prefix") == "C").select(
        F.col("invoice_no").alias("cancel_no"),
        "customer_id",
        "country",
        F.col("invoice_date").alias("cancel_date"),
        F.col("invoice_amount").alias("cancel_amount"),
        F.expr("substring(invoice_no, 2)").alias("_target"),
    )
    numbers = invoices.select(F.col("invoice_no").alias("_target")).distinct()
    by_id = cancels.join(numbers.withColumn("_id_hit", F.lit(True)), "_target", "left")

    originals = invoices.where(
        F.col("invoice_prefix").isNull()
        & F.col("customer_id").isNotNull()
        & F.col("invoice_amount").isNotNull()
    ).select(
        F.col("customer_id").alias("_cust"),
        (-F.col("invoice_amount")).cast(AMOUNT_TYPE).alias("_neg_amount"),
        F.col("invoice_date").alias("_orig_date"),
        F.col("invoice_no").alias("_orig_no"),
    )
    need_amount = by_id.where(F.col("_id_hit").isNull() & F.col("customer_id").isNotNull())
    cand = need_amount.join(
        originals,
        (need_amount["customer_id"] == originals["_cust"])
        & (need_amount["cancel_amount"] == originals["_neg_amount"])
        & (originals["_orig_date"] < need_amount["cancel_date"]),
        "inner",
    )
    key = ["cancel_no", "customer_id", "country"]
    best = (
        cand.withColumn(
            "_r",
            F.row_number().over(
                Window.partitionBy(*key).orderBy(F.desc("_orig_date"), F.desc("_orig_no"))
            ),
        )
        .where(F.col("_r") == 1)
        .select(*key, F.col("_orig_no").alias("_amount_no"))
    )
    joined = by_id.join(best, key, "left")
    return joined.select(
        "cancel_no",
        "customer_id",
        "country",
        "cancel_amount",
        F.when(F.col("_id_hit"), F.col("_target"))
        .otherwise(F.col("_amount_no"))
        .alias("invoice_no"),
        F.when(F.col("_id_hit"), F.lit("id"))
        .when(F.col("_amount_no").isNotNull(), F.lit("amount"))
        .otherwise(F.lit("none"))
        .alias("match"),
    )


def sample_rows(df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(n, rows)`` rows without replacement.

    Every copy of a row draws a number that follows from the row, the copy's
    number and the seed, and the ``n`` smallest win: the same rows and seed give
    the same sample, however the input is split. Only row hashes are shuffled.
    """
    row = F.xxhash64(*df.columns)
    drawn = (
        df.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
        .orderBy(F.xxhash64("_row", "_copy", F.lit(seed)), "_row", "_copy").limit(n)
        .groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    )
    # At most n rows are broadcast.
    found = df.withColumn("_row", row).join(F.broadcast(drawn), "_row").dropDuplicates(["_row"])
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*df.columns)
