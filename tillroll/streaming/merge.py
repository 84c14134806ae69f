"""Idempotent merges into stored tables, shared by batch and streaming jobs.

Stored tables are versioned (see ``tillroll.sources.store``): every merge
commits a new version tagged with its batch id, and nothing is deleted.
Bars, invoice state and cleaned lines are part tables, so a merge rewrites
only the parts it touches (months of bars, blocks of invoice numbers, line
batches holding voided invoices). A batch whose tag is already committed is skipped, so replays
after a restart never apply a batch twice, and the merges themselves are
order-insensitive where the semantics allow it (latest version wins,
distinct-code sets union, sums add).

Invoices are stored with a mergeable state: the set of distinct stock codes
rather than its size, so late lines can extend an invoice without
re-reading its earlier lines. Only the blocks of invoice numbers touched by
a batch are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.columns import AMOUNT_TYPE, invoice_prefix, line_amount
from tillroll.operators import prices as pops
from tillroll.operators import retail as ops
from tillroll.sources import store
from tillroll.functions.joins import join_dimension
from tillroll.sources.schemas import (
    BAR_COLUMNS,
    CLEAN_LINE_COLUMNS,
    INVOICE_COLUMNS,
    INVOICE_KEY,
    INVOICE_LINES,
    PRICE_BARS,
)


# ---------------------------------------------------------------- price bars


BAR_PART_KEY = "_month"


def read_bars(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored bars table, or None before the first delivery."""
    parts = store.current_keyed_parts(spark, table_dir)
    if parts is None:
        return None
    return store.read_parts(spark, list(parts.values()), PRICE_BARS)


def upsert_bars(spark: SparkSession, table_dir: str, deliveries: DataFrame,
                batch_id: str) -> DataFrame:
    """Merge ``deliveries`` into the stored bars table; an older version never wins.

    Per (symbol, date) the bar with the greatest ``loaded_at`` across the
    stored table and the deliveries is kept, so applying a batch twice, or
    batches in another order, gives the same table. The table is stored as
    one part per calendar month of ``date``; a delivery rewrites only the
    months it touches (usually the latest), never the whole history.
    """
    versions = f"{table_dir}/versions"
    parts = store.current_keyed_parts(spark, table_dir)
    if parts is not None and store.batch_done(spark, versions, batch_id):
        return read_bars(spark, table_dir)
    parts = parts or {}
    month = F.date_format("date", "yyyy-MM")
    touched = sorted(r[0] for r in deliveries.select(month).distinct().collect())
    incoming = deliveries.select(*BAR_COLUMNS)
    old = [parts[m] for m in touched if m in parts]
    if old:
        incoming = store.read_parts(spark, old, PRICE_BARS).unionByName(incoming)
    target = store.new_attempt_dir(f"{table_dir}/parts")
    (
        pops.latest_price_bars(incoming)
        .withColumn(BAR_PART_KEY, month)
        .repartition(BAR_PART_KEY)
        .write.mode("errorifexists")
        .partitionBy(BAR_PART_KEY)
        .parquet(target)
    )
    updated = dict(parts)
    for m in touched:
        updated[m] = f"{target}/{BAR_PART_KEY}={m}"
    store.commit_keyed_parts(spark, table_dir, updated, batch_id)
    return read_bars(spark, table_dir)


# ---------------------------------------------------------------- invoices


def _null_safe_key(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def invoice_state(clean_lines: DataFrame) -> DataFrame:
    """Mergeable invoice aggregates: latest time, code set, quantity and amount sums."""
    return clean_lines.groupBy(*INVOICE_KEY).agg(
        F.max("invoice_date").alias("invoice_date"),
        F.array_sort(F.collect_set("stock_code")).alias("stock_codes"),
        F.sum("quantity").cast("bigint").alias("item_quantity"),
        F.sum(line_amount()).cast(AMOUNT_TYPE).alias("invoice_amount"),
    )


def _add_nullable(a: Column, b: Column) -> Column:
    """SQL-sum semantics for two partial sums: null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_invoice_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two invoice states; rows of either side with no partner pass through."""
    o = old.alias("o")
    n = new.alias("n")
    joined = o.join(n, _null_safe_key(o, n, INVOICE_KEY), "full_outer")
    key_cols = [F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in INVOICE_KEY]
    return joined.select(
        *key_cols,
        F.greatest(F.col("o.invoice_date"), F.col("n.invoice_date")).alias("invoice_date"),
        F.array_sort(
            F.array_union(
                F.coalesce(F.col("o.stock_codes"), F.array().cast("array<string>")),
                F.coalesce(F.col("n.stock_codes"), F.array().cast("array<string>")),
            )
        ).alias("stock_codes"),
        _add_nullable(F.col("o.item_quantity"), F.col("n.item_quantity")).cast("bigint").alias("item_quantity"),
        _add_nullable(F.col("o.invoice_amount"), F.col("n.invoice_amount")).cast(AMOUNT_TYPE).alias("invoice_amount"),
    )


def invoice_view(state: DataFrame) -> DataFrame:
    """The invoices table as reported: distinct-code count and prefix."""
    return state.select(
        *INVOICE_KEY,
        "invoice_date",
        F.size("stock_codes").cast("bigint").alias("line_items"),
        "item_quantity",
        "invoice_amount",
        invoice_prefix("invoice_no").alias("invoice_prefix"),
    ).select(*INVOICE_COLUMNS)


# Invoice numbers are issued in time order, so a range of numbers is a range
# of time: the state is stored as one part per block of this many numbers,
# and new or late lines touch only the few most recent blocks.
INVOICE_BLOCK = 10000
INVOICE_PART_KEY = "_block"
INVOICE_STATE = StructType(
    [StructField("invoice_no", StringType()), StructField("invoice_status", StringType()),
     StructField("customer_id", LongType()), StructField("country", StringType()),
     StructField("invoice_date", TimestampNTZType()),
     StructField("stock_codes", ArrayType(StringType())),
     StructField("item_quantity", LongType()),
     StructField("invoice_amount", DecimalType(38, 3))]
)


def invoice_block(invoice_no: str | Column = "invoice_no") -> Column:
    """Part key of an invoice: its number's digits divided by ``INVOICE_BLOCK``."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    digits = F.regexp_extract(c, r"(\d+)", 1)
    block = F.try_divide(digits.try_cast("bigint"), F.lit(INVOICE_BLOCK)).cast("bigint")
    return F.coalesce(F.concat(F.lit("n"), block.cast("string")), F.lit("other"))


def read_invoice_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored invoice state, or None before the first batch."""
    parts = store.current_keyed_parts(spark, table_dir)
    if parts is None:
        return None
    return store.read_parts(spark, list(parts.values()), INVOICE_STATE)


def merge_lines_into_invoices(spark: SparkSession, table_dir: str, clean_lines: DataFrame,
                              batch_id: str) -> DataFrame:
    """Merge a batch of cleaned lines into the stored invoice state table.

    Only the parts (blocks of invoice numbers) that the batch touches are
    read and rewritten; within them, invoices without new lines pass
    through unchanged. Returns the new (or, for a replayed batch, the
    current) state.
    """
    versions = f"{table_dir}/versions"
    parts = store.current_keyed_parts(spark, table_dir)
    if parts is not None and store.batch_done(spark, versions, batch_id):
        return read_invoice_state(spark, table_dir)
    parts = parts or {}
    touched = sorted(r[0] for r in clean_lines.select(invoice_block()).distinct().collect())
    old = [parts[k] for k in touched if k in parts]
    merged = invoice_state(clean_lines)
    if old:
        merged = merge_invoice_state(store.read_parts(spark, old, INVOICE_STATE), merged)
    target = store.new_attempt_dir(f"{table_dir}/parts")
    (
        merged.withColumn(INVOICE_PART_KEY, invoice_block())
        .repartition(INVOICE_PART_KEY)
        .write.mode("errorifexists")
        .partitionBy(INVOICE_PART_KEY)
        .parquet(target)
    )
    updated = dict(parts)
    for k in touched:
        updated[k] = f"{target}/{INVOICE_PART_KEY}={k}"
    store.commit_keyed_parts(spark, table_dir, updated, batch_id)
    return read_invoice_state(spark, table_dir)


# ---------------------------------------------------------------- cleaned lines
#
# The stored cleaned lines are a part table (see ``tillroll.sources.store``):
# every batch of new lines becomes one part and is never rewritten on
# append; a batch of voids rewrites only the parts holding lines of the
# voided invoices. Each row carries the part it was written to, so finding
# those parts is a semi join on the void numbers.

PART_COL = "_part"
CLEAN_LINES_STORED = StructType(
    [f for f in INVOICE_LINES.fields]
    + [StructField("invoice_status", StringType()), StructField("invoice_prefix", StringType()),
       StructField(PART_COL, StringType())]
)


def read_clean_lines(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current cleaned lines of a part table, or None before the first batch."""
    parts = store.current_parts(spark, table_dir)
    if parts is None:
        return None
    return store.read_parts(spark, parts, CLEAN_LINES_STORED).select(*CLEAN_LINE_COLUMNS)


def apply_line_batch(spark: SparkSession, table_dir: str, lines: DataFrame,
                     voids_seen: DataFrame, batch_id: str) -> DataFrame:
    """Append a batch of raw lines, cleaned against every void recorded so far."""
    versions = f"{table_dir}/versions"
    if store.batch_done(spark, versions, batch_id):
        return read_clean_lines(spark, table_dir)
    parts = store.current_parts(spark, table_dir) or []
    part_id = store.new_attempt_dir(f"{table_dir}/parts")
    cleaned = ops.clean_transactions(lines, voids_seen).select(*CLEAN_LINE_COLUMNS)
    cleaned.withColumn(PART_COL, F.lit(part_id)).write.mode("errorifexists").parquet(part_id)
    store.commit_parts(spark, table_dir, parts + [part_id], batch_id)
    return read_clean_lines(spark, table_dir)


def apply_void_batch(spark: SparkSession, table_dir: str, voids: DataFrame,
                     batch_id: str) -> DataFrame | None:
    """Mark stored lines of newly voided invoices 'Cancelled', rewriting only their parts.

    Parts whose lines of these invoices are all marked already stay as they are.
    A void only ever sets a status, so reapplying it, or applying voids in
    another order, changes nothing further.
    """
    versions = f"{table_dir}/versions"
    parts = store.current_parts(spark, table_dir)
    if parts is None:
        return None
    if store.batch_done(spark, versions, batch_id):
        return read_clean_lines(spark, table_dir)
    numbers = (
        voids.select("invoice_no").where(F.col("invoice_no").isNotNull()).distinct()
        .withColumn("_void", F.lit(True))
    )
    current = store.read_parts(spark, parts, CLEAN_LINES_STORED).where(
        ~F.col("invoice_status").eqNullSafe("Cancelled"))
    hit = join_dimension(current, numbers.select("invoice_no"), "invoice_no", "left_semi")
    touched = sorted(r[PART_COL] for r in hit.select(PART_COL).distinct().collect())
    kept = [p for p in parts if p not in set(touched)]
    rewritten = []
    for old in touched:
        part = store.read_parts(spark, [old], CLEAN_LINES_STORED)
        marked = join_dimension(part, numbers, "invoice_no", "left").withColumn(
            "invoice_status",
            F.when(F.col("_void"), F.lit("Cancelled")).otherwise(F.col("invoice_status")),
        )
        new_id = store.new_attempt_dir(f"{table_dir}/parts")
        marked.select(*CLEAN_LINE_COLUMNS).withColumn(PART_COL, F.lit(new_id)) \
            .write.mode("errorifexists").parquet(new_id)
        rewritten.append(new_id)
    store.commit_parts(spark, table_dir, kept + rewritten, batch_id)
    return read_clean_lines(spark, table_dir)
