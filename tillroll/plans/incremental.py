"""Incremental maintenance jobs: merge late lines into invoices, keep cleaned lines current.

``upsert_invoices`` builds the stored invoice table from the lines loaded
before a cutoff and then merges the lines loaded at or after it; only
invoices touched by the late lines change.

``incremental_clean_lines`` replays the line export and the void list in
arrival order, one period (by ``loaded_at`` and ``voided_at``) at a time:
new lines are appended cleaned against the voids known so far, and new
voids update the status of lines already stored. Each period is one
tagged batch, so rerunning the job skips what was already applied. The
export is split by period in one pass, so that no batch reads all of it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import retail as retail_ops
from tillroll.plans.retail import RetailStages
from tillroll.sources import store, tables
from tillroll.streaming import merge

DEFAULT_CUTOFF = datetime(2022, 1, 1)
# Partition column of lines split by the period in which they were loaded.
PERIOD = "_period"


def upsert_invoices(spark: SparkSession, data_dir: str,
                    cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Invoices after merging lines loaded at or after ``cutoff`` into the stored table."""
    stages = RetailStages(spark, data_dir)
    table_dir = stages.stage_dir(f"invoice_state_{cutoff:%Y%m%dT%H%M}")
    cleaned = stages.cleaned
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = cleaned.where(F.col("loaded_at") < at)
    after = cleaned.where(F.col("loaded_at") >= at)
    merge.merge_lines_into_invoices(spark, table_dir, before, "before")
    state = merge.merge_lines_into_invoices(spark, table_dir, after, "after")
    return merge.invoice_view(state)


def _periods(df: DataFrame, time_col: str, unit: str) -> list[datetime]:
    """Start of every period (``month`` or ``year``) that holds rows; a short list."""
    starts = df.select(F.date_trunc(unit, F.col(time_col).cast("timestamp")).alias("p")).distinct()
    return sorted(r["p"] for r in starts.collect())


def incremental_clean_lines(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Cleaned lines kept current period by period as lines and voids arrive."""
    lines = tables.invoice_lines(spark, data_dir)
    voids = tables.invoice_voids(spark, data_dir)
    key = store.fingerprint(spark, [tables.table_path(data_dir, "invoice_lines"),
                                    tables.table_path(data_dir, "invoice_voids")])
    root = f"{store.store_root(spark)}/incremental/{key}"
    table_dir = f"{root}/cleaned_lines_{period}"

    def starts(col: str) -> Column:
        return F.date_trunc(period, F.col(col).cast("timestamp"))

    line_periods = _periods(lines, "loaded_at", period)
    void_periods = _periods(voids, "voided_at", period)
    if line_periods:
        split = store.materialize(
            spark, f"{root}/lines_by_{period}",
            lambda: lines.withColumn(PERIOD, starts("loaded_at").cast("date")), partition_by=[PERIOD])
    current = None
    for start in sorted(set(line_periods) | set(void_periods)):
        tag = f"{start:%Y%m%d}"
        seen = voids.where(F.date_trunc(period, F.col("voided_at").cast("timestamp")) <= F.lit(start))
        if start in line_periods:
            current = merge.apply_line_batch(
                spark, table_dir, split.where(F.col(PERIOD) == F.lit(start.date())).drop(PERIOD), seen, f"lines{tag}"
            )
        if start in void_periods:
            applied = merge.apply_void_batch(
                spark, table_dir, voids.where(starts("voided_at") == F.lit(start)), f"voids{tag}"
            )
            current = applied if applied is not None else current
    if current is None:
        return retail_ops.clean_transactions(lines, voids).limit(0)
    return current
