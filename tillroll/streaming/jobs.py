"""Structured Streaming jobs over landing folders of delivered Parquet files.

Each job reads a landing folder as a file stream with a declared schema,
processes micro-batches, and checkpoints its progress (and any state) in a
checkpoint folder, so a stopped job restarts where it left off:

- ``start_latest_bars``: upserts each batch of price deliveries into the
  stored bars table; the latest delivery of a bar wins.
- ``start_invoices``: cleans each batch of lines against the void list and
  merges it into the stored invoice state table; late lines update their
  invoices, nothing is dropped for lateness.
- ``start_revenue_by_country``: running regular revenue per country as a
  stateful streaming aggregation; every batch commits the full result.
- ``start_daily_sales``: regular sales per country and invoice day in
  event-time windows that close after a lateness allowance (watermark);
  closed days are appended to a Parquet sink.
- ``start_late_sales``: the regular lines that came too late for their day,
  appended to a Parquet sink of their own.

Sinks that merge use ``foreachBatch`` with the micro-batch id as the batch
tag of the stored table, so a batch replayed after a restart is skipped.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import AMOUNT_TYPE, line_amount
from tillroll.operators import retail as ops
from tillroll.sources import store
from tillroll.sources.schemas import INVOICE_LINES, PRICE_BARS
from tillroll.streaming import merge


def read_feed(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = 1,
              file_glob: str | None = None) -> DataFrame:
    """Stream of the Parquet files that arrive in ``landing_dir``, oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing_dir)


def _query_name(name: str) -> str:
    """Unique name per start, so several runs of a job can be active in one session."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def _batch_tag(batch: DataFrame, checkpoint_dir: str, batch_id: int) -> str:
    """Names a micro-batch after its stream too: a new checkpoint counts from zero again."""
    stream = json.loads(store.read_text(batch.sparkSession, f"{checkpoint_dir}/metadata"))["id"]
    return f"{stream}.{batch_id}"


def _start(df: DataFrame, checkpoint_dir: str, sink, name: str, available_now: bool,
           output_mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).queryName(_query_name(name))
    writer = writer.outputMode(output_mode).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _append(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str,
            available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(_query_name(name))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_latest_bars(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep ``table_dir`` equal to the latest version of every delivered bar."""
    feed = read_feed(spark, landing_dir, PRICE_BARS, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge.upsert_bars(batch.sparkSession, table_dir, batch, _batch_tag(batch, checkpoint_dir, batch_id))

    return _start(feed, checkpoint_dir, sink, "latest_bars", available_now, "append")


def start_invoices(spark: SparkSession, landing_dir: str, voids: DataFrame, table_dir: str,
                   checkpoint_dir: str, available_now: bool = True,
                   max_files_per_trigger: int = 1) -> StreamingQuery:
    """Maintain the invoice state table from a stream of invoice lines.

    A table belongs to one stream: a new checkpoint would read all files again
    and count their lines twice, so a batch for another stream's table fails.
    """
    lines = read_feed(spark, landing_dir, INVOICE_LINES, max_files_per_trigger)
    cleaned = ops.clean_transactions(lines, voids)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch, checkpoint_dir, batch_id)
        newest = store.committed_attempt(batch.sparkSession, f"{table_dir}/versions")
        if newest and newest.rsplit("/", 1)[1].split("-", 1)[1].rsplit(".", 1)[0] != tag.rsplit(".", 1)[0]:
            raise ValueError(f"{table_dir} was not built from the checkpoint {checkpoint_dir}: "
                             "lines would count twice. Use its own checkpoint or a new table")
        merge.merge_lines_into_invoices(batch.sparkSession, table_dir, batch, tag)

    return _start(cleaned, checkpoint_dir, sink, "invoices", available_now, "append")


def start_revenue_by_country(spark: SparkSession, landing_dir: str, voids: DataFrame,
                             table_dir: str, checkpoint_dir: str, available_now: bool = True,
                             max_files_per_trigger: int = 1) -> StreamingQuery:
    """Running regular revenue per country; the state store holds one row per country."""
    lines = read_feed(spark, landing_dir, INVOICE_LINES, max_files_per_trigger)
    regular = ops.regular_sales(ops.clean_transactions(lines, voids))
    revenue = regular.groupBy("country").agg(
        F.sum(line_amount()).cast(AMOUNT_TYPE).alias("revenue")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = _batch_tag(batch, checkpoint_dir, batch_id)
        if not store.batch_done(session, table_dir, tag):
            store.commit_version(session, table_dir, batch, tag)

    return _start(revenue, checkpoint_dir, sink, "revenue_by_country", available_now, "complete")


def in_time(lateness: str) -> Column:
    """True for lines loaded within ``lateness`` after their invoice day, and not before their invoice."""
    day_end = F.date_trunc("day", F.col("invoice_date").cast("timestamp")) + F.expr("interval 1 day")
    loaded = F.col("loaded_at").cast("timestamp")
    return F.coalesce((F.col("invoice_date") <= F.col("loaded_at"))
                      & (loaded < day_end + F.expr(f"interval {lateness}")), F.lit(False))


def start_late_sales(spark: SparkSession, landing_dir: str, voids: DataFrame, sink_dir: str,
                     checkpoint_dir: str, lateness: str = "2 days", available_now: bool = True,
                     max_files_per_trigger: int = 1) -> StreamingQuery:
    """Regular lines that ``start_daily_sales`` does not count, appended to ``sink_dir``."""
    lines = read_feed(spark, landing_dir, INVOICE_LINES, max_files_per_trigger)
    late = ops.regular_sales(ops.clean_transactions(lines, voids)).where(~in_time(lateness))
    return _append(late, sink_dir, checkpoint_dir, "late_sales", available_now)


def start_daily_sales(spark: SparkSession, landing_dir: str, voids: DataFrame, sink_dir: str,
                      checkpoint_dir: str, lateness: str = "2 days", available_now: bool = True,
                      max_files_per_trigger: int = 1) -> StreamingQuery:
    """Regular sales per country and invoice day, each day closed after ``lateness``.

    A line counts if its own ``loaded_at`` lies within the allowance, so the
    result does not depend on how files are batched; ``start_late_sales``
    keeps the others. Files must arrive in the order of ``loaded_at``. The
    watermark is the latest invoice time seen minus ``lateness``, which no
    line in time can fall behind. A day is appended to ``sink_dir`` exactly
    once, when the watermark passes its end; the last days stay open.
    """
    lines = read_feed(spark, landing_dir, INVOICE_LINES, max_files_per_trigger)
    regular = ops.regular_sales(ops.clean_transactions(lines, voids)).where(in_time(lateness))
    # Watermarks need an instant: read the wall-clock invoice time as UTC so
    # that one-day windows are wall-clock days whatever the session zone.
    zone = F.current_timezone()
    daily = (
        regular.withColumn("event_time", F.to_utc_timestamp(F.col("invoice_date").cast("timestamp"), zone))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount()).cast(AMOUNT_TYPE).alias("revenue"),
        )
        .select(
            F.to_date(F.from_utc_timestamp(F.col("day.start"), zone)).alias("sales_date"),
            "country",
            "lines",
            "revenue",
        )
    )
    return _append(daily, sink_dir, checkpoint_dir, "daily_sales", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
