"""Join and numbering helpers that keep plans safe at scale.

``join_dimension`` broadcasts the smaller side only when the optimizer's
size estimate for it is under a bound; otherwise the join stays a shuffle
join, where adaptive execution can still split skewed keys.

``dense_index`` numbers distinct keys in key order without moving them to
one partition: keys are range-partitioned, numbered inside each partition,
and shifted by the row counts of the partitions before them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast. Parquet sizes are
# compressed, so the in-memory size is several times larger; keep this well
# under the executors' broadcast budget.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes().toString()))
    except Exception:
        return None


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    size = estimated_size_bytes(df)
    return size is not None and size <= limit


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``facts`` to ``dim``, broadcasting ``dim`` only under a checked size."""
    right = F.broadcast(dim) if fits_broadcast(dim, limit) else dim
    return facts.join(right, on, how)


def spread_by_key(df: DataFrame, *keys: str, factor: int = 2) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions.

    For CPU-heavy per-group work (Python kernels): a shuffle with an
    explicit partition count is not merged by adaptive execution, so the
    groups stay spread over all executor cores instead of being packed into
    a few tasks because their rows are small. A following ``groupBy`` on the
    same keys reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism * factor,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


# Rows that a task groups or sorts in memory, next to the other tasks of its executor.
ROWS_AT_ONCE = 750_000


def gather_by_key(df: DataFrame, *keys: str, rows: int = ROWS_AT_ONCE) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, with about ``rows`` rows at most in a partition.

    For groups that hold few rows each, such as the lines of an invoice.
    Grouping them before their shuffle saves little, and a task over a well
    compressed file has so many of them that it spills. A following
    ``groupBy`` on these keys, or on more, needs no other shuffle.
    """
    n = math.ceil(df.count() / rows)
    # An explicit number is not merged by adaptive execution; small inputs may be.
    few = n <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if few else df.repartition(n, *keys)


def dense_index(
    keys: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the position of each row of ``keys`` in ``order``, from ``start``.

    ``keys`` must be distinct in ``order``. The range-partitioned keys are
    checkpointed so that the per-partition counts and the numbering see the
    same partitioning; only one row per partition reaches a single task.
    """
    spark = keys.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from tillroll.sources.store import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        keys.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") - 1 + F.lit(start))
        .drop("_part", "_offset", "_local")
    )
