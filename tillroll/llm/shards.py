"""Shards of bounded size by extendible hashing.

The directory is a set of prefixes of hashed document ids. A bucket whose
documents exceed the byte limit is split on its next bit, and only such buckets
are, so every shard is the shortest prefix that fits. A document's shard
follows from its id and the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import ensure_checkpoint_dir

LIMIT_BYTES = 64 * 1024 * 1024
# An address has 32 bits of the id's hash, then 30 of the row's place in its table. The latter
# part documents with equal or missing ids.
ID_BITS, ROW_BITS = 32, 30
BITS = ID_BITS + ROW_BITS
# Bits that one pass over the sizes can add to the directory: at most 2^16 entries a prefix.
STEP = 16


def _address() -> Column:
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << ROW_BITS) - 1)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS), ROW_BITS).bitwiseOR(row)


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Per pass its number of bits and a table ``bin``, ``depth``: how many bits a shard there has.

    ``sizes`` has ``address`` and ``bytes``. A null depth leaves the bin to the next pass.
    """
    passes, start, rest = [], 0, sizes
    while True:
        end = min(start + STEP, BITS)
        bins = rest.groupBy(F.shiftright("address", BITS - end).alias("bin")).agg(
            F.sum("bytes").alias("bytes"))
        ladder = bins.select("bin", "bytes", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")) \
            .withColumn("prefix", F.expr(f"shiftright(bin, {end} - depth)"))
        fits = ladder.groupBy("depth", "prefix").agg(F.sum("bytes").alias("all")) \
            .where((F.col("all") <= limit) | (F.col("depth") == BITS))
        depths = (ladder.join(fits, ["depth", "prefix"], "left")
                  .groupBy("bin").agg(F.min(F.when(F.col("all").isNotNull(), F.col("depth"))).alias("depth"))
                  .checkpoint())
        passes.append((end, depths))
        still = depths.where("depth is null").select("bin")
        if still.isEmpty():
            return passes
        rest = rest.join(still, F.shiftright("address", BITS - end) == F.col("bin"), "left_semi")
        start = end


def assign_shards(docs: DataFrame, limit: int = LIMIT_BYTES, into: str = "shard") -> DataFrame:
    """Add ``into``: the bits, as text, of the shard that each document belongs to.

    The text bytes of a shard stay within ``limit``, unless it holds a single
    larger document. If everything fits into one shard, its name is empty. Null
    texts have no bytes, null ids are an id of their own, and documents with
    equal ids share a shard as long as they fit.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(_address().alias("address"), _bytes().alias("bytes")).checkpoint()
    placed = docs.withColumn("_address", _address()).withColumn("_depth", F.lit(None).cast("int"))
    for end, depths in directory(sizes, limit):
        found = depths.where("depth is not null").select(F.col("bin").alias("_bin"), F.col("depth").alias("_found"))
        # The first pass has at most 2^16 rows; later ones are joined as their size allows.
        found = F.broadcast(found) if end <= STEP else found
        placed = (placed.join(found, F.shiftright("_address", BITS - end) == F.col("_bin"), "left")
                  .withColumn("_depth", F.coalesce("_depth", "_found")).drop("_bin", "_found"))
    bits = F.lpad(F.bin("_address"), BITS, "0")
    return placed.withColumn(into, F.substring(bits, F.lit(1), F.col("_depth"))).drop("_address", "_depth")


def shard_report(docs: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """One row per document: its shard and its text bytes."""
    return assign_shards(docs.select("doc_id", "text"), limit).select("doc_id", "shard", _bytes().alias("n_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT_BYTES) -> None:
    """Write the documents as Parquet, one folder per shard."""
    assign_shards(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)
