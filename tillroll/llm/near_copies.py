"""Near copies of documents: order-sensitive min-hash sketches, then banded alignment.

A sketch takes the few smallest of a text's occurrence-labelled five-word runs
under one random order and keeps them in text order, so two texts share it when
they agree in both content and sequence. Texts with equal sketches meet in a
bucket. Parity marks rule out most pairs there that differ too much; the others
are confirmed by aligning their runs. Classes are the connected components of
the confirmed links.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import components
from tillroll.llm.shingles import mix, shingles
from tillroll.llm.stored import stored
from tillroll.sources.store import ensure_checkpoint_dir

SIMILARITY = 0.8
# With 24 sketches of 5 runs, a pair at similarity 0.8 shares none with probability 0.0001.
SKETCHES = 24
RUNS = 5
# Alike texts of up to so many runs differ by one run at most; keys without each run let them always meet.
SHORT = 7
# Bits of a parity mark, as a power of two.
MARK_BITS = 10
# In each round of comparisons so many times the texts of a bucket are compared as in the last.
GROWTH = 8


def sketch(runs: np.ndarray, sketches: int = SKETCHES, size: int = RUNS) -> np.ndarray:
    """``sketches`` hashes, each of the ``size`` smallest runs in text order.

    Short texts also have a hash of all runs and, from five on, one without each.
    """
    if not len(runs):
        return np.empty(0, np.int64)
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ranks = (runs[None, :] ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    ranks ^= ranks >> np.uint64(32)
    size = min(size, len(runs))
    lowest = np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)
    keys = seeds.copy()
    for k in range(size):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + runs[lowest[:, k]])
    if len(runs) <= SHORT:
        for rest in [runs, *(np.delete(runs, k) for k in range(len(runs) if len(runs) >= 5 else 0))]:
            key = np.full(1, len(rest), np.uint64)
            for k in range(len(rest)):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rest[k:k + 1])
            keys = np.append(keys, key)
    return keys.view(np.int64)


def parity_mark(runs: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of runs falls on them.

    A run that only one of two texts has changes one bit, so marks never differ
    in more bits than the texts do in runs.
    """
    counts = np.bincount((runs >> np.uint64(64 - MARK_BITS)).astype(np.int64), minlength=1 << MARK_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs in the best alignment of two texts over all runs of either.

    Only runs within a diagonal band are aligned: texts as alike as ``least``
    cannot shift by more than the band.
    """
    if min(len(one), len(other)) < least * max(len(one), len(other)):
        return 0.0
    band = (1 - least) * max(len(one), len(other)) + 1
    _, at, to = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    size = len(to)
    if (to[1:] < to[:-1]).any():  # the longest increasing sequence is the alignment
        ends: list[int] = []
        for x in to.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        size = len(ends)
    return size / max(1, len(one) + len(other) - size)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sketches(text: pd.Series) -> pd.Series:
    return pd.Series([sketch(shingles(t)) for t in text], dtype=object)


@F.pandas_udf(T.StructType([T.StructField("runs", T.IntegerType()),
                            T.StructField("bits", T.ArrayType(T.LongType()))]))
def _marks(text: pd.Series) -> pd.DataFrame:
    runs = [shingles(t) for t in text]
    return pd.DataFrame({"runs": [len(x) for x in runs], "bits": [parity_mark(x) for x in runs]})


def may_be_alike(one: Column, other: Column, least: float) -> Column:
    """False only for marks of texts that are less alike than ``least``."""
    changed = sum((F.bit_count(F.get(one["bits"], F.lit(k)).bitwiseXOR(F.get(other["bits"], F.lit(k))))
                   for k in range((1 << MARK_BITS) // 64)), F.lit(0))
    return changed <= (one["runs"] + other["runs"]) * ((1 - least) / (1 + least)) + 1e-6


def _similarity(one: Column, other: Column, least: float) -> Column:
    @F.pandas_udf(T.DoubleType())
    def run(one: pd.Series, other: pd.Series) -> pd.Series:
        out, last, runs = [], None, None
        for a, b in zip(one, other):
            if a is not last:
                last, runs = a, shingles(a)
            out.append(aligned_similarity(runs, shingles(b), least))
        return pd.Series(out, dtype=float)

    return run(one, other)


def content_key(text: str | Column) -> Column:
    """Sixteen bytes that stand for a whole text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))))


def linked(buckets: DataFrame, confirm: Callable[[DataFrame], DataFrame],
           possible: Callable[[Column, Column], Column]) -> DataFrame:
    """``node`` and ``root`` of all nodes that confirmed links within buckets connect.

    ``buckets`` has ``key``, ``node``, ``weight`` and ``mark``; ``possible`` tells
    from two marks whether their nodes can be linked, and ``confirm`` keeps those
    of the candidate pairs ``a``, ``b`` that are links. In each round the heaviest
    nodes of a bucket are compared with all its others and then leave it, as all
    their links are known. A bucket is done once the nodes left in it are
    connected, so no class is split, and a large group of copies costs one
    comparison per copy instead of all its pairs. One node of a bucket is compared
    in the first round, and ``GROWTH`` times as many in each later one.
    """
    heaviest = Window.partitionBy("key").orderBy(F.desc("weight"), "node")
    rest, rooted, turn = buckets, None, 0
    while True:
        rest = rest.withColumn("place", F.row_number().over(heaviest))
        if turn:
            middle = rest.where(F.col("place") <= GROWTH**turn).select(
                "key", F.col("node").alias("centre"), F.col("mark").alias("centre_mark"), F.col("root").alias("other"))
            met = rest.join(middle, "key").where("root != other")
        else:  # One centre stands beside its bucket without a join, which would make a row per copy and bucket.
            met = rest.withColumns({"centre": F.first("node").over(heaviest),
                                    "centre_mark": F.first("mark").over(heaviest)})
        pairs = stored(met.where((F.col("node") != F.col("centre")) & possible(F.col("mark"), F.col("centre_mark")))
                       .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
        links = stored(confirm(pairs))
        if rooted is None or not links.isEmpty():
            rooted = components(links if rooted is None else links.union(rooted))
        left = (rest.where(F.col("place") > GROWTH**turn).select("key", "node", "weight", "mark")
                .join(rooted, "node", "left")
                .select("key", "node", "weight", "mark", F.coalesce("root", "node").alias("root")))
        open_ = left.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
            .where("low < high").select("key")
        rest, turn = stored(left.join(open_, "key")), turn + 1
        if rest.isEmpty():
            return rooted


def content_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``node`` (content key) and ``root`` of every text that is a near copy of another text."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(content_key("text").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = (texts.select("node", F.explode(_sketches("text")).alias("key"))
               .groupBy("key", "node").agg(F.count(F.lit(1)).alias("weight")).checkpoint())
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = buckets.join(shared, "key").checkpoint()
    wanted = shared.select("node").distinct()
    bodies = (texts.join(wanted.hint("shuffle_hash"), "node", "left_semi")
              .dropDuplicates(["node"]).withColumn("mark", _marks("text")).checkpoint())

    def confirm(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .where(_similarity(F.col("text_a"), F.col("text_b"), least) >= least)
            .select("a", "b")
        )

    marked = shared.join(bodies.select("node", "mark"), "node").checkpoint()
    return linked(marked, confirm, lambda one, other: may_be_alike(one, other, least))


def near_copy_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``class_size``.

    Documents whose texts are equal or near copies share a class; its id is the
    smallest document id in it, and a document without copies is alone in its
    class. Null and empty texts are copies of each other. Texts under five words
    are near copies only if their words are equal. A null ``doc_id`` keeps its
    row; a class without any id has a null id.
    """
    members = docs.select("doc_id", content_key("text").alias("node"))
    rooted = members.join(content_classes(docs, least), "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"),
                                         F.count(F.lit(1)).alias("class_size"))
    return rooted.join(classes, "root").select("doc_id", "class_id", "class_size")


def keep_one(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class of near copies: that with the smallest id, columns unchanged."""
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    roots = content_classes(docs, least)
    members = (docs.select("doc_id", content_key("text").alias("node"))
               .groupBy("node", "doc_id").agg(F.count(F.lit(1)).alias("times"))
               .join(roots, "node", "left"))
    chosen = (members.groupBy(F.coalesce("root", "node"))
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node", "times")).alias("x"))
              .select(F.col("x.doc_id").alias("_id"), F.col("x.node").alias("_node"),
                      F.col("x.times").alias("_times")))
    kept = docs.alias("d").join(
        chosen.hint("shuffle_hash"),
        (content_key("d.text") == F.col("_node")) & F.col("d.doc_id").eqNullSafe(F.col("_id")))
    once = kept.where("_times = 1").select(*columns)
    repeated = kept.where("_times > 1").dropDuplicates(["_node"]).select(*columns)
    return once.union(repeated)
