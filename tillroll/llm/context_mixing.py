"""Log probability of texts under context-tree weighting over bytes.

Every byte is eight yes-or-no decisions, each with a tree of contexts made of
the bytes before it. A context predicts by the Krichevsky-Trofimov estimate of
what followed it in the training texts, and the estimates of all depths are
mixed by how well each explains the training texts against its longer contexts.

Counts of distinct byte runs are gathered from all documents, summed up level by
level towards shorter contexts, and mixed level by level on the way back.
Documents are then scored in batches, each joined with just the runs and words
that it contains.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import store_root

# Bytes of context, two at least. A run (context and next byte) fits a 64-bit key up to six.
DEPTH = 6
BATCH_BYTES = 32 * 1024 * 1024
# Texts that a task turns into runs at once.
AT_ONCE = 500
END = b"\n"


def _settle(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that lost executors cost no rework."""
    path = f"{store_root(df.sparkSession)}/context-mixing/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tokens(texts: pd.Series) -> list[list[bytes]]:
    return [t.encode("utf-8", "replace").lower().split() for t in texts]


def _runs(tokens: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the run that ends at each byte, for all texts in a row, and where each text begins.

    The next byte is the lowest, then the byte before it and so on. A text is
    its words parted by spaces and a line end; before it stand line ends.
    """
    texts = [b" ".join(words) + END for words in tokens]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + depth) - sizes
    data = np.frombuffer(b"".join(chain.from_iterable((END * depth, t) for t in texts)), np.uint8)
    keys = data.astype(np.int64)
    for k in range(1, depth + 1):
        keys[k:] |= data[:-k].astype(np.int64) << (8 * k)
    scored = np.ones(len(data), bool)
    for k in range(1, depth + 1):
        scored[starts - k] = False
    return keys[scored], np.cumsum(sizes) - sizes


def _count(depth: int):
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        runs, words = [], Counter()
        for held_out, part in docs.groupby("held_out"):
            for k in range(0, len(part), AT_ONCE):
                tokens = _tokens(part["text"].iloc[k:k + AT_ONCE])
                keys, n = np.unique(_runs(tokens, depth)[0], return_counts=True)
                runs.append(pd.Series(0 if held_out else n, keys))
                found = Counter(chain.from_iterable(tokens))
                words.update(dict.fromkeys(found, 0) if held_out else found)
        runs = pd.concat(runs)
        runs = runs.groupby(level=0).sum()
        # Words have run 0, not null: pandas would turn the column into floats, which cut long keys.
        out = pd.concat([pd.DataFrame({"run": runs.index, "word": None, "n": runs.to_numpy()}),
                         pd.DataFrame({"run": 0, "word": list(words), "n": list(words.values())})], ignore_index=True)
        return out.assign(batch=docs["batch"].iloc[0])[["batch", "run", "word", "n"]]

    return run


def _log_gamma(x: Column | np.ndarray, log) -> Column | np.ndarray:
    """Stirling's series after four steps up; right to 1e-7 from one half on."""
    z = x + 4.0
    series = 1 / (12 * z) - 1 / (360 * z * z * z)
    return (z - 0.5) * log(z) - z + 0.5 * math.log(2 * math.pi) + series \
        - log(x * (x + 1) * (x + 2) * (x + 3))


def _estimate(zeros: Column | np.ndarray, ones: Column | np.ndarray, log) -> Column | np.ndarray:
    """Log probability that the estimator gives to a context's own zeros and ones."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) \
        - _log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


# Contexts that end in the same two bytes are worked on together; those of fewer bytes are few.
STEM = 2


class _Tree:
    """Nodes of all contexts from ``STEM`` to ``depth`` bytes over some runs, level by level.

    A node is one decision in one context: its key has the context's bytes and,
    lowest, the bits of the next byte before the decision with a one in front.
    """

    def __init__(self, runs: np.ndarray, n: np.ndarray, depth: int) -> None:
        byte = runs & 255
        keys = np.concatenate([(runs >> 8 << 8) | (1 << k) | (byte >> (8 - k)) for k in range(8)])
        self.bit = np.concatenate([(byte >> (7 - k)) & 1 for k in range(8)]).astype(bool)
        n0, n1 = np.tile(n, 8) * ~self.bit, np.tile(n, 8) * self.bit
        self.levels, longer = [], None
        for d in range(depth, STEM - 1, -1):
            keys, up = np.unique(keys & ((1 << (8 * d + 8)) - 1), return_inverse=True)
            n0, n1 = (np.bincount(up, x, len(keys)) for x in (n0, n1))
            own = _estimate(n0, n1, np.log)
            every = own if longer is None else np.logaddexp(own, np.bincount(up, longer, len(keys))) - math.log(2)
            self.levels.append((keys, up, n0, n1, own, every))
            longer = every

    def scores(self, state: pd.DataFrame) -> np.ndarray:
        """Log10 probability of each run's byte; ``state`` has what the shorter contexts left."""
        at = np.searchsorted(state["key"].to_numpy(np.int64), self.levels[-1][0])
        before, rest, last = (state[c].to_numpy(float)[at] for c in ("before", "rest", "last"))
        for k, (_, up, n0, n1, own, every) in enumerate(reversed(self.levels)):
            deepest = k == len(self.levels) - 1
            step = rest * (n1 + 0.5) / (n0 + n1 + 1)
            weight = 1.0 if deepest else np.exp(own - math.log(2) - every)
            last = np.where(n0 + n1 > 0, before + step, last)
            before, rest = before + step * weight, rest * (1 - weight)
            before, rest, last = before[up], rest[up], last[up]
        return np.log10(np.where(self.bit, last, 1 - last)).reshape(8, -1).sum(axis=0)


def run_scores(runs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``run`` and ``score``: log10 probability of each run's last byte after the others.

    ``runs`` has each distinct ``run`` with its training count ``n``, which may
    be zero. A context never seen in training predicts as the longest part of
    it that was.
    """

    def part(stem: Column) -> Column:
        return F.pmod(F.xxhash64(stem.bitwiseAND((1 << (8 * STEM)) - 1)), F.lit(256)).alias("part")

    def sums(group: pd.DataFrame) -> pd.DataFrame:
        keys, _, n0, n1, _, every = _Tree(group["run"].to_numpy(), group["n"].to_numpy(), depth).levels[-1]
        return pd.DataFrame({"key": keys, "n0": n0, "n1": n1, "all": every})

    def mix(group: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        tree = _Tree(group["run"].to_numpy(), group["n"].to_numpy(), depth)
        return pd.DataFrame({"run": group["run"], "score": tree.scores(state.sort_values("key"))})

    runs = runs.select(part(F.shiftright("run", 8)), "run", "n")
    levels = {STEM: _settle(runs.groupBy("part").applyInPandas(
        sums, "key long, n0 double, n1 double, all double"), "level")}
    own, longer = F.col("own"), F.col("longer")
    for d in range(STEM - 1, -1, -1):
        levels[d] = levels[d + 1].groupBy(F.col("key").bitwiseAND((1 << (8 * d + 8)) - 1).alias("key")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("all").alias("longer")) \
            .withColumn("own", _estimate(F.col("n0"), F.col("n1"), F.log)).withColumn(
            "all", F.greatest(own, longer) + F.log1p(F.exp(-F.abs(own - longer))) - math.log(2))
    state = levels[0].select("key", F.lit(0.0).alias("before"), F.lit(1.0).alias("rest"), F.lit(0.5).alias("last"))
    for d in range(STEM):
        step = F.col("rest") * (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
        weight = F.exp(own - math.log(2) - F.col("all"))
        mixed = levels[d].join(state, "key").select(
            F.col("key").alias("shorter"), (F.col("before") + step * weight).alias("before"),
            (F.col("rest") * (1 - weight)).alias("rest"),
            F.when(F.col("n0") + F.col("n1") > 0, F.col("before") + step).otherwise(F.col("last")).alias("last"))
        state = levels[d + 1].select("key").join(
            mixed, F.col("key").bitwiseAND((1 << (8 * d + 8)) - 1) == F.col("shorter")).drop("shorter")
    state = state.select(part(F.shiftright("key", 8)), "key", "before", "rest", "last")
    return runs.groupBy("part").cogroup(state.groupBy("part")).applyInPandas(mix, "run long, score double")


def _score(depth: int, train_tokens: int, distinct: int, ends: int):
    scale = math.log10(train_tokens + 0.1 * (distinct + 1))

    def run(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_run = known["word"].isna()
        runs = known.loc[is_run, "run"].to_numpy(np.int64)
        order = np.argsort(runs)
        runs, scores = runs[order], known.loc[is_run, "score"].to_numpy(float)[order]
        counts = np.append(known.loc[~is_run, "score"].to_numpy(float), ends)
        place = {bytes(w): k for k, w in enumerate(known.loc[~is_run, "word"])}
        return pd.concat([score(docs.iloc[k:k + AT_ONCE], runs, scores, counts, place)
                          for k in range(0, len(docs), AT_ONCE)])

    def score(docs: pd.DataFrame, runs: np.ndarray, scores: np.ndarray, counts: np.ndarray,
              place: dict[bytes, int]) -> pd.DataFrame:
        tokens = _tokens(docs["text"])
        keys, starts = _runs(tokens, depth)
        score = np.add.reduceat(scores[np.searchsorted(runs, keys)], starts)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
        each = chain.from_iterable(chain(map(place.__getitem__, words), (len(place),)) for words in tokens)
        found = counts[np.fromiter(each, np.int64, int(sizes.sum()))]
        begin = np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": sizes,
            "n_known": np.add.reduceat((found > 0).astype(np.int64), begin), "train_tokens": train_tokens,
            "base_score": np.add.reduceat(np.log10(found + 0.1) - scale, begin), "score": score,
            "n_bytes": np.diff(np.append(starts, len(keys))),
        }).assign(bits_per_byte=lambda x: -x["score"] / math.log10(2) / x["n_bytes"])

    return run


def text_scores(docs: DataFrame, held_out: Column | None = None, depth: int = DEPTH) -> DataFrame:
    """One row per document with its log10 probability and code length in bits per byte.

    The model learns from the documents that are not ``held_out``: by default a
    tenth, by checksum of the id, is. Texts are lower-cased (A to Z) and scored
    as words parted by white space, with an end. ``base_score`` is a smoothed
    word-frequency model's score of the same tokens, for comparison. Null texts
    are empty; they, like empty ones, have only the end. Repeated rows are
    learnt from and scored each; rows without an id are learnt from.
    """
    if held_out is None:
        held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BATCH_BYTES)).alias("batch"), "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    counted = _settle(rows.groupBy("batch").applyInPandas(_count(depth), "batch long, run long, word binary, n long"),
                      "counts")
    runs = counted.where("word is null").groupBy("run").agg(F.sum("n").alias("n"))
    words = _settle(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    seen = words.where("n > 0").agg(F.sum("n"), F.count(F.lit(1))).first()
    ends = rows.where("not held_out").count()
    scored = run_scores(_settle(runs, "runs"), depth)
    known = (
        counted.where("word is null").select("batch", "run").join(scored, "run")
        .select("batch", "run", F.lit(None).cast("binary").alias("word"), "score")
        .union(counted.where("word is not null").select("batch", "word").join(words, "word")
               .select("batch", F.lit(0).cast("long"), "word", F.col("n").cast("double")))
    )
    score = _score(depth, (seen[0] or 0) + ends, seen[1] + (ends > 0), ends)
    return rows.groupBy("batch").cogroup(known.groupBy("batch")).applyInPandas(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double, n_bytes long, bits_per_byte double")
