"""Benchmark items that leaked into documents: BM25 search with block bounds, then overlap.

The benchmark is the index and every passage of every document is a query. An
item's BM25 weights are divided by their sum, so one threshold fits all items.
Items lie in blocks that know the highest weight of each term: a block is
opened only for passages whose rare words could reach the threshold there, and
its items are then scored with all their terms. Hits must contain most words of
the item's question and of its answer in shared runs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.shingles import WORDS

# Least share of an item's BM25 weight that a passage must have.
THRESHOLD = 0.5
# Least share of the words of question and answer in shared five-word runs.
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK = 8
# Text of the items that one index may hold; a larger benchmark is searched in several slices.
INDEX_BYTES = 16 * 1024 * 1024

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType()),
]))


def item_weights(items: DataFrame) -> DataFrame:
    """``item_id``, ``words`` and ``weights``: each item's distinct terms by BM25 weight, summing to one."""
    words = items.select("item_id", F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
                         .alias("words")).where(F.size("words") > 0).dropDuplicates()
    size = words.agg(F.count(F.lit(1)).alias("items"), F.avg(F.size("words")).alias("mean_words"))
    terms = (words.select("item_id", "words", F.explode("words").alias("term"))
             .groupBy("item_id", "words", "term").agg(F.count(F.lit(1)).alias("times")))
    held = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.log1p((F.col("items") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = K1 * (1 - B + B * F.size("words") / F.col("mean_words"))
    weighted = (terms.join(held, "term").join(F.broadcast(size))
                .withColumn("weight", idf * F.col("times") * (K1 + 1) / (F.col("times") + long)))
    return (weighted.groupBy("item_id", "words")
            .agg(F.sum("weight").alias("all"), F.collect_list(F.struct("weight", "term")).alias("terms"))
            .select("item_id", "words", F.transform("terms", lambda x: F.struct(
                (x["weight"] / F.col("all")).alias("weight"), x["term"].alias("term"))).alias("weights")))


class Index:
    """Postings of one slice of the items, by block and by item."""

    def __init__(self, items: list) -> None:
        self.ids = [r.item_id for r in items]
        self.words = [list(r.words) for r in items]
        self.weights = [{t: w for w, t in r.weights} for r in items]
        self.reach = max(map(len, self.words), default=1)
        self.blocks = -(-len(items) // BLOCK)
        # Common terms that could not bring a passage halfway are left to the full scoring.
        self.slack = np.zeros(self.blocks)
        highest: dict[tuple[str, int], float] = {}
        for k, weights in enumerate(self.weights):
            left = THRESHOLD / 2
            for term, weight in sorted(weights.items(), key=lambda x: x[1]):
                left -= weight
                if left < 0:
                    highest[term, k // BLOCK] = max(weight, highest.get((term, k // BLOCK), 0))
            self.slack[k // BLOCK] = THRESHOLD / 2
        self.terms = {t: k for k, t in enumerate(sorted({t for t, _ in highest}))}
        postings = sorted((self.terms[t], b, w) for (t, b), w in highest.items())
        self.term_at = np.searchsorted([p[0] for p in postings], np.arange(len(self.terms) + 1))
        self.block_of = np.array([p[1] for p in postings], np.int64)
        self.highest = np.array([p[2] for p in postings], float)

    def _open_blocks(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks whose bound reaches the threshold; passages overlap by half."""
        place = np.flatnonzero(found >= 0)
        passage = place // self.reach
        pairs = np.unique(np.concatenate([passage, np.maximum(passage - 1, 0)]) * len(self.terms)
                          + np.tile(found[place], 2))
        passage, term = np.divmod(pairs, len(self.terms))
        many = self.term_at[term + 1] - self.term_at[term]
        posting = np.repeat(self.term_at[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
        keys, back = np.unique(np.repeat(passage, many) * self.blocks + self.block_of[posting],
                               return_inverse=True)
        bound = np.bincount(back, self.highest[posting], len(keys)) + self.slack[keys % self.blocks]
        return np.divmod(keys[bound >= THRESHOLD - 1e-9], self.blocks)

    def search(self, text: str) -> list[dict]:
        """All items that leaked into the text, each with its best passage's score."""
        words = text.lower().split()
        found = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        if not (found >= 0).any():
            return []
        best: dict[int, dict] = {}
        for passage, block in zip(*(x.tolist() for x in self._open_blocks(found))):
            part = words[passage * self.reach:(passage + 2) * self.reach]
            held = set(part)
            for k in range(block * BLOCK, min((block + 1) * BLOCK, len(self.ids))):
                score = sum(w for t, w in self.weights[k].items() if t in held)
                if score < THRESHOLD or k in best and best[k]["score"] >= score:
                    continue
                half = (len(self.words[k]) + 1) // 2
                question, answer = (overlap(x, part) for x in (self.words[k][:half], self.words[k][half:]))
                if min(question, answer) >= OVERLAP:
                    best[k] = {"item_id": self.ids[k], "score": score,
                               "question_overlap": question, "answer_overlap": answer}
        return list(best.values())


def overlap(wanted: list[str], passage: list[str]) -> float:
    """Share of the wanted words that lie in five-word runs which the passage has too."""
    size = min(WORDS, len(wanted))
    if not size:
        return 1.0
    runs = set(zip(*(passage[k:] for k in range(size))))
    covered: set[int] = set()
    for k in range(len(wanted) - size + 1):
        if tuple(wanted[k:k + size]) in runs:
            covered.update(range(k, k + size))
    return len(covered) / len(wanted)


def leak_finders(items: DataFrame) -> list[Callable[[str | Column], Column]]:
    """Functions from a text column to its leaked items, one for each slice of the benchmark."""
    weights = item_weights(items).checkpoint()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // INDEX_BYTES
    finders = []
    for k in range(slices):
        part = weights.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(slices)) == k)
        index = Index(part.orderBy("item_id").collect())
        finders.append(_finder(items.sparkSession.sparkContext.broadcast(index)))
    return finders


def _finder(index: Broadcast) -> Callable[[str | Column], Column]:
    @F.pandas_udf(LEAKS)
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([index.value.search(t) if t else [] for t in text], dtype=object)

    return find


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains, with score and overlaps.

    An item's text is taken as question (its first half) and answer. Items and
    documents without words match nothing; repeated rows match alike.
    """
    found = None
    for find in leak_finders(items):
        part = (docs.select("doc_id", F.explode(find(F.col("text"))).alias("leak"))
                .select("doc_id", "leak.*"))
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged."""
    for find in leak_finders(items):
        docs = docs.where(F.size(find(F.col("text"))) == 0)
    return docs
