"""Stretches of a text that repeat with a fixed period, and texts without the repeats.

Periods are searched by octave: those from P to below 2 P together. For each
octave a text is laid out in overlapping tiles of 8 P words, one around every
boundary of 2 P words. The Z-function of the words after the boundary gives,
for all periods of the octave at once, how far the words repeat to the right
within the tile; the words before it are compared for the periods that do.
Each tile is solved on its own, so the work is a few steps per word and octave.

What a tile finds is a fragment. Fragments are shuffled by document and period
and those that overlap by a period or more are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.stored import stored

# A run repeats its period at least so often and has at least so many words.
TIMES, WORDS = 4, 6
# Words after a boundary that are compared for a whole text at once, before any tile is solved.
GLANCE = 8

RUN = "array<struct<start: long, length: long, period: long>>"


def z_function(words: list, shifts: int) -> list[int]:
    """For each shift below ``shifts``: how many words equal those ``shift`` places later, from the first on."""
    size = len(words)
    same = [0] * shifts
    left = right = 0
    for k in range(1, shifts):
        n = min(same[k - left], right - k) if k < right else 0
        while k + n < size and words[n] == words[k + n]:
            n += 1
        if k + n > right:
            left, right = k, k + n
        same[k] = n
    return same


def _boundaries(codes: np.ndarray, octave: int) -> np.ndarray:
    """Boundaries after which the words may repeat with a period of the octave."""
    size = len(codes)
    # Row k holds the words from boundary k on; its second half starts the repeats.
    rows = -(-size // (2 * octave))
    laid = np.full(rows * 2 * octave, -1, codes.dtype)
    laid[:size] = codes
    laid = laid.reshape(rows, 2 * octave)
    row, shift = np.nonzero(laid[:, octave:] == laid[:, :1])
    first = row * (2 * octave)
    later = first + shift + octave
    for k in range(1, min(octave + 1, GLANCE)):
        inside = later + k < size
        first, later = first[inside], later[inside]
        same = codes[first + k] == codes[later + k]
        first, later = first[same], later[same]
    return np.unique(first)


def _solve(codes: np.ndarray, boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """Period, start and end of what repeats in the tile around a boundary.

    A stretch that ends inside the tile and is too short for a run is left out.
    """
    same = np.array(z_function(codes[boundary:boundary + 6 * octave].tolist(), 2 * octave))
    shift = np.arange(2 * octave)
    reach = shift + same
    # A period is the smallest one of its stretch if no smaller shift reaches as far.
    smallest = np.ones(len(shift), bool)
    smallest[2:] = reach[2:] > np.maximum.accumulate(reach[1:-1])
    found = []
    low, high = max(0, boundary - 2 * octave), boundary + 6 * octave
    for q in np.flatnonzero((shift >= octave) & (same >= shift) & smallest).tolist():
        differ = np.flatnonzero(codes[low:boundary] != codes[low + q:boundary + q])
        start = low + int(differ[-1]) + 1 if len(differ) else low
        end = boundary + int(reach[q])
        if start == low or end == high or end - start >= max(WORDS, TIMES * q):
            found.append((q, start, end))
    return found


def fragments(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Period, start and end of every repeating stretch, cut at the tiles' edges."""
    found, octave = [], 1
    while TIMES * octave <= len(codes):
        for boundary in _boundaries(codes, octave).tolist():
            found += _solve(codes, boundary, octave)
        octave *= 2
    return found


class _Codes(dict):
    """A number for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, sizes, found = [], [], []
        for text in batch["text"]:
            words = (text or "").encode().split()  # at ASCII white space only
            texts.append(b" ".join(words).decode())
            sizes.append(len(words))
            found.append(np.array(fragments(np.fromiter(map(_Codes().__getitem__, words), np.int64, len(words))),
                                  np.int64).reshape(-1, 3).T)
        yield pd.DataFrame({
            "row": batch["row"], "doc_id": batch["doc_id"], "text": texts, "n_words": sizes,
            "period": [x[0] for x in found], "start": [x[1] for x in found], "end": [x[2] for x in found],
        })


def _stitched(pieces: DataFrame) -> DataFrame:
    """Runs of each ``row`` from its fragments: a list ordered by start, then period."""
    key = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(key.rowsBetween(Window.unboundedPreceding, -1))
    whole = (
        pieces.withColumn("new", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(key.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(WORDS), TIMES * F.col("period")))
    )
    return whole.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


@F.pandas_udf(StringType())
def _first_times(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without the words of a run that follow its first period."""
    out = []
    for text, found in zip(texts, runs, strict=True):
        words = np.array(text.split(" "), object)
        keep = np.ones(len(words), bool)
        for run in found:
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        out.append(" ".join(words[keep]))
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs, and its text with every run cut down to its first period.

    A run is a stretch of words with smallest period q, at least ``TIMES`` q
    and ``WORDS`` words long, that no neighbouring word extends. Words are
    parted by ASCII white space and joined by single spaces in the result.

    Reads ``doc_id`` and ``text``; other columns are left out. Returns ``row``
    (parts documents with equal or missing ids), ``doc_id``, ``n_words`` (before
    the cuts), ``runs`` (start, length and period in words, by start) and
    ``text``. A null text counts as empty; without runs the list is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cut = stored(numbered.mapInPandas(_cut, (
        f"row long, doc_id {kind}, text string, n_words long, "
        "period array<long>, start array<long>, end array<long>")), compression="zstd")
    some = F.size("period") > 0
    pieces = cut.where(some).select("row", F.inline(F.arrays_zip("period", "start", "end")))
    # Only texts with fragments are shuffled.
    known = ["row", "doc_id", "n_words"]
    touched = (cut.where(some).select(*known, "text").join(_stitched(pieces), "row", "left")
               .withColumn("runs", F.coalesce("runs", F.array().cast(RUN))))
    return (
        touched.select(*known, "runs", _first_times("text", "runs").alias("text"))
        .unionByName(cut.where(~some).select(*known, F.array().cast(RUN).alias("runs"), "text"))
    )


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of the runs and of the cut text."""
    best = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.less")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("(1000 * -best.less) div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"),
               256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
