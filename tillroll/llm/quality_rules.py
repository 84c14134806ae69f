"""Quality rules for documents, compiled from a threshold table into one projection.

Every measure of a text (words, symbols, stop words, lines, repeats) and every
threshold is a built-in column expression, so a scan with this projection is
the whole job: no shuffle, no user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it of on or that the this to was were with "
    "au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich sie und von zu zum "
    "al como con del el es esta las lo los no para por su una y"
).split()


class Rule(NamedTuple):
    """A text fails the rule when ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Ratios are per word, except dup_line_ratio, which is per line with a word.
RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 12.0),
    Rule("symbols", "symbol_ratio", None, 0.10),
    Rule("stop_words", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "dup_line_ratio", None, 0.50),
    Rule("repeated_words", "repeat_word_ratio", None, 0.50),
    Rule("capitals", "capital_ratio", None, 0.50),
)
MIN_WORDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


# A window is sorted as one long: its hash above, its place in the text below.
PLACE_BITS = 26


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at two places or more.

    Sorting brings equal windows side by side; neighbours with equal hashes
    are then compared word by word.
    """
    below = (1 << PLACE_BITS) - 1
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.shiftleft(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), PLACE_BITS
        ).bitwiseOR(i),
    )

    def covered(ordered: Column) -> Column:
        def window(i: Column) -> Column:
            return F.get(ordered, i)

        def places(i: Column) -> list[Column]:
            first = window(i).bitwiseAND(below).cast("int")
            return [first + k for k in range(3)]

        twins = F.filter(
            F.sequence(F.lit(1), F.size(ordered) - 1),
            lambda i: F.shiftright(window(i), PLACE_BITS)
            == F.shiftright(window(i - 1), PLACE_BITS),
        )
        equal = F.filter(twins, lambda i: reduce(and_, [
            F.get(words, a) == F.get(words, b)
            for a, b in zip(places(i), places(i - 1), strict=True)]))
        found = F.transform(equal, lambda i: F.array(*places(i), *places(i - 1)))
        return F.size(F.array_distinct(F.flatten(found)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(F.sort_array(windows), covered))


def text_measures(text: Column) -> Column:
    """Struct of counts for one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \t-\r]"))

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("all"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"),
            )).alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: (F.length(w) <= max(map(len, STOP_WORDS)))
                            & F.lower(w).isin(STOP_WORDS))).cast("long")
            .alias("n_stop_words"),
            F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w))
                            & (F.length(w) > 1))).cast("long").alias("n_capital_words"),
        )

    return let(_words(text), count)


def _measure(m: Column, name: str) -> Column:
    over_words = {
        "mean_word_chars": "word_chars",
        "symbol_ratio": "n_symbols",
        "stop_word_ratio": "n_stop_words",
        "repeat_word_ratio": "n_repeat_words",
        "capital_ratio": "n_capital_words",
    }
    if name in over_words:
        return m[over_words[name]] / F.greatest(m["n_words"], F.lit(1))
    if name == "dup_line_ratio":
        return m["lines"]["again"] / F.greatest(m["lines"]["all"], F.lit(1))
    return m[name].cast("double")


def _fails(m: Column, rule: Rule) -> Column:
    value, failed = _measure(m, rule.measure), F.lit(False)
    if rule.least is not None:
        failed = failed | (value < rule.least)
    if rule.most is not None:
        failed = failed | (value > rule.most)
    return failed


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
          min_words: int = MIN_WORDS, into: str = "quality") -> DataFrame:
    """Add the struct ``into``: counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than half of their words in repeated three-word windows. ``kept`` needs a
    text to pass that and every rule. Null and empty texts have no words and
    fail; repeated rows are judged alike; other columns pass through, and one
    already called ``into`` is replaced.
    """

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        failed = F.filter(
            F.array(*[F.when(_fails(m, r), F.lit(r.name)) for r in rules])
            if rules else F.array().cast("array<string>"),
            lambda x: x.isNotNull(),
        )
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"), m["lines"]["again"].alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"), base.alias("base_failed"),
            failed.alias("failed_rules"), (~base & (F.size(failed) == 0)).alias("kept"),
        )

    return docs.withColumn(into, let(text_measures(F.col(text)), verdict))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, the rules it failed and whether it is kept."""
    return judge(docs.select("doc_id", "text")).select("doc_id", "quality.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    judged = judge(docs, into="_quality")
    return judged.where("_quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
