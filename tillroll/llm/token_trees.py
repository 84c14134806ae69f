"""Token counts that follow edits: a tree of partial sums over each document's stretches.

A text is cut into stretches at spaces where tokens never join. Leaves of the
tree hold a stretch's characters and tokens, and every node above the sum of
its two children. An edit descends to the leaves that it touches and marks them
as stale. After a document's last edit only the text of stale leaves is encoded,
all documents of a batch together, and the sums on the way up are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import SAFE_SPACE, Vocabulary, read_vocabulary, vocabulary

# Characters after which a stretch ends at the next safe space.
STRETCH = 256


def stretches(text: str) -> list[str]:
    """The text cut at the first safe space after every ``STRETCH`` characters."""
    cuts = [0]
    while cut := SAFE_SPACE.search(text, cuts[-1] + STRETCH):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def sums(leaves: list[int]) -> list[int]:
    """A tree over the leaves: node 1 is the root, ``k`` has the children 2k and 2k + 1."""
    width = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for k in range(width - 1, 0, -1):
        tree[k] = tree[2 * k] + tree[2 * k + 1]
    return tree


def _update(tree: list[int], leaves: Iterable[int]) -> None:
    """Sum again above the changed leaves."""
    nodes = set(leaves)
    while nodes and nodes != {1}:
        nodes = {k // 2 for k in nodes}
        for k in nodes:
            tree[k] = tree[2 * k] + tree[2 * k + 1]


def count_tokens(texts: list[list[str]], words: Vocabulary) -> Iterator[list[int]]:
    """Tokens of each stretch in each list, all encoded in one go."""
    counts = (len(x) // 4 for x in words.encode(list(chain.from_iterable(texts))))
    return (list(islice(counts, len(x))) for x in texts)


def _leaf(chars: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and its first character."""
    node, begin = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if at - begin >= chars[node] and chars[node + 1]:
            begin += chars[node]
            node += 1
    return node, begin


def edit(text: str, chars: list[int], stale: set[int], start: int, removed: int, inserted: str) -> str:
    """The text with ``removed`` characters at ``start`` replaced.

    Updates the characters' tree in place and adds the touched leaves to
    ``stale``: their tokens are to be counted again. Places beyond the text's
    end mean its end.
    """
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    (first, begin), (last, last_begin) = _leaf(chars, start), _leaf(chars, stop)
    end = last_begin + chars[last] + len(inserted) - (stop - start)
    text = text[:start] + inserted + text[stop:]
    # Without a safe space at its start, the stretch joins the one before it.
    while begin and not SAFE_SPACE.match(text, begin):
        first, begin = _leaf(chars, begin - 1)
    touched = range(first, last + 1)
    for leaf in touched:
        chars[leaf] = 0
    chars[first] = end - begin
    _update(chars, touched)
    stale.update(touched)
    return text


def stale_stretches(text: str, chars: list[int], stale: set[int]) -> dict[int, list[str]]:
    """The text of each stale leaf, cut into stretches anew."""
    width = len(chars) // 2
    ends = list(accumulate(chars[width:]))
    return {k: stretches(text[ends[k - width] - chars[k]:ends[k - width]]) for k in sorted(stale) if chars[k]}


def refresh(chars: list[int], tokens: list[int], stale: set[int], pieces: dict[int, list[str]],
            counts: list[int]) -> tuple[list[int], list[int]]:
    """Both trees with the ``counts`` of all ``pieces`` in turn put in place of the stale leaves.

    Pieces fill the empty leaves behind their own; where these are too few,
    the trees are laid out again from their leaves.
    """
    width, left = len(chars) // 2, iter(counts)
    new = {k: [(len(p), next(left)) for p in texts] for k, texts in pieces.items()}
    changed = dict.fromkeys(stale, (0, 0))
    for k, found in new.items():
        for at, values in enumerate(found, k):
            if at > k and (at == 2 * width or chars[at]):
                leaves = [x for at in range(width, 2 * width)
                          for x in new.get(at, [(chars[at], tokens[at])] if chars[at] else [])]
                return sums([c for c, _ in leaves]), sums([t for _, t in leaves])
            changed[at] = values
    for at, (c, t) in changed.items():
        chars[at], tokens[at] = c, t
    _update(chars, changed)
    _update(tokens, changed)
    return chars, tokens


TREE = [T.StructField("chars", T.ArrayType(T.IntegerType())),
        T.StructField("tokens", T.ArrayType(T.IntegerType()))]


def token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and the tree of each document; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(shared.value)
        for batch in batches:
            leaves = [stretches(t) for t in batch["text"]]
            yield batch.assign(chars=[sums(list(map(len, x))) for x in leaves],
                               tokens=list(map(sums, count_tokens(leaves, words))))

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, T.StructType([*rows.schema.fields, *TREE]))


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The trees and texts after all edits, with the characters that were encoded again.

    ``edits`` has ``doc_id``, ``edit_no``, ``start``, ``removed`` and
    ``inserted``; places refer to the text after the edits before. Documents
    without edits pass through, edits of unknown documents change nothing, and
    nulls in an edit count as zero or nothing.
    """
    shared = trees.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    names = ["start", "removed", "inserted"]
    ordered = edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        "edit_no", F.coalesce("start", F.lit(0)).cast("int").alias("start"),
        F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("edits"))
    joined = trees.join(ordered.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", "text", "chars", "tokens", *[F.col(f"edits.{n}").alias(n) for n in names])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(shared.value)
        for batch in batches:
            edited = []
            for doc_id, text, chars, tokens, *changes in batch.itertuples(index=False):
                chars, stale = chars.tolist(), set()
                if changes[0] is not None:
                    for start, removed, inserted in zip(*changes):
                        text = edit(text, chars, stale, int(start), int(removed), inserted)
                edited.append((doc_id, text, chars, tokens.tolist(), stale, stale_stretches(text, chars, stale)))
            counts = count_tokens([list(chain.from_iterable(x[-1].values())) for x in edited], words)
            rows = [(doc_id, text, *refresh(chars, tokens, stale, pieces, n), sum(map(len, chain.from_iterable(pieces.values()))))
                    for (doc_id, text, chars, tokens, stale, pieces), n in zip(edited, counts)]
            yield pd.DataFrame(rows, columns=[*batch.columns[:4], "encoded"]).astype(
                {"doc_id": batch["doc_id"].dtype})

    return joined.mapInPandas(run, T.StructType([*trees.schema.fields, T.StructField("encoded", T.LongType())]))


def edited_counts(docs: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document after its edits, its characters, and those encoded again."""
    edited = apply_edits(token_trees(docs, tokenizer), edits, tokenizer)
    return edited.select("doc_id", F.col("tokens")[1].cast("long").alias("n_tokens"),
                         F.col("chars")[1].cast("long").alias("n_chars"), F.col("encoded").alias("n_encoded"))
