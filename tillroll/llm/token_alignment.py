"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers encode a text, and byte offsets at which tokens of both end cut
the tokens into groups. Tokens whose bytes overlap are linked, and a pair of
ids counts in how many documents it is linked.

Most groups are one token of each with the same bytes. An array made once from
the two vocabularies maps an id of the first to the id with the same bytes in
the second, so each task adds these pairs up in a vector as long as the
vocabulary, and only other pairs are shuffled as they are found. When the counts go back to the
documents, the most frequent of those pairs travel with the vectors. The rest
are joined; none of them occurs in more than a small share of the documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.bpe import PRE_TOKEN, byte_letters, read_vocabulary
from tillroll.llm.stored import stored

PIECES = "piece_bpe_32k.model"
# Pairs of different bytes whose counts are sent to every task: at most so many.
MOST_SENT = 65_536
# Characters that are encoded at a time; a longer text is taken alone.
PORTION = 1_000_000
# Longer stretches of white space overflow the fast encoder's stack.
GAP = re.compile(r"\s{5000}")

# An id pair is one number: the first tokenizer's id in the upper half, the other's in the lower.
HALF = 32


def first_vocabulary(source: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE file but the special ones."""
    settings = json.loads(source)
    byte_of = {letter: value for value, letter in byte_letters().items()}
    special = {t["content"] for t in settings["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in settings["model"]["vocab"].items() if t not in special}


def second_vocabulary(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]


def same_bytes(source: str, model: bytes) -> np.ndarray:
    """For every id of the first tokenizer the other's id with the same bytes, or -1."""
    first = first_vocabulary(source)
    second = {}
    for i, piece in enumerate(second_vocabulary(SentencePieceProcessor(model_proto=model))):
        second[piece] = i  # a piece comes after the byte with the same value, and is used before it
    same = np.full(max(first.values()) + 1, -1, np.int64)
    for token, i in first.items():
        same[i] = second.get(token, -1)
    return same


class Tokenizers:
    """Both tokenizers and the bytes of their ids, as one worker holds them."""

    def __init__(self, source: str, model: bytes) -> None:
        first = first_vocabulary(source)
        # The ids follow the order of the merges, so they serve as ranks.
        self._fast = tiktoken.Encoding("own", pat_str=PRE_TOKEN.pattern, mergeable_ranks=first, special_tokens={})
        self._source = source
        self._second = SentencePieceProcessor(model_proto=model)
        a = [b""] * (max(first.values()) + 1)
        for token, i in first.items():
            a[i] = token
        self.bytes = a, second_vocabulary(self._second)
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in self.bytes]
        # Each id as text, followed by one of the marks.
        self.texts = [{mark: np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in ",|;"}
                      for side in self.bytes]

    def _encode_first(self, text: str) -> list[int]:
        if GAP.search(text) is None:
            return self._fast.encode_ordinary(text)
        slow = Tokenizer.from_str(self._source)
        slow.encode_special_tokens = True  # their strings in a text are plain text
        slow.no_truncation()
        slow.no_padding()
        return slow.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids by both; none for an empty text and where the bytes of either are not a space and the text."""
        for text, second in zip(texts, self._second.encode(texts, num_threads=1), strict=True):
            given = f" {text}".encode()
            coded = self._encode_first(f" {text}"), second
            right = text and all(b"".join(map(side.__getitem__, ids)) == given
                                 for side, ids in zip(self.bytes, coded, strict=True))
            yield coded if right else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, int, str]:
        """Different linked id pairs, how often each is linked, the number of groups, and the groups as text."""
        ids = np.array(a, np.int64), np.array(b, np.int64)
        ends = [size[x].cumsum() for size, x in zip(self.sizes, ids, strict=True)]
        # Up to each end, of either side, from the end before it, exactly one pair of tokens overlaps.
        every = np.union1d(*ends)
        linked = [x[np.searchsorted(e, every)] for x, e in zip(ids, ends, strict=True)]
        last = [np.flatnonzero(np.isin(e, other, assume_unique=True)) for e, other in (ends, ends[::-1])]
        # In the text a group's tokens of the first side come before those of the second.
        earlier = np.concatenate([[0], last[1][:-1] + 1]), last[0] + 1
        parts = np.empty(len(a) + len(b), object)
        for x, end, before, texts, mark in zip(ids, last, earlier, self.texts, "|;", strict=True):
            text = texts[","][x]
            text[end] = texts[mark][x[end]]
            parts[np.arange(len(x)) + np.repeat(before, np.diff(end, prepend=-1))] = text
        pairs, times = np.unique((linked[0] << HALF) | linked[1], return_counts=True)
        return pairs, times, len(last[0]), "".join(parts)[:-1]


@lru_cache(maxsize=1)
def _tokenizers(source: str, model: bytes) -> Tokenizers:
    """The worker's tokenizers, kept from batch to batch."""
    return Tokenizers(source, model)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """The token groups of every document and its linked id pairs.

    ``first`` is the path of a byte-level BPE file, ``second`` that of a
    SentencePiece model. Reads ``doc_id`` and ``text``; other columns are left
    out. Returns ``row`` (parts documents with equal or missing ids),
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` and ``pairs`` with the ``times`` each is linked. In
    ``groups`` a semicolon parts groups, a bar their sides and a comma ids.

    A text that is null, empty or changed by a tokenizer has no tokens: zeros,
    an empty string and empty lists.
    """
    models = docs.sparkSession.sparkContext.broadcast((read_vocabulary(first), read_model(second)))
    none = np.empty(0, np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _tokenizers(*models.value)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            portion = (batch["text"].str.len().cumsum() // PORTION).to_numpy()
            for _, rows in batch.groupby(portion, sort=False):
                found = [(len(a), len(b), *(own.align(a, b) if a else (none, none, 0, "")))
                         for a, b in own.encode(rows["text"].tolist())]
                n_a, n_b, pairs, times, groups, text = zip(*found, strict=True)
                yield pd.DataFrame({
                    "row": rows["row"].array, "doc_id": rows["doc_id"].array, "n_a": n_a, "n_b": n_b,
                    "n_groups": groups, "n_links": [int(x.sum()) for x in times], "groups": text,
                    "pairs": pairs, "times": times})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        run, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """``pair`` and ``docs``: in how many documents each id pair is linked.

    ``same`` maps ids as ``same_bytes`` does. Its pairs leave a task once, as
    the sums of all its documents.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        regular = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs = np.concatenate(batch["pairs"].to_numpy()) if len(batch) else np.empty(0, np.int64)
            a = pairs >> HALF
            mapped = same[a] == pairs & ((1 << HALF) - 1)
            regular += np.bincount(a[mapped], minlength=len(same))
            pair, times = np.unique(pairs[~mapped], return_counts=True)
            yield pd.DataFrame({"pair": pair, "docs": times})
        a = np.flatnonzero(regular)
        yield pd.DataFrame({"pair": (a << HALF) | same[a], "docs": regular[a]})

    return aligned.select("pairs").mapInPandas(run, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs"))


def link_counts(aligned: DataFrame, same: np.ndarray, most_sent: int = MOST_SENT) -> DataFrame:
    """Add ``count_sum``, the summed counts of a document's links, and ``n_best``.

    ``n_best`` is the number of links whose pair has the highest count of all
    pairs with the same first id. ``aligned`` is read several times and needs
    ``row``, ``pairs`` and ``times``; the latter two are dropped.
    """
    counts = stored(pair_counts(aligned, same))
    a = F.shiftright("pair", HALF)
    # One row per id of the first tokenizer at most.
    highest = counts.groupBy(a.alias("a")).agg(F.max("docs").alias("best"))
    best = np.zeros(len(same), np.int64)
    for r in highest.toLocalIterator():
        best[r["a"]] = r["best"]
    # Pairs that make up a given share of the total are few, whatever the size of the corpus.
    total = counts.agg(F.sum("docs")).first()[0] or 0
    frequent = F.col("docs") * most_sent >= total
    sent = counts.where(frequent).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast((sent["pair"].to_numpy(), sent["docs"].to_numpy(), best))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, docs, best = shared.value
        for batch in batches:
            out = []
            for pairs, times in zip(batch.pop("pairs"), batch.pop("times"), strict=True):
                at = np.searchsorted(known, pairs)
                at[at == len(known)] = 0
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                count, often = docs[at[here]], times[here]
                out.append((int(count @ often), int(often[count == best[pairs[here] >> HALF]].sum()),
                            pairs[~here], times[~here]))
            sums, bests, rest, often = zip(*out, strict=True) if out else [()] * 4
            yield batch.assign(count_sum=sums, n_best=bests, pair=rest, often=often)

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    scored = stored(aligned.mapInPandas(
        run, f"{schema}, count_sum long, n_best long, pair array<long>, often array<long>"), compression="zstd")
    rare = counts.where(~frequent).join(F.broadcast(highest), a == F.col("a")).select(
        "pair", "docs", (F.col("docs") == F.col("best")).cast("long").alias("is_best"))
    more = (
        scored.select("row", F.inline(F.arrays_zip("pair", "often"))).join(rare, "pair")
        .groupBy("row").agg(F.sum(F.col("often") * F.col("docs")).alias("more_sum"),
                            F.sum(F.col("often") * F.col("is_best")).alias("more_best"))
    )
    zero = F.lit(0)
    return scored.join(more, "row", "left").select(
        *kept, (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"))


def alignment_report(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """One row per document: its tokens, groups and links, a digest of the groups, and the links' counts."""
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = stored(align_tokens(docs, first, second).withColumn("groups_sha256", digest).drop("groups"),
                     compression="zstd")
    return link_counts(aligned, same_bytes(read_vocabulary(first), read_model(second))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
