"""Byte-level BPE encoding and decoding of documents.

Encoding speculates and verifies. A greedy longest match proposes the tokens
of every word that a worker has not met yet; one vectorised look-up then tests
every adjacent pair of proposed tokens. A sequence whose neighbours each
survive merging on their own is exactly what the merge rules give, so only
words with a failing pair go through the merge rules themselves.

The vocabulary file is read once on the driver and sent to the workers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, islice, zip_longest

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space before anything but white space always starts a pre-token.
SAFE_SPACE = re.compile(
    r" (?=[^\x09-\x0d\x1c-\x20\x85\xa0  -     　])"
)
# Entries that a worker's tables may hold before they start anew.
MOST_KEPT = 300_000
# Characters that are cut into words at a time; a longer text is taken alone.
PORTION = 2_000_000


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Words and pairs that one worker has already encoded with one tokenizer file."""

    def __init__(self, source: str) -> None:
        settings = json.loads(source)
        kinds = {settings[k] and settings[k]["type"] for k in ("pre_tokenizer", "decoder")}
        if kinds != {"ByteLevel"} or settings["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        self._model = Tokenizer.from_str(source).model
        self._letters = byte_letters()
        vocab = settings["model"]["vocab"]
        # Finds the longest tokens from left to right; those that merging never gives are left out.
        self._longest = ahocorasick.Automaton()
        for t, i in vocab.items():
            if self._merge(t) == [i]:
                self._longest.add_word(t, i)
        self._longest.make_automaton()
        self._text = {i: t for t, i in vocab.items()}
        self._sizes = np.zeros(max(self._text) + 1, np.int64)
        self._sizes[list(self._text)] = list(map(len, vocab))
        self._added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._between = re.compile("|".join(map(re.escape, self._added)) or "(?!)")
        byte_of = {c: b for b, c in self._letters.items()}
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()
                         if all(c in byte_of for c in t)}
        self.bytes_of |= {i: t.encode() for t, i in self._added.items()}
        self._pairs, self._agree = np.empty(0, np.int64), np.empty(0, bool)
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def _merge(self, letters: str) -> list[int]:
        return [t.id for t in self._model.tokenize(letters)]

    def _greedy(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Longest tokens of all words in turn, and the word of each token."""
        ends = np.cumsum([len(w) + 1 for w in words])
        # No token holds a line end, so none reaches into the next word.
        found = np.fromiter(chain.from_iterable(self._longest.iter_long("\n".join(words))), np.int64)
        return found[1::2], np.searchsorted(ends, found[::2], side="right")

    def _compatible(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the two tokens of each pair stay apart when merged on their own."""
        wanted, back = np.unique(pairs, return_inverse=True)
        fresh = wanted[~np.isin(wanted, self._pairs, assume_unique=True)]
        if len(fresh):
            agree = [self._merge(self._text[a] + self._text[b]) == [a, b]
                     for a, b in zip((fresh >> 32).tolist(), (fresh & 0xFFFFFFFF).tolist())]
            every = np.concatenate([self._pairs, fresh])
            order = np.argsort(every, kind="stable")
            self._pairs = every[order]
            self._agree = np.concatenate([self._agree, np.array(agree, bool)])[order]
        return self._agree[np.searchsorted(self._pairs, wanted)][back]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        if not words:
            return
        space = self._letters[0x20]
        letters = [w.replace(" ", space) if w.isascii() and w.isprintable()
                   else w.encode().decode("latin-1").translate(self._letters) for w in words]
        ids, word = self._greedy(letters)
        covered = np.bincount(word, self._sizes[ids], len(words))
        failing = set(np.flatnonzero(covered != list(map(len, letters))).tolist())
        inside = word[1:] == word[:-1]
        pairs = ((ids[:-1] << 32) | ids[1:])[inside]
        if len(pairs):
            failing.update(word[1:][inside][~self._compatible(pairs)].tolist())
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.bincount(word, minlength=len(words)).cumsum()).tolist()
        self._words.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        merged = [self._merge(letters[k]) for k in failing]
        ends = list(accumulate(4 * len(x) for x in merged))
        packed = np.fromiter(chain.from_iterable(merged), "<u4").tobytes()
        self._words.update(zip(map(words.__getitem__, failing), map(packed.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        portion: list[str] = []
        size = 0
        for text in texts:
            if portion and size + len(text) > PORTION:
                out += self._encode(portion)
                portion, size = [], 0
            portion.append(text)
            size += len(text)
        return out + self._encode(portion)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if max(len(self._words), len(self._chunks)) > MOST_KEPT:
            self._words, self._chunks = {}, {}
        if len(self._pairs) > 10 * MOST_KEPT:
            self._pairs, self._agree = self._pairs[:0], self._agree[:0]
        # Of each text: stretches between special tokens; of each stretch: its start, then chunks
        # that follow a safe space.
        parts = [[SAFE_SPACE.split(p) for p in self._between.split(t)] for t in texts]
        starts = {p[0] for stretches in parts for p in stretches}
        found = set(chain.from_iterable(islice(p, 1, None) for p in chain.from_iterable(parts)))
        found.difference_update(self._chunks)
        single = [c for c in found if c.isalpha()]
        pre = {c: PRE_TOKEN.findall(" " + c) for c in found.difference(single)}
        first = {c: PRE_TOKEN.findall(c) for c in starts}
        alone = [" " + c for c in single]
        words = set(chain(alone, chain.from_iterable(pre.values()), chain.from_iterable(first.values())))
        self._learn(list(words.difference(self._words)))
        word, chunk = self._words.__getitem__, self._chunks.__getitem__
        self._chunks.update(zip(single, map(word, alone)))
        self._chunks.update((c, b"".join(map(word, ws))) for c, ws in pre.items())
        begin = {c: b"".join(map(word, ws)) for c, ws in first.items()}
        out = []
        for text, stretches in zip(texts, parts, strict=True):
            coded = [begin[p[0]] + b"".join(map(chunk, islice(p, 1, None))) for p in stretches]
            special = [self._added[x].to_bytes(4, "little") for x in self._between.findall(text)] \
                if len(coded) > 1 else []
            out.append(b"".join(chain.from_iterable(zip_longest(coded, special, fillvalue=b""))))
        return out

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """The worker's own tables for a tokenizer file, kept from batch to batch."""
    return Vocabulary(source)


def encode(docs: DataFrame, text: str = "text", into: str = "token_ids",
           tokenizer: str | None = None) -> DataFrame:
    """Add the binary column ``into``: token ids, four little-endian bytes each.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library. Texts are encoded whole and without added start or end tokens; a
    special token's own string in a text becomes that token. A null text
    counts as empty and gives no ids. A column already called ``into`` is
    replaced; the others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(shared.value)
        for batch in batches:
            yield pd.Series(words.encode(batch.fillna("")), dtype=object)

    return docs.withColumn(into, run(F.col(text)))


def decode(docs: DataFrame, ids: str = "token_ids", into: str = "decoded",
           tokenizer: str | None = None) -> DataFrame:
    """Add the text that the ids in column ``ids`` stand for, special tokens included.

    Null ids give an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(shared.value)
        for batch in batches:
            yield pd.Series([words.decode(x or b"") for x in batch], dtype=object)

    return docs.withColumn(into, run(F.col(ids)))


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text, per document."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    # Both ways in one function, so that a task has a single set of tables.
    @F.pandas_udf("token_ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = vocabulary(shared.value)
        for batch in batches:
            ids = words.encode(batch.fillna(""))
            yield pd.DataFrame({"token_ids": ids, "decoded": [words.decode(x) for x in ids]})

    return docs.select("doc_id", run("text").alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
