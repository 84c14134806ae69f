"""Word shingles of texts as 64-bit numbers, for sketches and exact comparisons in tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Near copies are judged on runs of this many words.
WORDS = 5
# Words that a worker remembers before it starts anew.
MOST_KEPT = 300_000


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > MOST_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _Hashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a multiply and shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are lower-case and parted by white space."""
    words = text.lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """One hash per run of ``words`` words; a shorter text is one run, an empty one has none.

    A run that comes again carries its number of earlier occurrences in its
    hash, so all values of a text differ.
    """
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
    runs = mix(runs)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    again = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    if again.any():
        place = np.arange(len(runs))
        earlier = place - np.maximum.accumulate(np.where(again, 0, place))
        runs[order] = mix(ordered + earlier.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return runs
