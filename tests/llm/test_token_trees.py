"""Token trees after random edits, against encoding the whole text anew."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import bpe, token_trees


@pytest.fixture(scope="module")
def words():
    return bpe.Vocabulary(bpe.read_vocabulary())


def tokens(text: str, words: bpe.Vocabulary) -> int:
    return len(words.encode([text])[0]) // 4


@pytest.mark.parametrize("seed", range(6))
def test_trees_follow_many_edits(words, seed):
    # Made-up texts of words, spaces, line ends and a special token's string.
    rng = random.Random(seed)
    parts = ["word ", " two", "  ", "\n", " x1 ", "été ", "<|endoftext|>", "a" * 90, ". "]

    def piece(most: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, most)))

    text = piece([0, 3, 60, 400, 2000, 4000][seed])
    leaves = token_trees.stretches(text)
    chars, counts = token_trees.sums(list(map(len, leaves))), \
        token_trees.sums(next(token_trees.count_tokens([leaves], words)))
    for _ in range(40):
        stale: set[int] = set()
        for _ in range(rng.randint(1, 4)):
            start, removed, inserted = rng.randint(0, len(text) + 3), rng.choice([0, 1, 30, 900]), piece(120)
            expected = text[:start] + inserted + text[start + removed:]
            text = token_trees.edit(text, chars, stale, start, removed, inserted)
            assert text == expected and chars[1] == len(text)
        pieces = token_trees.stale_stretches(text, chars, stale)
        again = next(token_trees.count_tokens([[p for x in pieces.values() for p in x]], words))
        chars, counts = token_trees.refresh(chars, counts, stale, pieces, again)
        assert (chars[1], counts[1]) == (len(text), tokens(text, words))
        width, at = len(chars) // 2, 0
        for leaf in range(width, 2 * width):
            assert counts[leaf] == tokens(text[at:at + chars[leaf]], words)
            at += chars[leaf]


def test_an_edit_touches_only_its_surroundings(words):
    text = "some plain words " * 4000
    chars, stale = token_trees.sums(list(map(len, token_trees.stretches(text)))), set()
    text = token_trees.edit(text, chars, stale, 30_000, 5, "other")
    assert sum(len(p) for x in token_trees.stale_stretches(text, chars, stale).values() for p in x) < 600
