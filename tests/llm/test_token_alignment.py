"""Token groups and id pairs of small made-up texts, against offsets compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import token_alignment
from tillroll.llm.bpe import read_vocabulary

SCHEMA = "doc_id long, text string, row string, pairs int, a string"


def made_texts():
    rng = random.Random(8)
    pieces = ["token", "Tokenizer", " ", "  ", "\n", "über", "Straße", "naïve", "中文", "\U0001f600", "x1y2", "the ",
              "of ", "and ", "don't", "<|endoftext|>", "<s>", "12345", "...", "unbelievable", "\t", "zzqx"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(80)]
    return [*texts, texts[0], None, "", " ", "a", "changed ▁ mark", "x" + " " * 12_000 + "y", "long words " * 20_000]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_str(read_vocabulary())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    token_of = {i: t for t, i in token_alignment.first_vocabulary(read_vocabulary()).items()}
    pieces = token_alignment.second_vocabulary(second)
    found = []
    for text in texts:
        text = text or ""
        coded = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        joined = [b"".join(token_of[i] for i in coded[0]), b"".join(pieces[i] for i in coded[1])]
        if not text or joined != [(" " + text).encode()] * 2:
            found.append(None)
            continue
        groups, links, at, ends = [([], [])], Counter(), [0, 0], [0, 0]
        while at[0] < len(coded[0]) or at[1] < len(coded[1]):
            if ends[0] == ends[1] and ends[0]:
                groups.append(([], []))
            side = int(ends[1] < ends[0] or ends[0] == ends[1] and bool(groups[-1][0]))
            token = coded[side][at[side]]
            groups[-1][side].append((token, ends[side], ends[side] + len((token_of, pieces)[side][token])))
            ends[side] = groups[-1][side][-1][2]
            at[side] += 1
        for a_side, b_side in groups:
            for a, start, end in a_side:
                links.update((a, b) for b, low, high in b_side if start < high and low < end)
        text = ";".join("|".join(",".join(str(t[0]) for t in side) for side in group) for group in groups)
        found.append((len(coded[0]), len(coded[1]), len(groups), links, hashlib.sha256(text.encode()).hexdigest()))
    docs, best = Counter(), defaultdict(int)
    for x in filter(None, found):
        docs.update(x[3].keys())
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else (
        *x[:3], x[3].total(), sum(n for (a, b), n in x[3].items() if docs[a, b] == best[a]),
        sum(n * docs[p] for p, n in x[3].items()), x[4]) for x in found]


@pytest.mark.parametrize("most_sent", [3, 65_536])
def test_report_matches_offsets_compared_one_by_one(spark, monkeypatch, most_sent):
    monkeypatch.setattr(token_alignment.link_counts, "__defaults__", (most_sent,))
    texts = made_texts()
    docs = spark.createDataFrame([(k if k != 5 else None, t, "r", 1, "a") for k, t in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, token_alignment.alignment_report(docs).collect()), key=str)
    want = [(k if k != 5 else None, *x) for k, x in enumerate(brute_force(texts))]
    assert got == sorted(want, key=str)
    assert sum(x[1] == 0 for x in got) == 3


def test_no_documents(spark):
    assert token_alignment.alignment_report(spark.createDataFrame([], SCHEMA)).count() == 0
