"""Corpus operators on small made-up texts, against brute force, round trips and planted cases."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (
    benchmark_leaks,
    bpe,
    context_mixing,
    near_copies,
    quality_rules,
    quote_links,
    secret_scan,
    shards,
    token_trees,
)
from tillroll.llm.components import components
from tillroll.llm.shingles import shingles

DOCS = "doc_id long, text string, source string, node string, key int"


def prose(seed: int, words: int) -> str:
    """Made-up prose: the same seed gives the same words."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in"]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else
                    "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, repeated, very long and oddly written texts; columns named as in the operators."""
    long = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 120)), (5, prose(4, 120)), (5, prose(4, 120)),
            (None, prose(6, 80)), (7, long), (8, "a b a b a b a b"), (9, "<|endoftext|> caf\u00e9 \U0001f600  x"),
            (10, prose(4, 120) + " end"), (11, "$$ ## one\none\none"), (None, None)]
    return spark.createDataFrame([(i, t, "s", "n", 1) for i, t in rows], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_brute_force(odd_docs):
    for row in quality_rules.judge(odd_docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if times[g] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        got = row.quality
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_keeps_prose_with_its_columns(odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 5, 7, 10]
    assert quality_rules.keep_good(no_docs).count() == 0


def test_tokens_equal_the_library_and_decode_back(odd_docs, no_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    words = bpe.Vocabulary(bpe.read_vocabulary())
    rng = random.Random(5)
    pieces = [" ", "\n", "\t", "\u3000", "'s", "abc", "De", "\u00df", "12", "\u00b2", "?!", "<|endoftext|>"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(500)] + ["ab" * 3000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert words.encode([text])[0] == b"".join(i.to_bytes(4, "little") for i in ids)
    coded = bpe.decode(bpe.encode(odd_docs))
    assert all(r.decoded == (r.text or "") for r in coded.collect())
    assert {r.n_tokens for r in bpe.token_digests(odd_docs.where("text is null")).collect()} == {0}
    assert bpe.token_digests(no_docs).count() == 0


def test_edited_counts_equal_counting_anew(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    edits = [(4, 0, 0, 3, "new "), (4, 1, 300, 200, ""), (7, 0, 5000, 0, " put in"), (9, 0, 99999, 5, "!"),
             (2, 0, 0, 0, "from nothing"), (8, 0, None, None, None), (77, 0, 1, 1, "x"), (10, 0, 250, 10, "\n ")]
    table = spark.createDataFrame(edits, "doc_id long, edit_no int, start int, removed int, inserted string")
    words, texts = bpe.Vocabulary(bpe.read_vocabulary()), {r.doc_id: r.text or "" for r in docs.collect()}
    for i, _, start, removed, inserted in edits:
        if i in texts:
            start, removed = min(start or 0, len(texts[i])), removed or 0
            texts[i] = texts[i][:start] + (inserted or "") + texts[i][start + removed:]
    got = {r.doc_id: r for r in token_trees.edited_counts(docs, table).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(words.encode([t])[0]) // 4 for i, t in texts.items()}
    assert got[7].n_encoded < 2000 < got[7].n_chars


def test_near_copies_share_a_class(spark, odd_docs, no_docs):
    base = prose(20, 400).split()
    edited = [*base[:100], "changed", *base[101:300], *base[302:]]
    rows = [(100, " ".join(base)), (101, " ".join(edited)), (102, prose(21, 400)), (103, prose(20, 400))]
    docs = odd_docs.union(spark.createDataFrame([(i, t, "s", "n", 1) for i, t in rows], DOCS))
    found = near_copies.near_copy_classes(docs).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: r.class_id for r in found if r.doc_id}
    assert [classes[i] for i in (100, 101, 102, 103)] == [100, 100, 102, 100]
    assert [classes[i] for i in (4, 5, 10)] == [4, 4, 4] and classes[7] == 7
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 4, 7, 8, 9, 11, 100, 102]
    assert near_copies.near_copy_classes(no_docs).count() == 0


def test_short_near_copies_always_meet():
    for size in (8, 9, 10):
        for seed in range(300):
            text = prose(seed, size)
            one, other = (near_copies.sketch(shingles(t)) for t in (text, text + " more"))
            assert set(one.tolist()) & set(other.tolist())


def test_near_copy_classes_match_all_pairs(spark):
    # Made-up copies with more and more changed words: many lie just beyond the limit of the first text.
    rng, base = random.Random(5), prose(22, 150).split()
    texts = [" ".join("changed" + str(rng.random()) if rng.random() < k / 4000 else w for w in base) for k in range(90)]
    runs = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, one in enumerate(runs):
        for b, other in enumerate(runs[:a]):
            differing = len(set(one.tolist()) ^ set(other.tolist()))
            marks = [near_copies.parity_mark(x).view("uint8") for x in (one, other)]
            assert sum(int(x).bit_count() for x in marks[0] ^ marks[1]) <= differing
            if near_copies.aligned_similarity(one, other) >= near_copies.SIMILARITY:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.near_copy_classes(docs).collect()
    assert len(set(root)) > 1
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_marks_rule_out_most_texts_just_beyond_the_limit():
    # Two texts of 146 runs that differ in 38; texts as alike as the limit differ in 32 at most.
    rng, passed = np.random.default_rng(3), 0
    for _ in range(400):
        runs = rng.integers(0, 2**64, 165, np.uint64)
        one, other = (near_copies.parity_mark(x).view("uint8") for x in (runs[:146], runs[19:]))
        passed += int(np.bitwise_count(one ^ other).sum()) <= 32
    assert passed <= 16


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 440)]
    root = {x: x for pair in links for x in pair}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {x: r for x, r in root.items() if any(x in p and p[0] != p[1] for p in links)}


def test_leaked_items_are_found_and_dropped(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(k, prose(40 + k, 30)) for k in range(30)] + [(98, None), (99, "")], "item_id long, text string")
    rows = [(300, f"{prose(80, 70)} {prose(43, 30)} {prose(81, 20)}"), (301, prose(82, 200)), (302, prose(44, 10))]
    docs = odd_docs.union(spark.createDataFrame([(i, t, "s", "n", 1) for i, t in rows], DOCS))
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, items).collect()] == [(300, 3)]
    kept = benchmark_leaks.drop_leaking(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert benchmark_leaks.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks.benchmark_leaks(no_docs, items).count() == 0


def test_forest_tells_secrets_from_look_alikes(spark, odd_docs, no_docs):
    # Made-up credentials: hashes of numbers.
    def value(k: int) -> str:
        return hashlib.sha1(str(k).encode()).hexdigest()

    rows = [(400 + k, f'{prose(k, 20)} token = "{value(k)}" {prose(k + 50, 9)}') for k in range(40)]
    rows += [(500 + k, f"{prose(k, 20)} write to name{k}.{k}@mail.example.com or commit {value(-k)}") for k in range(40)]
    docs = odd_docs.union(spark.createDataFrame([(i, t, "s", "n", 1) for i, t in rows], DOCS))
    trained = secret_scan.labelled_findings(docs.where("doc_id % 2 = 0 or doc_id is null"))
    held = secret_scan.scan(docs.where("doc_id % 2 = 1"), trained).collect()
    assert {r.doc_id for r in held if r.secrets} == {i for i, _ in rows if i < 500 and i % 2}
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert masked.where(F.contains("text", F.lit("[secret]"))).count() == 40
    assert secret_scan.secret_report(no_docs).count() == 0


def test_every_value_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    one, two = "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "77aa66bb55cc44dd33ee22ff11009988"
    texts = [f'{{"api_key":"{one}","secret":"{two}"}}', f"https://host.net/x?token={one}&format=parquet",
             "log in with password: hunter2 now", "PASSWORD=correcthorse"]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    masked = [r.text for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked[0] == '{"api_key":"[secret]","secret":"[secret]"}'
    assert "token=[secret]&" in masked[1]
    assert masked[2:] == ["log in with password: [secret] now", "PASSWORD=[secret]"]


def test_quotes_rebuild_conversations(spark):
    # Made-up mail: an answer with nested quotes, a second branch, and odd rows.
    rows = [("l", 1, 1, "Shall we meet?\nOn Monday."), ("l", 2, 2, "> Shall we meet?\n> On Monday.\nYes, gladly."),
            ("l", 3, 3, "> > Shall we meet?\n>> On Monday.\n> Yes, gladly.\nFine."), ("l", 4, 4, "> on  monday\nNot me."),
            ("l", 5, 5, "> words nobody wrote\nHm."), ("m", 6, 6, "> Yes, gladly.\nOther list."), ("l", 7, 7, None),
            ("l", 1, 1, "Shall we meet?\nOn Monday."), (None, None, None, "lost")]
    mail = spark.createDataFrame(rows, "list_id string, message_id long, sent int, text string")
    got = quote_links.conversations(mail).collect()
    assert len(got) == len(rows)
    assert {r.message_id: (r.conversation_id, r.position, r.parent_id) for r in got} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None),
        7: (7, 0, None), None: (None, 0, None)}
    assert {r.own_text for r in got if r.message_id == 3} == {"Fine."}
    assert quote_links.conversations(mail.limit(0)).count() == 0


def test_signatures_do_not_outvote_the_message_replied_to(spark):
    # Made-up mail: one sender's signature in every message, and a message sent twice.
    end = "Thanks,\nBob Smith\nSales team"
    texts = [f"Price list\n{end}", f"Invoice?\n{end}", "> Invoice?\n> Thanks,\n> Bob Smith\n> Sales team\nSent.",
             "> Invoice?\n> Thanks,\n> Bob Smith\nWhich one?", f"Invoice?\n{end}",
             "> Invoice?\n> Thanks,\n> Bob Smith\n> Sales team\nAgain."]
    mail = spark.createDataFrame([("l", k, k, t) for k, t in enumerate(texts, 1)],
                                 "list_id string, message_id long, sent int, text string")
    links = {r.message_id: r.parent_id for r in quote_links.reply_links(mail).collect()}
    assert links == {3: 2, 4: 2, 6: 5}


def test_message_ids_that_come_again_form_no_circle(spark):
    # Made-up mail: message 1 was sent before and after the one that quotes it.
    rows = [("l", 1, 1, "Are you there?"), ("l", 2, 5, "> Are you there?\nYes, I am."),
            ("l", 1, 9, "> Yes, I am.\nAre you there?"), ("l", 3, 10, "> Yes, I am.\nGood.")]
    mail = spark.createDataFrame(rows, "list_id string, message_id long, sent int, text string")
    got = {r.message_id: (r.conversation_id, r.position) for r in quote_links.conversations(mail).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2)}


def test_shards_fit_and_split_only_where_needed(spark, odd_docs, no_docs):
    rows = [(k if k % 3 else None, "x" * (k % 50)) for k in range(3000)] + [(1, "y" * 40)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = 2000
    found = shards.shard_report(docs, limit).collect()
    size: Counter = Counter()
    for r in found:
        size[r.shard] += r.n_bytes
    assert len(found) == len(rows) and max(size.values()) <= limit
    for s in size:
        assert sum(n for x, n in size.items() if x.startswith(s[:-1])) > limit
        assert not any(x != s and x.startswith(s) for x in size)
    assert {r.shard for r in shards.shard_report(docs).collect()} == {""}
    assert shards.assign_shards(odd_docs, limit).count() == odd_docs.count()
    assert shards.shard_report(no_docs).count() == 0


def test_text_scores_are_probabilities_and_learn(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(k, prose(k % 40, 60)) for k in range(200)], "doc_id long, text string")
    got = context_mixing.text_scores(docs).collect()
    assert len(got) == 200 and all(r.score < 0 and r.n_tokens == 61 for r in got)
    held = [r.bits_per_byte for r in got if r.held_out]
    assert held and sum(held) / len(held) < 3
    odd = context_mixing.text_scores(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.n_tokens for r in odd if r.doc_id in (1, 2, 3)} == {1}
    assert context_mixing.text_scores(no_docs).count() == 0


def test_byte_probabilities_sum_to_one(spark):
    context = int.from_bytes(b"abcd", "big")
    runs = [((context << 8) | b, 5 if b in (101, 102) else 0) for b in range(256)]
    scored = context_mixing.run_scores(spark.createDataFrame(runs, "run long, n long"), 4).collect()
    odds = {r.run & 255: 10**r.score for r in scored}
    assert math.isclose(sum(odds.values()), 1, rel_tol=1e-6) and odds[101] > 0.2 > odds[97]


def test_sixth_byte_back_decides(spark):
    runs = [(int.from_bytes(first + b"bcdef" + after, "big"), 50 if (first, after) in ((b"x", b"1"), (b"y", b"2")) else 0)
            for first in (b"x", b"y") for after in (b"1", b"2")]
    scored = {r.run: 10**r.score for r in context_mixing.run_scores(spark.createDataFrame(runs, "run long, n long")).collect()}
    assert all((scored[run] > 0.8) == (n > 0) for run, n in runs)
