"""License templates in small made-up texts, against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import license_scan
from tillroll.llm.license_scan import Template

SCHEMA = "doc_id long, text string, row string, label string, words int"


def frame(spark, texts):
    """Texts with columns named as in the operator."""
    return spark.createDataFrame([(i, t, "r", "l", 1) for i, t in texts], SCHEMA)


def test_names_are_counted_and_placed_as_by_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["MIT License", "mit", "license", "CC BY", "cc", "by", "Apache\nLicense", "gnu GENERAL public license",
              "general", "café", "Über-mit", "x1", "--", "word"]
    texts = [(k, rng.choice([" ", ", ", "\n\n"]).join(rng.choices(pieces, k=rng.randint(1, 400)))) for k in range(60)]
    texts += [(100, None), (101, ""), (102, " .,- "), (None, "mit license"), (7, "the MIT License"),
              (103, "filler " * 50_000 + "apache license")]
    names = [(p.words, p.label) for p in license_scan.PHRASES]
    want = []
    for i, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits = [(k, label) for phrase, label in names for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
        at = [k for k, _ in hits]
        want.append((i, len(words), len(at), min(at, default=None), max(at, default=None),
                     ",".join(sorted({x for _, x in hits}))))
    report = license_scan.license_report(frame(spark, texts)).collect()
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in report]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in report)
    assert {r.score for r in report if not r.labels} == {0.0}


def test_every_block_with_the_wanted_share_is_found(spark):
    rng = random.Random(9)
    template = Template("own", "one two three four five six seven eight nine ten", 0.7)
    other = Template("other", "one alpha beta gamma", 0.5)
    texts = []
    for k in range(300):
        words = rng.sample(template.words + other.words[1:], rng.randint(2, 12)) + ["pad"] * rng.randint(0, 40)
        rng.shuffle(words)
        texts.append((k, " ".join(words)))
    found = license_scan.license_matches(frame(spark, texts), [template, other])
    got = {(r.doc_id, r.label, round(r.containment, 6)) for r in found.where("label is not null").collect()}
    want = {(k, t.label, round(len(set(t.words) & set(text.split())) / len(t.words), 6))
            for k, text in texts for t in (template, other)
            if len(set(t.words) & set(text.split())) >= t.share * len(t.words) - 1e-9}
    assert got == want and len(want) > 50


def test_reworded_notice_and_plain_prose(spark):
    notice = ("Permission is granted free of charge to any person who is obtaining a copy of this software "
              "and its associated documentation files")
    prose = "You may copy the form to any person and use this file free of charge, subject to the terms. " * 9
    report = {r.doc_id: r for r in license_scan.license_report(frame(spark, [(1, notice), (2, prose)])).collect()}
    assert report[1].labels == "mit" and 0.8 <= report[1].score < 1 and report[1].n_base == 0
    assert report[2].labels == "" and report[2].score == 0


def test_no_documents(spark):
    assert license_scan.license_report(frame(spark, [])).count() == 0


@pytest.mark.parametrize("text", ["mit license " * 3])
def test_blocks_never_count_a_name_twice(spark, text):
    long = "a " * 60 + text + "b " * 70 + text
    row = license_scan.license_report(frame(spark, [(1, long)])).first()
    assert (row.n_base, row.first_word, row.last_word) == (6, 60, 60 + 6 + 70 + 4)
