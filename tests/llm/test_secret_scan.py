"""Secrets masked where they stand, and ordinary text left as it is."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import secret_scan

# Made-up texts and credentials.
TEXTS = {
    "Password: required field. It is required to log in.": None,
    "reset your password 2024-01-15T10:00 or later": None,
    "the author: Miller wrote a token: word of thanks": None,
    "set password=p@$$w0rd!x9 there": "set password=[secret] there",
    "with password = Tr0ub4dor&3!Zx now": "with password = [secret] now",
    "then pwd: abc1 works": "then pwd: [secret] works",
    "password: hunter2, a hunter2 of old": "password: [secret], a hunter2 of old",
    "{'password': 'k9#Lm2!x', 'user': 'kim'}": "{'password': '[secret]', 'user': 'kim'}",
}


def table(spark, texts):
    return spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, source string")


def test_secrets_are_masked_and_prose_is_not(spark):
    masked = secret_scan.mask_secrets(table(spark, TEXTS)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [new or old for old, new in TEXTS.items()]


def test_parts_of_a_text_join_to_the_text(spark):
    odd = [*TEXTS, "", None, " \n", "pwd=", "pwd==x", "token:a,b", "secret=" + "x1" * 50_000, "a1" * 50_000 + ".",
           "password=one1&secret=two2&x=3", "é" * 50 + "=1234567890123456 " * 3]
    parts = table(spark, odd).select("text", secret_scan.split_text(F.col("text")).alias("x")).collect()
    for row in parts:
        between, values = row.x["between"], [*row.x["values"], ""]
        assert len(between) == len(values)
        assert "".join(b + v for b, v in zip(between, values)) == (row.text or "")
