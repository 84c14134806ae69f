"""Secrets in documents, told from look-alikes by a random forest in built-in expressions.

Candidates are long strings with digits and values assigned to credential
names, short ones and any characters included. A text is split at its
candidates, so each is judged and masked where it stands. The forest is trained
on findings whose form leaves no doubt and on made-up ones, then written out as
conditional expressions, so scanning a corpus is one projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.quality_rules import let

CREDENTIAL = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth)"
# From a credential's name to its value.
ASSIGNS = CREDENTIAL + r"""[\w.-]{0,30}["'\]]{0,2}[ \t]{0,3}[=:]{1,2}[ \t]{0,3}["'(\[]{0,2}"""
# An assigned value ends at a quote, at white space or at the next parameter of an address.
ASSIGNED = (
    r"""(?<=[=: \t"'(\[])(?=[^\s"'<>(\[=:,])(?<=[=:][ \t]{0,3}["'(\[]{0,2})(?<=""" + ASSIGNS + ")"
    r"""[^\s"'<>]+?(?=&[\w.-]{1,40}=|[,;.)\]}]{0,4}(?:["'<>\s]|\z))"""
)
PART = r"[\w+/.@%~-]"
LONG = rf"(?<!{PART})(?={PART}*[0-9]){PART}{{11,}}[\w+/%~-]=*"
CANDIDATE = f"{ASSIGNED}|{LONG}"
HARMLESS = r"(?i)(example|sample|dummy|test|placeholder|checksum|sha1|sha256|md5|commit|uuid|version)"
# Characters around a candidate that may hold its neighbouring words.
AROUND = 60
# The most frequent words of the corpus that make up the dictionary.
DICTIONARY_WORDS = 1000
# Labelled findings of the corpus that one forest is trained on at most, and made-up ones.
TRAINING_ROWS = 20_000
MADE_ROWS = 6_000
MASK = "[secret]"


def split_text(text: Column) -> Column:
    """``values``: the candidates of a text in order; ``between``: what stands before, between and after them."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.split(text, CANDIDATE).alias("between"),
                    F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"))


def _findings(parts: Column, path: Column) -> Column:
    """Each candidate with the text around it and the document's path."""
    between, values = parts["between"], parts["values"]
    return F.transform(values, lambda value, k: F.struct(
        value.alias("value"),
        F.right(F.concat(F.coalesce(F.get(values, k - 1), F.lit("")), F.get(between, k)), F.lit(AROUND)).alias("before"),
        F.left(F.get(between, k + 1), F.lit(AROUND)).alias("after"),
        F.coalesce(path, F.lit("")).alias("path"),
    ))


def candidates(text: str | Column, path: str | Column) -> Column:
    """Array of possible secrets: ``value``, the text ``before`` and ``after`` it, and the document's ``path``."""
    text, path = (F.col(x) if isinstance(x, str) else x for x in (text, path))
    return let(split_text(text), lambda parts: _findings(parts, path))


def frequent_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that ``docs`` use most, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) > 2")
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def features(x: Column, dictionary: list[str]) -> dict[str, Column]:
    """What the forest sees of a candidate, as numbers."""
    value, before = x["value"], x["before"]
    size = F.length(value).cast("double")
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[^\w])(?=\w)"
    known = F.filter(F.regexp_extract_all(value, F.lit(r"\p{Lu}?\p{Ll}{2,}|\p{Lu}{3,}"), F.lit(0)),
                     lambda w: F.lower(w).isin(dictionary))
    near = F.regexp_extract(before, r"(?:\S+\s+){0,2}\S*$", 0)
    return {
        "length": size,
        "transitions": F.regexp_count(value, F.lit(change)) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "dictionary": F.length(F.array_join(known, "")) / size,
        "marks": F.regexp_count(value, F.lit("[@.:/-]")) / size,
        "other_characters": F.regexp_count(value, F.lit(r"[^\w@.:/-]")) / size,
        "assigned": before.rlike(ASSIGNS + "$").cast("double"),
        "joined": before.rlike(r"""[=:]["'(\[]*$""").cast("double"),
        "credential_near": near.rlike(CREDENTIAL).cast("double"),
        "harmless_near": F.concat_ws(" ", near, F.regexp_extract(x["after"], r"^\s*\S*", 0)).rlike(HARMLESS).cast("double"),
        "harmless_path": x["path"].rlike(HARMLESS).cast("double"),
    }


def made_findings(spark: SparkSession, dictionary: list[str], rows: int = MADE_ROWS) -> DataFrame:
    """Made-up findings with their ``label``: credentials as people write them, and what only looks like one."""
    words = F.array(*map(F.lit, dictionary or ["word"]))
    one, two = (F.get(words, F.pmod(F.xxhash64("id", F.lit(k)), F.size(words)).cast("int")) for k in (1, 2))
    code = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(code)), "[+/=]", "x")
    size = F.pmod(F.xxhash64("id"), F.lit(13)).cast("int") + 4
    day = F.date_format(F.timestamp_seconds(F.col("id") * 7_654_321 % 2_000_000_000), "yyyy-MM-dd'T'HH:mm")
    number = (F.col("id") % 997).cast("string")
    secrets = [
        ("password: ", F.left(mixed, size)), ("password=", F.concat(one, two)), ("PASSWORD=", F.left(mixed, size)), ("PASSWORD=", one),
        ("pwd: ", F.concat(F.left(one, size), number)), ("password = ", F.translate(F.left(mixed, size + 4), "ABCDEabcde", "$&!@#%*?^~")),
        ('"api_key": "', F.left(code, size * 4)), ("secret=", F.left(mixed, size * 3)), ('token = "', F.left(code, size + 24)),
    ]
    others = [
        ("Password: ", one), ("Token: ", one), ("author: ", F.initcap(one)), ("your password ", day), ("secret since ", day),
        ("commit ", F.left(code, F.lit(40))), ("see ", F.concat_ws("/", F.lit("docs"), one, two, number)),
        ("write to ", F.concat(one, number, F.lit("@mail."), two, F.lit(".com"))),
    ]
    forms = F.array(*[F.struct(F.concat(one, F.lit(f" {name}"), value, F.lit('" ' if name.endswith('"') else " "), two).alias("text"),
                               F.lit(label).alias("label"))
                      for group, label in ((secrets, 1.0), (others, 0.0)) for name, value in group])
    made = spark.range(rows).select(F.get(forms, (F.col("id") % (len(secrets) + len(others))).cast("int")).alias("x"))
    return made.select(F.explode(candidates(F.col("x.text"), F.lit(""))).alias("finding"), "x.label")


def labelled_findings(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Candidates whose form decides: ``finding`` and ``label`` (1 secret, 0 not).

    Random-looking values assigned to a credential name are secrets; addresses,
    plain numbers, dates, placeholders and values near harmless names are not.
    The rest stays unlabelled. At most ``rows`` findings are taken.
    """
    found = docs.select(F.explode(candidates("text", "source")).alias("finding"))
    value, before = F.col("finding.value"), F.col("finding.before")
    harmless = value.rlike(r"@\w+[.]\w|^[0-9.:TZ+-]*$|://|^(.)\1+$") | F.concat(F.right(before, F.lit(20)), value).rlike(HARMLESS)
    secret = before.rlike(ASSIGNS + "$") & value.rlike(r"^[\w+/-]{20,}=*$") & value.rlike("[0-9].*[0-9]")
    return (found.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0))
            .where("label is not null").limit(rows))


def fit_forest(findings: DataFrame, dictionary: list[str], trees: int = 20,
               depth: int = 6) -> RandomForestClassificationModel:
    """A forest for labelled ``finding`` structs, with made-up ones beside them."""
    findings = findings.select("finding", "label").union(made_findings(findings.sparkSession, dictionary))
    seen = features(F.col("finding"), dictionary)
    data = findings.select("label", *[c.alias(n) for n, c in seen.items()]).checkpoint()
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(
        VectorAssembler(inputCols=list(seen), outputCol="features").transform(data))


def forest_score(model: RandomForestClassificationModel, values: Column) -> Column:
    """Share of the trees that call the feature array a secret, as one expression."""

    def branch(node) -> Column:
        if not node.getClass().getSimpleName().startswith("Internal"):
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(values, F.lit(split.featureIndex())) <= split.threshold(),
                      branch(node.leftChild())).otherwise(branch(node.rightChild()))

    votes = [branch(t._call_java("rootNode")) for t in model.trees]
    return sum(votes[1:], votes[0]) / len(votes)


def _judge(docs: DataFrame, findings: DataFrame | None, result: Callable[[Column, Column], Column]) -> Column:
    """``result(parts, scores)`` for each text: its parts, and the score of every candidate."""
    dictionary = frequent_words(docs)
    model = fit_forest(labelled_findings(docs) if findings is None else findings, dictionary)

    def score(x: Column) -> Column:
        return let(F.array(*features(x, dictionary).values()), lambda values: forest_score(model, values))

    return let(split_text(F.col("text")), lambda parts: let(
        F.transform(_findings(parts, F.col("source")), score), lambda scores: result(parts, scores)))


def scan(docs: DataFrame, findings: DataFrame | None = None, into: str = "secrets") -> DataFrame:
    """Add the array ``into`` of secrets: ``value`` and ``score`` (share of trees in favour).

    ``findings`` are labelled findings to train on; by default those of ``docs``
    whose form decides. Null texts have no secrets; one that is written twice
    is listed twice. A column already called ``into`` is replaced.
    """
    return docs.withColumn(into, _judge(docs, findings, lambda parts, scores: F.filter(
        F.zip_with(parts["values"], scores, lambda value, score: F.struct(value.alias("value"), score.alias("score"))),
        lambda x: x["score"] > 0.5)))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per secret found in a document: its fingerprint, length and score."""
    found = scan(docs.select("doc_id", "text", "source")).select("doc_id", F.explode("secrets").alias("x"))
    return found.select("doc_id", F.sha2("x.value", 256).alias("secret_sha256"),
                        F.length("x.value").alias("n_chars"), F.col("x.score").alias("score"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[secret]`` where it stands, columns unchanged."""
    masked = _judge(docs, None, lambda parts, scores: F.array_join(F.transform(parts["between"], lambda x, k: F.concat(
        x, F.when(F.get(scores, k) > 0.5, MASK).otherwise(F.coalesce(F.get(parts["values"], k), F.lit(""))))), ""))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
