"""Find personal data: mail and network addresses, payment cards and telephone numbers.

Strict patterns with their checks give the spans that are certain. Looser patterns give further
candidates, such as telephone numbers without a country code and spelled-out mail addresses.
Three labelers vote on every candidate, each for, against or not at all: the strict form, a
gazetteer (top-level domains, card issuers, address ranges in use, country codes) and cue words
in front of it. No labels are needed: expectation maximisation finds how reliable each labeler
is from how often they agree, and its verdicts train a naive Bayes classifier on the shape and
the surroundings of a span, which decides about the candidates that are not certain.

Everything runs in built-in functions. Texts are read once, and only spans are kept after
that; the driver sees counts by combination of votes and shape, whose number is fixed.

Nulls and odd rows: a null or empty text has no spans. Repeated rows are searched each. Other
columns are kept by ``redact`` and ignored by the rest.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Row
from pyspark.sql import functions as F

from kelpie.llm.spans import SPAN, apart_from, find_spans, listed, of_kind
from kelpie.llm.texts import read_documents
from kelpie.workspace import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
STRICT = {
    # A match starts where the one before ended or where no earlier character could belong to it.
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z]{2,}",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
# What each kind usually begins or ends with.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|ca|jp|nl|ch|at|be)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|2[2-5][0-9]\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^(\+(1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-58]|[0-9]{3})|\(?[2-9])",
}
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|address|host|server|login|from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|contact)\b",
}
ACCEPT = 0.9
FEATURES = ["kind", "length", "parts", "loose", "cue"]


def is_strict(kind: Column, value: Column) -> Column:
    """Whether a match of a strict pattern passes the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.length(digits).between(16, 19) & F.call_function("luhn_check", F.when(F.length(digits).between(16, 19), digits).otherwise("0"))
    return (
        F.when(kind == "ip", value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"))
        .when(kind == "card", card)
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans ``base`` and the other candidates ``maybe`` of every document."""
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(*[find_spans(text, kind, STRICT[kind]) for kind in KINDS])
    loose = F.concat(*[find_spans(text, kind, pattern) for kind, pattern in LOOSE.items()])
    found = docs.select("doc_id", matches.alias("matches"), loose.alias("loose"))
    base = F.filter("matches", lambda s: is_strict(s["kind"], s["value"]))
    # A long number that fails its check is only a number unless it has a card's length.
    near = F.filter("matches", lambda s: ~is_strict(s["kind"], s["value"]) & (s["kind"] == "card") & F.length(s["value"]).between(16, 23))
    split = found.withColumn("base", base).withColumn("near", near)
    return split.select("doc_id", "base", apart_from(F.concat("near", "loose"), F.col("base")).alias("maybe"))


def _signs(span: Column, strict: bool) -> Column:
    """The votes on a candidate (1 for, 0 against, -1 none) and the features of its classifier."""

    def by_kind(patterns: dict[str, str]) -> Column:
        column = F.lit(False)
        for kind, pattern in patterns.items():
            source = span["before"] if patterns is CUES else span["value"]
            column = F.when(span["kind"] == kind, source.rlike(pattern)).otherwise(column)
        return column

    cue = by_kind(CUES)
    return F.struct(
        F.lit(int(strict)).alias("form"),
        by_kind(GAZETTEER).cast("int").alias("listed"),
        F.when(cue, 1).otherwise(-1).alias("cued"),
        span["kind"].alias("kind"),
        F.least(F.length(span["value"]) / 4, F.lit(8)).cast("int").cast("string").alias("length"),
        F.least(F.size(F.split(span["value"], "[^A-Za-z0-9]+")), F.lit(6)).cast("string").alias("parts"),
        span["value"].rlike("[()\\[\\]]").cast("string").alias("loose"),
        cue.cast("string").alias("cue"),
    )


def estimate_votes(rows: list[Row], votes: list[str], rounds: int = 50) -> list[float]:
    """The probability that each row's candidates are real, from votes alone.

    ``rows`` have the votes and the number ``n`` of candidates that share them. Alternates
    between the candidates' probabilities and the labelers' hit and false alarm rates.
    """
    real = [0.9 if sum(r[v] for v in votes) > 0 else 0.1 for r in rows]
    for _ in range(rounds):
        total = sum(r["n"] for r in rows) + 2
        share = (sum(p * r["n"] for p, r in zip(real, rows)) + 1) / total
        rates = {}
        for vote, truth in product(votes, (True, False)):
            cast = [(p if truth else 1 - p, r) for p, r in zip(real, rows) if r[vote] >= 0]
            yes = sum(p * r["n"] for p, r in cast if r[vote])
            rates[vote, truth] = (yes + (1.6 if truth else 0.4)) / (sum(p * r["n"] for p, r in cast) + 2)
        for i, r in enumerate(rows):
            odds = math.log(share / (1 - share))
            for vote in votes:
                if r[vote] >= 0:
                    a, b = rates[vote, True], rates[vote, False]
                    odds += math.log(a / b if r[vote] else (1 - a) / (1 - b))
            real[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return real


def train_classifier(candidates: DataFrame) -> dict[str, float]:
    """Log odds of every ``feature=value``, and of a span as such under the empty name."""
    votes = ["form", "listed", "cued"]
    rows = candidates.groupBy(*votes, *FEATURES).agg(F.count("*").alias("n")).collect()
    real = estimate_votes(rows, votes)
    good, bad = sum(p * r["n"] for p, r in zip(real, rows)), sum((1 - p) * r["n"] for p, r in zip(real, rows))
    odds = {"": math.log((good + 1) / (bad + 1))}
    for feature in FEATURES:
        for value in {r[feature] for r in rows}:
            has = [(p, r["n"]) for p, r in zip(real, rows) if r[feature] == value]
            yes, no = sum(p * n for p, n in has), sum((1 - p) * n for p, n in has)
            odds[f"{feature}={value}"] = math.log((yes + 0.5) / (good + 1)) - math.log((no + 0.5) / (bad + 1))
    return odds


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans ``base`` and all accepted ``spans`` of every document.

    Both are sorted by kind, in the order of ``KINDS``, and position.
    """
    found = cut_lineage(find_private(docs))
    signs = found.select(F.explode(F.concat(F.transform("base", lambda s: _signs(s, True)), F.transform("maybe", lambda s: _signs(s, False)))).alias("s"))
    odds = train_classifier(signs.select("s.*"))
    table = F.create_map(*[F.lit(x) for item in odds.items() for x in item])

    def accepted(span: Column) -> Column:
        signs = _signs(span, False)
        score = sum((F.coalesce(table[F.concat(F.lit(f"{f}="), signs[f])], F.lit(0.0)) for f in FEATURES), F.lit(odds[""]))
        return score > math.log(ACCEPT / (1 - ACCEPT))

    def in_order(spans: Column) -> Column:
        return F.concat(*[F.array_sort(of_kind(spans, k), lambda a, b: (a["start"] - b["start"]).cast("int")) for k in KINDS])

    more = F.when(F.size("maybe") > 0, F.filter("maybe", accepted)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return found.select("doc_id", "base", in_order(F.concat("base", more)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    Spans are joined to the texts they were found in, which only texts with spans need.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    found = private_spans(keyed.select(F.col("_key").alias("doc_id"), "text")).where(F.size("spans") > 0)
    in_text = F.array_sort("spans", lambda a, b: (a["start"] - b["start"]).cast("int"))
    found = found.select(F.col("doc_id").alias("_key"), in_text.alias("_spans")).dropDuplicates(["_key"])

    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        sign = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.when(apart, F.concat(state["out"], gap, sign)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.char_length("text")))
    cleaned = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, add, rest))
    return keyed.join(found, "_key", "left").withColumn("text", cleaned).select(*docs.columns)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every stored document."""
    found = private_spans(read_documents(spark, folder, "doc_id", "text"))
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
