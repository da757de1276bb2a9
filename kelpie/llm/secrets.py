"""Find credentials in text, and tell live ones from examples that many people copied.

Strict patterns give the certain spans: assignments to names such as ``password``, access key
ids and long hexadecimal strings. Further candidates are long strings that mix letters and
digits. For the value of every one of them, the corpus is asked how many repositories and owners
hold it: one that stays with a single owner looks live, one that several owners share is an
example from documentation or a copied file. Certain spans are kept and marked either way;
the other candidates are only added if they look live.

Everything runs in built-in functions. Only digests of candidates are shuffled. They are
reduced to distinct digest, owner and repository before they are counted, so a string that
fills a third of the corpus costs one row per owner and task. The verdicts on such strings, of which
there can only be few, are sent to every task; those on all others are joined by digest.

Nulls and odd rows: a null or empty text has no spans; a null owner counts as an owner of its
own. Repeated rows are searched each, and don't make a string look more widely shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.spans import SPAN, apart_from, find_spans, listed, of_kind
from kelpie.llm.texts import read_documents
from kelpie.workspace import cut_lineage

KINDS = ["assign", "access", "hex"]
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
STRICT = {
    "assign": ASSIGNED + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
MAX_OWNERS = 1
MAX_REPOSITORIES = 3
# A string is common if it makes up more than this share of all candidates, so at most a thousand are.
COMMON_SHARE = 1 / 1000


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the certain spans ``base`` and the other candidates ``maybe`` to ``docs``."""
    text = F.coalesce("text", F.lit(""))
    matches = docs.withColumn("base", F.concat(*[find_spans(text, kind, STRICT[kind]) for kind in KINDS]))
    long_enough = F.filter("base", lambda s: (s["kind"] != "assign") | (F.length(F.regexp_replace(s["value"], "^" + ASSIGNED, "")) >= 6))
    varied = lambda s: s["value"].rlike("[0-9].*[0-9].*[0-9]") & s["value"].rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]") & (
        F.size(F.array_distinct(F.split(s["value"], ""))) >= 10
    )
    found = matches.withColumn("base", long_enough).withColumn("maybe", F.filter(find_spans(text, "mixed", MIXED), varied))
    return found.withColumn("maybe", apart_from(F.col("maybe"), F.col("base")))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct ``owners`` and ``repositories`` of every ``digest``, and on how many ``rows`` it is."""
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("owner", "repository")]
    held = candidates.groupBy("digest", *named).agg(F.count("*").alias("rows"))
    by_owner = held.groupBy("digest", "owner").agg(F.count("*").alias("repositories"), F.sum("rows").alias("rows"))
    return by_owner.groupBy("digest").agg(F.count("*").alias("owners"), *[F.sum(c).alias(c) for c in ("repositories", "rows")])


def judge(candidates: DataFrame) -> DataFrame:
    """``candidates`` and whether each looks ``live``: held by few owners and repositories."""
    is_live = (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)
    owned = cut_lineage(ownership(candidates).select("digest", "rows", is_live.alias("live")))
    least = (owned.agg(F.sum("rows")).first()[0] or 0) * COMMON_SHARE
    common = owned.where(F.col("rows") > least).select("digest", F.col("live").alias("common_live"))
    marked = candidates.join(F.broadcast(common), "digest", "left")
    rare = marked.where("common_live is null").join(owned.select("digest", "live"), "digest")
    return marked.where("common_live is not null").withColumn("live", F.col("common_live")).unionByName(rare).drop("common_live")


def secret_value(span: Column) -> Column:
    """The secret itself: of an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_replace(span["value"], "^" + ASSIGNED, "")).otherwise(span["value"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans ``base`` and all accepted ``spans`` of every document, and
    for each of ``spans`` whether it looks ``live``.

    ``docs`` has ``doc_id``, ``text``, ``owner`` and ``repository``. Spans are sorted by
    position, then in the order of ``KINDS``.
    """
    found = find_secrets(docs.select("doc_id", "text", "owner", "repository")).drop("text")
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    candidates = found.select("row", "owner", "repository", F.explode(F.concat("base", "maybe")).alias("span"))
    candidates = candidates.withColumn("digest", F.sha2(secret_value(F.col("span")).cast("binary"), 256))
    judged = judge(candidates).select("row", "span.*", "live")
    accepted = judged.where((F.col("kind") != "mixed") | F.col("live"))
    each = accepted.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value", "before", "live")).alias("every"))

    def before(a: Column, b: Column) -> Column:
        order = F.create_map(*[F.lit(x) for i, k in enumerate([*KINDS, "mixed"]) for x in (k, i)])
        return F.when(a["start"] != b["start"], (a["start"] - b["start"]).cast("int")).otherwise(order[a["kind"]] - order[b["kind"]])

    every = F.array_sort(F.coalesce("every", F.array().cast(f"array<{SPAN[:-1]},live:boolean>>")), before)
    placed = found.join(each, "row", "left").select("doc_id", F.array_sort("base", before).alias("base"), every.alias("every"))
    spans = F.transform("every", lambda s: s.dropFields("live"))
    return placed.select("doc_id", "base", spans.alias("spans"), F.col("every.live").alias("live"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every stored document, and whether each is live or copied.

    A document's source stands for its owner, and its source and language for the repository.
    """
    docs = read_documents(spark, folder, "doc_id", "text", "source", "lang")
    found = secret_spans(docs.withColumn("owner", F.col("source")).withColumn("repository", F.concat_ws("/", "source", "lang")))
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    seen = F.array_join(F.transform("live", lambda x: F.when(x, "live").otherwise("copied")), ",")
    digest = F.sha2(listed(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"), seen.alias("seen"))
