"""Find secrets in documents with a trigram index.

Each rule is a regular expression. From its syntax follows a Boolean query on trigrams: every
match must hold all trigrams of at least one alternative of each clause. An inverted index lists
the documents of each trigram that a query mentions; intersecting its postings leaves the few
documents worth a search, and the expression itself confirms them. A rule without mandatory
trigrams, such as a run of hexadecimal digits, searches every document.

Everything here is DataFrame expressions, so it runs inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweave.session import cut_lineage

BROADCAST_ROWS = 500_000  # candidates have about ten bytes each


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
RULES = BASE_RULES + [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]

Clause = list[frozenset[str]]


def _strings(items, most: int = 64) -> set[str] | None:
    """All lower-cased strings that a piece of parsed expression matches, if they are few."""
    found = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            new = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            new = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            new = _strings(value[-1])
        elif name == "BRANCH":
            parts = [_strings(p) for p in value[1]]
            new = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and int(value[1]) == 1:
            new = _strings(value[2])
            new = new if value[0] or new is None else new | {""}
        elif name == "MAX_REPEAT" and value[0] == value[1] and int(value[1]) <= 16:
            new = _strings(list(value[2]) * int(value[1]))
        else:
            new = None
        if new is None or len(found) * len(new) > most:
            return None
        found = {a + b for a in found for b in new}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for a text with a match; one holds if all trigrams of one of its
    alternatives occur. An empty list means that the expression has no mandatory trigrams."""
    items, clauses, at = list(re._parser.parse(pattern)), [], 0
    while at < len(items):
        end, strings = at, {""}
        while end < len(items) and (longer := _strings(items[at:end + 1])) is not None:
            end, strings = end + 1, longer
        grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in grams:
            clauses.append(sorted((g for g in grams if not any(other < g for other in grams)), key=sorted))
        at = max(end, at + 1)
    return clauses


def build_index(documents: DataFrame, grams: list[str]) -> DataFrame:
    """The postings (gram, doc_id) of the given trigrams, in texts with letters in lower case."""
    present = F.transform(F.array(F.lower("text")), lambda text: F.filter(
        F.array(*map(F.lit, grams)), lambda gram: F.contains(text, gram)))[0]
    return documents.select("doc_id", F.explode(present).alias("gram")).distinct()


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """(doc_id, kinds): which rules the trigrams of a document allow; None if no rule has any."""
    needs = [(g, r.kind, c, a, len(alternative), len(query))
             for r in rules for query in [trigram_query(r.pattern)]
             for c, clause in enumerate(query) for a, alternative in enumerate(clause) for g in alternative]
    if not needs:
        return None
    spark = documents.sparkSession
    wanted = spark.createDataFrame(needs, "gram string, kind string, clause int, alternative int, grams int, clauses int")
    postings = build_index(documents, sorted({n[0] for n in needs}))
    met = (postings.join(F.broadcast(wanted), "gram")
           .groupBy("doc_id", "kind", "clause", "alternative", "grams", "clauses").count().where("count = grams"))
    return (met.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """The matches of a rule, from left to right, as structs of start, order, end and kind."""
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    empty = f"struct<at: int, spans: array<struct<start: int, ord: int, end: int, kind: string>>>"

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("ord"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.char_length(match["value"]) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans")).cast(empty)

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(empty), step)["spans"]
    return F.when(text.rlike(rule.pattern), found)


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every row of ``documents`` with ``secrets``: an array of (start, ord, end, kind) spans.

    Spans count characters, end exclusive, sorted by start and then by the order of the rules.
    Matches of one rule do not overlap; those of different rules may. Null and empty texts have
    none. Rows that share a doc_id, or have none, are searched if one of them is a candidate.
    """
    documents = documents.drop("secrets")
    allowed = candidates(documents.select("doc_id", "text"), rules)
    if allowed is None:
        searched = documents.withColumn("_kinds", F.array().cast("array<string>"))
    else:
        allowed = cut_lineage(allowed.select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds")))
        few = allowed.count() <= BROADCAST_ROWS
        searched = documents.join(F.broadcast(allowed) if few else allowed,
                                  documents.doc_id.eqNullSafe(allowed["_id"]), "left").drop("_id")
    spans = []
    for order, rule in enumerate(rules):
        found = _spans(rule, order, F.col("text"))
        spans.append(F.when(F.array_contains("_kinds", rule.kind), found) if trigram_query(rule.pattern) else found)
    none = F.array().cast("array<struct<start: int, ord: int, end: int, kind: string>>")
    return searched.withColumn("secrets", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans]))).drop("_kinds")


def summarise(found: DataFrame, base: list[Rule] = BASE_RULES) -> DataFrame:
    """Per document: the number of spans of each base rule, a digest of them, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in base]
    return found.select("doc_id", *counts, F.sha2(joined(of(*[r.kind for r in base])), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def mask(found: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Texts in which ``mark`` stands for each secret, or for several that overlap."""
    state = "struct<at: int, parts: array<string>>"

    def step(s: Column, span: Column) -> Column:
        new = F.array_append(F.array_append(s["parts"], F.expr("text").substr(s["at"] + 1, span["start"] - s["at"])), F.lit(mark))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= s["at"], new).otherwise(s["parts"]).alias("parts")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("parts")).cast(state)
    text = F.aggregate("secrets", start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.col("text").substr(s["at"] + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))).drop("secrets")
