"""Finds secrets in texts with a trigram index in front of the rules.

From each rule's pattern a Boolean query is derived: at least one of a few
literal strings must occur, so all trigrams of one of them must. Postings of
those trigrams are intersected per document, and only candidate documents are
matched against the pattern. A rule whose pattern guarantees no three
characters in a row is matched against every text. Everything runs as Spark
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A pattern; a match counts when its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
SECRET_RULES = BASE_RULES + MORE_RULES
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def mandatory_strings(pattern: str, most: int = 32) -> list[str]:
    """Lower-case strings of which every match contains at least one; empty when no three characters are certain.

    Walks the parsed pattern and keeps the strings that the last fixed elements
    can spell; an element that may spell too much ends them. Of all such sets,
    the one whose shortest string is longest is returned.
    """
    found: list[list[str]] = []

    def close(strings: list[str]) -> list[str]:
        found.append(strings)
        return [""]

    def spelled(elements, strings: list[str]) -> list[str]:
        for kind, value in elements:
            options = None
            if str(kind) == "LITERAL":
                options = [chr(value)]
            elif str(kind) == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                options = [chr(v) for _, v in value]
            elif str(kind) == "SUBPATTERN":
                strings = spelled(value[-1], strings)
                continue
            elif str(kind) == "BRANCH":
                options = [s for branch in value[1] for s in whole(branch)]
            elif str(kind) == "MAX_REPEAT" and value[1] <= 1:
                options = ["", *whole(value[2])]
            elif str(kind) == "MAX_REPEAT" and value[0] == value[1] <= 8:
                strings = spelled(list(value[2]) * value[0], strings)
                continue
            if not options or None in options or len(options) * len(strings) > most:
                strings = close(strings)
            else:
                strings = [s + o for s in strings for o in options]
        return strings

    def whole(elements) -> list[str | None]:
        """All strings that the elements can spell, or None when they are not few."""
        before = len(found)
        strings = spelled(elements, [""])
        if len(found) > before:
            del found[before:]
            return [None]
        return strings

    close(spelled(re._parser.parse(pattern), [""]))
    best = {s.lower() for s in max(found, key=lambda strings: min(map(len, strings)))}
    if min(map(len, best)) < 3:
        return []
    return sorted(s for s in best if not any(other in s for other in best - {s}))


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(doc_id, kinds): the indexed rules whose trigram query a document satisfies."""
    terms = [(r.kind, s, t, len(trigrams(s))) for r in rules for s in mandatory_strings(r.pattern) for t in trigrams(s)]
    known = sorted({term[2] for term in terms})
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in known]))
    postings = lowered.select("doc_id", F.explode(F.array_distinct(present)).alias("trigram")).distinct()
    wanted = docs.sparkSession.createDataFrame(terms, "kind string, literal string, trigram string, needed int")
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "literal", "needed").count()
        .where("count = needed")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: SecretRule, rank: int, text: Column) -> Column:
    """Spans of a rule's matches: the text between matches and the matches themselves add up to the positions."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), checked.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.char_length(part["value"]) >= rule.least
        spans = F.coalesce(state["spans"], F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.when(kept, F.concat(spans, F.array(span))).otherwise(spans).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, empty, step)["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, rank, end, kind) in code points, end exclusive, by start and rule.

    Matches of one rule are leftmost and do not overlap; spans of different rules may.

    Null texts have no spans. Repeated ids share their candidates, and each row is matched by itself. A
    column of ``docs`` named secrets is replaced. No rows give none.
    """
    docs = docs.drop("secrets")
    found = candidates(docs, rules).select(F.col("doc_id").alias("found_id"), F.col("kinds").alias("found_kinds"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left")
    spans = []
    for rank, rule in enumerate(rules):
        own = _spans(rule, rank, F.coalesce(docs["text"], F.lit("")))
        if mandatory_strings(rule.pattern):
            own = F.when(F.array_contains(found["found_kinds"], rule.kind), own).otherwise(F.array().cast(f"array<{SPAN}>"))
        spans.append(own)
    return joined.select(*[docs[name] for name in docs.columns], F.array_sort(F.concat(*spans)).alias("secrets"))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mask``; overlapping spans give one mask.

    All other columns stay as they are, whatever their names.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], piece).alias("done"))

    masked = F.aggregate(
        "secrets", start, step,
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.char_length(text))),
    )
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    found = find_secrets(docs.select("doc_id", "text", others))
    cleaned = F.when(F.size("secrets") > 0, masked).otherwise(text).alias("text")
    return found.select(*[cleaned if name == "text" else F.col("others")[name].alias(name) for name in docs.columns])


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind))


def _listed(spans: Column) -> Column:
    line = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(line, ",")


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts and a digest for the basic kinds, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    counts = [_number_of(rule.kind).cast("bigint").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    basic = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(basic), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
