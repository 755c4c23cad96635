"""Finding and masking credentials in whole texts, through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams
that every match must contain. Postings (trigram, document) are kept for just those
trigrams; intersecting them per document leaves the few documents a rule can match,
and only these are verified with the rule itself. Rules without a mandatory trigram,
such as long hexadecimal runs, scan every text. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import IGNORECASE, _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASK = "<redacted>"


@dataclass(frozen=True)
class Rule:
    """``group`` (0: the whole match) must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What follows the first line of a private key: all up to its last line. Where that is missing, as in a text that was
#: cut off, the header fields and lines of base64 that follow, with a shorter one at their end. Line ends may be escaped.
KEY_BODY = (r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:(?:\\[nr]|\s)*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:(?:(?:\\[nr]|\s)*+[A-Za-z0-9+/=]{32,}+)++"
            r"(?:(?:\\[nr]|\s)++[A-Za-z0-9+/=]++(?=[\r\n\\\"']|$))?)?)")

#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are maximal, so asking for 24 digits finds the same runs as dropping shorter ones.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: An alternative is the trigrams that occur together; a clause has alternatives; all clauses must hold.
Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str, most: int = 32) -> list[Clause]:
    """The clauses that a lower-cased text must meet to match ``pattern``; none if it has no mandatory trigram."""
    strings, clauses = _mandatory(_parser.parse(pattern, IGNORECASE), most)
    return clauses if strings is None else _clause(strings)


def _clause(strings: set[str]) -> list[Clause]:
    if any(len(s) < 3 for s in strings):
        return []
    parts = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
    return [frozenset(p for p in parts if not any(other < p for other in parts))]


def _mandatory(items, most: int) -> tuple[set[str] | None, list[Clause]]:
    """The strings that a part of a pattern stands for, if they are few, and the clauses it implies."""
    strings, clauses, whole = {""}, [], True
    for op, value in items:
        name, exact, inner = str(op), None, []
        if name == "LITERAL":
            exact = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            exact = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            exact, inner = _mandatory(value[-1], most)
        elif name == "BRANCH":
            parts = [_mandatory(part, most) for part in value[1]]
            if all(e is not None for e, _ in parts):
                exact = set().union(*(e for e, _ in parts))
            else:
                each = [(_clause(e) if e is not None else c) for e, c in parts]
                inner = [frozenset().union(*(c[0] for c in each))] if all(each) else []
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, many, part = value
            body, inner = _mandatory(part, most)
            if body is not None and many <= 5:
                exact = {"".join(p) for n in range(least, many + 1) for p in product(body, repeat=n)}
            elif body is not None and least:
                inner = _clause({"".join(p) for p in product(body, repeat=least)}) if len(body) ** least <= most else []
            inner = inner if least else []
        if exact is not None and len(exact) * len(strings) <= most:
            strings = {a + b for a in strings for b in exact}
            continue
        whole = False
        clauses += _clause(strings) + inner + (_clause(exact) if exact else [])
        strings = {""}
    return (strings, []) if whole else (None, clauses + _clause(strings))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of the given trigrams that a document's lower-cased text has."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    found = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules with mandatory trigrams that each document may match."""
    queries = {rule.kind: q for rule in rules if (q := trigram_query(rule.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for part in clause for t in part})
    have = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("have"))

    def holds(part: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(part))), "have")) == 0

    def meets(query: list[Clause]) -> Column:
        met = F.lit(True)
        for clause in query:
            either = F.lit(False)
            for part in sorted(clause, key=sorted):
                either |= holds(part)
            met &= either
        return met

    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(kind)) for kind, q in queries.items()]))
    return have.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _to_verify(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with the kinds they may match, and per kind whether to run its expression."""
    found = candidates(docs, rules).select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined, {r.kind: F.array_contains("_kinds", r.kind) if trigram_query(r.pattern)
                    else F.col("text").rlike(r.pattern) for r in rules}


def _matches(rule: Rule, text: str) -> Column:
    """The text as (gap, match, value): what lies before each match, the match, and its measured group."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))


def _spans(rule: Rule, order: int) -> Column:
    """(start, order, end, kind) of each match that stands, in code points, end exclusive."""
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string>>)")

    def step(state, part):
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        stands = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(stands, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(_matches(rule, "text"), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: every match as (start, order, end, kind), in that order.

    One row per input row, repeated rows included; a null text has no spans, and a null doc_id is kept.
    """
    joined, run = _to_verify(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    each = [F.when(run[rule.kind], _spans(rule, k)) for k, rule in enumerate(rules)]
    return joined.select("doc_id", "text", F.array_sort(F.flatten(F.array_compact(F.array(*each)))).alias("spans"))


def _masked(rule: Rule, mask: str) -> Column:
    def part(p):
        found = F.when(F.length(p["value"]) >= rule.least, F.lit(mask)).otherwise(F.coalesce(p["match"], F.lit("")))
        return F.concat(p["gap"], found)

    return F.array_join(F.transform(_matches(rule, "text"), part), "")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all columns and rows are kept."""
    joined, run = _to_verify(docs, rules)
    # Keys first, as other rules would break up their first line; hexadecimal runs last, as they also occur within other secrets.
    for rule in sorted(rules, key=lambda r: (r.kind != "private_key", r.kind == "hex")):
        joined = joined.withColumn("text", F.when(run[rule.kind], _masked(rule, mask)).otherwise(F.col("text")))
    return joined.select(*docs.columns)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts per kind, and the spans with a digest of the first three kinds'."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = [rule.kind for rule in RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["order"] < len(base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
