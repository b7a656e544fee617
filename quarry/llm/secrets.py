"""Secrets in texts, found through a trigram inverted index.

Each rule's pattern is turned into a Boolean query of trigrams that any match must hold
(an OR of ANDs). Documents are posted under the trigrams that the rules ask for, the
postings are intersected, and only the documents that remain are searched with the
pattern. A rule without mandatory trigrams searches every text. Only built-in DataFrame
operations touch the texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", 12, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# more spellings than this are not worth telling apart
MOST_SPELLINGS = 64
SPANS = "array<struct<start:int,order:int,end:int>>"


def _spellings(items) -> set[str] | None:
    """All strings that a parsed piece of a pattern can match; None if they are too many."""
    found = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "SUBPATTERN":
            part = _spellings(value[-1])
        elif name == "BRANCH":
            options = [_spellings(option) for option in value[1]]
            part = None if None in options else set().union(*options)
        elif name == "MAX_REPEAT" and value[1] == 1:
            part = _spellings(value[2])
            part = None if part is None else part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """The trigrams that a match must hold: all of at least one set. None if any text may match.

    Trigrams are in lower case, to be looked for in lower-cased text.
    """
    runs, run = [], []
    for item in [*re._parser.parse(pattern), None]:
        if item is not None and _spellings([*run, item]) is not None:
            run.append(item)
        else:
            runs.append(_spellings(run))
            run = [item] if item is not None and _spellings([item]) is not None else []
    # the run whose shortest spelling is longest tells texts apart best
    best = max(runs, key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return None
    return sorted({frozenset(s[k:k + 3].lower() for k in range(len(s) - 2)) for s in best}, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram``, ``doc_id``: a row for each of ``trigrams`` that a text holds in any case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and a flag for each rule: the documents whose postings satisfy its query."""
    trigrams = sorted(set().union(*[clause for query in queries.values() for clause in query]))
    held = {t: F.col(f"t{k}") for k, t in enumerate(trigrams)}
    found = trigram_postings(docs, trigrams).groupBy("doc_id").agg(
        *[F.bool_or(F.col("trigram") == t).alias(f"t{k}") for k, t in enumerate(trigrams)])
    flags = {kind: reduce(or_, [reduce(and_, [held[t] for t in clause]) for clause in query])
             for kind, query in queries.items()}
    return found.where(reduce(or_, flags.values())).select("doc_id", *[f.alias(f"may_{k}") for k, f in flags.items()])


def _spans(rule: SecretRule, order: int) -> Column:
    """The rule's spans in ``text``: places follow from the lengths of matches and of the texts between them.

    Lengths are added up in about as many runs as a run has matches, so that no long list
    is copied for every match.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern).alias("gap"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        moved = F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["order"].alias("order"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    def summed(parts: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(parts))).cast("int")
        runs = F.transform(F.sequence(F.lit(1), F.size(parts), length), lambda k: F.aggregate(
            F.slice(parts, k, length), F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
        return F.aggregate(runs, start, add_run, lambda state: F.flatten(state["spans"]))

    # bound to a variable, so that the text is searched once
    return F.transform(F.array(parts), summed)[0]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Per document: ``doc_id``, a count ``n_<kind>`` for each rule, and ``spans``.

    ``spans`` lists ``kind:start:end`` by start, then in the order of the rules, joined by
    commas; places are characters, the end exclusive. Matches are leftmost and do not
    overlap within a rule; those that are too short are dropped after matching. One row
    for each input row; a null or empty text has no spans.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        found = written(candidates(docs, queries), "secret-candidates")
        docs = docs.join(found.withColumnRenamed("doc_id", "found_id"), F.expr("doc_id <=> found_id"), "left")
    spans = []
    for k, rule in enumerate(rules):
        may = F.col(f"may_{rule.kind}") if rule.kind in queries else F.rlike("text", F.lit(rule.pattern))
        spans.append(F.when(may, _spans(rule, k)).otherwise(F.array().cast(SPANS)).alias(rule.kind))
    rows = docs.select("doc_id", *spans)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    text = F.transform(F.array_sort(F.concat(*rows.columns[1:])), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["order"] + 1), s["start"], s["end"]))
    return rows.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in rows.columns[1:]],
                       F.concat_ws(",", text).alias("spans"))
