"""URLs allowed or blocked by rules, and by resemblance where no rule speaks.

Rules name a host and the start of a path; the longest one that fits decides. URLs that
the rules decide also teach two character models, one of accepted and one of rejected
addresses. A model gives each character a probability from the characters before it: it
uses the longest context that it has seen, smoothed by all shorter ones. An address is
judged by the mean difference of the two log-probabilities of its characters, against a
threshold that separates decided URLs which neither model has learnt from.

The models are tables of short character runs, counted over all URLs and joined to them,
so they may grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import written

# characters of context that a model looks back at most
CONTEXT = 5
# how many sightings of a context the shorter ones weigh as much as
SMOOTHING = 2.0
# runs that are at least this share of all are joined by broadcast: at most 1 / share rows
COMMON_SHARE = 1 / 20_000
# one in so many decided URLs sets the threshold instead of teaching
CALIBRATION = 5
# steps of the threshold for each unit of log-probability, and its largest size in steps
STEPS, MOST_STEPS = 100, 2_000
START, END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlRule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str = "url") -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def decided(rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits the columns ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(urls: DataFrame, *keep: str) -> DataFrame:
    """A row for each character of an address and its end: the ``run`` of that character after its context."""
    address = _lower(F.regexp_replace("url", r"(?s)^.*?://", ""))
    chars = F.split(F.concat(F.lit(START * CONTEXT), address, F.lit(END)), "").alias("chars")
    at = F.sequence(F.lit(1), F.size("chars") - CONTEXT)
    return urls.select(*keep, chars).select(*keep, F.explode(F.transform(
        at, lambda k: F.concat_ws("", F.slice("chars", k, CONTEXT + 1)))).alias("run"))


def character_model(runs: DataFrame) -> DataFrame:
    """``run``, ``ratio``, ``n``: how much likelier its last character is in accepted than in rejected addresses.

    ``runs`` counts each run in accepted (``allow``) and rejected (``block``) addresses and in all
    (``n``). Runs that neither has seen get the ratio of the longest context that is known.
    """
    level = None
    for context in range(CONTEXT + 1):
        run = F.substring("run", CONTEXT + 1 - context, context + 1)
        seen = runs.groupBy(run.alias("run")).agg(*[F.sum(c).alias(c) for c in ("allow", "block", "n")])
        same_context = Window.partitionBy(F.substring("run", 1, context))
        seen = seen.select("*", *[F.sum(c).over(same_context).alias(f"all_{c}") for c in ("allow", "block")],
                           *([F.count("*").over(same_context).alias("characters")] if level is None else []))
        if level is None:
            shorter = [1 / F.col("characters")] * 2
        else:
            level = level.select(F.col("run").alias("end_of_run"), F.col("p_allow").alias("s_allow"), F.col("p_block").alias("s_block"))
            seen = seen.join(level, F.substring("run", 2, context) == F.col("end_of_run"))
            shorter = [F.col("s_allow"), F.col("s_block")]
        level = seen.select("run", "n", *[((F.col(c) + SMOOTHING * p) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}")
                                          for c, p in zip(("allow", "block"), shorter)])
    return level.select("run", (F.ln("p_allow") - F.ln("p_block")).alias("ratio"), "n")


def best_threshold(counts: dict[tuple[int, str], int]) -> float | None:
    """The score from which URLs are accepted so that both kinds are misjudged least, from counts by step and verdict.

    None unless both kinds occur. The threshold lies in the middle of the scores that separate them equally well.
    """
    totals = {kind: sum(n for (_, k), n in counts.items() if k == kind) for kind in ("allow", "block")}
    if not all(totals.values()):
        return None
    steps = sorted({step for step, _ in counts})
    missed, passed, errors = 0, totals["block"], []
    for step in [*steps, steps[-1] + 1]:
        errors.append((missed / totals["allow"] + passed / totals["block"], step))
        missed += counts.get((step, "allow"), 0)
        passed -= counts.get((step, "block"), 0)
    best = min(errors)[1]
    below = max((s for s in steps if s < best), default=best - 1) + 1
    return (below + best) / 2 / STEPS


def scored_urls(urls: DataFrame) -> DataFrame:
    """``key``, ``score`` for distinct ``urls`` (``key``, ``url``, ``verdict`` or null, ``calibrates``)."""
    learnt = F.when(~F.col("calibrates"), F.col("verdict"))
    runs = _runs(urls.withColumn("learnt", learnt), "learnt").groupBy("run").agg(
        F.count("*").alias("n"), *[F.count_if(F.coalesce(F.col("learnt") == v, F.lit(False))).alias(v) for v in ("allow", "block")])
    model = written(character_model(written(runs, "url-runs")), "url-model")
    total = model.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") >= COMMON_SHARE * total
    common, rare = model.where(is_common).drop("n"), model.where(~is_common).drop("n")
    # frequent runs are summed in place; only the others travel
    joined = _runs(urls, "key").join(F.broadcast(common), "run", "left")
    sums = joined.where("ratio IS NOT NULL").groupBy("key").agg(F.sum("ratio").alias("ratio"), F.count("*").alias("n"))
    others = joined.where("ratio IS NULL").select("key", "run").join(rare.hint("merge"), "run").groupBy("key").agg(
        F.sum("ratio").alias("ratio"), F.count("*").alias("n"))
    return sums.union(others).groupBy("key").agg((F.sum("ratio") / F.sum("n")).alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Every page judged by its URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``rule`` is the longest rule that fits, written as host and path, or null; ``verdict`` is
    ``allow`` or ``block``. ``score`` is how much an address resembles accepted ones more than
    rejected ones, for each character. Where no rule fits, the score decides; URLs without any
    character score 0. If the rules accept nothing or reject nothing, there is nothing to
    compare and all other URLs are allowed. One row for each input row.
    """
    pages = pages.select("page_id", "url", url_host().alias("host"), url_path().alias("path")).withColumn("decided", decided(rules))
    urls = pages.where("url IS NOT NULL").groupBy("url").agg(F.first("decided.verdict").alias("verdict"))
    # numbered once in written files, so every later read sees the same keys
    urls = written(urls.select("url", "verdict", F.monotonically_increasing_id().alias("key"),
                               (F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0).alias("calibrates")), "urls")
    scores = written(urls.join(scored_urls(urls), "key").select("url", "verdict", "calibrates", "score"), "url-scores")
    step = F.greatest(F.lit(-MOST_STEPS), F.least(F.lit(MOST_STEPS), F.floor(F.col("score") * STEPS))).alias("step")
    counts = scores.where("calibrates AND verdict IS NOT NULL").groupBy(step, "verdict").count().collect()
    least = best_threshold({(r["step"], r["verdict"]): r["count"] for r in counts})
    judged = F.lit("allow") if least is None else F.when(F.coalesce("score", F.lit(0.0)) >= least, "allow").otherwise("block")
    return pages.join(scores.select("url", "score").hint("merge"), "url", "left").select(
        "page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", judged).alias("verdict"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
