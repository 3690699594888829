"""Filtering URLs by rules, and by what character patterns say where no rule decides.

Two smoothed Markov models of variable order, one of accepted and one of rejected
URLs, are compared character by character. Both live in one table of all
character runs. Each distinct run in the URLs is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.storage import saved

ORDER = 5
# Runs with at least this share of all places, 20,000 at most, are sent to every task when
# scores go back to their places; rarer ones are joined by shuffle, where none weighs much.
COMMON_SHARE = 1 / 20_000
# Weight of the next shorter context, in occurrences, and how many characters there may be.
SHORTER = 2.0
ALPHABET = 128
CALIBRATION_FOLDS = 5
URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains from a path on, such as ``com/`` or ``example.com/en/``."""

    place: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def run_at(at: Column, length: int, text: str = "text") -> Column:
    """The run of ``length`` characters that ends at place ``at``; NULL if the text begins later."""
    return F.when(at >= length, F.substring(F.col(text), at - (length - 1), F.lit(length)))


def run_model(urls: DataFrame) -> DataFrame:
    """A table ``run, ratio, shorter`` of all runs, learnt from ``text, accepted``.

    ``ratio`` compares how likely the run's last character follows the rest of
    it among accepted and among rejected URLs (log10). ``shorter`` is what a
    character adds that never followed this run: it is then judged by the next
    shorter context.
    """
    places = urls.select("text", "accepted", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
    runs = places.select("accepted", F.explode(F.array(*[run_at(F.col("at"), n) for n in range(1, ORDER + 1)])).alias("run"))
    counts = saved(
        runs.where("run is not null").groupBy("run").agg(F.sum(F.col("accepted").cast("long")).alias("good"), F.sum((~F.col("accepted")).cast("long")).alias("bad")),
        "url-runs",
    )
    size = F.length("run")
    total = counts.where(size == 1).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    good, bad = total["good"] or 0, total["bad"] or 0
    context, rest = F.expr("left(run, length(run) - 1)"), F.expr("substr(run, 2)")
    after = counts.where(size > 1).groupBy(context.alias("context")).agg(F.sum("good").alias("good_after"), F.sum("bad").alias("bad_after"))
    level = counts.where(size == 1).select("run", ((F.col("good") + 1) / (good + ALPHABET)).alias("p_good"), ((F.col("bad") + 1) / (bad + ALPHABET)).alias("p_bad"))
    levels = [level]
    for n in range(2, ORDER + 1):
        own = counts.where(size == n).withColumns({"context": context, "rest": rest}).join(after, "context")
        own = own.join(level.withColumnRenamed("run", "rest"), "rest")
        chance = lambda kind: ((F.col(kind) + SHORTER * F.col(f"p_{kind}")) / (F.col(f"{kind}_after") + SHORTER)).alias(f"p_{kind}")
        level = saved(own.select("run", chance("good"), chance("bad")), "url-level")
        levels.append(level)
    missed = F.log10((F.col("bad_after") + SHORTER) / (F.col("good_after") + SHORTER))
    table = reduce(DataFrame.union, levels).join(after, F.col("run") == F.col("context"), "left")
    return saved(table.select("run", F.log10(F.col("p_good") / F.col("p_bad")).alias("ratio"), missed.alias("shorter")), "url-model")


def run_ratios(ends: DataFrame, model: DataFrame) -> DataFrame:
    """``ends`` with ``ratio``: the models' log10 ratio for the last character of the run ``end``, after the rest of it."""
    at, size, ratio = F.length("end"), F.length("run"), F.lit(0.0)
    for n in range(1, ORDER + 1):
        here = model.where(size == n).select(F.col("run").alias(f"run{n}"), F.col("ratio").alias(f"ratio{n}"))
        ends = ends.join(F.broadcast(here) if n == 1 else here, run_at(at, n, "end") == F.col(f"run{n}"), "left")
        if n > 1:
            before = model.where((size == n - 1) & F.col("shorter").isNotNull()).select(F.col("run").alias(f"before{n}"), F.col("shorter").alias(f"shorter{n}"))
            ends = ends.join(F.broadcast(before) if n == 2 else before, run_at(at - 1, n - 1, "end") == F.col(f"before{n}"), "left")
            ratio = ratio + F.coalesce(f"shorter{n}", F.lit(0.0))
        ratio = F.coalesce(f"ratio{n}", ratio)
    return ends.withColumn("ratio", ratio)


def likelihood_ratios(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``: the mean over the characters of ``text`` of the models' log10 ratio; 0 for an empty one."""
    keyed = saved(urls.withColumn("row", F.monotonically_increasing_id()), "url-rows")
    at = F.col("at")
    places = keyed.where(F.length("text") > 0).select("row", "text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
    places = places.select("row", F.substring("text", F.greatest(at - (ORDER - 1), F.lit(1)), F.least(at, F.lit(ORDER))).alias("end"))
    ends = saved(run_ratios(places.groupBy("end").agg(F.count("*").alias("n")), model).select("end", "n", "ratio"), "url-ends")
    often = F.col("n") >= COMMON_SHARE * (ends.agg(F.sum("n")).first()[0] or 0)
    common, rare = F.broadcast(ends.where(often).select("end", "ratio")), ends.where(~often).select("end", "ratio")
    found = places.join(common, "end").union(places.join(common, "end", "left_anti").join(rare, "end"))
    means = found.groupBy("row").agg(F.avg("ratio").alias("score"))
    return keyed.join(means, "row", "left").select(*urls.columns, F.coalesce("score", F.lit(0.0)).alias("score"))


def best_cutoff(scored: DataFrame) -> float:
    """The score from which on URLs are allowed: where the shares of misjudged accepted and rejected ones add up to least.

    ``scored`` has ``score`` and ``accepted``. With one kind only, all other
    URLs are taken for that kind; with none, they are allowed.
    """
    step = F.round(F.col("score") * 1000).cast("long").alias("step")
    steps = scored.groupBy(step).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("step").collect()
    good, bad = sum(x["good"] for x in steps), sum(x["bad"] for x in steps)
    if not good or not bad:
        return float("inf") if bad else float("-inf")
    best, cutoff, missed, passed = 1.0, float("-inf"), 0, bad
    for x in steps:
        missed, passed = missed + x["good"], passed - x["bad"]
        if missed / good + passed / bad < best:
            best, cutoff = missed / good + passed / bad, (x["step"] + 0.5) / 1000
    return cutoff


def judged_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The longest rule that fits decides. URLs that a rule decides teach the
    models, a fifth of them the cutoff; these judge all others by host and path.
    A missing URL has an empty host and path and scores 0. Repeated rows count
    and are judged each.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda rule: -len(rule.place))
    fitting = F.coalesce(*[F.when(rule.fits(F.col("host"), F.col("path")), F.lit(rule.place)) for rule in ordered], F.lit(None).cast("string"))
    allowed = F.col("rule").isin([rule.place for rule in rules if rule.allow])
    urls = parts.withColumn("rule", fitting).withColumns({"accepted": allowed, "text": F.concat("host", "path")})
    taught = F.col("accepted").isNotNull() & (F.length("text") > 0)
    calibrates = F.crc32(F.col("text").cast("binary")) % CALIBRATION_FOLDS == 0
    model = run_model(urls.where(taught & ~calibrates).select("text", "accepted"))
    scored = saved(likelihood_ratios(urls, model), "url-scores")
    cutoff = best_cutoff(scored.where(taught & calibrates))
    allow = F.coalesce("accepted", F.col("score") >= cutoff)
    return scored.select("page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score")
