"""Judging URLs: fixed rules, then character language models of accepted and rejected URLs.

The models are Markov chains of variable order. A character's probability after a context is
its count there, smoothed by its probability after the context less its first character. A
URL's score is the difference of its log-likelihoods, per character, in the longest context
that the labelled URLs hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.expressions import let
from claimlake.session import new_workspace

ORDER = 4
SMOOTHING = 2.0
UNIT = 1e-6
HELD_OUT = 5  # of this many examples one calibrates the models instead of teaching them


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: tuple[Rule, ...] = RULES,
    accepted_share: float = 0.98,
) -> DataFrame:
    """(id, host, path, rule, score, verdict) per row of pages; verdict is `allow` or `block`.

    The longest rule decides whose host is the URL's or a parent of it and whose path starts
    the URL's. URLs that rules decide are the examples: four fifths teach the two models, and the
    rest, chosen by checksum, calibrate them. What the rule names isn't part of an example. Other URLs are blocked when they score lower than
    accepted_share of the accepted examples held out, and nearer to as many of the rejected ones. Without examples of either kind every other
    URL is allowed. A NULL URL or one without `://` has an empty host and path and no rule.
    Repeated URLs get equal verdicts; other columns are dropped.
    """
    after = F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), upper, lower).alias("host"),
        F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = [(F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path), r) for r in longest_first]
    parts = parts.withColumn("rule", F.coalesce(*(F.when(fit, F.lit(r.host + r.path)) for fit, r in fits), F.lit(None).cast("string")))
    allowed = F.col("rule").isin([r.host + r.path for r in rules if r.allow])

    # The models don't see what a rule looks at, or every URL that resembles no rule would be unlike the accepted ones.
    named = lambda size, other: F.coalesce(*(F.when(fit, F.lit(size(r))) for fit, r in fits), other)
    host_end = named(lambda r: len(r.host), F.length(F.regexp_extract("host", r"[^.]*$", 0)))
    path_start = named(lambda r: len(r.path), F.lit(1))
    rest = F.concat(F.left("host", F.length("host") - host_end), F.lit("/"), F.substring("path", path_start + 1, F.length("path")))
    masked = F.translate(rest, "123456789", "000000000")
    parts = parts.withColumns({"accepted": F.when(F.col("rule").isNotNull(), allowed), "masked": masked})
    spark = pages.sparkSession
    home = new_workspace(spark, "urls")
    urls = parts.groupBy("masked").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    urls.withColumn("url", F.monotonically_increasing_id()).write.parquet(f"{home}/urls")
    urls = spark.read.parquet(f"{home}/urls")
    held_out = F.crc32("masked") % HELD_OUT == 0
    scores = _scores(urls, character_model(urls.where(~held_out)), home)
    scored = parts.join(scores, "masked").withColumn("held_out", held_out).drop("masked").checkpoint()
    bound = lambda side, share, chosen: F.percentile_approx(F.when(side & chosen, F.col("score")), share, 10_000)
    either = lambda side, share: F.coalesce(bound(side, share, F.col("held_out")), bound(side, share, F.lit(True)))
    lowest, highest = scored.agg(either(F.col("accepted"), 1 - accepted_share), either(~F.col("accepted"), accepted_share)).first()
    limit = float("-inf") if None in (lowest, highest) else min(lowest, (lowest + highest) / 2)
    by_model = F.col("score") >= limit
    verdict = F.when(F.when(F.col("rule").isNotNull(), allowed).otherwise(by_model), "allow").otherwise("block")
    return scored.select(id_column, "host", "path", "rule", "score", verdict.alias("verdict"))


def _contexts(characters: Column, at: Column) -> list[Column]:
    """The text that ends at a position, with 0 to ORDER characters before it; shorter at the start."""
    return [F.array_join(F.slice(characters, F.greatest(at - k, F.lit(1)), F.least(at, F.lit(k + 1))), "") for k in range(ORDER + 1)]


def _at_each_place(url: str, found: Callable[[Column, Column], Column]) -> Column:
    return let(F.split(url, ""), lambda characters: F.transform(F.sequence(F.lit(1), F.size(characters)), lambda at: found(characters, at)))


def character_model(examples: DataFrame) -> DataFrame:
    """(text, ratio) per context and character of the examples (masked, yes, no), which count as often as yes and no say.

    ratio is the log of the character's probability in accepted URLs to that in rejected ones, in
    whole UNITs, so that sums don't depend on their order.
    """
    texts = F.explode(F.flatten(_at_each_place("masked", lambda characters, at: F.array(*_contexts(characters, at)))))
    texts = examples.where("yes + no > 0").select("yes", "no", texts.alias("text"))
    counts = texts.groupBy("text").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).checkpoint()
    levels = []
    below = None
    for k in range(ORDER + 1):
        level = counts.where(F.length("text") == k + 1).withColumn("context", F.substring("text", 1, k))
        if below is None:
            level = level.withColumns({"yes_below": F.lit(1 / 64), "no_below": F.lit(1 / 64)})
        else:
            level = level.withColumn("tail", F.expr("substring(text, 2)")).join(below, "tail", "left")
        in_context = Window.partitionBy("context")
        for side in ("yes", "no"):
            prior = SMOOTHING * F.coalesce(F.col(f"{side}_below"), F.lit(1 / 64))
            level = level.withColumn(f"{side}_share", (F.col(side) + prior) / (F.sum(side).over(in_context) + SMOOTHING))
        level = level.select("text", "yes_share", "no_share").checkpoint()
        below = level.select(F.col("text").alias("tail"), F.col("yes_share").alias("yes_below"), F.col("no_share").alias("no_below"))
        levels.append(level.select("text", F.round(F.log(F.col("yes_share") / F.col("no_share")) / UNIT).cast("long").alias("ratio")))
    return reduce(DataFrame.unionByName, levels)


def _scores(urls: DataFrame, model: DataFrame, home: str) -> DataFrame:
    """(masked, score) per row of urls (url, masked): the mean over all characters of the log ratio in the longest known context.

    Tables that are joined are written first, so that their sizes are known and frequent
    contexts can be dealt to several tasks.
    """
    spark = urls.sparkSession
    places = urls.select("url", F.explode(_at_each_place("masked", lambda characters, at: _contexts(characters, at)[ORDER])).alias("longest"))
    tails = F.transform(F.sequence(F.lit(1), F.greatest(F.length("longest"), F.lit(1))), lambda n: F.substring("longest", n, F.lit(ORDER + 1)))
    tails = places.select("longest").distinct().select("longest", F.explode(tails).alias("text"))
    known = tails.join(model, "text").groupBy("longest").agg(F.max_by("ratio", F.length("text")).alias("ratio"))
    known.write.parquet(f"{home}/known")
    totals = places.join(spark.read.parquet(f"{home}/known"), "longest").groupBy("url").agg(F.sum("ratio").alias("total"))
    score = F.coalesce("total", F.lit(0)) * UNIT / F.size(F.split("masked", ""))
    urls.join(totals, "url", "left").select("masked", score.alias("score")).write.parquet(f"{home}/scores")
    return spark.read.parquet(f"{home}/scores")
