"""Filtering URLs by rules, and by a character language model beyond them.

Rules name a host and the start of a path and allow or block what lies under them.
The URLs that a rule decides are examples.  From most of them two character models
learn: one of accepted and one of rejected URLs.  A URL that no rule fits is judged
by the difference of its log-likelihoods under the two, per character, against a
threshold calibrated on the examples that the models have not seen.

Both models are of variable order: the estimate for a character after a context is
smoothed with the estimate after the context without its first character, down to
single characters.  Everything runs as DataFrame operations.  The models stay
tables; URLs are scored through their distinct character sequences, so frequent
ones cost one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
ORDER = 5
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 4.0
#: The probability of a character never seen.
UNSEEN = 1.0 / 1024
SCORE_STEP = 0.01
#: One example in this many is kept from the models, to calibrate the threshold.
HELD_OUT = 5


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII
    letters lower-cased; empty for a null or a URL without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's host or a parent domain of it and
    whose path starts the URL's path; null if none fits."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def _sequences(urls: DataFrame) -> DataFrame:
    """Every character of ``text`` with the characters before it: ``gram``, one
    row per position.  The start is marked, so contexts have full length."""
    marked = F.concat(F.lit("\u0002" * (ORDER - 1)), F.col("text"), F.lit("\u0003"))
    grams = F.regexp_extract_all(marked, F.lit("(?s)(?=(.{%d}))" % ORDER), F.lit(1))
    return urls.select("*", F.explode(grams).alias("gram"))


def _model(examples: DataFrame) -> list[DataFrame]:
    """Counts of accepted and rejected examples for each order: how often a
    sequence occurs, and how often its context does."""
    whole = _sequences(examples).groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    ).checkpoint()
    orders = []
    for n in range(1, ORDER + 1):
        counts = whole.groupBy(F.right("gram", F.lit(n)).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = counts.groupBy(F.expr(f"left(gram, {n - 1})").alias("context")).agg(F.sum("good").alias("good_all"), F.sum("bad").alias("bad_all"))
        orders.append((counts, context))
    return orders


def _ratios(grams: DataFrame, orders: list) -> DataFrame:
    """The log-likelihood ratio of each distinct sequence."""
    scored = grams.withColumns({"p_good": F.lit(UNSEEN), "p_bad": F.lit(UNSEEN)})
    for n, (counts, context) in enumerate(orders, 1):
        scored = (
            scored.withColumn("end", F.right("gram", F.lit(n))).withColumn("context", F.expr(f"left(end, {n - 1})"))
            .join(counts.withColumnRenamed("gram", "end"), "end", "left").join(context, "context", "left")
        )
        new = {
            f"p_{side}": (F.coalesce(side, F.lit(0)) + SMOOTHING * F.col(f"p_{side}")) / (F.coalesce(f"{side}_all", F.lit(0)) + SMOOTHING)
            for side in ("good", "bad")
        }
        scored = scored.select("gram", *[c.alias(k) for k, c in new.items()])
    return scored.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that splits accepted from rejected examples with the least error,
    both kinds weighing the same; in the middle if several do.

    Examples that were held out decide, if there are any of both kinds, else all."""
    accepted, unseen = F.col("accepted"), F.col("held_out")
    counted = scored.where("accepted is not null").groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.count_if(accepted & unseen), F.count_if(~accepted & unseen), F.count_if(accepted), F.count_if(~accepted)
    ).orderBy("step").collect()
    steps = [(step, good, bad) for step, good, bad, _, _ in counted if good or bad]
    if not any(good for _, good, _ in steps) or not any(bad for _, _, bad in steps):
        steps = [(step, good, bad) for step, _, _, good, bad in counted]
    all_good, all_bad = sum(good for _, good, _ in steps), sum(bad for _, _, bad in steps)
    if not all_good or not all_bad:
        return float("-inf") if all_good or not all_bad else float("inf")
    best, below_good, below_bad = [], 0, 0
    for (step, good, bad), (after, _, _) in zip(steps, steps[1:]):
        below_good, below_bad = below_good + good, below_bad + bad
        best.append((below_good / all_good + 1 - below_bad / all_bad, (step + 1 + after) / 2 * SCORE_STEP))
    least = min((e for e, _ in best), default=1.0)
    cuts = [cut for e, cut in best if e == least]
    return cuts[len(cuts) // 2] if cuts else 0.0


def judge_urls(urls: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge URLs (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``score``
    and ``verdict``, ``allow`` or ``block``.

    ``score`` is the difference of log-likelihoods per character, over host and
    path; positive looks more like the accepted examples.  If the rules decide no
    URL at all, or only accept, the others are allowed; if they only reject,
    blocked.  A null URL has an empty host and path and is judged like any other.
    """
    shared_root(urls.sparkSession)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = urls.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    # Equal host and path get equal scores, so each is scored once.
    texts = judged.groupBy("host", "path", "rule").count().select(F.concat("host", "path").alias("text"), allowed.alias("accepted"), "host", "path")
    texts = texts.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0).checkpoint()
    orders = _model(texts.where("accepted is not null and not held_out"))
    grams = _sequences(texts)
    ratios = _ratios(grams.select("gram").distinct(), orders)
    scores = grams.join(ratios, "gram").groupBy("host", "path").agg(
        F.first("accepted").alias("accepted"), F.first("held_out").alias("held_out"), F.avg("ratio").alias("score")
    ).checkpoint()
    limit = _threshold(scores)
    verdict = F.when(F.coalesce(allowed, F.col("score") >= limit), "allow").otherwise("block")
    return judged.join(scores.drop("accepted", "held_out"), ["host", "path"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the standing rules."""
    return judge_urls(read_corpus(spark, corpus_dir, "pages"))
