"""Judge URLs by host and path rules, and where none fits by two character language models.

One variable-order Markov model learns from URLs that the rules allow, one from those they
block. A URL's score is the mean log-likelihood difference of its characters; the least
score allowed is calibrated on labelled URLs that neither model has seen. Every step is a
DataFrame operation. Characters fold to an alphabet of 40, so the table of four-character
runs has a fixed bound however many URLs there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.sources.storage import stage

ORDER = 4
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, where the path starts with the rule's."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.pattern.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for NULL or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits; NULL where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    return tuple(F.coalesce(*(F.when(r.fits(host, path), F.lit(value(r))) for r in ordered), F.lit(None).cast("string"))
                 for value in (lambda r: r.pattern, lambda r: r.verdict))


def character_runs(url: Column) -> Column:
    """Every character with the three before it; digits count as one, rare characters as another."""
    folded = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), r"(?s)[^a-z0:/.?=&#%_\-]", "~")
    padded = F.concat(F.lit("^" * (ORDER - 1)), folded)
    runs = F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    return F.when(F.length(url) > 0, runs)


def run_scores(runs: DataFrame) -> DataFrame:
    """Log-likelihood difference of each run's last character after the others: ``run, score``.

    ``runs`` has ``run`` and its number of times in allowed and blocked URLs, ``n_allow`` and
    ``n_block``, 0 included. A model trusts a context by how often it saw it against how many
    different characters followed, and gives the rest to the context one character shorter
    (Witten-Bell smoothing).
    """
    last = F.substring("run", ORDER, 1)
    chance = {}
    for label in ("allow", "block"):
        n = F.col(f"n_{label}")
        estimate = F.lit(1 / 41)
        for size in range(ORDER):  # characters of context
            context = Window.partitionBy(F.substring("run", ORDER - size, size))
            gram = Window.partitionBy(F.substring("run", ORDER - size, size + 1))
            seen, kinds = F.sum(n).over(context), F.size(F.collect_set(F.when(n > 0, last)).over(context))
            estimate = F.when(seen > 0, (F.sum(n).over(gram) + kinds * estimate) / (seen + kinds)).otherwise(estimate)
        chance[label] = estimate
    return runs.select("run", (F.log(chance["allow"]) - F.log(chance["block"])).alias("score"))


def least_allowed(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, both kinds weighing the same.

    ``scored`` has ``score`` and ``verdict``. Without URLs of both kinds it is 0.
    """
    step = 0.01
    bins = scored.groupBy(F.floor(F.col("score") / step).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    # Mean log-likelihood differences span a few units, so there are some hundred bins.
    every, below = Window.partitionBy(), Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wrong = (F.try_divide(F.coalesce(F.sum("allow").over(below), F.lit(0)), F.sum("allow").over(every))
             + 1 - F.try_divide(F.coalesce(F.sum("block").over(below), F.lit(0)), F.sum("block").over(every)))
    best = (bins.select("bin", wrong.alias("wrong")).where("wrong IS NOT NULL")
            .orderBy("wrong", F.abs("bin"), "bin").first())
    return best["bin"] * step if best else 0.0


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Verdict on every page's URL: ``page_id, host, path, rule, verdict, score``.

    The longest rule that fits decides; else the language models do. ``score`` is NULL for
    a URL without characters, which is then judged as a score of 0. Returns one row per row
    of ``pages``.
    """
    url = F.coalesce("url", F.lit(""))
    rule, verdict = matching_rule(*host_and_path(F.col("url")), rules)
    urls = stage(pages.select(url.alias("url")).distinct().select(
        "url", verdict.alias("label"), (F.crc32("url") % 5 == 0).alias("calibrates")), "urls")
    runs = urls.select("url", "label", "calibrates", F.explode(character_runs(F.col("url"))).alias("run"))
    learns = ~F.col("calibrates")
    counts = runs.groupBy("run").agg(F.count_if(learns & (F.col("label") == "allow")).alias("n_allow"),
                                     F.count_if(learns & (F.col("label") == "block")).alias("n_block"))
    scores = stage(run_scores(stage(counts, "url-runs")), "url-run-scores")
    # At most 41**4 runs of four characters exist.
    scored = stage(runs.join(F.broadcast(scores), "run").groupBy("url").agg(
        F.avg("score").alias("score"), F.first("label").alias("verdict"), F.first("calibrates").alias("calibrates")),
        "url-scores")
    least = least_allowed(scored.where("calibrates AND verdict IS NOT NULL"))
    host, path = host_and_path(F.col("url"))
    out = (pages.select("page_id", url.alias("url"))
           .join(scored.select("url", "score"), "url", "left")
           .select("page_id", host.alias("host"), path.alias("path"), "score"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_score = F.when(F.coalesce("score", F.lit(0.0)) >= least, "allow").otherwise("block")
    return out.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_score).alias("verdict"), "score")
