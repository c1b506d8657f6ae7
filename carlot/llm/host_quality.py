"""Quality rules judged by host: how often a host's documents fail decides how strictly they are held.

Every step is a DataFrame operation. A host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to them, so that a few documents cannot condemn or clear one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.sources.storage import stage

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5


@dataclass(frozen=True)
class HostRules:
    """Shares at which a document fails a rule, and how a host's record moves them.

    Hosts whose rate of failing documents lies more than ``deviations`` standard deviations of the
    fitted prior above the mean are held to the limits divided by ``leeway``, those as far below it to
    the limits times ``leeway``. All documents of a host that fails more often than ``rejected`` go.
    """

    symbols_per_word: float = 0.1
    repeated_lines: float = 1 / 3
    deviations: float = 1.0
    leeway: float = 2.0
    rejected: float = 0.7


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a run of five words found twice or more in the same array."""

    def covered(windows: Column) -> Column:
        places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(places, lambda p: F.filter(p, lambda x, i: (
            x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"]))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, none, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    def count(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - WINDOW)
        windows = F.transform(at, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
        return F.when(F.size(w) > WINDOW, let(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return let(words, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: ``doc_id, source, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words``. A NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    counts = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = docs.select("doc_id", "source", symbols.alias("n_symbols"), counts.alias("w"), line_counts.alias("l"))
    names = ("w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")
    return found.select("doc_id", "source", *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in names))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Prior failures and passes, from the mean and spread of the hosts' rates.

    Hosts count by their documents. The prior weighs as much as one document at least, and
    as a thousand at most, which is also its weight where the hosts do not differ.
    """
    rate = F.col("failures") / F.col("documents")
    total = F.sum("documents")
    row = hosts.agg((F.sum("failures") / total).alias("mean"),
                    (F.sum(rate * rate * F.col("documents")) / total).alias("square")).first()
    mean = row["mean"] or 0.0
    spread = (row["square"] or 0.0) - mean * mean
    weight = min(1000.0, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 1e-12 else 1000.0
    return mean * weight, (1 - mean) * weight


def exceeds(rules: HostRules, leeway: Column) -> Column:
    """Whether a document has too many symbols or repeated lines, with its limits times ``leeway``."""
    return ((F.col("n_symbols") > rules.symbols_per_word * leeway * F.col("n_words"))
            | (F.col("n_dup_lines") > rules.repeated_lines * leeway * F.col("n_lines")))


def judge_documents(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """Which documents to keep, from columns ``doc_id``, ``text`` and ``source`` (the host).

    Returns one row per row of ``docs``: the counts of :func:`text_statistics` with
    ``base_failed``, ``rule_failed``, ``host_rate``, ``leeway`` and ``kept``. A document fails at the
    base with under ten words or over a fifth of its words in repeated runs, and then always goes.
    Documents with no source form one host. Where hosts do not differ, all have a leeway of 1.
    """
    counted = text_statistics(docs)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = base | exceeds(rules, F.lit(1.0))
    judged = stage(counted.withColumn("base_failed", base).withColumn("rule_failed", failed), "judged")
    hosts = judged.groupBy("source").agg(F.count("*").alias("documents"),
                                         F.sum(F.col("rule_failed").cast("long")).alias("failures"))
    failures, passes = beta_prior(hosts)
    weight = failures + passes
    mean = failures / weight
    margin = rules.deviations * sqrt(mean * (1 - mean) / (weight + 1))
    rate = (F.col("failures") + failures) / (F.col("documents") + weight)
    leeway = F.when(rate > mean + margin, 1 / rules.leeway).when(rate < mean - margin, rules.leeway).otherwise(1.0)
    hosts = hosts.select(F.col("source").alias("host"), rate.alias("host_rate"), leeway.alias("leeway"))
    kept = ~F.col("base_failed") & (F.col("host_rate") <= rules.rejected) & ~exceeds(rules, F.col("leeway"))
    return judged.join(hosts, F.col("source").eqNullSafe(F.col("host"))).drop("host").withColumn("kept", kept)
