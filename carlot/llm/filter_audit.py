"""What every filter removes, alone and behind the others, in any order.

Each document gets the set of filters it fails, as bits. Whatever order the filters run in, the
outcome follows from how many documents share each set, so texts are read once for all orders.

The duplicate filter needs the whole table: a document fails it if an equal text has a smaller
doc_id. Texts that occur once never leave their task: only hashes found twice are looked up, and
then the texts themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.host_quality import SPACE, let
from carlot.sources.storage import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filter that removes later copies of a text; the others look at one text at a time.
DUPLICATE = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure of each filter that needs one text only: short, monotonous, shouting, symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    return {"A": counts["n"] < 50, "B": 100 * counts["different"] < 65 * counts["n"],
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose text also occurs under a smaller doc_id: ``doc_id, text_hash, part``.

    ``texts`` has these columns and ``text``. A NULL doc_id is neither smaller nor larger.
    """
    hashes = texts.where("doc_id IS NOT NULL").groupBy("text_hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = hashes.where("first_id < last_id").select("text_hash", "first_id")
    copies = texts.join(repeated, "text_hash")
    first = copies.where("doc_id = first_id").select("text_hash", "text", "doc_id").distinct()
    a, b = copies.alias("a"), first.alias("b")
    earlier = ((F.col("a.text_hash") == F.col("b.text_hash")) & (F.col("a.text") == F.col("b.text"))
               & (F.col("b.doc_id") < F.col("a.doc_id")))
    return a.join(b, earlier, "left_semi").select("doc_id", "text_hash", "part")


def failed_filters(docs: DataFrame, filters: Callable[[Column], dict[str, Column]] = text_filters) -> DataFrame:
    """The filters that documents fail: ``part, doc_id, failed, documents``.

    ``failed`` has bit ``i`` set for the ``i``-th filter; the duplicate filter comes last.
    Rows that agree in source, doc_id and text are counted together.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_hash"))
    fails = list(filters(F.col("text")).values())
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    own = texts.select("doc_id", "text_hash", "part", bits.alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(texts).withColumns({"failed": F.lit(1 << len(fails)), "n": F.lit(0)})
    return own.unionByName(copies).groupBy("doc_id", "text_hash", "part").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("documents")).drop("text_hash")


def audit_filters(docs: DataFrame, labels: DataFrame,
                  filters: Callable[[Column], dict[str, Column]] = text_filters) -> DataFrame:
    """Effect of every filter at every place of every order, for each source of ``docs``.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``. Returns
    ``part, filter_order, step`` and counts of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing no
    other), ``good_lost`` and ``toxic_lost`` (removed ones of quality 1, and toxic ones) and
    ``shapley`` (removed by this filter, summed over all orders).

    A NULL text counts as empty and a NULL source as ''. A document with several labels has
    those of any of them. Without documents there is no row.
    """
    names = [*filters(F.col("text")), DUPLICATE]
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    n = F.col("documents")
    sets = (failed_filters(docs, filters).join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.sum(n).alias("n"), F.sum(n * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(n * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    # At most one row for each set of filters and source.
    parts = stage(sets, "failed-sets").groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    orders = ["".join(order) for order in permutations(names)]
    steps = (parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.array(*(F.lit(i + 1) for i in range(len(names)))))))
    bit = F.element_at(F.create_map(*(F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i))),
                       F.substring("filter_order", F.col("step"), F.lit(1)))
    earlier = F.aggregate(F.split(F.substring("filter_order", F.lit(1), F.col("step") - 1), ""), F.lit(0), lambda bits, name: (
        bits + sum((F.when(name == known, 1 << i).otherwise(0) for i, known in enumerate(names)), F.lit(0))))
    steps = steps.withColumns({"bit": bit, "earlier": earlier})

    def total(which: Callable[[Column], Column], count: Callable[[Column], Column] = lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", lambda s: which(s["failed"])), F.lit(0).cast("long"),
                           lambda sum_, s: sum_ + count(s))

    def fails(failed: Column) -> Column:
        return failed.bitwiseAND(F.col("bit")) != 0

    def gone(failed: Column) -> Column:
        return failed.bitwiseAND(F.col("earlier")) != 0

    def removed(failed: Column) -> Column:
        return fails(failed) & ~gone(failed)

    return steps.select(
        "part", "filter_order", "step",
        total(lambda f: ~fails(f) & ~gone(f)).alias("kept"), total(removed).alias("removed"),
        total(lambda f: fails(f) & gone(f)).alias("redundant"), total(lambda f: f == F.col("bit")).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"), total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        # Of the filters a document fails, each comes first in an equal share of the orders.
        total(fails, lambda s: s["n"] * (F.lit(len(orders)) / F.bit_count(s["failed"])).cast("long")).alias("shapley"))
