"""Prepare a training corpus: documents in, token files out, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written and
read again as the next one's documents. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.decontaminate import find_items
from carlot.llm.jobs import digest_tokens, read_table
from carlot.llm.language import UNKNOWN, identify, learn_profiles
from carlot.llm.mixing import mix_documents
from carlot.llm.near_dedup import near_duplicates
from carlot.sources.storage import stage

# Texts that resemble no language more than this are not prose: clean ones score above 0.35.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no known language: no letters, or unlike every profile."""
    found = docs.select(F.struct(*docs.columns).alias("document"), identify("text", learn_profiles(docs)).alias("found"))
    known = (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("document.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as one column, beside the keys that the operators return: doc_id and the text's hash."""
    return docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key")).alias("docs")


def _same(keys: str) -> Column:
    """Whether documents have the keys of a table of that alias."""
    return F.col("docs.doc_id").eqNullSafe(F.col(f"{keys}.doc_id")) & (F.col("docs.text_key") == F.col(f"{keys}.text_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group, once."""
    kept = near_duplicates(docs).where("kept").select("doc_id", "text_key").distinct().alias("kept")
    found = _keyed(docs).join(kept, _same("kept")).select("docs.*").dropDuplicates(["doc_id", "text_key"])
    return found.select("document.*")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = find_items(docs, read_table(spark, source_dir, "benchmark")).select("doc_id", "text_key").alias("items")
    return _keyed(docs).join(items, _same("items"), "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring the sources to their target shares."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files and return each document's place and checksum in them."""
    return digest_tokens(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``source_dir``; returns the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name)
    return docs
