"""Corpus jobs: each takes ``(spark, source_dir)``, reads whole tables there and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.clustering import cluster_vectors
from carlot.llm.decontaminate import find_items
from carlot.llm.filter_audit import audit_filters
from carlot.llm.host_quality import judge_documents
from carlot.llm.language import identify, learn_profiles
from carlot.llm.licenses import scan_licenses
from carlot.llm.line_dedup import repeated_lines
from carlot.llm.mixing import mix_plan
from carlot.llm.near_dedup import near_duplicates
from carlot.llm.token_files import new_token_folder, read_token_files, write_token_files
from carlot.llm.toxicity import learn_toxicity, toxicity
from carlot.llm.url_filter import UrlRule, judge_urls
from carlot.sources.storage import stage

# Token that closes every document.
END_ID = 2
URL_RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"),
             UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    plan = mix_plan(read_table(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def judge_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it stays by its own and its source's record."""
    return judge_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule_failed", "host_rate", "leeway")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by runs of four words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4, percent=80).drop("text_key")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept from learning so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, source_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def digest_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files, read them back and return each document's place and checksum."""
    path = new_token_folder(spark)
    write_token_files(docs, path, tokenizer_path(), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files of the whole corpus."""
    return digest_tokens(spark, read_table(spark, source_dir, "documents"))


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def find_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or reworded."""
    return find_items(read_table(spark, source_dir, "documents"),
                      read_table(spark, source_dir, "benchmark")).drop("text_key")


def find_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, but for one word at most."""
    return repeated_lines(read_table(spark, source_dir, "documents")).drop("text_key")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def audit_quality_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes, per source, at every place of every order."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread of its cluster and of all clusters."""
    found, centroids = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    found = stage(found, "clustered")
    clusters = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    clusters = clusters.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    clusters = clusters.join(centroids.select("cluster", digest), "cluster")
    return found.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                  "centroid_sha256")


def kept_from_labels(doc_id: Column) -> Column:
    """A fifth of the documents, whose toxicity labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = learn_toxicity(docs, labels.where(~kept_from_labels(F.col("doc_id"))))
    scored = docs.select("doc_id", kept_from_labels(F.col("doc_id")).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
