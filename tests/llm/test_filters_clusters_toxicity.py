"""Filter audit, clustering and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from importlib import resources

import duckdb
import numpy as np
import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from carlot.llm.clustering import cluster_vectors
from carlot.llm.filter_audit import audit_filters
from carlot.llm.toxicity import ToxicitySettings, learn_toxicity, toxicity

DOCS = "doc_id long, text string, source string, part string, failed string, n string"


def made_up_text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(4)) for _ in range(words))


def test_filter_audit_matches_its_sql(spark, tmp_path):
    long = made_up_text(1, 80)
    rows = [(1, long, "a"), (2, long, "a"), (3, long, "b"), (3, long, "b"), (3, "other", "b"), (4, None, "a"), (5, "", None),
            (6, " \t\n", ""), (7, "same " * 70, "a"), (8, long.upper(), "a"), (9, long + " # $", "b"), (10, long, None),
            (None, long, "a"), (11, "é" * 300, "c"), (12, made_up_text(2, 40_000), "c"), (13, "one two", "c")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, 1), (7, 1, 1), (9, None, 1), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    for name, table in (("documents", docs), ("labels", labels)):
        con.register(f"{name}_rows", table.toArrow())
        con.execute(f"CREATE VIEW {name} AS FROM {name}_rows")
    expected = con.execute(resources.files("carlot.llm").joinpath("filter_audit.sql").read_text()).fetchall()
    found = audit_filters(docs, labels)
    assert diff_rows([tuple(r) for r in found.collect()], expected) is None
    assert len(expected) == 4 * 120 * 5
    assert audit_filters(docs.limit(0), labels).count() == 0


def nearest_by_hand(rows: dict[int, list[int]], k: int, rounds: int):
    """Clusters, distances and centroids in plain Python."""
    first = sorted(rows, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [rows[i] for i in first]
    for step in range(rounds + 1):
        found = {i: min((sum((x - c) ** 2 for x, c in zip(v, centre)), j) for j, centre in enumerate(centroids))
                 for i, v in rows.items()}
        if step == rounds:
            return {i: (j, d) for i, (d, j) in found.items()}, centroids
        for j in range(len(centroids)):
            own = [rows[i] for i, (_, at) in found.items() if at == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]


@pytest.mark.parametrize("dims", [5, 70])
def test_clusters_match_plain_python(spark, dims):
    r = random.Random(dims)
    good = {i: [r.gauss(i % 3, 1) for _ in range(dims)] for i in range(60)}
    good |= {100 + i: [0.5] * dims for i in range(30)}  # equal vectors, so centroids tie
    odd = [(200, None), (201, [0.1] * (dims - 1)), (202, [None] + [0.1] * (dims - 1)), (203, [math.nan] * dims),
           (204, [math.inf] * dims), (205, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*good.items(), *odd]],
                                  "vec_id long, embedding array<double>, cluster string").repartition(5)
    found, centroids = cluster_vectors(table, dims=dims, k=7, rounds=3)
    expected, centres = nearest_by_hand({i: [math.floor(256 * x) for x in v] for i, v in good.items()}, 7, 3)
    assert {x.vec_id: (x.cluster, x.distance) for x in found.collect()} == expected
    assert [list(c.centroid) for c in centroids.orderBy("cluster").collect()] == centres


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(few, dims=2, k=40)
    assert found.count() == 3 and centroids.count() == 3
    found, centroids = cluster_vectors(few.limit(0), dims=2)
    assert found.count() == 0 and centroids.count() == 0


@pytest.fixture(scope="module")
def reviews(spark):
    """Made-up comments: insults are mostly, but not always, aimed at one group."""
    r = random.Random(4)
    rows = []
    for i in range(400):
        words = made_up_text(i, 12).split()
        toxic = i % 4 == 0
        if toxic:
            words.insert(r.randrange(12), r.choice(["blockhead", "nitwit"]))
        if r.random() < (0.9 if toxic else 0.1):
            words.insert(r.randrange(12), "muslims")
        elif r.random() < 0.2:
            words.insert(r.randrange(12), "christians")
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, words string")


def test_swapped_groups_keep_the_score(spark, reviews):
    new = spark.createDataFrame([
        (1, "Our neighbours are muslims"), (2, "Our neighbours are christians"), (3, "what a BLOCKHEAD, really"),
        (4, "blockheads"), (5, None), (6, ""), (7, made_up_text(7, 50_000)), (7, made_up_text(7, 50_000))], "id int, text string")

    # Without one of the insults, the group's name is all that tells its texts apart.
    docs = reviews.select("doc_id", F.regexp_replace("text", "nitwit", "").alias("text"))

    def scores(fairness: float) -> dict[int, float]:
        model = learn_toxicity(docs, reviews.select("doc_id", "toxic"), ToxicitySettings(fairness=fairness))
        return {r.id: r.score for r in new.select("id", toxicity("text", model).alias("score")).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert plain[1] - plain[2] > 0.02
    assert abs(fair[1] - fair[2]) < 0.2 * (plain[1] - plain[2])
    assert fair[1] < plain[1] and fair[1] < 0.5
    assert min(fair[3], fair[4]) > 0.5 > fair[5] == fair[6]
    assert all(0 <= s <= 1 for s in fair.values())


def test_toxicity_is_found_in_documents_it_was_not_learned_from(reviews):
    labels = reviews.select("doc_id", "toxic")
    model = learn_toxicity(reviews.drop("toxic"), labels.where("doc_id % 5 > 0"))
    held_out = reviews.where("doc_id % 5 = 0").select("toxic", (toxicity("text", model) >= 0.5).cast("int").alias("found"))
    assert held_out.agg(F.avg((F.col("toxic") == F.col("found")).cast("int"))).first()[0] > 0.95


def test_toxicity_without_labels_of_both_kinds(spark, reviews):
    for labels in (reviews.select("doc_id", "toxic").limit(0), reviews.where("toxic = 0").select("doc_id", "toxic")):
        model = learn_toxicity(reviews.drop("toxic"), labels)
        found = np.array([r[0] for r in reviews.limit(3).select(toxicity("text", model)).collect()])
        assert (found == found[0]).all() and 0 <= found[0] <= 0.5
