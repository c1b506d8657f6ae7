"""The preparation of a corpus from documents to token files, and odd input of its operators."""

from __future__ import annotations

import random
import tracemalloc
from itertools import islice, product
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from carlot.llm.jobs import tokenizer_path
from carlot.llm.mixing import cut_text, cut_texts, mix_plan
from carlot.llm.token_files import WordEncoder
from carlot.llm.url_filter import UrlRule, judge_urls

PROSE = ("the old house by the river was sold to a family from the city who wanted to live near the water and "
         "grow their own food in the garden behind the barn while the children went to the small school").split()


def made_up_prose(i: int) -> str:
    """English-looking text that differs from page to page."""
    return " ".join(random.Random(i).choices(PROSE, k=90))


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    item = "which river runs past the red castle and what did the last king build beside its northern gate in spring"
    rows = [(i, made_up_prose(i), "en", f"s{i % 3}") for i in range(30)]
    rows += [(100, rows[4][1], "en", "s1"), (100, rows[4][1], "en", "s1"), (101, made_up_prose(70) + " " + item, "en", "s0"),
             (102, "12 34 ## 56", None, "s0"), (103, None, "en", None), (104, "", None, None)]
    # Columns with names that the stages use themselves.
    docs = spark.createDataFrame([(*r, 1, "a", "b", "c", "d") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _id string, "
                                 "_key string, pieces string, document string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        if name == "benchmark":
            assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r.doc_id for r in tokens} <= set(range(30)) and len(tokens) > 20
    assert all(b.start == a.start + a.n_tokens for a, b in zip(tokens, tokens[1:]))


def test_equal_rows_without_words_stay_apart_in_the_mix(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "", "a"), (2, "", "a"), (3, "one two three", "a")],
                                 "doc_id long, text string, source string")
    assert mix_plan(docs).groupBy("doc_id").count().orderBy("doc_id").collect() == [(1, 2), (2, 2), (3, 1)]


def test_urls_with_one_verdict_only_and_without_text(spark):
    urls = [(i, f"http://www.good.org/page/{i}") for i in range(40)] + [(90, None), (91, ""), (92, "http://else.com/x"), (92, "http://else.com/x")]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), [UrlRule("allow", "good.org/")])
    found = {r.page_id: r for r in found.collect()}
    assert len(found) == 43 and found[90].score is None and found[91].score is None
    assert found[90].host == "" and found[90].verdict == "allow" and found[1].rule == "good.org/"


def test_url_models_tell_unknown_hosts_apart(spark):
    urls = [(i, f"http://news{i}.org/articles/science/{i}") for i in range(60)]
    urls += [(100 + i, f"http://x{i}.net/casino-bonus-win/{i}") for i in range(60)]
    urls += [(200, "http://news7.com/articles/science/7"), (201, "http://x7.com/casino-bonus-win/7")]
    found = judge_urls(spark.createDataFrame(urls, "page_id long, url string"), [UrlRule("allow", "org/"), UrlRule("block", "net/")])
    scores = {r.page_id: r.score for r in found.where(F.col("page_id") >= 200).collect()}
    assert scores[200] > 0.5 and scores[201] < -0.5


def test_cutting_many_texts_holds_few_of_them_at_once():
    text = " ".join(made_up_prose(i) for i in range(5))
    pieces = [{"start": 64 * k, "length": 64, "times": 1 + k % 2} for k in range(6)]
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "times": pa.int64()}))
    columns = pa.array([text] * 3_000), pa.array([pieces] * 3_000, kind), pa.array([1, 2, 2] * 1_000)
    tracemalloc.start()
    found = cut_texts(*columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    plain = [(p["start"], p["length"], p["times"]) for p in pieces]
    assert found.to_pylist() == [cut_text(text, plain, n) for n in (1, 2, 2)] * 1_000
    assert peak < 0.5 * 3_000 * len(text)
    assert cut_texts(*(column[:0] for column in columns)).to_pylist() == []


def test_encoder_forgets_words_before_they_fill_a_worker():
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    # Made-up words for the test, more than a worker should remember.
    words = " ".join(map("".join, islice(product(ascii_lowercase, repeat=5), 850_000)))
    encoder.encode([words.encode()], 2)
    text = f"Common words, {words[:60]} and {words[-60:]}"
    ids, lengths = encoder.encode([text.encode()], 2)
    assert len(encoder.known) < 500_000
    assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2] and lengths.tolist() == [len(ids)]
