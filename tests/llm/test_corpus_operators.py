"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlot.llm import jobs, simple8b
from carlot.llm.chat_tools import link_tool_calls
from carlot.llm.components import connected_components
from carlot.llm.decontaminate import common_subsequence, find_items
from carlot.llm.host_quality import judge_documents
from carlot.llm.language import UNKNOWN, identify, learn_profiles
from carlot.llm.licenses import patience_align, scan_licenses
from carlot.llm.line_dedup import repeated_lines
from carlot.llm.mixing import MixSettings, mix_documents, mix_plan, permuted, share_by_weight
from carlot.llm.near_dedup import near_duplicates, with_keys
from carlot.llm.token_files import new_token_folder, read_token_files, write_token_files
from carlot.llm.url_filter import UrlRule, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, size string"


def some_words(seed: int, n: int) -> list[str]:
    """Made-up words, a third of them common."""
    r = random.Random(seed)
    return [r.choice("the of and to in is".split()) if r.random() < 0.3
            else "".join(r.choice("abcdefgh") for _ in range(r.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows beside copies and near copies; two extra columns have names that results use."""
    base = some_words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    rows = [(1, " ".join(base), "en", "a"), (2, " ".join(near), "en", "a"), (3, " ".join(base).upper(), "en", None),
            (4, None, None, "b"), (5, "", "en", "b"), (6, " \t\n", "en", "b"), (7, "one two", "en", "b"),
            (8, "One Two", "en", "b"), (None, "no id here at all", None, "c"), (9, "12 34 ###", "de", "c"),
            (10, " ".join(some_words(5, 30_000)), "en", "a"), (7, "one two", "en", "b")]
    rows += [(20 + i, " ".join(some_words(20 + i, 90)), "en", "abc"[i % 3]) for i in range(20)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, no_docs):
    found = near_duplicates(docs, words=4).collect()
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations([i for i in sets if i is not None], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert len(found) == docs.count()
    assert all(r.component_id == group[r.doc_id] and r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert near_duplicates(no_docs).count() == 0


def test_large_node_is_dealt_out_and_stays_connected(spark):
    base = some_words(3, 300)
    rows = [(0, " ".join(base))] + [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(1, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.component_id == 0 for r in near_duplicates(docs, words=4, node_rows=40).collect())


def pages_in_pairs(n: int, shared: int, own: int, changed: int = 1) -> list[tuple[int, str]]:
    """Made-up pages that share a passage; pages 2i and 2i + 1 differ in ``changed`` words only."""
    passage = some_words(4, shared)
    rows = []
    for i in range(n):
        words = some_words(1000 + i, own)
        near = ["new" if k % 7 == 3 and k < 7 * changed else w for k, w in enumerate(words)]
        rows += [(2 * i, " ".join(passage + words)), (2 * i + 1, " ".join(passage + near))]
    return rows


def test_pairs_in_a_crowd_meet_whatever_the_node_size(spark):
    docs = spark.createDataFrame(pages_in_pairs(200, 120, 60), "doc_id long, text string")
    found = near_duplicates(docs, words=4, node_rows=30).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_pages_of_one_template_are_grouped_by_their_own_words(spark):
    docs = spark.createDataFrame(pages_in_pairs(400, 200, 44, changed=5), "doc_id long, text string")
    assert all(r.component_id == r.doc_id // 2 * 2 for r in near_duplicates(docs, words=4).collect())


def test_only_texts_to_compare_are_joined(spark):
    texts = spark.range(20_000).select("id", F.xxhash64("id").alias("_key"))
    keys = texts.where("id % 100 = 0").select(F.col("_key").alias("text_key"))
    found = {r["id"] for r in with_keys(texts, keys).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 250
    assert with_keys(texts, keys.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long")))
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_targets_share_what_exceeds_three_times_a_source():
    assert share_by_weight([10, 100, 100], [1, 1, 1], 3) == [30, 90, 90]
    assert share_by_weight([0, 5], [1, 2], 3) == [0, 5]
    assert sorted(permuted(np.arange(77), 77, 3)) == list(range(77))


def test_mix_takes_what_it_plans(docs, no_docs):
    settings = MixSettings(block_words=16, shard_slots=50)
    plan = mix_plan(docs, settings).collect()
    assert len(plan) == docs.count() and all(r.taken <= 3 * r["size"] for r in plan)
    texts = mix_documents(docs, settings)
    assert texts.columns == docs.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(r.taken for r in plan)
    assert sorted(map(str, plan)) == sorted(map(str, mix_plan(docs.repartition(7), settings).collect()))
    assert mix_plan(no_docs).count() == 0


@pytest.mark.parametrize("high", [1, 2, 3000, 32768, 49408, 2**32])
def test_packed_ids_round_trip(high):
    for n in (0, 1, 255, 256, 257, 3000):
        ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
        assert (simple8b.decode(*simple8b.encode(ids), n) == ids).all()


def test_token_files_match_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = new_token_folder(spark)
    write_token_files(docs, path, jobs.tokenizer_path(), 2)
    found = read_token_files(spark, path).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(jobs.tokenizer_path()), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    for r in found:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_languages_on_held_out_documents(spark, data_root, docs):
    corpus = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    profiles = learn_profiles(corpus.where("doc_id % 2 = 0"))
    found = corpus.where("doc_id % 2 = 1").select("lang", identify("text", profiles).lang.alias("found"))
    assert found.agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r.found for r in docs.select("doc_id", identify("text", profiles).alias("found")).collect()}
    assert all(tuple(odd[i]) == (UNKNOWN, 0.0) for i in (4, 5, 6, 9)) and 0 < odd[10].score <= 1


def test_host_quality_of_odd_rows(docs, no_docs):
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert found[4].n_words == found[5].n_words == 0 and found[10].n_words == 30_000
    assert not found[7].kept and found[25].kept
    assert judge_documents(no_docs).count() == 0


def test_host_record_moves_the_limits(spark):
    """The texts are made up: a quarter of one host's documents fail, half of the other's, none of the third's."""
    def page(i: int, symbols: int) -> str:
        return " ".join(some_words(i, 100) + ["#"] * symbols)

    rows = [(1000 * h + i, page(i, 60 if i % 100 < share else 0), "abc"[h]) for h, share in enumerate((25, 50, 0)) for i in range(200)]
    rows += [(9000 + h, page(7, 8), "abc"[h]) for h in range(3)] + [(9010 + h, page(8, 18), "abc"[h]) for h in range(3)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len({found[i][2:7] for i in (9000, 9001, 9002)}) == 1
    assert [found[i].kept for i in (9000, 9001, 9002)] == [True, False, True]
    assert [found[i].kept for i in (9010, 9011, 9012)] == [False, False, True]
    assert all(found[i].kept for i in found if found[i].n_symbols == 0)


def test_text_counts_match_brute_force(spark):
    r = random.Random(8)
    texts = ["".join(r.choice(["a", "b", "c", " ", " ", "\n", "#", "|", "\u00a0", "é"]) for _ in range(r.choice([0, 5, 60, 300])))
             for _ in range(150)]
    found = judge_documents(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                                  "doc_id int, text string, source string")).collect()
    for row in found:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_repeated_windows_count_their_words(spark):
    rows = spark.createDataFrame([(1, "a b c d e x a b c d e f", "s"), (2, "a a a a a a a", "s")], "doc_id int, text string, source string")
    assert {r.doc_id: r.n_repeat_words for r in judge_documents(rows).collect()} == {1: 10, 2: 7}


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1", "https://net/x?y", "http://net", "http://x.org/fr/#a", "no host", None, "", "x://b.com"]
    rules = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("allow", "org/fr/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, rules).collect()}
    assert found == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("net", "/x", "net/"), 2: ("net", "", None),
                     3: ("x.org", "/fr/", "org/fr/"), 4: ("", "", None), 5: ("", "", None), 6: ("", "", None), 7: ("b.com", "", None)}


def test_benchmark_items_copied_and_reworded(spark):
    items = [(i, " ".join(some_words(100 + i, 40)) + ". answer word") for i in range(12)] + [(99, None), (98, " ")]
    words = items[3][1].split()
    reworded = " ".join(w if i % 5 else "other" for i, w in enumerate(words[:-2])) + " answer word"
    filler = " ".join(some_words(7, 200))
    docs = [(1, f"{filler} {items[0][1]} {filler}"), (2, f"{filler} {reworded}"), (3, filler), (4, None), (5, "")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 3)}
    assert common_subsequence(np.array([1, 2, 3, 4]), np.array([9, 1, 3, 9, 4])) == 3


def test_benchmark_item_behind_a_nearer_window(spark):
    """The texts are made up: the item's words in another order, and far from them the item with words changed."""
    item = some_words(300, 40)
    mixed = random.Random(1).sample(item, len(item))
    changed = " ".join(w if i % 6 else f"other{i}" for i, w in enumerate(item))
    text = f"{' '.join(mixed)} {' '.join(some_words(8, 300))} {changed}"
    docs = [(1, text), (2, " ".join(mixed)), *((i, " ".join(some_words(i, 200))) for i in range(3, 9))]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(1, " ".join(item)), (2, " ".join(some_words(301, 40)))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1)]


def test_short_lines_that_repeat(spark):
    texts = ["All rights reserved.\n\nTop", "x\nAll  rights reserved.", "All rights deserved.", "Top"]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.line_no, r.edits, r.first_doc_id, r.first_line_no) for r in found.collect()} == {(1, 1, 0, 0, 0), (3, 0, 0, 0, 2)}


def test_repeated_lines(spark, no_docs):
    line = "one two three four five six seven eight nine".split()
    texts = [" ".join(line), "short line\n" + "  ".join(line), " ".join(line[:4] + ["x"] + line[5:]),
             " ".join(line[1:]), " ".join(["y", *line[1:-1], "z"]), None]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id, r.line_no, r.edits, r.first_doc_id) for r in found.collect()} == {(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 1, 0)}
    assert repeated_lines(no_docs).count() == 0


def test_licences(spark):
    text = "Foo bar. Released under the MIT License. Released under the MIT License.\nLicensed  under the Apache\nLicense, version 2.0!"
    found = scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "the license of this work"), (None, "")], "doc_id long, text string"))
    assert [(r.doc_id, r.license) for r in found.orderBy("start").collect()] == [(1, "MIT"), (1, "MIT"), (1, "Apache-2.0")]
    assert patience_align("a b c d".split(), "x b y d".split()) == [(1, 1), (3, 3)]


STATEMENTS = {
    "MIT": "Licensed under the MIT License.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
               "option) any later version.",
    "GPL-2.0": "Distributed under the GNU General Public License, version 2",
    "LGPL-3.0": "available under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL "
               "was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "released under the ISC license",
    "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
    "CC-BY-SA-4.0": "This page is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


def test_usual_statements_name_their_licence(spark):
    filler = " ".join(some_words(3, 5_000))
    plain = ["The software is free of charge, and any person may use it under the terms of our shop.",
             "She was released under a general amnesty; the license of the driver expired.", filler]
    texts = [f"{filler} {t}\n{filler}" for t in STATEMENTS.values()] + plain
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(STATEMENTS))


def test_tool_calls(spark):
    """Calls, results and tools are made up for the test."""
    calls = [(1, 1, "a", "t", '{"b": 1, "a": "x"}', []), (1, 3, "b", "t", '{"a": 5}', ["a"]), (1, 5, "c", "u", "{", ["b", "gone"]),
             (1, 7, "d", "t", '{"a": ""}', ["e"]), (1, 7, "e", "t", '{"a": ""}', ["d"]), (1, 9, "a", "t", "{}", []), (1, 9, None, "t", "{}", [])]
    results = [(1, 2, "a", "[2, 1]"), (1, 4, "b", "text"), (1, 8, "d", ""), (1, 6, "e", "")]
    tools = [("t", '{"properties": {"a": {"type": "string"}}, "required": ["a"]}')]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id int, turn int, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameters string")).collect()
    got = {(r.call_id, r.turn): (r.step, r.problems) for r in found}
    assert got == {("a", 1): (0, []), ("b", 3): (1, ["wrong type a"]), ("c", 5): (2, ["no result", "unknown tool"]),
                   ("d", 7): (None, ["circular needs"]), ("e", 7): (None, ["result before call", "circular needs"]),
                   ("a", 9): (None, ["repeated identifier"]), (None, 9): (None, ["no identifier"])}
    assert next(r.message for r in found if r.turn == 1) == '{"arguments":{"a":"x","b":1},"id":"a","name":"t","result":[2,1]}'
