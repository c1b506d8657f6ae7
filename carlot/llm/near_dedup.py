"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

Documents with the same set of word shingles form one class, so copies never meet each
other. Each class has a signature: for each of 64 hash functions, the smallest value over
its shingles (its minwise token). Two classes agree on a token with a probability equal to
the Jaccard similarity of their sets.

A tree starts with all classes at its root and sends each down the branch of its minwise
token. The classes of a node are compared with each other. A node with too many for one task
first branches again, on two further tokens, as long as that saves comparisons; else blocks
of its classes are compared two by two. Eight trees with different tokens run side by side.
A pair at similarity 0.8 meets in one of them with probability 1 - 0.2**8 where nodes do not
branch again, and at least 1 - 0.25**8 however deep they do: a pair stays together on one of
two tokens more often than not, so the chance to meet does not fade with depth.

Within a node, signatures tell which classes may be alike. Such a party is then compared once on
its full shingle sets, in however many trees it met. A node or party of n classes gives at most
n - 1 links, enough to connect all that are alike, so output grows with the classes and not with
their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.components import connected_components
from carlot.llm.hashing import mix, shingles, word_chunks
from carlot.sources.storage import stage

N_TOKENS = 64
N_TREES = 8
# Classes of one node that are compared in one task; larger nodes branch or are compared in blocks.
NODE_ROWS = 4_000
# Bits of the bitmap that sorts out texts to compare in full: 4 MB, which every task can hold.
BITMAP_BITS = 2**25
# Signature agreement may fall this far below the threshold (over three standard errors).
SLACK = 0.18

_FACTORS = np.random.default_rng(7).integers(0, 2**31, N_TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 2**32, N_TOKENS, dtype=np.uint32)

SET_SCHEMA = "doc_id long, text_key long, n_shingles long, set_id binary, signature binary"


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity and minwise signature of each document's set of ``words``-word shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"], lower=True):
                values, bounds = shingles(chunk, words)
                unique = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(u) for u in unique])
                full = np.flatnonzero(sizes)
                signature = np.zeros((len(unique), N_TOKENS), np.uint32)
                ids = [None] * len(unique)
                if len(full):
                    joined = np.concatenate([unique[i] for i in full])
                    at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    short = (joined >> np.uint64(32)).astype(np.uint32)
                    for j in range(N_TOKENS):
                        signature[full, j] = np.minimum.reduceat(short * _FACTORS[j] + _SHIFTS[j], at)
                    sums = np.stack([np.add.reduceat(joined, at), np.add.reduceat(mix(joined), at)], 1)
                    for i, key in zip(full, sums):
                        ids[i] = key.tobytes()
                rows = slice(chunk.first, chunk.first + len(chunk))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][rows], batch["text_key"][rows], pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary()),
                ], names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       "text").mapInArrow(sets, SET_SCHEMA)


def tree_nodes(classes: DataFrame, threshold: float, node_rows: int) -> DataFrame:
    """Classes by the tree node they are compared in, with its size: ``set_id, node, n``."""
    branches = int(np.ceil(1.6 / threshold))

    def branch(parent: str, step: Column) -> Column:
        # Every step of a tree's path has a token of its own.
        at = (F.col("tree") + N_TREES * step + F.floor(step / (N_TOKENS // N_TREES))) % N_TOKENS
        return F.xxhash64(parent, step, F.substring("signature", (4 * at + 1).cast("int"), F.lit(4)))

    signatures = classes.select("set_id", "signature")
    trees = F.explode(F.array(*map(F.lit, range(N_TREES))))
    members = signatures.withColumn("tree", trees).withColumn("node", branch("tree", F.lit(0))).drop("signature")
    settled, step = [], 1
    while True:
        sizes = stage(members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "nodes")
        large = sizes.where(F.col("n") > node_rows)
        if step + branches > N_TOKENS or large.isEmpty():
            settled.append(members.join(sizes, "node"))
            break
        steps = F.explode(F.array(*map(F.lit, range(step, step + branches))))
        children = stage(members.join(large, "node").join(signatures, "set_id").withColumn("step", steps)
                         .withColumn("child", branch("node", F.col("step"))).drop("signature"), "branches")
        pairs = children.groupBy("node", "n", "child").agg(F.count("*").cast("double").alias("m"))
        saves = F.sum(F.col("m") * F.col("m")) < F.col("n").cast("double") * F.col("n")
        split = stage(pairs.groupBy("node", "n").agg(saves.alias("saves")).where("saves").select("node"), "split")
        settled.append(members.join(sizes, "node").join(split, "node", "left_anti"))
        members = children.join(split, "node").drop("node", "n", "step").withColumnRenamed("child", "node")
        step += branches
    return reduce(DataFrame.unionByName, settled).drop("tree")


def in_blocks(nodes: DataFrame, node_rows: int) -> DataFrame:
    """Deal nodes of more than ``node_rows`` classes to blocks, and make every two blocks a node."""
    blocks = F.ceil(F.col("n") / node_rows).cast("int")
    own, other = F.pmod(F.xxhash64("set_id"), blocks).cast("int"), F.col("other")
    dealt = (nodes.where(F.col("n") > node_rows).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).where("own != other")
             .withColumn("node", F.xxhash64("node", F.least("own", other), F.greatest("own", other))))
    return nodes.where(F.col("n") <= node_rows).unionByName(dealt.drop("own", "other"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``key``, one by one; a group may span several batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[0][key].iloc[0] != keys[a]:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``(i, others)`` that connect what ``linked`` connects; fewer than ``n`` in all.

    ``linked(i, rest)`` marks the items of ``rest`` that are linked to item ``i``.
    """
    rest, reached = np.arange(n), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        i = reached.pop()
        hit = linked(i, rest)
        if hit.any():
            yield i, rest[hit]
            reached += list(rest[hit])
            rest = rest[~hit]


def similar_parties(classes: DataFrame, threshold: float, node_rows: int = NODE_ROWS) -> DataFrame:
    """Classes that may be alike, by signature: ``(party, set_id)``. Equal parties of several nodes are one."""
    nodes = in_blocks(tree_nodes(classes, threshold, node_rows), node_rows)

    def parties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "node"):
            ids = rows["set_id"].to_numpy()
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, N_TOKENS)
            party = np.arange(len(ids))
            for i, others in spanning_links(len(ids), lambda i, rest: (
                    (signatures[rest] == signatures[i]).sum(axis=1) >= (threshold - SLACK) * N_TOKENS)):
                party[others] = party[i]
            keys = np.frombuffer(b"".join(ids), np.uint64).reshape(len(ids), -1)[:, 0]
            n, names = np.bincount(party), np.zeros(len(ids), np.uint64)
            np.add.at(names, party, mix(keys))  # the same for the same members
            held = np.flatnonzero(n[party] > 1)
            if len(held):
                yield pd.DataFrame({"party": names[party[held]].astype(np.int64), "set_id": ids[held]})

    return (nodes.select("node", "set_id").join(classes.select("set_id", "signature"), "set_id").repartition("node")
            .sortWithinPartitions("node").mapInPandas(parties, "party long, set_id binary").distinct())


def with_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``_key`` is among ``text_key`` of ``keys``, and a few others.

    They are found where they lie, by a bitmap of hashes whose size does not depend on the keys'
    number, so that a join shuffles no other text.
    """
    def place(key: str) -> Column:
        return F.pmod(F.col(key), F.lit(BITMAP_BITS)) + 1

    bitmap = keys.groupBy(F.bitmap_bucket_number(place("text_key")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("text_key"))).alias("_bits"))
    bit = F.bitmap_bit_position(place("_key")).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, bit % 8).bitwiseAND(F.lit(1)) == 1
    found = texts.join(F.broadcast(bitmap), F.bitmap_bucket_number(place("_key")) == F.col("_bucket"))
    return found.where(is_set).select(*texts.columns)


def full_sets(keys: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Full shingle sets ``(set_id, shingles)`` of the classes in ``keys``: ``set_id, doc_id, text_key``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"], lower=True):
                values, bounds = shingles(chunk, words)
                found = [np.unique(values[i:j]).tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch["set_id"][chunk.first:chunk.first + len(chunk)],
                                                  pa.array(found, pa.binary())], names=["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))
    # A repeated row gives its set again.
    return (with_keys(texts, keys).join(keys, same).select("set_id", "text").mapInArrow(sets, "set_id binary, shingles binary")
            .dropDuplicates(["set_id"]))


def party_links(parties: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes of a party whose full sets share ``percent`` per cent of their union."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "party"):
            ids, own = rows["set_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
            size = np.array([len(x) for x in own])
            edges = np.concatenate([[0], np.cumsum(size)])
            _, code, n = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(ids)), size)[np.argsort(code, kind="stable")]
            first = np.cumsum(n) - n

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                codes = code[edges[i]:edges[i + 1]]
                at = np.repeat(first[codes] - (np.cumsum(n[codes]) - n[codes]), n[codes]) + np.arange(n[codes].sum())
                common = np.bincount(owner[at], minlength=len(ids))[rest]
                return 100 * common >= percent * (size[i] + size[rest] - common)

            for i, others in spanning_links(len(ids), linked):
                yield pd.DataFrame({"a": [ids[i]] * len(others), "b": ids[others]})

    return (parties.join(sets, "set_id").repartition("party").sortWithinPartitions("party")
            .mapInPandas(links, "a binary, b binary"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, node_rows: int = NODE_ROWS) -> DataFrame:
    """Near-duplicate group of every document, from its columns ``doc_id`` and ``text``.

    Returns ``doc_id, text_key, n_shingles, component_id, kept``, one row per row of
    ``docs``. ``component_id`` is the smallest doc_id of the group and ``kept`` marks it.
    Texts are compared by their distinct ``words``-word shingles, A-Z lower-cased; a text
    with fewer words counts as one shingle. A document without words is a group of its own,
    as is one with a NULL doc_id that is like no other. Rows that repeat a doc_id are
    alike if their texts are, and all of them are marked. ``node_rows`` is how many
    classes one task compares with each other.
    """
    sets = stage(shingle_sets(docs, words), "shingle-sets")
    first = F.min(F.struct("doc_id", "text_key"))
    classes = stage(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), first.alias("text"), F.min("signature").alias("signature")), "shingle-classes")
    parties = stage(similar_parties(classes, percent / 100, node_rows), "parties")
    keys = parties.select("set_id").distinct().join(classes.select("set_id", "text.*"), "set_id")
    links = party_links(parties, full_sets(stage(keys, "party-keys"), docs, words), percent)
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    groups = classes.select("set_id", "first_id").join(groups, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(first, "component").select("set_id", "component_id")
    out = sets.select("doc_id", "text_key", "n_shingles", "set_id").join(groups, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))
