"""Find benchmark items inside documents, also reworded ones, by latent semantic retrieval.

Terms are words hashed to a fixed number of buckets and weighted by their inverse document
frequency over the whole corpus. A randomised singular value decomposition of the
benchmark's passages gives a latent space. Windows of every document, of lengths that suit
the items, are looked up in it by cosine; what is near an item is then confirmed on the
words themselves, by the longest common subsequence with the item and by its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.hashing import WordChunk, word_chunks

N_TERMS = 1 << 16
N_DIMENSIONS = 64
# Rounds of the subspace iteration; each reads the benchmark once.
ROUNDS = 3


@dataclass(frozen=True)
class MatchRules:
    """When a document counts as holding an item.

    ``copied`` is the share of the item's words that must follow in order; ``reworded``
    suffices if the item's answer is there too. ``cosine`` and ``energy`` (the share of a
    window's weight on terms of the benchmark) choose the windows to look at.
    """

    cosine: float = 0.6
    energy: float = 0.4
    copied: float = 0.75
    reworded: float = 0.55


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64) % N_TERMS


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term bucket, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(N_TERMS + 1, np.int64), 0
        for batch in batches:
            for chunk in word_chunks(batch["text"], lower=True):
                owner = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
                both = np.unique(owner * N_TERMS + _terms(chunk.words))
                counts[:N_TERMS] += np.bincount(both % N_TERMS, minlength=N_TERMS)
                total += len(chunk)
        counts[N_TERMS] = total
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])

    rows = (docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .toPandas())  # at most one row per bucket
    counts = np.zeros(N_TERMS + 1)
    counts[rows["term"]] = rows["n"]
    return np.log((counts[N_TERMS] + 1) / (counts[:N_TERMS] + 1)) + 0.01


def latent_space(benchmark: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Term vectors of the latent space: the leading right singular vectors of the benchmark's
    TF-IDF passages, by randomised subspace iteration."""
    dimensions = range(N_DIMENSIONS)
    basis = np.random.default_rng(5).standard_normal((N_TERMS, N_DIMENSIONS), np.float32)
    for _ in range(ROUNDS):
        shared = benchmark.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out, used = np.zeros((N_TERMS, N_DIMENSIONS), np.float32), np.zeros(N_TERMS, bool)
            for batch in batches:
                for chunk in word_chunks(batch["text"], lower=True):
                    terms = _terms(chunk.words)
                    values = weights[terms].astype(np.float32)[:, None]
                    for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:]):
                        row = (values[a:b] * shared.value[terms[a:b]]).sum(axis=0)
                        np.add.at(out, terms[a:b], values[a:b] * row / max(1e-9, float((values[a:b] ** 2).sum())))
                    used[terms] = True
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(out[at]), pa.list_(pa.float32()))],
                                             names=["term", "row"])

        sums = (benchmark.select("text").mapInArrow(multiply, "term long, row array<float>").groupBy("term")
                .agg(F.array(*(F.sum(F.col("row")[i]) for i in dimensions)).alias("row")).toPandas())
        shared.unpersist()
        basis = np.zeros((N_TERMS, N_DIMENSIONS), np.float32)
        if len(sums):  # only terms of the benchmark have a place in its space
            directions, _ = np.linalg.qr(np.stack(sums["row"]))
            basis[sums["term"], :directions.shape[1]] = directions
    return basis


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences (bit-parallel)."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(item)) - 1
    state = full
    for word in text.tolist():
        if hit := places.get(word):
            both = state & hit
            state = ((state + both) | (state - both)) & full
    return len(item) - state.bit_count()


@dataclass(frozen=True)
class Benchmark:
    """Items as word hashes, their answers, and their unit vectors in the latent space."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    known: np.ndarray


def _latent(chunk_terms: np.ndarray, spans: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    out = np.zeros((len(spans), basis.shape[1]), np.float32)
    for i, (a, b) in enumerate(spans):
        terms = chunk_terms[a:b]
        out[i] = weights[terms] @ basis[terms]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def load_benchmark(benchmark: DataFrame, weights: np.ndarray, basis: np.ndarray) -> Benchmark:
    """Collect the items searched for. The answer is the last sentence of an item."""
    rows = [r for r in benchmark.select("item_id", "text").collect() if r["text"] and r["text"].strip()]
    ids, words, answers = [], [], []
    for row in rows:
        chunk = next(word_chunks(pa.array([row["text"]]), lower=True))
        if not len(chunk.words):
            continue
        last = row["text"].rstrip(" .?!\t\r\n")
        cut = max(last.rfind(c) for c in ".?!\n") + 1
        answer = next(word_chunks(pa.array([row["text"][cut:]]), lower=True)).words
        ids.append(row["item_id"]), words.append(chunk.words), answers.append(answer)
    known = np.zeros(N_TERMS, bool)
    vectors = np.zeros((len(ids), basis.shape[1]), np.float32)
    for i, own in enumerate(words):
        known[_terms(own)] = True
        vectors[i] = _latent(_terms(own), np.array([[0, len(own)]]), weights, basis)[0]
    return Benchmark(ids, words, answers, vectors, known)


def _windows(chunk: WordChunk, length: int) -> np.ndarray:
    """Word ranges of ``length``, an eighth of it apart, within each text."""
    starts = np.union1d(np.arange(0, len(chunk.words), max(1, length // 8)), chunk.bounds[:-1])
    starts = starts[starts < len(chunk.words)]
    text = np.searchsorted(chunk.bounds, starts, "right") - 1
    return np.stack([starts, np.minimum(starts + length, chunk.bounds[text + 1])], axis=1)


def find_items(docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, text_key, item_id, cosine, share``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. One row
    per document and item found; ``share`` is the part of the item's words found in order.
    Words are compared with A-Z lower-cased. NULL and empty texts hold nothing, and an
    item without words is in no document. The benchmark is a query set that every task
    holds in memory, about 1 KB for each item.
    """
    weights = term_weights(docs)
    basis = latent_space(benchmark, weights)
    items = load_benchmark(benchmark, weights, basis)
    schema = "doc_id long, text_key long, item_id long, cosine double, share double"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    sizes = np.array([len(w) for w in items.words])
    classes = np.ceil(np.log(sizes) / np.log(1.4)).astype(int)
    groups = [(int(np.median(sizes[classes == c])), np.flatnonzero(classes == c)) for c in np.unique(classes)]
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), basis, items, groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in word_chunks(batch["text"], lower=True):
                found += [(chunk.first + text, *rest) for text, *rest in _matches(chunk, *shared.value, rules)]
            at = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["text_key"].take(at),
                 *(pa.array([f[k] for f in found], t) for k, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64())))],
                names=["doc_id", "text_key", "item_id", "cosine", "share"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       "text").mapInArrow(search, schema)


def _matches(chunk: WordChunk, weights: np.ndarray, basis: np.ndarray, items: Benchmark,
             groups: list, rules: MatchRules) -> Iterator[tuple]:
    """Confirmed ``(text, item_id, cosine, share)`` within a chunk of texts."""
    terms = _terms(chunk.words)
    squares = weights[terms].astype(np.float64) ** 2
    total = np.concatenate([[0], np.cumsum(squares)])
    known = np.concatenate([[0], np.cumsum(np.where(items.known[terms], squares, 0))])
    near_items: dict[tuple[int, int], list[tuple[float, int, int]]] = {}
    for length, members in groups:
        spans = _windows(chunk, length)
        if not len(spans):
            continue
        a, b = spans.T
        # Terms outside the benchmark have no place in the latent space, so this bounds
        # how near a window can be to any item.
        spans = spans[known[b] - known[a] >= rules.energy * (total[b] - total[a])]
        for low in range(0, len(spans), 4096):
            part = spans[low:low + 4096]
            cosines = _latent(terms, part, weights, basis) @ items.vectors[members].T
            for window, item in zip(*np.nonzero(cosines >= rules.cosine)):
                start, end = part[window]
                key = (int(np.searchsorted(chunk.bounds, start, "right") - 1), int(members[item]))
                near_items.setdefault(key, []).append((float(cosines[window, item]), int(start), int(end)))
    for (text, item), windows in sorted(near_items.items()):
        words, answer = items.words[item], items.answers[item]
        best = (0.0, 0.0)
        for cosine, start, end in sorted(windows, reverse=True):  # the nearest need not be the one that holds the item
            low = max(int(chunk.bounds[text]), start - len(words) // 2)
            high = min(int(chunk.bounds[text + 1]), end + len(words) // 2)
            near = chunk.words[low:high]
            share = common_subsequence(words, near) / len(words)
            answered = share >= rules.reworded and common_subsequence(answer, near) == len(answer)
            if share >= rules.copied or answered:
                best = max(best, (share, cosine))
            if share == 1:
                break
        if best[0]:
            yield text, items.ids[item], min(1.0, best[1]), best[0]
