"""Toxicity of texts by a linear classifier that must not care which group a text is about.

Insults and groups that are often insulted occur together, so a plain classifier comes to
dislike the groups' names and rejects neutral texts about them. Here every labelled text that
names a group is paired with a copy in which another group of the same kind stands in its
place, and training penalises the difference between the two scores. The names then cannot
carry weight of their own, while the insults keep theirs.

Features are words and their beginnings, so that inflected and compound forms count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.hashing import WordChunk, mix, word_chunks

# Names of groups by kind. Counterfactual texts replace a name by the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican"),
    ("immigrants", "locals"), ("disabled", "able-bodied"), ("old", "young"),
)
# Bytes of the word beginnings that count as features, beside the whole word.
PREFIXES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_labels`` bounds the labelled documents that are learned from, ``max_features`` the model."""

    max_labels: int = 20_000
    max_features: int = 4_096
    least_documents: int = 5
    decay: float = 1e-4
    fairness: float = 10.0
    rounds: int = 400
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


def plain_words(text: str | Column) -> Column:
    """Lower-case words between single spaces, without punctuation; '' for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " "))


def swap_groups(words: Column, terms: tuple[tuple[str, ...], ...]) -> Column:
    """``words`` about another group of the same kind; NULL where they name none."""
    following = {a: b for kind in terms for a, b in zip(kind, kind[1:] + kind[:1])}
    if not following:
        return F.lit(None).cast("string")
    table = F.create_map(*(F.lit(x) for pair in following.items() for x in pair))
    each = F.split(words, " ")
    swapped = F.array_join(F.transform(each, lambda w: F.coalesce(F.element_at(table, w), w)), " ")
    return F.when(F.arrays_overlap(each, F.array(*map(F.lit, following))), swapped)


def chunk_features(chunk: WordChunk) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words of a chunk, and the text that each belongs to."""
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
    end = np.append(chunk.starts[1:] - 1, 0)  # one space lies between the words of a text
    edge = chunk.edges[1:][text]
    end = np.minimum(np.where(end > 0, end, edge), edge)
    found, owner = [chunk.words], [text]
    for size in PREFIXES:
        at = np.flatnonzero(end - chunk.starts >= size)
        value = np.full(len(at), size, np.uint64)
        for k in range(size):
            value = value * np.uint64(257) + chunk.data[chunk.starts[at] + k]
        found.append(mix(value))
        owner.append(text[at])
    return np.concatenate(found), np.concatenate(owner)


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Features of consecutive texts: first text, number of texts, and each text's features once."""
    for chunk in word_chunks(texts):
        hashes, text = chunk_features(chunk)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield chunk.first, len(chunk), hashes[new], text[new]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known features, which are sorted by hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are known, and their places among the features."""
        if not len(self.features):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = np.flatnonzero(self.features[at] == hashes)
        return known, at[known]

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for chunk in word_chunks(texts):
            hashes, text = chunk_features(chunk)
            known, at = self.places(hashes)
            pairs = np.unique(text[known] * len(self.features) + at)  # a feature counts once for each text
            if len(pairs):
                text, at = np.divmod(pairs, len(self.features))
                out[chunk.first:chunk.first + len(chunk)] += np.bincount(text, self.weights[at], len(chunk))
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def telling_features(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """The features whose documents differ most from the others in their labels (chi-squared)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for first, _, hashes, text in text_features(batch["words"]):
                features, at = np.unique(hashes, return_inverse=True)
                marked = np.bincount(at, toxic[first + text], len(features)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(features.astype(np.int64)), pa.array(np.bincount(at, minlength=len(features))),
                                                  pa.array(marked)], names=["feature", "n", "marked"])

    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return np.zeros(0, np.uint64)
    n, marked = F.col("n").cast("double"), F.col("marked")
    away = marked * total - n * toxic
    features = (examples.select("toxic", "words").mapInArrow(count, "feature long, n long, marked long")
                .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
                .where((F.col("n") >= settings.least_documents) & (F.col("n") < total))
                .orderBy((away * away / (n * (total - n))).desc(), "feature").limit(settings.max_features))
    return np.array([r["feature"] for r in features.select("feature").collect()], np.int64).astype(np.uint64)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]],
                n_features: int, settings: ToxicitySettings) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of present features, by accelerated gradient steps.

    ``pairs`` holds features that one text of a counterfactual pair has and the other lacks, and
    the reverse; ``settings.fairness`` weighs the squared difference of their scores.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at = np.concatenate([np.zeros(0, int), *rows]).astype(int)
    pair = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs])
    pair_at = np.concatenate([np.zeros(0, int), *(x for p in pairs for x in p)]).astype(int)
    sign = np.concatenate([np.zeros(0), *(s * np.ones(len(x)) for p in pairs for s, x in zip((1, -1), p))])
    # Each feature gets a step of its own, bounded by the curvature along it.
    longest = max(1, max(map(len, rows), default=1))
    widest = max(1, max((len(a) + len(b) for a, b in pairs), default=1))
    curve = (np.bincount(at, minlength=n_features) * longest / 4 / len(rows) + settings.decay
             + settings.fairness * 2 * widest * np.bincount(pair_at, minlength=n_features) / max(1, len(pairs)))
    weights = ahead = np.zeros(n_features)
    rate = labels.mean()
    bias = bias_ahead = float(np.log(rate / (1 - rate)))
    for t in range(settings.rounds):
        away = 1 / (1 + np.exp(-(np.bincount(row, ahead[at], len(rows)) + bias_ahead))) - labels
        slope = np.bincount(at, away[row], n_features) / len(rows) + settings.decay * ahead
        if pairs:
            change = np.bincount(pair, sign * ahead[pair_at], len(pairs))
            slope += settings.fairness * 2 * np.bincount(pair_at, sign * change[pair], n_features) / len(pairs)
        moved, moved_bias = ahead - slope / curve, bias_ahead - away.mean() * 4 / longest
        push = t / (t + 3)
        ahead, bias_ahead = moved + push * (moved - weights), moved_bias + push * (moved_bias - bias)
        weights, bias = moved, moved_bias
    return weights, float(bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit a model to ``doc_id, text`` of ``docs`` and ``doc_id, toxic`` of ``labels``.

    It learns from up to ``settings.max_labels`` labelled documents, chosen by a hash of their
    id. A document with several labels is toxic if one says so; NULL labels are left out.
    Without both labels among them, every text gets the same score.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("_labelled"), "_labelled").limit(settings.max_labels)
    words = plain_words("text")
    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
                .select("toxic", words.alias("words")))
    features = telling_features(examples, settings)
    if not len(features):
        rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel(features, np.zeros(0), float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    names = pa.array([term for kind in settings.identity_terms for term in kind], pa.string())
    features = np.unique(np.concatenate([features, *(h for _, _, h, _ in text_features(names))]))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["toxic"], batch["swapped"].is_valid()]
            for name in ("words", "swapped"):
                out: list[np.ndarray] = []
                for _, n, hashes, text in text_features(batch[name]):
                    known, at = model.places(hashes)
                    out += np.split(at.astype(np.int32), np.searchsorted(text[known], np.arange(1, n)))
                columns.append(pa.array(out, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=["toxic", "paired", "own", "other"])

    pairs = examples.select("toxic", "words", swap_groups(F.col("words"), settings.identity_terms).alias("swapped"))
    found = pairs.mapInArrow(look_up, "toxic int, paired boolean, own array<int>, other array<int>").toArrow()
    own = [np.array(r, int) for r in found["own"].to_pylist()]
    changed = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b, paired in zip(
        own, found["other"].to_pylist(), found["paired"].to_pylist()) if paired]
    weights, bias = fit_weights(own, found["toxic"].to_numpy().astype(float), changed, len(features), settings)
    return ToxicityModel(features, weights, bias)


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; higher is likelier toxic. NULL counts as empty."""

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        return pd.Series(model.scores(pa.array(words, pa.string())))

    return score(plain_words(text))
