"""Language identification by rank-order profiles of letter n-grams.

A profile lists a text's most frequent runs of one to three letters, words padded with a
boundary mark. A document gets the language whose profile is nearest by out-of-place
distance: the sum, over the document's n-grams, of how far each one's rank lies from its
rank in the language, or the length of a profile if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.llm.hashing import release_memory

PROFILE_LENGTH = 300
UNKNOWN = "und"
# Characters handled at once, and n-grams a task counts before it hands them on.
CHUNK_CHARS = 250_000
HELD_GRAMS = 1_000_000

_BITS = np.uint64(20)


@lru_cache(1)
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for code in range(0x32400):  # no letters are assigned above
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


def _gram_chunks(texts: pd.Series) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """N-grams and their counts for every text, with the position of the first text."""
    texts = ["" if t is None else t for t in texts]
    low, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            yield low, _grams(texts[low:i + 1])
            low, size = i + 1, 0
    release_memory()


def _grams(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    joined = " " + " ".join(texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    c = _letters()[codes].astype(np.uint64)
    one, two = c[1:-1], (c[:-2] << _BITS) | c[1:-1]
    three = (two << _BITS) | c[2:]
    two, three = two | np.uint64(1 << 60), three | np.uint64(2 << 60)
    # One row per letter: itself, with the one before, and with both neighbours.
    stacked = np.stack([one, two, three], axis=1)
    solid = np.flatnonzero(one)
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(solid, edges)
    stacked = stacked[solid]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        grams = np.sort(stacked[a:b], axis=None)
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
        out.append((grams[first], np.diff(first, append=len(grams))))
    return out


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Ranks of known n-grams in every language; ``PROFILE_LENGTH`` where a language lacks one."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, grams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Language of a text and a score from 0 to 1; ties go to the first by name."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], PROFILE_LENGTH)
        away = np.abs(ranks - np.arange(len(top))[:, None])
        distance = np.where(ranks < PROFILE_LENGTH, away, PROFILE_LENGTH).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (PROFILE_LENGTH * len(top)))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of every language in ``lang``, counted over all texts of ``docs``.

    Rows without a language or text are left out. Equally frequent n-grams rank by code
    point. Only the profiles come to the driver, 300 n-grams for each language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for first, grams in _gram_chunks(batch["text"]):
                langs = batch["lang"].to_numpy()[first:first + len(grams)]
                for lang in set(langs):
                    own = [g for g, x in zip(grams, langs) if x == lang]
                    held[lang] = _sum_counts([*own, held[lang]] if lang in held else own)
            if sum(len(g) for g, _ in held.values()) > HELD_GRAMS:
                yield from _rows(held)
                held = {}
        yield from _rows(held)

    def _rows(held: dict) -> Iterator[pd.DataFrame]:
        for lang, (grams, counts) in held.items():
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = counts.withColumn("rank", rank).where(F.col("rank") < PROFILE_LENGTH).collect()
    languages = tuple(sorted({r["lang"] for r in rows}))
    grams = np.array(sorted({r["gram"] for r in rows}), np.uint64)
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH)
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r["gram"])), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks)


def identify(text: str | Column, profiles: Profiles) -> Column:
    """A struct ``(lang, score)`` for each text; ``und`` and 0 for NULL or a text without letters."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = [profiles.nearest(*g) for _, grams in _gram_chunks(texts) for g in grams]
        return pd.DataFrame(found, columns=["lang", "score"])

    return nearest(text)
