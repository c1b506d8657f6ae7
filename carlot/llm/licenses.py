"""Find licence notices in texts by patience alignment with known notices.

The alignment of a notice and a stretch of text anchors on words that occur once in both,
takes the longest run of anchors in the same order, and aligns each gap between them in the
same way. The share of the notice's words it covers tells how much of the notice is there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.notices import common_notices

TOKEN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Notice:
    """A notice as words, with those of which a text must have at least one to cover enough."""

    name: str
    words: list[str]
    telling: dict[str, list[int]]


def prepare(notices: list[tuple[str, str]], coverage: float) -> list[Notice]:
    """Pick each notice's longest words, one more than a text may lack."""
    out = []
    for name, text in notices:
        words = TOKEN.findall(text.lower())
        places = sorted(range(len(words)), key=lambda i: (-len(words[i]), i))
        needed = places[:int(len(words) * (1 - coverage)) + 1]
        telling = {w: [i for i, x in enumerate(words) if x == w] for w in {words[i] for i in needed}}
        out.append(Notice(name, words, telling))
    return out


def longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence."""
    tails: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        before[i] = at[k - 1] if k else -1
        tails[k:k + 1], at[k:k + 1] = [value], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience_align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Aligned positions of equal words in two sequences, rising in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
        anchors = [anchors[k] for k in longest_rising([j for _, j in anchors])]
        if anchors:
            out += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(out)


def scan_text(text: str, notices: list[Notice], coverage: float) -> list[tuple[str, int, int, float]]:
    """Notices in a text: name, first and last character, and the share of words covered."""
    lower = text.lower()
    notices = [n for n in notices if any(w in lower for w in n.telling)]
    if not notices:
        return []
    tokens = [(m.group().lower(), *m.span()) for m in TOKEN.finditer(text)]
    words, found = [t[0] for t in tokens], []
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    for notice in notices:
        size = len(notice.words)
        slack = size // 4 + 2
        # Where the notice would begin, judging by each telling word.
        begins = sorted({i - k for w, ks in notice.telling.items() for i in places.get(w, ()) for k in ks})
        last = None
        for begin in begins:
            if last is not None and begin - last <= slack // 2:
                continue
            last = begin
            low = max(0, begin - slack)
            pairs = patience_align(notice.words, words[low:begin + size + slack])
            if len(pairs) >= coverage * size:
                found.append((len(pairs), len(pairs) / size, notice.name, low + pairs[0][1], low + pairs[-1][1]))
    taken: list[tuple[int, int]] = []
    out = []
    for _, share, name, a, b in sorted(found, key=lambda f: (-f[0], -f[1], f[3:], f[2])):
        if all(b < x or a > y for x, y in taken):
            taken.append((a, b))
            out.append((name, tokens[a][1], tokens[b][2], share))
    return sorted(out, key=lambda f: f[1])


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, coverage: float = 0.85) -> DataFrame:
    """Licence notices in every document: ``doc_id, license, start, end, coverage``.

    One row per notice found; ``start`` and ``end`` are character positions. Of notices that
    overlap, the one with most words found counts. NULL and empty texts have none. ``notices`` are
    pairs of a licence's name and a text that tells it, by default those in common use.
    """
    known = prepare(common_notices() if notices is None else notices, coverage)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *hit) for i, text in zip(batch["doc_id"].astype(object), batch["text"])
                    for hit in scan_text(text or "", known, coverage)]
            out = pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "coverage"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, license string, start long, end long, coverage double")
