"""Find lines that repeat an earlier line, word for word or with one word edited.

Two lines are one edit apart if a word was inserted, deleted or replaced. The join works on
deletion neighbourhoods: every line gives the hash of itself with each word left out in turn,
and lines one edit apart have such a hash in common, or one has the other's own hash.

Only lines that may have a partner give these hashes: one edit leaves the first or the
second half of a line as it was, so lines first meet by the hashes of their halves. Lines
with the same hash at the same place are all one edit apart and only meet the earliest of
them, so a line with thousands of variants costs no more than thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.hashing import SequenceHashes, WordChunk, mix, word_chunks
from carlot.sources.storage import stage

# One edit leaves at least four fifths of a line of this many words; shorter lines must repeat exactly.
MIN_WORDS = 5


@dataclass(frozen=True)
class Lines:
    """Lines of a chunk of texts: word range, text within the chunk, and number in the text from 0."""

    a: np.ndarray
    b: np.ndarray
    text: np.ndarray
    number: np.ndarray


def _lines(chunk: WordChunk, min_words: int) -> Lines:
    feeds = np.flatnonzero(chunk.data == 10)
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
    number = np.searchsorted(feeds, chunk.starts) - np.searchsorted(feeds, chunk.edges[:-1])[text]
    opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    ends = np.append(opens[1:], len(text)) if len(opens) else opens
    long = ends - opens >= min_words
    return Lines(opens[long], ends[long], text[opens[long]], number[opens[long]])


def _halves(hashes: SequenceHashes, lines: Lines) -> np.ndarray:
    """Hashes of each line's halves, also as they are against a line one word shorter."""
    out = []
    for size in ((lines.b - lines.a) // 2, (lines.b - lines.a - 1) // 2):
        out += [mix(hashes.run(lines.a, lines.a + size) + np.uint64(1)),
                mix(hashes.run(lines.b - size, lines.b) + np.uint64(2))]
    return np.stack(out, axis=1).view(np.int64)


def _all_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line with a word; those of at least ``min_words`` words have the hashes of their halves."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch["text"]):
                lines, hashes = _lines(chunk, 1), SequenceHashes(chunk.words)
                at = pa.array(chunk.first + lines.text)
                long, halves = lines.b - lines.a >= min_words, _halves(hashes, lines)
                ends = np.concatenate([[0], np.cumsum(long * halves.shape[1])])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(lines.number.astype(np.int64)),
                    pa.array(hashes.run(lines.a, lines.b).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(halves[long].ravel())),
                ], names=["doc_id", "text_key", "line_no", "line", "halves"])

    return docs.mapInArrow(read, "doc_id long, text_key long, line_no long, line long, halves array<long>")


def _neighbourhoods(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """Words of the wanted lines, and their hashes with each word left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch["lines"].to_pylist()
            for chunk in word_chunks(batch["text"]):
                lines, hashes = _lines(chunk, min_words), SequenceHashes(chunk.words)
                keep = [n in set(chosen[chunk.first + t]) for t, n in zip(lines.text, lines.number)]
                keep = np.flatnonzero(keep)
                a, b, at = lines.a[keep], lines.b[keep], pa.array(chunk.first + lines.text[keep])
                spans = list(zip(a.tolist(), b.tolist()))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(at), pa.array(lines.number[keep].astype(np.int64)),
                    pa.array(hashes.run(a, b).view(np.int64)),
                    pa.array([chunk.words[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([hashes.without(i, j, np.arange(i, j)).view(np.int64) for i, j in spans],
                             pa.list_(pa.int64())),
                ], names=["doc_id", "line_no", "line", "words", "variants"])

    wanted = wanted.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("lines"))
    wanted = wanted.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return docs.join(wanted, same).select("doc_id", "text", "lines").mapInArrow(
        read, "doc_id long, line_no long, line long, words binary, variants array<long>")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two different word sequences differ by one word inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    head = int(np.argmin(np.append(a[:n] == b[:n], False)))
    tail = int(np.argmin(np.append((a[len(a) - n:] == b[len(b) - n:])[::-1], False)))
    return head + tail >= max(len(a), len(b)) - 1


def _confirmed(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[np.frombuffer(x, np.uint64) for x in batch[c].to_pylist()] for c in ("words", "other_words")]
            yield batch.select(["line", "other"]).filter(pa.array([one_edit_apart(x, y) for x, y in zip(*words)], pa.bool_()))

    words = lines.groupBy("line").agg(F.min("words").alias("words"))
    other = words.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    return (pairs.join(words, "line").join(other, "other").select("line", "other", "words", "other_words")
            .mapInArrow(check, "line long, other long"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id, text_key, line_no, edits, first_doc_id, first_line_no``.

    Lines are ordered by doc_id (NULL first) and their number in the text, from 0. A line
    goes if an earlier line has the same words (``edits`` 0) or is one edit apart
    (``edits`` 1), whether or not that one goes too; the earliest such line is named. Lines
    with fewer than ``min_words`` words only go if they repeat one word for word. Rows that repeat a doc_id and text count as
    one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = stage(_all_lines(docs, min_words), "lines")
    place = F.struct("doc_id", "line_no", "text_key")
    firsts = stage(found.groupBy("line").agg(F.min(place).alias("first"), F.min("halves").alias("halves")), "first-lines")
    halves = firsts.select("line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = firsts.join(halves.join(shared, "half").select("line").distinct(), "line").select("first.*")
    near = stage(_neighbourhoods(docs, wanted, min_words), "neighbourhoods")

    at = F.struct(F.struct("doc_id", "line_no").alias("at"), F.col("line").alias("line"))
    variants = near.select(at.alias("own"), F.posexplode("variants").alias("left_out", "variant"))
    earliest = variants.groupBy("variant", "left_out").agg(F.min("own").alias("early"))
    replaced = variants.join(earliest, ["variant", "left_out"]).select("own", "early")
    whole = near.select(F.col("line").alias("variant"), at.alias("early"))
    shorter = variants.join(whole, "variant").select("own", "early")
    pairs = replaced.union(shorter).union(shorter.select("early", "own")).where("early.at < own.at")
    pairs = pairs.select(F.col("own.line").alias("line"), F.col("early.line").alias("other")).distinct()
    edited = (_confirmed(pairs, near).join(firsts.select(F.col("line").alias("other"), "first"), "other")
              .groupBy("line").agg(F.min("first").alias("near")))

    out = found.select("doc_id", "text_key", "line_no", "line").join(firsts.select("line", "first"), "line")
    out = out.join(edited, "line", "left").withColumn("copy", F.col("first") < place)
    use_near = F.col("near").isNotNull() & (~F.col("copy") | (F.col("near") < F.col("first")))
    source = F.when(use_near, F.col("near")).otherwise(F.col("first"))
    return out.where("copy OR near IS NOT NULL").select(
        "doc_id", "text_key", "line_no", F.when(F.col("copy"), 0).otherwise(1).alias("edits"),
        source["doc_id"].alias("first_doc_id"), source["line_no"].alias("first_line_no"))
