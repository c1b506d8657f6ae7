"""Token files: documents as token ids, packed in order of doc_id, and read back.

A file is Parquet whose rows are chunks of whole documents. Each holds the number of the
task that wrote it, the tokens that task wrote before, its documents' ids and lengths, and their tokens packed by :mod:`carlot.llm.simple8b`: 64-bit little-endian
words, the first word of every block of 256 tokens, and the escaped tokens.
"""

from __future__ import annotations

import os
import string
import sys
import unicodedata
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from itertools import chain, count, islice, repeat
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm import simple8b
from carlot.llm.hashing import release_memory
from carlot.sources.storage import shared_root

# Tokens per chunk, before the document that passes this number ends.
CHUNK_TOKENS = 1 << 18
# Distinct words whose tokens a worker remembers before it drops the later ones; each takes
# about 200 bytes, in every worker.
KNOWN_WORDS = 800_000

# Byte-level vocabularies write bytes as letters: printable ones of Latin-1 as themselves, the others as these.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}

FILE_SCHEMA = ("part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
               "words binary, offsets binary, escaped binary")


class WordEncoder:
    """Encode texts word by word, remembering the tokens of words seen before.

    Right for tokenizers that split at white space and drop it: there the tokens of a text
    are those of its words in turn. Where the tokenizer also folds case and parts letters from
    punctuation, a new word of Latin letters goes straight to the vocabulary's merges, which
    takes a third of the time.

    Tokens of single words are kept as bytes, four for each: Python's garbage collector would
    go through lists of numbers again and again.
    """

    # Stands between new words, which are encoded many at a time.
    MARK = "\x02"

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # no word comes here twice
        mark = self._tokens([self.MARK])[0]
        self.mark = int.from_bytes(mark, sys.byteorder) if len(mark) == 4 else None
        # Words are numbered as they are first looked up.
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.lengths = (np.zeros(0, t) for t in (np.uint32, np.int64, np.int64))
        self.model = self.tokenizer.model
        self._piece = lru_cache(1 << 17)(self._merge)
        samples = ["Gr\u00f6\u00dfe.,", "\u00c0b'", "Words", "etc.)###"]
        self.has_pieces = self._pieces([x.encode() for x in samples]) == self._tokens(samples)

    def _merge(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def _pieces(self, words: list[bytes]) -> list[bytes | None]:
        """Tokens of words of Latin letters with or without punctuation behind them; None for others."""
        lower = b" ".join(words).decode().lower().split(" ")
        letters = list(map(str.rstrip, lower, repeat(string.punctuation)))
        piece, out = self._piece, []
        for word, whole, stem, alphabetic in zip(words, lower, letters, map(str.isalpha, letters)):
            if not alphabetic or not (word.isascii() or _is_latin(word.decode())):
                out.append(None)
            elif len(stem) == len(whole):
                out.append(piece(stem))
            else:
                out.append(piece(stem) + piece(whole[len(stem):]))
        return out

    def _tokens(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined_tokens(self, words: list[bytes]) -> list[bytes]:
        """Tokens of words, many encoded at a time with marks between them."""
        if self.mark is None or any(self.MARK.encode() in w for w in words):
            return self._tokens([w.decode() for w in words])
        out = []
        for ids in self._tokens([f" {self.MARK} ".join(w.decode() for w in words[i:i + 500])
                                 for i in range(0, len(words), 500)]):
            marks = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == self.mark)).tolist()
            out += [ids[a + 4:b] for a, b in zip([-4, *marks], [*marks, len(ids)])]
        return out

    def _forget(self) -> None:
        """Keep only the words learned first, which are the commonest."""
        kept = list(islice(self.known, KNOWN_WORDS // 4))
        self.known = defaultdict(count(len(kept)).__next__, zip(kept, range(len(kept))))
        self.starts, self.lengths = self.starts[:len(kept)], self.lengths[:len(kept)]
        self.ids = self.ids[:int(self.lengths.sum())]

    def _learn(self, words: list[bytes]) -> None:
        """Add the tokens of new words, in the order of their numbers."""
        tokens = self._pieces(words) if self.has_pieces else [None] * len(words)
        others = [i for i, ids in enumerate(tokens) if ids is None]
        for i, ids in zip(others, self._joined_tokens([words[i] for i in others]) if others else ()):
            tokens[i] = ids
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(tokens), np.uint32)])

    def encode(self, texts: list[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of UTF-8 texts in one array, each text closed by ``end_id``, and their lengths."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        split = [(t or b"").split() for t in texts]
        sizes = [len(words) for words in split]
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        if new := list(islice(reversed(self.known), len(self.known) - len(self.lengths))):
            self._learn(new[::-1])
        lengths = self.lengths[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[index] - ends[:-1], lengths) + np.arange(ends[-1])
        text_ends = ends[np.cumsum(sizes)]
        return np.insert(self.ids[source], text_ends, end_id), np.diff(text_ends, prepend=0) + 1


def _is_latin(word: str) -> bool:
    return max(word) < "\u0370" and unicodedata.is_normalized("NFC", word)


class EncoderShelf:
    """Keeps a worker's encoder for its next task, but only for a while: then other work gets the memory."""

    def __init__(self, seconds: float = 10):
        self.seconds = seconds
        self.kept: dict[str, WordEncoder] = {}
        self.timer: Timer | None = None

    @contextmanager
    def encoder(self, tokenizer_json: str) -> Iterator[WordEncoder]:
        if self.timer:
            self.timer.cancel()
        encoder = self.kept.pop(tokenizer_json, None) or WordEncoder(tokenizer_json)
        self.kept.clear()
        try:
            yield encoder
        finally:
            self.kept[tokenizer_json] = encoder
            self.timer = Timer(self.seconds, self.kept.clear)
            self.timer.daemon = True
            self.timer.start()


_SHELF = EncoderShelf()


def kept_encoder(tokenizer_json: str) -> AbstractContextManager[WordEncoder]:
    """This worker's encoder, to be used in a ``with`` block."""
    return _SHELF.encoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` of every document and write token files to ``path``.

    Documents are ordered by doc_id (NULL first), repeats of one by the hash of their text.
    ``end_id`` follows each document; a NULL text has no other token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        with kept_encoder(tokenizer.value) as encoder:
            for ids, lengths, doc_ids in _chunks(batches, encoder, end_id):
                words, offsets, escaped = simple8b.encode(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (words, offsets, escaped)),
                ], names=["part", "before", "n_tokens", "doc_ids", "lengths", "words", "offsets", "escaped"])
                before += len(ids)

    order = ["doc_id", "text_key"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(pack, FILE_SCHEMA).write.parquet(path))


def _chunks(batches: Iterator[pa.RecordBatch], encoder: WordEncoder,
            end_id: int) -> Iterator[tuple[np.ndarray, list, list]]:
    ids, lengths, doc_ids = [], [], []
    for batch in batches:
        for low in range(0, len(batch), 512):
            part = batch.slice(low, 512)
            own, sizes = encoder.encode(part["text"].cast(pa.binary()).to_pylist(), end_id)
            ids.append(own)
            lengths += sizes.tolist()
            doc_ids += part["doc_id"].to_pylist()
            if sum(map(len, ids)) >= CHUNK_TOKENS:
                yield np.concatenate(ids), lengths, doc_ids
                ids, lengths, doc_ids = [], [], []
        release_memory()
    if ids:
        yield np.concatenate(ids), lengths, doc_ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    # One row per task that wrote files, whatever the size of the corpus.
    starts = F.broadcast(parts.select("part", earlier.alias("part_start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(*(np.frombuffer(row[c], t) for c, t in (
                    ("words", np.uint64), ("offsets", np.uint32), ("escaped", np.uint32))), row["n_tokens"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    start = (F.col("part_start") + F.col("before")).alias("start")
    return (files.join(starts, "part").select(start, "n_tokens", "doc_ids", "lengths", "words", "offsets", "escaped")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the cluster's shared folder."""
    return f"{shared_root(spark)}/carlot/tokens-{uuid.uuid4().hex}"
