"""Mix sources to target weights: draw fixed-length blocks of words from every source.

The words of each source, document after document in a scrambled order, are cut into blocks
of equal length. The output is a sequence of shards with a fixed number of slots. How many
of a shard's slots go to each source is drawn at random in proportion to the targets (a
multinomial draw, conditioned on every source filling its quota over all shards). A
source's slots, counted through all shards, then take its blocks by a pseudorandom
permutation of their indexes, a new one each time it has used every block.

Only block indexes are shuffled to decide what the mix takes; texts are cut at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.llm.hashing import release_memory
from carlot.sources.storage import stage

WORD = r"[^\x20\x09-\x0D]+"
# Documents that share one running word count; a source's larger steps are counted between them.
RUN_DOCUMENTS = 5_000
# Texts that a task cuts at once.
CUT_ROWS = 256


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources by code point, NULL last; a source's target stops
    at ``most_repeats`` times its size."""

    weights: tuple[float, ...] = (1, 2, 3)
    most_repeats: int = 3
    block_words: int = 64
    shard_slots: int = 4096
    seed: int = 1


def share_by_weight(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; what exceeds ``most_repeats`` times a size is shared anew."""
    targets = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def _draw_without_replacement(rng: np.random.Generator, counts: np.ndarray, n: int) -> np.ndarray:
    """How many of each kind are among ``n`` drawn from ``counts`` (multivariate hypergeometric)."""
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, own in enumerate(counts.tolist()):
        rest -= own
        if own and n:
            if own + rest < 10**9:
                out[i] = rng.hypergeometric(own, rest, n) if rest else n
            else:  # numbers this large follow the normal distribution
                total = own + rest
                share = own / total
                spread = (n * share * (1 - share) * (total - n) / max(1, total - 1)) ** 0.5
                out[i] = min(own, n, max(0, n - rest, round(rng.normal(n * share, spread))))
            n -= int(out[i])
    return out


def shard_counts(quotas: np.ndarray, shard: int, n_shards: int, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every source in earlier shards, and in this one.

    The shards are halved again and again, and each source's slots split between the halves
    at random, so that any task finds a shard's counts on its own and all agree.
    """
    before, own, low, high = np.zeros_like(quotas), quotas.copy(), 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _draw_without_replacement(np.random.default_rng([seed, low, high]), own, (middle - low) * slots)
        if shard < middle:
            own, high = left, middle
        else:
            before, own, low = before + left, own - left, middle
    return before, own


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)`` sends each index."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:  # a four-round Feistel network
        left, right = x >> half, x & mask
        for k in keys:
            scrambled = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((scrambled ^ (scrambled >> np.uint64(29))) >> np.uint64(17)) & mask
        return (left << half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= n).any():  # walk on until back in range
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _source_targets(sized: DataFrame, settings: MixSettings) -> pd.DataFrame:
    """One row per source: its size, target, number of blocks and slots in the mix."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(rows))]
    targets = share_by_weight(sizes, weights, settings.most_repeats)
    blocks = [-(-size // settings.block_words) for size in sizes]
    slots = [round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes)]
    return pd.DataFrame({"source": [r["source"] for r in rows], "source_no": range(len(rows)), "source_size": sizes,
                         "target": targets, "blocks": blocks, "slots": slots})


def _drawn_blocks(sized: DataFrame, sources: pd.DataFrame, settings: MixSettings) -> DataFrame:
    """Blocks in the mix: ``source_no, block, times``."""
    quotas, blocks = sources["slots"].to_numpy(np.int64), sources["blocks"].to_numpy(np.int64)
    slots, seed = settings.shard_slots, settings.seed
    n_shards = max(1, -(-int(quotas.sum()) // slots))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, own = shard_counts(quotas, int(shard), n_shards, slots, seed)
                for i in np.flatnonzero(own):
                    slot = np.arange(before[i], before[i] + own[i])
                    for again in np.unique(slot // blocks[i]):
                        at = slot[slot // blocks[i] == again] % blocks[i]
                        block = permuted(at, int(blocks[i]), hash((seed, int(i), int(again))) & (2**63 - 1))
                        yield pd.DataFrame({"source_no": int(i), "block": block})

    slots = sized.sparkSession.range(n_shards).mapInPandas(draw, "source_no int, block long")
    return slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))


def _placed(sized: DataFrame) -> DataFrame:
    """Add ``position``: the words of the same source before each document."""
    runs = max(1, sized.count() // RUN_DOCUMENTS)
    sized = sized.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(runs)))
    totals = sized.groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
    by_run = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "run", F.coalesce(F.sum("run_size").over(by_run), F.lit(0)).alias("run_start"))
    in_run = Window.partitionBy("source_no", "run").orderBy("doc_id", "text_key", "size")
    in_run = in_run.rowsBetween(Window.unboundedPreceding, -1)
    return (sized.withColumn("position", F.coalesce(F.sum("size").over(in_run), F.lit(0)))
            .join(totals, ["source_no", "run"])
            .withColumn("position", F.col("position") + F.col("run_start")).drop("run", "run_start"))


def mix_plan(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """What the mix takes of every document, from columns ``doc_id``, ``text`` and ``source``.

    Returns one row per row of ``docs``: ``doc_id, text_key, size, source_size, target,
    taken, pieces``. Sizes count words; a NULL text has none. ``taken`` counts the words in
    the mix, repeats included, and ``pieces`` lists them as ``(start, length, times)``.
    No document is taken more than ``most_repeats`` times. The result depends only on the
    documents and the settings.
    """
    sized = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    # Tells equal rows apart.
    sized = sized.withColumn("row_no", F.monotonically_increasing_id())
    sources = _source_targets(sized, settings)
    schema = pa.schema({"name": pa.string(), "source_no": pa.int32(), "source_size": pa.int64(), "target": pa.float64()})
    columns = [sources[c].tolist() for c in ("source", "source_no", "source_size", "target")]
    # Spark takes an Arrow table as it is; for rows it would start further Python workers, which stay.
    table = docs.sparkSession.createDataFrame(pa.Table.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema))
    placed = _placed(sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name"))

    words = settings.block_words
    last = F.floor((F.col("position") + F.col("size") - 1) / words)
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("position") / words), last))
    row = ["row_no", "source_no", "position", "doc_id", "text_key", "size", "source_size", "target"]
    pieces = placed.select(*row, F.explode_outer(blocks).alias("block"))
    start = F.greatest(F.lit(0), F.col("block") * words - F.col("position"))
    length = F.least("size", (F.col("block") + 1) * words - F.col("position")) - start
    # Spark takes the drawn blocks for a few rows, as they come from shard numbers: never broadcast them.
    drawn = _drawn_blocks(sized, sources, settings).hint("merge")
    pieces = pieces.join(drawn, ["source_no", "block"], "left")
    piece = F.when(F.col("times") > 0, F.struct(start.alias("start"), length.alias("length"), "times"))
    return (pieces.groupBy(*row).agg(F.coalesce(F.sum(length * F.col("times")), F.lit(0)).alias("taken"),
                                     F.sort_array(F.collect_list(piece)).alias("pieces"))
            .select("doc_id", "text_key", "size", "source_size", "target", "taken", "pieces"))


def cut_text(text: str, pieces: list, time: int) -> str:
    """The words of ``text`` that the mix takes for the ``time``-th time; gaps become line breaks."""
    words = [m.span() for m in re.finditer(WORD, text)]
    runs: list[list[int]] = []
    for start, length, times in pieces:
        if times < time:
            continue
        if runs and runs[-1][1] == start:
            runs[-1][1] = start + length
        else:
            runs.append([start, start + length])
    return "\n".join(text[words[a][0]:words[b - 1][1]] for a, b in runs)


def cut_texts(text: pa.Array, pieces: pa.Array, time: pa.Array) -> pa.Array:
    """:func:`cut_text` of every row; only a few rows at once become Python objects."""
    cut = [pa.array([], pa.string())]
    for low in range(0, len(text), CUT_ROWS):
        rows = zip(*(column.slice(low, CUT_ROWS).to_pylist() for column in (text, pieces, time)))
        cut.append(pa.array([cut_text(t, [(p["start"], p["length"], p["times"]) for p in ps], n) for t, ps, n in rows],
                            pa.string()))
    release_memory()
    return pa.concat_arrays(cut)


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix as documents: one row for each time that any words of a document are taken.

    Rows have the columns of ``docs``, with ``text`` cut to the words taken and ``n_chars``,
    if there, its length. Documents of which the mix takes nothing are absent.
    """
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("pieces")).alias("nth")
    plan = mix_plan(docs, settings).where("taken > 0").select("doc_id", "text_key", "pieces", nth).alias("plan")
    # Whatever the columns of a document are called, they stay apart from the plan's.
    keyed = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("text_key"), "source")
    same = Window.partitionBy("doc_id", "text_key").orderBy("source")
    keyed = keyed.withColumn("nth", F.row_number().over(same)).alias("own")
    chosen = keyed.join(plan, F.col("own.doc_id").eqNullSafe(F.col("plan.doc_id"))
                        & (F.col("own.text_key") == F.col("plan.text_key")) & (F.col("own.nth") == F.col("plan.nth")))
    times = F.sequence(F.lit(1), F.array_max(F.transform("pieces", lambda p: p["times"])).cast("int"))
    chosen = chosen.select("document", "pieces", F.explode(times).alias("time"))

    @F.arrow_udf("string")
    def cut(text: pa.Array, pieces: pa.Array, time: pa.Array) -> pa.Array:
        return cut_texts(text, pieces, time)

    chosen = chosen.select("document", cut(F.col("document")["text"], "pieces", "time").alias("taken"))
    values = {name: F.col("document")[name] for name in docs.columns} | {"text": F.col("taken")}
    if "n_chars" in values:
        values["n_chars"] = F.length("taken").cast(docs.schema["n_chars"].dataType)
    return chosen.select(*(value.alias(name) for name, value in values.items()))
