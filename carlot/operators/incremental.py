"""Incremental maintenance: high-water-mark filtering and keyed upserts.

A daily run keeps only rows modified at or after ``max(modified in target) -
lookback`` and replaces the target rows whose keys appear in the batch (the
batch always wins, deletes at the source never propagate).
:func:`watermark_filter` then :func:`upsert` is that one step.

Replaying a long history of extracts step by step would run one Spark job
chain per extract. :func:`replay_high_water_mark` computes the same final table
with a handful of distributed jobs: the only thing carried from one extract
to the next is a single timestamp (the target's high-water mark), so the driver
scans a per-extract summary (one row per extract, bounded by the number of
days, not by the data) to derive every extract's watermark, and one
distributed pass then applies all of them at once.

The scan assumes the high-water mark never falls. It can fall in one case: a
batch replaces the row holding the maximum with an older version. After each
scan a distributed check collects the rows that hold each step's maximum (a
handful per extract) and confirms one is still current; at the first step
where none is, the exact maximum is recomputed and the scan restarts there.
The result is exact in every case, and costs one extra round per fall.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.expressions import EPOCH_1900, ntz
from carlot.sources.storage import Warehouse, stage

# Stands for "still current" when a version has no later accepted version.
OPEN_END = dt.datetime(9999, 12, 31)


def high_water_mark(target: DataFrame | None, modified: str,
                    floor: dt.datetime = EPOCH_1900) -> dt.datetime:
    """Greatest ``modified`` in the target, or ``floor`` when it is empty (one scalar)."""
    if target is None:
        return floor
    value = target.agg(F.max(modified)).first()[0]
    return floor if value is None else value


def watermark_filter(batch: DataFrame, target: DataFrame | None, modified: str,
                     lookback: dt.timedelta, row_filter=None) -> DataFrame:
    """Rows of ``batch`` modified at or after the target's high-water mark minus ``lookback``.

    ``row_filter(bound)`` may supply an equivalent predicate on stored columns
    (so the scan can push it down); by default ``batch[modified] >= bound``.
    The mark is one scalar aggregate over the target; an empty target keeps all rows.
    """
    bound = high_water_mark(target, modified) - lookback
    if row_filter is not None:
        return batch.where(row_filter(bound))
    return batch.where(F.col(modified) >= ntz(bound))


def upsert(target: DataFrame | None, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the batch."""
    if target is None:
        return batch
    keys = [key] if isinstance(key, str) else key
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def upsert_parts(warehouse: Warehouse, layer: str, name: str, batch: DataFrame, key: str | list[str], column: str,
                 meta: dict | None = None, replaceable: Column | None = None) -> DataFrame:
    """:func:`upsert` a stored table kept in parts by ``column``, rewriting only the parts concerned.

    These are the parts of the batch's rows and of the rows that they replace, so a row that
    moves to another part leaves its old one. Only keys are read of the other parts, and none of
    parts outside ``replaceable``, a condition that holds for every row the batch may replace.
    """
    target = warehouse.read_or_none(layer, name)
    if target is None or "parts" not in warehouse.latest(layer, name).meta:
        return warehouse.write_parts(layer, name, upsert(target, batch, key), column, meta=meta)
    batch = stage(batch, "batch")
    keys = [key] if isinstance(key, str) else key
    candidates = target if replaceable is None else target.where(replaceable)
    replaced = candidates.select(*keys, column).join(batch.select(*keys).distinct(), keys, "left_semi").select(column)
    # Few values, such as months.
    touched = [r[0] for r in replaced.union(batch.select(column)).distinct().collect()]
    known = [value for value in touched if value is not None]
    concerned = F.col(column).isin(known) | (F.col(column).isNull() if None in touched else F.lit(False))
    return warehouse.write_parts(layer, name, upsert(target.where(concerned), batch, key), column,
                                 touched=touched, meta=meta)


@dataclass
class Replay:
    """Outcome of replaying extracts through a high-water-mark filter."""

    accepted: DataFrame      # every accepted version, with its extract
    latest: DataFrame        # the target after the last extract: one row per key
    watermarks: list[tuple[dt.datetime, dt.datetime]]  # (extract, its lower bound)
    rounds: int              # scans needed (1 + number of falls of the mark)
    falls: list[tuple[dt.datetime, dt.datetime]]  # (extract, exact mark after it) per fall


def _holders_cover(holders: dict[dt.datetime, list[tuple[int, int]]], value: dt.datetime,
                   i: int) -> bool:
    return any(start <= i < end for start, end in holders.get(value, ()))


def replay_high_water_mark(versions: DataFrame, key: str, extract: str, modified: str,
                           lookback: dt.timedelta,
                           floor: dt.datetime = EPOCH_1900, stored: bool = False) -> Replay:
    """Replay extracts in order through ``modified >= mark - lookback`` and keyed upserts.

    ``versions`` holds at most one row per (key, extract): the version each
    extract offers for the key. The target starts empty. Versions that are read from
    ``stored`` files are not written again.
    """
    spark = versions.sparkSession
    # Read four or more times below: computed once, stored in the shared folder.
    versions = versions if stored else stage(versions, "replay-versions")
    summary = (versions.groupBy(extract).agg(F.max(modified).alias("_m"))
               .orderBy(extract).collect())
    extracts = [r[0] for r in summary]
    top = [r[1] for r in summary]
    n = len(extracts)
    index_of = {e: i for i, e in enumerate(extracts)}
    bounds: list[dt.datetime | None] = [None] * n
    ts = T.TimestampNTZType()
    wm_schema = T.StructType([T.StructField(extract, ts), T.StructField("_w", ts)])

    start, mark, rounds = 0, floor, 0
    falls: list[tuple[dt.datetime, dt.datetime]] = []
    while True:
        rounds += 1
        running = mark
        marks: list[dt.datetime] = [floor] * n
        for i in range(start, n):
            bounds[i] = running - lookback
            if top[i] >= bounds[i]:
                running = max(running, top[i])
            marks[i] = running
        wm = spark.createDataFrame(list(zip(extracts, bounds)), wm_schema)
        accepted = (versions.join(F.broadcast(wm), extract)
                    .where(F.col(modified) >= F.col("_w")))
        chain = accepted.select(key, extract, modified, F.lead(extract).over(
            Window.partitionBy(key).orderBy(extract)).alias("_next"))

        values = sorted({m for m in marks[start:] if m > floor})
        if not values:
            break
        vdf = spark.createDataFrame([(v,) for v in values],
                                    T.StructType([T.StructField("_v", ts)]))
        # Rows holding a step's maximum, reduced on the executors to the longest
        # validity per (value, first extract): at most one row per extract reaches
        # the driver however many rows tie on a timestamp.
        open_end = ntz(OPEN_END)
        rows = (chain.join(F.broadcast(vdf), chain[modified] == vdf["_v"])
                .groupBy(modified, extract)
                .agg(F.max(F.coalesce(F.col("_next"), open_end)).alias("_end"))
                .collect())
        holders: dict[dt.datetime, list[tuple[int, int]]] = {}
        for m, e, end in rows:
            holders.setdefault(m, []).append(
                (index_of[e], n if end == OPEN_END else index_of[end]))
        fall = next((i for i in range(start, n)
                     if marks[i] > floor and not _holders_cover(holders, marks[i], i)), None)
        if fall is None:
            break
        at = extracts[fall]
        exact = (chain.where((F.col(extract) <= ntz(at))
                             & (F.col("_next").isNull()
                                | (F.col("_next") > ntz(at))))
                 .agg(F.max(modified)).first()[0])
        mark = floor if exact is None else exact
        falls.append((at, mark))
        start = fall + 1

    accepted = stage(accepted, "replay-accepted")
    latest = (accepted.withColumn("_rank", F.row_number().over(
        Window.partitionBy(key).orderBy(F.col(extract).desc())))
        .where(F.col("_rank") == 1).drop("_rank", "_w"))
    return Replay(accepted.drop("_w"), latest, list(zip(extracts, bounds)), rounds, falls)

