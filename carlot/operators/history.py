"""Type-2 history (slowly changing dimension) of a keyed list.

Each version of a key carries the row as of its opening, ``valid_from`` and
``valid_to`` (NULL while open). A change in a tracked column, NULL-safe,
closes the open version and opens a new one; changes in other columns are
ignored; a key missing from a later list stays open.

:func:`apply_snapshot` applies one landed list to a stored history (the daily
step). :func:`replay_snapshots` builds the whole history from every landed
list at once with window functions: a new version starts wherever a key's
tracked values differ from its previous landing, so no per-load loop is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carlot.functions import ntz

VALID_FROM, VALID_TO, SNAPSHOT_ID = "valid_from", "valid_to", "snapshot_id"


def snapshot_id(key: str) -> Column:
    """MD5 of the key and the version's opening time (``yyyy-MM-dd HH:mm:ss``)."""
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("|"),
                          F.date_format(F.col(VALID_FROM), "yyyy-MM-dd HH:mm:ss")))


def _changed(tracked: Sequence[str], left: str, right: str) -> Column:
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return ~same


def _finish(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return df.select(snapshot_id(key).alias(SNAPSHOT_ID), *columns, VALID_FROM, VALID_TO)


def replay_snapshots(landed: DataFrame, key: str, tracked: Sequence[str], load_col: str,
                     columns: Sequence[str]) -> DataFrame:
    """History after applying every landed list in ``load_col`` order."""
    rows = landed.select(*columns, load_col).dropDuplicates([key, load_col])
    by_key = Window.partitionBy(key).orderBy(load_col)
    prev = rows.select("*", *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in tracked],
                       F.row_number().over(by_key).alias("_seq"))
    starts = prev.where((F.col("_seq") == 1) | _changed(tracked, "", "_prev_"))
    versions = starts.select(*columns, F.col(load_col).cast("timestamp_ntz").alias(VALID_FROM))
    closed = versions.withColumn(VALID_TO, F.lead(VALID_FROM).over(
        Window.partitionBy(key).orderBy(VALID_FROM)))
    return _finish(closed, key, columns)


def apply_snapshot(history: DataFrame | None, current: DataFrame, key: str,
                   tracked: Sequence[str], columns: Sequence[str],
                   at: dt.datetime) -> DataFrame:
    """History after one landed list ``current`` arrives at time ``at``."""
    at_lit = ntz(at)
    cur = current.select(*columns).dropDuplicates([key])
    if history is None:
        return _finish(cur.withColumns({VALID_FROM: at_lit,
                                        VALID_TO: ntz(None)}),
                       key, columns)
    hist = history.select(*columns, VALID_FROM, VALID_TO)
    open_ = hist.where(F.col(VALID_TO).isNull()).select(
        F.col(key).alias("_open_key"), *[F.col(c).alias(f"_open_{c}") for c in tracked])
    cmp = cur.join(open_, cur[key] == open_["_open_key"], "left")
    opening = cmp.where(F.col("_open_key").isNull() | _changed(tracked, "", "_open_"))
    closing_keys = opening.where(F.col("_open_key").isNotNull()).select(
        F.col(key).alias("_close_key"))
    marked = hist.join(closing_keys, (hist[key] == closing_keys["_close_key"])
                       & hist[VALID_TO].isNull(), "left")
    kept = marked.select(*columns, VALID_FROM,
                         F.when(F.col("_close_key").isNotNull(), at_lit)
                         .otherwise(F.col(VALID_TO)).alias(VALID_TO))
    new = opening.select(*columns, at_lit.alias(VALID_FROM),
                         ntz(None).alias(VALID_TO))
    return _finish(kept.unionByName(new), key, columns)


def states_by_landing(rows: DataFrame, key: Sequence[str], order: Sequence[Column], load_col: str,
                      columns: Sequence[str]) -> DataFrame:
    """Each key's current row after every load that brought one of its rows.

    The current row is the first under ``order`` among all landed so far. Ranking a key's rows
    once makes that the smallest rank so far, so a late, older row changes nothing.
    """
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    landed = ranked.groupBy(*key, load_col).agg(F.min(F.struct("_rank", *columns)).alias("_best"))
    so_far = Window.partitionBy(*key).orderBy(load_col).rowsBetween(Window.unboundedPreceding, 0)
    states = landed.withColumn("_best", F.min("_best").over(so_far))
    return states.select(*key, load_col, *[F.col(f"_best.{c}").alias(c) for c in columns])


def changed_since_last(tracked: Sequence[str], by_key: WindowSpec) -> Column:
    """Whether a state is its key's first or differs in a ``tracked`` column from the one before."""
    differs = [~F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in tracked]
    return reduce(or_, differs, F.row_number().over(by_key) == 1)
