"""Stored history of a keyed table: every version of a row with the extracts between which it held.

Open versions lie in parts of their own and closed ones in a part for each month in which they
closed, so a further extract reads the keys of open versions and rewrites only the parts that it
changes. Rows, ranges and the last applied extract become visible in one commit: a run that stops
midway leaves the table as of its last commit, and the next run goes on from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions import ntz
from carlot.operators.history import VALID_FROM, VALID_TO, changed_since_last
from carlot.operators.incremental import upsert_parts
from carlot.sources.storage import Warehouse

PART = "_part"
OPEN, CLOSED = "open-", "closed-"  # in this order, open parts sort after all closed ones


class VersionedTable:
    """Versions of rows in a warehouse table, one open version per key.

    ``states`` turns rows into one row per key and extract: what the key stood at after it. It
    gets a key's open version among the rows, as if landed when that version opened. A change in a
    ``tracked`` column opens a version; ``carried`` columns follow the latest state, so that later
    rows can be compared with it. ``spread`` divides open versions into a few parts, such as months.
    Key columns must not be NULL.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str], tracked: Sequence[str],
                 load_col: str, states: Callable[[DataFrame], DataFrame], carried: Sequence[str] = (),
                 spread: str | None = None, layer: str = "snapshots"):
        self.warehouse, self.layer, self.name = warehouse, layer, name
        self.key, self.tracked, self.carried = list(key), list(tracked), list(carried)
        self.load_col, self.states, self.spread = load_col, states, spread

    def applied_until(self) -> dt.datetime | None:
        """The last extract in the table."""
        commit = self.warehouse.latest(self.layer, self.name)
        return None if commit is None else dt.datetime.fromisoformat(commit.meta["until"])

    def pending(self, rows: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """Rows landed after the last applied extract, up to ``until``."""
        done, at = self.applied_until(), F.col(self.load_col)
        rows = rows if done is None else rows.where(at > ntz(done))
        return rows if until is None else rows.where(at <= ntz(until))

    def advance(self, rows: DataFrame, until: dt.datetime | None = None) -> bool:
        """Apply every extract not applied yet, up to ``until``, in one commit; False if there is none."""
        new = self.pending(rows, until)
        last = new.agg(F.max(self.load_col)).first()[0]
        if last is None:
            return False
        columns = [*self.key, *self.tracked, *self.carried]
        new = new.select(*columns, self.load_col)
        stored = self.warehouse.read_or_none(self.layer, self.name)
        if stored is not None:
            held = stored.where(F.col(PART).startswith(OPEN)).join(new.select(*self.key).distinct(), self.key, "left_semi")
            new = new.unionByName(held.select(*columns, F.col(VALID_FROM).alias(self.load_col)))
        upsert_parts(self.warehouse, self.layer, self.name, self._versions(self.states(new)), [*self.key, VALID_FROM],
                     PART, meta={"until": last.isoformat()}, replaceable=F.col(PART).startswith(OPEN))
        return True

    def catch_up(self, rows: DataFrame, extracts_per_commit: int = 400) -> int:
        """Apply all extracts not applied yet in steps, each a commit to resume from; the number of steps."""
        landed = [r[0] for r in self.pending(rows).select(self.load_col).distinct().orderBy(self.load_col).collect()]
        steps = [landed[min(i + extracts_per_commit, len(landed)) - 1] for i in range(0, len(landed), extracts_per_commit)]
        for until in steps:
            self.advance(rows, until)
        return len(steps)

    def _versions(self, states: DataFrame) -> DataFrame:
        """One row per version: its latest state and its range."""
        by_key = Window.partitionBy(*self.key).orderBy(self.load_col)
        so_far = by_key.rowsBetween(Window.unboundedPreceding, 0)
        starts = states.withColumn("_starts", changed_since_last(self.tracked, by_key))
        ranges = starts.select(
            *self.key, *self.tracked, *self.carried,
            F.last(F.when(F.col("_starts"), F.col(self.load_col)), ignorenulls=True).over(so_far).alias(VALID_FROM),
            F.lead(self.load_col).over(by_key).alias(VALID_TO),
            F.coalesce(F.lead("_starts").over(by_key), F.lit(True)).alias("_ends")).where("_ends").drop("_ends")
        spread: Column = F.lit("all") if self.spread is None else F.coalesce(F.col(self.spread), F.lit("none"))
        return ranges.withColumn(PART, F.when(F.col(VALID_TO).isNull(), F.concat(F.lit(OPEN), spread)).otherwise(
            F.concat(F.lit(CLOSED), F.date_format(VALID_TO, "yyyy-MM"))))

    def read(self) -> DataFrame:
        """All versions, closed and open."""
        return self.warehouse.read(self.layer, self.name).drop(PART)

    def as_of(self, at: dt.datetime) -> DataFrame:
        """The table as it stood at a time; parts that closed in earlier months are not read."""
        stored = self.warehouse.read(self.layer, self.name).where(F.col(PART) >= f"{CLOSED}{at:%Y-%m}")
        holds = (F.col(VALID_FROM) <= ntz(at)) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > ntz(at)))
        return stored.where(holds).drop(PART, VALID_FROM, VALID_TO)
