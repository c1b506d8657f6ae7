"""Join shapes used by the warehouse.

No join is hinted: adaptive execution turns a shuffle join into a broadcast when
a side turns out small, and splits skewed partitions when a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                how: str = "left") -> DataFrame:
    """Left equi-join: unmatched rows stay, with NULL attributes."""
    return df.join(dim, on, how)


def flatten_hierarchy(df: DataFrame, levels: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain left joins up a hierarchy (e.g. dealership -> city -> state).

    Each level is ``(parent, key)``: ``key`` is a column of the rows so far and
    the parent's id column. A missing link leaves that level and the levels
    above it NULL.
    """
    out = df
    for parent, key in levels:
        out = out.join(parent, key, "left")
    return out


def map_with_fallback(df: DataFrame, mapping: DataFrame, left_key: str, right_key: str,
                      fallbacks: dict[str, Column]) -> DataFrame:
    """Synonym lookup on an exact key; an unmapped row gets ``fallbacks[col]`` instead."""
    m = mapping.select(F.col(right_key).alias("_map_key"),
                       *[F.col(c).alias(f"_map_{c}") for c in fallbacks])
    joined = df.join(F.broadcast(m), df[left_key] == m["_map_key"], "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_map_key").isNull(), fb).otherwise(F.col(f"_map_{c}")).alias(c)
          for c, fb in fallbacks.items()])
    return out


def band_join(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str) -> DataFrame:
    """Left range join: ``lo <= value <= hi``, a NULL ``hi`` meaning no upper limit.

    No band (or a NULL value) gives one row with NULL band columns; overlapping
    bands give one row each.
    """
    cond = (df[value] >= bands[lo]) & (bands[hi].isNull() | (df[value] <= bands[hi]))
    return df.join(bands, cond, "left")


def anti_join(child: DataFrame, parent: DataFrame, child_key: str,
              parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key never matches, so it is kept.

    Rows with a NULL key skip the join: in a shuffle join they would all hash
    to one task, however many there are.
    """
    pk = parent_key or child_key
    parents = parent.select(F.col(pk).alias("_parent_key")).distinct()
    keyed = child.where(F.col(child_key).isNotNull())
    unmatched = keyed.join(parents, keyed[child_key] == parents["_parent_key"], "left_anti")
    return unmatched.unionByName(child.where(F.col(child_key).isNull()))


def one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pair two single-row aggregates side by side (the only cross join allowed)."""
    return a.crossJoin(b)
