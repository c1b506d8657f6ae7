"""Latest-version selection per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, key: str | list[str], order: list[Column], together: bool = False) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order breaks ties).

    Rows are brought together by key before they are sorted. Otherwise Spark sorts each
    task's share of the input first, to drop older versions early; that holds a whole file
    split in memory, uncompressed, and drops little where keys repeat seldom. Rows that are
    ``together`` already, as in a table kept in buckets by key, stay where they are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = (df if together else df.repartition(*keys)).withColumn("_version_rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def version_order(modified: str, updated: str, tiebreak: list[str]) -> list[Column]:
    """Newest modification first, then newest update (NULL last), then ``tiebreak`` ascending."""
    return ([F.col(modified).desc(), F.col(updated).desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in tiebreak])
