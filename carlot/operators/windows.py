"""Measures over aggregated rows: rank, growth, share and winner per group.

All of them run after aggregation, so they see one row per entity and period
rather than raw sales. Growth windows are partitioned by entity (a handful of
periods each). A period can hold a number of entities that grows with the
data, so winners are picked by an aggregate, and customers, who are many, are
ranked and given their share without one task per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions import percentage_change, safe_divide
from carlot.sources.storage import stage


def rank_in_period(period: str | Sequence[str], measure: str) -> Column:
    """Rank by ``measure`` descending within the period, NULLs first, gaps after ties."""
    parts = [period] if isinstance(period, str) else list(period)
    w = Window.partitionBy(*parts).orderBy(F.col(measure).desc_nulls_first())
    return F.rank().over(w).cast("bigint")


def period_growth(entity: str | Sequence[str] | None, period: str, measure: str) -> Column:
    """Growth against the entity's previous row by period ascending (NULL period last).

    Periods without a row are skipped; the first row, or a NULL or zero
    previous value, gives NULL. ``entity=None`` compares consecutive rows of the
    whole (already small, one row per period) input.
    """
    parts = [] if entity is None else ([entity] if isinstance(entity, str) else list(entity))
    order = F.col(period).asc_nulls_last()
    w = Window.partitionBy(*parts).orderBy(order) if parts else Window.orderBy(order)
    return percentage_change(F.col(measure), F.lag(measure).over(w))


def with_share(df: DataFrame, period: str, measure: str, alias: str) -> DataFrame:
    """Add ``measure`` over its period's total; NULL when that total is NULL or 0.

    One task sums a period, as for :func:`with_rank`.
    """
    total = F.sum(measure).over(Window.partitionBy(period))
    return df.withColumn(alias, safe_divide(F.col(measure), total))


def with_rank(df: DataFrame, period: str, measure: str, alias: str) -> DataFrame:
    """Add the rank by ``measure`` descending within the period (NULLs first, gaps after ties).

    One task ranks a period: for sellers, dealerships and regions. Customers are too many
    and use :func:`distributed_rank`.
    """
    return df.withColumn(alias, rank_in_period(period, measure))


def distributed_rank(df: DataFrame, period: str, measure: str, alias: str,
                     partitions: int | None = None, share: str | None = None) -> DataFrame:
    """Rank within period without gathering a period into one task.

    Rows are range-partitioned on (period, measure descending, NULLs first), so
    each partition holds a contiguous stretch of each period's order and equal
    values never straddle two partitions. A row's rank is its rank inside its
    partition plus the number of rows of its period in earlier partitions; those
    offsets come from per-partition counts, at most one row per partition and
    period. The partitioned rows are stored once so both passes see the same
    partitioning. With ``share``, a column of that name holds ``measure`` over its period's
    total, as :func:`with_share` gives it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(measure).desc_nulls_first()
    ranged = stage(df.repartitionByRange(n, F.col(period).asc_nulls_first(), order)
                   .withColumn("_pid", F.spark_partition_id()), "rank")
    counts = sorted(ranged.groupBy("_pid", period).agg(F.count(F.lit(1)).alias("_n")).collect(),
                    key=lambda r: r[0])
    seen: dict = {}
    offsets = []
    for pid, value, count in counts:
        offsets.append((pid, value, seen.get(value, 0)))
        seen[value] = seen.get(value, 0) + count
    schema = T.StructType([T.StructField("_opid", T.IntegerType()),
                           T.StructField("_operiod", df.schema[period].dataType),
                           T.StructField("_offset", T.LongType())])
    off = spark.createDataFrame(offsets, schema)
    local = ranged.withColumn("_local", F.rank().over(
        Window.partitionBy("_pid", period).orderBy(order)))
    joined = local.join(F.broadcast(off), (local["_pid"] == off["_opid"])
                        & local[period].eqNullSafe(off["_operiod"]), "left")
    columns = [*df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(alias)]
    if share is not None:
        totals = ranged.groupBy(F.col(period).alias("_period")).agg(F.sum(measure).alias("_period_total"))
        joined = joined.join(F.broadcast(totals), local[period].eqNullSafe(totals["_period"]), "left")
        columns.append(safe_divide(F.col(measure), F.col("_period_total")).alias(share))
    return joined.select(*columns)


def top_one_per_group(df: DataFrame, group: str, label: str, key: Column) -> DataFrame:
    """The ``label`` with the smallest ``key`` (a struct encoding the order) per ``group``.

    An aggregate, not a window: each task keeps one candidate per group and
    the shuffle moves one row per group and task.
    """
    best = df.groupBy(group).agg(F.min(F.struct(key.alias("k"), F.col(label).alias("v")))
                                 .alias("_best"))
    return best.select(group, F.col("_best.v").alias(label))
