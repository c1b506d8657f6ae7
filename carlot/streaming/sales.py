"""Streaming maintenance of current sales, monthly revenue and orphan alerts.

The sales extract is read as a file stream (each landed extract file is new
input). All three jobs keep, per sale id, the best version seen so far under
silver's total order, so results do not depend on arrival order or on how the
input is split into micro-batches, and a late row is never lost.

* :func:`run_latest_sales` uses Spark's stateful aggregation,
  ``max(struct(version key, row))`` per id in update mode; the state store
  holds one struct per sale and survives restarts through the checkpoint.
* :func:`run_monthly_revenue` must also retract a replaced version from its
  old month, which one aggregation cannot express: each micro-batch looks up
  the previous versions of its updated sales and folds (month, -old) and
  (month, +new) differences into the month totals. (A grouped-state Pandas
  function per sale did the same but called Python once per sale id, about
  ten times slower.)
* :func:`run_orphan_alerts` checks the references of every updated sale
  against the clean reference tables.

Sinks are :class:`ChangeLog` tables: a micro-batch commits its rows as one
version tagged with the batch id, and a batch already committed is skipped
when Spark replays it after a failure, so nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions import ntz
from carlot.plans.audits import ORPHAN_LINKS
from carlot.plans.silver import MODIFIED, SPECS, clean_rows, output_columns
from carlot.sources.storage import Warehouse

SALES = SPECS["silver_sales"]
SALE_COLUMNS = output_columns(SALES)
EPOCH = "_epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def file_stream_path(path: str) -> str:
    """A stream source path for ``path``, written as a glob so a single file also works."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def read_sales_stream(spark: SparkSession, path: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The sales extract as a stream; all new files form a micro-batch unless limited."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(file_stream_path(path))


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH_NTZ), c)


def version_key() -> Column:
    """``array<bigint>`` whose maximum is the best version under silver's order.

    Greatest modification time; then latest update, NULL last; then the
    tie-break columns ascending, NULL last (creation time last of them).
    Each ascending column contributes (is-not-NULL, negated value), money as
    whole cents, so arrays compare exactly like the silver ordering.
    """
    def asc_nulls_last(c: Column) -> list[Column]:
        return [c.isNotNull().cast("bigint"), F.coalesce(-c, F.lit(0))]

    parts: list[Column] = [_micros(F.col(MODIFIED)),
                           F.col("data_atualizacao").isNotNull().cast("bigint"),
                           F.coalesce(_micros(F.col("data_atualizacao")), F.lit(0))]
    for name in SALES.tiebreak:
        col = F.col(name)
        if name in ("data_venda", "data_inclusao"):
            col = _micros(col)
        elif name == "valor_pago":
            col = (col * 100).cast("bigint")
        parts += asc_nulls_last(col)
    return F.array(*[p.cast("bigint") for p in parts])


def best_versions(cleaned: DataFrame) -> DataFrame:
    """Best version per sale id among ``cleaned`` rows (batch or streaming)."""
    best = cleaned.groupBy(SALES.key).agg(
        F.max(F.struct(version_key().alias("k"),
                       F.struct(*[F.col(c) for c in SALE_COLUMNS]).alias("row"))).alias("_b"))
    return best.select("_b.row.*")


class ChangeLog:
    """A keyed table kept as committed batches of changed rows, exactly once per batch.

    Every ``compact_every`` batches the current rows are rewritten as one
    compacted version, so reading the table scans that version plus the
    batches after it rather than the whole history.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: list[str],
                 compact_every: int = 50):
        self.wh, self.name, self.key = warehouse, name, key
        self.compact_every = compact_every

    def committed_epochs(self) -> set[int]:
        return {c.meta.get("epoch") for c in self.wh.commits("stream", self.name)}

    def apply(self, rows: DataFrame, epoch: int) -> bool:
        """Commit ``rows`` (the batch's new versions of their keys); False if already done."""
        log = self.wh.commits("stream", self.name)
        if epoch in {c.meta.get("epoch") for c in log}:
            return False
        self.wh.write("stream", self.name, rows.withColumn(EPOCH, F.lit(epoch).cast("bigint")),
                      meta={"epoch": epoch})
        since = next((i for i in range(len(log) - 1, -1, -1) if log[i].meta.get("compacted")), -1)
        if len(log) - since >= self.compact_every:
            self.wh.write("stream", self.name, self._resolve(self.wh.commits("stream", self.name)),
                          meta={"epoch": epoch, "compacted": True})
        return True

    def _resolve(self, log) -> DataFrame:
        start = max((i for i, c in enumerate(log) if c.meta.get("compacted")), default=0)
        schema = T.StructType.fromJson(json.loads(log[-1].meta["schema"]))
        every = self.wh.spark.read.schema(schema).parquet(*[c.path for c in log[start:]])
        w = Window.partitionBy(*self.key).orderBy(F.col(EPOCH).desc())
        return (every.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .drop("_r"))

    def current(self) -> DataFrame | None:
        """Latest committed row per key across every batch."""
        log = self.wh.commits("stream", self.name)
        return self._resolve(log).drop(EPOCH) if log else None


def _run_to_end(changes: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed ``sink`` with the changes of every micro-batch until input runs out.

    State is kept in RocksDB, on the executors' disks, as it holds a row for every sale.
    """
    conf = changes.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (changes.writeStream.outputMode("update").foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def run_latest_sales(stream: DataFrame, table: ChangeLog, checkpoint: str) -> None:
    """Upsert the best version of every arriving sale into ``table`` until input runs out."""
    best = best_versions(clean_rows(stream, SALES))

    def sink(batch: DataFrame, epoch: int) -> None:
        table.apply(batch, epoch)

    _run_to_end(best, sink, checkpoint)


# -- monthly revenue with retractions ---------------------------------------------

ID_STATE = ["id_vendas", "ano_mes_venda", "valor_pago"]


def month_deltas(updated: DataFrame, previous: DataFrame | None) -> DataFrame:
    """(month, sales, revenue, paid sales) changes when ``updated`` versions replace ``previous``.

    Each updated sale adds +1 and its amount to its new month; if it had a
    previous version, that one's month gets -1 and minus its amount.
    """
    new = updated.select(F.col("ano_mes_venda").alias("ano_mes"), F.lit(1).alias("d_vendas"),
                         F.coalesce("valor_pago", F.lit(0)).cast("decimal(20,2)").alias("d_receita"),
                         F.col("valor_pago").isNotNull().cast("bigint").alias("d_pagas"))
    if previous is None:
        return new
    ids = updated.select(F.col("id_vendas").alias("_id"))
    old = previous.join(ids, previous["id_vendas"] == ids["_id"], "left_semi")
    gone = old.select(F.col("ano_mes_venda").alias("ano_mes"), F.lit(-1).alias("d_vendas"),
                      (-F.coalesce("valor_pago", F.lit(0))).cast("decimal(20,2)")
                      .alias("d_receita"),
                      (-F.col("valor_pago").isNotNull().cast("bigint")).alias("d_pagas"))
    return new.unionByName(gone)


def fold_month_deltas(deltas: DataFrame, current: DataFrame | None) -> DataFrame:
    """New totals of the months touched by ``deltas`` (a month can drop to zero sales)."""
    d = deltas.groupBy("ano_mes").agg(F.sum("d_vendas").alias("d_vendas"),
                                      F.sum("d_receita").alias("d_receita"),
                                      F.sum("d_pagas").alias("d_pagas"))
    if current is None:
        merged = d.select("ano_mes", F.col("d_vendas").alias("quantidade_vendas"),
                          F.col("d_receita").alias("_soma"), F.col("d_pagas").alias("_pagas"))
    else:
        cur = current.select(F.col("ano_mes").alias("_m"), "quantidade_vendas", "_soma", "_pagas")
        j = d.join(cur, d["ano_mes"].eqNullSafe(cur["_m"]), "left")
        merged = j.select(
            "ano_mes",
            (F.coalesce("quantidade_vendas", F.lit(0)) + F.col("d_vendas")).alias(
                "quantidade_vendas"),
            (F.coalesce("_soma", F.lit(0)) + F.col("d_receita")).alias("_soma"),
            (F.coalesce("_pagas", F.lit(0)) + F.col("d_pagas")).alias("_pagas"))
    return merged.select("ano_mes", F.col("quantidade_vendas").cast("bigint"),
                         F.col("_soma").cast("decimal(20,2)"), F.col("_pagas").cast("bigint"))


def month_totals(current: DataFrame | None) -> DataFrame | None:
    """The month table as published: months with sales, NULL revenue when none was paid."""
    if current is None:
        return None
    return (current.where(F.col("quantidade_vendas") > 0)
            .select("ano_mes", "quantidade_vendas",
                    F.when(F.col("_pagas") > 0, F.col("_soma")).cast("decimal(20,2)")
                    .alias("receita_total")))


def run_monthly_revenue(stream: DataFrame, months: ChangeLog, versions: ChangeLog,
                        checkpoint: str) -> None:
    """Keep per-month sale count and revenue current, correcting replaced versions.

    The best version per sale comes from Spark's stateful aggregation; each
    micro-batch looks up the previous version of just its updated sales in
    ``versions`` (month and amount per id), folds the differences into
    ``months``, then records the new versions. Months are committed first, so
    a batch replayed after a failure between the two commits only redoes the
    version record, which does not depend on earlier state.
    """
    best = best_versions(clean_rows(stream, SALES)).select(*ID_STATE)

    def sink(batch: DataFrame, epoch: int) -> None:
        if epoch not in months.committed_epochs():
            deltas = month_deltas(batch, versions.current())
            months.apply(fold_month_deltas(deltas, months.current()), epoch)
        versions.apply(batch, epoch)

    _run_to_end(best, sink, checkpoint)


# -- orphan alerts ------------------------------------------------------------------

REFERENCES = {"cliente": "orphan_sales_customer", "concessionaria": "orphan_sales_dealership",
              "veiculo": "orphan_sales_vehicle", "vendedor": "orphan_sales_seller"}
ALERT_COLUMNS = ["id_vendas", "referencia", "valor", "data_venda"]


def reference_flags(sales: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Per sale and reference kind: the stored value and whether it points nowhere."""
    out = None
    for ref, audit in REFERENCES.items():
        col, parent, key = ORPHAN_LINKS[audit]
        ids = parents[parent].select(F.col(key).alias("_pk")).distinct()
        part = (sales.join(ids, sales[col] == ids["_pk"], "left")
                .select("id_vendas", F.lit(ref).alias("referencia"),
                        F.col(col).alias("valor"), "data_venda",
                        F.col("_pk").isNull().alias("orfa")))
        out = part if out is None else out.unionByName(part)
    return out


def run_orphan_alerts(stream: DataFrame, parents: dict[str, DataFrame], table: ChangeLog,
                      checkpoint: str) -> None:
    """Re-check the references of every sale whose current version changed."""
    best = best_versions(clean_rows(stream, SALES))

    def sink(batch: DataFrame, epoch: int) -> None:
        table.apply(reference_flags(batch, parents), epoch)

    _run_to_end(best, sink, checkpoint)


def current_alerts(table: ChangeLog) -> DataFrame | None:
    cur = table.current()
    return None if cur is None else cur.where(F.col("orfa")).select(*ALERT_COLUMNS)
