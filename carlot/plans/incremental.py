"""Incremental silver sales and sales fact.

Daily operation processes one landed extract at a time:
:meth:`IncrementalSales.process` filters the extract by the silver table's
high-water mark (minus the lookback), upserts it, then refreshes the fact by
the fact's own high-water mark, committing each table per extract. The commit
log records which extract each version covers, so a restart resumes at the
first unprocessed extract.

Backfills use :func:`catch_up_silver_sales`, :func:`replay_silver_sales` and :func:`replay_fact_sales`, which
reach the same tables without a job chain per extract (see
:func:`carlot.operators.incremental.replay_high_water_mark`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.functions import modified_since, ntz
from carlot.operators.dedup import dedup_latest, version_order
from carlot.operators.incremental import Replay, replay_high_water_mark, upsert_parts, \
    watermark_filter
from carlot.plans.fact import FACT_COLUMNS, SALE_MONTH
from carlot.plans.layers import Layers
from carlot.plans.silver import MODIFIED, PROCESSED_AT, RUN_ID, SPECS, clean_rows, \
    latest_versions, output_columns
from carlot.sources.storage import Warehouse

SALES = SPECS["silver_sales"]
EXTRACT = "_loaded_at"
SILVER_COLUMNS = output_columns(SALES)


def _lookback(run: RunContext) -> dt.timedelta:
    return dt.timedelta(minutes=run.settings.lookback_minutes)


def sale_versions(raw_sales: DataFrame) -> DataFrame:
    """The version each extract offers per sale: cleaned rows, one per (id, extract)."""
    cleaned = clean_rows(raw_sales, SALES, keep=(EXTRACT,))
    return dedup_latest(cleaned, [SALES.key, EXTRACT],
                        version_order(MODIFIED, "data_atualizacao", list(SALES.tiebreak)))


def replay_silver_sales(raw_sales: DataFrame, run: RunContext) -> Replay:
    """Silver sales after replaying every landed extract in order (target starts empty)."""
    return replay_high_water_mark(sale_versions(raw_sales), SALES.key, EXTRACT, MODIFIED,
                                  _lookback(run))


def catch_up_silver_sales(warehouse: Warehouse, raw_sales: DataFrame, run: RunContext,
                          extracts_per_commit: int = 1_500) -> DataFrame:
    """Bring stored silver sales up to the latest extract, from the first one not applied yet.

    The stored rows stand for one extract, landed when the table was last brought up to date: all of
    them pass, and their newest modification is the mark from which the replay goes on. Each
    step commits the rows it accepted with its last extract, so a stopped run loses one step at most,
    and other rows keep the stamps of earlier runs.
    """
    layer, name = "silver", "silver_sales"
    commit = warehouse.latest(layer, name)
    done = None if commit is None else dt.datetime.fromisoformat(commit.meta["extract"])
    at = F.col(EXTRACT)
    landed = [r[0] for r in (raw_sales if done is None else raw_sales.where(at > ntz(done)))
              .select(EXTRACT).distinct().orderBy(EXTRACT).collect()]
    for i in range(0, len(landed), extracts_per_commit):
        until = landed[min(i + extracts_per_commit, len(landed)) - 1]
        new = raw_sales.where((at >= ntz(landed[i])) & (at <= ntz(until)))
        offered, held = sale_versions(new), warehouse.read_or_none(layer, name)
        if held is not None:
            offered = offered.unionByName(held.select(*SILVER_COLUMNS, ntz(done).alias(EXTRACT)))
        accepted = replay_high_water_mark(offered, SALES.key, EXTRACT, MODIFIED, _lookback(run)).latest
        rows = stamp_by_extract(accepted.where(at >= ntz(landed[i])), run).drop(EXTRACT)
        upsert_parts(warehouse, layer, name, rows, SALES.key, SALE_MONTH,
                     meta={"extract": until.isoformat(), "run_id": run.run_id})
        done = until
    stored = warehouse.read_or_none(layer, name)
    return silver_rows(sale_versions(raw_sales) if stored is None else stored)


def replay_fact_sales(silver_replay: Replay, run: RunContext) -> Replay:
    """Which silver versions the fact picks up, replaying its own high-water mark.

    After each extract the fact re-reads the silver rows at or after its own
    mark. With dimensions fixed, re-reading a row it already holds changes
    nothing, so a version needs to be offered only when silver accepts it, and
    again right after the fact's mark falls: then every version still current
    at the next extract and at or above the lowered bound is offered there
    once more. Offers only grow, so the loop ends; each pass is one replay.
    """
    lookback = _lookback(run)
    accepted = silver_replay.accepted
    current_until = accepted.withColumn("_next", F.lead(EXTRACT).over(
        Window.partitionBy(SALES.key).orderBy(EXTRACT)))
    all_extracts = [e for e, _ in silver_replay.watermarks]
    offers, handled = accepted, set()
    while True:  # every fall is handled once
        # What silver accepted is stored already.
        replay = replay_high_water_mark(offers, SALES.key, EXTRACT, MODIFIED, lookback, stored=offers is accepted)
        pending = [(at, mark) for at, mark in replay.falls if at not in handled]
        if not pending:
            return replay
        for at, mark in pending:
            handled.add(at)
            later = [e for e in all_extracts if e > at]
            if not later:
                continue
            nxt = ntz(later[0])
            again = (current_until
                     .where((F.col(EXTRACT) < nxt)
                            & (F.col("_next").isNull() | (F.col("_next") > nxt))
                            & (F.col(MODIFIED) >= ntz(mark - lookback)))
                     .drop("_next").withColumn(EXTRACT, nxt))
            offers = offers.unionByName(again)
        offers = dedup_latest(offers, [SALES.key, EXTRACT], [F.col(MODIFIED).desc()])


def silver_rows(latest: DataFrame) -> DataFrame:
    return latest.select(*SILVER_COLUMNS)


def stamp_by_extract(df: DataFrame, run: RunContext) -> DataFrame:
    """Stamp each row with the run and, as processing time, the extract that brought it."""
    return df.withColumns({RUN_ID: F.lit(run.run_id),
                           PROCESSED_AT: F.col(EXTRACT).cast("timestamp")})


def missed_late_sales(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Sales where the incrementally kept silver table disagrees with a full rebuild."""
    compared = ("valor_pago", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes",
                "data_venda", MODIFIED)
    inc = incremental.select(F.col("id_vendas").alias("_id"),
                             *[F.col(c).alias(f"_inc_{c}") for c in compared])
    joined = full.join(inc, full["id_vendas"] == inc["_id"], "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_inc_{c}"))
    return (joined.where(F.col("_id").isNull() | ~same)
            .select("id_vendas",
                    F.when(F.col("_id").isNull(), F.lit("ausente"))
                    .otherwise(F.lit("desatualizada")).alias("situacao"),
                    F.col(MODIFIED).alias("modificado_completo"),
                    F.col(f"_inc_{MODIFIED}").alias("modificado_incremental")))


class IncrementalSales:
    """Day-by-day maintenance of silver sales and the fact in a warehouse.

    ``layers`` supplies the dimensions the fact is enriched with and the
    warehouse both tables are committed to.
    """

    def __init__(self, layers: Layers):
        if layers.warehouse is None:
            raise ValueError("incremental maintenance needs a warehouse to commit to")
        self.layers = layers
        self.wh = layers.warehouse
        self.run = layers.run

    def processed(self, layer: str = "gold", name: str = "fact_sales") -> list[dt.datetime]:
        """Extracts already committed to a table (the fact by default)."""
        return [dt.datetime.fromisoformat(c.meta["extract"])
                for c in self.wh.commits(layer, name) if c.meta.get("extract")]

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns({RUN_ID: F.lit(self.run.run_id),
                               PROCESSED_AT: F.lit(self.run.started_at).cast("timestamp")})

    def silver_step(self, raw_extract: DataFrame, extract: dt.datetime) -> DataFrame:
        """Filter one extract by silver's high-water mark and upsert it; commit."""
        silver = self.wh.read_or_none("silver", "silver_sales")
        batch = watermark_filter(raw_extract, silver, MODIFIED, _lookback(self.run),
                                 row_filter=modified_since)
        chosen = latest_versions(clean_rows(batch, SALES), SALES).select(*SILVER_COLUMNS)
        return upsert_parts(self.wh, "silver", "silver_sales", self._stamp(chosen), SALES.key, SALE_MONTH,
                            meta={"extract": extract.isoformat(), "run_id": self.run.run_id})

    def fact_step(self, extract: dt.datetime) -> DataFrame:
        """Enrich silver rows past the fact's own high-water mark and upsert them; commit."""
        silver = self.wh.read("silver", "silver_sales")
        fact = self.wh.read_or_none("gold", "fact_sales")
        picked = watermark_filter(silver, fact, MODIFIED, _lookback(self.run))
        rows = self._stamp(self.layers.enrich(picked.select(*SILVER_COLUMNS)))
        return upsert_parts(self.wh, "gold", "fact_sales", rows, "id_vendas", SALE_MONTH,
                            meta={"extract": extract.isoformat(), "run_id": self.run.run_id})

    def process(self, raw_extract: DataFrame, extract: dt.datetime) -> None:
        """Apply one landed extract to silver sales, then to the fact."""
        done = self.processed("silver", "silver_sales")
        if not done or max(done) < extract:
            self.silver_step(raw_extract, extract)
        self.fact_step(extract)

    def resume(self, raw_sales: DataFrame) -> int:
        """Process, in order, every landed extract the fact has not committed yet.

        A run stopped between the silver and the fact commit of an extract
        resumes with that extract's fact step only.
        """
        available = [r[0] for r in
                     raw_sales.select(EXTRACT).distinct().orderBy(EXTRACT).collect()]
        done = self.processed()
        last = max(done) if done else None
        todo = [e for e in available if last is None or e > last]
        for e in todo:
            self.process(raw_sales.where(F.col(EXTRACT) == ntz(e)), e)
        return len(todo)

    def silver(self) -> DataFrame:
        return self.wh.read("silver", "silver_sales").select(*SILVER_COLUMNS)

    def fact(self) -> DataFrame:
        return self.wh.read("gold", "fact_sales").select(*FACT_COLUMNS)



def replay_summary(spark, silver: Replay, fact: Replay) -> DataFrame:
    """Per extract: both lower bounds, sales accepted, and table sizes after it.

    Sizes come from each id's first accepted extract, counted per extract and
    summed in extract order over the summary (one row per extract, so small).
    """
    def per_extract(replay: Replay, name: str) -> DataFrame:
        bounds = spark.createDataFrame(replay.watermarks,
                                       f"{EXTRACT} timestamp_ntz, limite_{name} timestamp_ntz")
        accepted = replay.accepted.groupBy(EXTRACT).agg(
            F.count(F.lit(1)).alias(f"aceitas_{name}"))
        first = (replay.accepted.groupBy(SALES.key).agg(F.min(EXTRACT).alias(EXTRACT))
                 .groupBy(EXTRACT).agg(F.count(F.lit(1)).alias(f"novas_{name}")))
        return bounds.join(accepted, EXTRACT, "left").join(first, EXTRACT, "left")

    joined = (per_extract(silver, "silver").join(per_extract(fact, "fato"), EXTRACT, "left")
              .fillna(0, subset=["aceitas_silver", "novas_silver", "aceitas_fato",
                                 "novas_fato"]))
    upto = Window.orderBy(EXTRACT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        F.col(EXTRACT).alias("extracao"), "limite_silver",
        F.col("aceitas_silver").cast("bigint").alias("vendas_aceitas_silver"),
        F.sum("novas_silver").over(upto).cast("bigint").alias("vendas_silver"),
        "limite_fato",
        F.col("aceitas_fato").cast("bigint").alias("vendas_aceitas_fato"),
        F.sum("novas_fato").over(upto).cast("bigint").alias("vendas_fato"),
    )
