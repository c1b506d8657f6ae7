"""Scheduled warehouse runs: the daily job, forced rebuilds, partial refreshes, resumes.

A run is an ordered list of steps over one :class:`Warehouse`. Each finished
step is committed to the run's log (``runs/{run_id}``), so a run started again
with the same id skips what is already committed and resumes at the first
unfinished step. Steps read their inputs from the warehouse, never from the
previous step's memory, which is what makes resuming possible in a new process.

Silver tables and the fact are maintained incrementally when a previous
version exists (high-water mark minus lookback, keyed upsert) and rebuilt from
every landed row on a full refresh. A failing error-severity check stops the
later layers unless the run is told to record failures and go on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.functions import modified_since, ntz
from carlot.operators import history as H
from carlot.operators import quality as Q
from carlot.operators.incremental import upsert, upsert_parts, watermark_filter
from carlot.plans import audits as A
from carlot.plans import checks as C
from carlot.plans.fact import FACT_COLUMNS, SALE_MONTH
from carlot.plans.layers import DIMENSIONS, MARTS, Layers
from carlot.plans.silver import MODIFIED, SPECS, build_silver, clean_rows, gather_sales, \
    latest_versions, output_columns, stamp, with_region
from carlot.sources.bronze import ingest_bronze, load_lookups
from carlot.sources.storage import Warehouse
from carlot.sources.tables import CANONICAL_TABLES, LOOKUP_TABLES, read_source, typed_lookup

STEPS = ("ingest", "lookups", "band_history", "silver", "silver_checks", "dimensions", "fact",
         "marts", "audits", "gold_checks", "warning_gate")
# A run that sets failing sales aside and goes on with the others.
QUARANTINE_STEPS = (*STEPS[:STEPS.index("silver") + 1], "quarantine", *STEPS[STEPS.index("silver") + 1:])
# Steps that rebuild sales and what depends on them, leaving other silver tables alone.
SALES_DOWNSTREAM = ("silver", "fact", "marts", "audits", "gold_checks")
LOG_SCHEMA = "etapa string, status string, linhas bigint, detalhe string"
BAND_COLUMNS = ("segmento", "valor_minimo", "valor_maximo", "ordem_segmento", "descricao")
BAND_TRACKED = ("valor_minimo", "valor_maximo")


@dataclass
class StepResult:
    status: str           # ok | failed
    rows: int = 0
    detail: str = ""


class WarehouseRun:
    """One run of the warehouse over ``warehouse``, from the extracts in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse,
                 run: RunContext | None = None, *, full_refresh: bool = False,
                 stop_on_error: bool = True, steps: Sequence[str] = STEPS,
                 silver_tables: Sequence[str] = tuple(SPECS),
                 sales_until: dt.datetime | None = None):
        self.spark, self.source_dir, self.wh = spark, source_dir, warehouse
        self.run = run or RunContext()
        self.full_refresh = full_refresh
        self.stop_on_error = stop_on_error
        self.steps = tuple(steps)
        self.silver_tables = tuple(silver_tables)
        # Ingest only the sales landed up to this time, as a run on that day would have.
        self.sales_until = sales_until

    # -- bookkeeping ----------------------------------------------------------
    def completed(self) -> dict[str, dict]:
        """Steps of this run id that ended well, with what they recorded; others run again."""
        last = {c.meta["step"]: c.meta for c in self.wh.commits("runs", self.run.run_id)
                if c.meta.get("step")}
        return {step: meta for step, meta in last.items() if meta["status"] == "ok"}

    def _commit(self, step: str, result: StepResult) -> None:
        row = self.spark.createDataFrame([(step, result.status, result.rows, result.detail)],
                                         LOG_SCHEMA)
        self.wh.write("runs", self.run.run_id, row,
                      meta={"step": step, "status": result.status, "rows": result.rows,
                            "detail": result.detail})

    def execute(self, stop_after: str | None = None) -> DataFrame:
        """Run the remaining steps in order; return one log row per step.

        ``stop_after`` ends the run once that step is committed (the rest stay
        pending), e.g. to hand over to another process that resumes it.
        """
        done = self.completed()
        log: list[tuple] = []
        halted = False
        for step in self.steps:
            if step in done:
                meta = done[step]
                log.append((step, "ok (earlier)", meta.get("rows", 0), meta.get("detail", "")))
                continue
            if halted:
                log.append((step, "skipped", 0, "an earlier step failed"))
                continue
            result = getattr(self, f"_step_{step}")()
            self._commit(step, result)
            log.append((step, result.status, result.rows, result.detail))
            if result.status != "ok" and self.stop_on_error:
                halted = True
            if stop_after == step:
                log += [(s, "pending", 0, "run stopped") for s in
                        self.steps[self.steps.index(step) + 1:]]
                break
        return self.spark.createDataFrame(log, LOG_SCHEMA)

    # -- helpers -------------------------------------------------------------
    def _lookback(self) -> dt.timedelta:
        return dt.timedelta(minutes=self.run.settings.lookback_minutes)

    def _stored_layers(self) -> Layers:
        """Layers whose tables are whatever the warehouse holds now."""
        lay = Layers(self.spark, self.source_dir, self.run, self.wh, from_bronze=True)
        for name, spec in SPECS.items():
            df = self.wh.read_or_none("silver", name)
            if name == "silver_sales" and "quarantine" in self.steps:
                df = self.wh.read_or_none("quarantine", "accepted_sales")
            if df is not None:
                lay.put(name, df.select(*output_columns(spec)), in_parts=name == "silver_sales")
        for name in (*DIMENSIONS, "fact_sales", *MARTS):
            df = self.wh.read_or_none("gold", name)
            if df is not None:
                cols = FACT_COLUMNS if name == "fact_sales" else [
                    c for c in df.columns if c not in ("_run_id", "_processed_at")]
                lay.put(name, df.select(*cols))
        return lay

    @staticmethod
    def _check_result(rows: list) -> StepResult:
        failed = [r for r in rows if r.status == "fail"]
        detail = ", ".join(f"{r.tabela}.{r.verificacao}={r.falhas}" for r in failed)
        return StepResult("failed" if failed else "ok", len(rows),
                          f"{len(failed)} failing check(s)" + (f": {detail}" if detail else ""))

    # -- steps ---------------------------------------------------------------
    def _step_ingest(self) -> StepResult:
        def landed(name: str) -> DataFrame:
            source = read_source(self.spark, self.source_dir, name)
            if name == "vendas" and self.sales_until is not None:
                source = source.where(F.col("_loaded_at") <= ntz(self.sales_until))
            return source

        report = ingest_bronze(self.spark, self.source_dir, self.wh, self.run.started_at, reader=landed).collect()
        return StepResult("ok", sum(r.linhas for r in report), f"{len(report)} tables")

    def _step_lookups(self) -> StepResult:
        published, report = load_lookups(self.spark, self.source_dir, self.wh, strict=True,
                                         accepted={("regioes_estados", "regiao"): C.ACCEPTED_REGIONS})
        return StepResult("ok", sum(r.linhas for r in report.collect()),
                          ", ".join(published))

    def _step_band_history(self) -> StepResult:
        landed = typed_lookup(self.spark, self.source_dir, "segmentos_veiculos")
        previous = self.wh.latest("snapshots", "price_band_history")
        applied = set(previous.meta.get("loads", [])) if previous else set()
        loads = [r[0] for r in landed.select("_loaded_at").distinct().orderBy("_loaded_at")
                 .collect()]
        new = [at for at in loads if at.isoformat() not in applied]
        if not new:
            return StepResult("ok", 0, "no new band list")
        if previous is None:
            history = H.replay_snapshots(landed, "segmento", BAND_TRACKED, "_loaded_at",
                                         BAND_COLUMNS)
        else:
            history = self.wh.read("snapshots", "price_band_history")
            for at in new:
                current = landed.where(F.col("_loaded_at") == ntz(at))
                history = H.apply_snapshot(history, current, "segmento", BAND_TRACKED,
                                           BAND_COLUMNS, at)
        stored = self.wh.write("snapshots", "price_band_history", history,
                               meta={"loads": sorted(applied | {a.isoformat() for a in new})})
        return StepResult("ok", stored.count(), f"{len(new)} band list(s) applied")

    def _write_silver(self, name: str) -> None:
        """Rebuild a silver table, or upsert what its source has that is newer."""
        spec = SPECS[name]
        raw = self.wh.read("bronze", spec.source)
        regions = self.wh.read("lookups", "regioes_estados")
        previous, meta = self.wh.read_or_none("silver", name), {"run_id": self.run.run_id}
        if previous is None or self.full_refresh:
            whole = build_silver(raw, spec, regions, self.wh.in_buckets("bronze", spec.source, spec.key))
            if name == "silver_sales":
                self.wh.write_parts("silver", name, stamp(gather_sales(whole), self.run), SALE_MONTH, gathered=True, meta=meta)
            else:
                self.wh.write("silver", name, stamp(whole, self.run), meta=meta)
            return
        batch = watermark_filter(raw, previous, MODIFIED, self._lookback(),
                                 row_filter=modified_since)
        chosen = latest_versions(clean_rows(batch, spec), spec)
        if name == "silver_states":
            chosen = with_region(chosen, regions)
        chosen = stamp(chosen.select(*output_columns(spec)), self.run)
        if name == "silver_sales":
            upsert_parts(self.wh, "silver", name, chosen, spec.key, SALE_MONTH, meta=meta)
        else:
            self.wh.write("silver", name, upsert(previous, chosen, spec.key), meta=meta)

    def _step_silver(self) -> StepResult:
        total = 0
        for name in self.silver_tables:
            self._write_silver(name)
            total += self.wh.latest("silver", name).rows
        return StepResult("ok", total, ", ".join(self.silver_tables))

    def _step_quarantine(self) -> StepResult:
        """Part clean sales into accepted ones, which later steps use, and rejected ones with their faults."""
        silver = {n: self.wh.read("silver", n) for n in SPECS}
        checks = [c for c in C.silver_sales_checks(silver, self.run.run_date()) if c.name != "unique:id_vendas"]
        judged = Q.with_failed_checks(silver["silver_sales"], checks)
        fine, meta = F.size("verificacoes") == 0, {"run_id": self.run.run_id}
        # Sales are judged where they lie, by month.
        self.wh.write_parts("quarantine", "accepted_sales", judged.where(fine).drop("verificacoes"), SALE_MONTH,
                            gathered=True, meta=meta)
        self.wh.write_parts("quarantine", "rejected_sales", judged.where(~fine), SALE_MONTH, gathered=True, meta=meta)
        accepted, rejected = (self.wh.latest("quarantine", f"{t}_sales").rows for t in ("accepted", "rejected"))
        return StepResult("ok", accepted, f"{rejected} sales rejected")

    def _step_silver_checks(self) -> StepResult:
        lay = self._stored_layers()
        silver = {n: lay.silver(n) for n in SPECS}
        today = self.run.run_date()
        results = self.wh.write("checks", "silver", Q.run_checks(
            silver, C.silver_checks(silver, today)))
        return self._check_result(results.collect())

    def _step_dimensions(self) -> StepResult:
        lay = self._stored_layers()
        for name in DIMENSIONS:
            lay.forget(name)
            lay.dim(name)
        return StepResult("ok", sum(self.wh.latest("gold", d).rows for d in DIMENSIONS),
                          f"{len(DIMENSIONS)} dimensions")

    def _step_fact(self) -> StepResult:
        lay = self._stored_layers()
        previous = self.wh.read_or_none("gold", "fact_sales")
        # A sale accepted before can be rejected now, so a fact without rejected sales is built anew.
        if previous is None or self.full_refresh or "quarantine" in self.steps:
            lay.forget("fact_sales")
            lay.fact()
        else:
            picked = watermark_filter(lay.silver("silver_sales"), previous, MODIFIED,
                                      self._lookback())
            rows = stamp(lay.enrich(picked), self.run)
            upsert_parts(self.wh, "gold", "fact_sales", rows, "id_vendas", SALE_MONTH,
                         meta={"run_id": self.run.run_id})
        return StepResult("ok", self.wh.latest("gold", "fact_sales").rows, "")

    def _step_marts(self) -> StepResult:
        lay = self._stored_layers()
        for name in MARTS:
            lay.forget(name)
            lay.mart(name)
        return StepResult("ok", sum(self.wh.latest("gold", m).rows for m in MARTS),
                          f"{len(MARTS)} marts")

    def _audits(self) -> dict[str, DataFrame]:
        return A.all_audits(self._stored_layers())

    def _step_audits(self) -> StepResult:
        audits = self._audits()
        for name, df in audits.items():
            self.wh.publish_view(name, df)
        return StepResult("ok", 0, f"{len(audits)} audit views published")

    def _step_gold_checks(self) -> StepResult:
        lay = self._stored_layers()
        tables = {n: lay.dim(n) for n in DIMENSIONS} | {"fact_sales": lay.fact()}
        tables |= {m: lay.mart(m) for m in MARTS}
        audits = self._audits()
        tables |= audits
        checks = C.gold_checks(tables, self.run.settings)
        checks += [c for c in C.audit_checks() if c.table in audits]
        results = self.wh.write("checks", "gold", Q.run_checks(tables, checks))
        return self._check_result(results.collect())

    def _step_warning_gate(self) -> StepResult:
        lay = self._stored_layers()
        raw = {t: lay.raw(t) for t in CANONICAL_TABLES} | {t: lay.lookup(t) for t in LOOKUP_TABLES}
        warn = [c for c in C.bronze_checks(raw) if c.severity == Q.WARN]
        results = Q.run_checks(raw, warn)
        for layer in ("silver", "gold"):
            stored = self.wh.read_or_none("checks", layer)
            if stored is not None:
                results = results.unionByName(stored)
        bad = Q.unexpected_warnings(results, C.RECONCILIATION_AUDITS).collect()
        detail = ", ".join(f"{r.tabela}.{r.verificacao}={r.falhas}" for r in bad)
        return StepResult("failed" if bad else "ok", len(bad),
                          f"unexpected warnings: {detail}" if bad else "no unexpected warnings")


def fingerprint(df: DataFrame) -> DataFrame:
    """One row that depends on the rows and how often each occurs, not on their order: ``linhas`` and two sums of row hashes.

    A column's NULL is hashed as a flag of its own, as a hash passes over NULL values.
    """
    values = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"_hash{seed}") for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("linhas"), *sums)


def compare_tables(a: Warehouse, b: Warehouse, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Per table: row counts in both warehouses and whether the business rows are equal.

    Each table is reduced to a :func:`fingerprint` where it lies, so no rows are shuffled. Its two
    sums of 64-bit hashes agree for different rows by a chance of about 1 in 10**38.
    """
    spark = a.spark
    out = []
    for layer, name in tables:
        da, db = a.read_or_none(layer, name), b.read_or_none(layer, name)
        if da is None or db is None:
            out.append((f"{layer}.{name}", None if da is None else da.count(),
                        None if db is None else db.count(), False))
            continue
        cols = [c for c in da.columns if c not in ("_run_id", "_processed_at")]
        da, db = da.select(*cols), db.select(*cols)
        left, right = fingerprint(da).first(), fingerprint(db).first()
        out.append((f"{layer}.{name}", left.linhas, right.linhas, left == right))
    return spark.createDataFrame(out, "tabela string, linhas_retomada bigint, "
                                      "linhas_continua bigint, iguais boolean")
