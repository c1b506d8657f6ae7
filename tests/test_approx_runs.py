"""Approximate counts within tolerance of the exact marts; a stopped run resumes."""

from __future__ import annotations

from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.plans import jobs
from carlot.plans import marts as M
from carlot.plans.layers import Layers
from carlot.plans.runs import WarehouseRun, compare_tables
from carlot.sources.bronze import load_lookups
from carlot.sources.storage import Warehouse


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approximate_counts_are_close_to_exact(spark, small_dir):
    lay = Layers(spark, small_dir)
    fact, dealers = lay.fact(), lay.dim("dim_dealership")
    exact = {(r.ano_mes, r.regiao): r for r in M.mart_sales_by_region(fact, dealers).collect()}
    approx = M.approx_region_activity(fact, dealers).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.ano_mes, r.regiao)]
        assert (r.quantidade_vendas, r.receita_total) == (e.quantidade_vendas, e.receita_total)
        for c in ("concessionarias_ativas", "vendedores_ativos", "clientes_unicos"):
            assert _within(r[c], e[c])
    sellers = M.approx_seller_customers(fact).collect()
    truth = {(r.ano_mes_venda, r.id_vendedores): r[2] for r in fact.groupBy(
        "ano_mes_venda", "id_vendedores").agg(F.count_distinct("id_clientes")).collect()}
    assert all(_within(r.clientes_unicos, truth[(r.ano_mes, r.id_vendedores)]) for r in sellers)


def test_stopped_run_resumes_to_the_same_tables(spark, small_dir):
    steps = ("ingest", "lookups", "silver", "dimensions", "fact")
    run = RunContext()
    resumed = Warehouse.fresh(spark, "test-resumed")
    first = WarehouseRun(spark, small_dir, resumed, run, steps=steps).execute(stop_after="silver")
    assert [r.status for r in first.collect()][-2:] == ["pending", "pending"]
    second = WarehouseRun(spark, small_dir, resumed, run, steps=steps).execute().collect()
    assert [r.status for r in second][:3] == ["ok (earlier)"] * 3
    straight = Warehouse.fresh(spark, "test-straight")
    WarehouseRun(spark, small_dir, straight, RunContext(), steps=steps).execute()
    same = compare_tables(resumed, straight, [("silver", "silver_sales"), ("gold", "fact_sales"),
                                              ("gold", "dim_vehicle")]).collect()
    assert all(r.iguais for r in same)


def test_incremental_run_on_unchanged_extracts_keeps_tables(spark, small_dir):
    steps = ("ingest", "lookups", "silver", "fact")
    wh = Warehouse.fresh(spark, "test-rerun")
    WarehouseRun(spark, small_dir, wh, RunContext(), steps=("ingest", "lookups", "silver",
                                                           "dimensions", "fact")).execute()
    before = wh.read("silver", "silver_sales").drop("_run_id", "_processed_at")
    WarehouseRun(spark, small_dir, wh, RunContext(), steps=steps).execute()
    after = wh.read("silver", "silver_sales").drop("_run_id", "_processed_at")
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert jobs.extract_run_date(spark, small_dir).year >= 2024


def test_refresh_brings_in_sales_landed_since(spark, small_dir):
    wh, until = Warehouse.fresh(spark, "test-refresh"), jobs.earlier_extract(spark, small_dir, 7)
    options = {"steps": ("ingest", "silver"), "silver_tables": ("silver_sales",)}
    load_lookups(spark, small_dir, wh)
    WarehouseRun(spark, small_dir, wh, RunContext(), sales_until=until, **options).execute()
    before = wh.read("silver", "silver_sales")
    WarehouseRun(spark, small_dir, wh, RunContext(), **options).execute()
    after = wh.read("silver", "silver_sales")
    assert after.join(before, "id_vendas", "left_anti").count() > 0
    assert before.join(after, "id_vendas", "left_anti").count() == 0


def test_failed_steps_run_again_and_all_failures_are_listed(spark, small_dir):
    from types import SimpleNamespace

    wh, run = Warehouse.fresh(spark, "test-retry"), RunContext()
    steps = ("ingest", "lookups")

    class Failing(WarehouseRun):
        def _step_lookups(self):
            return self._check_result([SimpleNamespace(status="fail", tabela="t", verificacao=i, falhas=1) for i in range(30)])

    failed = Failing(spark, small_dir, wh, run, steps=steps).execute().collect()
    assert failed[1].status == "failed" and "t.29=1" in failed[1][3]
    again = WarehouseRun(spark, small_dir, wh, run, steps=steps).execute().collect()
    assert [r.status for r in again] == ["ok (earlier)", "ok"]


def test_run_stamp_does_not_depend_on_the_time_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from carlot.plans.silver import stamp

    at = RunContext().started_at
    try:
        monkeypatch.setenv("TZ", "America/Sao_Paulo")
        time.tzset()
        stamped = stamp(spark.range(1), RunContext(started_at=at)).selectExpr("unix_micros(_processed_at)").first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stamped == round((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
