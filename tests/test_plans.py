"""Physical plans: filters reach the scan, tables are read once, nothing runs in Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from carlot.config import RunContext
from carlot.functions import modified_since
from carlot.plans import marts as M
from carlot.plans.layers import Layers
from carlot.sources.storage import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_watermark_bound_is_pushed_into_the_scan(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/vendas.parquet")
    plan = plan_of(raw.where(modified_since(dt.datetime(2024, 6, 1))).select("id_vendas"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "data_inclusao" in pushed[0] and "data_atualizacao" in pushed[0]


def test_fact_reads_only_the_columns_it_needs(spark, small_dir):
    lay = Layers(spark, small_dir)
    plan = plan_of(lay.enrich(lay.silver("silver_sales")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    sales_scan = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema") and "valor_pago" in line]
    assert sales_scan and "_loaded_at" not in sales_scan[0]  # unused columns are pruned


def test_marts_read_the_fact_once(spark, small_dir):
    lay = Layers(spark, small_dir, RunContext(), Warehouse.fresh(spark, "test-one-scan"), persist={"fact_sales"})
    lay.fact()
    for name in ("mart_sales_by_dealership", "mart_sales_by_region", "mart_product_mix"):
        plan = plan_of(lay.mart(name))
        assert sum("ReadSchema" in line and "quantidade_venda" not in line and "valor_pago" in line
                   for line in plan.splitlines()) == 1, name


def test_mart_reads_only_the_fact_columns_it_needs(spark, small_dir):
    wh = Warehouse.fresh(spark, "test-plans")
    lay = Layers(spark, small_dir, RunContext(), wh, persist={"fact_sales"})
    plan = plan_of(M.mart_product_mix(lay.fact()))
    fact_reads = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema") and "valor_pago" in line]
    assert fact_reads
    for line in fact_reads:
        assert "id_clientes" not in line and "data_venda:" not in line
    assert not any(node in plan for node in PYTHON_NODES)


def test_only_one_row_aggregates_are_paired(spark, small_dir):
    from carlot.plans import audits as A

    lay = Layers(spark, small_dir)
    counts = A.reconcile_customer_counts(lay.silver("silver_customers"),
                                         {"costumer": A.row_count(lay.raw("costumer"))})
    spend = A.reconcile_customer_spend(lay.silver("silver_sales"), lay.raw("costumer"))
    assert "CartesianProduct" not in plan_of(spend)
    paired = plan_of(counts)
    assert "CartesianProduct" in paired or "BroadcastNestedLoopJoin" in paired
