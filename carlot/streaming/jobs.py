"""Streaming job entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

The sales extract is streamed until no input is left (an available-now
trigger), with state and progress kept under a fresh warehouse in the shared
checkpoint folder; the result is the maintained table at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.config import RunContext
from carlot.plans.layers import Layers
from carlot.sources.storage import Warehouse
from carlot.sources.tables import source_path
from carlot.streaming import sales as S


def stream_sales_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current clean sales maintained from the sales extract read as a stream."""
    wh = Warehouse.fresh(spark, "stream_sales_latest")
    table = S.ChangeLog(wh, "sales_latest", ["id_vendas"])
    S.run_latest_sales(S.read_sales_stream(spark, source_path(source_dir, "vendas")), table,
                       f"{wh.root}/checkpoints/sales_latest")
    cur = table.current()
    return cur.select(*S.SALE_COLUMNS) if cur is not None else None


def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running monthly sale count and revenue, corrected when a sale's version changes."""
    wh = Warehouse.fresh(spark, "stream_monthly_revenue")
    months = S.ChangeLog(wh, "monthly_revenue", ["ano_mes"])
    versions = S.ChangeLog(wh, "monthly_revenue_versions", ["id_vendas"])
    S.run_monthly_revenue(S.read_sales_stream(spark, source_path(source_dir, "vendas")), months,
                          versions, f"{wh.root}/checkpoints/monthly_revenue")
    return S.month_totals(months.current())


def stream_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales whose customer, dealership, vehicle or seller is missing or unknown."""
    wh = Warehouse.fresh(spark, "stream_orphan_sales")
    run = RunContext()
    lay = Layers(spark, source_dir, run, wh, persist={"silver_customers", "silver_dealerships",
                                                      "silver_vehicles", "silver_sellers"})
    parents = {name: lay.silver(name) for name in ("silver_customers", "silver_dealerships",
                                                   "silver_vehicles", "silver_sellers")}
    table = S.ChangeLog(wh, "orphan_alerts", ["id_vendas", "referencia"])
    S.run_orphan_alerts(S.read_sales_stream(spark, source_path(source_dir, "vendas")), parents,
                        table, f"{wh.root}/checkpoints/orphan_alerts")
    return S.current_alerts(table)
