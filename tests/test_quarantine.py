"""Runs that set failing sales aside, and lookups with values nobody agreed to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.operators import quality as Q
from carlot.plans.jobs import extract_run_date
from carlot.plans.runs import QUARANTINE_STEPS, WarehouseRun
from carlot.sources.bronze import InvalidLookup, load_lookups
from carlot.sources.storage import Warehouse


def test_rows_carry_the_checks_they_fail(spark):
    rows = spark.createDataFrame([(1, 5, 7), (2, -1, 7), (3, None, 8), (4, 0, 9), (4, 0, None)], "id int, paid int, shop int")
    shops = spark.createDataFrame([(7,), (7,), (8,), (None,)], "shop int")
    checks = [Q.not_null("t", "paid"), Q.positive("t", "paid"), Q.relationships("t", "shop", shops, "shop"), Q.not_null("t", "shop")]
    found = sorted((r.id, r.verificacoes) for r in Q.with_failed_checks(rows, checks).collect())
    assert found == [(1, []), (2, ["positive_value:paid"]), (3, ["not_null:paid"]),
                     (4, ["positive_value:paid", "not_null:shop"]), (4, ["positive_value:paid", "relationships:shop"])]
    with pytest.raises(ValueError):
        Q.with_failed_checks(rows, [Q.unique("t", "id")])


def test_run_goes_on_without_rejected_sales(spark, small_dir):
    wh = Warehouse.fresh(spark, "quarantine")
    run = WarehouseRun(spark, small_dir, wh, RunContext(today=extract_run_date(spark, small_dir)),
                       steps=QUARANTINE_STEPS, stop_on_error=False)
    log = {r.etapa: r for r in run.execute().collect()}
    assert list(log) == list(QUARANTINE_STEPS) and log["marts"].status == "ok"
    accepted, rejected = wh.read("quarantine", "accepted_sales"), wh.read("quarantine", "rejected_sales")
    silver = wh.read("silver", "silver_sales")
    assert silver.exceptAll(accepted.unionByName(rejected.drop("verificacoes"))).isEmpty()
    assert accepted.count() + rejected.count() == silver.count() and rejected.count() > 0
    assert rejected.where(F.size("verificacoes") == 0).isEmpty()
    ids = {r[0] for r in accepted.select("id_vendas").collect()}
    assert {r[0] for r in wh.read("gold", "fact_sales").select("id_vendas").collect()} == ids
    failing = wh.read("checks", "silver").where("tabela = 'silver_sales' AND falhas > 0")
    assert failing.isEmpty()
    assert wh.read("checks", "gold").count() > 50


def test_lookup_with_an_unknown_region_is_not_published(spark, small_dir):
    wh = Warehouse.fresh(spark, "lookups")
    with pytest.raises(InvalidLookup):
        load_lookups(spark, small_dir, wh, accepted={("regioes_estados", "regiao"): ["Litoral"]})
    assert not wh.exists("lookups", "regioes_estados")
