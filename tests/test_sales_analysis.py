"""Stored histories against rebuilds after every extract, on made-up sales, with stops in between."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carlot.functions import ntz
from carlot.plans import histories as P
from carlot.plans.sales_analysis import dealership_rolling_year
from carlot.plans.silver import SPECS, build_silver
from carlot.sources.storage import Warehouse

SCHEMA = ("id_vendas long, id_veiculos long, id_concessionarias long, id_vendedores long, id_clientes long, "
          "valor_pago decimal(12,3), data_venda timestamp_ntz, data_inclusao timestamp_ntz, "
          "data_atualizacao timestamp_ntz, _loaded_at timestamp_ntz")
DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def raw(spark):
    """Sales of twelve ids that change month, amount and seller over eight extracts; some rows repeat."""
    r, rows = random.Random(4), []
    for _ in range(70):
        sold = r.choice([None, DAY, DAY + dt.timedelta(days=40)])
        rows.append((r.choice([None, *range(1, 13)]), 1, 1, r.choice([None, 1]), 1, r.choice([None, Decimal(5), Decimal(7)]),
                     sold, DAY, DAY + dt.timedelta(days=r.randint(0, 5)), DAY + dt.timedelta(days=r.randint(1, 8))))
    return spark.createDataFrame(rows + rows[:5], SCHEMA).cache()


def extracts(raw) -> list[dt.datetime]:
    return [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]


def as_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_history_kept_extract_by_extract_gives_every_past_sales_table(spark, raw):
    stepwise = P.sales_versions(Warehouse.fresh(spark, "stepwise"))
    landed = P.landed_sales(raw)
    assert stepwise.catch_up(landed, extracts_per_commit=1) == len(extracts(raw))
    at_once = P.sales_versions(Warehouse.fresh(spark, "at-once"))
    assert at_once.catch_up(landed) == 1 and at_once.catch_up(landed) == 0
    assert as_rows(stepwise.read()) == as_rows(at_once.read())
    for at in extracts(raw):
        silver = build_silver(raw.where(F.col("_loaded_at") <= ntz(at)), SPECS["silver_sales"])
        columns = ["id_vendas", *P.SALE_VALUES]
        assert as_rows(stepwise.as_of(at).select(*columns)) == as_rows(silver.select(*columns))


def test_stopped_run_resumes_at_first_open_extract(spark, raw):
    wh, landed, days = Warehouse.fresh(spark, "stopped"), P.landed_sales(raw), extracts(raw)
    P.sales_versions(wh).advance(landed, days[2])
    table = P.sales_versions(Warehouse(spark, wh.root))  # a new run that knows only what is stored
    assert table.applied_until() == days[2]

    def fails(*args, **kwargs):
        raise OSError("made-up failure before the commit")

    commit, table.warehouse._commit = table.warehouse._commit, fails
    with pytest.raises(OSError):
        table.advance(landed, days[3])
    table.warehouse._commit = commit
    assert table.applied_until() == days[2]
    table.catch_up(landed, extracts_per_commit=2)
    whole = P.sales_versions(Warehouse.fresh(spark, "whole"))
    whole.advance(landed)
    assert as_rows(table.read()) == as_rows(whole.read())


def test_an_extract_leaves_months_alone_that_it_does_not_change(spark, raw):
    table, days = P.sales_versions(Warehouse.fresh(spark, "untouched")), extracts(raw)
    landed = P.landed_sales(raw)
    table.advance(landed, days[-1])
    before = table.warehouse.latest("snapshots", "sales_history").meta["parts"]
    march = dt.datetime(2024, 3, 5)
    new = [(99, 1, 1, 1, 1, Decimal(5), march, march, None, march)]
    table.advance(P.landed_sales(spark.createDataFrame(new, SCHEMA)))
    after = table.warehouse.latest("snapshots", "sales_history").meta["parts"]
    assert before.items() <= after.items() and set(after) - set(before) == {"_part=open-2024-03"}


def test_monthly_history_equals_daily_rebuilds(spark, raw):
    sales = P.sales_versions(Warehouse.fresh(spark, "months"))
    months = P.revenue_versions(sales.warehouse)
    for until in extracts(raw)[2::3] + [None]:
        sales.advance(P.landed_sales(raw), until)
        months.catch_up(P.revenue_changes(sales.read()), extracts_per_commit=2)
    history = [tuple(x) for x in P.monthly_revenue(months.read()).collect()]
    for at in extracts(raw):
        silver = build_silver(raw.where(F.col("_loaded_at") <= ntz(at)), SPECS["silver_sales"])
        totals = silver.groupBy("ano_mes_venda").agg(F.count("*"), F.sum("valor_pago"))
        held = [(m, n, paid) for m, start, end, n, paid in history if start <= at and (end is None or at < end)]
        assert sorted(held, key=str) == as_rows(totals)
    versions = sorted(history, key=lambda x: (str(x[0]), x[1]))
    assert all(a[3:] != b[3:] for a, b in zip(versions, versions[1:]) if a[0] == b[0] and a[2] == b[1])


def test_restatements_add_up(spark, raw):
    sales = P.sales_versions(Warehouse.fresh(spark, "restated"))
    sales.advance(P.landed_sales(raw))
    rows = P.month_close_restatements(sales.read()).collect()
    assert rows and all(r.receita_fechamento + r.valor_incluido + r.valor_entrada - r.valor_saida + r.valor_corrigido
                        == r.receita_atual for r in rows)


def test_analyses_of_no_sales_are_empty(spark):
    none = build_silver(spark.createDataFrame([], SCHEMA), SPECS["silver_sales"])
    shops = spark.createDataFrame([], "id_concessionarias long, concessionaria string")
    assert dealership_rolling_year(none, shops).count() == 0
