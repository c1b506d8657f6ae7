"""Warehouse rules on hand-built rows: vehicle bands and aliases, marts, reports, audits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carlot.plans import audits as A
from carlot.plans import dimensions as Dm
from carlot.plans import marts as M
from carlot.plans import reports as R
from carlot.plans.fact import FACT_COLUMNS

D = Decimal
T0 = dt.datetime(2024, 1, 1)

BANDS = [("Standard", D("0.00"), D("300000.00"), 1), ("Premium", D("300000.01"), D("400000.00"), 2),
         ("Luxo", D("400000.01"), None, 3)]
ALIASES = [("SUV", "SUV", "SUV", 1), ("PICK-UP", "Picape", "Picape", 4),
           ("PICAPE", "Picape", "Picape", 4)]


def _vehicles(spark, rows):
    return spark.createDataFrame(rows, "id_veiculos bigint, nome string, tipo string, "
                                       "valor decimal(10,2)")


def test_vehicle_bands_and_aliases(spark):
    vehicles = _vehicles(spark, [
        (1, "a", "PICK-UP", D("300000.00")), (2, "b", "COUPE", D("300000.01")),
        (3, "c", "SUV", D("400000.01")), (4, "d", None, D("-1.00")), (5, "e", "SUV", None)])
    bands = spark.createDataFrame(BANDS, "segmento string, valor_minimo decimal(10,2), "
                                         "valor_maximo decimal(10,2), ordem_segmento int")
    aliases = spark.createDataFrame(ALIASES, "tipo_origem string, tipo_padronizado string, "
                                             "categoria string, ordem_tipo int")
    got = {r.id_veiculos: r for r in Dm.dim_vehicle(vehicles, aliases, bands).collect()}
    assert (got[1].tipo_padronizado, got[1].categoria_veiculo, got[1].segmento_veiculo) == \
        ("Picape", "Picape", "Standard")
    assert (got[2].tipo_padronizado, got[2].categoria_veiculo, got[2].segmento_veiculo) == \
        ("COUPE", "Outros", "Premium")
    assert got[3].segmento_veiculo == "Luxo"
    assert got[4].segmento_veiculo is None and got[4].categoria_veiculo == "Outros"
    assert got[5].segmento_veiculo is None


def test_overlapping_bands_give_one_row_each(spark):
    vehicles = _vehicles(spark, [(1, "a", "SUV", D("100.00"))])
    bands = spark.createDataFrame([("x", D("0"), D("200"), 1), ("y", D("50"), None, 2)],
                                  "segmento string, valor_minimo decimal(10,2), "
                                  "valor_maximo decimal(10,2), ordem_segmento int")
    aliases = spark.createDataFrame(ALIASES, "tipo_origem string, tipo_padronizado string, "
                                             "categoria string, ordem_tipo int")
    assert sorted(r.segmento_veiculo for r in Dm.dim_vehicle(vehicles, aliases, bands)
                  .collect()) == ["x", "y"]


def _fact(spark, rows):
    """Fact rows from (id, month, seller, segment, list, paid, class)."""
    full = []
    for i, month, seller, seg, lst, paid, cls in rows:
        disc = None if lst is None or paid is None else lst - paid
        full.append((i, 1, seller, 1, 1, 1, 1, 1, "R", 1, lst, paid, disc, None, cls, 1, seg, "T",
                     T0, month, T0, None, T0))
    schema = ("id_vendas bigint, id_veiculos bigint, id_vendedores bigint, id_clientes bigint, "
              "id_concessionarias bigint, id_cidades bigint, id_estados bigint, id_regiao int, "
              "regiao string, quantidade_venda int, valor_tabela decimal(10,2), "
              "valor_pago decimal(10,2), valor_desconto decimal(11,2), "
              "percentual_desconto double, classificacao_desconto string, id_seguimento int, "
              "segmento_veiculo string, tipo_padronizado string, data_venda timestamp_ntz, "
              "ano_mes_venda string, data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz, "
              "_source_modified_at timestamp_ntz")
    return spark.createDataFrame(full, schema).select(*FACT_COLUMNS)


def _sellers(spark):
    return spark.createDataFrame([(1, "Ana", 1, "Loja"), (2, "Ana", 1, "Loja"),
                                  (3, "Bia", 1, "Loja")],
                                 "id_vendedores bigint, nome string, id_concessionarias bigint, "
                                 "concessionaria string")


def test_discount_rate_is_a_ratio_of_sums_and_null_rate_ranks_first(spark):
    fact = _fact(spark, [(1, "2024-01", 1, "S", D("100"), D("90"), "com_desconto"),
                         (2, "2024-01", 1, "S", D("300"), D("300"), "sem_desconto"),
                         (3, "2024-01", 2, None, None, D("50"), None)])
    got = {r.id_vendedores: r for r in M.mart_discount_by_seller(fact, _sellers(spark)).collect()}
    assert got[1].percentual_desconto_medio == 0.025
    assert got[1].quantidade_com_desconto == 1 and got[1].quantidade_sem_desconto == 1
    assert got[1].quantidade_com_acrescimo == 0
    assert got[2].percentual_desconto_medio is None and got[2].ranking_desconto == 1
    assert got[1].ranking_desconto == 2


def test_top_seller_merges_namesakes(spark):
    fact = _fact(spark, [(1, "2024-01", 1, "S", D("100"), D("60"), "com_desconto"),
                         (2, "2024-01", 2, "S", D("100"), D("60"), "com_desconto"),
                         (3, "2024-01", 3, "S", D("100"), D("100"), "sem_desconto")])
    vehicles = spark.createDataFrame([(1, "Carro")], "id_veiculos bigint, nome string")
    row = M.mart_monthly_summary(fact, vehicles, _sellers(spark)).collect()[0]
    assert row.vendedor_maior_receita == "Ana" and row.veiculo_mais_vendido == "Carro"


def test_latest_month_top_sellers_keeps_ties(spark):
    rows = [("2024-02", i, f"v{i}", "E", D(r), k) for i, (r, k) in
            enumerate([("9", 1), ("8", 2), ("7", 3), ("7", 3), ("1", 5)])]
    rows.append(("2024-01", 99, "old", "E", D("100"), 1))
    mart = spark.createDataFrame(rows, "ano_mes string, id_vendedores bigint, vendedor string, "
                                       "estado string, receita_total decimal(20,2), "
                                       "ranking_vendedor bigint")
    out = R.latest_month_top_sellers(mart).collect()
    assert [r.ranking_vendedor for r in out] == [1, 2, 3, 3]


def test_orphans_keep_null_references(spark):
    sales = spark.createDataFrame([(1, None, T0), (2, 7, T0), (3, 8, T0)],
                                  "id_vendas bigint, id_clientes bigint, data_venda timestamp_ntz")
    customers = spark.createDataFrame([(7,)], "id_clientes bigint")
    got = sorted(r.id_vendas for r in A.orphan_sales(sales, customers, "id_clientes").collect())
    assert got == [1, 3]


def test_vehicle_max_flags_unreported_but_not_unsold_reported(spark):
    vehicles = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")],
                                     "id_veiculos bigint, nome string")
    sales = spark.createDataFrame([(1, D("10.00")), (4, D("5.00"))],
                                  "id_veiculos bigint, valor_pago decimal(10,2)")
    report = spark.createDataFrame([("A", D("10.01")), ("B", D("3.00")), ("Z", D("1.00"))],
                                   "nome_veiculo string, valor_maximo decimal(14,2)")
    got = {r.nome: r for r in A.reconcile_vehicle_max(vehicles, sales, report).collect()}
    assert set(got) == {"C", "D"}  # A within 0.01; B reported but unsold; Z reported only
    assert got["C"].valor_maximo_real is None and got["D"].valor_maximo_real == D("5.00")


def test_customer_spend_tolerance_and_missing_sides(spark):
    sales = spark.createDataFrame([(1, D("10.00")), (2, D("10.00")), (3, D("50.00")),
                                   (None, D("1.00"))],
                                  "id_clientes bigint, valor_pago decimal(10,2)")
    report = spark.createDataFrame([(1, D("10.01")), (2, D("10.02")), (4, D("50.00")),
                                    (4, None)], "id_clientes bigint, total decimal(14,2)")
    got = sorted((r.id_clientes, r.diferenca_absoluta) for r in
                 A.reconcile_customer_spend(sales, report).collect() if r.id_clientes)
    assert got == [(2, D("0.02")), (3, D("50.00")), (4, D("50.00"))]


def test_fact_to_mart_ignores_months_missing_from_the_mart(spark):
    fact = _fact(spark, [(1, "2024-01", 1, "S", D("1"), D("10"), None),
                         (2, "2024-02", 1, "S", D("1"), D("10"), None)])
    summary = spark.createDataFrame([("2024-01", D("10.02"))],
                                    "ano_mes string, receita_total decimal(20,2)")
    got = A.reconcile_fact_to_mart(fact, summary).collect()
    assert [(r.ano_mes, r.receita_mart) for r in got] == [("2024-01", D("10.02"))]
