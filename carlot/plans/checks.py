"""The warehouse's declared checks, layer by layer.

Regions and price segments are compared with fixed lists: a new one must be agreed
before it is loaded, even if a lookup has it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.config import Settings
from carlot.operators import quality as Q
from carlot.plans.marts import MART_GRAINS

# Audits that only warn: their sources are known to drift from the warehouse.
RECONCILIATION_AUDITS = ("reconcile_customer_counts", "reconcile_sales_totals",
                         "reconcile_vehicle_max", "reconcile_customer_spend")
# Audits whose findings fail the run.
ERROR_AUDITS = ("orphan_sales_customer", "orphan_sales_dealership", "orphan_sales_vehicle",
                "orphan_sales_seller", "reconcile_fact_to_mart")
# Values that reports and dashboards know; a new one must be agreed before it is loaded.
ACCEPTED_REGIONS = ("Litoral", "Serrana", "Planalto", "Campos", "Fronteira")
ACCEPTED_SEGMENTS = ("Basico", "Medio", "Alto")
DISCOUNT_CLASSES = ("com_desconto", "sem_desconto", "com_acrescimo")

# Foreign keys of raw and clean sales: (column, parent table suffix, parent key).
SALE_REFERENCES = (("id_veiculos", "vehicles", "id_veiculos"),
                   ("id_concessionarias", "dealerships", "id_concessionarias"),
                   ("id_vendedores", "sellers", "id_vendedores"),
                   ("id_clientes", "customers", "id_clientes"))


def bronze_checks(raw: dict[str, DataFrame]) -> list[Q.Check]:
    """Checks on the raw extracts and the lookups (lookup keys must be unique)."""
    c: list[Q.Check] = [
        Q.unique("estados", "id_estados", Q.WARN), Q.not_null("estados", "id_estados"),
    ]
    links = (("cidades", "id_cidades", "id_estados", "estados"),
             ("concessionarias", "id_concessionarias", "id_cidades", "cidades"),
             ("clientes", "id_clientes", "id_concessionarias", "concessionarias"),
             ("vendedores", "id_vendedores", "id_concessionarias", "concessionarias"))
    for table, key, ref, parent in links:
        c += [Q.unique(table, key), Q.not_null(table, key), Q.not_null(table, ref),
              Q.relationships(table, ref, raw[parent], ref)]
    c += [Q.unique("veiculos", "id_veiculos"), Q.not_null("veiculos", "id_veiculos"),
          Q.not_null("veiculos", "valor"), Q.positive("veiculos", "valor"),
          Q.unique("vendas", "id_vendas"), Q.not_null("vendas", "id_vendas")]
    parents = {"vehicles": "veiculos", "dealerships": "concessionarias",
               "sellers": "vendedores", "customers": "clientes"}
    for col, parent, key in SALE_REFERENCES:
        c += [Q.not_null("vendas", col), Q.relationships("vendas", col, raw[parents[parent]], key)]
    c += [Q.not_null("vendas", "valor_pago"), Q.positive("vendas", "valor_pago")]
    c += [Q.unique("regioes_estados", "sigla"), Q.not_null("regioes_estados", "sigla"),
          Q.not_null("regioes_estados", "estado"), Q.not_null("regioes_estados", "regiao"),
          Q.not_null("regioes_estados", "ordem_regiao"),
          Q.accepted_values("regioes_estados", "regiao", ACCEPTED_REGIONS),
          Q.unique("segmentos_veiculos", "segmento"),
          Q.not_null("segmentos_veiculos", "segmento"),
          Q.not_null("segmentos_veiculos", "valor_minimo"),
          Q.unique("segmentos_veiculos", "ordem_segmento"),
          Q.not_null("segmentos_veiculos", "ordem_segmento"),
          Q.unique("tipos_veiculos", "tipo_origem"), Q.not_null("tipos_veiculos", "tipo_origem"),
          Q.not_null("tipos_veiculos", "tipo_padronizado"),
          Q.not_null("tipos_veiculos", "categoria")]
    return c


def silver_sales_checks(silver: dict[str, DataFrame], today: dt.date) -> list[Q.Check]:
    t = "silver_sales"
    c = [Q.unique(t, "id_vendas")]
    c += [Q.not_null(t, col) for col in ("id_vendas", "id_veiculos", "id_concessionarias",
                                          "id_vendedores", "id_clientes", "valor_pago",
                                          "data_venda")]
    c += [Q.relationships(t, col, silver[f"silver_{parent}"], key)
          for col, parent, key in SALE_REFERENCES]
    c += [Q.positive(t, "valor_pago"), Q.not_far_future(t, "data_venda", today),
          Q.not_before(t, "data_atualizacao", "data_inclusao")]
    return c


def silver_checks(silver: dict[str, DataFrame], today: dt.date) -> list[Q.Check]:
    """Checks on the seven silver tables."""
    c = [Q.unique("silver_states", "id_estados"), Q.not_null("silver_states", "id_estados"),
         Q.not_null("silver_states", "sigla"),
         Q.accepted_values("silver_states", "regiao", ACCEPTED_REGIONS),
         Q.not_null("silver_states", "data_atualizacao"),
         Q.not_before("silver_states", "data_atualizacao", "data_inclusao")]
    links = (("silver_cities", "id_cidades", "cidade", "id_estados", "silver_states"),
             ("silver_dealerships", "id_concessionarias", "concessionaria", "id_cidades",
              "silver_cities"),
             ("silver_customers", "id_clientes", "cliente", "id_concessionarias",
              "silver_dealerships"),
             ("silver_sellers", "id_vendedores", "nome", "id_concessionarias",
              "silver_dealerships"))
    for table, key, name, ref, parent in links:
        c += [Q.unique(table, key), Q.not_null(table, key), Q.not_null(table, name),
              Q.not_null(table, ref), Q.relationships(table, ref, silver[parent], ref),
              Q.not_before(table, "data_atualizacao", "data_inclusao")]
    c += [Q.unique("silver_vehicles", "id_veiculos"), Q.not_null("silver_vehicles", "id_veiculos"),
          Q.not_null("silver_vehicles", "valor"), Q.positive("silver_vehicles", "valor"),
          Q.not_before("silver_vehicles", "data_atualizacao", "data_inclusao")]
    return c + silver_sales_checks(silver, today)


def fact_sales_checks(dims: dict[str, DataFrame],
                      settings: Settings = Settings()) -> list[Q.Check]:
    t = "fact_sales"
    c = [Q.unique(t, "id_vendas")]
    c += [Q.not_null(t, col) for col in ("id_vendas", "id_veiculos", "id_vendedores",
                                          "id_clientes", "id_concessionarias", "valor_pago")]
    c += [Q.relationships(t, "id_veiculos", dims["dim_vehicle"], "id_veiculos"),
          Q.relationships(t, "id_vendedores", dims["dim_seller"], "id_vendedores"),
          Q.relationships(t, "id_clientes", dims["dim_customer"], "id_clientes"),
          Q.relationships(t, "id_concessionarias", dims["dim_dealership"],
                          "id_concessionarias"),
          Q.relationships(t, "id_regiao", dims["dim_region"], "id_regiao"),
          Q.relationships(t, "id_seguimento", dims["dim_segment"], "id_seguimento"),
          Q.positive(t, "valor_pago"),
          Q.accepted_range(t, "percentual_desconto", settings.discount_min,
                           settings.discount_max),
          Q.accepted_values(t, "classificacao_desconto", DISCOUNT_CLASSES)]
    return c


def gold_checks(dims: dict[str, DataFrame], settings: Settings = Settings()) -> list[Q.Check]:
    """Checks on dimensions, fact and marts (audits are added by :func:`audit_checks`)."""
    c: list[Q.Check] = []
    for dim, sk, key in (("dim_state", "sk_estado", "id_estados"),
                         ("dim_city", "sk_cidade", "id_cidades"),
                         ("dim_dealership", "sk_concessionaria", "id_concessionarias"),
                         ("dim_customer", "sk_cliente", "id_clientes"),
                         ("dim_seller", "sk_vendedor", "id_vendedores"),
                         ("dim_vehicle", "sk_veiculo", "id_veiculos")):
        c += [Q.unique(dim, sk), Q.not_null(dim, sk), Q.unique(dim, key), Q.not_null(dim, key)]
    c += [Q.unique("dim_segment", "id_seguimento"), Q.not_null("dim_segment", "id_seguimento"),
          Q.unique("dim_segment", "segmento"), Q.not_null("dim_segment", "segmento"),
          Q.accepted_values("dim_segment", "segmento", ACCEPTED_SEGMENTS),
          Q.unique("dim_region", "id_regiao"), Q.not_null("dim_region", "id_regiao"),
          Q.unique("dim_region", "regiao"), Q.not_null("dim_region", "regiao"),
          Q.accepted_values("dim_region", "regiao", ACCEPTED_REGIONS),
          Q.accepted_values("dim_vehicle", "segmento_veiculo", ACCEPTED_SEGMENTS)]
    c += fact_sales_checks(dims, settings)
    share = ("mart_sales_by_dealership", "mart_sales_by_region")
    for mart, grain in MART_GRAINS.items():
        c += [Q.not_null(mart, col) for col in grain if col != "tipo_padronizado"]
        c += [Q.not_null(mart, "receita_total")]
        if len(grain) > 1:
            c.append(Q.unique_combination(mart, grain))
        else:
            c.append(Q.unique(mart, grain[0]))
        if mart in share:
            c.append(Q.accepted_range(mart, "participacao_receita", settings.share_min,
                                      settings.share_max))
    c.append(Q.accepted_range("mart_discount_by_seller", "percentual_desconto_medio",
                              settings.discount_min, settings.discount_max))
    return c


def audit_checks() -> list[Q.Check]:
    """Every audit must be empty; reconciliations only warn."""
    return ([Q.must_be_empty(a, Q.WARN) for a in RECONCILIATION_AUDITS]
            + [Q.must_be_empty(a) for a in ERROR_AUDITS])


def check_table(results: DataFrame) -> DataFrame:
    """The single-table form of a suite result: verificacao, falhas, severidade, status."""
    return results.select("verificacao", "falhas", "severidade", "status")


def accepted_value_report(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows outside the fixed lists for each ``(table, column)``; NULL passes."""
    rows = None
    for (name, column), table in tables.items():
        accepted = ACCEPTED_REGIONS if column == "regiao" else ACCEPTED_SEGMENTS
        failures = F.count_if(F.coalesce(~F.col(column).isin(*accepted), F.lit(False)))
        row = table.agg(failures.alias("falhas")).select(
            F.lit(name).alias("tabela"), F.lit(column).alias("coluna"), "falhas",
            F.lit(Q.ERROR).alias("severidade"),
            F.when(F.col("falhas") == 0, "pass").otherwise("fail").alias("status"))
        rows = row if rows is None else rows.unionByName(row)
    return rows
