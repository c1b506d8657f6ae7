"""The sales fact: one row per clean sale (and per matching vehicle band).

The fact stores natural keys, the vehicle's list price, type and segment, the
selling dealership's geography, and discount measures. Joins are all left
joins from the sales side, so no sale is lost to a missing dimension row.
What a sale takes from its vehicle and its dealership is joined first, so that
sales meet two tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.functions import classify_discount, safe_divide
from carlot.operators.joins import flatten_hierarchy

FACT_COLUMNS = [
    "id_vendas", "id_veiculos", "id_vendedores", "id_clientes", "id_concessionarias",
    "id_cidades", "id_estados", "id_regiao", "regiao", "quantidade_venda", "valor_tabela",
    "valor_pago", "valor_desconto", "percentual_desconto", "classificacao_desconto",
    "id_seguimento", "segmento_veiculo", "tipo_padronizado", "data_venda", "ano_mes_venda",
    "data_inclusao", "data_atualizacao", "_source_modified_at",
]

# Sales tables are kept in parts by month, so that a refresh rewrites few of them.
SALE_MONTH = "ano_mes_venda"

SALE_COLUMNS = ["id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores",
                "id_clientes", "valor_pago", "data_venda", "ano_mes_venda", "data_inclusao",
                "data_atualizacao", "_source_modified_at"]


def dealership_geography(dealerships: DataFrame, cities: DataFrame,
                         states: DataFrame) -> DataFrame:
    """Dealership -> city -> state -> region ids; NULL past a missing link."""
    return flatten_hierarchy(
        dealerships.select("id_concessionarias", "id_cidades"),
        [(cities.select("id_cidades", "id_estados"), "id_cidades"),
         (states.select("id_estados", "regiao"), "id_estados")],
    ).select("id_concessionarias", "id_cidades", "id_estados", "regiao")


def vehicle_attributes(vehicles_dim: DataFrame, segments_dim: DataFrame) -> DataFrame:
    """What a sale takes from its vehicle: list price, type and segment."""
    vehicle = vehicles_dim.select("id_veiculos", "valor_tabela", "segmento_veiculo", "tipo_padronizado")
    segment = segments_dim.select("id_seguimento", F.col("segmento").alias("_segmento"))
    return vehicle.join(segment, vehicle["segmento_veiculo"] == segment["_segmento"], "left").drop("_segmento")


def dealership_attributes(dealerships: DataFrame, cities: DataFrame, states: DataFrame,
                          regions_dim: DataFrame) -> DataFrame:
    """What a sale takes from its dealership: its geography."""
    geo = dealership_geography(dealerships, cities, states)
    region = regions_dim.select("id_regiao", F.col("regiao").alias("_regiao"))
    return geo.join(region, geo["regiao"] == region["_regiao"], "left").drop("_regiao")


def enrich_sales(sales: DataFrame, vehicles: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Turn clean sales into fact rows (no stamps).

    ``vehicles`` and ``dealerships`` are the rows of :func:`vehicle_attributes` and
    :func:`dealership_attributes`. Where they are stored tables, Spark knows their size and
    broadcasts small ones, so that sales are not shuffled.
    """
    s = sales.where(F.col("id_vendas").isNotNull()).select(*SALE_COLUMNS)
    joined = (s.join(vehicles, "id_veiculos", "left")
              .join(dealerships, "id_concessionarias", "left"))
    discount = F.col("valor_tabela") - F.col("valor_pago")
    return joined.select(
        "id_vendas", "id_veiculos", "id_vendedores", "id_clientes", "id_concessionarias",
        "id_cidades", "id_estados", "id_regiao", "regiao",
        F.lit(1).alias("quantidade_venda"),
        "valor_tabela", "valor_pago",
        discount.alias("valor_desconto"),
        safe_divide(discount, F.col("valor_tabela")).alias("percentual_desconto"),
        classify_discount("valor_tabela", "valor_pago").alias("classificacao_desconto"),
        "id_seguimento", "segmento_veiculo", "tipo_padronizado",
        "data_venda", "ano_mes_venda", "data_inclusao", "data_atualizacao",
        "_source_modified_at",
    )
