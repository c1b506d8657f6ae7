"""Gold dimensions: denormalised, rebuilt in full on every run, no history.

Each keyed dimension carries ``sk_*``, the MD5 surrogate of its natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.functions import surrogate_key
from carlot.operators.joins import band_join, flatten_hierarchy, lookup_join, \
    map_with_fallback

# Category given to a vehicle type that no alias maps.
FALLBACK_CATEGORY = "Outros"


def dim_state(states: DataFrame) -> DataFrame:
    return states.select(surrogate_key("id_estados").alias("sk_estado"),
                         "id_estados", "estado", "sigla", "regiao", "ordem_regiao")


def _state_attrs(states: DataFrame) -> DataFrame:
    return states.select("id_estados", "estado", "sigla", "regiao")


def dim_city(cities: DataFrame, states: DataFrame) -> DataFrame:
    joined = flatten_hierarchy(cities.select("id_cidades", "cidade", "id_estados"),
                               [(_state_attrs(states), "id_estados")])
    return joined.select(surrogate_key("id_cidades").alias("sk_cidade"),
                         "id_cidades", "cidade", "estado", "sigla", "regiao")


def dim_dealership(dealerships: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    joined = flatten_hierarchy(
        dealerships.select("id_concessionarias", "concessionaria", "id_cidades"),
        [(cities.select("id_cidades", "cidade", "id_estados"), "id_cidades"),
         (_state_attrs(states), "id_estados")])
    return joined.select(surrogate_key("id_concessionarias").alias("sk_concessionaria"),
                         "id_concessionarias", "concessionaria", "cidade", "estado", "sigla",
                         "regiao")


def dim_customer(customers: DataFrame, dealerships: DataFrame) -> DataFrame:
    home = dealerships.select("id_concessionarias", "concessionaria")
    joined = lookup_join(customers.select("id_clientes", "cliente", "endereco",
                                          "id_concessionarias"), home, "id_concessionarias")
    return joined.select(surrogate_key("id_clientes").alias("sk_cliente"),
                         "id_clientes", "cliente", "endereco", "concessionaria")


def dim_seller(sellers: DataFrame, dealerships: DataFrame) -> DataFrame:
    home = dealerships.select("id_concessionarias", "concessionaria")
    joined = lookup_join(sellers.select("id_vendedores", "nome", "id_concessionarias"), home,
                         "id_concessionarias")
    return joined.select(surrogate_key("id_vendedores").alias("sk_vendedor"),
                         "id_vendedores", "nome", "id_concessionarias", "concessionaria")


def dim_vehicle(vehicles: DataFrame, type_aliases: DataFrame, bands: DataFrame) -> DataFrame:
    """Vehicles with standardised type and category, then every matching price band.

    ``bands`` is the current band list. A type without an alias keeps its own
    text and falls into the fallback category; a price in no band (or NULL)
    gives NULL segment columns; overlapping bands give one row each.
    """
    typed = map_with_fallback(
        vehicles.select("id_veiculos", "nome", "tipo", F.col("valor").alias("valor_tabela")),
        type_aliases.select("tipo_origem", "tipo_padronizado",
                            F.col("categoria").alias("categoria_veiculo")),
        left_key="tipo", right_key="tipo_origem",
        fallbacks={"tipo_padronizado": F.col("tipo"),
                   "categoria_veiculo": F.lit(FALLBACK_CATEGORY)})
    banded = band_join(typed,
                       bands.select(F.col("segmento").alias("segmento_veiculo"),
                                    "ordem_segmento", "valor_minimo", "valor_maximo"),
                       value="valor_tabela", lo="valor_minimo", hi="valor_maximo")
    return banded.select(surrogate_key("id_veiculos").alias("sk_veiculo"),
                         "id_veiculos", "nome", "tipo", "tipo_padronizado", "categoria_veiculo",
                         "valor_tabela", "segmento_veiculo", "ordem_segmento")


def dim_region(regions: DataFrame) -> DataFrame:
    return (regions.select(F.col("ordem_regiao").alias("id_regiao"), "regiao").distinct())


def dim_segment(current_bands: DataFrame) -> DataFrame:
    return (current_bands.select(F.col("ordem_segmento").alias("id_seguimento"), "segmento")
            .distinct())
