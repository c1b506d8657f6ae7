"""Read-only reports over warehouse tables: questions analysts ask of the marts
and profiles that help fix data at the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import day_limit, ntz


def latest_month_top_sellers(seller_mart: DataFrame, k: int = 3) -> DataFrame:
    """Sellers ranked ``<= k`` by revenue in the mart's latest month, by rank.

    Ties share a rank, so more than ``k`` rows can come back (9, 8, 7, 7 gives
    four). The latest month is one scalar, joined back as a one-row broadcast.
    """
    latest = seller_mart.agg(F.max("ano_mes").alias("_latest"))
    rows = seller_mart.join(F.broadcast(latest), F.col("ano_mes") == F.col("_latest"), "inner")
    return (rows.where(F.col("ranking_vendedor") <= k)
            .orderBy(F.col("ranking_vendedor").asc(), F.col("id_vendedores").asc_nulls_last())
            .select("ano_mes", "vendedor", "estado", "receita_total", "ranking_vendedor"))


def sales_updated_before_created(sales: DataFrame) -> DataFrame:
    """Clean sales whose update time precedes their creation time, with the gap in seconds."""
    gap = F.timestamp_diff("SECOND", F.col("data_atualizacao"), F.col("data_inclusao"))
    return (sales.where(F.col("data_atualizacao") < F.col("data_inclusao"))
            .select("id_vendas", "data_inclusao", "data_atualizacao",
                    gap.cast("bigint").alias("atraso_segundos")))


def future_dated_sales(sales: DataFrame, today: dt.date, days: int = 1) -> DataFrame:
    """Sale or modification times later than midnight starting ``today + days``.

    A modification time in the future holds the incremental high-water mark
    there and blocks every later row, so both columns are reported.
    """
    limit = ntz(day_limit(today, days))
    checked = sales.select(
        "id_vendas",
        F.explode(F.array(
            F.struct(F.lit("data_venda").alias("coluna"), F.col("data_venda").alias("valor")),
            F.struct(F.lit("_source_modified_at").alias("coluna"),
                     F.col("_source_modified_at").alias("valor")),
        )).alias("_c"))
    return (checked.select("id_vendas", "_c.coluna", "_c.valor")
            .where(F.col("valor") > limit))


def raw_sale_key_repeats(raw_sales: DataFrame) -> DataFrame:
    """Sale ids landed in more than one row: rows, distinct versions and extracts per id.

    Grouping on every column first collapses exact re-extracts (NULLs equal)
    with partial aggregation, so the second shuffle moves one row per version.
    """
    per_version = (raw_sales.where(F.col("id_vendas").isNotNull())
                   .groupBy("id_vendas", *[c for c in raw_sales.columns if c != "id_vendas"])
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("id_vendas")
            .agg(F.sum("_n").cast("bigint").alias("linhas"),
                 F.count(F.lit(1)).alias("versoes"),
                 F.count_distinct("_loaded_at").alias("extracoes"))
            .where(F.col("linhas") > 1))


def unmapped_vehicle_types(vehicles: DataFrame, type_aliases: DataFrame) -> DataFrame:
    """Silver vehicle types no alias maps (NULL included), with how many vehicles carry each."""
    mapped = F.broadcast(type_aliases.select(F.col("tipo_origem")).distinct())
    return (vehicles.join(mapped, vehicles["tipo"] == mapped["tipo_origem"], "left_anti")
            .groupBy("tipo").agg(F.count(F.lit(1)).alias("veiculos")))


def sales_by_band_at_sale_time(fact: DataFrame, band_history: DataFrame) -> DataFrame:
    """Sales per month by the price band valid when sold, beside the current band.

    The fact classifies every sale with the current band list; this as-of join
    against the band history (``valid_from <= data_venda < valid_to``, NULL
    ``valid_to`` meaning still open) classifies each sale with the list in force
    at its sale time, so band changes can be seen in past months. The history
    holds a handful of versions per band, so it is broadcast and every sale is
    matched on its own task without a shuffle.
    """
    hist = band_history.select(F.col("segmento").alias("segmento_na_venda"),
                               "valor_minimo", "valor_maximo", "valid_from", "valid_to")
    sold = F.col("data_venda")
    price = F.col("valor_tabela")
    cond = ((sold >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (sold < F.col("valid_to")))
            & (price >= F.col("valor_minimo"))
            & (F.col("valor_maximo").isNull() | (price <= F.col("valor_maximo"))))
    matched = fact.join(F.broadcast(hist), cond, "left")
    return (matched.groupBy(F.col("ano_mes_venda").alias("ano_mes"),
                            F.col("segmento_veiculo").alias("segmento_atual"),
                            "segmento_na_venda")
            .agg(F.count(F.lit(1)).alias("quantidade_vendas"),
                 F.sum("valor_pago").alias("receita_total")))


def sales_by_verdict(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per month, how many clean sales were accepted and rejected, and their amounts."""
    def side(sales: DataFrame, fine: bool) -> DataFrame:
        return sales.select(F.col("ano_mes_venda").alias("ano_mes"), "valor_pago", F.lit(fine).alias("_fine"))

    def amount(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("valor_pago"))), F.lit(0)).cast("decimal(20,2)")

    fine = F.col("_fine")
    return side(accepted, True).unionByName(side(rejected, False)).groupBy("ano_mes").agg(
        F.count_if(fine).alias("vendas_aceitas"), amount(fine).alias("receita_aceita"),
        F.count_if(~fine).alias("vendas_rejeitadas"), amount(~fine).alias("receita_rejeitada"))
