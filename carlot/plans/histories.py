"""Stored histories kept from the daily extracts: sales, monthly revenue, customers and sellers.

Each is a :class:`~carlot.operators.versions.VersionedTable`. A further extract closes and
appends versions, and a stopped run resumes at the first extract not applied yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions import modified_at, normalize_text
from carlot.operators.dedup import version_order
from carlot.operators.history import VALID_FROM, VALID_TO, states_by_landing
from carlot.operators.versions import VersionedTable
from carlot.plans.silver import MODIFIED, SPECS, clean_rows
from carlot.sources.storage import Warehouse

SALES = SPECS["silver_sales"]
SALE_VALUES = SALES.value_columns
LANDED = "_loaded_at"
NO_MONTH = ""  # stands for the NULL month in the stored table, whose keys are never NULL


def landed_sales(raw_sales: DataFrame) -> DataFrame:
    """Cleaned sale rows with the extract that brought each."""
    return clean_rows(raw_sales, SALES, keep=(LANDED,))


def sales_versions(warehouse: Warehouse) -> VersionedTable:
    """Every version of every clean sale, for rows of :func:`landed_sales`."""
    carried = ["data_inclusao", "data_atualizacao", MODIFIED]

    def states(rows: DataFrame) -> DataFrame:
        order = version_order(MODIFIED, "data_atualizacao", list(SALES.tiebreak))
        return states_by_landing(rows, [SALES.key], order, LANDED, [*SALE_VALUES, *carried])

    return VersionedTable(warehouse, "sales_history", [SALES.key], SALE_VALUES, LANDED, states,
                          carried=carried, spread="ano_mes_venda")


def revenue_changes(sales: DataFrame) -> DataFrame:
    """What each opened or closed sale version adds to its month or takes from it, by extract."""
    opened = sales.select("*", F.lit(1).alias("_sign"), F.col(VALID_FROM).alias(LANDED))
    closed = sales.where(F.col(VALID_TO).isNotNull()).select("*", F.lit(-1).alias("_sign"), F.col(VALID_TO).alias(LANDED))
    sign, paid = F.col("_sign"), F.col("valor_pago")
    return opened.unionByName(closed).select(
        F.coalesce("ano_mes_venda", F.lit(NO_MONTH)).alias("ano_mes"), LANDED, sign.cast("bigint").alias("quantidade_vendas"),
        F.when(paid.isNotNull(), sign).otherwise(0).cast("bigint").alias("_amounts"),
        F.coalesce(paid * sign, F.lit(0)).cast("decimal(20,2)").alias("_paid"))


def revenue_versions(warehouse: Warehouse) -> VersionedTable:
    """What each month's sales and revenue stood at, for rows of :func:`revenue_changes`.

    A month's figures are the sum of all changes so far, so its open version is one change more.
    """
    sums = ["quantidade_vendas", "_amounts", "_paid"]

    def states(changes: DataFrame) -> DataFrame:
        daily = changes.groupBy("ano_mes", LANDED).agg(*[F.sum(c).alias(c) for c in sums])
        so_far = Window.partitionBy("ano_mes").orderBy(LANDED).rowsBetween(Window.unboundedPreceding, 0)
        return daily.select("ano_mes", LANDED, *[F.sum(c).over(so_far).cast(changes.schema[c].dataType).alias(c) for c in sums])

    return VersionedTable(warehouse, "monthly_revenue_history", ["ano_mes"], sums, LANDED, states)


def monthly_revenue(versions: DataFrame) -> DataFrame:
    """Dated sales and revenue per month; revenue is NULL while no sale has an amount.

    Versions may differ only in how many sales have an amount: those are one version here.
    """
    month = F.when(F.col("ano_mes") != NO_MONTH, F.col("ano_mes"))
    revenue = F.when(F.col("_amounts") > 0, F.col("_paid"))
    figures = versions.select("ano_mes", VALID_FROM, VALID_TO, "quantidade_vendas", revenue.alias("receita_total"))
    by_month = Window.partitionBy("ano_mes").orderBy(VALID_FROM)
    same = (F.col("quantidade_vendas").eqNullSafe(F.lag("quantidade_vendas").over(by_month))
            & F.col("receita_total").eqNullSafe(F.lag("receita_total").over(by_month)))
    starts = figures.withColumn("_same", same).where("NOT _same")
    return starts.withColumn(VALID_TO, F.lead(VALID_FROM).over(by_month)).where("quantidade_vendas > 0").select(
        month.alias("ano_mes"), VALID_FROM, VALID_TO, "quantidade_vendas", "receita_total")


def landed_parties(extracts: DataFrame) -> DataFrame:
    """Cleaned customer and seller rows of the daily extracts; other kinds and NULL ids are left out."""
    key = F.when(F.col("tipo") == "cliente", F.col("id_clientes")).when(
        F.col("tipo") == "vendedor", F.col("id_vendedores"))
    return extracts.select("tipo", key.alias("id"), normalize_text("nome").alias("nome"), "id_concessionarias",
                           "data_atualizacao", modified_at().alias(MODIFIED), LANDED).where("id IS NOT NULL")


def party_versions(warehouse: Warehouse) -> VersionedTable:
    """Names and home dealerships of customers and sellers, for rows of :func:`landed_parties`."""
    values, carried = ["nome", "id_concessionarias"], ["data_atualizacao", MODIFIED]

    def states(rows: DataFrame) -> DataFrame:
        return states_by_landing(rows, ["tipo", "id"], version_order(MODIFIED, "data_atualizacao", values), LANDED,
                                 [*values, *carried])

    return VersionedTable(warehouse, "dimension_history", ["tipo", "id"], values, LANDED, states,
                          carried=carried, spread="tipo")


def month_close_restatements(sales: DataFrame) -> DataFrame:
    """Why a closed month's revenue is no longer what was reported, from the versions of all sales.

    A month closes with the extracts of the next month's first day. A sale's closing version in a
    month is the one that held then; months that it passed through between closings do not count.
    """
    def close(month):
        return F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")

    paid = F.coalesce("valor_pago", F.lit(0))
    month, closing = F.col("ano_mes_venda"), close(F.col("ano_mes_venda"))
    # One exchange by sale serves the first extract of each and its rows per month.
    known = F.min(VALID_FROM).over(Window.partitionBy(SALES.key))
    dated = sales.select(SALES.key, month.alias("ano_mes"), closing.alias("_closing"), paid.alias("_paid"), VALID_FROM,
                         VALID_TO, known.alias("_known")).where(F.col("ano_mes").isNotNull())
    held = (F.col(VALID_FROM) < F.col("_closing")) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= F.col("_closing")))
    # A sale has one version at most at a time, so each maximum is of one value.
    both = dated.groupBy(SALES.key, "ano_mes").agg(
        F.max(F.when(held, F.col("_paid"))).alias("_closed"),
        F.max(F.when(F.col(VALID_TO).isNull(), F.col("_paid"))).alias("_now"),
        F.max(F.col("_known") < F.col("_closing")).alias("_was_known")).where("_closed IS NOT NULL OR _now IS NOT NULL")
    then, today = F.col("_closed"), F.col("_now")

    def total(condition, value, name):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("decimal(20,2)").alias(name)

    return both.groupBy("ano_mes").agg(
        total(then.isNotNull(), then, "receita_fechamento"),
        total(then.isNull() & ~F.col("_was_known"), today, "valor_incluido"),
        total(then.isNull() & F.col("_was_known"), today, "valor_entrada"),
        total(today.isNull(), then, "valor_saida"),
        total(then.isNotNull() & today.isNotNull(), today - then, "valor_corrigido"),
        total(today.isNotNull(), today, "receita_atual"))
