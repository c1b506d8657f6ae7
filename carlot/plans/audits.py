"""Audits: DataFrames of offending rows, where an empty result means healthy.

Orphan audits find clean sales whose reference points nowhere. Reconciliation
audits compare the warehouse with redundant copies kept by other systems.
Every comparison aggregates the big side first (partial aggregation per task)
and only then joins, so the joins see one row per customer, vehicle or month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import composite_text_key, null_default_abs_diff
from carlot.operators.joins import anti_join, one_row_pair

DEFAULT_TOLERANCE = Decimal("0.01")

# Each orphan audit: (audit name, sale column, parent silver table, its key).
ORPHAN_LINKS = {
    "orphan_sales_customer": ("id_clientes", "silver_customers", "id_clientes"),
    "orphan_sales_dealership": ("id_concessionarias", "silver_dealerships", "id_concessionarias"),
    "orphan_sales_vehicle": ("id_veiculos", "silver_vehicles", "id_veiculos"),
    "orphan_sales_seller": ("id_vendedores", "silver_sellers", "id_vendedores"),
}


def orphan_sales(sales: DataFrame, parent: DataFrame, column: str,
                 parent_key: str | None = None) -> DataFrame:
    """Sales whose ``column`` is NULL or matches no parent key."""
    return anti_join(sales, parent, column, parent_key).select("id_vendas", column, "data_venda")


def _tol(tolerance: Decimal) -> Column:
    return F.lit(tolerance).cast("decimal(10,2)")


def row_count(df: DataFrame) -> DataFrame:
    """One-row DataFrame with the row count as ``qtd``."""
    return df.agg(F.count(F.lit(1)).alias("qtd"))


def distinct_pair_count(df: DataFrame, a: str, b: str) -> DataFrame:
    """One-row count of distinct ``a|b`` texts (a NULL part drops the pair)."""
    return df.agg(F.count_distinct(composite_text_key(a, b)).alias("qtd"))


def reconcile_counts(canonical: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Copies whose one-row count ``qtd`` differs from the canonical count.

    Output: tabela_comparada, qtd_canonico, qtd_comparado, diferenca_absoluta.
    """
    labelled = None
    for name, copy in copies.items():
        part = copy.select(F.lit(name).alias("tabela_comparada"),
                           F.col("qtd").cast("bigint").alias("qtd_comparado"))
        labelled = part if labelled is None else labelled.unionByName(part)
    base = canonical.select(F.col("qtd").cast("bigint").alias("qtd_canonico"))
    paired = one_row_pair(base, labelled)
    return (paired.where(F.col("qtd_canonico") != F.col("qtd_comparado"))
            .select("tabela_comparada", "qtd_canonico", "qtd_comparado",
                    F.abs(F.col("qtd_canonico") - F.col("qtd_comparado"))
                    .alias("diferenca_absoluta")))


def reconcile_customer_counts(customers: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Clean customer count against one-row counts taken from redundant customer copies."""
    return reconcile_counts(row_count(customers), copies)


def _count_and_total(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("qtd"),
                  F.sum("valor_pago").alias("total"))


def reconcile_sales_totals(sales: DataFrame, copies: dict[str, DataFrame],
                           tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Copies whose sale count differs, or whose paid total differs beyond ``tolerance``."""
    labelled = None
    for name, copy in copies.items():
        part = _count_and_total(copy).select(F.lit(name).alias("tabela_comparada"),
                                             F.col("qtd").alias("qtd_comparado"),
                                             F.col("total").alias("total_comparado"))
        labelled = part if labelled is None else labelled.unionByName(part)
    base = _count_and_total(sales).select(F.col("qtd").alias("qtd_canonico"),
                                          F.col("total").alias("total_canonico"))
    diff = F.abs(F.col("total_canonico") - F.col("total_comparado"))
    paired = one_row_pair(base, labelled)
    return (paired.where((F.col("qtd_canonico") != F.col("qtd_comparado"))
                         | (diff > _tol(tolerance)))
            .select("tabela_comparada", "qtd_canonico", "qtd_comparado", "total_canonico",
                    "total_comparado", diff.alias("diferenca_absoluta")))


def reconcile_vehicle_max(vehicles: DataFrame, sales: DataFrame, report: DataFrame,
                          tolerance: Decimal = DEFAULT_TOLERANCE,
                          report_name: str = "nome_veiculo",
                          report_value: str = "valor_maximo") -> DataFrame:
    """Model names whose highest paid amount is unreported or differs beyond ``tolerance``.

    The report's column names are parameters because legacy copies spell them
    differently (with or without accents).
    """
    per_vehicle = sales.groupBy("id_veiculos").agg(F.max("valor_pago").alias("_max"))
    per_name = (vehicles.select("id_veiculos", "nome")
                .join(per_vehicle, "id_veiculos", "left")
                .groupBy("nome").agg(F.max("_max").alias("valor_maximo_real")))
    rep = report.select(F.col(report_name).alias("_nome_rep"),
                        F.col(report_value).alias("valor_reportado"))
    joined = per_name.join(rep, per_name["nome"] == rep["_nome_rep"], "left")
    diff = F.abs(F.col("valor_maximo_real") - F.col("valor_reportado"))
    return (joined.where(F.col("_nome_rep").isNull() | (diff > _tol(tolerance)))
            .select("nome", "valor_maximo_real", "valor_reportado",
                    diff.cast("decimal(15,2)").alias("diferenca_absoluta")))


def reconcile_customer_spend(sales: DataFrame, report: DataFrame,
                             tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Customers whose clean spend differs from the legacy report; a missing side counts as 0.

    The report is not aggregated: a repeated id yields one comparison per row.
    """
    real = sales.groupBy("id_clientes").agg(F.sum("valor_pago").alias("total_real"))
    rep = report.select(F.col("id_clientes").alias("_id_rep"),
                        F.col("total").alias("total_reportado"))
    joined = real.join(rep, real["id_clientes"] == rep["_id_rep"], "full")
    diff = null_default_abs_diff("total_real", "total_reportado").cast("decimal(21,2)")
    return (joined.where(diff > _tol(tolerance))
            .select(F.coalesce(F.col("id_clientes"), F.col("_id_rep")).alias("id_clientes"),
                    "total_real", "total_reportado", diff.alias("diferenca_absoluta")))


def reconcile_fact_to_mart(fact: DataFrame, summary: DataFrame,
                           tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Months where the fact's revenue and the monthly summary disagree beyond ``tolerance``.

    Months missing on either side (and the NULL month) are not compared.
    """
    per_month = (fact.groupBy("ano_mes_venda").agg(F.sum("valor_pago").alias("receita_fato"))
                 .withColumnRenamed("ano_mes_venda", "ano_mes"))
    mart = summary.select("ano_mes", F.col("receita_total").alias("receita_mart"))
    joined = per_month.join(mart, "ano_mes", "inner")
    return (joined.where(F.abs(F.col("receita_fato") - F.col("receita_mart")) > _tol(tolerance))
            .select("ano_mes", "receita_fato", "receita_mart"))


# Parent links between clean geography and party tables:
# (child table, reference column, parent table, parent key).
REFERENCE_LINKS = (
    ("silver_cities", "id_estados", "silver_states", "id_estados"),
    ("silver_dealerships", "id_cidades", "silver_cities", "id_cidades"),
    ("silver_customers", "id_concessionarias", "silver_dealerships", "id_concessionarias"),
    ("silver_sellers", "id_concessionarias", "silver_dealerships", "id_concessionarias"),
)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references with no parent row: (tabela, coluna, valor, linhas)."""
    out = None
    for child, col, parent, key in REFERENCE_LINKS:
        rows = tables[child].where(F.col(col).isNotNull())
        part = (anti_join(rows, tables[parent], col, key)
                .groupBy(col).agg(F.count(F.lit(1)).alias("linhas"))
                .select(F.lit(child).alias("tabela"), F.lit(col).alias("coluna"),
                        F.col(col).alias("valor"), "linhas"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_grains(marts: dict[str, DataFrame], grains: dict[str, tuple[str, ...]]) -> DataFrame:
    """Marts holding a grain tuple in more than one row: (mart, tuplas_repetidas, linhas_envolvidas)."""
    out = None
    for name, grain in grains.items():
        dup = (marts[name].groupBy(*grain).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
        part = (dup.agg(F.count(F.lit(1)).alias("tuplas_repetidas"),
                        F.sum("_n").cast("bigint").alias("linhas_envolvidas"))
                .where(F.col("tuplas_repetidas") > 0)
                .select(F.lit(name).alias("mart"), "tuplas_repetidas", "linhas_envolvidas"))
        out = part if out is None else out.unionByName(part)
    return out


def customer_copies(layers) -> dict[str, DataFrame]:
    """One-row counts of the customer copies that other systems keep."""
    return {"costumer": row_count(layers.raw("costumer")),
            "stg_costumer": row_count(layers.legacy_copy("stg_costumer")),
            "concessionaria_clientes": distinct_pair_count(
                layers.legacy_copy("concessionaria_clientes"), "concessionaria", "cliente")}


def sales_copies(layers) -> dict[str, DataFrame]:
    """Rows of the sales copies that other systems keep, both in one table."""
    copies = layers.legacy_copy("copias_vendas")
    return {name: copies.where(F.col("tabela") == name)
            for name in ("stg_vendas", "lista_veiculos_compra_clientes")}


def all_audits(layers) -> dict[str, DataFrame]:
    """Every audit over a :class:`~carlot.plans.layers.Layers` build."""
    sales = layers.silver("silver_sales")
    tol = layers.run.settings.tolerance
    out = {name: orphan_sales(sales, layers.silver(parent), col, key)
           for name, (col, parent, key) in ORPHAN_LINKS.items()}
    out["reconcile_customer_spend"] = reconcile_customer_spend(sales, layers.raw("costumer"), tol)
    out["reconcile_vehicle_max"] = reconcile_vehicle_max(
        layers.silver("silver_vehicles"), sales, layers.raw("veiculos_mais_caros"), tol)
    out["reconcile_fact_to_mart"] = reconcile_fact_to_mart(
        layers.fact(), layers.mart("mart_monthly_summary"), tol)
    out["reconcile_customer_counts"] = reconcile_customer_counts(
        layers.silver("silver_customers"), customer_copies(layers))
    out["reconcile_sales_totals"] = reconcile_sales_totals(sales, sales_copies(layers), tol)
    return out
