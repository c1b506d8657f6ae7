"""Rows behind a failed reconciliation: where a redundant copy and the warehouse disagree.

Both sides shrink to one row per id or pair of names, then meet in one aggregation, in which
NULL keys are equal. So no join multiplies repeated rows, and a customer with many purchases
costs no more than one with a few.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import normalize_text
from carlot.plans.audits import DEFAULT_TOLERANCE


def tally(rows: DataFrame, key: dict[str, Column], count: Column | None = None, amount: Column | None = None) -> DataFrame:
    """Rows and summed amount per key; ``count`` is how many rows each row stands for."""
    return rows.groupBy(*[c.alias(name) for name, c in key.items()]).agg(
        F.sum(F.lit(1) if count is None else count).cast("bigint").alias("_rows"),
        F.sum(F.lit(None) if amount is None else amount).cast("decimal(22,2)").alias("_total"))


def side_by_side(copy_name: str, ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Counts and totals of two tallies with the same key columns."""
    key = [c for c in ours.columns if c not in ("_rows", "_total")]
    both = ours.withColumn("_ours", F.lit(True)).unionByName(theirs.withColumn("_ours", F.lit(False)))
    mine = F.col("_ours")
    return both.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(mine, F.col("_rows"))), F.lit(0)).alias("qtd_canonico"),
        F.coalesce(F.sum(F.when(~mine, F.col("_rows"))), F.lit(0)).alias("qtd_comparado"),
        F.sum(F.when(mine, F.col("_total"))).cast("decimal(20,2)").alias("total_canonico"),
        F.sum(F.when(~mine, F.col("_total"))).cast("decimal(22,2)").alias("total_comparado"),
    ).withColumn("tabela_comparada", F.lit(copy_name))


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def customer_copy_differences(customers: DataFrame, dealerships: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Customers that a copy lacks, lists a different number of times, or has alone.

    Copies with an ``id_clientes`` are compared by id, others by names of dealership and customer.
    """
    by_id = {"id_clientes": F.col("id_clientes")}
    names = {"concessionaria": normalize_text("concessionaria"), "cliente": normalize_text("cliente")}
    homes = customers.select("cliente", "id_concessionarias").join(
        dealerships.select("id_concessionarias", "concessionaria"), "id_concessionarias", "left")
    parts = []
    for name, copy in copies.items():
        known = "id_clientes" in copy.columns
        parts.append(side_by_side(name, tally(customers if known else homes, by_id if known else names),
                                  tally(copy, by_id if known else names)))
    return _together(parts).where("qtd_canonico <> qtd_comparado").select(
        "tabela_comparada", "id_clientes", "concessionaria", "cliente", "qtd_canonico", "qtd_comparado")


def sales_copy_differences(sales: DataFrame, customers: DataFrame, vehicles: DataFrame, sales_copy: DataFrame,
                           purchases_copy: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Sales and purchases whose count or paid total differs between the warehouse and its copies.

    ``sales_copy`` is compared by sale id, ``purchases_copy`` by names of customer and model.
    """
    by_id, paid = {"id_vendas": F.col("id_vendas")}, F.col("valor_pago")
    names = {"cliente": normalize_text("cliente"), "veiculo": normalize_text("veiculo")}
    bought = (tally(sales, {c: F.col(c) for c in ("id_clientes", "id_veiculos")}, amount=paid)
              .join(customers.select("id_clientes", "cliente"), "id_clientes", "left")
              .join(vehicles.select("id_veiculos", F.col("nome").alias("veiculo")), "id_veiculos", "left"))
    compared = _together([
        side_by_side("stg_vendas", tally(sales, by_id, amount=paid), tally(sales_copy, by_id, amount=paid)),
        side_by_side("lista_veiculos_compra_clientes", tally(bought, names, F.col("_rows"), F.col("_total")),
                     tally(purchases_copy, names, amount=paid))])
    gap = F.abs(F.coalesce("total_canonico", F.lit(0)) - F.coalesce("total_comparado", F.lit(0))).cast("decimal(23,2)")
    return compared.withColumn("diferenca_absoluta", gap).where(
        (F.col("qtd_canonico") != F.col("qtd_comparado")) | (gap > F.lit(tolerance))).select(
        "tabela_comparada", "id_vendas", "cliente", "veiculo", "qtd_canonico", "qtd_comparado", "total_canonico",
        "total_comparado", "diferenca_absoluta")
