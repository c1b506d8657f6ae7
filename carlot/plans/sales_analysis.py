"""Analyses of clean sales and customers: commissions, discount outliers, retention and
duplicate registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quartile distances beyond which a discount rate is an outlier, and the rounding noise allowed.
FENCE, NOISE = 1.5, 1e-9


def seller_commission_base(sales: DataFrame, vehicles: DataFrame, sellers: DataFrame,
                           dealerships: DataFrame) -> DataFrame:
    """Paid amount per month, seller and dealership of the sale, with the discount granted.

    The paid amount is already net of the discount, which is listed for information. Names
    are joined after the aggregation, so NULL and unknown ids keep their own groups.
    """
    prices = vehicles.select("id_veiculos", "valor")
    discount = F.col("valor") - F.col("valor_pago")
    base = (sales.join(prices, "id_veiculos", "left")
            .groupBy(F.col("ano_mes_venda").alias("ano_mes"), "id_vendedores", "id_concessionarias")
            .agg(F.count("*").alias("quantidade_vendas"),
                 F.coalesce(F.sum(F.when(discount > 0, discount)), F.lit(0)).cast("decimal(21,2)")
                 .alias("desconto_concedido"),
                 F.sum("valor_pago").alias("base_comissao")))
    return (base.join(sellers.select("id_vendedores", F.col("nome").alias("vendedor")), "id_vendedores", "left")
            .join(dealerships.select("id_concessionarias", "concessionaria"), "id_concessionarias", "left")
            .select("ano_mes", "id_vendedores", "vendedor", "id_concessionarias", "concessionaria",
                    "quantidade_vendas", "desconto_concedido", "base_comissao"))


def discount_outliers(discounts: DataFrame) -> DataFrame:
    """Rows of the seller discount mart whose rate lies outside the quartile fences of its
    month and price segment."""
    rate = F.col("percentual_desconto_medio")
    rated = discounts.where(rate.isNotNull())
    peers = rated.groupBy(F.col("ano_mes").alias("_month"), F.col("segmento_veiculo").alias("_segment")).agg(
        F.percentile(rate, F.lit(0.25)).alias("_q1"), F.percentile(rate, F.lit(0.75)).alias("_q3"))
    spread = FENCE * (F.col("_q3") - F.col("_q1"))
    fences = peers.select("_month", "_segment", (F.col("_q1") - spread).alias("limite_inferior"),
                          (F.col("_q3") + spread).alias("limite_superior"))
    side = (F.when(rate > F.col("limite_superior") + NOISE, "acima")
            .when(rate < F.col("limite_inferior") - NOISE, "abaixo"))
    same = F.col("ano_mes").eqNullSafe(F.col("_month")) & F.col("segmento_veiculo").eqNullSafe(F.col("_segment"))
    return (rated.join(fences, same).withColumn("situacao", side).where("situacao IS NOT NULL")
            .select("ano_mes", "id_vendedores", "segmento_veiculo", "vendedor", "concessionaria",
                    "quantidade_vendas", "percentual_desconto_medio", "limite_inferior",
                    "limite_superior", "situacao"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers who buy again, by month of their first purchase and months since.

    Sales shrink to one row per customer and month first, so a customer with a large share
    of all sales costs no more than one with a few.
    """
    monthly = (sales.where("id_clientes IS NOT NULL AND data_venda IS NOT NULL")
               .groupBy("id_clientes", "ano_mes_venda")
               .agg(F.count("*").alias("_n"), F.sum("valor_pago").alias("_paid")))
    first = F.min("ano_mes_venda").over(Window.partitionBy("id_clientes"))

    cells = (monthly.withColumn("coorte", first)
             .groupBy("coorte", (month_number("ano_mes_venda") - month_number("coorte")).alias("meses_desde_entrada"))
             .agg(F.count("*").alias("clientes_ativos"), F.sum("_n").alias("quantidade_vendas"),
                  F.sum("_paid").cast("decimal(20,2)").alias("receita_total")))
    entered = F.max(F.when(F.col("meses_desde_entrada") == 0, F.col("clientes_ativos"))).over(
        Window.partitionBy("coorte"))
    return cells.withColumn("clientes_coorte", entered).select(
        "coorte", "meses_desde_entrada", "clientes_coorte", "clientes_ativos",
        (F.col("clientes_ativos") / F.col("clientes_coorte")).alias("taxa_retencao"),
        "quantidade_vendas", "receita_total")


def duplicate_customer_candidates(customers: DataFrame) -> DataFrame:
    """Customers with the same name, but for case, at the same dealership as another id."""
    named = customers.where("cliente IS NOT NULL AND id_concessionarias IS NOT NULL").select(
        "id_clientes", "cliente", "id_concessionarias", F.lower("cliente").alias("_name"))
    groups = (named.groupBy("id_concessionarias", "_name")
              .agg(F.min("id_clientes").alias("id_principal"), F.count("*").alias("cadastros"))
              .where("cadastros > 1"))
    return named.join(groups, ["id_concessionarias", "_name"]).select(
        "id_clientes", "id_principal", "cliente", "id_concessionarias", "cadastros")


def month_number(month: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text, so that differences count calendar months."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def revenue_change_drivers(sales: DataFrame, vehicles: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Each region's monthly revenue change, split into effects of volume, list prices and discounts.

    Volume changes revenue at the earlier revenue per sale, list prices at the earlier share paid of
    the list price, and discounts are the rest. ``dealerships`` carries each one's region.
    """
    priced = vehicles.where("valor > 0").select("id_veiculos", F.col("valor").alias("_list"))
    sums = {"_n": "bigint", "_list": "decimal(20,2)", "_paid": "decimal(20,2)"}
    monthly = (sales.where("ano_mes_venda IS NOT NULL AND valor_pago IS NOT NULL").join(priced, "id_veiculos")
               .groupBy(F.col("ano_mes_venda").alias("ano_mes"), "id_concessionarias")
               .agg(F.count("*").alias("_n"), F.sum("_list").alias("_list"), F.sum("valor_pago").alias("_paid"))
               .join(dealerships.select("id_concessionarias", "regiao"), "id_concessionarias", "left")
               .groupBy("ano_mes", "regiao").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()]))
    before = Window.partitionBy("regiao").orderBy("ano_mes")
    n, listed, paid = (F.col(c).cast("double") for c in sums)
    n0, listed0, paid0 = (F.lag(c).over(before).cast("double") for c in sums)
    return monthly.select(
        "ano_mes", "regiao", F.col("_n").alias("quantidade_vendas"), F.col("_paid").alias("receita_total"),
        (F.col("_paid") - F.lag("_paid").over(before)).cast("decimal(21,2)").alias("variacao_receita"),
        ((n - n0) * paid0 / n0).alias("efeito_volume"),
        ((listed - n * listed0 / n0) * paid0 / listed0).alias("efeito_preco"),
        (paid - listed * paid0 / listed0).alias("efeito_desconto"))


def dealership_rolling_year(sales: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Sales, revenue and distinct customers of each dealership over the last twelve months.

    A customer counts from a month of purchase until twelve months later or the next such month,
    whichever comes first. Adding up these entries and exits gives exact distinct counts without
    a copy of each purchase for every month that it counts in.
    """
    shop, at = "id_concessionarias", month_number("ano_mes_venda")
    dated = sales.where("ano_mes_venda IS NOT NULL").select(shop, "id_clientes", "valor_pago", "ano_mes_venda", at.alias("_at"))
    months = sorted(r[0] for r in dated.select("ano_mes_venda").distinct().collect())  # a calendar's worth
    monthly = dated.groupBy(shop, "_at").agg(F.count("*").alias("_n"), F.sum("valor_pago").alias("_paid"))
    visits = dated.where("id_clientes IS NOT NULL").select(shop, "id_clientes", "_at").distinct()
    again = F.lead("_at").over(Window.partitionBy(shop, "id_clientes").orderBy("_at"))
    stays = visits.select(shop, "_at", F.least(again, F.col("_at") + 12).alias("_until"))
    moves = stays.select(shop, F.explode(F.array(
        F.struct(F.col("_at"), F.lit(1).alias("_move")),
        F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_move")))).alias("m")).select(shop, "m.*")
    calendar = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    listed = monthly.groupBy(shop).agg(F.min("_at").alias("_first")).select(
        shop, "_first", F.explode(calendar).alias("ano_mes")).where(month_number("ano_mes") >= F.col("_first"))
    cells = (monthly.unionByName(moves.groupBy(shop, "_at").agg(F.sum("_move").alias("_move")), allowMissingColumns=True)
             .unionByName(listed.select(shop, month_number("ano_mes").alias("_at"), "ano_mes"), allowMissingColumns=True)
             .groupBy(shop, "_at").agg(F.max("ano_mes").alias("ano_mes"), F.sum("_n").alias("_n"),
                                       F.sum("_paid").alias("_paid"), F.sum("_move").alias("_move")))
    by_month = Window.partitionBy(shop).orderBy("_at")
    year, year_before = by_month.rangeBetween(-11, 0), by_month.rangeBetween(-23, -12)
    rolled = cells.select(
        shop, "ano_mes", "_at", F.coalesce(F.sum("_n").over(year), F.lit(0)).alias("quantidade_12m"),
        F.sum("_paid").over(year).cast("decimal(20,2)").alias("receita_12m"),
        F.coalesce(F.sum("_move").over(by_month.rangeBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("clientes_12m"),
        F.sum("_paid").over(year_before).cast("decimal(20,2)").alias("receita_12m_anterior")).where("ano_mes IS NOT NULL")
    now, earlier = F.col("receita_12m").cast("double"), F.col("receita_12m_anterior").cast("double")
    whole = F.col("_at") - 23 >= month_number(F.lit(months[0] if months else None))
    return rolled.join(dealerships.select(shop, "concessionaria"), shop, "left").select(
        "ano_mes", shop, "concessionaria", "quantidade_12m", "receita_12m", "clientes_12m", "receita_12m_anterior",
        F.when(whole & (earlier != 0), (now - earlier) / earlier).alias("crescimento_anual"))
