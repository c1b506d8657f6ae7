"""Monthly marts over the sales fact.

Every mart aggregates the fact first (partial aggregation on each task, then
one shuffle on the grain) and only then joins dimension attributes and adds
rank, share and growth, so those see one row per grain rather than one per
sale. Ratios divide exact decimal sums as doubles. ``distributed=True`` ranks
without gathering a month into one task (see
:func:`carlot.operators.windows.distributed_rank`), for very large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import mean_of, safe_divide
from carlot.operators.windows import distributed_rank, period_growth, top_one_per_group, with_rank, with_share

MONTH = "ano_mes"


def _count_rows() -> Column:
    return F.count(F.lit(1)).alias("quantidade_vendas")


def _revenue() -> Column:
    return F.sum("valor_pago").alias("receita_total")


def _discount_parts() -> list[Column]:
    return [F.sum("valor_desconto").alias("_desconto_soma"),
            F.count("valor_desconto").alias("_desconto_n")]


def _ticket() -> Column:
    return safe_divide("receita_total", "quantidade_vendas").alias("ticket_medio")


def _avg_discount() -> Column:
    return mean_of("_desconto_soma", "_desconto_n").alias("desconto_medio")


def _monthly(fact: DataFrame) -> DataFrame:
    return fact.withColumnRenamed("ano_mes_venda", MONTH)


def mart_sales_by_seller(fact: DataFrame, sellers_dim: DataFrame, dealerships_dim: DataFrame) -> DataFrame:
    """Per month and seller; geography is the seller's home dealership."""
    # A seller's month is brought together once; else its customers are shuffled first, and then their counts.
    sales = _monthly(fact).repartition(MONTH, "id_vendedores")
    agg = (sales.groupBy(MONTH, "id_vendedores")
           .agg(_count_rows(), _revenue(), *_discount_parts(),
                F.count_distinct("id_clientes").alias("clientes_unicos")))
    home = (sellers_dim.select("id_vendedores", F.col("nome").alias("vendedor"),
                               "id_concessionarias")
            .join(dealerships_dim.select("id_concessionarias", "concessionaria", "estado",
                                         "sigla"), "id_concessionarias", "left")
            .drop("id_concessionarias"))
    out = (with_rank(agg, MONTH, "receita_total", "ranking_vendedor")
           .withColumn("crescimento_mensal", period_growth("id_vendedores", MONTH, "receita_total")))
    # Names come last, so that they are not moved to rank months and compare them.
    return out.join(home, "id_vendedores", "left").select(
        MONTH, "id_vendedores", "vendedor", "concessionaria", "estado", "sigla",
        "quantidade_vendas", "receita_total", _ticket(), _avg_discount(), "clientes_unicos",
        "ranking_vendedor", "crescimento_mensal")


def mart_sales_by_dealership(fact: DataFrame, dealerships_dim: DataFrame) -> DataFrame:
    """Per month and selling dealership, with its geography."""
    # As for sellers: one shuffle of sales, where two distinct counts would take two rows of each.
    sales = _monthly(fact).repartition(MONTH, "id_concessionarias")
    agg = (sales.groupBy(MONTH, "id_concessionarias")
           .agg(_count_rows(), _revenue(), *_discount_parts(),
                F.count_distinct("id_clientes").alias("clientes_unicos"),
                F.count_distinct("id_vendedores").alias("vendedores_ativos")))
    attrs = dealerships_dim.select("id_concessionarias", "concessionaria", "cidade", "estado",
                                   "sigla", "regiao")
    out = agg.join(attrs, "id_concessionarias", "left")
    out = with_share(out, MONTH, "receita_total", "participacao_receita")
    out = with_rank(out, MONTH, "receita_total", "ranking_concessionaria")
    return out.select(
        MONTH, "id_concessionarias", "concessionaria", "cidade", "estado", "sigla", "regiao",
        "quantidade_vendas", "receita_total", _ticket(), _avg_discount(), "clientes_unicos",
        "vendedores_ativos", "participacao_receita", "ranking_concessionaria",
        period_growth("id_concessionarias", MONTH, "receita_total").alias("crescimento_mensal"))


def mart_sales_by_region(fact: DataFrame, dealerships_dim: DataFrame) -> DataFrame:
    """Per month and region of the selling dealership's current geography."""
    region_of = dealerships_dim.select("id_concessionarias", F.col("regiao").alias("_regiao_atual"))
    base = (_monthly(fact).drop("regiao")
            .join(region_of, "id_concessionarias", "left")
            .withColumnRenamed("_regiao_atual", "regiao"))
    agg = (base.groupBy(MONTH, "regiao")
           .agg(_count_rows(), _revenue(), *_discount_parts(),
                F.count_distinct("id_concessionarias").alias("concessionarias_ativas"),
                F.count_distinct("id_vendedores").alias("vendedores_ativos"),
                F.count_distinct("id_clientes").alias("clientes_unicos")))
    out = with_share(agg, MONTH, "receita_total", "participacao_receita")
    out = with_rank(out, MONTH, "receita_total", "ranking_regiao")
    return out.select(
        MONTH, "regiao", "quantidade_vendas", "receita_total", _ticket(), _avg_discount(),
        "concessionarias_ativas", "vendedores_ativos", "clientes_unicos",
        "participacao_receita", "ranking_regiao",
        period_growth("regiao", MONTH, "receita_total").alias("crescimento_mensal"))


def mart_discount_by_seller(fact: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """Per month, seller and price segment: discount totals, weighted rate and class counts."""
    cls = F.col("classificacao_desconto")
    agg = (_monthly(fact).groupBy(MONTH, "id_vendedores", "segmento_veiculo")
           .agg(_count_rows(),
                F.sum("valor_tabela").alias("valor_tabela_total"),
                _revenue(),
                F.sum("valor_desconto").alias("desconto_total"),
                F.count_if(cls == "com_desconto").alias("quantidade_com_desconto"),
                F.count_if(cls == "sem_desconto").alias("quantidade_sem_desconto"),
                F.count_if(cls == "com_acrescimo").alias("quantidade_com_acrescimo")))
    attrs = sellers_dim.select("id_vendedores", F.col("nome").alias("vendedor"),
                               "concessionaria")
    out = agg.withColumn("percentual_desconto_medio", safe_divide("desconto_total", "valor_tabela_total"))
    out = with_rank(out, MONTH, "percentual_desconto_medio", "ranking_desconto")
    return out.join(attrs, "id_vendedores", "left").select(
        MONTH, "id_vendedores", "vendedor", "concessionaria", "segmento_veiculo",
        "quantidade_vendas", "valor_tabela_total", "receita_total", "desconto_total",
        "percentual_desconto_medio", "quantidade_com_desconto", "quantidade_sem_desconto",
        "quantidade_com_acrescimo", "ranking_desconto")


def mart_product_mix(fact: DataFrame) -> DataFrame:
    """Per month, price segment and standardised type, with the month's revenue share."""
    agg = (_monthly(fact).groupBy(MONTH, "segmento_veiculo", "tipo_padronizado")
           .agg(_count_rows(), _revenue()))
    out = with_share(agg, MONTH, "receita_total", "participacao_receita")
    return out.select(
        MONTH, "segmento_veiculo", "tipo_padronizado", "quantidade_vendas", "receita_total",
        _ticket(), "participacao_receita")


def mart_monthly_summary(fact: DataFrame, vehicles_dim: DataFrame,
                         sellers_dim: DataFrame) -> DataFrame:
    """One row per month, with growth and the month's best-selling model and top seller.

    Winners are chosen by name, so vehicles or sellers sharing a name are merged.
    """
    base = _monthly(fact)
    agg = (base.groupBy(MONTH)
           .agg(_revenue(), _count_rows(), *_discount_parts(),
                F.count_distinct("id_vendedores").alias("vendedores_ativos"),
                F.count_distinct("id_concessionarias").alias("concessionarias_ativas")))

    names = vehicles_dim.select("id_veiculos", F.col("nome").alias("veiculo")).distinct()
    per_vehicle = base.groupBy(MONTH, "id_veiculos").agg(F.count(F.lit(1)).alias("_n"))
    per_model = (per_vehicle.join(names, "id_veiculos", "left")
                 .groupBy(MONTH, "veiculo").agg(F.sum("_n").alias("_n")))
    # most sales first, then name ascending with NULL last
    best_model = top_one_per_group(
        per_model, MONTH, "veiculo",
        F.struct(-F.col("_n"), F.col("veiculo").isNull(), F.col("veiculo"))
    ).withColumnRenamed("veiculo", "veiculo_mais_vendido")

    per_seller = base.groupBy(MONTH, "id_vendedores").agg(F.sum("valor_pago").alias("_r"))
    seller_names = sellers_dim.select("id_vendedores", F.col("nome").alias("vendedor"))
    per_name = (per_seller.join(seller_names, "id_vendedores", "left")
                .groupBy(MONTH, "vendedor").agg(F.sum("_r").alias("_r")))
    # NULL revenue first, then greatest revenue, then name ascending with NULL last
    top_seller = top_one_per_group(
        per_name, MONTH, "vendedor",
        F.struct(F.col("_r").isNotNull(), -F.col("_r"), F.col("vendedor").isNull(),
                 F.col("vendedor"))
    ).withColumnRenamed("vendedor", "vendedor_maior_receita")

    out = (agg.join(best_model, MONTH, "left").join(top_seller, MONTH, "left"))
    return out.select(
        MONTH, "receita_total", "quantidade_vendas", _ticket(), "vendedores_ativos",
        "concessionarias_ativas", _avg_discount(),
        period_growth(None, MONTH, "receita_total").alias("crescimento_mensal_receita"),
        "veiculo_mais_vendido", "vendedor_maior_receita")


MART_GRAINS: dict[str, tuple[str, ...]] = {
    "mart_sales_by_seller": (MONTH, "id_vendedores"),
    "mart_sales_by_dealership": (MONTH, "id_concessionarias"),
    "mart_sales_by_region": (MONTH, "regiao"),
    "mart_discount_by_seller": (MONTH, "id_vendedores", "segmento_veiculo"),
    "mart_product_mix": (MONTH, "segmento_veiculo", "tipo_padronizado"),
    "mart_monthly_summary": (MONTH,),
}


# Relative standard error of the approximate distinct counts: 1% keeps every
# estimate well inside a 5% tolerance (five standard errors).
APPROX_RSD = 0.01


def approx_region_activity(fact: DataFrame, dealerships_dim: DataFrame,
                           rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`mart_sales_by_region`'s counts with HyperLogLog++ distinct estimates.

    Each group keeps a fixed-size sketch instead of its set of ids, so no
    (group, id) pairs are shuffled however many sales there are.
    """
    region_of = dealerships_dim.select("id_concessionarias", F.col("regiao").alias("_regiao_atual"))
    base = (_monthly(fact).drop("regiao").join(region_of, "id_concessionarias", "left")
            .withColumnRenamed("_regiao_atual", "regiao"))
    return (base.groupBy(MONTH, "regiao")
            .agg(_count_rows(), _revenue(),
                 F.approx_count_distinct("id_concessionarias", rsd).alias("concessionarias_ativas"),
                 F.approx_count_distinct("id_vendedores", rsd).alias("vendedores_ativos"),
                 F.approx_count_distinct("id_clientes", rsd).alias("clientes_unicos")))


# Sketches of up to 2**13 registers: a relative standard error of about 1%.
SKETCH_LOG_SIZE = 13


def approx_seller_customers(fact: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Sales and an approximate distinct-customer count per month and seller.

    Most sellers have few customers a month, so the sketches are of the kind that grows
    with what it has counted.
    """
    sketch = F.hll_sketch_agg("id_clientes", F.lit(log_size))
    return (_monthly(fact).groupBy(MONTH, "id_vendedores")
            .agg(_count_rows(),
                 F.hll_sketch_estimate(sketch).alias("clientes_unicos")))


def mart_sales_by_customer(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Per month and customer: purchases, spend, average sale, rank by spend and growth.

    Shows how concentrated revenue is (a fleet buyer can take a large share of
    a month) and how each customer's spend moves from one purchase month to the next.
    """
    agg = (_monthly(fact).groupBy(MONTH, "id_clientes")
           .agg(_count_rows(), _revenue(),
                F.count_distinct("id_vendedores").alias("vendedores_distintos")))
    attrs = customers_dim.select("id_clientes", "cliente",
                                 F.col("concessionaria").alias("concessionaria_origem"))
    out = distributed_rank(agg, MONTH, "receita_total", "ranking_cliente", share="participacao_receita")
    out = out.withColumn("crescimento_mensal", period_growth("id_clientes", MONTH, "receita_total"))
    # Names come last: growth has brought each customer's rows together, and they need not move again.
    return out.join(attrs, "id_clientes", "left").select(
        MONTH, "id_clientes", "cliente", "concessionaria_origem", "quantidade_vendas",
        "receita_total", _ticket(), "vendedores_distintos", "participacao_receita",
        "ranking_cliente", "crescimento_mensal")
