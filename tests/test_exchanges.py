"""How often large tables are shuffled or stored."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.operators import incremental as increments
from carlot.operators import quality as Q
from carlot.operators import windows
from carlot.operators.dedup import dedup_latest
from carlot.plans import histories as P
from carlot.plans import incremental as I
from carlot.plans import marts as M
from carlot.plans.layers import Layers
from carlot.plans.runs import compare_tables
from carlot.sources.storage import Warehouse, stage
from test_plans import plan_of


def labels_stored(monkeypatch, module) -> list[str]:
    """Labels of the intermediate results that ``module`` stores from now on."""
    seen = []

    def noted(df, label="stage"):
        seen.append(label)
        return stage(df, label)

    monkeypatch.setattr(module, "stage", noted)
    return seen


def test_sales_are_not_shuffled_to_meet_vehicles_and_dealerships(spark, small_dir):
    lay = Layers(spark, small_dir)
    sales = stage(lay.silver("silver_sales"))
    plan = plan_of(lay.enrich(sales))
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_versions_are_sorted_only_once_they_are_together(spark):
    rows = stage(spark.createDataFrame([(1, 1), (1, 3), (None, 2), (2, 5), (1, 2), (None, 4)], "k int, m int"))
    latest = dedup_latest(rows, "k", [F.col("m").desc()])
    tree = plan_of(latest).split("\n(1) ")[0]  # the operators, last one first
    assert tree.count("Exchange") == 1 and "Sort" not in tree[tree.index("Exchange"):]
    assert {(r.k, r.m) for r in latest.collect()} == {(1, 3), (2, 5), (None, 4)}


def test_versions_in_buckets_are_not_shuffled(spark):
    rows = [(1, 1), (1, 3), (None, 2), (2, 5), (1, 2), (None, 4)]
    wh = Warehouse.fresh(spark, "buckets")
    stored = wh.write("bronze", "sales", spark.createDataFrame(rows, "k int, m int").repartition(3), buckets_by="k")
    assert wh.in_buckets("bronze", "sales", "k") and not wh.in_buckets("bronze", "sales", "m")
    latest = dedup_latest(stored, "k", [F.col("m").desc()], together=True)
    assert "Exchange" not in plan_of(latest)
    assert sorted(latest.collect(), key=str) == sorted([(1, 3), (2, 5), (None, 4)], key=str)
    # A session that does not know the buckets reads the same files.
    spark.sql(f"DROP TABLE {wh.latest('bronze', 'sales').meta['bucket_table']}")
    assert not wh.in_buckets("bronze", "sales", "k")
    assert sorted(map(tuple, wh.read("bronze", "sales").collect()), key=str) == sorted(rows, key=str)


def test_empty_table_in_buckets(spark):
    wh = Warehouse.fresh(spark, "buckets")
    assert wh.write("bronze", "sales", spark.createDataFrame([], "k int, m int"), buckets_by="k").collect() == []


def test_references_are_checked_by_one_column(spark):
    sales = stage(spark.createDataFrame([(1, 1, 5), (2, 9, 5), (3, None, 0), (4, 9, 0)], "id long, customer long, paid int"))
    known = stage(spark.createDataFrame([(1,), (1,), (3,)], "id long"))
    checks = [Q.not_null("sales", "customer"), Q.relationships("sales", "customer", known, "id"), Q.positive("sales", "paid")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a parent too large to broadcast
    try:
        result = Q.run_checks({"sales": sales}, checks)
        moved = re.findall(r"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\(customer", plan_of(result))
        assert moved == ["1"]
        assert [(r.verificacao, r.falhas) for r in result.collect()] == [
            ("not_null:customer", 1), ("relationships:customer", 2), ("positive_value:paid", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_seller_mart_brings_sales_together_once(spark):
    fact = stage(spark.createDataFrame([("2024-01", 1, 7, 30, 1), ("2024-01", 1, 7, 10, 1), ("2024-02", 1, 8, 60, 0), (None, None, 7, 5, 0)],
                                       "ano_mes_venda string, id_vendedores long, id_clientes long, valor_pago int, valor_desconto int"))
    sellers = spark.createDataFrame([(1, "Ana", 3)], "id_vendedores long, nome string, id_concessionarias long")
    places = spark.createDataFrame([(3, "Centro", "Sul", "SU")], "id_concessionarias long, concessionaria string, estado string, sigla string")
    mart = M.mart_sales_by_seller(fact, sellers, places)
    assert not re.findall(r"Arguments: hashpartitioning\([^)]*id_clientes", plan_of(mart))
    assert {(r.ano_mes, r.vendedor, r.clientes_unicos, r.ranking_vendedor, r.crescimento_mensal) for r in mart.collect()} == {
        ("2024-01", "Ana", 1, 1, None), ("2024-02", "Ana", 1, 1, 0.5), (None, None, 1, 1, None)}


def test_customer_mart_is_stored_once(spark, monkeypatch):
    seen = labels_stored(monkeypatch, windows)
    rows = [("2024-01", 1, 7, 30), ("2024-01", 2, 7, 10), ("2024-02", 1, 8, 60), (None, 1, 7, 5), ("2024-02", None, 7, None)]
    fact = spark.createDataFrame(rows, "ano_mes_venda string, id_clientes long, id_vendedores long, valor_pago long").withColumn(
        "valor_pago", F.col("valor_pago").cast("decimal(10,2)"))
    customers = spark.createDataFrame([(1, "Ana", "Centro")], "id_clientes long, cliente string, concessionaria string")
    found = {(r.ano_mes, r.id_clientes): r for r in M.mart_sales_by_customer(fact, customers).collect()}
    assert seen == ["rank"]
    assert {k: (r.cliente, r.participacao_receita, r.ranking_cliente, r.crescimento_mensal) for k, r in found.items()} == {
        ("2024-01", 1): ("Ana", 0.75, 1, None), ("2024-01", 2): (None, 0.25, 2, None), ("2024-02", 1): ("Ana", 1.0, 2, 1.0),
        (None, 1): ("Ana", 1.0, 1, (5 - 60) / 60), ("2024-02", None): (None, None, 1, None)}


def test_replayed_fact_does_not_store_accepted_sales_again(spark, monkeypatch):
    seen = labels_stored(monkeypatch, increments)
    day = dt.datetime(2024, 1, 2)
    row = (1, 1, 1, 1, 1, Decimal(5), day, day, day, day)
    raw = spark.createDataFrame([row], "id_vendas long, id_veiculos long, id_concessionarias long, id_vendedores long, "
                                "id_clientes long, valor_pago decimal(12,3), data_venda timestamp_ntz, "
                                "data_inclusao timestamp_ntz, data_atualizacao timestamp_ntz, _loaded_at timestamp_ntz")
    run = RunContext()
    assert I.replay_fact_sales(I.replay_silver_sales(raw, run), run).latest.count() == 1
    assert seen.count("replay-versions") == 1


def test_restatements_shuffle_sales_once(spark):
    versions = spark.createDataFrame([], "id_vendas long, ano_mes_venda string, valor_pago decimal(10,2), "
                                     "valid_from timestamp_ntz, valid_to timestamp_ntz")
    plan = plan_of(P.month_close_restatements(stage(versions)))
    assert sum("hashpartitioning(id_vendas" in line for line in plan.splitlines()) == 1


def test_judged_sales_stay_where_they_are(spark):
    sales = stage(spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, None, 8), (4, 9, 8)], "id long, customer long, seller long"))
    known = spark.range(1, 4).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    judged = Q.with_failed_checks(sales, [Q.not_null("sales", "customer"), Q.relationships("sales", "customer", known, "id"),
                                          Q.relationships("sales", "seller", known, "id")])
    assert "hashpartitioning" not in plan_of(judged)
    assert {r.id: r.verificacoes for r in judged.collect()} == {
        1: [], 2: ["relationships:customer"], 3: ["not_null:customer", "relationships:seller"],
        4: ["relationships:customer", "relationships:seller"]}


def test_tables_are_compared_by_rows_and_their_number(spark, monkeypatch):
    schema = "a int, b int"
    tables = {"same": ([(1, None), (2, 3), (2, 3)], [(2, 3), (1, None), (2, 3)]), "null_moved": ([(1, None)], [(None, 1)]),
              "repeats": ([(1, 1), (1, 1), (2, 2)], [(1, 1), (2, 2), (2, 2)]), "empty": ([], [])}
    left, right = Warehouse.fresh(spark, "left"), Warehouse.fresh(spark, "right")
    for name, (one, other) in tables.items():
        left.write("x", name, spark.createDataFrame(one, schema))
        right.write("x", name, spark.createDataFrame(other, schema))
    monkeypatch.delattr("pyspark.sql.classic.dataframe.DataFrame.exceptAll")  # it would shuffle all rows of both
    found = {r.tabela: (r.linhas_retomada, r.linhas_continua, r.iguais) for r in
             compare_tables(left, right, [("x", name) for name in tables]).collect()}
    assert found == {"x.same": (3, 3, True), "x.null_moved": (1, 1, False), "x.repeats": (3, 3, False), "x.empty": (0, 0, True)}
