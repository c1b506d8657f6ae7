"""Check suites and versioned storage on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from carlot.operators import quality as Q
from carlot.sources.storage import Warehouse


def test_fused_checks_count_each_rule(spark):
    t = dt.datetime(2024, 1, 10)
    rows = [(1, 5, -1.5, t, t - dt.timedelta(1)), (1, None, 0.5, t + dt.timedelta(2), None),
            (2, 0, None, None, t), (None, 3, 1.0, dt.datetime(2024, 1, 11), t)]
    df = spark.createDataFrame(rows, "id int, v int, r double, d timestamp_ntz, u timestamp_ntz")
    parent = spark.createDataFrame([(5,), (3,)], "v int")
    checks = [Q.unique("t", "id"), Q.not_null("t", "id"), Q.not_null("t", "v"),
              Q.positive("t", "v"), Q.accepted_range("t", "r", -1, 1),
              Q.not_before("t", "u", "d"), Q.not_far_future("t", "d", dt.date(2024, 1, 10)),
              Q.relationships("t", "v", parent, "v"), Q.accepted_values("t", "v", [5, 3]),
              Q.unique_combination("t", ["id"], Q.WARN), Q.must_be_empty("t", Q.WARN)]
    got = {r.verificacao: (r.falhas, r.status) for r in Q.run_checks({"t": df}, checks).collect()}
    assert got["unique:id"] == (1, "fail")
    assert got["not_null:id"] == (1, "fail")
    assert got["not_null:v"] == (1, "fail")
    assert got["positive_value:v"] == (1, "fail")
    assert got["accepted_range:r"] == (1, "fail")
    assert got["not_before_column:u"] == (2, "fail")
    assert got["not_far_future_date:d"] == (1, "fail")  # midnight of the 11th passes
    assert got["relationships:v"] == (1, "fail")
    assert got["accepted_values:v"] == (1, "fail")
    assert got["unique_combination:id"] == (1, "warn")
    assert got["must_be_empty:t"] == (4, "warn")


def test_gate_ignores_allowed_warnings(spark):
    results = spark.createDataFrame(
        [("estados", "unique:id_estados", 2, "warn", "warn"),
         ("reconcile_vehicle_max", "must_be_empty:reconcile_vehicle_max", 5, "warn", "warn"),
         ("x", "not_null:y", 0, "warn", "pass")], ", ".join(
            f"{c} {t}" for c, t in zip(Q.RESULT_COLUMNS,
                                       ["string", "string", "bigint", "string", "string"])))
    bad = Q.unexpected_warnings(results, ["reconcile_vehicle_max"]).collect()
    assert [(r.tabela, r.falhas) for r in bad] == [("estados", 2)]
    assert len(Q.enforce(results)) == 3  # warnings alone never fail a run
    with pytest.raises(Q.CheckFailed):
        Q.enforce(results.replace("warn", "fail", subset=["status"]))


def test_versions_are_committed_and_read_back(spark):
    wh = Warehouse.fresh(spark, "test-storage")
    assert wh.read_or_none("l", "t") is None
    wh.write("l", "t", spark.createDataFrame([(1,)], "a int"), meta={"note": "first"})
    wh.write("l", "t", spark.createDataFrame([(2,), (3,)], "a int"))
    fresh = Warehouse(spark, wh.root)  # another process reading the same folder
    assert [c.version for c in fresh.commits("l", "t")] == [0, 1]
    assert fresh.latest("l", "t").rows == 2
    assert sorted(r.a for r in fresh.read("l", "t").collect()) == [2, 3]
    assert fresh.commits("l", "t")[0].meta["note"] == "first"


def test_tables_are_packed_with_zstd(spark):
    wh = Warehouse.fresh(spark, "test-packed")
    rows = spark.range(6).selectExpr("id", "id % 2 AS month")
    for stored in (wh.write("x", "whole", rows), wh.write_parts("x", "parts", rows, "month")):
        files = stored.inputFiles()
        assert files and all(".zstd." in f for f in files)
        assert sorted(map(tuple, stored.collect())) == [(i, i % 2) for i in range(6)]


def test_scoped_check_and_csv_lookup(spark, tmp_path):
    from carlot.sources.tables import read_lookup_csv
    df = spark.createDataFrame([(1, None), (2, 5), (3, -1)], "id int, v int")
    chk = Q.scoped(Q.positive("t", "v"), lambda: df["id"] > 2)
    got = Q.run_checks({"t": df}, [chk, Q.positive("t", "v")]).collect()
    assert sorted(r.falhas for r in got) == [1, 1]
    csv = tmp_path / "bands.csv"
    # a made-up band list with a quoted comma and an empty maximum
    csv.write_text('segmento,valor_minimo,valor_maximo,ordem_segmento,descricao\n'
                   'Base,0.00,150000.00,1,"Entrada, populares"\nTopo,150000.01,,2,Alto\n',
                   encoding="utf-8")
    rows = read_lookup_csv(spark, str(csv), "segmentos_veiculos").collect()
    assert rows[0].descricao == "Entrada, populares" and rows[1].valor_maximo is None


def test_partitioned_write_spreads_each_month(spark):
    import glob

    wh = Warehouse.fresh(spark, "test-partitioned")
    rows = [(i, f"2024-0{1 + i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "id_vendas bigint, ano_mes_venda string").repartition(8)
    stored = wh.write_parts("gold", "fact", df, "ano_mes_venda")
    assert stored.count() == 300 and stored.columns == ["id_vendas", "ano_mes_venda"]
    path = wh.latest("gold", "fact").path.replace("file:", "")
    for month in ("2024-01", "2024-02", "2024-03"):
        assert len(glob.glob(f"{path}/ano_mes_venda={month}/*/*.parquet")) in (1, 2)


def test_month_partitioned_fact_reads_back_the_same(spark, small_dir):
    import glob

    from carlot.config import RunContext
    from carlot.plans.layers import Layers

    wh = Warehouse.fresh(spark, "test-fact-partitioned")
    partitioned = Layers(spark, small_dir, RunContext(), wh, persist={"silver_sales", "fact_sales"})
    plain = Layers(spark, small_dir).fact()
    got = partitioned.fact()
    assert glob.glob(wh.latest("gold", "fact_sales").path.replace("file:", "") + "/ano_mes_venda=2024-01/*/*.parquet")
    assert got.columns == plain.columns
    assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()


def test_ingest_fails_on_a_missing_table_and_keeps_earlier_ones(spark, small_dir, tmp_path):
    import datetime as dt
    import shutil

    from carlot.sources.bronze import ingest_bronze

    source = tmp_path / "extracts"
    source.mkdir()
    shutil.copy(f"{small_dir}/estados.parquet", source / "estados.parquet")
    shutil.copy(f"{small_dir}/costumer.parquet", source / "costumer.parquet")
    wh = Warehouse.fresh(spark, "test-ingest")
    at = dt.datetime(2025, 1, 1, 7)
    with pytest.raises(Exception, match="(?i)path|exist"):
        ingest_bronze(spark, str(source), wh, at, tables=("estados", "cidades"))
    assert wh.latest("bronze", "estados").rows > 0
    assert wh.read_or_none("bronze", "cidades") is None
    report = ingest_bronze(spark, str(source), wh, at, tables=("estados", "costumer")).collect()
    stamped = wh.read("bronze", "costumer")
    assert {r.tabela for r in report} == {"estados", "costumer"}
    assert stamped.where(stamped["_loaded_at"] != at).count() == 0  # added where missing


def test_lookup_with_repeated_keys_stops_the_load(spark, small_dir, tmp_path):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from carlot.sources.bronze import InvalidLookup, load_lookups

    source = tmp_path / "lookups"
    source.mkdir()
    for name in ("segmentos_veiculos", "tipos_veiculos"):
        shutil.copy(f"{small_dir}/{name}.parquet", source / f"{name}.parquet")
    regions = pq.read_table(f"{small_dir}/regioes_estados.parquet")
    # made-up defect: the first region row landed twice
    pq.write_table(pa.concat_tables([regions, regions.slice(0, 1)]),
                   source / "regioes_estados.parquet")
    with pytest.raises(InvalidLookup, match="regioes_estados"):
        load_lookups(spark, str(source))
    _, report = load_lookups(spark, str(source), strict=False)
    got = {r.lookup: r.chaves_repetidas for r in report.collect()}
    assert got == {"regioes_estados": 1, "segmentos_veiculos": 0, "tipos_veiculos": 0}
