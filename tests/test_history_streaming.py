"""Type-2 band history, streaming jobs and the change-log sink."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from carlot.operators import history as H
from carlot.plans.silver import SPECS, build_silver
from carlot.sources.storage import Warehouse
from carlot.streaming import sales as S

D = Decimal
COLS = ("segmento", "valor_minimo", "valor_maximo", "ordem_segmento", "descricao")
TRACKED = ("valor_minimo", "valor_maximo")
BAND_SCHEMA = ("segmento string, valor_minimo decimal(10,2), valor_maximo decimal(10,2), "
               "ordem_segmento int, descricao string, _loaded_at timestamp_ntz")


def _landed(spark):
    a, b, c = (dt.datetime(2023, m, 1, 7) for m in (1, 2, 3))
    rows = [("x", D("0"), D("10"), 1, "one", a), ("y", D("10.01"), None, 2, "two", a),
            ("x", D("0"), D("10"), 1, "renamed", b),                   # description only
            ("y", D("10.01"), D("20"), 2, "two", b),                    # NULL max -> value
            ("x", D("0"), D("10"), 1, "renamed", c),                    # y missing: stays open
            ("z", D("20.01"), None, 3, "three", c)]
    return spark.createDataFrame(rows, BAND_SCHEMA), (a, b, c)


def test_history_replay_equals_applying_each_list(spark):
    landed, loads = _landed(spark)
    replayed = H.replay_snapshots(landed, "segmento", TRACKED, "_loaded_at", COLS)
    history = None
    for at in loads:
        current = landed.where(landed["_loaded_at"] == at)
        history = H.apply_snapshot(history, current, "segmento", TRACKED, COLS, at)
    a, b, c = loads
    want = {("x", a, None), ("y", a, b), ("y", b, None), ("z", c, None)}
    assert {(r.segmento, r.valid_from, r.valid_to) for r in replayed.collect()} == want
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, history.collect()))
    desc = {r.segmento: r.descricao for r in replayed.where("valid_to is null").collect()}
    assert desc["x"] == "one"  # a version keeps the columns it opened with


def _split_sales(small_dir: str, folder, parts: int = 3) -> list[str]:
    """Write the sales extract as ``parts`` files by load time (made-up landing folder)."""
    table = pq.read_table(f"{small_dir}/vendas.parquet").sort_by("_loaded_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(str(path))
    return paths


def test_streams_match_batch_over_several_micro_batches(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_sales(small_dir, landing)
    silver = build_silver(spark.read.parquet(f"{small_dir}/vendas.parquet"), SPECS["silver_sales"])
    wh = Warehouse.fresh(spark, "test-stream")
    stream = S.read_sales_stream(spark, str(landing), files_per_batch=1)
    latest = S.ChangeLog(wh, "latest", ["id_vendas"])
    S.run_latest_sales(stream, latest, f"{wh.root}/cp-latest")
    assert len(latest.committed_epochs()) == 3
    got = latest.current().select(*S.SALE_COLUMNS)
    assert got.exceptAll(silver).isEmpty() and silver.exceptAll(got).isEmpty()

    months = S.ChangeLog(wh, "months", ["ano_mes"])
    versions = S.ChangeLog(wh, "versions", ["id_vendas"])
    S.run_monthly_revenue(S.read_sales_stream(spark, str(landing)), months, versions,
                          f"{wh.root}/cp-m")
    want = {(r[0], r[1], r[2]) for r in silver.groupBy("ano_mes_venda").agg(
        {"*": "count", "valor_pago": "sum"}).select(
        "ano_mes_venda", "count(1)", "sum(valor_pago)").collect()}
    assert {tuple(r) for r in S.month_totals(months.current()).collect()} == want


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _split_sales(small_dir, tmp_path, parts=2)
    wh = Warehouse.fresh(spark, "test-restart")
    table = S.ChangeLog(wh, "months", ["ano_mes"])
    versions = S.ChangeLog(wh, "versions", ["id_vendas"])
    checkpoint = f"{wh.root}/cp"
    (landing / "a.parquet").write_bytes(open(parts[0], "rb").read())
    S.run_monthly_revenue(S.read_sales_stream(spark, str(landing)), table, versions, checkpoint)
    (landing / "b.parquet").write_bytes(open(parts[1], "rb").read())
    S.run_monthly_revenue(S.read_sales_stream(spark, str(landing)), table, versions, checkpoint)
    silver = build_silver(spark.read.parquet(f"{small_dir}/vendas.parquet"), SPECS["silver_sales"])
    want = silver.groupBy("ano_mes_venda").count().collect()
    got = {r.ano_mes: r.quantidade_vendas for r in S.month_totals(table.current()).collect()}
    assert got == {r[0]: r[1] for r in want}


def test_changelog_skips_a_replayed_batch(spark):
    wh = Warehouse.fresh(spark, "test-changelog")
    log = S.ChangeLog(wh, "t", ["k"])
    assert log.apply(spark.createDataFrame([(1, "a")], "k int, v string"), 0)
    assert not log.apply(spark.createDataFrame([(1, "zzz")], "k int, v string"), 0)
    assert log.apply(spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), 1)
    assert sorted(map(tuple, log.current().collect())) == [(1, "b"), (2, "c")]


def test_changelog_compaction_keeps_the_latest_rows(spark):
    wh = Warehouse.fresh(spark, "test-compact")
    log = S.ChangeLog(wh, "t", ["k"], compact_every=3)
    for epoch in range(7):
        log.apply(spark.createDataFrame([(epoch % 3, f"v{epoch}")], "k int, v string"), epoch)
    commits = wh.commits("stream", "t")
    assert any(c.meta.get("compacted") for c in commits)
    assert sorted(map(tuple, log.current().collect())) == [(0, "v6"), (1, "v4"), (2, "v5")]
    assert log.committed_epochs() == set(range(7))
