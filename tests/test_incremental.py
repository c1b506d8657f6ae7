"""Incremental maintenance against a brute-force, extract-by-extract simulation.

The inputs are small random extracts built here (made-up sales), with repeated
ids, ties on modification time, NULL timestamps, rows landing too late for the
lookback, rows dated years ahead and replacements by older versions.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from carlot.config import RunContext
from carlot.plans import incremental as I
from carlot.plans.layers import Layers
from carlot.sources.storage import Warehouse

LOOKBACK = dt.timedelta(minutes=5)
FLOOR = dt.datetime(1900, 1, 1)
SCHEMA = ("id_vendas bigint, id_veiculos bigint, id_concessionarias bigint, "
          "id_vendedores bigint, id_clientes bigint, valor_pago decimal(12,3), "
          "data_venda timestamp_ntz, data_inclusao timestamp_ntz, "
          "data_atualizacao timestamp_ntz, _loaded_at timestamp_ntz")
OUT = ["id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes",
       "valor_pago", "data_venda", "data_inclusao", "data_atualizacao", "_source_modified_at"]


def random_extracts(seed: int, extracts: int = 8, per_extract: int = 7) -> list[tuple]:
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 7)
    rows = []
    for e in range(extracts):
        landed = base + dt.timedelta(hours=e)
        for _ in range(per_extract):
            created = landed - dt.timedelta(minutes=rnd.choice([1, 2, 4, 6, 8, 30, 70]))
            updated = rnd.choice([None, None, created + dt.timedelta(minutes=rnd.choice([0, 1, 3])),
                                  created - dt.timedelta(minutes=2)])
            if rnd.random() < 0.04:
                created, updated = None, None
            if rnd.random() < 0.03:
                updated = landed + dt.timedelta(days=2000)
            rows.append((rnd.choice([1, 2, 3, 4, 5, 6, None]), rnd.choice([1, 2, None]),
                         rnd.choice([1, 2]), rnd.choice([1, 2, None]), rnd.choice([1, 2, 3]),
                         Decimal(rnd.choice(["10.005", "10.004", "9.999", "20.000"]))
                         if rnd.random() > 0.1 else None,
                         created, created, updated, landed))
    return rows


def _m(r) -> dt.datetime:
    return max(r[7] or FLOOR, r[8] or FLOOR)


def _order_key(r):
    """Sort key putting the version silver keeps first."""
    def asc(v):
        return (1, 0) if v is None else (0, v)

    def desc_ts(v):
        return (1, 0) if v is None else (0, -(v - FLOOR).total_seconds())
    money = None if r[5] is None else r[5].quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return ((FLOOR - _m(r)).total_seconds(), desc_ts(r[8]), asc(r[1]), asc(r[3]), asc(money),
            asc(r[2]), asc(r[4]), asc(r[6]), asc(r[7]))


def _row_out(r):
    money = None if r[5] is None else r[5].quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return (r[0], r[1], r[2], r[3], r[4], money, r[6], r[7], r[8], _m(r))


def brute_force(rows: list[tuple]) -> tuple[dict, dict]:
    """Silver and fact after each extract in order, exactly as the daily job defines them."""
    silver: dict = {}
    fact: dict = {}
    for landed in sorted({r[9] for r in rows}):
        mark = max((_m(v) for v in silver.values()), default=FLOOR)
        batch = [r for r in rows if r[9] == landed and r[0] is not None and _m(r) >= mark - LOOKBACK]
        chosen = {}
        for r in sorted(batch, key=_order_key):
            chosen.setdefault(r[0], r)
        silver.update(chosen)
        fmark = max((_m(v) for v in fact.values()), default=FLOOR)
        for k, v in silver.items():
            if _m(v) >= fmark - LOOKBACK:
                fact[k] = v
    return ({k: _row_out(v) for k, v in silver.items()},
            {k: _row_out(v) for k, v in fact.items()})


def _rows(df) -> set:
    return {tuple(r) for r in df.select(*OUT).collect()}


@pytest.mark.parametrize("seed", range(16))
def test_replay_matches_brute_force(spark, seed):
    rows = random_extracts(seed)
    raw = spark.createDataFrame(rows, SCHEMA)
    want_silver, want_fact = brute_force(rows)
    run = RunContext()
    silver = I.replay_silver_sales(raw, run)
    assert _rows(silver.latest) == set(want_silver.values())
    fact = I.replay_fact_sales(silver, run)
    assert _rows(fact.latest) == set(want_fact.values())


@pytest.mark.parametrize("seed", [0, 3, 5])
def test_stored_silver_sales_go_on_from_the_last_extract(spark, seed):
    rows = random_extracts(seed)
    landed = sorted({r[9] for r in rows})
    wh = Warehouse.fresh(spark, "resumed")
    early = [r for r in rows if r[9] <= landed[2]]
    first = RunContext()
    I.catch_up_silver_sales(wh, spark.createDataFrame(early, SCHEMA), first)
    resumed = Warehouse(spark, wh.root)  # a later run that knows only what is stored
    raw = spark.createDataFrame(rows, SCHEMA)
    assert _rows(I.catch_up_silver_sales(resumed, raw, RunContext(), extracts_per_commit=3)) == set(brute_force(rows)[0].values())
    commits = resumed.commits("silver", "silver_sales")
    assert [c.meta["extract"] for c in commits] == [landed[i].isoformat() for i in (2, 5, 7)]
    kept = {r.id_vendas for r in resumed.read("silver", "silver_sales").where(f"_run_id = '{first.run_id}'").collect()}
    before, after = brute_force(early)[0], brute_force(rows)[0]
    assert {k for k in after if before.get(k) != after[k]}.isdisjoint(kept)
    assert len(I.catch_up_silver_sales(resumed, raw, RunContext()).collect()) == len(after)
    assert len(resumed.commits("silver", "silver_sales")) == 3


def test_replay_when_the_high_water_mark_falls(spark):
    t = dt.datetime(2024, 1, 1, 10)
    e1, e2, e3 = (dt.datetime(2024, 1, 2, h) for h in (1, 2, 3))
    rows = [
        (1, 1, 1, 1, 1, Decimal("1"), t, t, None, e1),                       # holds the mark
        (2, 1, 1, 1, 1, Decimal("1"), t, t - dt.timedelta(minutes=3), None, e1),
        (1, 1, 1, 1, 1, Decimal("2"), t, t - dt.timedelta(minutes=4), None, e2),  # older, wins
        (3, 1, 1, 1, 1, Decimal("3"), t, t - dt.timedelta(minutes=8), None, e3),  # now in range
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    silver = I.replay_silver_sales(raw, RunContext())
    want, want_fact = brute_force(rows)
    assert silver.rounds == 2
    assert _rows(silver.latest) == set(want.values())
    assert 3 in want  # the fall let the third sale in
    fact = I.replay_fact_sales(silver, RunContext())
    assert fact.falls  # the fact's own mark fell too
    assert _rows(fact.latest) == set(want_fact.values())


def test_fact_picks_an_older_current_row_after_its_mark_falls(spark):
    t = dt.datetime(2024, 1, 1, 10)
    e1, e2, e3 = (dt.datetime(2024, 1, 2, h) for h in (1, 2, 3))
    rows = [
        (1, 1, 1, 1, 1, Decimal("1"), t, t, None, e1),
        (2, 1, 1, 1, 1, Decimal("1"), t, t - dt.timedelta(minutes=9), None, e1),
        (1, 1, 1, 1, 1, Decimal("2"), t, t - dt.timedelta(minutes=4), None, e2),
        (3, 1, 1, 1, 1, Decimal("3"), t, t - dt.timedelta(minutes=30), None, e3),
    ]
    silver = I.replay_silver_sales(spark.createDataFrame(rows, SCHEMA), RunContext())
    want_silver, want_fact = brute_force(rows)
    assert _rows(silver.latest) == set(want_silver.values())
    assert _rows(I.replay_fact_sales(silver, RunContext()).latest) == set(want_fact.values())


def test_stepwise_daily_processing_matches_and_resumes(spark, tmp_path_factory):
    rows = random_extracts(3, extracts=4, per_extract=5)
    raw = spark.createDataFrame(rows, SCHEMA)
    want_silver, want_fact = brute_force(rows)
    wh = Warehouse.fresh(spark, "test-stepwise")
    layers_ = _layers(spark, wh)
    inc = I.IncrementalSales(layers_)
    extracts = sorted({r[9] for r in rows})
    first = raw.where(raw["_loaded_at"] == extracts[0])
    inc.process(first, extracts[0])
    # a restart: a new object over the same warehouse picks up at the next extract
    resumed = I.IncrementalSales(_layers(spark, wh))
    assert resumed.resume(raw) == len(extracts) - 1
    assert _rows(resumed.silver()) == set(want_silver.values())
    assert _rows(resumed.fact()) == set(want_fact.values())
    assert resumed.resume(raw) == 0


def _layers(spark, wh):
    """Layers with tiny fixed dimensions, enough to enrich the test sales."""
    lay = Layers(spark, None, RunContext(), wh)
    dims = {
        "dim_vehicle": ("id_veiculos bigint, valor_tabela decimal(10,2), "
                        "segmento_veiculo string, tipo_padronizado string",
                        [(1, Decimal("10.00"), "S", "T"), (2, Decimal("20.00"), "S", "T")]),
        "silver_dealerships": ("id_concessionarias bigint, id_cidades bigint", [(1, 1)]),
        "silver_cities": ("id_cidades bigint, id_estados bigint", [(1, 1)]),
        "silver_states": ("id_estados bigint, regiao string", [(1, "R")]),
        "dim_region": ("id_regiao int, regiao string", [(1, "R")]),
        "dim_segment": ("id_seguimento int, segmento string", [(1, "S")]),
    }
    for name, (schema, data) in dims.items():
        lay.put(name, spark.createDataFrame(data, schema))
    return lay


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_brute_force_on_whole_tables(spark, small_dir, odd_dir, which):
    import pyarrow.parquet as pq

    folder = small_dir if which == "small" else odd_dir
    table = pq.read_table(f"{folder}/vendas.parquet").select(
        ["id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes",
         "valor_pago", "data_venda", "data_inclusao", "data_atualizacao", "_loaded_at"])
    rows = [tuple(r.values()) for r in table.to_pylist()]
    want_silver, want_fact = brute_force(rows)
    raw = spark.read.parquet(f"{folder}/vendas.parquet")
    silver = I.replay_silver_sales(raw, RunContext())
    assert _rows(silver.latest) == set(want_silver.values())
    fact = I.replay_fact_sales(silver, RunContext())
    assert _rows(fact.latest) == set(want_fact.values())


def test_missed_late_sales_and_replay_summary_match_the_simulation(spark, small_dir):
    import pyarrow.parquet as pq

    from carlot.plans import jobs

    table = pq.read_table(f"{small_dir}/vendas.parquet").select(
        ["id_vendas", "id_veiculos", "id_concessionarias", "id_vendedores", "id_clientes",
         "valor_pago", "data_venda", "data_inclusao", "data_atualizacao", "_loaded_at"])
    rows = [tuple(r.values()) for r in table.to_pylist()]
    want_silver, want_fact = brute_force(rows)
    full = {}
    for r in sorted((r for r in rows if r[0] is not None), key=_order_key):
        full.setdefault(r[0], _row_out(r))
    compared = (5, 1, 2, 3, 4, 6, 9)  # amount, the four references, sale time, modified
    want = {}
    for k, row in full.items():
        inc = want_silver.get(k)
        if inc is None:
            want[k] = ("ausente", row[9], None)
        elif any(row[i] != inc[i] for i in compared):
            want[k] = ("desatualizada", row[9], inc[9])
    got = {r.id_vendas: (r.situacao, r.modificado_completo, r.modificado_incremental)
           for r in jobs.missed_late_sales(spark, small_dir).collect()}
    assert got == want
    summary = jobs.daily_run_replay(spark, small_dir).orderBy("extracao").collect()
    assert summary[-1].vendas_silver == len(want_silver)
    assert summary[-1].vendas_fato == len(want_fact)
    assert len(summary) == len({r[9] for r in rows if r[0] is not None})
