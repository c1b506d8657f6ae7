"""Tables kept in parts: upserts rewrite only the months concerned."""

from __future__ import annotations

import random

from carlot.operators.incremental import upsert_parts
from carlot.sources.storage import Warehouse

SCHEMA = "id long, month string, amount int"


def rows(table) -> dict:
    found = [tuple(r) for r in table.collect()]
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r for r in found}


def parts(wh: Warehouse) -> dict:
    return wh.latest("silver", "sales").meta["parts"]


def test_upsert_rewrites_touched_months_only(spark):
    wh = Warehouse.fresh(spark, "parts")
    first = [(1, "2024-01", 10), (2, "2024-02", 20), (3, "2024-03", 30), (4, None, 40), (5, "2024-04", 50)]
    upsert_parts(wh, "silver", "sales", spark.createDataFrame(first, SCHEMA), "id", "month")
    before = parts(wh)
    # Sale 2 moves to March, sale 4 gets a month, sale 6 is new.
    batch = [(2, "2024-03", 21), (4, "2024-01", 40), (6, "2024-05", 60)]
    upsert_parts(wh, "silver", "sales", spark.createDataFrame(batch, SCHEMA), "id", "month", meta={"extract": "x"})
    after = parts(wh)
    assert after["month=2024-04"] == before["month=2024-04"]
    assert after["month=2024-03"] != before["month=2024-03"]
    assert "month=2024-02" not in after and not any("HIVE" in part for part in after)
    expected = {r[0]: r for r in first} | {r[0]: r for r in batch}
    assert rows(wh.read("silver", "sales")) == expected
    # Another process sees the same table.
    assert rows(Warehouse(spark, wh.root).read("silver", "sales")) == expected


def test_random_batches_equal_a_dictionary(spark):
    r, wh, expected = random.Random(5), Warehouse.fresh(spark, "parts"), {}
    for size in (30, 5, 0, 12):
        ids = r.sample(range(40), size)
        batch = [(i, r.choice(["2024-01", "2024-02", "2024-03", None]), r.randrange(100)) for i in ids]
        upsert_parts(wh, "silver", "sales", spark.createDataFrame(batch, SCHEMA), "id", "month")
        expected |= {row[0]: row for row in batch}
        assert rows(wh.read("silver", "sales")) == expected


def test_table_can_become_empty(spark):
    wh = Warehouse.fresh(spark, "parts")
    assert upsert_parts(wh, "silver", "sales", spark.createDataFrame([], SCHEMA), "id", "month").count() == 0
    upsert_parts(wh, "silver", "sales", spark.createDataFrame([(1, "2024-01", 1)], SCHEMA), "id", "month")
    assert wh.read("silver", "sales").count() == 1
