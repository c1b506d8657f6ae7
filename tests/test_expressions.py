"""Column expressions and operators on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carlot.functions import (
    classify_discount,
    modified_at,
    money_cast,
    month_bucket,
    normalize_text,
    normalize_upper,
    safe_divide,
    safe_trim,
    surrogate_key,
)
from carlot.operators.dedup import dedup_latest
from carlot.operators.windows import period_growth, rank_in_period

D = Decimal


def test_text_cleaning(spark):
    rows = [(" a   b ",), ("   ",), ("\ta\n\x0bb\x0c\r c",), ("x  y",), (None,), ("",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(normalize_text("s").alias("n"), safe_trim("s").alias("t"),
                    normalize_upper("s").alias("u")).collect()
    assert [r.n for r in out] == ["a b", None, "a b c", "x  y", None, None]
    assert [r.t for r in out] == ["a   b", None, "\ta\n\x0bb\x0c\r c", "x  y", None, None]
    assert out[3].u == "X  Y"


def test_modified_at_treats_null_as_1900(spark):
    t = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([(t, None), (None, t), (None, None), (t, t - dt.timedelta(1))],
                               "c timestamp_ntz, u timestamp_ntz")
    got = [r[0] for r in df.select(modified_at("c", "u")).collect()]
    assert got == [t, t, dt.datetime(1900, 1, 1), t]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("1.005"),), (D("-1.005"),), (D("2.344"),), (None,)],
                               "v decimal(12,3)")
    assert [r[0] for r in df.select(money_cast("v")).collect()] == \
        [D("1.01"), D("-1.01"), D("2.34"), None]


def test_money_overflow_fails_with_or_without_ansi(spark):
    df = spark.createDataFrame([(D("123456789.125"),)], "v decimal(12,3)")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="(?i)decimal"):
                df.select(money_cast("v")).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_month_bucket_and_surrogate_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 1), 12), (None, None)],
                               "t timestamp_ntz, k bigint")
    out = df.select(month_bucket("t"), surrogate_key("k")).collect()
    assert out[0][0] == "2024-03" and out[1][0] is None
    assert out[0][1] == "c20ad4d76fe97759aa27a0c99bff6710"  # md5('12')
    assert out[1][1] is not None  # NULL keys hash a sentinel, never NULL


def test_classify_discount(spark):
    rows = [(D("100"), D("90")), (D("100"), D("110")), (D("100"), None), (None, D("90")),
            (D("100"), D("100"))]
    df = spark.createDataFrame(rows, "l decimal(10,2), p decimal(10,2)")
    got = [r[0] for r in df.select(classify_discount("l", "p")).collect()]
    assert got == ["com_desconto", "com_acrescimo", "sem_desconto", None, "sem_desconto"]


def test_safe_divide(spark):
    df = spark.createDataFrame([(D("10"), D("4")), (D("1"), D("0")), (None, D("1"))],
                               "a decimal(10,2), b decimal(10,2)")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [2.5, None, None]


def test_dedup_keeps_first_under_total_order(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, 3, "z"), (2, None, "q"), (2, 1, None)]
    df = spark.createDataFrame(rows, "k int, m int, x string")
    out = dedup_latest(df, "k", [F.col("m").desc_nulls_last(), F.col("x").asc_nulls_last()])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5, "a"), (2, 1, None)]


def test_growth_skips_missing_months_and_rank_puts_null_first(spark):
    rows = [("2024-01", 1, D("100")), ("2024-03", 1, D("150")), ("2024-03", 2, None),
            ("2024-03", 3, D("150")), (None, 1, D("10"))]
    df = spark.createDataFrame(rows, "m string, s int, r decimal(20,2)")
    out = {(r.m, r.s): r for r in df.select(
        "m", "s", period_growth("s", "m", "r").alias("g"),
        rank_in_period("m", "r").alias("k")).collect()}
    assert out[("2024-01", 1)].g is None
    assert out[("2024-03", 1)].g == 0.5
    assert out[(None, 1)].g == (10 - 150) / 150  # NULL month sorts last
    assert out[("2024-03", 2)].k == 1 and out[("2024-03", 1)].k == 2 \
        and out[("2024-03", 3)].k == 2


def test_distributed_rank_equals_window_rank(spark):
    import random

    from carlot.operators.windows import distributed_rank, with_rank, with_share

    rnd = random.Random(7)
    rows = [(rnd.choice(["2024-01", "2024-02", None]),
             None if rnd.random() < 0.05 else D(rnd.choice(["1.00", "2.50", "2.50", "9.99"])
                                                ) * rnd.randint(1, 30), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "m string, r decimal(20,2), i int")
    want = {r.i: r.k for r in with_rank(df, "m", "r", "k").collect()}
    got = {r.i: r.k for r in distributed_rank(df, "m", "r", "k", partitions=7).collect()}
    assert got == want
    shares = with_share(df, "m", "r", "s").groupBy("m").agg(F.sum("s")).collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in shares)


def test_ntz_literals_keep_wall_time_in_any_session_zone(spark):
    from carlot.functions import ntz

    t = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)  # a daylight-saving gap in some zones
    for zone in ("UTC", "America/Sao_Paulo", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert spark.range(1).select(ntz(t)).first()[0] == t
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
