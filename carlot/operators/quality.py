"""Declarative data-quality checks that run as distributed aggregates.

A :class:`Check` names a table, a column and a rule. Row-level rules
(not-null, range, positive, ordering of two columns, future dates, accepted
values) become predicates, fused into one ``count_if`` aggregate:
one scan per table, however many of them it has. Other rules (relationships,
uniqueness, repeated tuples, must-be-empty) produce a violation
DataFrame that is counted, and read only the columns they need. The suite result
is itself a DataFrame with one row per check; only the final, one-row-per-check
result ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions import day_limit, ntz
from carlot.operators.joins import one_row_pair
from carlot.sources.storage import stage

ERROR, WARN = "error", "warn"
RESULT_COLUMNS = ["tabela", "verificacao", "falhas", "severidade", "status"]


@dataclass(frozen=True)
class Check:
    """One declared check. Exactly one of ``predicate`` and ``violations`` is set."""

    table: str
    name: str
    severity: str = ERROR
    # Row-level rule: a predicate that is true on a violating row.
    predicate: Callable[[], Column] | None = None
    # Set rule: the violating rows (or groups) of the table; each counts once.
    violations: Callable[[DataFrame], DataFrame] | None = None
    # Optional scope: only rows matching this condition are checked.
    where: Callable[[], Column] | None = None
    # For relationship checks: (column, parent table, parent key), by which single rows can be judged.
    reference: tuple[str, DataFrame, str] | None = None

    def scoped(self, df: DataFrame) -> DataFrame:
        return df if self.where is None else df.where(self.where())


def _c(name: str) -> Column:
    return F.col(name)


def not_null(table: str, col: str, severity: str = ERROR) -> Check:
    return Check(table, f"not_null:{col}", severity, predicate=lambda: _c(col).isNull())


def unique(table: str, col: str, severity: str = ERROR) -> Check:
    """Each non-NULL value repeated in more than one row counts once."""
    def rule(df: DataFrame) -> DataFrame:
        return (df.where(_c(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1))
    return Check(table, f"unique:{col}", severity, violations=rule)


def unique_combination(table: str, cols: Sequence[str], severity: str = ERROR) -> Check:
    """Each tuple repeated in more than one row counts once; NULLs group together."""
    def rule(df: DataFrame) -> DataFrame:
        return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return Check(table, f"unique_combination:{'+'.join(cols)}", severity, violations=rule)


def accepted_values(table: str, col: str, values: Sequence, severity: str = ERROR) -> Check:
    """Rows holding a non-NULL value outside ``values``."""
    vals = list(values)
    return Check(table, f"accepted_values:{col}", severity,
                 predicate=lambda: _c(col).isNotNull() & ~_c(col).isin(vals))


def relationships(table: str, col: str, parent: DataFrame, field: str,
                  severity: str = ERROR) -> Check:
    """Rows whose non-NULL ``col`` matches no ``parent.field``."""
    def rule(df: DataFrame) -> DataFrame:
        keys = parent.select(F.col(field).alias("_parent_key"))
        rows = df.where(_c(col).isNotNull()).select(col)
        return rows.join(keys, rows[col] == keys["_parent_key"], "left_anti")
    return Check(table, f"relationships:{col}", severity, violations=rule,
                 reference=(col, parent, field))


def positive(table: str, col: str, severity: str = ERROR) -> Check:
    return Check(table, f"positive_value:{col}", severity,
                 predicate=lambda: _c(col).isNotNull() & (_c(col) <= F.lit(0)))


def accepted_range(table: str, col: str, min_value=None, max_value=None,
                   inclusive: bool = True, severity: str = ERROR) -> Check:
    """Non-NULL values outside the bounds; no bounds means no violations."""
    def pred() -> Column:
        out = F.lit(False)
        if min_value is not None:
            out = out | ((_c(col) < F.lit(min_value)) if inclusive
                         else (_c(col) <= F.lit(min_value)))
        if max_value is not None:
            out = out | ((_c(col) > F.lit(max_value)) if inclusive
                         else (_c(col) >= F.lit(max_value)))
        return _c(col).isNotNull() & out
    return Check(table, f"accepted_range:{col}", severity, predicate=pred)


def not_before(table: str, col: str, other: str, severity: str = ERROR) -> Check:
    """Both non-NULL and ``col`` earlier than ``other``."""
    return Check(table, f"not_before_column:{col}", severity,
                 predicate=lambda: _c(col).isNotNull() & _c(other).isNotNull()
                 & (_c(col) < _c(other)))


def not_far_future(table: str, col: str, today: dt.date, days: int = 1,
                   severity: str = ERROR) -> Check:
    """Values later than midnight at the start of ``today + days``."""
    limit = day_limit(today, days)
    return Check(table, f"not_far_future_date:{col}", severity,
                 predicate=lambda: _c(col) > ntz(limit))


def must_be_empty(table: str, severity: str = ERROR) -> Check:
    """Every row is a violation (for audits, whose rows are the problems)."""
    return Check(table, f"must_be_empty:{table}", severity, violations=lambda df: df)


def scoped(check: Check, where: Callable[[], Column]) -> Check:
    """``check`` applied only to the rows matching ``where``."""
    return replace(check, where=where)


def _status(falhas: Column, severity: Column) -> Column:
    return (F.when(falhas == 0, F.lit("pass"))
            .when(severity == F.lit(WARN), F.lit("warn"))
            .otherwise(F.lit("fail")))


def with_failed_checks(df: DataFrame, checks: Sequence[Check], column: str = "verificacoes") -> DataFrame:
    """``df`` with the names of the checks that each row fails, in the order given.

    Checks of whole tables, such as uniqueness, have no failing rows of their own and raise.
    References without a parent are found first and stored. As Spark then knows how few they
    are, it broadcasts them and the rows of ``df`` stay where they are.
    """
    for chk in checks:
        if chk.predicate is None and chk.reference is None:
            raise ValueError(f"{chk.name} does not judge single rows")
    joined, rules = df, []
    for i, chk in enumerate(checks):
        if chk.predicate is not None:
            rules.append(chk.predicate())
            continue
        col, parent, field = chk.reference
        values = df.where(_c(col).isNotNull()).select(_c(col).alias(f"_orphan{i}")).distinct()
        keys = parent.select(_c(field).alias("_parent_key"))
        orphans = stage(values.join(keys, _c(f"_orphan{i}") == _c("_parent_key"), "left_anti"), "orphans")
        joined = joined.join(orphans, df[col] == orphans[f"_orphan{i}"], "left")
        rules.append(_c(f"_orphan{i}").isNotNull())
    names = F.array_compact(F.array(*(F.when(rule & (chk.where() if chk.where else F.lit(True)), F.lit(chk.name))
                                      for rule, chk in zip(rules, checks))))
    return joined.select(*df.columns, names.alias(column))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: tabela, verificacao, falhas, severidade, status.

    Row-level checks of a table share one scan: one ``agg`` of ``count_if``
    columns counts every rule. The others are counted one by one, so that where a
    relationship's parent is too large to broadcast, one column is shuffled and not
    the rows that all rules need. The result is lazy.
    """
    parts: list[DataFrame] = []
    by_table: dict[tuple[str, int], list[Check]] = {}
    for chk in checks:
        if chk.predicate is not None or chk.reference is not None:
            by_table.setdefault((chk.table, id(chk.where) if chk.where else 0), []).append(chk)
        else:
            counted = chk.violations(chk.scoped(tables[chk.table])).agg(
                F.count(F.lit(1)).alias("falhas"))
            parts.append(counted.select(F.lit(chk.table).alias("tabela"),
                                        F.lit(chk.name).alias("verificacao"),
                                        F.col("falhas").cast("bigint").alias("falhas"),
                                        F.lit(chk.severity).alias("severidade")))
    for (table, _), group in by_table.items():
        df = group[0].scoped(tables[table])
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(chk.predicate()).alias(f"_c{i}")
                                                            for i, chk in enumerate(group) if chk.predicate is not None])
        for i, chk in enumerate(group):
            if chk.predicate is None:
                counts = one_row_pair(counts, chk.violations(df).agg(F.count(F.lit(1)).alias(f"_c{i}")))
        rows = F.explode(F.array(*[
            F.struct(F.lit(chk.name).alias("verificacao"),
                     F.col(f"_c{i}").cast("bigint").alias("falhas"),
                     F.lit(chk.severity).alias("severidade"))
            for i, chk in enumerate(group)]))
        parts.append(counts.select(rows.alias("_r")).select(
            F.lit(table).alias("tabela"), "_r.verificacao", "_r.falhas", "_r.severidade"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("falhas"), F.col("severidade"))) \
        .select(*RESULT_COLUMNS)


def unexpected_warnings(results: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Warnings raised by checks outside the allow-list (matched on ``tabela``).

    Any row here fails the run; allowed warnings never do.
    """
    allow = results.sparkSession.createDataFrame([(a,) for a in allowed], "tabela string")
    return (results.where(F.col("status") == F.lit("warn"))
            .join(F.broadcast(allow), "tabela", "left_anti")
            .select("tabela", "verificacao", "falhas"))


class CheckFailed(RuntimeError):
    """Raised when an error-severity check finds violations."""


def enforce(results: DataFrame) -> list:
    """Collect the suite's (small) result and raise if any error-severity check failed."""
    rows = results.collect()
    failed = [r for r in rows if r.status == "fail"]
    if failed:
        detail = ", ".join(f"{r.tabela}.{r.verificacao}={r.falhas}" for r in failed)
        raise CheckFailed(f"{len(failed)} check(s) failed: {detail}")
    return rows
