"""Bronze ingestion and lookup publishing.

Ingestion copies each source extract into the bronze layer unchanged (same
columns, types and rows, repeats and NULLs included), adding ``_loaded_at``
where the source lacks it. Every table is its own commit, so a failure keeps
the tables already written and a rerun simply writes them again.

Lookups are published with explicit types and validated: a NULL or repeated
key stops the run before any model uses the lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions import ntz
from carlot.sources.storage import Warehouse
from carlot.sources.tables import (
    LOOKUP_KEYS,
    LOOKUP_TABLES,
    SOURCE_TABLES,
    current_bands,
    read_source,
    typed_lookup,
)

LOADED_AT = "_loaded_at"
# The large extracts are kept in buckets by their key, so that versions of a row meet without a shuffle.
BUCKETS_BY = {"vendas": "id_vendas", "clientes": "id_clientes"}


def stamp_loaded_at(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Add ``_loaded_at = at`` unless the extract already carries it."""
    if LOADED_AT in df.columns:
        return df
    return df.withColumn(LOADED_AT, ntz(at))


def ingest_bronze(spark: SparkSession, source_dir: str | None, warehouse: Warehouse,
                  at: dt.datetime, tables: Sequence[str] = SOURCE_TABLES,
                  reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Copy each source table into bronze, one commit per table; report row counts.

    Tables are read from Parquet under ``source_dir`` unless ``reader`` (for
    example :func:`carlot.sources.tables.jdbc_reader`) is given. A missing source
    raises before anything is written for it. The report is a small DataFrame
    of (tabela, linhas), one row per table.
    """
    read = reader or (lambda name: read_source(spark, source_dir, name))
    report = []
    for name in tables:
        source = read(name)
        warehouse.write("bronze", name, stamp_loaded_at(source, at), buckets_by=BUCKETS_BY.get(name),
                        meta={"loaded_at": at.isoformat()})
        report.append((name.lower(), warehouse.latest("bronze", name).rows))
    return spark.createDataFrame(report, "tabela string, linhas bigint")


def lookup_report(published: dict[str, DataFrame]) -> DataFrame:
    """Per lookup: rows, keys repeated, NULL keys (one small aggregate each)."""
    parts = None
    for name, df in published.items():
        key = LOOKUP_KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        part = per_key.agg(
            F.sum("_n").cast("bigint").alias("linhas"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("chaves_repetidas"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("chaves_nulas"),
        ).select(F.lit(name).alias("lookup"), "linhas", "chaves_repetidas", "chaves_nulas")
        parts = part if parts is None else parts.unionByName(part)
    return parts


class InvalidLookup(ValueError):
    """A lookup has NULL or repeated keys, or values that are not accepted."""


def load_lookups(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 strict: bool = True, accepted: dict[tuple[str, str], Sequence[str]] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed lookups (the band list reduced to its latest load) and their validation report.

    With ``strict`` a NULL or repeated key raises, and so does a value outside the ones
    ``accepted`` for a lookup's column. With a warehouse, each lookup is also
    published as a table, once all have passed.
    """
    typed = {}
    for name in LOOKUP_TABLES:
        df = typed_lookup(spark, source_dir, name)
        if name == "segmentos_veiculos":
            df = current_bands(df)
        typed[name] = df
    report = lookup_report(typed)
    if strict:
        rows = report.collect()
        bad = [r for r in rows if r.chaves_repetidas or r.chaves_nulas]
        if bad:
            raise InvalidLookup("invalid lookups: " + ", ".join(
                f"{r.lookup} (rows={r.linhas}, repeated={r.chaves_repetidas}, "
                f"null={r.chaves_nulas})" for r in bad))
        for (name, column), values in (accepted or {}).items():
            unknown = typed[name].where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            if not unknown.isEmpty():
                raise InvalidLookup(f"{name}.{column} has values that are not accepted")
        report = spark.createDataFrame(rows, report.schema)
    if warehouse is not None:
        typed = {name: warehouse.write("lookups", name, df) for name, df in typed.items()}
    return typed, report
