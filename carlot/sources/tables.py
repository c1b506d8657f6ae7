"""Readers for the operational extracts and the three lookup lists.

Source tables are read from a folder holding one Parquet dataset per table
(``{source_dir}/{name}.parquet``). Only the columns a model selects are read:
Catalyst prunes the rest at the scan and pushes literal filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven canonical extracts, in dependency order (parents first).
CANONICAL_TABLES = ("estados", "cidades", "concessionarias", "clientes", "vendedores",
                    "veiculos", "vendas")
# Redundant copies kept only for reconciliation.
LEGACY_TABLES = ("costumer", "veiculos_mais_caros")
SOURCE_TABLES = CANONICAL_TABLES + LEGACY_TABLES
LOOKUP_TABLES = ("regioes_estados", "segmentos_veiculos", "tipos_veiculos")

# Declared types of the lookups; publishing casts to these and keeps values unchanged.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "regioes_estados": T.StructType([
        T.StructField("sigla", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("ordem_regiao", T.IntegerType()),
    ]),
    "segmentos_veiculos": T.StructType([
        T.StructField("segmento", T.StringType()),
        T.StructField("valor_minimo", T.DecimalType(10, 2)),
        T.StructField("valor_maximo", T.DecimalType(10, 2)),
        T.StructField("ordem_segmento", T.IntegerType()),
        T.StructField("descricao", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]),
    "tipos_veiculos": T.StructType([
        T.StructField("tipo_origem", T.StringType()),
        T.StructField("tipo_padronizado", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("ordem_tipo", T.IntegerType()),
    ]),
}
# Business key of each lookup: must be present and unique in the published list.
LOOKUP_KEYS = {"regioes_estados": "sigla", "segmentos_veiculos": "segmento",
               "tipos_veiculos": "tipo_origem"}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table as landed; a missing table raises."""
    return spark.read.parquet(source_path(source_dir, name))


def typed_lookup(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A lookup cast to its declared schema, every row as landed."""
    raw = read_source(spark, source_dir, name)
    schema = LOOKUP_SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def current_bands(bands: DataFrame) -> DataFrame:
    """The price-band list as landed by the latest load (rows with the greatest ``_loaded_at``)."""
    latest = bands.agg(F.max("_loaded_at").alias("_latest"))
    return (bands.join(F.broadcast(latest), bands["_loaded_at"] == latest["_latest"], "inner")
            .drop("_latest"))


def lookups(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three lookups, typed; the price bands reduced to the current list."""
    return {
        "regioes_estados": typed_lookup(spark, source_dir, "regioes_estados"),
        "segmentos_veiculos": current_bands(typed_lookup(spark, source_dir, "segmentos_veiculos")),
        "tipos_veiculos": typed_lookup(spark, source_dir, "tipos_veiculos"),
    }


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup kept as UTF-8 CSV with a header (quoted commas allowed, empty field = NULL).

    Parsed with the lookup's declared schema; a malformed line fails the load.
    """
    schema = LOOKUP_SCHEMAS[name]
    if "_loaded_at" in schema.fieldNames():
        schema = T.StructType([f for f in schema.fields if f.name != "_loaded_at"])
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "FAILFAST").option("encoding", "UTF-8").csv(path))


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str],
                partitioning: dict[str, tuple[str, int, int, int]] | None = None):
    """A reader of source tables straight from the operational database over JDBC.

    ``partitioning`` maps a table to (numeric column, lower bound, upper bound,
    partitions) so large tables are read by many tasks in parallel ranges
    instead of through one connection. Pass the result to ``ingest_bronze``.
    """
    def read(name: str) -> DataFrame:
        spec = (partitioning or {}).get(name)
        if spec is None:
            return spark.read.jdbc(url, name, properties=properties)
        column, lower, upper, parts = spec
        return spark.read.jdbc(url, name, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=parts, properties=properties)
    return read
