"""Silver layer: one cleaned, typed row per business key.

All seven tables follow one recipe: clean the columns and compute the row's
modification time, drop rows without a key, keep the latest version per key
under a total order, optionally enrich, and stamp. :class:`SilverSpec` states
what differs between tables; :func:`build_silver` runs the recipe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.functions import (
    modified_at,
    money_cast,
    month_bucket,
    normalize_text,
    normalize_upper,
    safe_trim,
    standardize_type,
)
from carlot.operators.dedup import dedup_latest, version_order
from carlot.sources.storage import gather_parts

MODIFIED = "_source_modified_at"
TIMESTAMPS = ("data_inclusao", "data_atualizacao", MODIFIED)
RUN_ID = "_run_id"
PROCESSED_AT = "_processed_at"


@dataclass(frozen=True)
class SilverSpec:
    """How one source table becomes its silver table."""

    name: str
    source: str
    key: str
    # Output column -> expression over the raw row, in output order.
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    # Columns (by output name) that break ties after the modification times;
    # together with them they order every distinct output row.
    tiebreak: tuple[str, ...]

    @property
    def value_columns(self) -> list[str]:
        return [name for name, _ in self.columns]


def _as_is(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


SPECS: dict[str, SilverSpec] = {
    "silver_states": SilverSpec(
        "silver_states", "estados", "id_estados",
        (("estado", lambda: normalize_text("estado")),
         ("sigla", lambda: normalize_upper("sigla"))),
        ("estado", "sigla")),
    "silver_cities": SilverSpec(
        "silver_cities", "cidades", "id_cidades",
        (("cidade", lambda: normalize_text("cidade")),
         ("id_estados", _as_is("id_estados"))),
        ("cidade", "id_estados")),
    "silver_dealerships": SilverSpec(
        "silver_dealerships", "concessionarias", "id_concessionarias",
        (("concessionaria", lambda: normalize_text("concessionaria")),
         ("id_cidades", _as_is("id_cidades"))),
        ("concessionaria", "id_cidades")),
    "silver_customers": SilverSpec(
        "silver_customers", "clientes", "id_clientes",
        (("cliente", lambda: normalize_text("cliente")),
         ("endereco", lambda: safe_trim("endereco")),
         ("id_concessionarias", _as_is("id_concessionarias"))),
        ("cliente", "endereco", "id_concessionarias")),
    "silver_sellers": SilverSpec(
        "silver_sellers", "vendedores", "id_vendedores",
        (("nome", lambda: normalize_text("nome")),
         ("id_concessionarias", _as_is("id_concessionarias"))),
        ("nome", "id_concessionarias")),
    "silver_vehicles": SilverSpec(
        "silver_vehicles", "veiculos", "id_veiculos",
        (("nome", lambda: normalize_text("nome")),
         ("tipo", lambda: standardize_type("tipo")),
         ("valor", lambda: money_cast("valor"))),
        ("nome", "tipo", "valor")),
    "silver_sales": SilverSpec(
        "silver_sales", "vendas", "id_vendas",
        (("id_veiculos", _as_is("id_veiculos")),
         ("id_concessionarias", _as_is("id_concessionarias")),
         ("id_vendedores", _as_is("id_vendedores")),
         ("id_clientes", _as_is("id_clientes")),
         ("valor_pago", lambda: money_cast("valor_pago")),
         ("data_venda", _as_is("data_venda")),
         ("ano_mes_venda", lambda: month_bucket("data_venda"))),
        ("id_veiculos", "id_vendedores", "valor_pago", "id_concessionarias", "id_clientes",
         "data_venda", "data_inclusao")),
}

def clean_rows(raw: DataFrame, spec: SilverSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, typed rows with their modification time; rows without a key dropped.

    ``keep`` names raw columns carried along unchanged (e.g. the extract time).
    """
    return (raw
            .where(F.col(spec.key).isNotNull())
            .select(F.col(spec.key),
                    *[expr().alias(name) for name, expr in spec.columns],
                    F.col("data_inclusao"), F.col("data_atualizacao"),
                    modified_at("data_inclusao", "data_atualizacao").alias(MODIFIED),
                    *[F.col(c) for c in keep]))


def latest_versions(cleaned: DataFrame, spec: SilverSpec, together: bool = False) -> DataFrame:
    """One row per key: the newest version under the table's total order."""
    return dedup_latest(cleaned, spec.key,
                        version_order(MODIFIED, "data_atualizacao", list(spec.tiebreak)), together)


def with_region(states: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach ``regiao`` and ``ordem_regiao`` from the region lookup by exact state code."""
    lookup = regions.select(F.col("sigla").alias("_sigla"), "regiao", "ordem_regiao")
    joined = states.join(F.broadcast(lookup), states["sigla"] == lookup["_sigla"], "left")
    return joined.select("id_estados", "estado", "sigla", "regiao", "ordem_regiao", *TIMESTAMPS)


def output_columns(spec: SilverSpec) -> list[str]:
    cols = [spec.key, *spec.value_columns]
    if spec.name == "silver_states":
        cols += ["regiao", "ordem_regiao"]
    return cols + list(TIMESTAMPS)


def gather_sales(sales: DataFrame) -> DataFrame:
    """Clean sales with those of a month together; their modification time is worked out anew, not moved."""
    moved = gather_parts(sales.drop(MODIFIED), "ano_mes_venda")
    return moved.withColumn(MODIFIED, modified_at("data_inclusao", "data_atualizacao")).select(*sales.columns)


def build_silver(raw: DataFrame, spec: SilverSpec, regions: DataFrame | None = None, together: bool = False) -> DataFrame:
    """Full rebuild of one silver table from every landed row of its source.

    ``together`` tells that ``raw`` is read from a table kept in buckets by the table's key.
    """
    latest = latest_versions(clean_rows(raw, spec), spec, together)
    if spec.name == "silver_states":
        if regions is None:
            raise ValueError("silver_states needs the region lookup")
        latest = with_region(latest, regions)
    return latest.select(*output_columns(spec))


def stamp(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run id and processing time every warehouse row carries."""
    return df.withColumns({
        RUN_ID: F.lit(run.run_id),
        PROCESSED_AT: F.lit(run.started_at).cast("timestamp"),
    })

