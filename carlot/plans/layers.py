"""Build the warehouse layers on demand, each table at most once per run.

:class:`Layers` resolves a table by name, building its upstream tables first.
With a :class:`~carlot.sources.storage.Warehouse`, the tables named in
``persist`` (all of them by default) are written, stamped with the run, and
read back, so each is computed once and later layers start from stored files.
The other tables stay lazy DataFrames: small dimensions are cheaper to
recompute inside the plan that needs them than to write and re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.config import RunContext
from carlot.plans import dimensions as D
from carlot.plans import marts as M
from carlot.plans.fact import FACT_COLUMNS, SALE_MONTH, dealership_attributes, enrich_sales, vehicle_attributes
from carlot.plans.silver import SPECS, build_silver, output_columns, stamp
from carlot.sources.storage import Warehouse, gather_parts, stage
from carlot.sources.tables import lookups as load_lookups
from carlot.sources.tables import read_source

DIMENSIONS = ("dim_state", "dim_city", "dim_dealership", "dim_customer", "dim_seller",
              "dim_vehicle", "dim_region", "dim_segment")
MARTS = tuple(M.MART_GRAINS)
# Marts built on request only (not part of every run).
EXTRA_MARTS = ("mart_sales_by_customer",)
# Dimensions built from lookups alone carry no run stamp.
UNSTAMPED = {"dim_region", "dim_segment"}


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str | None, run: RunContext | None = None,
                 warehouse: Warehouse | None = None, persist: set[str] | None = None,
                 from_bronze: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.run = run or RunContext()
        self.warehouse = warehouse
        self.persist = persist
        # Read extracts and lookups from the warehouse's bronze and lookup layers
        # (as a scheduled run does) instead of from the source folder.
        self.from_bronze = from_bronze
        self._cache: dict[str, DataFrame] = {}
        self._lookups: dict[str, DataFrame] | None = None
        # What sales take from vehicles and dealerships, stored on first use.
        self._attributes: tuple[DataFrame, DataFrame] | None = None
        # Tables read from storage that keeps them in parts by month.
        self._in_parts: set[str] = set()

    # -- inputs -------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if self.from_bronze:
            return self.warehouse.read("bronze", name)
        return read_source(self.spark, self.source_dir, name)

    def legacy_copy(self, name: str) -> DataFrame:
        """A redundant copy kept by another system; it is compared where it lies, never ingested."""
        return read_source(self.spark, self.source_dir, name)

    def lookup(self, name: str) -> DataFrame:
        if self._lookups is None:
            if self.from_bronze:
                self._lookups = {t: self.warehouse.read("lookups", t)
                                 for t in ("regioes_estados", "segmentos_veiculos",
                                           "tipos_veiculos")}
            else:
                self._lookups = load_lookups(self.spark, self.source_dir)
        return self._lookups[name]

    # -- materialisation ----------------------------------------------------
    def _keep(self, layer: str, name: str, df: DataFrame, columns: list[str], *,
              stamped: bool = True, part_by: str | None = None, gathered: bool = False) -> DataFrame:
        if self.warehouse is not None and (self.persist is None or name in self.persist):
            to_write = stamp(df, self.run) if stamped else df
            meta = {"run_id": self.run.run_id}
            stored = (self.warehouse.write_parts(layer, name, to_write, part_by, gathered=gathered, meta=meta) if part_by
                      else self.warehouse.write(layer, name, to_write, meta=meta))
            df = stored.select(*columns)
        self._cache[name] = df
        return df

    def forget(self, name: str) -> None:
        """Drop ``name`` from this build, so the next request rebuilds it."""
        self._cache.pop(name, None)
        self._in_parts.discard(name)
        self._attributes = None

    def put(self, name: str, df: DataFrame, in_parts: bool = False) -> None:
        """Use ``df`` as table ``name`` for the rest of this build (e.g. an incremental result).

        ``in_parts`` tells that it is read from a table kept in parts by month.
        """
        self.forget(name)
        self._cache[name] = df
        if in_parts:
            self._in_parts.add(name)

    # -- layers -------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        spec = SPECS[name]
        regions = self.lookup("regioes_estados") if name == "silver_states" else None
        df = build_silver(self.raw(spec.source), spec, regions)
        return self._keep("silver", name, df, output_columns(spec))

    def dim(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        s = self.silver
        if name == "dim_state":
            df = D.dim_state(s("silver_states"))
        elif name == "dim_city":
            df = D.dim_city(s("silver_cities"), s("silver_states"))
        elif name == "dim_dealership":
            df = D.dim_dealership(s("silver_dealerships"), s("silver_cities"),
                                  s("silver_states"))
        elif name == "dim_customer":
            df = D.dim_customer(s("silver_customers"), s("silver_dealerships"))
        elif name == "dim_seller":
            df = D.dim_seller(s("silver_sellers"), s("silver_dealerships"))
        elif name == "dim_vehicle":
            df = D.dim_vehicle(s("silver_vehicles"), self.lookup("tipos_veiculos"),
                               self.lookup("segmentos_veiculos"))
        elif name == "dim_region":
            df = D.dim_region(self.lookup("regioes_estados"))
        elif name == "dim_segment":
            df = D.dim_segment(self.lookup("segmentos_veiculos"))
        else:
            raise KeyError(name)
        return self._keep("gold", name, df, df.columns, stamped=name not in UNSTAMPED)

    def enrich(self, sales: DataFrame) -> DataFrame:
        """Fact rows for ``sales`` against the current dimensions."""
        if self._attributes is None:
            vehicles = vehicle_attributes(self.dim("dim_vehicle"), self.dim("dim_segment"))
            dealerships = dealership_attributes(self.silver("silver_dealerships"), self.silver("silver_cities"),
                                                self.silver("silver_states"), self.dim("dim_region"))
            self._attributes = stage(vehicles, "vehicle-attributes"), stage(dealerships, "dealership-attributes")
        return enrich_sales(sales, *self._attributes)

    def fact(self) -> DataFrame:
        if "fact_sales" in self._cache:
            return self._cache["fact_sales"]
        sales = self.silver("silver_sales")
        if "silver_sales" not in self._in_parts:
            sales = gather_parts(sales, SALE_MONTH)  # before they get wider
        return self._keep("gold", "fact_sales", self.enrich(sales), FACT_COLUMNS, part_by=SALE_MONTH, gathered=True)

    def mart(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        f = self.fact()
        if name == "mart_sales_by_seller":
            df = M.mart_sales_by_seller(f, self.dim("dim_seller"), self.dim("dim_dealership"))
        elif name == "mart_sales_by_dealership":
            df = M.mart_sales_by_dealership(f, self.dim("dim_dealership"))
        elif name == "mart_sales_by_region":
            df = M.mart_sales_by_region(f, self.dim("dim_dealership"))
        elif name == "mart_discount_by_seller":
            df = M.mart_discount_by_seller(f, self.dim("dim_seller"))
        elif name == "mart_product_mix":
            df = M.mart_product_mix(f)
        elif name == "mart_monthly_summary":
            df = M.mart_monthly_summary(f, self.dim("dim_vehicle"), self.dim("dim_seller"))
        elif name == "mart_sales_by_customer":
            df = M.mart_sales_by_customer(f, self.dim("dim_customer"))
        else:
            raise KeyError(name)
        return self._keep("gold", name, df, df.columns)

    def table(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.silver(name)
        if name in DIMENSIONS:
            return self.dim(name)
        if name == "fact_sales":
            return self.fact()
        if name in MARTS or name in EXTRA_MARTS:
            return self.mart(name)
        raise KeyError(name)
