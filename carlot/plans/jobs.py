"""Job entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

A job builds what it needs in a fresh warehouse inside the shared checkpoint
folder (so every table it writes is new and stamped with the job's run), then
returns its result with exactly the business columns, run stamps left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.config import RunContext
from carlot.operators import history as H
from carlot.operators import quality as Q
from carlot.plans import audits as A
from carlot.plans import checks as C
from carlot.plans import copy_differences as D
from carlot.plans import histories as P
from carlot.plans import incremental as I
from carlot.plans import marts as M
from carlot.plans import reports as R
from carlot.plans import sales_analysis as S
from carlot.plans.fact import FACT_COLUMNS
from carlot.plans.layers import DIMENSIONS, Layers
from carlot.plans.marts import MART_GRAINS
from carlot.plans.runs import QUARANTINE_STEPS, SALES_DOWNSTREAM, WarehouseRun, compare_tables
from carlot.plans.silver import SPECS
from carlot.sources.bronze import ingest_bronze as ingest
from carlot.sources.bronze import load_lookups as publish_lookups
from carlot.sources.storage import Warehouse
from carlot.sources.tables import CANONICAL_TABLES, LOOKUP_TABLES, read_source, typed_lookup

# Price-band history: columns kept per version, and the ones whose change opens one.
BAND_COLUMNS = ("segmento", "valor_minimo", "valor_maximo", "ordem_segmento", "descricao")
BAND_TRACKED = ("valor_minimo", "valor_maximo")


def extract_run_date(spark: SparkSession, source_dir: str) -> dt.date:
    """Date of the latest landed sales extract: the day a run over this data happens."""
    latest = read_source(spark, source_dir, "vendas").agg(F.max("_loaded_at")).first()[0]
    return latest.date() if latest is not None else dt.date.today()


def earlier_extract(spark: SparkSession, source_dir: str, back: int) -> dt.datetime | None:
    """Landing time of the sales extract ``back`` extracts before the latest; None if there is none."""
    landed = read_source(spark, source_dir, "vendas").select("_loaded_at").distinct()
    rows = landed.where("_loaded_at IS NOT NULL").orderBy(F.desc("_loaded_at")).limit(back + 1).collect()
    return rows[back][0] if len(rows) > back else None


def layers(spark: SparkSession, source_dir: str, label: str = "job",
           run: RunContext | None = None, persist: set[str] | None = None) -> Layers:
    """Layers over a fresh warehouse; by default only the job's own table and the
    sales fact (reused by every mart) are written."""
    keep = {"fact_sales"} | ({label} if persist is None else set(persist))
    return Layers(spark, source_dir, run or RunContext(), Warehouse.fresh(spark, label), keep)


def table_job(name: str):
    """Job that builds one warehouse table and returns its business columns."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return layers(spark, source_dir, name).table(name)

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` (and what it depends on) and return it."
    return job


silver_states = table_job("silver_states")
silver_cities = table_job("silver_cities")
silver_dealerships = table_job("silver_dealerships")
silver_customers = table_job("silver_customers")
silver_sellers = table_job("silver_sellers")
silver_vehicles = table_job("silver_vehicles")
silver_sales = table_job("silver_sales")
dim_state = table_job("dim_state")
dim_city = table_job("dim_city")
dim_dealership = table_job("dim_dealership")
dim_customer = table_job("dim_customer")
dim_seller = table_job("dim_seller")
dim_vehicle = table_job("dim_vehicle")
dim_region = table_job("dim_region")
dim_segment = table_job("dim_segment")
fact_sales = table_job("fact_sales")
mart_sales_by_seller = table_job("mart_sales_by_seller")
mart_sales_by_dealership = table_job("mart_sales_by_dealership")
mart_sales_by_region = table_job("mart_sales_by_region")
mart_discount_by_seller = table_job("mart_discount_by_seller")
mart_product_mix = table_job("mart_product_mix")
mart_monthly_summary = table_job("mart_monthly_summary")
mart_sales_by_customer = table_job("mart_sales_by_customer")


def latest_month_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three sellers by revenue in the latest month, ties included."""
    mart = layers(spark, source_dir, "mart_sales_by_seller").mart("mart_sales_by_seller")
    return R.latest_month_top_sellers(mart)


def sales_updated_before_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales updated before they were created, for correction at the source."""
    return R.sales_updated_before_created(layers(spark, source_dir).silver("silver_sales"))


def future_dated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales dated more than a day past the run date (the latest extract's day)."""
    today = extract_run_date(spark, source_dir)
    run = RunContext(today=today)
    return R.future_dated_sales(layers(spark, source_dir, run=run).silver("silver_sales"), today)


def sales_by_band_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month by the price band in force when sold, beside the current band."""
    lay = layers(spark, source_dir, "sales_by_band_at_sale_time")
    history = H.replay_snapshots(typed_lookup(spark, source_dir, "segmentos_veiculos"),
                                 key="segmento", tracked=BAND_TRACKED, load_col="_loaded_at",
                                 columns=BAND_COLUMNS)
    return R.sales_by_band_at_sale_time(lay.fact(), history)


def raw_sale_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids landed more than once in the raw extract."""
    return R.raw_sale_key_repeats(read_source(spark, source_dir, "vendas"))


def unmapped_vehicle_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle types that fall back to the catch-all category."""
    lay = layers(spark, source_dir)
    return R.unmapped_vehicle_types(lay.silver("silver_vehicles"), lay.lookup("tipos_veiculos"))


# -- audits -------------------------------------------------------------------

def _orphan_job(name: str):
    column, parent, key = A.ORPHAN_LINKS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lay = layers(spark, source_dir, name, persist={"silver_sales"})
        audit = A.orphan_sales(lay.silver("silver_sales"), lay.silver(parent), column, key)
        return lay.warehouse.publish_view(name, audit)

    job.__name__ = name
    job.__doc__ = f"Clean sales whose {column} is NULL or unknown (a view, read on demand)."
    return job


orphan_sales_customer = _orphan_job("orphan_sales_customer")
orphan_sales_dealership = _orphan_job("orphan_sales_dealership")
orphan_sales_vehicle = _orphan_job("orphan_sales_vehicle")
orphan_sales_seller = _orphan_job("orphan_sales_seller")


def reconcile_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose clean spend and the legacy spend report differ beyond the tolerance."""
    lay = layers(spark, source_dir, "reconcile_customer_spend", persist={"silver_sales"})
    audit = A.reconcile_customer_spend(lay.silver("silver_sales"), lay.raw("costumer"),
                                       lay.run.settings.tolerance)
    return lay.warehouse.publish_view("reconcile_customer_spend", audit)


def reconcile_vehicle_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model names whose highest paid amount is missing from, or differs from, the report."""
    lay = layers(spark, source_dir, "reconcile_vehicle_max", persist={"silver_sales"})
    audit = A.reconcile_vehicle_max(lay.silver("silver_vehicles"), lay.silver("silver_sales"),
                                    lay.raw("veiculos_mais_caros"), lay.run.settings.tolerance)
    return lay.warehouse.publish_view("reconcile_vehicle_max", audit)


def reconcile_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redundant customer copies whose count differs from the clean customers."""
    lay = layers(spark, source_dir, "reconcile_customer_counts", persist={"silver_customers"})
    audit = A.reconcile_customer_counts(lay.silver("silver_customers"), A.customer_copies(lay))
    return lay.warehouse.publish_view("reconcile_customer_counts", audit)


def reconcile_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redundant sales copies whose count or paid total differs from the clean sales."""
    lay = layers(spark, source_dir, "reconcile_sales_totals", persist={"silver_sales"})
    audit = A.reconcile_sales_totals(lay.silver("silver_sales"), A.sales_copies(lay),
                                     lay.run.settings.tolerance)
    return lay.warehouse.publish_view("reconcile_sales_totals", audit)


def reconcile_fact_to_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months where the fact's revenue and the monthly summary disagree."""
    lay = layers(spark, source_dir, "mart_monthly_summary")
    return A.reconcile_fact_to_mart(lay.fact(), lay.mart("mart_monthly_summary"),
                                    lay.run.settings.tolerance)


def silver_reference_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between clean geography and party tables that point at no parent."""
    lay = layers(spark, source_dir, "silver_reference_checks", persist=set())
    names = {t for link in A.REFERENCE_LINKS for t in (link[0], link[2])}
    return A.dangling_references({t: lay.silver(t) for t in names})


def mart_grain_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marts holding a grain tuple in more than one row (empty when healthy)."""
    lay = layers(spark, source_dir, "mart_grain_checks", persist={"fact_sales"})
    return A.repeated_grains({m: lay.mart(m) for m in MART_GRAINS}, MART_GRAINS)


# -- declared checks ------------------------------------------------------------

def _silver_tables(lay: Layers) -> dict[str, DataFrame]:
    return {name: lay.silver(name) for name in SPECS}


def silver_sales_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on clean sales, one row per check."""
    today = extract_run_date(spark, source_dir)
    lay = layers(spark, source_dir, "silver_sales_checks", run=RunContext(today=today),
                 persist={"silver_sales"})
    silver = _silver_tables(lay)
    return C.check_table(Q.run_checks(silver, C.silver_sales_checks(silver, today)))


def fact_sales_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared checks on the sales fact, one row per check."""
    lay = layers(spark, source_dir, "fact_sales_checks")
    tables = {name: lay.dim(name) for name in DIMENSIONS} | {"fact_sales": lay.fact()}
    return C.check_table(Q.run_checks(tables, C.fact_sales_checks(tables, lay.run.settings)))


def bronze_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check on the raw extracts and lookups, one row per check."""
    lay = layers(spark, source_dir, "bronze_check_suite", persist=set())
    raw = {t: lay.raw(t) for t in CANONICAL_TABLES}
    raw |= {t: typed_lookup(spark, source_dir, t) for t in LOOKUP_TABLES}
    raw["segmentos_veiculos"] = lay.lookup("segmentos_veiculos")
    return Q.run_checks(raw, C.bronze_checks(raw))


def silver_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check on the seven silver tables, one row per check."""
    today = extract_run_date(spark, source_dir)
    lay = layers(spark, source_dir, "silver_check_suite", run=RunContext(today=today),
                 persist={"silver_sales"})
    silver = _silver_tables(lay)
    return Q.run_checks(silver, C.silver_checks(silver, today))


def gold_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check on dimensions, fact and marts, plus the audits."""
    # Many checks read each table, so all are stored.
    lay = layers(spark, source_dir, "gold_check_suite",
                 persist={*SPECS, *DIMENSIONS, "fact_sales", *MART_GRAINS})
    tables = {name: lay.dim(name) for name in DIMENSIONS}
    tables |= {"fact_sales": lay.fact()} | {m: lay.mart(m) for m in MART_GRAINS}
    audits = A.all_audits(lay)
    tables |= audits
    checks = C.gold_checks(tables, lay.run.settings)
    checks += [c for c in C.audit_checks() if c.table in audits]
    return Q.run_checks(tables, checks)


def warning_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warnings from checks outside the allowed reconciliations; non-empty fails a run.

    The reconciliations may warn without failing a run, so they are not computed here.
    """
    lay = layers(spark, source_dir, "warning_gate", persist=set())
    raw = {"estados": lay.raw("estados")}
    warn_checks = [c for c in C.bronze_checks({t: lay.raw(t) for t in CANONICAL_TABLES}
                                              | {t: lay.lookup(t) for t in LOOKUP_TABLES})
                   if c.severity == Q.WARN]
    return Q.unexpected_warnings(Q.run_checks(raw, warn_checks), C.RECONCILIATION_AUDITS)


def accepted_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions and price segments outside the fixed lists, one row per checked column."""
    lay = layers(spark, source_dir, persist=set())
    return C.accepted_value_report({
        ("regioes_estados", "regiao"): lay.lookup("regioes_estados"),
        ("silver_states", "regiao"): lay.silver("silver_states"),
        ("dim_region", "regiao"): lay.dim("dim_region"),
        ("dim_segment", "segmento"): lay.dim("dim_segment"),
        ("dim_vehicle", "segmento_veiculo"): lay.dim("dim_vehicle")})


# -- analyses of sales and customers ---------------------------------------------

def seller_commission_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly paid amount per seller and dealership of sale, for commission reports."""
    lay = layers(spark, source_dir, persist=set())
    return S.seller_commission_base(lay.silver("silver_sales"), lay.silver("silver_vehicles"),
                                    lay.silver("silver_sellers"), lay.silver("silver_dealerships"))


def discount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers whose discount rate lies far outside their peers' in a month and segment."""
    lay = layers(spark, source_dir, "mart_discount_by_seller")
    return S.discount_outliers(lay.mart("mart_discount_by_seller"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who buy again, by month of first purchase and months since."""
    return S.customer_cohort_retention(layers(spark, source_dir, persist=set()).silver("silver_sales"))


def duplicate_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered under several ids at one dealership."""
    return S.duplicate_customer_candidates(
        layers(spark, source_dir, persist={"silver_customers"}).silver("silver_customers"))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue change per region, split into volume, list prices and discounts."""
    lay = layers(spark, source_dir, persist=set())
    return S.revenue_change_drivers(lay.silver("silver_sales"), lay.silver("silver_vehicles"), lay.dim("dim_dealership"))


def dealership_rolling_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, revenue and distinct customers per dealership over the last twelve months."""
    lay = layers(spark, source_dir, persist={"silver_sales"})
    return S.dealership_rolling_year(lay.silver("silver_sales"), lay.silver("silver_dealerships"))


def customer_copy_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers behind a failed reconciliation of customer counts."""
    lay = layers(spark, source_dir, persist={"silver_customers"})
    copies = {"costumer": lay.raw("costumer")} | {
        name: lay.legacy_copy(name) for name in ("stg_costumer", "concessionaria_clientes")}
    return D.customer_copy_differences(lay.silver("silver_customers"), lay.silver("silver_dealerships"), copies)


def sales_copy_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and purchases behind a failed reconciliation of sales totals."""
    lay = layers(spark, source_dir, persist={"silver_sales"})
    copies = A.sales_copies(lay)
    return D.sales_copy_differences(lay.silver("silver_sales"), lay.silver("silver_customers"), lay.silver("silver_vehicles"),
                                    copies["stg_vendas"], copies["lista_veiculos_compra_clientes"], lay.run.settings.tolerance)


def _sales_versions(spark: SparkSession, source_dir: str, label: str):
    """The stored history of clean sales, brought up to the latest extract."""
    versions = P.sales_versions(Warehouse.fresh(spark, label))
    versions.catch_up(P.landed_sales(read_source(spark, source_dir, "vendas")))
    return versions


def sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every clean sale, with the extracts between which it held."""
    history = _sales_versions(spark, source_dir, "sales_history").read()
    return history.select("id_vendas", *P.SALE_VALUES, "valid_from", "valid_to")


def monthly_revenue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of each month's sales and revenue, one per extract that restated them."""
    sales = _sales_versions(spark, source_dir, "monthly_revenue_history")
    months = P.revenue_versions(sales.warehouse)
    months.catch_up(P.revenue_changes(sales.read()))
    return P.monthly_revenue(months.read())


def month_close_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each month at its close and now, and what changed it since."""
    return P.month_close_restatements(_sales_versions(spark, source_dir, "month_close_restatements").read())


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of customers' and sellers' names and home dealerships."""
    parties = P.party_versions(Warehouse.fresh(spark, "dimension_history"))
    parties.catch_up(P.landed_parties(read_source(spark, source_dir, "cadastros_extratos")))
    return parties.read().select("tipo", "id", "nome", "id_concessionarias", "valid_from", "valid_to")


# -- sources, lookups and history ---------------------------------------------

def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every source extract into bronze, stamped with the load time; row counts."""
    run = RunContext()
    return ingest(spark, source_dir, Warehouse.fresh(spark, "ingest_bronze"), run.started_at)


def load_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three lookups with explicit types and report their key health."""
    _, report = publish_lookups(spark, source_dir, Warehouse.fresh(spark, "load_lookups"))
    return report


def price_band_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the price-band list, every landed list replayed in load order."""
    wh = Warehouse.fresh(spark, "price_band_history")
    history = H.replay_snapshots(typed_lookup(spark, source_dir, "segmentos_veiculos"),
                                 key="segmento", tracked=BAND_TRACKED, load_col="_loaded_at",
                                 columns=BAND_COLUMNS)
    return wh.write("snapshots", "price_band_history", history)


# -- approximate distinct counts ------------------------------------------------

def approx_region_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly per-region activity with approximate distinct dealerships, sellers, customers."""
    lay = layers(spark, source_dir, "approx_region_activity")
    return M.approx_region_activity(lay.fact(), lay.dim("dim_dealership"))


def approx_seller_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per seller and month."""
    lay = layers(spark, source_dir, "approx_seller_customers")
    return M.approx_seller_customers(lay.fact())


# -- incremental maintenance ------------------------------------------------------

def _replayed(spark: SparkSession, source_dir: str, label: str):
    run = RunContext()
    lay = layers(spark, source_dir, label, run=run, persist=set())
    silver = I.replay_silver_sales(lay.raw("vendas"), run)
    return lay, run, silver


def silver_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales kept by replaying every daily extract through the lookback filter."""
    return I.catch_up_silver_sales(Warehouse.fresh(spark, "silver_sales_incremental"),
                                   read_source(spark, source_dir, "vendas"), RunContext())


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact kept incrementally by its own watermark after each silver refresh."""
    lay, run, silver = _replayed(spark, source_dir, "fact_sales_incremental")
    picked = I.replay_fact_sales(silver, run)
    rows = lay.enrich(I.silver_rows(picked.latest))
    last = silver.watermarks[-1][0] if silver.watermarks else None
    stored = lay.warehouse.write(
        "gold", "fact_sales", rows.withColumns(
            {"_run_id": F.lit(run.run_id),
             "_processed_at": F.lit(run.started_at).cast("timestamp")}),
        meta={"extract": last.isoformat() if last else None, "run_id": run.run_id})
    return stored.select(*FACT_COLUMNS)


def missed_late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales where the incremental silver table disagrees with a full rebuild."""
    lay, run, silver = _replayed(spark, source_dir, "missed_late_sales")
    full = lay.silver("silver_sales")
    return I.missed_late_sales(full, I.silver_rows(silver.latest))


# -- scheduled runs --------------------------------------------------------------

def daily_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled daily job, step by step; a failing error check stops later layers."""
    run = RunContext(today=extract_run_date(spark, source_dir))
    wh = Warehouse.fresh(spark, "daily_warehouse_run")
    return WarehouseRun(spark, source_dir, wh, run).execute()


def daily_run_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job with failing sales set aside, so that every layer is reached: sales per month and verdict.

    The warehouse keeps rejected sales with the checks each one fails, and the log of all steps,
    the warning gate's verdict among them.
    """
    run = RunContext(today=extract_run_date(spark, source_dir))
    wh = Warehouse.fresh(spark, "daily_run_with_quarantine")
    WarehouseRun(spark, source_dir, wh, run, steps=QUARANTINE_STEPS, stop_on_error=False).execute()
    return R.sales_by_verdict(wh.read("quarantine", "accepted_sales"), wh.read("quarantine", "rejected_sales"))


def full_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forced rebuild of silver, fact and everything downstream over incremental state."""
    today = extract_run_date(spark, source_dir)
    wh = Warehouse.fresh(spark, "full_refresh_warehouse")
    WarehouseRun(spark, source_dir, wh, RunContext(today=today), stop_on_error=False,
                 steps=("ingest", "lookups", "silver", "dimensions", "fact")).execute()
    return WarehouseRun(spark, source_dir, wh, RunContext(today=today), full_refresh=True,
                        stop_on_error=False).execute()


def refresh_sales_downstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental refresh of silver sales, the fact, marts and audits only.

    The warehouse is first built as it stood a week of extracts ago; the refresh then brings
    in the sales landed since.
    """
    today = extract_run_date(spark, source_dir)
    wh = Warehouse.fresh(spark, "refresh_sales_downstream")
    WarehouseRun(spark, source_dir, wh, RunContext(today=today), stop_on_error=False,
                 steps=("ingest", "lookups", "silver", "dimensions", "fact"),
                 sales_until=earlier_extract(spark, source_dir, 7)).execute()
    return WarehouseRun(spark, source_dir, wh, RunContext(today=today), stop_on_error=False,
                        steps=("ingest", *SALES_DOWNSTREAM), silver_tables=("silver_sales",)).execute()


def warehouse_restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a run after its silver checks, resume it, and compare with an uninterrupted run."""
    today = extract_run_date(spark, source_dir)
    run = RunContext(today=today)
    resumed = Warehouse.fresh(spark, "restart-resumed")
    WarehouseRun(spark, source_dir, resumed, run, stop_on_error=False).execute(
        stop_after="silver_checks")
    WarehouseRun(spark, source_dir, resumed, run, stop_on_error=False).execute()
    straight = Warehouse.fresh(spark, "restart-straight")
    WarehouseRun(spark, source_dir, straight, RunContext(today=today),
                 stop_on_error=False).execute()
    tables = ([("bronze", t) for t in CANONICAL_TABLES] + [("silver", t) for t in SPECS]
              + [("gold", t) for t in (*DIMENSIONS, "fact_sales", *MART_GRAINS)]
              + [("snapshots", "price_band_history")])
    return compare_tables(resumed, straight, tables)


def daily_run_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every landed extract as the daily schedule would have: per extract, the
    silver and fact watermarks and how many sales each accepted and then held."""
    run = RunContext()
    lay = layers(spark, source_dir, "daily_run_replay", run=run, persist=set())
    silver = I.replay_silver_sales(lay.raw("vendas"), run)
    fact = I.replay_fact_sales(silver, run)
    wh = lay.warehouse
    wh.write("silver", "silver_sales_history", silver.accepted)
    wh.write("gold", "fact_sales_history", fact.accepted)
    return I.replay_summary(spark, silver, fact)
