"""Runnable jobs: one function per job, each taking ``(spark, root)``.

``root`` is the folder holding the source tables as ``<name>.parquet``.
Jobs that write (the loads, the warehouse run) write under a fresh folder in
the session's shared checkpoint area unless a target is given, and return
what they wrote. Report jobs declare the warehouse run over ``root`` and
return the report as a DataFrame (nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans import analytics, audits, history, ledger, portfolio, profiles, reports, run_reports, sharing
from starload.plans.calendar import build_dim_time, month_rate_table as month_rates, parse_rate_rows
from starload.plans.dimensions import build_dim_product
from starload.plans.facts import fact_columns, flatten_feed, monthly_facts
from starload.plans.runner import load_warehouse as run_warehouse
from starload.plans.runner import read_warehouse_table, run_load
from starload.plans.warehouse import StoredWarehouse, Warehouse, build_dimensions, build_document_load, build_warehouse
from starload.schemas import CUSTOMER_HISTORY, FACT_COLUMNS, SOURCE_SCHEMAS
from starload.session import scratch_path
from starload.sinks.store import TableStore
from starload.sources.tables import SourceTables, read_raw_tables


def sources(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    return build_warehouse(sources(spark, root))


# -- loads ------------------------------------------------------------------

def calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension as reports use it; nothing is written."""
    return build_dim_time(parse_rate_rows(sources(spark, root)["rate_sheet"]))


def _load_table(spark: SparkSession, root: str, step: str, name: str, target: str | None) -> DataFrame:
    """Run one load into the store at ``target`` (a fresh one if None) and read its table back."""
    store = TableStore(spark, target or scratch_path(spark, step))
    run_load(step, sources(spark, root), store)
    return read_warehouse_table(store, name)


def load_dim_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the calendar and the rejected rate rows; keys of known dates stay."""
    return _load_table(spark, root, "load_dim_time", "DIM_Time", target)


def load_dim_customer(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the customer dimension; surviving members keep their keys."""
    return _load_table(spark, root, "load_dim_customer", "DIM_Customer", target)


def load_dim_product(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the product dimension; surviving members keep their keys."""
    return _load_table(spark, root, "load_dim_product", "DIM_Product", target)


def load_dim_salesperson(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the salesperson dimension; surviving members keep their keys."""
    return _load_table(spark, root, "load_dim_salesperson", "DIM_SalesPerson", target)


def load_fact_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the document partition of the facts, with its rejected lines and row counts, and return its facts.

    The dimensions are loaded first, so that the keys are theirs.
    """
    t = sources(spark, root)
    store = TableStore(spark, target or scratch_path(spark, "load_fact_documents"))
    run_warehouse(spark, t, store, stop_after="load_fact_documents")
    return StoredWarehouse.latest(store).document_facts.select(*FACT_COLUMNS)


def load_fact_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly feed facts, booked to placeholders, with inferred products."""
    t = sources(spark, root)
    _, time, customer, product, salesperson = build_dimensions(t)
    return fact_columns(monthly_facts(flatten_feed(t["monthly_feed"]), time, customer, product, salesperson).facts)


def load_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the full warehouse under ``target`` and return row counts per table."""
    store = TableStore(spark, target or scratch_path(spark, "warehouse"))
    return run_warehouse(spark, sources(spark, root), store)


def stored_warehouse(spark: SparkSession, target: str) -> StoredWarehouse:
    """The warehouse that a run wrote under ``target``, for reports that need no source table."""
    return StoredWarehouse.latest(TableStore(spark, target))


def customer_history_scd2(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the periods of every customer's attributes and return them."""
    t = sources(spark, root)
    store = TableStore(spark, target or scratch_path(spark, "history"))
    store.replace("DIM_Customer_History", history.customer_history(t["partners"], t["partner_history"], t["zones"]), schema=CUSTOMER_HISTORY)
    return store.read("DIM_Customer_History", CUSTOMER_HISTORY)


def append_sales_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the sales rows of all sources to the ledger under ``target`` and return it."""
    return ledger.append_sales_ledger(sources(spark, root), TableStore(spark, target or scratch_path(spark, "ledger")))


# -- run reports ----------------------------------------------------------------

def collect_load_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the warehouse loads and return the table of rejects that they wrote."""
    store = TableStore(spark, target or scratch_path(spark, "rejects"))
    run_warehouse(spark, sources(spark, root), store)
    return read_warehouse_table(store, "rejects")


def load_run_counts(spark: SparkSession, root: str) -> DataFrame:
    t = sources(spark, root)
    return run_reports.load_run_counts(t, build_warehouse(t))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.audit_warehouse_keys(warehouse(spark, root))


def dimension_key_map(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.dimension_key_map(warehouse(spark, root))


def month_rate_table(spark: SparkSession, root: str) -> DataFrame:
    return month_rates(calendar(spark, root))


def validate_source_schemas(spark: SparkSession, root: str) -> DataFrame:
    return run_reports.validate_source_schemas(spark, read_raw_tables(spark, root))


# -- sales reports ------------------------------------------------------------------

def net_sales_by_month(spark, root):
    return reports.net_sales_by_month(warehouse(spark, root))


def net_sales_by_zone_country(spark, root):
    return reports.net_sales_by_zone_country(warehouse(spark, root))


def net_sales_by_brand_quarter(spark, root):
    return reports.net_sales_by_brand_quarter(warehouse(spark, root))


def salesperson_performance(spark, root):
    return reports.salesperson_performance(warehouse(spark, root))


def gestor_team_rollup(spark, root):
    return reports.gestor_team_rollup(warehouse(spark, root))


def top_products_per_month(spark, root):
    return reports.top_products_per_month(warehouse(spark, root))


def top_customers_per_year(spark, root):
    return reports.top_customers_per_year(warehouse(spark, root))


def credit_note_ratio_by_customer(spark, root):
    return reports.credit_note_ratio_by_customer(warehouse(spark, root))


def price_vs_average_price(spark, root):
    return reports.price_vs_average_price(warehouse(spark, root))


def fx_monthly_rate_stats(spark, root):
    return reports.fx_monthly_rate_stats(calendar(spark, root))


def sales_pivot_by_quarter(spark, root):
    return reports.sales_pivot_by_quarter(warehouse(spark, root))


def sales_rollup_zone_country_customer(spark, root):
    return reports.sales_rollup_zone_country_customer(warehouse(spark, root))


def feed_vs_documents_by_item_month(spark, root):
    return reports.feed_vs_documents_by_item_month(warehouse(spark, root))


def year_over_year_growth_by_brand(spark, root):
    return reports.year_over_year_growth_by_brand(warehouse(spark, root))


def running_customer_sales(spark, root):
    return reports.running_customer_sales(warehouse(spark, root))


def customer_first_last_purchase(spark, root):
    return reports.customer_first_last_purchase(warehouse(spark, root))


def dormant_customers(spark, root):
    return reports.dormant_customers(warehouse(spark, root))


def customer_rfm_scores(spark, root):
    return reports.customer_rfm_scores(warehouse(spark, root))


def salesperson_customer_concentration(spark, root):
    return reports.salesperson_customer_concentration(warehouse(spark, root))


def fx_effect_daily_vs_monthly(spark, root):
    return reports.fx_effect_daily_vs_monthly(warehouse(spark, root))


def item_price_changes(spark, root):
    return reports.item_price_changes(warehouse(spark, root))


def stock_value_by_brand(spark, root):
    t = sources(spark, root)
    return reports.stock_value_by_brand(build_dim_product(t["articles"], t["brands"], t["warehouse_stock"]))


def slow_moving_stock(spark, root):
    return reports.slow_moving_stock(warehouse(spark, root))


# -- audits ---------------------------------------------------------------------

def orphan_document_rows(spark, root):
    return audits.orphan_document_rows(sources(spark, root))


def document_lines_sorted(spark, root):
    return audits.document_lines_sorted(sources(spark, root))


def reconcile_document_totals(spark, root):
    return audits.reconcile_document_totals(sources(spark, root))


def late_document_arrivals(spark, root):
    return audits.late_document_arrivals(sources(spark, root))


def payment_terms_by_customer(spark, root):
    return audits.payment_terms_by_customer(sources(spark, root))


def invoice_basket_stats(spark, root):
    return audits.invoice_basket_stats(sources(spark, root))


def sales_by_warehouse(spark, root):
    return audits.sales_by_warehouse(sources(spark, root))


def rate_coverage_gaps(spark, root):
    t = sources(spark, root)
    return audits.rate_coverage_gaps(t, build_dim_time(parse_rate_rows(t["rate_sheet"])))


def sales_lost_by_reason(spark, root):
    return audits.sales_lost_by_reason(warehouse(spark, root))


def sales_with_carried_forward_rate(spark, root):
    return audits.sales_with_carried_forward_rate(warehouse(spark, root))


def shift_document_dates(spark, root, years: int = 4, target: str | None = None):
    """Headers with dates moved ``years`` years, written as a new table and read back."""
    shifted = audits.shift_document_dates(sources(spark, root), years)
    store = TableStore(spark, target or scratch_path(spark, "shifted"))
    store.replace("shifted_documents", shifted)
    return store.read("shifted_documents")


def duplicate_natural_keys(spark, root):
    return audits.duplicate_natural_keys(sources(spark, root))


def profile_source_tables(spark, root):
    """Nulls, blanks, distinct values and range of every column of the source tables, as stored."""
    return profiles.profile_tables(read_raw_tables(spark, root, [*SOURCE_SCHEMAS, "partner_history", "rate_cells"]))


def share_sales_documents(spark: SparkSession, root: str, secret: str, target: str | None = None) -> DataFrame:
    """Write sales documents and partners under pseudonyms that only the secret can repeat."""
    return sharing.share_sales_documents(sources(spark, root), TableStore(spark, target or scratch_path(spark, "shared")), secret)


def case_mismatched_codes(spark, root):
    return audits.case_mismatched_codes(sources(spark, root))


def unknown_feed_items(spark, root):
    return audits.unknown_feed_items(sources(spark, root))


def zone_sales_then_and_now(spark, root):
    t = sources(spark, root)
    _, time, customer, product, salesperson = build_dimensions(t)
    looked_up, _ = build_document_load(t, time, customer, product, salesperson)
    return history.zone_sales_then_and_now(looked_up, history.customer_history(t["partners"], t["partner_history"], t["zones"]))


def match_returns_to_invoices(spark, root):
    return history.match_returns_to_invoices(sources(spark, root))


def product_abc_classes(spark, root):
    return portfolio.product_abc_classes(warehouse(spark, root))


def customer_cohort_retention(spark, root):
    return portfolio.customer_cohort_retention(warehouse(spark, root))


def moving_average_rate_30d(spark, root):
    return reports.moving_average_rate(calendar(spark, root), days=30)


# -- analytics -------------------------------------------------------------------


def approx_distinct_customers_per_month(spark, root):
    return analytics.approx_distinct_customers_per_month(warehouse(spark, root))


def approx_price_quantiles_by_brand(spark, root):
    return analytics.approx_price_quantiles_by_brand(warehouse(spark, root))


def approx_frequent_items(spark, root):
    return analytics.approx_frequent_items(sources(spark, root)["invoice_lines"])


def stratified_fact_sample(spark, root):
    return analytics.stratified_fact_sample(warehouse(spark, root))


def product_pairs_in_documents(spark, root):
    return analytics.product_pairs_in_documents(sources(spark, root))


def customer_similarity_jaccard(spark, root):
    return analytics.customer_similarity_jaccard(warehouse(spark, root))


def similar_customers_minhash(spark, root):
    return analytics.similar_customers_minhash(warehouse(spark, root))


def customer_segments_kmeans(spark, root):
    return analytics.customer_segments_kmeans(warehouse(spark, root))


def monthly_sales_trend_forecast(spark, root):
    return analytics.monthly_sales_trend_forecast(warehouse(spark, root))


def rate_forecast(spark, root):
    return analytics.rate_forecast(calendar(spark, root))


def item_recommendations(spark, root):
    return analytics.item_recommendations(warehouse(spark, root))
