"""One function per query: (spark, tables_dir) -> DataFrame.

`tables_dir` is a folder holding the landed raw tables as `<name>.parquet`
(products, order_headers, order_items, inventory_snapshots, category_list).
Each function builds a fresh lazy warehouse over those tables, so every query
reads whole tables and its work grows with them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.operators import (
    approx, audits, baskets, billing, categories, defects, demand, forecast, marts, pricing, purchasing, reports, restatement, stock,
    twins,
)
from tackroom.plans import incremental, refresh, reprocess, withdraw
from tackroom.plans.refresh import write_quarantine
from tackroom.plans.warehouse import Warehouse, write_models
from tackroom.quality import suites
from tackroom.quality.expectations import evaluate
from tackroom.quality.failures import failures
from tackroom.sources import landing, publish
from tackroom.sources.entities import ENTITIES, RAW_TABLE
from tackroom.sources.exports import read_exports
from tackroom.sources.lake import Scratch, materialize, new_path, table_path, write_layer
from tackroom.streaming import clean_stream, overdue
from tackroom.streaming import marts as stream_marts


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_raw_layer(spark, tables_dir)


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "category_list.parquet"))


# Clean layer
def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).clean_products


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).clean_orders


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).clean_order_items


def clean_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).clean_inventory


# Star schema
def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_product


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).dim_date


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).fct_orders


def fct_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).fct_inventory_snapshot


# Marts
def trailing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).trailing_sales


def latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).latest_inventory


def mart_sku_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).mart_sku_velocity


def mart_channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse(spark, tables_dir).mart_channel_performance


# Reports
def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir).with_stored(("fct_orders",))
    return reports.kpi_summary(wh.dim_product, wh.fct_orders, wh.mart_sku_velocity)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_category(warehouse(spark, tables_dir).fct_orders)


def risk_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_watchlist(warehouse(spark, tables_dir).mart_sku_velocity)


def reorder_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.reorder_policy(wh.dim_product, wh.fct_orders, wh.dim_date, wh.settings)


def reorder_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.reorder_quantities(wh.mart_sku_velocity, wh.dim_date, wh.settings)


def top_skus_by_units_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.top_skus_by_units_28d(wh.trailing_sales, wh.dim_product)


def daily_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.daily_channel_sales(wh.fct_orders, wh.dim_date, wh.settings)


def monthly_category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_margin(warehouse(spark, tables_dir).fct_orders)


def state_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_revenue_by_channel(warehouse(spark, tables_dir).fct_orders)


def negative_margin_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_margin_skus(warehouse(spark, tables_dir).fct_orders)


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.inventory_turnover(wh.dim_product, wh.fct_orders, wh.fct_inventory_snapshot)


def channel_type_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.channel_type_margin(wh.fct_orders, wh.settings)


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stockout_days(warehouse(spark, tables_dir).fct_inventory_snapshot)


def lost_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return stock.lost_sales(wh.fct_orders, wh.fct_inventory_snapshot, wh.settings)


def stock_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    lines = wh.fct_orders.select("order_id", "sku", "quantity", "unit_price", "order_date")
    return stock.stock_at_sale(materialize(lines, "sold_lines"), wh.fct_inventory_snapshot)


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return stock.stock_reconciliation(wh.fct_inventory_snapshot, wh.clean_order_items, wh.clean_orders)


def mispriced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return pricing.mispriced_lines(wh.fct_orders, wh.dim_product)


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return pricing.price_response(wh.fct_orders, wh.dim_product)


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return demand.unusual_sales_days(wh.fct_orders, wh.dim_date)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = marts.sku_daily_sales(warehouse(spark, tables_dir).fct_orders).drop("margin")
    return demand.forecast_backtest(materialize(daily, "daily_units"))


def twin_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return twins.twin_products(warehouse(spark, tables_dir).dim_product)


def conform_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension is written with the new categories; what changed is returned."""
    products = warehouse(spark, tables_dir).dim_product
    conformed = materialize(categories.conform_categories(products, category_list(spark, tables_dir)), "conformed")
    corrected = products.drop("category").join(conformed.select("sku", F.col("new_category").alias("category")), "sku")
    write_layer(corrected.select(*products.columns), new_path(spark, "conformed"), "dim_product")
    return conformed


def margin_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return categories.margin_hierarchy(wh.fct_orders, categories.conform_categories(wh.dim_product, category_list(spark, tables_dir)))


def sku_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.sku_abc_classes(wh.dim_product, wh.fct_orders)


def stockout_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.stockout_risk_history(wh.fct_orders, wh.fct_inventory_snapshot, wh.settings)


def channel_fee_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable statement rows are written to a quarantine table with their reason."""
    statements = billing.tag_statements(spark.read.parquet(table_path(tables_dir, "fee_statements.parquet")))
    unusable = statements.where(F.col("reject_reason").isNotNull()).drop("billed_channel", "amount")
    write_layer(unusable, new_path(spark, "quarantine"), "fee_statements")
    return billing.reconcile_fees(warehouse(spark, tables_dir).fct_orders, billing.current_statements(statements))


def supplier_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchasing.supplier_terms(spark.read.parquet(table_path(tables_dir, "supplier_lead_times.parquet")))


def purchase_plan_in_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase orders to place for half of what all that are due would cost."""
    wh = warehouse(spark, tables_dir)
    velocity = materialize(wh.mart_sku_velocity, "velocity")
    orders = purchasing.purchase_orders(velocity, wh.dim_product, wh.dim_date, supplier_terms(spark, tables_dir), wh.settings)
    return purchasing.plan_in_budget(orders, velocity, wh.dim_product)


def supplier_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One purchase order per supplier is written; the rows of all of them are returned."""
    wh = warehouse(spark, tables_dir)
    terms = supplier_terms(spark, tables_dir)
    orders = purchasing.purchase_orders(wh.mart_sku_velocity, wh.dim_product, wh.dim_date, terms, wh.settings)
    return purchasing.write_purchase_orders(orders, new_path(spark, "purchase-orders"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together(warehouse(spark, tables_dir).fct_orders)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    closing = restatement.closing_lines(wh.cleaned["orders"], wh.cleaned["order_items"], wh.dim_product, wh.settings)
    return restatement.month_close_restatement(closing, wh.fct_orders)


# Audits
def join_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.join_drop_audit(wh.clean_order_items, wh.clean_orders, wh.dim_product, wh.settings)


def staging_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.staging_foreign_keys(wh.clean_order_items, wh.clean_orders, wh.dim_product, wh.settings)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.late_arrival_profile(wh.raw["orders"], wh.raw["order_items"], wh.clean_orders)


def duplicate_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.duplicate_delivery_audit({RAW_TABLE[e]: wh.raw[e] for e in ENTITIES})


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return _union([wh.cleaned[e].report() for e in ENTITIES])


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    root = new_path(spark, "quarantine")
    return _union([write_quarantine(wh.cleaned[e], table_path(root, e)) for e in ENTITIES])


# Approximate aggregates
def approx_distinct_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_orders_by_month(warehouse(spark, tables_dir).fct_orders)


def approx_line_gross_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_line_gross_quantiles(warehouse(spark, tables_dir).fct_orders)


def frequent_skus_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_skus(warehouse(spark, tables_dir).fct_orders)


# Quality
def _checked_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    models = warehouse(spark, tables_dir).materialized(("dim_product", "fct_orders", "fct_inventory_snapshot"))
    return {**models, "category_list": category_list(spark, tables_dir)}


def _publishing_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate(_checked_models(spark, tables_dir), suites.publishing_checks())


def quality_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures(_checked_models(spark, tables_dir), suites.publishing_checks(), suites.record_keys())


SUITE_COLUMNS = ("expectation", "success", "violations", "severity")


def catalog_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    tables = {"dim_product": wh.dim_product, "category_list": category_list(spark, tables_dir)}
    return evaluate(tables, suites.catalog_checks(wh.settings)).select(*SUITE_COLUMNS)


def sales_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    checked = wh.fct_orders.select("order_line_key", "quantity", "unit_price", "channel", "sku")
    # Stored, because several checks read the fact.
    tables = {"fct_orders": materialize(checked, "checked_lines"), "dim_product": wh.dim_product}
    return evaluate(tables, suites.sales_checks(wh.settings)).select(*SUITE_COLUMNS)


def inventory_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    tables = {"fct_inventory_snapshot": wh.fct_inventory_snapshot, "dim_product": wh.dim_product}
    return evaluate(tables, suites.inventory_checks(wh.settings)).select(*SUITE_COLUMNS)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.quality_gate(_publishing_results(spark, tables_dir))


def model_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = warehouse(spark, tables_dir).materialized()
    return suites.model_contracts(models, category_list(spark, tables_dir))


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = warehouse(spark, tables_dir).materialized(
        ("dim_product", "fct_orders", "mart_sku_velocity", "mart_channel_performance")
    )
    return suites.warehouse_audit(m)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Jobs that write: each run writes under its own new folder in the session's
# checkpoint directory and returns what it reports.
EXPORT_SOURCE = "export"


def land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = read_exports(spark, tables_dir, fmt="parquet")
    raw_root = new_path(spark, "raw")
    return landing.land_raw(spark, exports, raw_root, EXPORT_SOURCE, refresh.iso_utc(refresh.current_run_time()))


def clean_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    root = new_path(spark, "lake")
    return refresh.clean_conform(spark, wh.raw, table_path(root, "clean"), table_path(root, "quarantine"))


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    root = new_path(spark, "published")
    locations = publish.write_run({e: wh.clean(e) for e in ENTITIES}, root)
    # The models are built from the clean tables just written.
    built = Warehouse.from_clean_tables(spark, {e: spark.read.parquet(locations[e]) for e in ENTITIES}, wh.settings)
    return publish.publish_locations(spark, locations | write_models(built, root))


def refresh_lakehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = read_exports(spark, tables_dir, fmt="parquet")
    return refresh.refresh_lakehouse(
        spark,
        exports,
        category_list(spark, tables_dir),
        new_path(spark, "lakehouse"),
        EXPORT_SOURCE,
        refresh.current_run_time(),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = _publishing_results(spark, tables_dir)
    report = suites.quality_report(results, refresh.iso_utc(refresh.current_run_time()))
    path = suites.write_quality_report(report, new_path(spark, "quality_report"))
    return suites.read_quality_report(spark, path)


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    orders = defects.inject_order_defects(wh.clean_orders).withColumn("entity", F.lit("orders"))
    items = defects.inject_item_defects(wh.clean_order_items).withColumn("entity", F.lit("order_items"))
    both = orders.unionByName(items, allowMissingColumns=True)
    return both.select("entity", *[c for c in both.columns if c != "entity"])


def defect_recovery_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return defects.recovery_drill(materialize(wh.clean_orders, "orders"), materialize(wh.clean_order_items, "lines"))


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's exports applied to clean tables that start empty."""
    return incremental.incremental_refresh(spark, warehouse(spark, tables_dir).raw, new_path(spark, "incremental"))


def withdraw_exports(
    spark: SparkSession, tables_dir: str, first: date = date(2025, 11, 10), last: date = date(2025, 11, 16)
) -> DataFrame:
    """Take all exports of these days out of a copy of the raw layer and of the clean tables."""
    return withdraw.withdraw_exports(spark, warehouse(spark, tables_dir).raw, first, last, new_path(spark, "withdrawal"))


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the two repairable entities, then repair what their quarantine holds."""
    wh = warehouse(spark, tables_dir)
    root, repaired = new_path(spark, "lake"), new_path(spark, "repaired")
    for entity in reprocess.REPAIRS:
        result = wh.cleaned[entity].stored(Scratch(spark))
        write_layer(result.rows, table_path(root, "clean"), entity)
        write_layer(result.rejects, table_path(root, "quarantine"), entity)
    return reprocess.reprocess_quarantine(spark, table_path(root, "clean"), table_path(root, "quarantine"), repaired)


def sku_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return forecast.sku_demand_forecast(wh.mart_sku_velocity, wh.dim_date, wh.settings)


# Streams over the export files in tables_dir
def _stream(spark: SparkSession, tables_dir: str, entities: list[str]) -> stream_marts.StreamLayout:
    layout = stream_marts.StreamLayout(new_path(spark, "stream"))
    patterns = {e: table_path(tables_dir, f"{RAW_TABLE[e]}*.parquet") for e in entities}
    stream_marts.run_available(spark, layout, patterns)
    return layout


def streaming_clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _stream(spark, tables_dir, ["order_items"])
    return clean_stream.read_clean_table(spark, "order_items", layout.table("order_items"))


def streaming_channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _stream(spark, tables_dir, ["orders", "order_items"])
    return stream_marts.channel_performance(spark, layout, warehouse(spark, tables_dir).dim_product)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _stream(spark, tables_dir, ["orders", "order_items"])
    return stream_marts.daily_revenue(spark, layout, warehouse(spark, tables_dir).dim_product)


def streaming_latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _stream(spark, tables_dir, ["inventory_snapshots"])
    return stream_marts.latest_inventory(spark, layout, warehouse(spark, tables_dir).dim_product)


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_path(spark, "overdue-orders")
    overdue.watch_deliveries(spark, {e: table_path(tables_dir, f"{RAW_TABLE[e]}*.parquet") for e in overdue.EARLIEST}, root)
    return overdue.write_overdue_orders(spark, root)
