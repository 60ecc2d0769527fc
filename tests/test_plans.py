"""Plan shape: built-in expressions only, and no window that gathers a whole table."""

import re

import pytest

from tackroom.plans import queries

BATCH_QUERIES = [
    "clean_products", "clean_orders", "clean_order_items", "clean_inventory", "cleaning_report",
    "quarantine_rejects", "dim_product", "dim_date", "fct_orders", "fct_inventory_snapshot",
    "trailing_sales", "latest_inventory", "mart_sku_velocity", "mart_channel_performance", "kpi_summary",
    "revenue_by_category", "risk_watchlist", "reorder_policy", "reorder_quantities", "top_skus_by_units_28d",
    "daily_channel_sales", "monthly_category_margin", "state_revenue_by_channel", "negative_margin_skus",
    "inventory_turnover", "channel_type_margin", "stockout_days", "stockout_risk_history", "sku_abc_classes",
    "join_drop_audit", "staging_foreign_keys", "late_arrival_profile", "duplicate_delivery_audit",
    "catalog_suite", "sales_suite", "inventory_suite", "approx_distinct_orders_by_month",
    "approx_line_gross_quantiles", "frequent_skus_approx", "sku_demand_forecast",
]
# Windows with no partition key see a bounded input: the k best rows after the
# limit, or one row per range partition when ranking.
BOUNDED_GLOBAL_WINDOWS = {"top_skus_by_units_28d", "sku_abc_classes"}


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_shape(spark, data_dir, name):
    plan = _executed(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    global_windows = re.findall(r"Window \[.*?\], \[\], \[", plan)
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not global_windows, name


def test_fused_checks_scan_once(spark, data_dir):
    from tackroom.quality.expectations import Check, evaluate

    fct = queries.warehouse(spark, f"{data_dir}/sf0.001").fct_orders
    checks = [
        Check("fct_orders", "not_null", "order_line_key"),
        Check("fct_orders", "positive", "quantity"),
        Check("fct_orders", "positive", "unit_price"),
        Check("fct_orders", "in_set", "channel", ["amazon", "etsy"]),
        Check("fct_orders", "min_rows", bound=10),
    ]
    final = _executed(evaluate({"fct_orders": fct}, checks)).split("== Initial Plan ==")[0]
    # The fact reads three raw tables; five separate checks would read them five times.
    assert final.count("FileScan parquet") <= 3
