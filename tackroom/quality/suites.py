"""The seller's quality checks, the publish gate, the stored report and the
declared column tests of every model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, RISK_CLASSES, Settings
from tackroom.quality.expectations import CHECK_ORDER, ERROR, Check, evaluate


def catalog_checks(settings: Settings = DEFAULT_SETTINGS) -> tuple[Check, ...]:
    """The product dimension, against `category_list`; an unusual margin only warns."""
    products = "dim_product"
    return (
        Check(products, "min_rows", bound=settings.min_products),
        Check(products, "not_null", "sku"),
        Check(products, "unique", "sku"),
        Check(products, "positive", "msrp"),
        Check(products, "positive", "unit_cost"),
        Check(products, "in_set", "category", ("category_list", "category")),
        Check(products, "range", "gross_margin", settings.margin_range),
    )


def sales_checks(settings: Settings = DEFAULT_SETTINGS) -> tuple[Check, ...]:
    """The order-line fact, against the product dimension."""
    lines = "fct_orders"
    return (
        Check(lines, "min_rows", bound=settings.min_order_lines),
        Check(lines, "not_null", "order_line_key"),
        Check(lines, "unique", "order_line_key"),
        Check(lines, "positive", "quantity"),
        Check(lines, "positive", "unit_price"),
        Check(lines, "in_set", "channel", list(settings.channels)),
        Check(lines, "parent", "sku", ("dim_product", "sku")),
    )


def inventory_checks(settings: Settings = DEFAULT_SETTINGS) -> tuple[Check, ...]:
    """The daily stock fact, against the product dimension."""
    stock = "fct_inventory_snapshot"
    return (
        Check(stock, "not_null", "snapshot_date"),
        Check(stock, "range", "on_hand_units", (0, settings.max_on_hand), severity=ERROR),
        Check(stock, "parent", "sku", ("dim_product", "sku")),
    )


def publishing_checks(settings: Settings = DEFAULT_SETTINGS) -> tuple[Check, ...]:
    """All checks that decide whether a refresh is published."""
    return catalog_checks(settings) + sales_checks(settings) + inventory_checks(settings)


def record_keys() -> dict[str, Column]:
    """What names a record of each checked model."""
    return {
        "dim_product": F.col("sku"),
        "fct_orders": F.col("order_line_key"),
        "fct_inventory_snapshot": F.concat_ws("|", F.col("snapshot_date").cast("string"), F.col("sku")),
    }


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: passed unless an 'error' check failed; total, failed (warnings included)
    and error_failures."""
    failed = ~F.col("success")
    is_error = F.col("severity") == ERROR
    return results.agg(
        (F.count_if(failed & is_error) == 0).alias("passed"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & is_error).alias("error_failures"),
    )


REPORT_COLUMNS = ("expectation", "success", "violations", "severity", "passed", "total", "failed", "generated_at")


def quality_report(results: DataFrame, generated_at: str) -> DataFrame:
    """Every result with the run's verdict and totals repeated, and the run time as text.
    The gate is a one-row aggregate, broadcast to the results."""
    gate = quality_gate(results).select("passed", "total", "failed")
    order = [F.col(CHECK_ORDER)] if CHECK_ORDER in results.columns else []
    return results.crossJoin(F.broadcast(gate)).select(
        *REPORT_COLUMNS[:-1], F.lit(generated_at).alias("generated_at"), *order
    )


def report_document(report: DataFrame) -> DataFrame:
    """The report as one row: run time, verdict and totals, and the results in check order.

    The results array holds one entry per check, so its size is the size of the
    suites, not of the data.
    """
    entry = F.struct("expectation", "success", "violations", "severity")
    position = F.col(CHECK_ORDER) if CHECK_ORDER in report.columns else F.lit(0)
    return report.groupBy("generated_at", "passed", "total", "failed").agg(
        F.sort_array(F.collect_list(F.struct(position.alias("position"), entry.alias("check")))).alias("_checks")
    ).select("generated_at", "passed", "total", "failed", F.col("_checks.check").alias("results"))


def write_quality_report(report: DataFrame, path: str) -> str:
    """Store the report at `path` as a single JSON document (see report_document)."""
    report_document(report).coalesce(1).write.mode("overwrite").json(path)
    return path


def read_quality_report(spark, path: str) -> DataFrame:
    """A stored report read back as one row per check, in check order."""
    doc = spark.read.schema(
        "generated_at string, passed boolean, total bigint, failed bigint, "
        "results array<struct<expectation:string, success:boolean, violations:bigint, severity:string>>"
    ).json(path)
    return doc.select("generated_at", "passed", "total", "failed", F.posexplode("results").alias("_pos", "r")).orderBy(
        "_pos"
    ).select("r.expectation", "r.success", "r.violations", "r.severity", "passed", "total", "failed", "generated_at")


# The declared column tests per model: (model, column, test, argument).
MODEL_TESTS: tuple[tuple[str, str, str, object], ...] = (
    ("dim_product", "sku", "unique", None),
    ("dim_product", "sku", "not_null", None),
    ("dim_product", "category", "not_null", None),
    ("dim_product", "category", "accepted", "categories"),
    ("dim_product", "msrp", "not_null", None),
    ("dim_product", "gross_margin", "not_null", None),
    ("dim_channel", "channel", "unique", None),
    ("dim_channel", "channel", "not_null", None),
    ("dim_date", "date_day", "unique", None),
    ("dim_date", "date_day", "not_null", None),
    ("fct_orders", "order_line_key", "unique", None),
    ("fct_orders", "order_line_key", "not_null", None),
    ("fct_orders", "sku", "not_null", None),
    ("fct_orders", "sku", "relationships", ("dim_product", "sku")),
    ("fct_orders", "channel", "relationships", ("dim_channel", "channel")),
    ("fct_orders", "quantity", "not_null", None),
    ("fct_orders", "unit_price", "not_null", None),
    ("fct_inventory_snapshot", "sku", "not_null", None),
    ("fct_inventory_snapshot", "sku", "relationships", ("dim_product", "sku")),
    ("mart_sku_velocity", "sku", "unique", None),
    ("mart_sku_velocity", "sku", "not_null", None),
    ("mart_sku_velocity", "stockout_risk", "accepted", RISK_CLASSES),
    ("mart_channel_performance", "channel", "unique", None),
    ("mart_channel_performance", "channel", "not_null", None),
)


def model_contracts(models: dict[str, DataFrame], categories: DataFrame) -> DataFrame:
    """The 24 declared column tests: model, column_name, test, violations, passed.

    SQL constraint meaning: NULL is exempt from unique, accepted values and
    relationships; not_null counts NULL rows.
    """
    rules = {"relationships": "parent", "accepted": "in_set"}
    bounds = {"categories": ("category_list", "category"), RISK_CLASSES: list(RISK_CLASSES)}
    checks = [Check(m, rules.get(t, t), c, bounds.get(arg, arg), skip_nulls=True) for m, c, t, arg in MODEL_TESTS]
    spark = categories.sparkSession
    labels = spark.createDataFrame(
        [(i, m, c, t) for i, (m, c, t, _) in enumerate(MODEL_TESTS)],
        f"{CHECK_ORDER} int, model string, column_name string, test string",
    )
    results = evaluate({**models, "category_list": categories}, checks)
    return (
        results.join(F.broadcast(labels), CHECK_ORDER)
        .orderBy(CHECK_ORDER)
        .select("model", "column_name", "test", "violations", F.col("success").alias("passed"))
    )


def warehouse_audit(models: dict[str, DataFrame]) -> DataFrame:
    """Integration checks on published tables: check_name, violations, success."""
    filled = ("dim_product", "fct_orders", "mart_sku_velocity", "mart_channel_performance")
    checks = [Check(name, "min_rows", bound=1, name=f"{name} populated") for name in filled]
    checks += [
        Check("fct_orders", "parent", "sku", ("dim_product", "sku"), name="fct_orders orphan lines"),
        Check("fct_orders", "none_where", bound="quantity <= 0", name="fct_orders quantity <= 0"),
    ]
    return evaluate(models, checks).select(F.col("expectation").alias("check_name"), "violations", "success")
