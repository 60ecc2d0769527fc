"""The daily full refresh and the clean-layer job.

refresh_lakehouse: land the exports, clean them (with quarantine), build the star
schema and marts into a new run location, run the quality gate on what was written,
store the quality report, and publish the models only if the gate passed.

Each stage reads the previous stage back from storage, so lineage is cut at every
layer and a lost executor only reruns its own stage. Every attempt writes to a folder
of its own, also when it repeats a run time, so what is published is never written
over; a failed gate leaves the published versions untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.operators.clean import REJECT_REASON, Cleaned, clean
from tackroom.plans.warehouse import MODELS, Warehouse, write_models
from tackroom.quality import suites
from tackroom.quality.expectations import evaluate
from tackroom.sources.entities import ENTITIES
from tackroom.sources.landing import land_raw
from tackroom.sources.lake import Scratch, materialize, read_layer, table_path
from tackroom.sources.publish import publish_locations


def iso_utc(run_time: datetime) -> str:
    """ISO-8601 UTC text of a run time, like '2025-03-02T06:14:00+00:00'."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc).isoformat(timespec="seconds")


def run_id(run_time: datetime) -> str:
    return iso_utc(run_time).replace(":", "").replace("-", "").replace("+0000", "Z")


def clean_conform(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    clean_root: str,
    quarantine_root: str,
) -> DataFrame:
    """Write the four clean tables and each entity's rejected raw rows with a reason.

    Returns one row per entity: rows_in, rows_out and
    rows_rejected, counted from the written tables, so rows_in = rows_out + rows_rejected
    is checked on storage.
    """
    report, scratch = [], Scratch(spark)
    for entity in ENTITIES:
        result = clean(raw[entity], entity).stored(scratch)
        result.rows.write.mode("overwrite").parquet(table_path(clean_root, entity))
        result.rejects.write.mode("overwrite").parquet(table_path(quarantine_root, entity))
        rows_in = result.tagged.count()
        rows_out = read_layer(spark, clean_root, entity).count()
        rejected = read_layer(spark, quarantine_root, entity).count()
        if rows_in != rows_out + rejected:
            raise RuntimeError(f"{entity}: {rows_in} rows in, {rows_out} kept and {rejected} rejected")
        report.append((entity, rows_in, rows_out, rejected))
        scratch.drop()
    return spark.createDataFrame(report, "entity string, rows_in bigint, rows_out bigint, rows_rejected bigint")


def write_quarantine(result: Cleaned, path: str) -> DataFrame:
    """Write an entity's rejected raw rows with their reasons; return the written rows
    counted by reason: entity, reject_reason, rejected_rows."""
    spark = result.tagged.sparkSession
    scratch = Scratch(spark)
    result.with_lasting_ids(scratch).rejects.write.mode("overwrite").parquet(path)
    scratch.drop()
    written = spark.read.parquet(path)
    counts = written.groupBy(REJECT_REASON).agg(F.count(F.lit(1)).alias("rejected_rows"))
    return counts.select(F.lit(result.entity).alias("entity"), REJECT_REASON, "rejected_rows")


def refresh_lakehouse(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    categories: DataFrame,
    lake_root: str,
    source: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    database: str | None = None,
) -> DataFrame:
    """Full refresh from exports to checked, published marts.

    Returns one row per model: table_name, row_count and the gate verdict `passed`.
    """
    stamp = iso_utc(run_time)
    raw_root = table_path(lake_root, "raw")
    land_raw(spark, exports, raw_root, source, stamp)
    raw = Warehouse.from_raw_layer(spark, raw_root, settings).raw

    clean_root = table_path(lake_root, "clean")
    clean_conform(spark, raw, clean_root, table_path(lake_root, "quarantine"))
    cleaned = {e: read_layer(spark, clean_root, e) for e in ENTITIES}
    built = Warehouse.from_clean_tables(spark, cleaned, settings)

    run_root = table_path(table_path(lake_root, "runs"), f"{run_id(run_time)}-{uuid.uuid4().hex[:8]}")
    locations = write_models(built, run_root)
    written = {name: spark.read.parquet(path) for name, path in locations.items()}

    # One row per check, stored because the report and the verdict both read them.
    results = materialize(evaluate({**written, "category_list": categories}, suites.publishing_checks(settings)), "checks")
    suites.write_quality_report(suites.quality_report(results, stamp), table_path(run_root, "quality_report"))
    passed = bool(suites.quality_gate(results).first()["passed"])

    counts = {name: df.count() for name, df in written.items()}
    if passed:
        publish_locations(spark, locations, database)
    rows = [(name, counts[name], passed) for name in MODELS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")


def published_models(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """The currently published models, by name."""
    prefix = f"{database}." if database else ""
    return {name: spark.table(f"{prefix}{name}") for name in MODELS}


def current_run_time() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)

