"""Clean tables kept up to date from daily exports, without cleaning old exports again.

A clean row is the smallest valid row of its key, so the clean table after a day is the
smaller, key by key, of the table before and the day's best rows. Days are reduced to one
candidate per key each; a running minimum over a key's days then tells what every day
added and changed, for any number of days in one pass.

Every run writes a new version of the table. Its log is written last and makes the
version count: after a stop the next run starts from the last version with a log and
applies the days that no log lists.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tackroom.functions.parse import utc_date_of_iso_instant
from tackroom.operators.clean import REJECT_REASON, RULES, CleaningRule, tag
from tackroom.operators.dedupe import candidate, candidate_value
from tackroom.sources.lake import Scratch, read_if_present, table_path

RUN = "_run"
DAY = "export_date"
CONTENT = "_content"


def _steps(rule: CleaningRule, current: DataFrame | None, valid: DataFrame) -> DataFrame:
    """The best row of every key, per day and in the current table: keys, turn, day, best.
    The current table comes first, rows without a date last."""
    best = candidate(rule.order, [n for n, _ in rule.parse() if n not in rule.keys])
    turn = F.when(F.col(DAY).isNull(), 2).otherwise(1).alias("turn")
    steps = valid.groupBy(*rule.keys, DAY).agg(F.min(best).alias("best")).select(*rule.keys, turn, DAY, "best")
    if current is None:
        return steps
    return steps.unionByName(current.select(*rule.keys, F.lit(0).alias("turn"), F.lit(None).cast("date").alias(DAY), best.alias("best")))


def _day_log(rule: CleaningRule, fresh: DataFrame, steps: DataFrame) -> DataFrame:
    """Per day: rows_delivered, rows_added and rows_changed."""
    days = Window.partitionBy(*rule.keys).orderBy("turn", DAY)
    before = F.min("best").over(days.rowsBetween(Window.unboundedPreceding, -1))
    moved = steps.withColumn("before", before).where("turn > 0").groupBy(F.col(DAY).alias("_day")).agg(
        F.count_if(F.col("before").isNull()).alias("rows_added"), F.count_if(F.col("best") < F.col("before")).alias("rows_changed")
    )
    delivered = fresh.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows_delivered"))
    none = F.lit(0).cast("bigint")
    return delivered.join(moved, F.col(DAY).eqNullSafe(F.col("_day")), "left").select(
        DAY, "rows_delivered", F.coalesce("rows_added", none).alias("rows_added"), F.coalesce("rows_changed", none).alias("rows_changed")
    )


def apply_exports(spark: SparkSession, raw: DataFrame, entity: str, root: str) -> DataFrame:
    """Apply the days of `raw` that are new to the clean table of `entity` under `root`.

    A day is the UTC date of `_extracted_at`; rows without a readable one make up a last day
    of their own, to which later runs add those with a new content. A day must be complete when it is applied. Invalid rows go to the
    quarantine with a reason. Returns the log of all days applied so far: export_date,
    rows_delivered, rows_added and rows_changed.
    """
    rule = RULES[entity]
    paths = {part: table_path(table_path(root, part), entity) for part in ("clean", "quarantine", "undated", "log")}
    log, run = read_if_present(spark, paths["log"]), None
    fresh = tag(raw, rule).withColumn(DAY, utc_date_of_iso_instant("_extracted_at"))
    fresh = fresh.withColumn(CONTENT, F.when(F.col(DAY).isNull(), F.md5(F.to_json("_raw"))))
    if log is not None:
        run = log.agg(F.max(RUN)).first()[0]
        fresh = fresh.join(log.select(DAY), DAY, "left_anti")
        undated = read_if_present(spark, paths["undated"])
        if undated is not None:
            fresh = fresh.join(undated.where(F.col(RUN) <= run).select(CONTENT), CONTENT, "left_anti")
    current = None if run is None else read_clean(spark, entity, root)

    version = f"{RUN}={0 if run is None else run + 1}"
    scratch = Scratch(spark)
    steps = scratch.store(_steps(rule, current, fresh.where(F.col(REJECT_REASON).isNull())), "steps")
    rows = steps.groupBy(*rule.keys).agg(F.min("best").alias("best"))
    parsed = [F.col(n) if n in rule.keys else candidate_value("best", rule.order, n) for n, _ in rule.parse()]
    table = rows.select(*parsed).select("*", *[e.alias(n) for n, e in rule.derive()]).select(*rule.output_columns())
    table.write.mode("overwrite").parquet(table_path(paths["clean"], version))
    invalid = fresh.where(F.col(REJECT_REASON).isNotNull()).select(*[f"_raw.{c}" for c in rule.raw_columns], REJECT_REASON)
    invalid.write.mode("overwrite").parquet(table_path(paths["quarantine"], version))
    fresh.where(F.col(CONTENT).isNotNull()).select(CONTENT).distinct().write.mode("overwrite").parquet(table_path(paths["undated"], version))
    _day_log(rule, fresh, steps).coalesce(1).write.mode("overwrite").parquet(table_path(paths["log"], version))
    scratch.drop("steps")
    counts = [F.sum(c).alias(c) for c in ("rows_delivered", "rows_added", "rows_changed")]
    return spark.read.parquet(paths["log"]).groupBy(DAY).agg(*counts)


def read_clean(spark: SparkSession, entity: str, root: str) -> DataFrame:
    """The newest complete version of a clean table."""
    run = spark.read.parquet(table_path(table_path(root, "log"), entity)).agg(F.max(RUN)).first()[0]
    return spark.read.parquet(table_path(table_path(table_path(root, "clean"), entity), f"{RUN}={run}"))


def incremental_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring the clean tables of all given entities up to date; their logs, with `entity`."""
    logs = [apply_exports(spark, df, entity, root).select(F.lit(entity).alias("entity"), "*") for entity, df in raw.items()]
    return reduce(DataFrame.unionByName, logs)
