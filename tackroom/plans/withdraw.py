"""Take the faulty exports of a few days out again, as if they had never arrived."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.functions.parse import utc_date_of_iso_instant
from tackroom.operators.clean import REJECT_REASON, RULES, tag
from tackroom.operators.dedupe import candidate, candidate_value
from tackroom.sources.entities import RAW_TABLE
from tackroom.sources.lake import Scratch, table_path, write_layer


def withdraw_entity(spark: SparkSession, raw: DataFrame, entity: str, first: date, last: date, root: str) -> DataFrame:
    """Write the rows of `raw` that remain, those taken out and the clean table of the rest under
    `root`, and return one row of counts.

    A row is withdrawn if its export has a UTC date from `first` to `last`; rows without a readable
    time stay. Each key's best remaining and best withdrawn row come from one aggregation, so a
    record that another export delivered too takes that delivery's values.
    """
    rule = RULES[entity]
    withdrawn = F.coalesce(utc_date_of_iso_instant("_extracted_at").between(first, last), F.lit(False))
    landed, name = raw.select(*rule.raw_columns), f"{RAW_TABLE[entity]}.parquet"
    write_layer(landed.where(~withdrawn), table_path(root, "raw"), name)
    write_layer(landed.where(withdrawn), table_path(root, "withdrawn"), name)

    best = candidate(rule.order, [n for n, _ in rule.parse() if n not in rule.keys])
    valid = F.col(REJECT_REASON).isNull()
    scratch = Scratch(spark)
    keys = scratch.store(
        tag(raw, rule).groupBy(*rule.keys).agg(
            F.min(F.when(valid & ~withdrawn, best)).alias("after"), F.min(F.when(valid & withdrawn, best)).alias("taken"), F.count_if(withdrawn).alias("withdrawn")
        ),
        "withdrawal",
    )
    parsed = [F.col(n) if n in rule.keys else candidate_value("after", rule.order, n) for n, _ in rule.parse()]
    rows = keys.where("after IS NOT NULL").select(*parsed).select("*", *[e.alias(n) for n, e in rule.derive()])
    write_layer(rows.select(*rule.output_columns()), table_path(root, "clean"), entity)

    # The key's row before was the smaller of the two.
    took, has = F.col("taken").isNotNull(), F.col("after").isNotNull()
    return keys.agg(
        F.coalesce(F.sum("withdrawn"), F.lit(0).cast("bigint")).alias("rows_withdrawn"),
        F.count_if(took & ~has).alias("rows_removed"),
        F.count_if(took & has & (F.col("taken") < F.col("after"))).alias("rows_changed"),
        F.count_if(has).alias("rows_left"),
    ).select(F.lit(entity).alias("entity"), "*")


def withdraw_exports(spark: SparkSession, raw: Mapping[str, DataFrame], first: date, last: date, root: str) -> DataFrame:
    """Withdraw the exports of these days from all given entities; one row of counts for each."""
    return reduce(DataFrame.unionByName, [withdraw_entity(spark, df, entity, first, last, root) for entity, df in raw.items()])
