"""Marketplace fee statements against the fees that the line fact charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.functions.parse import trim_spaces

MONEY = "decimal(18,2)"
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def tag_statements(raw: DataFrame) -> DataFrame:
    """Raw statement rows with `billed_channel`, `amount` and the first reason why a row is
    unusable in `reject_reason` (NULL for usable rows).

    '$' and thousands commas are dropped from amounts; credits are negative.
    """
    plain = F.regexp_replace("fee_amount", "[$,]", "")
    parsed = raw.withColumns({
        "billed_channel": F.lower(trim_spaces("channel")),
        "amount": F.when(plain.rlike(AMOUNT_PATTERN), plain.try_cast(MONEY)),
    })
    reason = (
        F.when(F.col("statement_id").isNull(), "missing_statement_id")
        .when(F.col("billed_channel").isNull(), "missing_channel")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(~F.coalesce(F.col("statement_month").rlike(MONTH_PATTERN), F.lit(False)), "bad_month")
    )
    return parsed.withColumn("reject_reason", reason)


def current_statements(tagged: DataFrame) -> DataFrame:
    """One row per statement: the last delivery, and of equal deliveries the largest amount."""
    latest = F.max(F.struct("_extracted_at", "amount", "statement_month", "billed_channel")).alias("last")
    return tagged.where(F.col("reject_reason").isNull()).groupBy("statement_id").agg(latest).select(
        "statement_id", F.col("last.statement_month").alias("year_month"), F.col("last.billed_channel").alias("channel"), "last.amount"
    )


def reconcile_fees(fct: DataFrame, statements: DataFrame) -> DataFrame:
    """Per month and channel, modelled fees beside billed ones; a side without rows is NULL."""
    modelled = fct.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "channel").agg(
        F.sum("channel_fee").cast(MONEY).alias("model_fees")
    )
    billed = statements.groupBy("year_month", "channel").agg(
        F.count(F.lit(1)).alias("statements"), F.sum("amount").cast(MONEY).alias("billed_fees")
    )
    return modelled.join(billed, ["year_month", "channel"], "full").select(
        "year_month", "channel", F.coalesce("statements", F.lit(0).cast("bigint")).alias("statements"),
        "model_fees", "billed_fees", (F.col("billed_fees") - F.col("model_fees")).cast(MONEY).alias("difference"),
    )
