"""Profiles of landed text columns, to judge a new source before its first refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.functions.parse import PLAIN_DECIMAL_PATTERN


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per text column: column_name; rows; filled, the values that are not NULL;
    distinct_values among them; characters over all rows; and numbers, the values that are
    plain decimal numbers. A table without rows gives zeros.

    Values are first counted per column and value, so a value is measured once however
    often it occurs and no column is gathered in one task.
    """
    spark = df.sparkSession
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = df.select(cells).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    n, value = F.col("n"), F.col("value")
    totals = values.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(value.isNotNull(), n)).alias("filled"),
        F.count(value).alias("distinct_values"),
        F.sum(n * F.length(value)).alias("characters"),
        F.sum(F.when(value.rlike(PLAIN_DECIMAL_PATTERN), n)).alias("numbers"),
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(totals, "column_name", "left").na.fill(0)
