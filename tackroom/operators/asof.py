"""As-of join: every row meets the last earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_before(left: DataFrame, right: DataFrame, key: str, day: str, right_day: str, values: Sequence[str]) -> DataFrame:
    """`left` with `right_day` and `values` of the key's last row in `right` before `day`, NULL
    if there is none. Of several rows on that day, the one with the greatest values counts.

    `left` is read twice, so pass a stored table. Both sides are first reduced to one row per
    key and day. A month's rows are searched together and start from the last row of the months
    before it, so neither a key with very many rows nor one with a long history is gathered in
    one place. Rows of a hot key spread over its days in the final join.
    """
    last = F.max("_row")
    row = F.struct(F.col(right_day), *values)
    nothing = F.lit(None).cast(right.select(row.alias("_row")).schema["_row"].dataType)
    asked = left.select(key, F.col(day).alias("_day"), nothing.alias("_row")).distinct()
    known = right.select(key, F.col(right_day).alias("_day"), row.alias("_row"))
    days = asked.unionByName(known).groupBy(key, F.trunc("_day", "month").alias("_month"), "_day").agg(last.alias("_row"))

    earlier_days = Window.partitionBy(key, "_month").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_months = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = days.groupBy(key, "_month").agg(last.alias("_row")).select(key, "_month", last.over(earlier_months).alias("_carried"))
    found = (
        days.withColumn("_found", last.over(earlier_days)).join(months, [key, "_month"])
        .select(key, F.col("_day").alias(day), F.coalesce("_found", "_carried").alias("_found"))
        .where("_found IS NOT NULL")
    )
    return left.join(found, [key, day], "left").select(*left.columns, *[F.col(f"_found.{c}").alias(c) for c in (right_day, *values)])
