"""The records behind failed quality checks, so that a blocked refresh can be mended."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tackroom.functions.keys import plain_number_text
from tackroom.quality.expectations import Check, is_lookup, wrong_row

FAILURE = "struct<expectation: string, severity: string, record_key: string, value: string>"


def _text(df: DataFrame, column: str) -> Column:
    """A value as text; numbers without trailing fraction zeros."""
    value = F.col(column)
    return plain_number_text(value) if isinstance(df.schema[column].dataType, DecimalType) else value.cast("string")


def _compared(check: Check, tables: Mapping[str, DataFrame], record_key: Column) -> DataFrame:
    """(record_key, value) of a check that compares rows with each other or with a table."""
    df = tables[check.table]
    value = _text(df, check.keys[0]) if check.keys else None
    if check.rule == "min_rows":
        rows = df.agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") < check.bound)
        return rows.select(F.lit(None).cast("string").alias("record_key"), F.col("rows").cast("string").alias("value"))
    if is_lookup(check):
        parent, column = check.bound
        known = tables[parent].select(F.col(column).alias("_known")).distinct()
        if check.skip_nulls or check.rule == "in_set":
            df = df.where(F.col(check.keys[0]).isNotNull())
        orphans = df.join(known, F.col(check.keys[0]) == F.col("_known"), "left_anti")
        return orphans.select(record_key.alias("record_key"), value.alias("value"))
    if check.rule == "unique" and len(check.keys) == 1:
        keys = df.select(value.alias("value"))
        repeated = (keys.dropna() if check.skip_nulls else keys).groupBy("value").count().where("count > 1")
        return repeated.select(F.col("value").alias("record_key"), "value")
    raise ValueError(f"the rule {check.rule!r} points out no records")


def failures(tables: Mapping[str, DataFrame], checks: Iterable[Check], record_keys: Mapping[str, Column]) -> DataFrame:
    """One row per violation: expectation, severity, record_key and the value at fault as text.

    `record_keys` gives, per table, the expression that names a record. A key held by
    several rows is one violation, with the key in both columns; a table with too few rows
    is one violation with its number of rows. So every check has as many rows as
    `evaluate` counts violations. Checks of single rows share one scan of their table.
    """
    single: dict[str, list[Column]] = {}
    found = []
    for check in checks:
        labels = F.lit(check.label).alias("expectation"), F.lit(check.level).alias("severity")
        wrong = wrong_row(check)
        if wrong is None:
            found.append(_compared(check, tables, record_keys[check.table]).select(*labels, "record_key", "value"))
        else:
            value = _text(tables[check.table], check.keys[0]) if check.keys else F.lit(None).cast("string")
            failure = F.struct(*labels, record_keys[check.table].alias("record_key"), value.alias("value"))
            single.setdefault(check.table, []).append(F.when(wrong, failure.cast(FAILURE)))
    for table, marks in single.items():
        found.append(tables[table].select(F.inline(F.filter(F.array(*marks), lambda m: m.isNotNull()))))
    if not found:
        raise ValueError("there are no checks to look into")
    return reduce(DataFrame.unionByName, found)
