"""Data-quality checks, declared as data and evaluated together.

A `Check` names a table, a rule and what the rule needs. `evaluate` counts the
violations of any number of checks; zero passes. Rules that look at single rows are
counted in one aggregate per table, so a table is scanned once for all of them. Rules
about keys count per key value first and join only distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.operators.audits import orphan_count

ERROR = "error"
WARN = "warn"
CHECK_ORDER = "check_order"


@dataclass(frozen=True)
class Check:
    """One check of `table`.

    rule         column(s)   bound                        a violation is
    not_null     one         -                            a row with NULL
    positive     one         -                            a row that is zero, negative or NULL
    range        one         (low, high), inclusive       a row outside; NULL passes
    in_set       one         values or (table, column)    a row with another value; NULL passes
    parent       one         (table, column)              a row whose value has no parent; so is NULL
    unique       any number  -                            a key held by several rows; NULL is a key
    min_rows     -           number of rows               a table with fewer
    none_where   -           SQL condition                a row for which it holds
    sql          -           query returning `violations` what the query counts

    With `skip_nulls`, NULL keys are exempt from parent and unique. Range checks warn
    unless told otherwise; all others are errors.
    """

    table: str
    rule: str
    columns: str | tuple[str, ...] = ()
    bound: object = None
    severity: str | None = None
    name: str | None = None
    detail: str = ""
    skip_nulls: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.columns,) if isinstance(self.columns, str) else tuple(self.columns)

    @property
    def level(self) -> str:
        return self.severity or (WARN if self.rule == "range" else ERROR)

    @property
    def label(self) -> str:
        if self.name:
            return self.name
        what = f"{self.table}.{self.keys[0]}" if self.keys else self.table
        return {
            "not_null": lambda: f"{what} not null",
            "positive": lambda: f"{what} > 0",
            "range": lambda: f"{what} in [{self.bound[0]}, {self.bound[1]}]",
            "in_set": lambda: f"{what} in set",
            "parent": lambda: f"{what} -> {'.'.join(self.bound)}",
            "unique": lambda: f"{self.table} unique on ({', '.join(self.keys)})",
            "min_rows": lambda: f"{self.table} row count >= {self.bound}",
        }.get(self.rule, lambda: f"{self.table}: {self.bound}")()


def is_lookup(check: Check) -> bool:
    """Whether a check compares values with those of another table."""
    return check.rule == "parent" or (check.rule == "in_set" and isinstance(check.bound, tuple))


def wrong_row(check: Check) -> Column | None:
    """The condition under which a single row violates a check; None for rules about more than one row."""
    value = F.col(check.keys[0]) if check.keys else None
    if check.rule == "not_null":
        return value.isNull()
    if check.rule == "positive":
        return value.isNull() | (value <= 0)
    if check.rule == "range":
        return (value < F.lit(check.bound[0])) | (value > F.lit(check.bound[1]))
    if check.rule == "in_set" and not is_lookup(check):
        return ~value.isin(list(check.bound))
    if check.rule == "none_where":
        return F.expr(check.bound)
    return None


def _row_count(check: Check) -> Column | None:
    """The aggregate that counts a check's violations in one scan; None if it takes more."""
    if check.rule == "min_rows":
        return F.when(F.count(F.lit(1)) < check.bound, 1).otherwise(0)
    wrong = wrong_row(check)
    return None if wrong is None else F.count_if(wrong)


def repeated_keys(df: DataFrame, columns: Iterable[str], skip_nulls: bool = False) -> DataFrame:
    """One row, `violations`: how many keys more than one row holds."""
    keys = df.select(*columns)
    counts = (keys.dropna() if skip_nulls else keys).groupBy(*keys.columns).count()
    return counts.agg(F.count_if(F.col("count") > 1).alias("violations"))


def _key_count(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row, `violations`, for a check that compares rows with each other or with a table."""
    if is_lookup(check):
        parent, column = check.bound
        exempt = check.skip_nulls or check.rule == "in_set"
        return orphan_count(tables[check.table], check.keys[0], tables[parent], column, exempt)
    if check.rule == "unique":
        return repeated_keys(tables[check.table], check.keys, check.skip_nulls)
    if check.rule == "sql":
        return next(iter(tables.values())).sparkSession.sql(check.bound)
    raise ValueError(f"unknown rule {check.rule!r}")


def evaluate(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check, in order: expectation, success, violations, severity, detail and
    check_order. No check stops another."""
    together: dict[str, list[Column]] = {}
    results = []
    for place, check in enumerate(checks):
        count = _row_count(check)
        described = lambda n: F.struct(
            F.lit(place).alias(CHECK_ORDER), F.lit(check.label).alias("expectation"), n.cast("bigint").alias("violations"),
            F.lit(check.level).alias("severity"), F.lit(check.detail).alias("detail"),
        )
        if count is None:
            results.append(_key_count(check, tables).select(F.inline(F.array(described(F.col("violations"))))))
        else:
            together.setdefault(check.table, []).append(described(count))
    for table, counts in together.items():
        results.append(tables[table].agg(F.array(*counts).alias("checks")).select(F.inline("checks")))
    if not results:
        raise ValueError("there are no checks to evaluate")
    passed = (F.col("violations") == 0).alias("success")
    return reduce(DataFrame.unionByName, results).orderBy(CHECK_ORDER).select(
        "expectation", passed, "violations", "severity", "detail", CHECK_ORDER
    )
