"""Keyed deduplication that keeps one ordered winner per key.

The winner of each key group is the minimum of a struct whose leading fields
encode the ordering (each column preceded by its NULL flag, so NULLs sort last).
`min` is a partial aggregate: each map task collapses its copies before the
shuffle, so a key holding a large share of all rows costs one row per task in
the exchange instead of all of them. No window function or sort of a whole
group is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_fields(columns: Sequence[str]) -> list[Column]:
    """(is NULL, value) pairs for an ascending, NULLs-last ordering."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def candidate(order: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct whose minimum is the row smallest by `order`. `candidate_value` reads the columns of
    `order` and `payload` from it; each is held once, because the struct of every row is shuffled."""
    rest = [p for p in payload if p not in order]
    return F.struct(*nulls_last_fields(order), *([F.struct(*rest).alias("row")] if rest else []))


def candidate_value(best: str, order: Sequence[str], name: str) -> Column:
    """A column of the row that the candidate in column `best` stands for."""
    place = f"_v{list(order).index(name)}" if name in order else f"row.{name}"
    return F.col(f"{best}.{place}").alias(name)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """One row per distinct `keys` (NULLs group together): the row smallest by `order`
    among the rows where `where` holds; keys without such a row are dropped.

    Returns the key columns followed by `payload`. `order` may overlap `payload`;
    put enough columns in `order` to make the choice deterministic. Passing the
    condition here rather than filtering first keeps the row test above the
    aggregation, where it runs in parallel with the rest of the map-side work.
    """
    best = candidate(order, payload)
    if where is not None:
        best = F.when(where, best)
    picked = df.groupBy(*keys).agg(F.min(best).alias("_w"))
    if where is not None:
        picked = picked.filter(F.col("_w").isNotNull())
    return picked.select(*keys, *[candidate_value("_w", order, p) for p in payload])
