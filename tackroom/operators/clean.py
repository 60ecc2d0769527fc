"""Cleaning of raw exports into typed, one-row-per-key tables with a quarantine.

Each raw row gets exactly one outcome: it is its key group's winner, or it is
rejected with one reason. Invalid rows take the first rule they fail; a valid
row that loses to another valid row of its key is a 'duplicate'. So, per entity,
rows in = rows out + rows rejected.

Plan shape per entity: a partial+final `min` aggregate
on the key picks winners (hot keys collapse map-side); duplicates are the valid
rows whose row identity is not a winner's, found by an anti-join on that
identity, which is unique and therefore never skewed. A job that needs both stores the
winners first (`Cleaned.stored`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.functions.money import round_half_up
from tackroom.functions.parse import (
    decimal_number,
    iso_date,
    local_timestamp,
    plain_decimal,
    repair_price,
    trim_spaces,
    truncated_int,
)
from tackroom.operators.dedupe import keep_first
from tackroom.sources.entities import ENTITY_COLUMNS, LINEAGE
from tackroom.sources.lake import Scratch

REJECT_REASON = "reject_reason"
DUPLICATE = "duplicate"
ROW_ID = "_row_id"


@dataclass(frozen=True)
class CleaningRule:
    """How one entity is parsed, validated and deduplicated.

    parse: output column name to expression over the raw text columns.
    rejections: (reason, failing condition over parsed columns), first match wins.
    keys: grouping key after parsing; order: winner ordering, NULLs last.
    derive: extra columns computed on the winners.
    """

    entity: str
    parse: Callable[[], list[tuple[str, Column]]]
    rejections: Callable[[], list[tuple[str, Column]]]
    keys: tuple[str, ...]
    order: tuple[str, ...]
    derive: Callable[[], list[tuple[str, Column]]] = lambda: []

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return ENTITY_COLUMNS[self.entity] + LINEAGE

    def output_columns(self) -> list[str]:
        """Clean table columns: parsed business columns, derived columns, then lineage."""
        parsed = [n for n, _ in self.parse() if n not in LINEAGE]
        return parsed + [n for n, _ in self.derive()] + list(LINEAGE)


def _lineage() -> list[tuple[str, Column]]:
    return [(c, F.col(c)) for c in LINEAGE]


PRODUCTS = CleaningRule(
    entity="products",
    parse=lambda: [
        ("sku", trim_spaces("sku")),
        ("category", F.col("category")),
        ("product_line", F.col("product_line")),
        ("title", F.col("title")),
        ("color", F.col("color")),
        ("size", F.col("size")),
        ("msrp", plain_decimal("msrp")),
        ("unit_cost", plain_decimal("unit_cost")),
        *_lineage(),
    ],
    rejections=lambda: [
        ("missing_sku", F.col("sku").isNull()),
        ("bad_msrp", F.coalesce(F.col("msrp") <= 0, F.lit(True))),
    ],
    keys=("sku",),
    order=("category", "product_line", "title", "color", "size", "msrp", "unit_cost") + LINEAGE,
)

ORDERS = CleaningRule(
    entity="orders",
    parse=lambda: [
        ("order_id", F.col("order_id")),
        ("order_ts", local_timestamp("order_ts")),
        ("channel", F.lower(trim_spaces("channel"))),
        ("customer_state", trim_spaces("customer_state")),
        ("ship_country", F.col("ship_country")),
        *_lineage(),
    ],
    rejections=lambda: [
        ("missing_order_id", F.col("order_id").isNull()),
        ("bad_order_ts", F.col("order_ts").isNull()),
    ],
    keys=("order_id",),
    order=("order_ts", "channel", "customer_state", "ship_country") + LINEAGE,
)

ORDER_ITEMS = CleaningRule(
    entity="order_items",
    parse=lambda: [
        ("order_id", F.col("order_id")),
        ("sku", trim_spaces("sku")),
        ("quantity", truncated_int("quantity")),
        ("unit_price", repair_price("unit_price")),
        ("discount_pct", decimal_number("discount_pct", 6, 4)),
        *_lineage(),
    ],
    rejections=lambda: [
        ("missing_sku", F.col("sku").isNull()),
        ("bad_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("bad_price", F.coalesce(F.col("unit_price") <= 0, F.lit(True))),
    ],
    keys=("order_id", "sku", "quantity", "unit_price"),
    order=("discount_pct",) + LINEAGE,
    derive=lambda: [("line_gross", round_half_up(F.col("quantity") * F.col("unit_price"), 2))],
)

INVENTORY = CleaningRule(
    entity="inventory_snapshots",
    parse=lambda: [
        ("snapshot_date", iso_date("snapshot_date")),
        ("sku", trim_spaces("sku")),
        ("on_hand_units", truncated_int("on_hand_units")),
        ("reorder_point", truncated_int("reorder_point")),
        *_lineage(),
    ],
    rejections=lambda: [
        ("bad_date", F.col("snapshot_date").isNull()),
        ("missing_sku", F.col("sku").isNull()),
    ],
    keys=("snapshot_date", "sku"),
    order=("on_hand_units", "reorder_point") + LINEAGE,
)

RULES: dict[str, CleaningRule] = {r.entity: r for r in (PRODUCTS, ORDERS, ORDER_ITEMS, INVENTORY)}


def row_identity(df: DataFrame) -> Column:
    """A value unique to each input row that is the same every time the row is read.

    Raw tables read from files carry it as `_row_id` (the file and the row's position
    in it, see sources.exports.with_row_id); other frames fall back to Spark's
    generated id, which is stable for a deterministic source.
    """
    if ROW_ID in df.columns:
        return F.col(ROW_ID)
    return F.struct(F.lit(0).cast("bigint").alias("file"), F.monotonically_increasing_id().alias("pos"))


@dataclass
class Cleaned:
    """Cleaning result of one entity; every member is a lazy DataFrame."""

    rule: CleaningRule
    tagged: DataFrame
    lasting_ids: bool = False  # row identities are the same whenever the raw table is read

    @property
    def entity(self) -> str:
        return self.rule.entity

    @property
    def valid(self) -> DataFrame:
        return self.tagged.filter(F.col(REJECT_REASON).isNull())

    @cached_property
    def winners(self) -> DataFrame:
        """Clean rows plus the identity of the raw row each one came from."""
        is_valid = F.col(REJECT_REASON).isNull()
        return pick_winners(self.tagged, self.rule, [ROW_ID], where=is_valid).select(*self.rule.output_columns(), ROW_ID)

    @cached_property
    def rows(self) -> DataFrame:
        """The clean table."""
        return self.winners.drop(ROW_ID)

    def stored(self, scratch: Scratch) -> "Cleaned":
        """The same result with the winners written once, for the clean table and the rejects.

        A raw table in files is parsed again for the rejects, which costs less than writing all
        its parsed rows. Those of other frames are written, to keep their identities."""
        kept = self.with_lasting_ids(scratch)
        kept.winners = scratch.store(kept.winners, f"winners-{self.entity}")
        return kept

    def with_lasting_ids(self, scratch: Scratch) -> "Cleaned":
        if self.lasting_ids:
            return Cleaned(self.rule, self.tagged, True)
        return Cleaned(self.rule, scratch.store(self.tagged, f"parsed-{self.entity}"), True)

    @property
    def rejects(self) -> DataFrame:
        """Every raw row not kept, as landed, with its reject_reason."""
        raw = [f"_raw.{c}" for c in self.rule.raw_columns]
        invalid = self.tagged.filter(F.col(REJECT_REASON).isNotNull()).select(*raw, REJECT_REASON)
        # Spark takes the identities for much smaller than they are and would broadcast them.
        duplicates = (
            self.valid.join(self.winners.select(ROW_ID).hint("merge"), ROW_ID, "left_anti")
            .select(*raw, F.lit(DUPLICATE).alias(REJECT_REASON))
        )
        return invalid.unionByName(duplicates)

    @cached_property
    def _tally(self) -> DataFrame:
        """One row of counts, from one scan: rows are counted per key, and each key with a
        valid row has one winner."""
        tests = {"valid_rows": F.col(REJECT_REASON).isNull()}
        tests |= {f"r_{r}": F.col(REJECT_REASON) == r for r, _ in self.rule.rejections()}
        counts = {"rows_in": F.count(F.lit(1))} | {name: F.count_if(test) for name, test in tests.items()}
        per_key = self.tagged.groupBy(*self.rule.keys).agg(*[c.alias(name) for name, c in counts.items()])
        return per_key.agg(
            *[F.coalesce(F.sum(name), F.lit(0).cast("bigint")).alias(name) for name in counts],
            F.count_if(F.col("valid_rows") > 0).alias("rows_out"),
        )

    def report(self) -> DataFrame:
        """One row: entity, rows_in, rows_out, rows_rejected."""
        return self._tally.select(
            F.lit(self.entity).alias("entity"),
            "rows_in",
            "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_rejected"),
        )

    def reason_counts(self) -> DataFrame:
        """One row per reject reason with at least one row: entity, reject_reason, rejected_rows."""
        reasons = [r for r, _ in self.rule.rejections()]
        pairs = [F.struct(F.lit(r).alias("reason"), F.col(f"r_{r}").alias("n")) for r in reasons]
        pairs.append(
            F.struct(F.lit(DUPLICATE).alias("reason"), (F.col("valid_rows") - F.col("rows_out")).alias("n"))
        )
        return (
            self._tally
            .select(F.explode(F.array(*pairs)).alias("p"))
            .filter(F.col("p.n") > 0)
            .select(
                F.lit(self.entity).alias("entity"),
                F.col("p.reason").alias(REJECT_REASON),
                F.col("p.n").cast("bigint").alias("rejected_rows"),
            )
        )


def pick_winners(
    valid: DataFrame,
    rule: CleaningRule,
    extra: list[str] | None = None,
    keep_raw: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Per key, the valid row smallest by the rule's order, then by the `extra` columns.

    With a unique `extra` column (the row identity) the choice is deterministic.
    Without one, `keep_raw` breaks ties on the raw text and carries the `_raw`
    struct along, so that winners of winners (for example of stream batches) can be
    combined by calling this again with the same result. `where`, when given,
    limits the candidates to the rows where it holds.
    """
    extra = list(extra or [])
    parsed = [n for n, _ in rule.parse()]
    raw_tiebreak = [f"_raw.{c}" for c in rule.raw_columns] if keep_raw else []
    carried = ["_raw"] if keep_raw else []
    payload = [c for c in parsed if c not in rule.keys] + carried + extra
    picked = keep_first(valid, rule.keys, list(rule.order) + raw_tiebreak + extra, payload, where)
    derived = [e.alias(n) for n, e in rule.derive()]
    return picked.select(*parsed, *derived, *carried, *extra)


def tag(raw: DataFrame, rule: CleaningRule) -> DataFrame:
    """Parse a raw entity and give each row its first failing rule, or NULL if valid."""
    parsed = [e.alias(n) for n, e in rule.parse()]
    framed = raw.select(
        F.struct(*[F.col(c) for c in rule.raw_columns]).alias("_raw"),
        row_identity(raw).alias(ROW_ID),
        *parsed,
    )
    reason: Column | None = None
    for name, failing in reversed(rule.rejections()):
        reason = F.when(failing, F.lit(name)).otherwise(reason if reason is not None else F.lit(None))
    return framed.withColumn(REJECT_REASON, reason.cast("string"))


def clean(raw: DataFrame, entity: str) -> Cleaned:
    """Clean one raw entity ('products', 'orders', 'order_items' or 'inventory_snapshots')."""
    rule = RULES[entity]
    return Cleaned(rule, tag(raw, rule), ROW_ID in raw.columns)


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per trimmed sku: the valid row smallest by its descriptive columns."""
    return clean(raw, "products").rows


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per order_id with a parsed time, lower-case channel and trimmed state."""
    return clean(raw, "orders").rows


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per (order_id, sku, quantity, unit_price) with repaired price and line_gross."""
    return clean(raw, "order_items").rows


def clean_inventory(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_date, sku) with integer counts."""
    return clean(raw, "inventory_snapshots").rows
