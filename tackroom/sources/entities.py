"""The four exported entities and their canonical columns."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

LINEAGE = ("_extracted_at", "_source")

# Canonical export columns per entity, in export order.
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("sku", "category", "product_line", "title", "color", "size", "msrp", "unit_cost"),
    "orders": ("order_id", "order_ts", "channel", "customer_state", "ship_country"),
    "order_items": ("order_id", "sku", "quantity", "unit_price", "discount_pct"),
    "inventory_snapshots": ("snapshot_date", "sku", "on_hand_units", "reorder_point"),
}

# Name of each entity's landed raw table.
RAW_TABLE = {
    "products": "products",
    "orders": "order_headers",
    "order_items": "order_items",
    "inventory_snapshots": "inventory_snapshots",
}

ENTITIES = tuple(ENTITY_COLUMNS)


def raw_schema(entity: str, lineage: bool = True) -> StructType:
    """All-text schema of a raw entity, optionally with the two lineage columns."""
    names = ENTITY_COLUMNS[entity] + (LINEAGE if lineage else ())
    return StructType([StructField(n, StringType(), True) for n in names])
