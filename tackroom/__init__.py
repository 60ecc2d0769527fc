"""Spark-native analytics for a multi-channel retail seller.

The library lands product, order and inventory exports, cleans them into typed
tables while keeping every rejected row with a reason, builds a star schema with
per-line fees, costs and margins, computes channel profitability, SKU sales
velocity and stockout risk, and runs data-quality checks that decide whether a
refresh is published.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

from tackroom.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
