"""Surrogate keys, number-to-text rendering and stable hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(c: Column) -> Column:
    """Render a decimal without trailing zeros but with at least one fractional digit.

    40.0000 is '40.0', 38.5000 is '38.5', 28.0300 is '28.03'. This is how a
    floating-point price prints, so keys stay stable across engines.
    """
    return F.regexp_replace(c.cast("string"), r"(\.[0-9]+?)0*$", "$1")


def plain_number_text(c: Column) -> Column:
    """Render a decimal without trailing fraction zeros: -3.00 is '-3', 0.1250 is '0.125'."""
    return F.regexp_replace(decimal_text(c), r"\.0\z", "")


def order_line_key(order_id: Column, sku: Column, quantity: Column, unit_price: Column) -> Column:
    """Lower-case hex MD5 of 'order_id|sku|quantity|unit_price'; NULL if any part is NULL."""
    sep = F.lit("|")
    return F.md5(
        F.concat(order_id, sep, sku, sep, quantity.cast("string"), sep, decimal_text(unit_price))
    )


def stable_bucket(*parts: Column | str, buckets: int = 10000) -> Column:
    """A bucket in [0, buckets) from the first 32 bits of SHA-256 of the parts joined by '|'.

    The same parts always give the same bucket, on any partitioning or engine.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts])
    head = F.substring(F.sha2(text, 256), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
