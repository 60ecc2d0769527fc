"""Column expressions: parsing export text, exact money arithmetic, keys and hashes.

Everything here returns a pyspark Column built from built-in functions, so it runs
inside whole-stage code generation with no Python in the hot path.
"""

from tackroom.functions.parse import (
    trim_spaces,
    plain_decimal,
    repair_price,
    decimal_number,
    truncated_int,
    local_timestamp,
    iso_date,
)
from tackroom.functions.money import round_half_up, div_half_up
from tackroom.functions.keys import decimal_text, order_line_key, stable_bucket

__all__ = [
    "trim_spaces",
    "plain_decimal",
    "repair_price",
    "decimal_number",
    "truncated_int",
    "local_timestamp",
    "iso_date",
    "round_half_up",
    "div_half_up",
    "decimal_text",
    "order_line_key",
    "stable_bucket",
]
