"""Parsing of export text into typed values.

Exports deliver every value as text. These helpers never raise on bad input:
anything that does not parse becomes NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional sign, digits, optional fraction: the only accepted plain-number text.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# 'yyyy-MM-dd HH:mm:ss', with a space or a 'T' between date and time.
LOCAL_TIMESTAMP_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces at both ends; other whitespace is kept."""
    return F.trim(_col(c), F.lit(" "))


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Read text that is exactly a plain decimal number; anything else is NULL.

    '41.99' and '-1.00' parse; '$41.99', 'N/A', '-', '' and ' 41.99' do not.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(DecimalType(precision, scale)))


def decimal_number(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Read text as a decimal number, NULL when it is not one."""
    return _col(c).try_cast(DecimalType(precision, scale))


def repair_price(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Delete every character other than digits and '.', then read as a decimal.

    '$28.03' is 28.03, '-28.03' is 28.03 and '28,03' is 2803; 'free' and '1.2.3'
    are NULL. Signs, thousands separators and exponents are lost by design.
    """
    return decimal_number(F.regexp_replace(_col(c), r"[^0-9.]", ""), precision, scale)


def truncated_int(c: Column | str) -> Column:
    """Read text as a decimal number and truncate it toward zero to an INT."""
    return decimal_number(c, 38, 10).try_cast("int")


def local_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (or with 'T') as a time without zone.

    Impossible dates such as '2025-02-31 10:00:00' and any other text give NULL.
    No session time zone is involved, so daylight-saving gaps cannot shift a value.
    """
    c = _col(c)

    # Once the layout is checked, every part sits at a fixed position.
    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(LOCAL_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def iso_date(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' only; other layouts such as '2025/03/02' give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date_of_iso_instant(c: Column | str) -> Column:
    """UTC calendar date of ISO-8601 text with an offset, like '2025-03-02T06:14:00+00:00'."""
    ts = F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    # Whole days since the epoch of the instant, so the session time zone plays no part.
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
