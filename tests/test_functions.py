from decimal import Decimal

from pyspark.sql import functions as F

from tackroom.functions import (
    decimal_text,
    div_half_up,
    iso_date,
    local_timestamp,
    order_line_key,
    plain_decimal,
    repair_price,
    stable_bucket,
    truncated_int,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_repair_price(spark):
    cases = {"$12.30": Decimal("12.3"), "$1,299.00": Decimal("1299"), "-5.00": Decimal("5"),
             "12,50": Decimal("1250"), "1.0E7": Decimal("1.07"), "free": None, "1.2.3": None, "": None}
    for text, expected in cases.items():
        assert one(spark, repair_price(F.lit(text))) == expected, text


def test_plain_decimal_rejects_decorated_text(spark):
    assert one(spark, plain_decimal(F.lit("41.99"))) == Decimal("41.99")
    assert one(spark, plain_decimal(F.lit("-1.00"))) == Decimal("-1")
    for text in ["$41.99", "N/A", "-", "", " 41.99"]:
        assert one(spark, plain_decimal(F.lit(text))) is None, text


def test_truncated_int(spark):
    assert one(spark, truncated_int(F.lit("2.0"))) == 2
    assert one(spark, truncated_int(F.lit("2.7"))) == 2
    assert one(spark, truncated_int(F.lit("-1"))) == -1
    assert one(spark, truncated_int(F.lit("two"))) is None


def test_local_timestamp_and_date(spark):
    assert str(one(spark, local_timestamp(F.lit("2025-03-01T10:00:00")))) == "2025-03-01 10:00:00"
    assert str(one(spark, local_timestamp(F.lit("2025-03-09 02:30:00")))) == "2025-03-09 02:30:00"
    for junk in ["2025-02-31 10:00:00", "not available", "", "00/00/0000", "2025-03-01 24:00:00"]:
        assert one(spark, local_timestamp(F.lit(junk))) is None, junk
    assert str(one(spark, iso_date(F.lit("2025-03-02")))) == "2025-03-02"
    assert one(spark, iso_date(F.lit("2025/03/02"))) is None


def test_div_half_up_is_exact(spark):
    rows = spark.createDataFrame([(87, 116), (1, 8), (-1, 8), (5, 0), (1, 3), (2, 3)], "n long, d long")
    got = rows.select(div_half_up(F.col("n") * 28, F.col("d"), 1).alias("c")).collect()
    assert [r.c for r in got] == [Decimal("21.0"), Decimal("3.5"), Decimal("-3.5"), None, Decimal("9.3"), Decimal("18.7")]


def test_keys(spark):
    assert one(spark, decimal_text(F.lit("40.0000").cast("decimal(18,4)"))) == "40.0"
    assert one(spark, decimal_text(F.lit("28.0300").cast("decimal(18,4)"))) == "28.03"
    import hashlib
    key = one(spark, order_line_key(F.lit("o1"), F.lit("A"), F.lit(2), F.lit("40").cast("decimal(18,4)")))
    assert key == hashlib.md5(b"o1|A|2|40.0").hexdigest()
    assert one(spark, order_line_key(F.lit("o1"), F.lit(None).cast("string"), F.lit(2), F.lit(1).cast("decimal(18,4)"))) is None
    b = one(spark, stable_bucket(F.lit("x"), F.lit("y")))
    assert 0 <= b < 10000 and b == one(spark, stable_bucket(F.lit("x"), F.lit("y")))


def test_parsing_ignores_session_time_zone(spark):
    from tackroom.functions.parse import utc_date_of_iso_instant

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on that day; a time without zone keeps it.
        assert str(one(spark, local_timestamp(F.lit("2025-03-09 02:30:00")))) == "2025-03-09 02:30:00"
        # 03:00 UTC is still the previous evening in New York; the export date is the UTC one.
        assert str(one(spark, utc_date_of_iso_instant(F.lit("2025-03-02T03:00:00+00:00")))) == "2025-03-02"
        assert str(one(spark, utc_date_of_iso_instant(F.lit("2025-03-02T01:00:00+05:00")))) == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _repair_by_hand(text):
    """Plain-Python price repair: keep digits and dots, then read a decimal if it is one."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", kept) or kept in ("", "."):
        return None
    try:
        return Decimal(kept).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def test_repair_price_matches_plain_python(spark):
    from hypothesis import given, settings, strategies as st

    texts = st.lists(st.text(alphabet="0123456789.$,-a ", min_size=0, max_size=9), min_size=1, max_size=40)

    @settings(max_examples=10, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r.v for r in df.select(repair_price("t").alias("v")).collect()]
        assert got == [_repair_by_hand(t) for t in batch]

    check()


def test_div_half_up_matches_python_decimal(spark):
    from decimal import ROUND_HALF_UP, localcontext

    from hypothesis import given, settings, strategies as st

    amounts = st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False)
    pairs = st.lists(st.tuples(amounts, amounts), min_size=1, max_size=30)

    def by_hand(n, d, places):
        if d == 0:
            return None
        with localcontext() as ctx:
            ctx.prec = 60
            return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)

    @settings(max_examples=10, deadline=None)
    @given(pairs, st.sampled_from([0, 1, 3]))
    def check(batch, places):
        df = spark.createDataFrame(batch, "n decimal(18,2), d decimal(18,2)")
        got = [r.q for r in df.select(div_half_up(F.col("n"), F.col("d"), places).alias("q")).collect()]
        assert got == [by_hand(n, d, places) for n, d in batch]

    check()
