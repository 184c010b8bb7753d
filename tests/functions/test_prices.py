import math
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebook.functions.prices import to_decimal_string, ratio_sort_key, round_price


def round_with_spark(spark, numbers):
    df = spark.createDataFrame(pa.table({"number": pa.array(numbers, pa.float64())}))
    return [row[0] for row in df.select(round_price("number")).collect()]


def reference_round(number):
    if not math.isfinite(number):
        return None
    with localcontext(prec=400):
        price = Decimal(f"{number:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP)
    return price if abs(price) < 10**16 else None


def test_prices_round_as_decimals_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        0.285: "0.29",
        -0.125: "-0.13",
        1.0049999999999997: "1.01",
        1.00499999999999: "1.00",
        187.14999389648438: "187.15",
        0.0049: "0.00",
        123456789012345.67: "123456789012346.00",
    }
    assert round_with_spark(spark, list(cases)) == list(map(Decimal, cases.values()))


def test_invalid_prices_become_null(spark):
    assert set(
        round_with_spark(spark, [None, math.nan, math.inf, -math.inf, 1e16, -1e300])
    ) == {None}


def test_rounding_matches_reference_near_half_cent(spark):
    midpoints = [
        digits * 10**power + 0.005 for digits in (0, 1, 4, 9.99) for power in range(12)
    ]
    numbers = [
        sign * (midpoint + step * math.ulp(midpoint))
        for midpoint in midpoints
        for step in range(-100, 5)
        for sign in (1, -1)
    ]
    assert round_with_spark(spark, numbers) == list(map(reference_round, numbers))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats() | st.floats(-1000, 1000), min_size=50, max_size=200))
def test_rounding_matches_reference_for_arbitrary_floats(spark, numbers):
    assert round_with_spark(spark, numbers) == list(map(reference_round, numbers))


def test_ratio_sort_key_is_exact_beyond_float_precision(spark):
    max_cents = 10**11
    pairs = [
        (max_cents, max_cents - 1),
        (max_cents - 1, max_cents - 2),
        (max_cents - 2, max_cents - 3),
        (1, 3),
        (7, 21),
        (max_cents, 1),
    ]
    df = spark.createDataFrame(pairs, "cents long, base long")
    rank_col = F.dense_rank().over(Window.orderBy(ratio_sort_key(df.cents, df.base)))
    ratios = sorted({Fraction(*pair) for pair in pairs})
    for cents, base, rank in df.withColumn("place", rank_col).collect():
        assert ratios[rank - 1] == Fraction(cents, base)


def test_numbers_are_formatted_without_scientific_notation(spark):
    numbers = (0.0002, 12.5, 123456789.25, 0.0)
    formatted = (
        spark.range(1)
        .select(*(to_decimal_string(F.lit(number)) for number in numbers))
        .first()
    )
    assert tuple(formatted) == ("0.0002", "12.5", "123456789.25", "0.0")
