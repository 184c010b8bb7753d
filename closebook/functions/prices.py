"""Exact price conversion and arithmetic.

A float is converted to a price by rounding to 15 significant digits, which removes floating-point
noise, and then to cents, half away from zero. So 1.005 and 1.0049999999999997 both give 1.01.
Price arithmetic uses integer cents, so sums and comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebook.schemas import PRICE

# Valid range for analytics: prices must round to at least a cent and not be implausibly large.
MIN_PRICE = 0.005
MAX_PRICE = 1e9

# Models and similarity measures clip daily returns to this limit so bad quotes cannot dominate.
RETURN_LIMIT = 0.2

_FIFTEEN_DIGIT_FORMAT = "0.00000000000000E0"


def to_cents(column: str) -> Column:
    """Convert a float column to integer cents; null for NaN, infinity and price overflow.

    Formatting to 15 digits is slow, and matters only if it rounds a value up to a half cent. That
    always happens within a relative distance of 5e-16 and never beyond 5e-15. So the value is
    rounded with a smaller and a larger epsilon, and formatted only if the two results differ.
    """
    lower = f"rint({column} * 100.00000000000003D)"
    upper = f"rint({column} * 100.000000000001D)"
    formatted = f"try_cast(format_number({column}, '{_FIFTEEN_DIGIT_FORMAT}') AS {PRICE.simpleString()})"
    use_fast_path = f"abs({column}) < {MAX_PRICE}D AND {lower} = {upper}"
    return F.expr(f"if({use_fast_path}, bigint({lower}), bigint({formatted} * 100))")


def price_cents(price: Column) -> Column:
    """Convert a decimal price to integer cents."""
    return (price * 100).cast("long")


def from_cents(cents: Column, as_type: DecimalType = PRICE) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.expr("0.01")).cast(as_type.simpleString())


def round_price(column: str) -> Column:
    """Round a float column to a decimal price."""
    return from_cents(to_cents(column))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinity. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def are_valid_prices(*columns: str) -> Column:
    """Check that all the price columns are between `MIN_PRICE` and `MAX_PRICE` inclusive."""
    conditions = (
        f"{column} BETWEEN {MIN_PRICE}D AND {MAX_PRICE}D" for column in columns
    )
    return F.expr(" AND ".join(conditions))


def relative_change(current: Column, previous: Column) -> Column:
    return current / previous - 1


def clip_return(change: Column) -> Column:
    """Clip a return to plus or minus `RETURN_LIMIT`, preserving nulls."""
    return F.when(
        F.abs(change) > RETURN_LIMIT, F.signum(change) * RETURN_LIMIT
    ).otherwise(change)


def ratio_sort_key(cents: Column, base_cents: Column) -> Column:
    """Build a sort key for the ratio of two valid prices that preserves exact order and ties.

    Distinct ratios can differ by as little as 1e-22, which a float cannot resolve. An integer holds
    the first seven decimals, and a float is precise enough for the rest. `cents` may be negated.
    """
    scaled = cents * 10**7
    return F.struct(
        F.call_function("div", scaled, base_cents), scaled % base_cents / base_cents
    )


def to_decimal_string(number: Column) -> Column:
    """Format a finite float in decimal notation. A cast uses an exponent outside 0.001 to 1e7."""
    formatted = F.call_function("format_number", number, F.lit("0.0" + "#" * 29))
    return F.when(F.abs(number).between(0.001, 1e6), number.cast("string")).otherwise(
        formatted
    )
