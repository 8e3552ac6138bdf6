"""Numeric parsing, and arithmetic that avoids floating-point rounding errors."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    rint,
    translate,
    try_divide,
    try_mod,
    when,
)

from fleetwatt.functions import ColumnLike, as_column

# Decimal type used for sums, differences and threshold comparisons.
EXACT_DECIMAL_TYPE = "decimal(28,10)"
_EXACT_DECIMAL_LIMIT = 1e17


def plain_number(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fractional part. Return null for any other format."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(data_type))


def whole_number(text: ColumnLike, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` digits as a bigint."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def comma_decimal(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a number with a decimal comma, ignoring dots: ``1.234,56`` becomes 1234.56."""
    return plain_number(translate(text, ",.", "."), data_type)


def measured_number(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a measurement such as ``15,873 m``, keeping only its digits and dots."""
    return plain_number(regexp_replace(text, "[^0-9.]+", ""), data_type)


def number_list(text: ColumnLike) -> Column:
    """Parse a comma-separated list as an int array, skipping entries that are not 1 to 9 digits."""
    return regexp_extract_all(text, lit(r"(?<![^,]) *([0-9]{1,9}) *(?![^,])"), 1).cast(
        "array<int>"
    )


def format_plain_decimal(number: ColumnLike) -> Column:
    """Format a double without scientific notation or trailing fractional zeros: ``282``, ``281.5``."""
    return call_function(
        "format_number", as_column(number) + 0.0, lit("0." + "#" * 340)
    )


def concat_numeric_key(*parts: ColumnLike) -> Column:
    """Concatenate the digits of all non-null parts into a bigint.

    Reports use the result as a label. It is not unique, since (1, 23) and (12, 3) collide, so use
    the individual parts as join and grouping keys.
    """
    return concat_ws("", *(as_column(part).cast("string") for part in parts)).try_cast(
        "bigint"
    )


def exact_sum(value: ColumnLike, window: WindowSpec | None = None) -> Column:
    """Sum doubles as decimals, per group or over ``window``. Return 0 if there are no values.

    The sum is independent of row order, and offsetting amounts give exactly 0. Values that would
    overflow the decimal type are summed as doubles rather than dropped.
    """
    value = as_column(value)
    fits_decimal = F.abs(value) < _EXACT_DECIMAL_LIMIT

    def sum_or_zero(column: Column) -> Column:
        total = F.sum(column) if window is None else F.sum(column).over(window)
        return coalesce(total.cast("double"), lit(0.0))

    return sum_or_zero(
        when(fits_decimal, value.cast(EXACT_DECIMAL_TYPE))
    ) + sum_or_zero(when(~fits_decimal, value))


def exact_difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Subtract doubles using decimal arithmetic, so that 0.3 - 0.1 is 0.2."""
    left, right = as_column(left), as_column(right)
    return coalesce(
        (left.try_cast(EXACT_DECIMAL_TYPE) - right.try_cast(EXACT_DECIMAL_TYPE)).cast(
            "double"
        ),
        left - right,
    )


def round_ratio(
    numerator: ColumnLike, denominator: ColumnLike, scale: int = 0
) -> Column:
    """Round a quotient half to even, detecting ties with decimal arithmetic. Return null for a zero divisor."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scaled_numerator = numerator.try_cast(EXACT_DECIMAL_TYPE) * 10**scale
    divisor = denominator.try_cast(EXACT_DECIMAL_TYPE)
    is_tie = F.abs(try_mod(scaled_numerator, divisor)) * 2 == F.abs(divisor)
    quotient = try_divide(
        numerator.cast("double") * 10**scale, denominator.cast("double")
    )
    # Floating-point error can move an exact tie slightly off .5, so snap it back before rounding.
    return rint(when(is_tie, rint(quotient * 2) / 2).otherwise(quotient)) / 10**scale
