"""Numeric expressions: price parsing, exact rounding, and ratios that are null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def parse_finite_number(text: Column) -> Column:
    """Parse `text` as a double, ignoring surrounding spaces; null for commas, NaN or infinity."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_price(text: Column) -> Column:
    """Parse a quoted price as a double; null for placeholders such as '0.0', '-' or '1,204.50'."""
    price = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN) & (price > 0), price)


def round_to_four_places(value: Column) -> Column:
    """Round `value` half-to-even to four decimal places, based on its exact binary value.

    Spark's built-in rounding uses the shortest decimal representation instead, which changes the
    last digit for about a quarter of all means of two four-decimal scores.
    """
    scaled = value * 1e4
    # Floating-point error can make the product look like an exact tie. Split `value` into high
    # and low parts that each scale exactly to find which side of the tie the true product is on.
    high_part = value.cast("float").cast("double")
    error_sign = F.signum((high_part * 1e4 - scaled) + (value - high_part) * 1e4)
    tie_adjustment = F.when(F.abs(scaled % 1) == 0.5, error_sign / 4).otherwise(0)
    return F.when(F.abs(value) < 1e11, F.rint(scaled + tie_adjustment) / 1e4).otherwise(
        F.bround(value, 4)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity. Exact for any bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def linear_regression(y: str, x: str) -> Column:
    """Aggregate to the `slope`, `intercept` and `r_squared` of a least-squares fit of `y` on `x`.

    All fields are null when `x` is constant. `r_squared` is also null when `y` is constant.
    """
    covariance = F.covar_pop(x, y)
    slope = F.when(F.min(x) < F.max(x), F.try_divide(covariance, F.var_pop(x)))
    r_squared = F.when(
        F.min(y) < F.max(y), F.try_divide(slope * covariance, F.var_pop(y))
    )
    return F.struct(
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        r_squared.alias("r_squared"),
    )
