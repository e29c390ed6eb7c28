"""Text trimming, lenient number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from travel_analytics.config import EXACT_DECIMAL, THRESHOLD_DECIMALS, WHOLE_DOUBLES

# White space trimmed from labels and measures: space, tab, line breaks,
# vertical tab, form feed and the no-break space.
TRIM_CHARS = " \t\n\r\u000b\u000c\u00a0"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces."""
    return F.trim(col_of(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for null or all-white-space text."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def finite_number(c: Column | str) -> Column:
    """Parse trimmed text as a finite double, else null.

    Only plain decimal notation is accepted; `NaN`, `inf`, `12,5`, `1.5d` and
    words give null, as do values that overflow to infinity.
    """
    text = strip_ws(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")
    # The pattern admits no NaN or infinity words; only an overflow is infinite.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _exact(c: Column) -> Column:
    """A double as its shortest decimal text; null from WHOLE_DOUBLES on."""
    return F.when(F.abs(c) < WHOLE_DOUBLES, c).try_cast(EXACT_DECIMAL)


def exact_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of a double column, exact where its values can have a fraction."""
    value = col_of(c)
    small, large = F.sum(_exact(value)), F.sum(F.when(F.abs(value) >= WHOLE_DOUBLES, value))
    if over is not None:
        small, large = small.over(over), large.over(over)
    small = small.cast("double")
    return F.when(large.isNull(), small).otherwise(large + F.coalesce(small, F.lit(0.0)))


def exact_mean(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the mean of a double column, from its exact sum."""
    count = F.count(col_of(c))
    return exact_ratio(exact_sum(c, over), count if over is None else count.over(over))


def exact_ratio(total: Column, count: Column) -> Column:
    """An exact sum divided once by a count."""
    exact = (_exact(total) / F.nullif(count, F.lit(0)).cast("decimal(20,0)")).cast("double")
    return F.coalesce(exact, total / F.nullif(count, F.lit(0)))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a - b, without floating-point noise where the values can have a fraction."""
    a, b = col_of(a), col_of(b)
    return F.coalesce((_exact(a) - _exact(b)).cast("double"), a - b)


def round_even(c: Column | str, digits: int) -> Column:
    """Half-to-even rounding of the decimal text of a value, such as an exact mean."""
    return F.bround(col_of(c), digits).cast("double")


def round_even_double(c: Column | str, digits: int) -> Column:
    """Half-to-even rounding of a double through `rint(x * 10^d) / 10^d`.

    This agrees with Python's `round` on the values a probe produces.
    """
    scale = float(10 ** digits)
    return F.rint(col_of(c) * scale) / scale


def snap(c: Column | str) -> Column:
    """Snap a computed threshold to fixed decimals so float noise cannot flip a comparison."""
    return round_even_double(c, THRESHOLD_DECIMALS)


def shortest_text(c: Column | str, digits: int) -> Column:
    """Format a number rounded to `digits` as decimal text without trailing zeros.

    12.42 -> '12.42', 100.0 -> '100', -900.0 -> '-900'.
    """
    text = col_of(c).cast(f"decimal(38,{digits})").cast("string")
    if digits == 0:
        return text
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
