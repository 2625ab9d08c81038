"""Arithmetic that keeps floating-point error from affecting rounding, thresholds and ties.

Amounts have two decimals, so as whole cents they are exact in a double. A single division of two
such doubles is correctly rounded: 0.3 / 0.1 is exactly 3, and equal fractions give equal doubles.
"""

from ledgerloom.functions.sql import case_when

# Relative tolerance within which two computed doubles are treated as equal.
FLOAT_TOLERANCE = 1e-12


def to_cents(amount: str) -> str:
    """Convert an amount to a whole number of cents, stored as a double."""
    return f"rint(double({amount}) * 100)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide two amounts; null if either is null or the divisor is 0."""
    return f"try_divide({to_cents(dividend)}, {to_cents(divisor)})"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`; null if either is null or `total` is 0."""
    return f"try_divide(100 * {to_cents(part)}, {to_cents(total)})"


def percent_change(value: str, previous: str) -> str:
    """Return the percentage change from `previous`, dividing by its signed value."""
    return percent(f"({value}) - ({previous})", previous)


def mean_amount(amount: str) -> str:
    """Aggregate amounts to their mean, using the exact sum so row order cannot affect the result."""
    return safe_divide(f"sum({amount})", f"count({amount})")


def round_half_up(value: str, decimals: int) -> str:
    """Round a computed double half away from zero, treating 1.00499999999999 as 1.005.

    The multiplier absorbs floating-point error in large values; the inner round does so in small ones.
    """
    return f"round(round(double({value}) * 1.000000000000002D, {decimals + 8}), {decimals})"


def exceeds(value: str, threshold: str) -> str:
    """Check whether `value` exceeds `threshold` by more than the floating-point tolerance."""
    return f"(({value}) - ({threshold}) > {FLOAT_TOLERANCE} * (1 + abs({threshold})))"


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to the range from `low` to `high`, preserving nulls."""
    return case_when(
        {f"{value} < {low}": str(low), f"{value} > {high}": str(high)}, value
    )


def min_max_scale(value: str, low: float, high: float) -> str:
    """Scale the range from `low` to `high` linearly to 0..100, clipping at both ends."""
    return f"((double({clip(value, low, high)}) - ({low})) * 100 / {high - low})"


def cagr_pct(start: str, end: str, years: str) -> str:
    """Return the compound annual growth rate in percent; null unless start > 0, end >= 0 and years > 0."""
    growth = f"100 * (pow(double({end}) / double({start}), 1 / double({years})) - 1)"
    return f"CASE WHEN {start} > 0 AND {end} >= 0 AND {years} > 0 THEN {growth} END"
