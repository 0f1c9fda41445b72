"""Ratios, rounding and order statistics that return null instead of errors or NaN."""

from shelfpulse.functions.sql import double

MONEY_DIGITS = 6
RATIO_DIGITS = 9
EPSILON = 1e-9


def relative_change(current: str, previous: str) -> str:
    """Return the change relative to ``abs(previous)``, or null if ``previous`` is null or zero."""
    return f"try_divide(({current}) - ({previous}), abs({previous}))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return f"try_divide(100D * ({part}), {total})"


def snap_to_zero(value: str) -> str:
    """Set values within ``EPSILON`` of zero to zero, removing floating-point summation error."""
    return f"if(abs({value}) <= {double(EPSILON)}, 0D, {value})"


def round_half_up(value: str, digits: int) -> str:
    """Round half away from zero, avoiding the per-value BigDecimal allocation of ``round``."""
    scale = 10**digits
    scaled = f"bigint(({value}) * {double(scale)} + signum({value}) * 0.5D)"
    return f"if(abs({value}) < {double(2**52 / scale)}, {scaled} / {double(scale)}, {value})"


def money_sum(amount: str) -> str:
    """Sum and round amounts so that a sale and its return cancel exactly before any division."""
    return round_half_up(f"sum({amount})", MONEY_DIGITS)


def sample_stddev(value: str) -> str:
    """Aggregate to the sample standard deviation; null if constant or fewer than three values."""
    return f"if(count({value}) >= 3 AND min({value}) < max({value}), stddev_samp({value}), NULL)"


def z_score(value: str, mean: str, stddev: str) -> str:
    return f"try_divide({value} - {mean}, {stddev})"


def exceeds_threshold(score: str, threshold: float) -> str:
    """Check whether ``abs(score)`` exceeds ``threshold`` at nine decimal places; false for null."""
    return f"coalesce(abs({score}) >= {double(threshold + EPSILON / 2)}, false)"


def percentile_ranks(count: str, percentile: object) -> tuple[str, str]:
    """Return the 0-based indices of the sorted values that bound an integer ``percentile``.

    Integer arithmetic avoids the floating-point error of expressions like ``0.1 * (n - 1)``.
    """
    scaled_rank = f"({percentile} * ({count} - 1L))"
    return f"({scaled_rank} DIV 100)", f"(({scaled_rank} + 99) DIV 100)"


def interpolate(lower: str, upper: str, count: str, percentile: object) -> str:
    """Linearly interpolate between the values at the indices from ``percentile_ranks``."""
    return f"({lower} + ({percentile} * ({count} - 1L)) % 100 / 100D * ({upper} - {lower}))"


def exact_percentile(values: str, percentile: int) -> str:
    """Return the exact percentile of a sorted array, or null if it is empty."""
    count = f"size({values})"
    lower, upper = (
        f"get({values}, int({rank}))" for rank in percentile_ranks(count, percentile)
    )
    return interpolate(lower, upper, count, percentile)
