"""SQL expressions for compounding and for statistical aggregates that handle constant series exactly.

The floating-point variance of equal values can be a tiny number rather than 0, which would turn an
undefined ratio into a huge one. These expressions detect a constant series by comparing its minimum
and maximum. `over` is an optional window clause that turns an aggregate into a window function.
"""


def varies(x: str, over: str = "") -> str:
    """Check whether the non-null values differ; return null if there are none."""
    return f"(min({x}) {over} < max({x}) {over})"


def stdev(x: str, over: str = "") -> str:
    """Compute the sample standard deviation: exactly 0 for a constant series, null for fewer than two values."""
    return f"""CASE
        WHEN {varies(x, over)} THEN stddev_samp({x}) {over}
        WHEN count({x}) {over} > 1 THEN 0D
    END"""


def slope(y: str, x: str, over: str = "") -> str:
    """Compute the least-squares slope: null if `x` is constant, otherwise exactly 0 if `y` is constant.

    `x` and `y` must be null in the same rows.
    """
    return f"if({varies(x, over)}, if({varies(y, over)}, regr_slope({y}, {x}) {over}, 0D), NULL)"


def correlation(y: str, x: str) -> str:
    """Compute the Pearson correlation; return null if either series is constant.

    `x` and `y` must be null in the same rows.
    """
    ratio = f"try_divide(covar_pop({y}, {x}), stddev_pop({y}) * stddev_pop({x}))"
    return f"if({varies(x)} AND {varies(y)}, {clip(ratio)}, NULL)"


def clip(x: str) -> str:
    """Clip a value to [-1, 1], preserving nulls."""
    return f"if(abs({x}) > 1, signum({x}), {x})"


def compound_rate(growth: str, n: str, periods: int) -> str:
    """Convert `growth` over `n` periods to a compound return per `periods` periods; null if `growth` is negative."""
    return f"if({growth} >= 0, pow({growth}, try_divide({periods}, {n})) - 1, NULL)"


def sorted_quantile(values: str, position: str) -> str:
    """Linearly interpolate a sorted array at a zero-based fractional position; return null if it is empty."""
    lower = f"get({values}, int(floor({position})))"
    upper = f"get({values}, int(ceil({position})))"
    return f"({lower} + (({position}) - floor({position})) * ({upper} - {lower}))"
