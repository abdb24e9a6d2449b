"""Student's t distribution for integer degrees of freedom, which Spark SQL does not provide.

With angle = atan(t / sqrt(dof)), the central probability P(-t <= T <= t) is a finite series in
cos(angle) (Abramowitz and Stegun, formulas 26.7.3 and 26.7.4).
"""

from statistics import NormalDist

_PERFECT_CORRELATION = 1 - 1e-15
_MAX_NEWTON_STEPS = 30
_NEWTON_TOLERANCE = 1e-12


def correlation_p_value(correlation: str, n: str) -> str:
    """Compute the two-sided p-value of a Pearson correlation over `n` pairs; return null if `n` < 3."""
    dof = f"({n} - 2)"
    angle = f"asin(abs({correlation}))"
    p_value = _central_probability_series(
        angle, dof, f"greatest(0D, 1 - {_central_probability(angle, dof)})"
    )
    return f"""CASE
        WHEN {n} < 3 OR {correlation} IS NULL THEN NULL
        WHEN abs({correlation}) >= {_PERFECT_CORRELATION}D THEN 0D
        ELSE {p_value}
    END"""


def critical_value(confidence: float, dof: str) -> str:
    """Compute the two-sided critical t value for a confidence level; return null if `dof` < 1.

    The central probability is concave in the angle and the normal quantile is a lower bound on the
    solution, so Newton's method converges from that initial guess without overshooting.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    dof = f"({dof})"
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    step = f"({confidence}D - {_central_probability('guess.angle', dof)}) / {_central_probability_derivative('guess.angle', dof)}"
    next_guess = _central_probability_series(
        "guess.angle",
        dof,
        f"named_struct('angle', guess.angle + {step}, 'before', guess.angle)",
    )
    return f"""if({dof} >= 1, aggregate(
        sequence(1, {_MAX_NEWTON_STEPS}),
        named_struct('angle', atan2({z_critical}D, sqrt({dof})), 'before', -1D),
        (guess, _) -> if(guess.angle - guess.before < {_NEWTON_TOLERANCE}, guess, {next_guess}),
        guess -> sqrt({dof}) * tan(guess.angle)
    ), NULL)"""


def _central_probability_series(angle: str, dof: str, result_expr: str) -> str:
    """Sum the series, then evaluate `result_expr` with `series.total` (the sum) and `series.term` (the next term)."""
    parity = f"({dof} % 2)"
    return f"""aggregate(
        if({dof} < 2, array(), sequence(2 + {parity}, greatest({dof}, 3), 2)),
        named_struct('total', 0D, 'term', 1D, 'cos2', pow(cos({angle}), 2)),
        (series, k) -> named_struct(
            'total', series.total + series.term,
            'term', series.term * series.cos2 * (k - 1) / k,
            'cos2', series.cos2),
        series -> {result_expr})"""


def _central_probability(angle: str, dof: str) -> str:
    sine_sum = f"series.total * sin({angle})"
    return f"if({dof} % 2 = 0, {sine_sum}, 2 / pi() * ({angle} + {sine_sum} * cos({angle})))"


def _central_probability_derivative(angle: str, dof: str) -> str:
    return f"({dof} * series.term * if({dof} % 2 = 0, 1 / cos({angle}), 2 / pi()))"
