"""DuckDB queries for the return and risk reports."""

from tickerloom.plans.market_sql import (
    BENCHMARKED_PANEL_SQL,
    RETURN_PANEL_SQL,
    with_ctes,
)


def build_annualized_return_sql(ret: str, periods: int = 12) -> str:
    """Build an aggregate expression for the compound return per `periods` months."""
    return f"CASE WHEN product(1 + {ret}) >= 0 THEN pow(product(1 + {ret}), {periods} / count({ret})) - 1 END"


def build_slope_sql(condition: str = "true") -> str:
    """Build an aggregate expression for the regression slope of `a` on `b` over rows matching `condition`."""
    filter_clause = f"FILTER ({condition})"
    return f"""CASE WHEN count(DISTINCT b) {filter_clause} < 2 THEN NULL WHEN count(DISTINCT a) {filter_clause} < 2 THEN 0
        ELSE regr_slope(a, b) {filter_clause} END"""


def _build_t_probability_sql(angle: str, dof: str) -> str:
    """Build an expression for P(|t| < sqrt(dof) * tan(angle)) under Student's t-distribution, using Simpson's rule."""
    return f"""2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {angle} / 3000 * list_sum(
        [if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * pow(cos({angle} * i / 1000), {dof} - 1) FOR i IN range(1001)])"""


_MOMENTS = f"""
SELECT symbol, count(ret) AS n, count(*) - count(ret) AS nas, quantile_cont(ret, [0, 0.25, 0.5, 0.75, 1]) AS q,
    avg(ret) AS mean, {build_annualized_return_sql("ret", 1)} AS geometric_mean, stddev_samp(ret) AS stdev,
    CASE WHEN min(ret) < max(ret) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS g1,
    CASE WHEN min(ret) < max(ret) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS g2
FROM (SELECT *, ret - avg(ret) OVER (PARTITION BY symbol) AS d FROM ({RETURN_PANEL_SQL})) GROUP BY symbol
"""

RETURN_STATS = with_ctes(
    """
    SELECT symbol, n AS observations, nas, q[1] AS minimum, q[2] AS q1, q[3] AS median, mean AS arithmetic_mean,
        geometric_mean, q[4] AS q3, q[5] AS maximum, stdev / sqrt(n) AS se_mean, mean - t * se_mean AS lcl_mean,
        mean + t * se_mean AS ucl_mean, stdev ** 2 AS variance, stdev, g1 AS skewness, g2 AS kurtosis
    FROM moments LEFT JOIN critical USING (n)
    """,
    moments=_MOMENTS,
    critical=f"""
    WITH RECURSIVE bisection(n, angle, width) AS (
        SELECT DISTINCT n, pi() / 4, pi() / 8 FROM moments WHERE n > 1
        UNION ALL SELECT n, angle + if({_build_t_probability_sql("angle", "(n - 1)")} < 0.95, width, -width), width / 2
        FROM bisection WHERE width > 1e-15
    )
    SELECT n, sqrt(n - 1) * tan(arg_min(angle, width)) AS t FROM bisection GROUP BY n
    """,
)

RETURN_DISTRIBUTION = f"""
SELECT symbol, stdev, g1 AS skewness, g2 + 3 AS kurtosis, g2 AS excess_kurtosis,
    CASE WHEN n >= 3 THEN g1 * n * n / (n - 1) / (n - 2) END AS sample_skewness,
    CASE WHEN n >= 4 THEN ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3) END AS sample_excess_kurtosis
FROM ({_MOMENTS})
"""

ANNUALIZED_RETURNS = f"""
SELECT symbol, count(ret) AS n, product(1 + ret) - 1 AS cumulative_return, {build_annualized_return_sql("ret")} AS annualized_return,
    sqrt(12) * stddev_samp(ret) AS annualized_stdev,
    annualized_return / nullif(annualized_stdev, 0) AS annualized_sharpe
FROM ({RETURN_PANEL_SQL}) GROUP BY symbol
"""

PAIRED_RETURNS = f"""
SELECT symbol, trade_date, CASE WHEN benchmark_ret IS NOT NULL THEN ret END AS a,
    CASE WHEN ret IS NOT NULL THEN benchmark_ret END AS b
FROM ({BENCHMARKED_PANEL_SQL})
"""

CAPM = f"""
SELECT symbol, n, alpha, beta, beta_bull, beta_bear, rho * rho AS r_squared, (1 + alpha) ** 12 - 1 AS annualized_alpha,
    rho AS correlation, CASE WHEN n >= 3 THEN 1 - {_build_t_probability_sql("angle", "(n - 2)")} END AS correlation_p_value,
    tracking_error, own - market AS active_premium, (own - market) / nullif(tracking_error, 0) AS information_ratio,
    own / nullif(beta, 0) AS treynor_ratio
FROM (
    SELECT symbol, count(a) AS n, {build_slope_sql()} AS beta, avg(a) - beta * avg(b) AS alpha,
        {build_slope_sql("b > 0")} AS beta_bull, {build_slope_sql("b < 0")} AS beta_bear,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho,
        asin(if(abs(rho) > 1, 1, abs(rho))) AS angle,
        sqrt(12) * stddev_samp(a - b) AS tracking_error, {build_annualized_return_sql("a")} AS own, {build_annualized_return_sql("b")} AS market
    FROM ({PAIRED_RETURNS}) GROUP BY symbol
)
"""

PERFORMANCE_REPORT = f"""
SELECT symbol, symbol = 'SP500TR' AS is_benchmark, m.n AS observations, nas, q[3] AS median, mean AS arithmetic_mean,
    geometric_mean, stdev, g1 AS skewness, g2 AS excess_kurtosis, annualized_return, annualized_stdev,
    annualized_sharpe, cumulative_return, alpha, beta, r_squared, tracking_error, information_ratio, treynor_ratio
FROM ({_MOMENTS}) m JOIN ({ANNUALIZED_RETURNS}) USING (symbol) JOIN ({CAPM}) USING (symbol)
"""

BENCHMARK_ALIGNED_RETURNS = f"""
SELECT *, ret - benchmark_ret AS active_ret FROM ({BENCHMARKED_PANEL_SQL}) WHERE symbol <> 'SP500TR'
"""

_WEALTH = f"SELECT *, product(1 + ret) OVER (PARTITION BY symbol ORDER BY trade_date) AS wealth FROM ({RETURN_PANEL_SQL})"

CUMULATIVE_RETURN_SERIES = f"""
SELECT symbol, trade_date, wealth - 1 AS cumulative_return,
    max(wealth - 1) FILTER (symbol = 'SP500TR') OVER (PARTITION BY trade_date) AS benchmark_cumulative_return
FROM ({_WEALTH})
"""

DRAWDOWN_SERIES = f"""
SELECT symbol, trade_date, wealth,
    CASE WHEN wealth IS NOT NULL
        THEN max(greatest(wealth, 1)) OVER (PARTITION BY symbol ORDER BY trade_date) END AS peak,
    wealth / peak - 1 AS drawdown
FROM ({_WEALTH})
"""

DRAWDOWN_EPISODES = f"""
WITH months AS (
    SELECT *, min(trade_date) FILTER (drawdown >= -1e-9)
        OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS recovery_date
    FROM ({DRAWDOWN_SERIES})
), under_water AS (
    SELECT *, min(drawdown) OVER (PARTITION BY symbol, recovery_date) AS depth FROM months WHERE drawdown < -1e-9
)
SELECT symbol, min(trade_date) AS start_date, min(trade_date) FILTER (drawdown - depth <= 1e-9) AS trough_date,
    recovery_date, count(*) AS n_months, depth
FROM under_water GROUP BY ALL
"""

BOXPLOT_SUMMARY = with_ctes(
    """
    SELECT symbol, n, min(ret) FILTER (NOT is_outlier) AS lower_whisker, lower_hinge,
        median(ret) AS median, upper_hinge,
        max(ret) FILTER (NOT is_outlier) AS upper_whisker, avg(ret) AS mean, count(*) FILTER (is_outlier) AS outliers
    FROM (
        SELECT *, 1.5 * (upper_hinge - lower_hinge) AS reach,
            ret < lower_hinge - reach OR ret > upper_hinge + reach AS is_outlier
        FROM hinged
    ) GROUP BY ALL
    """,
    ranked=f"""
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ret NULLS LAST) AS i,
        count(ret) OVER (PARTITION BY symbol) AS n
    FROM ({RETURN_PANEL_SQL})
    """,
    hinged="""
    SELECT *, avg(ret) FILTER (abs(i - floor((n + 3) / 2) / 2) < 1) OVER (PARTITION BY symbol) AS lower_hinge,
        avg(ret) FILTER (abs(n + 1 - i - floor((n + 3) / 2) / 2) < 1) OVER (PARTITION BY symbol) AS upper_hinge
    FROM ranked
    """,
)

DOWNSIDE_RISK = f"""
SELECT symbol, count(ret) AS n, sqrt(sum(least(ret, 0) ** 2) / nullif(n, 0)) AS downside_deviation,
    avg(ret) / nullif(downside_deviation, 0) AS sortino_ratio, quantile_cont(ret, 0.05) AS value_at_risk,
    list_avg(list(ret ORDER BY ret NULLS LAST)[1:(n + 19) // 20]) AS expected_shortfall, min(drawdown) AS worst_drawdown
FROM ({RETURN_PANEL_SQL}) JOIN ({DRAWDOWN_SERIES}) USING (symbol, trade_date) GROUP BY symbol
"""

CALENDAR_YEAR_RETURNS = f"""
SELECT symbol, year(trade_date)::INT AS calendar_year, count(ret) AS n_months, product(1 + ret) - 1 AS year_return,
    CASE WHEN count(ret + benchmark_ret) = n_months THEN product(1 + benchmark_ret) FILTER (ret IS NOT NULL) - 1 END
        AS benchmark_return,
    year_return - benchmark_return AS excess_return
FROM ({BENCHMARKED_PANEL_SQL}) GROUP BY symbol, calendar_year
"""

NUMBERED_MONTHS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i FROM ({BENCHMARKED_PANEL_SQL})
"""

ROLLING_PERFORMANCE = with_ctes(
    f"""
    SELECT symbol, trade_date, product(1 + a) - 1 AS rolling_return, sqrt(12) * stddev_samp(a) AS rolling_stdev,
        rolling_return / nullif(rolling_stdev, 0) AS rolling_sharpe,
        CASE WHEN count(b) = 12 THEN {build_slope_sql()} END AS rolling_beta
    FROM (
        SELECT e.symbol, e.trade_date, m.ret AS a, m.benchmark_ret AS b
        FROM months e JOIN months m ON m.symbol = e.symbol AND m.i BETWEEN e.i - 11 AND e.i
    ) GROUP BY symbol, trade_date HAVING count(a) = 12
    """,
    months=NUMBERED_MONTHS,
)

CAPTURE_RATIOS = f"""
SELECT symbol,
    count(*) FILTER (b > 0) AS n_up, avg(a) FILTER (b > 0) / avg(b) FILTER (b > 0) AS up_capture,
    count(*) FILTER (b > 0 AND a > b) / nullif(n_up, 0) AS up_win_rate,
    count(*) FILTER (b < 0) AS n_down, avg(a) FILTER (b < 0) / avg(b) FILTER (b < 0) AS down_capture,
    count(*) FILTER (b < 0 AND a > b) / nullif(n_down, 0) AS down_win_rate
FROM ({PAIRED_RETURNS}) GROUP BY symbol
"""

RISK_DECOMPOSITION = with_ctes(
    f"""
    SELECT symbol, count(a) AS n, sqrt(12 * var_samp(a)) AS total_risk,
        abs(beta) * sqrt(12 * var_samp(b)) AS systematic_risk, sqrt(12 * var_samp(a - beta * b)) AS specific_risk
    FROM pairs JOIN (SELECT symbol, {build_slope_sql()} AS beta FROM pairs GROUP BY symbol) USING (symbol) GROUP BY symbol, beta
    """,
    pairs=PAIRED_RETURNS,
)

TRAILING_RETURNS = with_ctes(
    f"""
    SELECT symbol, n_periods, {build_annualized_return_sql("ret")} AS annualized_return, sqrt(12) * stddev_samp(ret) AS annualized_stdev
    FROM months, (VALUES (12), (36), (60)) spans(n_periods) WHERE i > (SELECT max(i) FROM months) - n_periods
    GROUP BY symbol, n_periods HAVING count(ret) = n_periods
    """,
    months=NUMBERED_MONTHS,
)

RETURN_AUTOCORRELATION = with_ctes(
    f"""
    SELECT symbol, n, {", ".join(f"max(rho) FILTER (k = {k}) AS rho_{k}" for k in range(1, 7))},
        CASE WHEN n > 6 AND count(rho) = 6 THEN n * (n + 2) * sum(rho * rho / (n - k)) END AS ljung_box,
        exp(-ljung_box / 2) * (1 + ljung_box / 2 + ljung_box * ljung_box / 8) AS p_value
    FROM series LEFT JOIN lags USING (symbol) GROUP BY symbol, n
    """,
    months=NUMBERED_MONTHS,
    series="SELECT symbol, count(ret) AS n, avg(ret) AS mean, var_pop(ret) AS spread FROM months GROUP BY symbol",
    lags="""
    SELECT symbol, x.i - y.i AS k, sum((x.ret - mean) * (y.ret - mean) / nullif(n * spread, 0)) AS rho
    FROM months x JOIN months y USING (symbol) JOIN series USING (symbol) WHERE k BETWEEN 1 AND 6 GROUP BY symbol, k
    """,
)
