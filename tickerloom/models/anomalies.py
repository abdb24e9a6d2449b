"""Distinguish bad prices from real price jumps.

A fixed return threshold drops a whole series for a single bad tick, and also when a price really
doubles. Instead, each ticker's usual daily move, net of the market, is estimated with a median, which
is robust to the anomalies themselves. Unusual moves split a series into segments. A short segment is
flagged as a spike of bad prices if it deviates from the median quotes before and after it while those
medians agree. A close far outside its own high-low range is also bad. A persistent level shift is a jump.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators.calendar import Periods
from tickerloom.operators.quotes import BY_TICKER_AND_DATE

QUOTES_PER_TASK = 200_000

# Ratio of a normal distribution's standard deviation to its median absolute deviation.
_STDEV_PER_MEDIAN = 1.4826
# Short histories are shrunk towards a typical stock's daily move, weighted as a few pseudo-observations.
_TYPICAL_MOVE = 0.02
_TYPICAL_MOVE_WEIGHT = 5
_LEAST_USUAL_MOVE = 0.002
_TRADING_DAYS_PER_DAY = 5 / 7
# Maximum consecutive quotes in a spike, and a window large enough that such a spike is a minority in it.
_LONGEST_SLIP = 4
_NEIGHBOURS = 2 * _LONGEST_SLIP + 1

_EARLIER = "OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def get_benchmark_log_levels(indices: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's log level, one row per date."""
    levels = indices.filter(F.col("symbol") == benchmark).filter(
        f"{finite('adj_close')} > 0"
    )
    return levels.groupBy("trade_date").agg(*named_columns(market="ln(max(adj_close))"))


def score(
    quotes: DataFrame,
    market: DataFrame,
    closed_days: Periods,
    threshold: float = 8.0,
    n_quotes: int | None = None,
) -> DataFrame:
    """Return one row per keyed quote with its anomaly `score`, in multiples of the usual move, and a `verdict`.

    The verdict is 'unusable' (no positive close), 'bad_price', 'jump', 'unconfirmed' (an unusual
    move with no later quote yet), 'closed_day' or 'normal'. `excess_move` is the log return, net of
    the market, since the ticker's last good price, so the quote that corrects a bad price is not
    itself flagged. `n_quotes` is only used to size partitions, so an upper bound is sufficient; if
    omitted, the quotes are counted.
    """
    series = _repartition_by_ticker(
        quotes, quotes.count() if n_quotes is None else n_quotes
    )
    enriched = closed_days.number(series, "left").join(
        F.broadcast(market), "trade_date", "left"
    )
    flagged = _flag_bad_prices(
        _with_usual_move(_build_price_points(enriched)), threshold
    )
    scored = flagged.selectExpr(
        "*",
        f"{_excess_move_sql('good', 'point')} AS excess_move",
        f"if(point IS NULL, NULL, greatest({_daily_move_sql('good', 'point')}, beyond_bar) / usual_move) AS score",
    )
    verdict_sql = f"""CASE
        WHEN point IS NULL THEN 'unusable'
        WHEN is_bad THEN 'bad_price'
        WHEN score > {threshold}D THEN if(after IS NULL, 'unconfirmed', 'jump')
        WHEN is_closed THEN 'closed_day'
        ELSE 'normal'
    END AS verdict"""
    return scored.selectExpr(
        "ticker",
        "trade_date",
        "adj_close",
        "excess_move",
        "usual_move",
        "score",
        verdict_sql,
    )


def _repartition_by_ticker(quotes: DataFrame, n_quotes: int) -> DataFrame:
    """Repartition by ticker, targeting at most about `QUOTES_PER_TASK` quotes per partition.

    Adaptive query execution would size partitions by shuffle bytes, but the window sorts need about 1 KB per quote.
    """
    n_cores = quotes.sparkSession.sparkContext.defaultParallelism
    return quotes.repartition(max(n_cores, n_quotes // QUOTES_PER_TASK + 1), "ticker")


def _build_price_points(quotes: DataFrame) -> DataFrame:
    """Build a `point` struct for each usable close, along with the points `before` and `after` it.

    `beyond_bar` is the log distance by which the close lies outside its high-low range.
    """
    above_high = "ln(adj_close) - ln(greatest(adj_high, adj_low))"
    below_low = "ln(least(adj_high, adj_low)) - ln(adj_close)"
    points = quotes.selectExpr(
        "ticker",
        "trade_date",
        "adj_close",
        "period IS NOT NULL AS is_closed",
        "if(adj_close > 0, struct(ln(adj_close) AS level, market, trade_date AS day), NULL) AS point",
        f"greatest(0D, {above_high}, {below_low}) AS beyond_bar",
    )
    return points.selectExpr(
        "*",
        f"last(point, true) {_EARLIER} AS before",
        f"lead(point) IGNORE NULLS {BY_TICKER_AND_DATE} AS after",
    )


def _flag_bad_prices(points: DataFrame, threshold: float) -> DataFrame:
    """Add the `is_bad` flag and `good`, the last preceding point that is not flagged."""
    move_threshold = f"{threshold}D * usual_move"
    window_spec = "PARTITION BY ticker, point IS NULL ORDER BY trade_date"
    with_neighbours = points.selectExpr(
        "*",
        f"count_if({_daily_move_sql('before', 'point')} > {move_threshold}) OVER ({window_spec}) AS stretch",
        f"sort_array(collect_list(point) OVER ({window_spec} ROWS BETWEEN {_NEIGHBOURS} PRECEDING AND 1 PRECEDING)) AS past",
        f"sort_array(collect_list(point) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND {_NEIGHBOURS} FOLLOWING)) AS next",
    )
    segment_window = "OVER (PARTITION BY ticker, point IS NULL, stretch)"

    def boundary_stats_sql(neighbours_col: str, step_sql: str) -> str:
        return f"struct(get({neighbours_col}, int(size({neighbours_col}) / 2)) AS median, size({neighbours_col}) AS n, abs({step_sql}) AS step)"

    segments = with_neighbours.selectExpr(
        *points.columns,
        f"count(*) {segment_window} AS n_quotes",
        f"min_by({boundary_stats_sql('past', _excess_move_sql('before', 'point'))}, trade_date) {segment_window} AS entry",
        f"max_by({boundary_stats_sql('next', _excess_move_sql('point', 'after'))}, trade_date) {segment_window} AS exit",
    )
    entry_deviation = f"abs({_excess_move_sql('entry.median', 'point')})"
    exit_deviation = f"abs({_excess_move_sql('point', 'exit.median')})"
    medians_agree = f"2 * abs({_excess_move_sql('entry.median', 'exit.median')}) < least({entry_deviation}, {exit_deviation})"
    # A good price between two spikes also forms a short segment, but it stays close to the medians.
    is_spike = f"""n_quotes <= {_LONGEST_SLIP} AND 2 * {exit_deviation} > exit.step
        AND if(entry.n = 0, exit.n = {_NEIGHBOURS}, 2 * {entry_deviation} > entry.step AND {medians_agree})"""
    flagged = segments.selectExpr(
        "*", f"beyond_bar > {move_threshold} OR ({is_spike}) IS TRUE AS is_bad"
    )
    return flagged.selectExpr(
        "*", f"last(if(is_bad, NULL, point), true) {_EARLIER} AS good"
    )


def _excess_move_sql(start: str, end: str) -> str:
    return (
        f"({end}.level - {start}.level - coalesce({end}.market - {start}.market, 0D))"
    )


def _daily_move_sql(start: str, end: str) -> str:
    """Return SQL for the absolute excess move scaled to one trading day, assuming a random walk."""
    trading_days = (
        f"greatest(1D, {_TRADING_DAYS_PER_DAY}D * datediff({end}.day, {start}.day))"
    )
    return f"(abs({_excess_move_sql(start, end)}) / sqrt({trading_days}))"


def _with_usual_move(points: DataFrame) -> DataFrame:
    move_stats = points.selectExpr(
        "*", f"{_daily_move_sql('before', 'point')} AS daily_move"
    ).selectExpr(
        "*",
        "median(daily_move) OVER (PARTITION BY ticker) AS median_move",
        "count(daily_move) OVER (PARTITION BY ticker) AS n_moves",
    )
    weighted_stdev = f"n_moves * {_STDEV_PER_MEDIAN}D * coalesce(median_move, 0D)"
    shrunk_stdev = f"({weighted_stdev} + {_TYPICAL_MOVE_WEIGHT * _TYPICAL_MOVE}D) / (n_moves + {_TYPICAL_MOVE_WEIGHT})"
    return move_stats.selectExpr(
        "*", f"greatest({_LEAST_USUAL_MOVE}D, {shrunk_stdev}) AS usual_move"
    )
