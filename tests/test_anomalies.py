"""Tests for quote anomaly scoring, using injected price errors and jumps."""

import numpy as np
from pyspark.sql import functions as F

from tests import markets
from tests.markets import TRADING_DAYS
from tests.support import assert_same_rows, query_duckdb, collect_sorted_rows
from tickerloom.models import anomalies
from tickerloom.operators.calendar import Periods
from tickerloom.plans import market_sql, modelling


def test_distinguishes_price_errors_from_jumps(spark, tmp_path):
    rng = np.random.default_rng(11)
    days = TRADING_DAYS[1:301]
    index_levels = np.exp(rng.normal(0, 0.005, len(days)).cumsum())
    index_levels[250:] *= 0.6
    bars, expected = [], []
    for ticker, volatility in {"CALM": 0.003, "USUAL": 0.02, "WILD": 0.06}.items():
        prices = (
            50 * index_levels * np.exp(rng.normal(0, volatility, len(days)).cumsum())
        )
        prices[100:] *= 2.5
        prices[120:] *= 0.2
        prices[-1] *= 3
        prices[40] *= 10
        prices[60] /= 10
        prices[200] *= 1.15
        ticker_bars = [
            markets.make_bar(ticker, day, price) for day, price in zip(days, prices)
        ]
        for i in (0, 80, 81, 150, 152):
            ticker_bars[i]["adj_close"] *= 10
        ticker_bars[41]["adj_close"], ticker_bars[170]["adj_close"] = None, -1.0
        verdicts = dict.fromkeys(
            (0, 40, 60, 80, 81, 150, 152), "bad_price"
        ) | dict.fromkeys((41, 170), "unusable")
        verdicts |= {100: "jump", 120: "jump", 299: "unconfirmed"} | (
            {200: "bad_price"} if ticker == "CALM" else {}
        )
        bars += ticker_bars
        expected += [(ticker, days[i], verdict) for i, verdict in verdicts.items()]
    saturday = markets.DAYS[1]
    bars.append(markets.make_bar("ONCE", saturday, 5.0))
    expected.append(("ONCE", saturday, "closed_day"))
    index_rows = [
        {"symbol": "SP500TR", "trade_date": day, "adj_close": level}
        for day, level in zip(days, index_levels)
    ]
    source = markets.write(
        tmp_path,
        eod_quotes=bars,
        eod_indices=index_rows * 2,
        custom_calendar=markets.calendar(),
    )

    flagged_df = modelling.quote_anomaly_scores(spark, source).filter(
        "verdict <> 'normal'"
    )
    assert collect_sorted_rows(
        flagged_df.select("ticker", "trade_date", "verdict")
    ) == sorted(expected)


def test_detects_multi_day_and_first_day_full_bar_decimal_errors(spark, tmp_path):
    scaled_positions = {
        "ONE": [30],
        "TWO": [30, 31],
        "THREE": [2, 3, 4],
        "FIRST": [0],
        "APART": [30, 32],
        "HELD": range(30, 60),
    }
    bars = [
        markets.make_bar(ticker, day, (50 + i % 3 / 10) * (10 if i in positions else 1))
        for ticker, positions in scaled_positions.items()
        for i, day in enumerate(TRADING_DAYS[:60])
    ]
    source = markets.write(tmp_path, eod_quotes=bars)
    flagged_df = modelling.quote_anomaly_scores(spark, source).filter(
        "verdict <> 'normal'"
    )
    errors = [
        (ticker, TRADING_DAYS[i], "bad_price")
        for ticker, positions in scaled_positions.items()
        if ticker != "HELD"
        for i in positions
    ]
    assert_same_rows(
        flagged_df.select("ticker", "trade_date", "verdict"),
        [*errors, ("HELD", TRADING_DAYS[30], "jump")],
    )


def test_detects_full_bar_decimal_errors_injected_into_sample_data(
    spark, sample_market, tmp_path
):
    daily_sql = f"FROM ({market_sql.QUOTES_SQL}) WHERE adj_close > 0 QUALIFY count(*) OVER (PARTITION BY ticker) > 1000"
    quotes = query_duckdb(
        sample_market, f"SELECT ticker, trade_date, adj_close {daily_sql} ORDER BY ALL"
    ).to_pylist()
    # Deliberately corrupt runs of one to three bars by dividing all their prices by 10.
    error_positions = {
        start + offset
        for start in range(50, len(quotes) - 50, 250)
        for offset in range(start % 3 + 1)
    }
    bars = [markets.make_bar(*quote.values()) for quote in quotes]
    for i in error_positions:
        bars[i] = markets.make_bar(
            quotes[i]["ticker"], quotes[i]["trade_date"], quotes[i]["adj_close"] / 10
        )
    flagged_df = modelling.quote_anomaly_scores(
        spark, markets.write(tmp_path, eod_quotes=bars)
    ).filter("verdict = 'bad_price'")
    detected = set(collect_sorted_rows(flagged_df.select("ticker", "trade_date")))
    expected = {(quotes[i]["ticker"], quotes[i]["trade_date"]) for i in error_positions}
    assert len(expected & detected) >= 0.95 * max(len(expected), len(detected), 20)


def test_every_quote_is_scored_once(spark, market):
    scores_df = modelling.quote_anomaly_scores(spark, market)
    expected_sql = f"SELECT ticker, trade_date, (adj_close > 0) IS TRUE FROM ({market_sql.QUOTES_SQL})"
    assert_same_rows(
        scores_df.selectExpr("ticker", "trade_date", "(score >= 0) IS TRUE"),
        query_duckdb(market, expected_sql),
    )


def test_detects_decimal_errors_with_few_false_positives(spark, large_market):
    errors_sql = f"SELECT ticker, trade_date FROM ({market_sql.QUOTES_SQL}) WHERE adj_high > 0 AND adj_close > 5 * adj_high"
    expected = set(collect_sorted_rows(query_duckdb(large_market, errors_sql)))
    flagged_df = modelling.quote_anomaly_scores(spark, large_market).filter(
        "verdict = 'bad_price'"
    )
    detected = set(collect_sorted_rows(flagged_df.select("ticker", "trade_date")))
    assert expected and expected <= detected and len(detected) <= 1.5 * len(expected)


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "QUOTES_PER_TASK", 500)
    market_df = spark.sql("SELECT DATE '2015-01-01' AS trade_date, 0D AS market")
    key_exprs = (
        "string(id DIV 5) AS ticker",
        "DATE '2015-01-01' + int(id % 5) AS trade_date",
    )
    for n_quotes in (2_000, 20_000):
        quotes_df = spark.range(n_quotes).selectExpr(
            *key_exprs, "5D AS adj_close", "5D AS adj_high", "5D AS adj_low"
        )
        scores = (
            anomalies.score(quotes_df, market_df, Periods(()))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
        assert len(scores) == n_quotes
        assert np.bincount(scores["task"]).max() < 1_000
