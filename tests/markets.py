"""Builders for small market test datasets. All companies, prices and malformed lines are synthetic."""

import itertools
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickerloom.schemas import SOURCE_SCHEMAS, Schema

NAN, INFINITY = float("nan"), float("inf")

DAYS = [date(2011, 12, 30) + timedelta(offset) for offset in range(2194)]
TRADING_DAYS = [day for day in DAYS if day.weekday() < 5]
MONTH_ENDS = [
    max(days)
    for _, days in itertools.groupby(TRADING_DAYS, lambda day: (day.year, day.month))
]

QUOTE_HEADER = "ticker,date,open,high,low,close,volume,dividend,split,a_open,a_high,a_low,a_close,a_volume"

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_quote_ids = itertools.count(1)


def arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def write(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` and return its path. Tables not provided are written empty."""
    for table_name in SOURCE_SCHEMAS:
        append_source_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_source_rows(folder: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SOURCE_SCHEMAS[name], rows),
        path / f"delivery-{len(list(path.iterdir())):04d}.parquet",
    )


def make_bar(
    ticker: str, day: date, price: float | None, late_days: int = 0, **overrides
) -> dict:
    """Return a source OHLCV bar with all price columns defaulting to `price`."""
    price_columns = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adj_open",
        "adj_high",
        "adj_low",
        "adj_close",
    )
    return {
        "quote_id": next(_quote_ids),
        "ticker": ticker,
        "trade_date": day,
        "received_at": datetime.combine(day + timedelta(late_days), time(22)),
        **dict.fromkeys(price_columns, price),
        **{
            "volume": 100.0,
            "adj_volume": 100.0,
            "ex_dividend": 0.0,
            "split_ratio": 1.0,
        },
        **overrides,
    }


def monthly_bars(ticker: str, prices, skip=()) -> list[dict]:
    """Return month-end bars, plus enough bars on other days for the ticker to pass the completeness check."""
    month_end_bars = [
        make_bar(ticker, day, price)
        for i, (day, price) in enumerate(zip(MONTH_ENDS, prices))
        if i not in skip
    ]
    return month_end_bars + [
        make_bar(ticker, day - timedelta(7), price)
        for day, price in zip(MONTH_ENDS[1:], prices[1:])
    ]


def calendar() -> list[dict]:
    eom_dates = {*MONTH_ENDS, *(day for day in DAYS if (day + timedelta(1)).day == 1)}
    rows = [
        {
            "trade_date": day,
            "trading": int(day.weekday() < 5),
            "eom": int(day in eom_dates),
        }
        for day in DAYS
    ]
    rows[8] |= {"trading": None}
    rows[11] |= {"eom": None}
    return rows


def listing_rows(*listings: tuple) -> list[dict]:
    """Build staging rows from (symbol, exchange, name, market cap, sector, industry) tuples."""
    columns = (
        "symbol",
        "stock_mkt_name",
        "company_name",
        "market_cap",
        "sector",
        "industry",
    )
    return [
        {"staging_id": i, **dict(zip(columns, listing, strict=True))}
        for i, listing in enumerate(listings)
    ]


def csv_line_rows(file_id: int, *lines: str | None, **extra_columns) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": i, "line_text": line, **extra_columns}
        for i, line in enumerate(lines, 1)
    ]


def quote_line(
    ticker: str = "S0", day: str = "2018-03-01", first: str = "1.5", rest: str = "2"
) -> str:
    return ",".join([ticker, day, first, *[rest] * 11])


def edge_case_market() -> dict[str, list[dict]]:
    """Return source tables covering every edge case for which the jobs define a result."""
    rng = np.random.default_rng(7)
    market_log_returns = rng.normal(0.0004, 0.008, len(TRADING_DAYS))
    quotes = _edge_case_quotes(rng, market_log_returns)
    rng.shuffle(quotes)
    return {
        "eod_quotes": quotes,
        "eod_indices": _edge_case_indices(rng, market_log_returns),
        "custom_calendar": calendar(),
        "stock_mkt": [
            {"stock_mkt_name": name}
            for name in ("NASDAQ", "NYSE", " NYSE ", "AMEX", " LAKEX", "IDLE")
        ],
        "company_staging": _edge_case_listings(),
        "watchlists": _edge_case_watchlists(),
        **_edge_case_files(),
    }


def _edge_case_indices(rng, market_log_returns) -> list[dict]:
    rows = []
    for symbol in ("SP500TR", "SP500TRX", "XSMALLTR", "XVALUETR", "XBONDTR"):
        log_returns = market_log_returns + (symbol != "SP500TR") * rng.normal(
            0, 0.006, len(TRADING_DAYS)
        )
        levels = dict(zip(TRADING_DAYS, 2160 * np.exp(log_returns.cumsum())))
        if symbol == "SP500TR":
            levels |= dict.fromkeys(MONTH_ENDS[30:36]) | {MONTH_ENDS[3]: NAN}
        rows += [
            {"symbol": symbol, "trade_date": day, "adj_close": level}
            for day, level in levels.items()
        ]
    return [
        *rows,
        *rows[:30],
        {"symbol": "SP500TR", "trade_date": MONTH_ENDS[9], "adj_close": 2200.0},
    ]


def _edge_case_quotes(rng, market_log_returns) -> list[dict]:
    month_end_positions = [TRADING_DAYS.index(day) for day in MONTH_ENDS]

    def simulate_daily_prices() -> np.ndarray:
        volatility = 0.012 * np.exp(
            0.5 * np.sin(np.arange(len(TRADING_DAYS)) / rng.uniform(15, 60))
        )
        return 40 * np.exp((market_log_returns + rng.normal(0, volatility)).cumsum())

    def simulate_monthly_prices(**overrides) -> list:
        return [
            overrides.get(f"m{i}", price)
            for i, price in enumerate(simulate_daily_prices()[month_end_positions])
        ]

    base_prices = np.array(simulate_monthly_prices())
    prices_by_ticker = {f"S{i}": simulate_monthly_prices() for i in range(14)} | {
        "TWIN.A": base_prices,
        "TWIN.B": base_prices * 2,
        "TWIN.C": base_prices * rng.normal(1, 0.005, 73),
        "MIRROR": 1000 / base_prices,
        "FLAT": [5.0] * 73,
        "DOUBLING": [2.0**i for i in range(73)],
        "BUST": simulate_monthly_prices(m72=0.0),
        "ZERO": simulate_monthly_prices(m20=0.0, m40=-0.0),
        "NEGATIVE": simulate_monthly_prices(m72=-3.0),
        "DIP": simulate_monthly_prices(m10=-3.0),
        "SLIP": simulate_monthly_prices(m50=900.0),
        "NOTFINITE": simulate_monthly_prices(
            m0=NAN, m7=INFINITY, m8=-INFINITY, m9=None
        ),
        "UNPRICED": [None] * 73,
        **{
            ticker: simulate_monthly_prices()
            for ticker in (
                "s0",
                "S0 ",
                "",
                'Q"U,\nO`.',
                "Ａ",
                "\U0001f4c8" * 16,
                "L" * 17,
            )
        },
    }
    gaps = {
        "GAP5": range(10, 15),
        "GAP6": range(10, 16),
        "LATE": range(60),
        "END5": range(68, 73),
        "END6": range(67, 73),
        "OFFDAYS": range(73),
        **{f"ONLY{n}": range(n + 1, 73) for n in (1, 2, 3, 4)},
    }
    quotes = [
        quote
        for ticker, prices in prices_by_ticker.items()
        for quote in monthly_bars(ticker, prices)
    ]
    quotes += [
        quote
        for ticker, skip in gaps.items()
        for quote in monthly_bars(ticker, simulate_monthly_prices(), skip)
    ]
    for ticker, skip in {
        "DAILY": (),
        "DAILY3": range(50, 53),
        "DAILY4": range(50, 54),
    }.items():
        closes = enumerate(zip(TRADING_DAYS, simulate_daily_prices()))
        quotes += [
            make_bar(ticker, day, price) for i, (day, price) in closes if i not in skip
        ]
    quotes += [make_bar("DAILYFLAT", day, 3.0) for day in TRADING_DAYS]
    quotes += [make_bar("ROWS71", day, 9.0) for day in MONTH_ENDS[:71]] * 2
    quotes += [
        make_bar("ROWS72", day, 9.0 + i, late_days=2300 * (i == 5))
        for i, day in enumerate(MONTH_ENDS[:72])
    ]
    quotes += [make_bar("FLOOD", MONTH_ENDS[i % 2], 10 + i / 64) for i in range(3000)]
    quotes += [
        make_bar("GAP6", MONTH_ENDS[12], 44.0, late_days=2000),
        make_bar("S1", MONTH_ENDS[5], 41.0, late_days=2100),
        make_bar("S2", MONTH_ENDS[5], None, late_days=2100),
        make_bar("S3", MONTH_ENDS[5], 39.0, received_at=datetime(2017, 12, 1)),
        make_bar("S3", date(2011, 7, 1), 35.0, late_days=-2),
        make_bar(
            "S3",
            date(2018, 2, 28),
            500.0,
            received_at=datetime(2018, 2, 28, 23, 59, 59, 999999),
        ),
        make_bar(
            "S4", date(2017, 3, 4), 30.0, high_price=1.0, low_price=None, volume=-1.0
        ),
        make_bar(
            "S4",
            date(2017, 3, 6),
            30.0,
            open_price=None,
            close_price=None,
            low_price=31.0,
            adj_volume=NAN,
        ),
        make_bar("S4", date(2017, 3, 7), 30.0, ex_dividend=None, split_ratio=None),
        make_bar("S4", date(2017, 3, 8), 30.0, close_price=15.0, split_ratio=2.0),
        make_bar("S4", date(2017, 3, 9), 30.0, close_price=14.0, ex_dividend=1.0),
        make_bar("SP500TR", MONTH_ENDS[50], 3000.0),
        make_bar(" SP500TR", MONTH_ENDS[50], 3000.0),
        make_bar("EARLY", date(1999, 1, 4), 1.0),
    ]
    return quotes + quotes[:200]


def _edge_case_listings() -> list[dict]:
    market_caps = ["$1.5B", " $250M ", "$950000", "$1.5b", "1.5M", "$xM", "B"]
    market_caps += ["$-2M", "$1e2M", "$1e999B", "$1,200M", "$ 5M", "$.5B", "$5.M"]
    return listing_rows(
        *[
            (f"S{i}", "NASDAQ", f"Firm {i} Inc.", market_cap, "Tools", "Saws")
            for i, market_cap in enumerate(market_caps)
        ],
        ("S0", "NASDAQ", "Firm 0 Tech Inc. ", "$2B", "n/a", "Saws"),
        ("S0", " NYSE", "Chain One", "$3B", "Tools", "Drills"),
        ("S1", "NYSE", "Chain One", "$0M", "Food", "Drills"),
        ("S1", "AMEX", "Chain Two", "$1e308B", None, None),
        ("S2", "AMEX", "Chain Two", "$NaNM", "", ""),
        ("S3", "NASDAQ", "x" * 101, "$1B", "Tools", "Saws"),
        ("TWIN.A", "NASDAQ", "Twin Technologies", "$4B", None, "Funds"),
        ("TWIN.B", "NASDAQ", "Twin Technologies", "$4B", " n/a ", "Funds"),
        ("TWIN.B", "LAKEX", "Twin TECH inc.", "$4B", "N/A", "Trusts"),
        ("TWIN.C", "NYSE", "Biotech Inc.\t", "$4B", "Food ", "Trusts"),
        ("MIRROR", "NYSE", "Mirror IncX", "n/a", "Food", "Funds"),
        *[
            (symbol, "NASDAQ", " n/a ", "$7M", "n/a", "Saws")
            for symbol in ("FLAT", "NOTFINITE", "UNPRICED", "FLOOD", "")
        ],
        *[
            (symbol, "NYSE", "", "$8M", "Food", "Saws")
            for symbol in ("SLIP", "DOUBLING", "BUST", "Ａ", "\U0001f4c8" * 16)
        ],
        ("DAILY ", "NASDAQ", "é" * 100, None, None, None),
        ("L" * 17, "NASDAQ", "Too Long", "$1M", None, None),
        ("n/a", "AMEX", "No Symbol", "$1M", "Food", None),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
        ("S5", "nasdaq", "Wrong Case", "$1M", "Food", None),
        ("S6", "X" * 17, "Unknown Exchange", "$1M", "Food", "y" * 101),
    )


def _edge_case_watchlists() -> list[dict]:
    edge_case_symbols = (
        "FLAT",
        "UNPRICED",
        "ONLY1",
        "ONLY2",
        "LATE",
        "NEGATIVE",
        "DOUBLING",
        "SLIP",
    )
    watchlists = {
        1: [(f"S{i}", "SP500TR") for i in range(14)]
        + [("S0", "SP500TR"), ("S0", "XBONDTR")],
        2: [
            ("TWIN.A", "FLAT"),
            ("TWIN.B", "TWIN.A"),
            ("MIRROR", None),
            (None, "SP500TR"),
            ("S0", "NOWHERE"),
        ],
        3: [(symbol, "SP500TR") for symbol in edge_case_symbols],
        4: [("NOWHERE", "NOWHERE")],
        5: [("S7", "S7")],
        6: [("Ａ", "SP500TR"), ("\U0001f4c8" * 16, "SP500TR"), ("", "")],
    }
    return [
        {"watchlist_id": watchlist_id, "symbol": symbol, "benchmark_symbol": benchmark}
        for watchlist_id, entries in watchlists.items()
        for symbol, benchmark in entries
    ]


def _edge_case_files() -> dict[str, list[dict]]:
    listing_lines = csv_line_rows(
        1,
        'header "broken',
        '"S4","Firm 4 Inc.","1","1.5M","n/a","Tools","Saws","link",',
        '"S5","Firm ""5"", Ltd\\","1","$9M","1999"," Tools ","",link,""',
        "NEW, padded\r\x00 ,,,,,,,dummy",
        '"CUT","Cut o',
        '"INNER","Say "hi"",,,,,,,',
        '"AFTER"x,,,,,,,,',
        "FEW,,,,,,,",
        "MANY,,,,,,,,,",
        ",,,,,,,,",
        '"LONG","' + 'ab""' * 20_000 + '",,,,,,,',
        "",
        " ",
        None,
        stock_mkt_name="NASDAQ",
    )
    listing_lines += csv_line_rows(
        2, "header", "NEW,Later File,,,,,,,", stock_mkt_name="NASDAQ "
    )
    listing_lines += csv_line_rows(
        3, "header", "n/a,Only Rejected,,,,,,,", stock_mkt_name="AMEX"
    )
    listing_lines += csv_line_rows(
        4, "header", "LOST,No Exchange,,,,,,,", stock_mkt_name=None
    )

    number_strings = [".5", "5.", "+1E3", '"7"', '""', ""]
    number_strings += [
        " 1.5",
        "NA",
        "NaN",
        '"1,204.50"',
        "1e39",
        "1e-60",
        "1f",
        "0x1p3",
        "٣",
        "1\n",
    ]
    date_strings = [
        "2018-02-30",
        "2016-02-29",
        "2018-3-1",
        "0000-01-01",
        "2018-03-01 ",
        '"2018-03-02"',
        "",
        "2018-03-01T00",
    ]
    date_strings += ["0001-01-01", "1582-10-10", "9999-12-31"]
    quote_lines = csv_line_rows(
        1,
        QUOTE_HEADER,
        *(quote_line(f"N{i}", first=text) for i, text in enumerate(number_strings)),
        *(quote_line(day=text) for text in date_strings),
        *(
            quote_line(ticker)
            for ticker in ("", "L" * 17, "\U0001f4c8" * 16, '"A""B"', '"open', "S0 ")
        ),
        quote_line() + ",",
        QUOTE_HEADER,
        None,
        "",
    )
    quote_lines += csv_line_rows(
        2,
        QUOTE_HEADER,
        quote_line(day="2016-02-29", first="9"),
        quote_line(day="2016-02-29", first="8", rest=""),
        "FLAT,2011-12-30,5,5,5,5,100,-0.0,1,5,5,5,5.00000001,100",
    )
    quote_lines += csv_line_rows(
        3,
        'a,"b""",,d,e',
        "1,NA,2018-01-01,1234567890123456789,1",
        "-2,,2018-01-02,1,2018-01-01",
        "short",
    )
    quote_lines += (
        csv_line_rows(4, '"broken', "1")
        + csv_line_rows(5, "lone,header")
        + csv_line_rows(6, None, quote_line("HEADLESS"))
    )

    price_strings = ["5", "5.0004", "5.001", "NA", '""', "na", "1e999", "5"]
    export_lines = csv_line_rows(
        1,
        "symbol,date,adj_close",
        *(f"FLAT,{day},{text}" for day, text in zip(MONTH_ENDS, price_strings)),
        f'"FLAT","{MONTH_ENDS[0]}",5',
        f"FLAT,{MONTH_ENDS[7]},7",
        f"UNPRICED,{MONTH_ENDS[1]},NA",
        "NOWHERE,2012-01-03,1",
        ",2012-01-03,1",
        "FLAT,2017-01-03,5",
        "",
        None,
    )
    export_lines += csv_line_rows(2, "symbol,date,adj_close", "junk") + csv_line_rows(
        3, "header only"
    )
    return {
        "listing_lines": listing_lines,
        "quote_lines": quote_lines,
        "price_export_lines": export_lines,
    }
