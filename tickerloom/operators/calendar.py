"""Calendar periods used to align a panel."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About 200 years of trading days.
MAX_PERIODS = 50_000
MAX_PERIODS_SETTING = "spark.tickerloom.calendar.maxPeriods"


@dataclass(frozen=True)
class Periods:
    """Dates in ascending order, indexed by a zero-based `period`.

    The number of dates is limited to `max_periods`, configurable per session with `MAX_PERIODS_SETTING`.
    This bounds both the size of the broadcast tables and the rows per symbol in any aligned panel.
    """

    dates: tuple[date, ...]
    max_periods: int = MAX_PERIODS

    def __post_init__(self):
        if len(self.dates) > self.max_periods:
            raise ValueError(
                f"The calendar has over {self.max_periods} periods; {MAX_PERIODS_SETTING} allows more."
            )

    @classmethod
    def month_ends(cls, calendar: DataFrame) -> Self:
        """Return the last trading day of each month."""
        return cls._of(calendar.filter("trading = 1 AND eom = 1"))

    @classmethod
    def trading_days(cls, calendar: DataFrame) -> Self:
        """Return all days on which the market is open."""
        return cls._of(calendar.filter("trading = 1"))

    @classmethod
    def closed_days(cls, calendar: DataFrame) -> Self:
        """Return all days on which the market is known to be closed."""
        return cls._of(calendar.filter("trading = 0"))

    @classmethod
    def _of(cls, calendar: DataFrame) -> Self:
        max_periods = int(
            calendar.sparkSession.conf.get(MAX_PERIODS_SETTING, str(MAX_PERIODS))
        )
        rows = calendar.select("trade_date").take(max_periods + 1)
        return cls(tuple(sorted(row.trade_date for row in rows)), max_periods)

    def __len__(self) -> int:
        return len(self.dates)

    def date_of(self, period_expr: str) -> str:
        """Return a SQL expression that looks up the date for a period index."""
        return f"get({self._array}, {period_expr})"

    def contain(self, date_expr: str) -> str:
        """Return a SQL predicate for whether a date is in `dates`, in a form that supports predicate pushdown."""
        date_literals = ", ".join(f"DATE '{value}'" for value in self.dates)
        return f"{date_expr} IN ({date_literals})" if date_literals else "false"

    def number(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `period` by exact match on `trade_date`. Use a left join to keep unmatched rows."""
        return df.join(F.broadcast(self._table(df.sparkSession)), "trade_date", how)

    def number_by_next_date(self, df: DataFrame) -> DataFrame:
        """Add the first `period` dated on or after each row's `trade_date`, dropping unmatched rows."""
        start_date = self.date_of("0")
        date_range = f"sequence(coalesce({self.date_of('period - 1')} + 1, trade_date), trade_date)"
        lookup_df = self._table(df.sparkSession).selectExpr(
            "period", f"explode({date_range}) AS day"
        )
        return df.join(
            F.broadcast(lookup_df), F.expr(f"greatest(trade_date, {start_date}) = day")
        ).drop("day")

    @property
    def _array(self) -> str:
        date_strings = (
            f"split('{','.join(map(date.isoformat, self.dates))}', ',')"
            if self.dates
            else "array()"
        )
        return f"CAST({date_strings} AS array<date>)"

    def _table(self, spark: SparkSession) -> DataFrame:
        return spark.sql(f"SELECT posexplode({self._array}) AS (period, trade_date)")
