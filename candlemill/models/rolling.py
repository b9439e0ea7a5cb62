"""The two rolling-window marts: moving averages and volatility.

Both order a ticker's rows by date and then close, so results are deterministic even when a date
is stored under two spellings of the ticker.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import (
    from_ticks,
    percent_change,
    round_double,
    rounded_mean,
    ticks,
)
from candlemill.functions.periods import annualise_volatility
from candlemill.functions.windows import (
    trailing_window,
    trailing_count,
    trailing_mean_ticks,
    trailing_sum,
)
from candlemill.operators.series import SeriesScanner, apply_over_series
from candlemill.schemas import PRICE

ROW_ORDER = ("date", "close")
RETURN_PLACES = 6
RETURN = "decimal(26,6)"


def with_daily_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``previous_close`` and ``daily_return_pct``, which needs a positive previous close."""
    daily_return = percent_change(
        F.col("close"), F.col("previous_close"), RETURN_PLACES
    )
    return rows.withColumn("previous_close", F.lag("close").over(window)).withColumn(
        "daily_return_pct", daily_return
    )


class RollingMart(ABC):
    """A table in which each row depends on a fixed number of preceding rows for its ticker.

    Full builds and incremental updates share this definition.
    """

    @property
    @abstractmethod
    def reach(self) -> int:
        """The lookback: the number of preceding rows that can affect a row."""

    @property
    @abstractmethod
    def measures(self) -> dict[str, str]:
        """The names and types of the columns after date, ticker and close."""

    @abstractmethod
    def add_measures(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the measure columns, computed over the given ordered window."""

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table."""
        columns = {"date": "date", "ticker": "string", "close": PRICE, **self.measures}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def finish(self, df: DataFrame) -> DataFrame:
        """Select the mart's rows and columns from the output of `add_measures`."""
        return df.select("date", "ticker", "close", *self.measures)

    def build(self, fact: DataFrame) -> DataFrame:
        """Build the full mart with one shuffle and one sort."""

        def transform(closes: DataFrame, scanner: SeriesScanner) -> DataFrame:
            return self.finish(
                scanner.scan(closes, ROW_ORDER, self.add_measures, self.reach)
            )

        return apply_over_series(
            fact.select("ticker", "date", "close"), ["ticker"], transform
        )


@dataclass(frozen=True)
class MovingAverages(RollingMart):
    """Simple moving averages of the close.

    Early rows use partial windows. One window's row count is included to show when it is full.
    """

    lengths: tuple[int, ...] = (7, 30, 90)
    counted_length: int = 30

    @property
    def reach(self) -> int:
        return max(*self.lengths, self.counted_length) - 1

    @property
    def measures(self) -> dict[str, str]:
        averages = {f"sma_{length}d": PRICE for length in self.lengths}
        return {**averages, f"window_{self.counted_length}d_rows": "bigint"}

    def add_measures(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = [
            from_ticks(trailing_mean_ticks(F.col("_ticks"), window, n))
            for n in self.lengths
        ]
        exprs.append(trailing_count(window, self.counted_length))
        return rows.withColumn("_ticks", ticks(F.col("close"))).withColumns(
            dict(zip(self.measures, exprs, strict=True))
        )


class DailyReturns(RollingMart):
    """Daily returns, excluding each ticker's first row."""

    reach = 1
    measures = {"previous_close": PRICE, "daily_return_pct": RETURN}

    def add_measures(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        return with_daily_return(rows, window)

    def finish(self, df: DataFrame) -> DataFrame:
        return super().finish(df.filter(F.col("previous_close").isNotNull()))


@dataclass(frozen=True)
class Volatility(DailyReturns):
    """Daily returns with their rolling mean and sample standard deviation, daily and annualised.

    A row with a null return counts towards the window length but is excluded from the statistics.
    """

    length: int = 30

    @property
    def reach(self) -> int:
        return self.length

    @property
    def measures(self) -> dict[str, str]:
        return {
            "daily_return_pct": RETURN,
            f"volatility_{self.length}d_pct": "double",
            "annualised_volatility_pct": "double",
            f"avg_return_{self.length}d_pct": RETURN,
        }

    def add_measures(self, rows: DataFrame, window: WindowSpec) -> DataFrame:
        daily_return = F.col("daily_return_pct")
        rolling_stats = {
            "_total": trailing_sum(F.zeroifnull(daily_return), window, self.length),
            "_count": trailing_sum(
                daily_return.isNotNull().cast("int"), window, self.length
            ),
            "_deviation": F.stddev_samp("_double").over(
                trailing_window(window, self.length)
            ),
        }
        stddev = F.col("_deviation")
        mean = rounded_mean(F.col("_total"), F.col("_count"), RETURN_PLACES)
        measures = {
            f"volatility_{self.length}d_pct": round_double(stddev, RETURN_PLACES),
            "annualised_volatility_pct": round_double(
                annualise_volatility(stddev), RETURN_PLACES
            ),
            f"avg_return_{self.length}d_pct": mean,
        }
        return (
            with_daily_return(rows, window)
            .withColumn("_double", daily_return.cast("double"))
            .withColumns(rolling_stats)
            .withColumns(measures)
        )


def with_measures(
    rows: DataFrame, window: WindowSpec, marts: Iterable[RollingMart]
) -> DataFrame:
    """Add the measures of several marts, sharing one shuffle and one sort."""
    for mart in marts:
        rows = mart.add_measures(rows, window)
    return rows


def get_latest_rows_with_measures(closes: DataFrame, *marts: RollingMart) -> DataFrame:
    """Return each ticker's latest row with the marts' measures, using only the lookback rows."""
    newest_first = Window.partitionBy("ticker").orderBy(*map(F.desc, ROW_ORDER))
    recency = F.col("recency")
    recent_rows = closes.withColumn(
        "recency", F.row_number().over(newest_first)
    ).filter(recency <= 1 + max(mart.reach for mart in marts))
    oldest_first = Window.partitionBy("ticker").orderBy(recency.desc())
    return (
        with_measures(recent_rows, oldest_first, marts)
        .filter(recency == 1)
        .drop("recency")
    )
