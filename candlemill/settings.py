"""Size thresholds above which an operator splits a group across multiple tasks.

They are read from the Spark session and can be tuned with ``--conf``. They only select between
equivalent query plans and never drop rows.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Number of rows in a window computation that justifies a separate task while cores are idle.
TASK_ROWS = Limit("spark.candlemill.rowsPerTask", 10_000)

# Maximum rows per time series. This is 80 years of trading days; only a faulty feed exceeds it.
SERIES_ROWS = Limit("spark.candlemill.maxSeriesRows", 20_000)

# Maximum rows per ranking group, such as all tickers on one date.
RANKING_ROWS = Limit("spark.candlemill.maxRankingRows", 50_000)

# Maximum rows per join key handled by one task, such as the watchlists containing a ticker.
JOIN_FAN_OUT = Limit("spark.candlemill.maxJoinFanOut", 500)

# Maximum joined rows per task in the worst case, where they all share one join key.
JOINED_ROWS = Limit("spark.candlemill.maxJoinedRows", 1_000_000)

# Maximum tickers whose return series one task holds as a dense matrix.
MATRIX_TICKERS = Limit("spark.candlemill.maxMatrixTickers", 1_000)

# Maximum days for an in-memory days-by-days matrix (32 MB at the default).
MATRIX_DAYS = Limit("spark.candlemill.maxMatrixDays", 2_000)

# Maximum tickers per watchlist whose weights one task solves for, using a year of returns each.
PORTFOLIO_TICKERS = Limit("spark.candlemill.maxPortfolioTickers", 50_000)

# Maximum bytes of a landing file read as one split; larger files are read by multiple tasks.
WHOLE_FILE_BYTES = Limit("spark.candlemill.maxWholeFileBytes", 4 * 2**20)

# Maximum input bytes per streaming micro-batch; a backlog is split into multiple batches.
BATCH_BYTES = Limit("spark.candlemill.maxBatchBytes", 16 * 2**30)

# Maximum tickers in a pushed-down filter, which lets the scan skip the pages of other tickers.
LISTED_TICKERS = Limit("spark.candlemill.maxListedTickers", 200)

# Maximum writes a table partition accumulates before the most recent ones are compacted.
PARTITION_WRITES = Limit("spark.candlemill.maxPartitionWrites", 8)
