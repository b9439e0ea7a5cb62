"""The fact table: staged bars with their intraday measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import from_ticks, rounded_divide, ticks
from candlemill.functions.bars import intraday_return_pct
from candlemill.schemas import BAR_COLUMNS


def fact_table(staged: DataFrame) -> DataFrame:
    """Add the range, mid price and intraday return to each staged row, without a shuffle."""
    high, low = F.col("high"), F.col("low")
    return staged.select(
        *BAR_COLUMNS,
        (high - low).alias("intraday_range"),
        from_ticks(rounded_divide(ticks(high + low), 2)).alias("mid_price"),
        intraday_return_pct().alias("intraday_return_pct"),
    )
