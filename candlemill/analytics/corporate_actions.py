"""Apply splits, dividends and ticker renames to the stored price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.arithmetic import ratio
from candlemill.functions.bars import is_complete
from candlemill.functions.text import canonical_ticker
from candlemill.functions.windows import ticker_window, expanding_window
from candlemill.operators.graphs import resolve_chain_ends
from candlemill.operators.rows import last_per_key
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize


def compute_adjusted_closes(
    bars: DataFrame, actions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Back-adjust each close for later splits and dividends, up to the ticker's last bar.

    A dividend's factor uses the last close before its ex-date; dividends at or above that close
    are ignored. ``passthrough_cols`` are copied from ``bars`` to the output.
    """
    events = (
        actions.filter(F.col("kind").isin("split", "dividend") & (F.col("amount") > 0))
        .withColumn("ticker", canonical_ticker("ticker"))
        .select("action_id", "ticker", "ex_date", "kind", "amount")
        .distinct()
    )
    closes = bars.select("ticker", "date", *passthrough_cols, "close")
    # Deduplicate ex-dates so both sides of this range join have at most one row per ticker and date.
    pre_ex_date_bars = (
        closes.withColumn("next_date", F.lead("date").over(ticker_window()))
        .join(events.select("ticker", "ex_date").distinct(), "ticker")
        .filter(
            (F.col("date") < F.col("ex_date"))
            & (F.col("ex_date") <= F.col("next_date"))
        )
    )
    close, amount = F.col("close"), F.col("amount")
    factor = F.when(F.col("kind") == "split", 1 / amount.cast("double")).when(
        close > amount, ratio(close - amount, close)
    )
    # Collect one map per ticker so the join key matches the bars' existing partitioning.
    factors = (
        events.join(pre_ex_date_bars, ["ticker", "ex_date"])
        .groupBy("ticker", "date")
        .agg(F.product(factor).alias("factor"))
        .groupBy("ticker")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "factor"))).alias(
                "factors"
            )
        )
    )
    daily_factor = F.coalesce(F.try_element_at("factors", F.col("date")), F.lit(1.0))
    reverse_window = expanding_window(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    return (
        closes.join(factors, "ticker", "left")
        .select(
            *closes.columns,
            F.product(daily_factor).over(reverse_window).alias("price_factor")
        )
        .withColumn("adjusted_close", close * F.col("price_factor"))
    )


def resolve_final_symbols(actions: DataFrame) -> DataFrame:
    """Return each renamed ticker's final symbol, following the chain from its earliest rename."""
    chain_end = F.min_by(
        F.struct("final_ticker", "hops", "last_renamed_on"), "ex_date"
    ).alias("end")
    return (
        resolve_rename_chains(actions)
        .groupBy("ticker")
        .agg(chain_end)
        .select("ticker", "end.*")
    )


def build_continuous_histories(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Build each company's adjusted close history under its final symbol, rebased to 100.

    Bars, splits and dividends are remapped by renames dated strictly after them. If that creates
    duplicate bars, the last one stored is kept. ``traded_as`` holds the bar's original symbol.
    """
    sorted_renames = F.sort_array(
        F.collect_list(F.struct("ex_date", "final_ticker"))
    ).alias("renames")
    # A symbol has at most one rename per day, so the array size is bounded by the number of dates.
    renames = materialize(
        resolve_rename_chains(actions).groupBy("ticker").agg(sorted_renames)
    )

    def apply_renames(df: DataFrame, date_col: str) -> DataFrame:
        later_renames = F.filter(
            "renames", lambda rename: rename["ex_date"] > F.col(date_col)
        )
        final_ticker = F.coalesce(F.get(later_renames, 0)["final_ticker"], "ticker")
        joined = df.join(renames, "ticker", "left")
        return joined.withColumns(
            {"ticker": final_ticker, "traded_as": F.col("ticker")}
        ).drop("renames")

    symbol = canonical_ticker("ticker").alias("ticker")
    closes = prices.filter(is_complete()).select(symbol, "date", "id", "close")
    bars = last_per_key(
        apply_renames(last_per_key(closes, BAR_KEY, ["id"]), "date"), BAR_KEY, ["id"]
    )
    events = apply_renames(actions.withColumn("ticker", symbol), "ex_date")
    adjusted = F.col("adjusted_close")
    index = 100 * F.try_divide(
        adjusted, F.first(adjusted).over(expanding_window(ticker_window()))
    )
    history = compute_adjusted_closes(materialize(bars), events, "traded_as").drop(
        "price_factor"
    )
    return history.withColumn("total_return_index", index)


def resolve_rename_chains(actions: DataFrame) -> DataFrame:
    """Resolve each rename, keyed by ``ticker`` and ``ex_date``, to the final symbol in its chain.

    Each hop follows the new symbol's earliest rename strictly after the current one. Because dates
    strictly increase, a reverted rename cannot create a cycle.
    """
    old_ticker = canonical_ticker("ticker")
    new_ticker = canonical_ticker("new_ticker")
    # Keep the first rename per symbol and date; the others are unreachable.
    renames = materialize(
        actions.filter((F.col("kind") == "rename") & (old_ticker != new_ticker))
        .groupBy(old_ticker.alias("ticker"), "ex_date")
        .agg(
            F.min("action_id").alias("step"),
            F.min_by(new_ticker, "action_id").alias("new_ticker"),
        )
    )
    rename_targets = renames.select(F.col("new_ticker").alias("ticker"), "ex_date")
    reverse_window = Window.partitionBy("ticker").orderBy(F.desc("ex_date"))
    next_step = F.last("step", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    successors = (
        renames.unionByName(rename_targets, allowMissingColumns=True)
        .groupBy("ticker", "ex_date")
        .agg(F.max("step").alias("step"))
        .select(
            F.col("ticker").alias("new_ticker"), "ex_date", next_step.alias("next_step")
        )
    )
    chains = resolve_chain_ends(renames.join(successors, ["new_ticker", "ex_date"]))
    chain_ends = renames.select("step", "new_ticker", "ex_date").toDF(
        "last_step", "final_ticker", "last_renamed_on"
    )
    return (
        renames.join(chains.withColumnRenamed("length", "hops"), "step")
        .join(chain_ends, "last_step")
        .select("ticker", "ex_date", "final_ticker", "hops", "last_renamed_on")
    )
