"""Entry points that run each analysis on a data folder with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    charts,
    corporate_actions,
    correlation,
    factors,
    indicators,
    market,
    peers,
    rankings,
    revisions,
    risk,
    risk_parity,
    signals,
    watchlists,
)
from candlemill.data_folder import DataFolder
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import replace_table


def close_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closes over the last 1, 3, 6 and 12 months and over all time."""
    data = DataFolder(spark, data_dir)
    return charts.build_close_series(data.bars, data.as_of)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's volume and its share of that day's total."""
    return charts.compute_volume_shares(DataFolder(spark, data_dir).single_bars)


def rebased_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase closes to 100 at the start of the one-year, two-year and all-time ranges."""
    data = DataFolder(spark, data_dir)
    return charts.build_rebased_series(data.bars, data.as_of)


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return charts.resample_bars(DataFolder(spark, data_dir).bars)


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 7-bar SMA crosses the 30-bar SMA."""
    return signals.detect_crossovers(DataFolder(spark, data_dir).bars)


def crossover_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 7, 30 and 90 bars after bullish and bearish crossovers."""
    return signals.compute_crossover_forward_returns(DataFolder(spark, data_dir).bars)


def unusual_range_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose range is at least three times the ticker's recent mean."""
    return signals.detect_wide_range_bars(DataFolder(spark, data_dir).bars)


def yearly_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that set a new one-year high or low."""
    return signals.detect_breakouts(DataFolder(spark, data_dir).bars)


def trend_reversal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and troughs followed by a 10% reversal in the close."""
    return signals.detect_reversals(DataFolder(spark, data_dir).bars)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans of 7, 30 and 90."""
    return indicators.compute_emas(DataFolder(spark, data_dir).bars)


def smoothed_strength_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range."""
    return indicators.compute_rsi_and_atr(DataFolder(spark, data_dir).bars)


def volatility_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by their latest annualised volatility."""
    return risk.rank_by_volatility(DataFolder(spark, data_dir).bars)


def risk_reward_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's annual return with its volatility and worst daily returns."""
    return risk.compute_yearly_risk_return(DataFolder(spark, data_dir).bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery."""
    return risk.compute_max_drawdowns(DataFolder(spark, data_dir).bars)


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta over a rolling window of 90 returns."""
    return risk.compute_rolling_betas(DataFolder(spark, data_dir).bars)


def top_performers_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers with a bar on the latest date by trailing 12-month return."""
    data = DataFolder(spark, data_dir)
    return rankings.rank_by_trailing_return(data.bars, data.as_of)


def compound_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by compound annual growth rate (CAGR) over the last five years."""
    data = DataFolder(spark, data_dir)
    return rankings.rank_by_cagr(data.bars, data.as_of)


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns by decile of prior six-month momentum."""
    return rankings.compute_momentum_deciles(DataFolder(spark, data_dir).bars)


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's streaks in the top decile of the daily performance ranking."""
    return rankings.find_leader_streaks(DataFolder(spark, data_dir).bars)


def approx_performance_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bar's performance percentile within its date."""
    return rankings.compute_performance_percentiles(DataFolder(spark, data_dir).bars)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and tickers above their 30-bar SMA per date."""
    return market.compute_daily_breadth(DataFolder(spark, data_dir).bars)


def sector_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns per sector and market-wide, with each month's top ticker."""
    data = DataFolder(spark, data_dir)
    return market.compute_sector_returns(data.bars, data.table("tracked_tickers"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each month's daily returns across all tickers."""
    return market.compute_monthly_return_quantiles(DataFolder(spark, data_dir).bars)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of returns."""
    return factors.compute_market_factor(DataFolder(spark, data_dir).bars)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by the last year of returns."""
    data = DataFolder(spark, data_dir)
    return peers.find_similar_tickers(data.bars, data.as_of)


def watchlist_sma_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and 30-bar SMA of every ticker on a watchlist."""
    data = DataFolder(spark, data_dir)
    return watchlists.build_sma_overlay(data.watched_bars, data.table("watchlists"))


def watchlist_portfolio_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted portfolio index (base 100) for each watchlist."""
    data = DataFolder(spark, data_dir)
    return watchlists.compute_portfolio_indexes(
        data.watched_bars, data.table("watchlists")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of tickers that share a watchlist."""
    data = DataFolder(spark, data_dir)
    return correlation.compute_pairwise_correlations(
        data.watched_bars, data.table("watchlists")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watched tickers into connected components of strongly correlated pairs."""
    data = DataFolder(spark, data_dir)
    return correlation.find_correlated_groups(
        data.watched_bars, data.table("watchlists")
    )


def watchlist_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity weights, so a watchlist's tickers contribute equally to its volatility."""
    data = DataFolder(spark, data_dir)
    return risk_parity.compute_risk_parity_weights(
        data.watched_bars, data.table("watchlists"), data.as_of
    )


def adjust_for_splits_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for all later splits and dividends."""
    data = DataFolder(spark, data_dir)
    return corporate_actions.compute_adjusted_closes(
        data.bars, data.table("corporate_actions")
    )


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker's rename chain to its final symbol."""
    return corporate_actions.resolve_final_symbols(
        DataFolder(spark, data_dir).table("corporate_actions")
    )


def total_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each company's adjusted history across renames, rebased to 100."""
    data = DataFolder(spark, data_dir)
    history = corporate_actions.build_continuous_histories(
        data.prices, data.table("corporate_actions")
    )
    return replace_table(history, scratch_path(spark, "total_return"))


def latest_bar_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the download log, keeping the latest bar per ticker and date."""
    return revisions.get_latest_bars(
        DataFolder(spark, data_dir).table("bar_deliveries")
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each downloaded bar with its validity interval."""
    return revisions.build_bar_version_history(
        DataFolder(spark, data_dir).table("bar_deliveries")
    )


def leaderboard_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time leaderboard per download date, using only the data known by then."""
    return revisions.build_point_in_time_leaderboards(
        DataFolder(spark, data_dir).table("bar_deliveries")
    )
