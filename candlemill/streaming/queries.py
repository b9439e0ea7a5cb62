"""Run each streaming job to completion by replaying a data folder's log in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.data_folder import DataFolder
from candlemill.plans.warehouse import Warehouse
from candlemill.sources.scratch import scratch_path
from candlemill.sources.tables import read_table
from candlemill.streaming.alerts import CorrectionAlerts, WatchlistAlerts
from candlemill.streaming.archive import DeliveryArchive
from candlemill.streaming.feeds import replay_as_stream
from candlemill.streaming.landing import LandingUpsert
from candlemill.streaming.marts import LiveLeaderboard, LiveMovingAverages
from candlemill.streaming.monitoring import FeedQuality, FeedSessions


def stream_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed landing files into a copy of the price table and return it."""
    warehouse = Warehouse.temporary(spark, DataFolder(spark, data_dir).keyed_prices)
    return LandingUpsert(spark, warehouse.root).catch_up(
        replay_as_stream(spark, data_dir, "landing_files")
    )


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, base-100 performance and rank."""
    job = LiveLeaderboard(spark, scratch_path(spark, "leaderboard"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the moving-average mart from the latest delivery of each bar."""
    job = LiveMovingAverages(spark, scratch_path(spark, "moving_averages"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive or quarantine each delivery exactly once and return the stored rows."""
    job = DeliveryArchive(spark, scratch_path(spark, "archive"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invalid rows, null volumes and distinct tickers per fetch hour."""
    job = FeedQuality(spark, scratch_path(spark, "feed_quality"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's deliveries, splitting on gaps longer than a weekend."""
    job = FeedSessions(spark, scratch_path(spark, "feed_sessions"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close differs by more than 1% across deliveries."""
    job = CorrectionAlerts(spark, scratch_path(spark, "correction_alerts"))
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per watchlist, ticker and date with an intraday move of at least 5%."""
    watchlists = read_table(spark, data_dir, "watchlists")
    job = WatchlistAlerts(spark, scratch_path(spark, "watchlist_alerts"), watchlists)
    return job.catch_up(replay_as_stream(spark, data_dir, "bar_deliveries"))
