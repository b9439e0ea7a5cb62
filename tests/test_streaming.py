"""Test that stream output is unaffected by arrival order, batch boundaries, crashes or restarts."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill import settings
from candlemill.data_folder import DataFolder
from candlemill.plans.ingest import ingest
from candlemill.plans.load import load
from candlemill.plans.warehouse import Warehouse
from candlemill.sources.tables import read_table
from candlemill.streaming.alerts import CorrectionAlerts, WatchlistAlerts
from candlemill.streaming.archive import DeliveryArchive
from candlemill.streaming.feeds import follow, replay_as_stream
from candlemill.streaming.landing import FolderIngest, LandingUpsert
from candlemill.streaming.marts import LiveLeaderboard, LiveMovingAverages
from candlemill.streaming.monitoring import FeedQuality, FeedSessions
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_bar,
    collect_column,
    day,
    frame,
    input_table,
)


def landing_upsert(spark, root, folder):
    job = LandingUpsert(spark, root)
    if not job.warehouse.price_table.exists():
        job.warehouse.price_table.import_prices(DataFolder(spark, folder).keyed_prices)
    return job


def watchlist_alerts(spark, root, folder):
    return WatchlistAlerts(spark, root, read_table(spark, folder, "watchlists"))


def make_job_factory(job_class):
    return lambda spark, root, folder: job_class(spark, root)


JOBS = {
    "stream_landing_upsert": landing_upsert,
    "stream_watchlist_alerts": watchlist_alerts,
    "stream_correction_alerts": make_job_factory(CorrectionAlerts),
    "stream_live_leaderboard": make_job_factory(LiveLeaderboard),
    "stream_moving_averages": make_job_factory(LiveMovingAverages),
    "stream_archive_deliveries": make_job_factory(DeliveryArchive),
    "stream_feed_quality": make_job_factory(FeedQuality),
    "stream_feed_sessions": make_job_factory(FeedSessions),
}


def inject_crash_after(step):
    def run_then_crash(*args):
        step(*args)
        raise OSError("the machine went away")

    return run_then_crash


def make_delivery(delivery_id, fetch_day, close=1):
    metadata = {
        "delivery_id": delivery_id,
        "fetch_id": 1,
        "fetched_at": datetime(2025, 4, fetch_day),
    }
    return make_bar("FIR", 0, close) | metadata


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_sql_after_crash_and_restart(
    spark, odd, tmp_path, configure, name
):
    configure(settings.PARTITION_WRITES, 2)
    root = str(tmp_path / "job")
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    failing_job = JOBS[name](spark, root, odd)
    events = pq.read_table(Path(odd) / f"{failing_job.input_table}.parquet")
    first_indices, second_indices = np.array_split(
        np.random.default_rng(1).permutation(events.num_rows), 2
    )
    stream_df = follow(spark, str(source_dir), failing_job.input_table)

    pq.write_table(events.take(first_indices), source_dir / "first.parquet")
    failing_job.write_batch = inject_crash_after(failing_job.write_batch)
    with pytest.raises(StreamingQueryException, match="the machine went away"):
        failing_job.catch_up(stream_df)
    assert not failing_job.result().isEmpty()

    pq.write_table(events.take(second_indices), source_dir / "second.parquet")
    assert_matches_sql(JOBS[name](spark, root, odd).catch_up(stream_df), name, odd)


def test_late_delivery_merges_sessions_despite_crash_between_commits(
    spark, tmp_path, monkeypatch
):
    job = FeedSessions(spark, str(tmp_path))

    def process_batch(batch_id, *rows):
        job.write_batch(
            job.transform(input_table(spark, "bar_deliveries", rows)), batch_id
        )

    process_batch(0, make_delivery(1, fetch_day=1), make_delivery(2, fetch_day=7))
    assert collect_column(job.result(), "deliveries") == [1, 1]
    late_and_duplicate_rows = make_delivery(3, fetch_day=4), make_delivery(
        1, fetch_day=1
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.seen, "append", inject_crash_after(lambda df: None))
        process_batch(1, *late_and_duplicate_rows)
    process_batch(1, *late_and_duplicate_rows)
    assert collect_column(job.result(), "deliveries") == [3]


def test_running_job_updates_result_after_each_batch(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    job = CorrectionAlerts(spark, str(tmp_path / "job"))
    query = job.start(
        follow(spark, str(source_dir), job.input_table), every="200 milliseconds"
    )
    try:
        for index, (close, expected) in enumerate(
            [(100, []), (102, [102]), (100, [100])], 1
        ):
            temp_file = tmp_path / "draft"
            pq.write_table(
                make_arrow_table(job.input_table, [make_delivery(index, index, close)]),
                temp_file,
            )
            temp_file.rename(source_dir / f"{index}.parquet")
            query.processAllAvailable()
            assert collect_column(job.result(), "latest_close") == expected
    finally:
        query.stop()


def test_empty_watchlists_produce_no_alerts(spark, odd, empty, tmp_path):
    job = watchlist_alerts(spark, str(tmp_path), empty)
    query = job.start(replay_as_stream(spark, odd, job.input_table, batches=3))
    query.awaitTermination()
    assert len(query.recentProgress) == 3 and job.result().isEmpty()


def test_streaming_load_matches_batch_load_across_ingests(spark, tmp_path):
    job = FolderIngest(spark, str(tmp_path / "streamed"), bytes_per_commit=200)
    batch_warehouse = Warehouse(spark, str(tmp_path / "loaded"))
    assert job.catch_up(job.follow(batch_warehouse.landing)).isEmpty()
    for closes in ([1.0, 1.0], [1.0, 5.0, 6.0]):
        dates = [day(n) for n in range(len(closes))]
        response = frame(
            len(closes), "A", datetime(2024, 2, 1), dates, {"Close": closes}
        )
        ingest(input_table(spark, "vendor_frames", [response]), batch_warehouse)
        # This file is written last but sorts first by name, so it has lower precedence in both loads.
        duplicate_csv = f"date,ticker,close\n{day(0)},A,{len(closes)}\nmade-up junk\n"
        Path(batch_warehouse.landing, "A (1).csv").write_text(duplicate_csv)
        assert (
            collect_column(
                job.catch_up(job.follow(batch_warehouse.landing)), "close", "date"
            )
            == closes
        )
        load(batch_warehouse.landing, batch_warehouse)
    price_dfs = (
        wh.price_table.prices().drop("ingested_at")
        for wh in (job.warehouse, batch_warehouse)
    )
    assert_same_rows(*(df.collect() for df in price_dfs))
    assert (
        collect_column(job.warehouse.quarantine.read(), "file_name")
        == ["A (1).csv"] * 2
    )


def test_backlog_is_split_into_size_limited_batches(spark, tmp_path, configure):
    configure(settings.BATCH_BYTES, 1)
    (source_dir := tmp_path / "inbox").mkdir()
    for index in (1, 2):
        deliveries = make_arrow_table("bar_deliveries", [make_delivery(index, index)])
        pq.write_table(deliveries, source_dir / f"{index}.parquet")
    job = DeliveryArchive(spark, str(tmp_path / "job"))
    query = job.start(job.follow(str(source_dir)))
    query.awaitTermination()
    assert len(query.recentProgress) == 2 and collect_column(
        job.result(), "delivery_id"
    ) == [1, 2]
