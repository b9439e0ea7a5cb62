"""Test that incrementally updated marts match a full rebuild."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from candlemill.models.performance import performance_mart
from candlemill.models.rolling import MovingAverages, Volatility
from candlemill.plans.incremental import (
    CLOSES_SCHEMA,
    FirstDates,
    PerformanceMart,
    RollingMarts,
    apply_new_files,
    merge_changes_with_history,
)
from candlemill.sources.partitioned import create_bar_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar,
    collect_column,
    day,
    input_table,
    series,
    stored,
)

BARS = [
    *series("DAILY", (10 + n % 7 for n in range(450))),
    *series("FIXED", (20 + n % 5 for n in range(450))),
    *(make_bar("SPARSE", 4 * n, 5 + n % 3) for n in range(112)),
    *series("LATE", [4, 5], start=100),
]
DELIVERED_BARS = [
    make_bar("DAILY", 450, 99),
    make_bar("DAILY", 449, 11),
    make_bar("FIXED", 30, 0),
    make_bar("SPARSE", 445, 7),
    make_bar("LATE", 3, 1),
    make_bar("NEW", 450, 2),
]


def closes(spark, bars):
    return input_table(spark, "raw_prices", stored(bars)).select(
        "date", "ticker", "close"
    )


@pytest.fixture
def deliveries(spark):
    metadata = {"fetch_id": 1, "fetched_at": datetime(2025, 4, 1)}
    rows = [
        row | metadata | {"delivery_id": index}
        for index, row in enumerate(DELIVERED_BARS)
    ]
    return input_table(spark, "bar_deliveries", rows)


@pytest.fixture
def merged(spark):
    return closes(
        spark,
        {(row["ticker"], row["date"]): row for row in BARS + DELIVERED_BARS}.values(),
    )


def crash_and_retry_update(marts, deliveries_df, monkeypatch):
    """Simulate a storage failure just before the final commit, then retry the update."""

    def raise_storage_error(_):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(marts.closes, "upsert", raise_storage_error)
        marts.update(deliveries_df)
    marts.update(deliveries_df)


def test_rolling_marts_match_full_rebuild(
    spark, tmp_path, deliveries, merged, monkeypatch
):
    marts = RollingMarts(spark, str(tmp_path))
    marts.rebuild(closes(spark, BARS))
    crash_and_retry_update(marts, deliveries, monkeypatch)
    assert all(changes_df.isEmpty() for changes_df in marts.update(deliveries).values())
    for name, mart in {
        "moving_averages": MovingAverages(),
        "volatility": Volatility(),
    }.items():
        assert_same_rows(
            marts.tables[name].read().collect(), mart.build(merged).collect()
        )
    assert_same_rows(
        marts.closes.read().select(merged.columns).collect(), merged.collect()
    )


def test_performance_mart_matches_full_rebuild(
    spark, tmp_path, deliveries, merged, monkeypatch
):
    mart = PerformanceMart(spark, str(tmp_path))
    mart.rebuild(closes(spark, BARS))
    crash_and_retry_update(mart, deliveries, monkeypatch)
    assert mart.update(deliveries).isEmpty()
    assert_same_rows(mart.table.read().collect(), performance_mart(merged).collect())


def test_out_of_order_batches_keep_latest_delivery_per_key(spark, tmp_path):
    rng = random.Random(7)
    versions = [
        make_bar(rng.choice("AB"), rng.randrange(6), rng.randint(1, 3))
        for _ in range(30)
    ]
    # The second delivery of C to arrive repeats the stored close, but must supersede the third.
    versions += [make_bar("C", 0, 50), make_bar("C", 0, 20), make_bar("C", 0, 50)]
    log = [
        row
        | {"delivery_id": n, "fetch_id": 1, "fetched_at": datetime(2025, 4, 1 + n // 2)}
        for n, row in enumerate(versions)
    ]
    shuffled_log = rng.sample(log[:30], 30) + [log[30], log[32], log[31]]
    rolling = RollingMarts(spark, f"{tmp_path}/a")
    performance = PerformanceMart(spark, f"{tmp_path}/b")
    seed_bars = series("A", [9, 9], start=2)
    for marts in (rolling, performance):
        marts.rebuild(closes(spark, seed_bars))
        for batch_index in range(3):
            marts.update(
                input_table(spark, "bar_deliveries", shuffled_log[batch_index::3])
            )

    merged_df = closes(
        spark,
        {(row["ticker"], row["date"]): row for row in seed_bars + versions}.values(),
    )
    for name, mart in {
        "moving_averages": MovingAverages(),
        "volatility": Volatility(),
    }.items():
        assert_same_rows(
            rolling.tables[name].read().collect(), mart.build(merged_df).collect()
        )
    assert_same_rows(
        performance.table.read().collect(), performance_mart(merged_df).collect()
    )


def test_each_log_file_is_applied_once(spark, tmp_path):
    (log_dir := tmp_path / "log").mkdir()
    row_counts = []
    for name, num_rows in [("a", 1), ("b", 2), (None, None), ("a", 3)]:
        if name:
            table = make_arrow_table(
                "bar_deliveries", [{"delivery_id": num_rows}] * num_rows
            )
            pq.write_table(table, log_dir / f"{name} 100%.parquet")
        apply_new_files(
            spark,
            str(log_dir),
            f"{log_dir}-seen",
            lambda df: row_counts.append(df.count()),
        )
    assert row_counts == [1, 2, 3]


@pytest.mark.parametrize(
    ("ticker", "first_day", "quarters"),
    [("DAILY", 182, 3), ("NEW", 450, 3), ("LATE", 100, 4)],
)
def test_history_lookup_prunes_quarter_partitions(
    spark, tmp_path, ticker, first_day, quarters
):
    table = create_bar_table(spark, f"{tmp_path}/closes", CLOSES_SCHEMA)
    first_dates = FirstDates(spark, f"{tmp_path}/first_dates")
    table.replace(closes(spark, BARS))
    first_dates.note(table.read())
    history_df = merge_changes_with_history(
        table, first_dates.read(), closes(spark, [make_bar(ticker, 450, 99)]), reach=89
    )
    assert collect_column(history_df, "date")[0] == day(first_day)
    assert collect_column(history_df.filter("is_affected"), "date") == [day(450)]
    assert len({path.split("/")[-2] for path in history_df.inputFiles()}) == quarters


def test_performance_update_prunes_diff_columns_and_skips_rebalance(
    spark, tmp_path, deliveries, written_plans
):
    mart = PerformanceMart(spark, str(tmp_path))
    mart.rebuild(closes(spark, series("LATE", [4, 5], start=100)))
    changes_df = mart.update(deliveries).filter("ticker = 'LATE'")
    assert collect_column(changes_df, "indexed_performance", "date") == [100, 400, 500]
    diff_plan = next(plan for plan in written_plans if "AS change_type" in plan)
    assert "indexed_performance" not in diff_plan and "REBALANCE" not in "".join(
        written_plans
    )


def test_rolling_update_skips_rebalance(spark, tmp_path, deliveries, written_plans):
    marts = RollingMarts(spark, str(tmp_path))
    marts.rebuild(closes(spark, series("LATE", [3, 5], start=100)))
    changes_df = marts.update(deliveries)["moving_averages"].filter("ticker = 'LATE'")
    assert collect_column(changes_df, "sma_7d", "date") == [1, 2, 3]
    assert "REBALANCE" not in "".join(written_plans)
