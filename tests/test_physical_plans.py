"""Test the physical plan properties that matter at scale: scans and shuffle counts."""

import re

import pytest

from candlemill import settings
from candlemill.catalog import QUERIES
from candlemill.data_folder import DataFolder
from candlemill.models.fact import fact_table
from candlemill.models.performance import latest_leaderboard, performance_mart
from candlemill.models.rolling import MovingAverages, Volatility
from candlemill.plans.load import lines_to_load, utc_now
from candlemill.quality.landing_audit import archive_outcomes
from candlemill.sources.csv_bars import parse_lines
from candlemill.sources.landing import archive_lines
from candlemill.sources.landing_folder import folder_lines
from tests.support import make_bar, collect_column, input_table, series, stored


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_fact_table_requires_no_shuffle(spark, sample, plan_of):
    plan = plan_of(fact_table(DataFolder(spark, sample).staged))
    assert count("Exchange", plan) == 0 and "IsNotNull(close)" in plan


@pytest.mark.parametrize("mart", [MovingAverages(), Volatility()])
def test_rolling_mart_prunes_columns_and_shuffles_and_sorts_once(
    spark, sample, plan_of, mart
):
    plan = plan_of(mart.build(fact_table(DataFolder(spark, sample).staged)))
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert "ReadSchema: struct<date:date,ticker:string,close:decimal(14,4)>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "bar_revision_history",
        "exponential_averages",
        "forward_filled_closes",
        "max_drawdown",
        "missing_trading_days",
        "price_spikes",
        "risk_reward_by_year",
        "score_news_days",
        "sma_crossovers",
        "trend_reversal_points",
        "unusual_range_days",
        "weekly_monthly_bars",
        "yearly_breakouts",
    ],
)
def test_per_series_query_shuffles_once(spark, sample, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample))
    assert count("Exchange", plan) == 1 and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["detect_restated_history", "reconcile_store_with_deliveries"]
)
def test_comparison_query_shuffles_each_side_once(
    spark, sample, plan_of, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.TASK_ROWS, 1)
    assert count("Exchange", plan_of(QUERIES[name](spark, sample))) == 2


def test_watchlist_semi_join_runs_before_shuffle(spark, sample, plan_of):
    tree = plan_of(DataFolder(spark, sample).watched_bars).partition("\n\n")[0]
    assert tree.index("- Exchange") < tree.index("BroadcastHashJoin LeftSemi")
    assert tree.count("- Exchange") == 1


@pytest.fixture
def counted(spark):
    """Return a helper that instruments a DataFrame to count its scans across all jobs."""

    def track_scans(df):
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return track_scans


def test_leaderboard_scans_prices_twice(spark, odd, counted):
    staged_df, get_scan_count = counted(DataFolder(spark, odd).staged)
    assert latest_leaderboard(staged_df).collect() and get_scan_count() == 2


def test_load_summary_parses_lines_once(spark, odd, counted):
    files_df = DataFolder(spark, odd).table("landing_files")
    lines_df, get_scan_count = counted(archive_lines(files_df))
    assert (
        archive_outcomes(files_df, parse_lines(lines_df, ["close"])).collect()
        and get_scan_count() == 1
    )


def test_regular_landing_files_parse_without_shuffle_or_python_udf(
    spark, tmp_path, plan_of
):
    (tmp_path / "A.csv").write_text("date,ticker,close\n2024-01-01,A,1\n")
    plan = plan_of(lines_to_load(folder_lines(spark, str(tmp_path), utc_now())))
    assert count("Exchange", plan) == 0 and "EvalPython" not in plan


@pytest.mark.parametrize("ranking_rows", [1, 100])
def test_ranking_uses_one_shuffle_that_excludes_sort_key(
    spark, plan_of, configure, ranking_rows
):
    configure(settings.RANKING_ROWS, ranking_rows)
    bars = [*series("A", [1, 2]), *series("B", [2, 6]), *series("C", [3, 6])]
    mart_df = performance_mart(input_table(spark, "raw_prices", stored(bars)))
    (shuffle_input,) = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_of(mart_df), re.MULTILINE
    )
    assert not re.search(r"_order|_w\d", shuffle_input)
    assert collect_column(mart_df, "rank_on_date", "date", "ticker") == [
        1,
        1,
        1,
        2,
        1,
        2,
    ]


def test_price_import_writes_compressed_files_without_shuffle(
    spark, warehouse, written_plans
):
    table = warehouse.price_table
    bars = [make_bar("A", 0, 1), make_bar("A", 200, 2)]
    table.import_prices(input_table(spark, "raw_prices", stored(bars)))
    assert "Exchange" not in "".join(written_plans)
    assert all(path.endswith(".zstd.parquet") for path in table.read().inputFiles())
    assert collect_column(table.prices(), "close") == [1, 2]
