"""Test model builds, data quality checks and pipeline orchestration."""

import functools
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill import settings
from candlemill.catalog import QUERIES
from candlemill.errors import (
    DataTestError,
    MissingModelError,
    ModelBuildError,
    PrimaryKeyError,
)
from candlemill.models.standings import monthly_standings
from candlemill.plans import build, refresh
from candlemill.plans.ingest import ticker_table
from candlemill.plans.migration import import_history
from candlemill.plans.repair import repair_restated
from candlemill.quality.constraints import (
    find_suspect_keys,
    evaluate_tests,
    key_violations,
    find_duplicate_fact_keys,
)
from candlemill.sources.files import Folder
from tests.support import (
    make_bar,
    collect_column,
    day,
    frame,
    input_table,
    price,
    series,
    stored,
)

NO_DELAY_RETRIES = refresh.RetryPolicy(delay_seconds=0)


@pytest.fixture
def prices(spark):
    return lambda *bars: input_table(spark, "raw_prices", stored(bars))


def crash(*_):
    raise OSError("storage is down")


def test_rebuild_fully_overwrites_previous_models(spark, prices, warehouse):
    build.build(prices(*series("OLD", [1, 2])), warehouse.models)
    current_df = prices(*series("NEW", [1, 2]))
    build.build(current_df, warehouse.models)
    for model_df in build.read_built_models(current_df, warehouse.models).values():
        assert set(collect_column(model_df, "ticker")) == {"NEW"}

    report_path = warehouse.report("test")
    build.check_warehouse(
        current_df, warehouse.models, ticker_table(spark, ["NEW"]), report_path
    )
    with pytest.raises(DataTestError, match="3 data tests failed"):
        build.check_warehouse(
            current_df, warehouse.models, ticker_table(spark, ["OLD"]), report_path
        )
    assert (
        collect_column(spark.read.parquet(report_path), "passed")
        == [False] * 3 + [True] * 20
    )


def test_fact_table_failure_skips_marts(prices, tmp_path, monkeypatch):
    monkeypatch.setattr(build, "fact_table", crash)
    with pytest.raises(ModelBuildError, match="fact"):
        build.build(prices(*series("FIR", [1, 2])), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_mart_failure_does_not_block_other_marts(prices, tmp_path, monkeypatch):
    monkeypatch.setitem(build.MARTS, "volatility", crash)
    with pytest.raises(ModelBuildError, match="volatility"):
        build.build(prices(*series("FIR", [1, 2])), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "fact",
        "moving_averages",
        "performance",
    }


def test_failed_write_preserves_previous_table(spark, prices, warehouse):
    build.build(prices(*series("OLD", [1, 2])), warehouse.models)
    current_df = prices(*series("NEW", [1, 2]))
    failing_marts = {
        "volatility": lambda df: df.select(F.raise_error("disk full").cast("int"))
    }
    with pytest.raises(ModelBuildError, match="volatility") as exc_info:
        build.build(
            current_df, warehouse.models, warehouse.report("build"), failing_marts
        )
    models = build.read_built_models(current_df, warehouse.models)
    assert [name for name, df in models.items() if df.first().ticker == "OLD"] == [
        "volatility"
    ]
    outcome = Folder(spark, warehouse.report("build")).read_json("1.json")
    assert outcome == {"succeeded": False, "models": exc_info.value.statuses}


def test_standings_use_marts_without_raw_prices(spark, prices, warehouse):
    calendar_df = input_table(
        spark, "market_calendar", [{"date": day(59), "is_open": False}]
    )
    with pytest.raises(MissingModelError, match="performance"):
        monthly_standings(spark, warehouse.models, calendar_df)
    closes = {
        "A": {0: 10, 30: 12, 58: 11, 59: 99},
        "B": {0: 10, 30: 11, 58: 15},
        "C": {58: 1},
    }
    bars = (
        make_bar(ticker, n, close)
        for ticker, history in closes.items()
        for n, close in history.items()
    )
    build.build(prices(*bars), warehouse.models)
    february_df = monthly_standings(spark, warehouse.models, calendar_df, first=day(31))
    assert sorted(
        february_df.select("ticker", "date", "rank_on_date", "places_gained").collect()
    ) == [
        ("A", day(58), 2, -1),
        ("B", day(58), 1, 1),
        ("C", day(58), 3, None),
    ]
    assert QUERIES["top_performers"](spark, warehouse.root).collect() == [
        ("A", 990, 890, 1)
    ]


def test_import_quarantines_primary_key_violations(spark, prices, warehouse):
    raw_df = prices(
        *(make_bar(ticker, 0, 1) for ticker in ("A", "A", "a", "", None, "ELEVENCHARS"))
    )
    expected = {"stored": 3, "repeated_key": 1, "missing_ticker": 1, "long_ticker": 1}
    assert (
        import_history(warehouse, raw_df)
        == import_history(warehouse, raw_df)
        == expected
    )
    warehouse.price_table.upsert(prices(make_bar("B", 0, 1), make_bar("B", 0, 2)))
    with pytest.raises(PrimaryKeyError, match="1 keys"):
        import_history(warehouse, raw_df)


@pytest.mark.parametrize(("series_rows", "is_crowded"), [(100, False), (3, True)])
def test_import_uses_except_all_only_for_skewed_quarters(
    prices, warehouse, configure, written_plans, series_rows, is_crowded
):
    configure(settings.SERIES_ROWS, series_rows)
    raw_df = prices(
        *(make_bar("A", 0, close) for close in (1, 2, None)), make_bar("B", 0, 7)
    )
    assert import_history(warehouse, raw_df.union(raw_df)) == {
        "stored": 2,
        "repeated_key": 6,
    }
    assert collect_column(warehouse.price_table.prices(), "close") == [2, 7]
    assert ("replicaterows" in "".join(written_plans)) == is_crowded


def test_uniqueness_check_persists_key_violations(spark, prices, tmp_path):
    raw_df = prices(
        make_bar("A", 0, 1),
        make_bar("a", 0, 2),
        make_bar("B", 0, None),
        make_bar("B", 0, None),
    )
    assert collect_column(
        find_duplicate_fact_keys(raw_df, f"{tmp_path}/keys"), "ticker"
    ) == ["A"]
    assert spark.read.parquet(f"{tmp_path}/keys").collect() == [("B", day(0), 2)]


def test_repair_rescales_each_bar_once(spark, prices, warehouse):
    warehouse.price_table.import_prices(
        prices(*series("A", [0.0003] + [9] * 6), make_bar("B", 0, 9))
    )
    response = frame(
        1,
        "a",
        datetime(2024, 2, 1),
        [day(n) for n in range(2, 8)],
        {"Close": [4.5] * 6},
    )
    frames_df = input_table(spark, "vendor_frames", [response])
    repaired_df = repair_restated(frames_df, warehouse)
    assert (
        collect_column(repaired_df, "action", "date")
        == ["rescaled"] * 2 + ["downloaded"] * 6
    )
    assert repair_restated(frames_df, warehouse).isEmpty()
    fact_df = spark.read.parquet(f"{warehouse.models}/fact")
    assert collect_column(fact_df, "close", "ticker", "date") == [
        price(0.0002),
        *[4.5] * 7,
        9,
    ]


def test_every_data_test_can_fail(spark, prices):
    invalid_df = prices(
        make_bar(None, None, None), make_bar("ODD", 0, None), make_bar("ODD", 1, 1)
    )
    invalid_df = invalid_df.withColumn("indexed_performance", invalid_df.close)
    models = dict.fromkeys(["raw", "staging", "fact", *build.MARTS], invalid_df)
    report = evaluate_tests(models, ticker_table(spark, ["FIR"])).collect()
    assert len(report) == 23 and not any(test.passed for test in report)
    assert {
        test.failures for test in report if test.test_name == "accepted_values"
    } == {1}


def test_primary_key_is_case_sensitive_ticker_and_date(prices):
    raw_df = prices(
        *(make_bar(ticker, 0, None) for ticker in ("A", "a", "B", "B", None))
    )
    violations = key_violations(find_suspect_keys(raw_df)).collect()
    assert {(row.ticker, row.row_count) for row in violations} == {("B", 2), (None, 1)}


def test_backfill_loads_only_tracked_tickers_and_logs_success(spark, warehouse):
    columns = {"Close": [1.0, 2.0], "Volume": [5.0, 5.0]}
    rows = [
        frame(n, t, datetime(2026, 1, 1), [day(0), day(1)], columns)
        for n, t in enumerate("AB")
    ]
    outcome = refresh.backfill(
        input_table(spark, "vendor_frames", rows), warehouse, ["A"]
    )
    run_log = refresh.RunLog(warehouse, "backfill")
    assert outcome.succeeded and run_log.outcomes() == [outcome]
    assert [path.name for path in Path(warehouse.landing).iterdir()] == ["A.csv"]
    assert (
        collect_column(warehouse.price_table.prices(), "ingested_at")
        == [run_log.run_time()] * 2
    )


class TestStepControl:
    """Test step execution order using stubs that record calls and raise configured errors."""

    @pytest.fixture(autouse=True)
    def stand_ins(self, spark, monkeypatch, warehouse):
        self.calls, self.failures = [], {}
        frames_df = input_table(spark, "vendor_frames", [])
        self.run = functools.partial(
            refresh.refresh,
            frames_df,
            warehouse,
            ["A"],
            "today",
            retries=NO_DELAY_RETRIES,
        )
        self.log = refresh.RunLog(warehouse, "today")
        for step in ("ingest", "load", "build", "check_warehouse"):
            monkeypatch.setattr(refresh, step, lambda *_, step=step: self.call(step))

    def call(self, step):
        self.calls.append(step)
        if self.failures.get(step):
            raise self.failures[step].pop()

    def test_failed_step_is_retried_twice(self):
        self.failures = {"load": [OSError()] * 2}
        assert self.run().succeeded
        assert self.calls == [
            "ingest",
            "load",
            "load",
            "load",
            "build",
            "check_warehouse",
        ]

    def test_aborted_run_resumes_at_first_incomplete_step(self):
        self.failures = {"build": [OSError()] * 3}
        with pytest.raises(OSError):
            self.run()
        assert self.calls == ["ingest", "load", "build", "build", "build"]
        assert self.run().succeeded
        assert self.calls[5:] == ["build", "check_warehouse"]
        assert [outcome.failed_step for outcome in self.log.outcomes()] == [
            "build",
            None,
        ]

    def test_rerun_after_completed_run_repeats_all_steps(self):
        self.failures = {"check_warehouse": [DataTestError("1 data test failed")]}
        assert [self.run().succeeded for _ in range(3)] == [False, True, True]
        assert self.calls == ["ingest", "load", "build", "check_warehouse"] * 3

    def test_aborted_run_restarts_when_arguments_change(self):
        self.failures = {"load": [OSError()] * 3}
        with pytest.raises(OSError):
            self.run(tickers=["A"])
        assert self.run(tickers=["A", "B"]).succeeded
        assert self.calls[4:] == ["ingest", "load", "build", "check_warehouse"]

    def test_data_test_failure_fails_run_without_retry(self):
        self.failures = {"check_warehouse": [DataTestError("1 data test failed")]}
        assert self.run() == refresh.RunOutcome("test", "1 data test failed")
        assert self.calls.count("check_warehouse") == 1


def test_refresh_compacts_upserted_prices_once_before_build(
    spark, prices, warehouse, monkeypatch
):
    table, build_inputs = warehouse.price_table, []
    table.import_prices(prices(*series("A", [1, 2])))
    table.upsert(prices(make_bar("A", 1, 3)))
    for step in ("ingest", "load", "check_warehouse"):
        monkeypatch.setattr(refresh, step, lambda *_: None)
    monkeypatch.setattr(refresh, "build", lambda df, *_: build_inputs.append(df))
    refresh.refresh(
        input_table(spark, "vendor_frames", []),
        warehouse,
        ["A"],
        retries=NO_DELAY_RETRIES,
    )
    data_dirs = {Path(path).parent for path in build_inputs[0].inputFiles()}
    assert len(data_dirs) == 1 and collect_column(build_inputs[0], "close") == [1, 3]
