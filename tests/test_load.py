"""Test reading and loading landing files. The malformed lines are synthetic test data."""

from datetime import datetime

import pytest

from candlemill import settings
from candlemill.errors import EmptyInputError, LoadStoppedError, DateParseError
from candlemill.plans.load import load
from candlemill.sources.landing import archive_lines
from candlemill.sources.landing_folder import folder_lines, restore_folder
from candlemill.sources.prices import PriceTable
from candlemill.sources.tables import read_table
from tests import odd_market
from tests.support import (
    INGESTED_AT,
    assert_same_rows,
    make_bar,
    collect_column,
    day,
    input_table,
    make_landing_file_row,
    stored,
)

MONDAY = datetime(2024, 2, 5, 2)
TUESDAY = datetime(2024, 2, 6, 2)
HEADER = "date,ticker,close\n"


@pytest.fixture
def land(tmp_path):
    """Return a function that writes files to the landing directory and returns its path."""
    landing_dir = tmp_path / "incoming files"

    def write_files(files):
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(content, encoding="utf-8")
        return str(landing_dir)

    return write_files


def stored_rows(warehouse, *columns):
    return (
        warehouse.price_table.prices()
        .orderBy("ticker", "date")
        .select(*columns)
        .collect()
    )


@pytest.mark.parametrize("in_splits", [False, True])
def test_folder_lines_match_archive_lines(spark, tmp_path, configure, in_splits):
    bom_csv = (
        f"\ufeff\ufeff{'\r\n' * 40}{HEADER}{day(0)},A,1{' ' * 9000}\n\ufeff{day(1)},A,2"
    )
    names = ["marked.csv", ".hidden.csv", "a%20b.csv", "../outside.csv"]
    edge_cases = [
        make_landing_file_row(90 + n, MONDAY, name, bom_csv)
        for n, name in enumerate(names)
    ]
    files_df = input_table(
        spark, "landing_files", odd_market.landing_files() + edge_cases
    )
    restore_folder(files_df, str(tmp_path))
    if in_splits:
        configure(settings.WHOLE_FILE_BYTES, 50)
        configure("spark.sql.files.maxPartitionBytes", 48)
    assert_same_rows(
        folder_lines(spark, str(tmp_path), MONDAY).drop("file_id").collect(),
        archive_lines(files_df).drop("file_id").collect(),
    )


def test_each_file_is_parsed_with_its_own_header(land, warehouse, caplog):
    landing_dir = land(
        {
            "A.csv": "date,ticker,open,high,low,close,volume\n2024-01-01,007,1,1,1,2,100.0\n",
            "B.csv": "Close, Adj Close ,TICKER,Date\n3,4,NA,2024-01-01\noops,4,NA,2024-01-02\n",
            "C.csv": HEADER,
            "D.csv.tmp": f"{HEADER}2024-01-01,D,1\n",
        }
    )
    result = load(landing_dir, warehouse, MONDAY)
    assert stored_rows(
        warehouse, "ticker", "close", "adjusted_close", "volume", "ingested_at"
    ) == [
        ("007", 2, 2, 100, MONDAY),
        ("NA", 3, 4, None, MONDAY),
    ]
    assert warehouse.quarantine.read().drop("file_id").collect() == [
        (MONDAY, 3, "B.csv", "bad_close", "oops,4,NA,2024-01-02")
    ]
    assert (result.upserted_rows, result.rejected_rows, result.skipped_files) == (
        2,
        1,
        1,
    )
    assert collect_column(result.report, "accepted_rows", "file_name") == [1, 1, 0]
    assert "2 files lack columns" in caplog.text


def test_load_upserts_last_line_per_key(spark, land, warehouse):
    seed_bars = [
        make_bar("FIR", 0, 1, volume=5),
        make_bar("FIR", 1, 1, volume=5),
        make_bar("fir", 0, 1, volume=5),
    ]
    warehouse.price_table.import_prices(
        input_table(spark, "raw_prices", stored(seed_bars))
    )
    first_csv = f"{HEADER}{day(0)},FIR,2\n"
    last_csv = f"{HEADER}{day(0)},FIR,4\n{day(0)},FIR,3\n"
    load(land({"FIR_fix.csv": last_csv, "FIR.csv": first_csv}), warehouse, MONDAY)
    assert stored_rows(warehouse, "ticker", "close", "volume", "ingested_at") == [
        ("FIR", 3, None, MONDAY),
        ("FIR", 1, 5, INGESTED_AT),
        ("fir", 1, 5, INGESTED_AT),
    ]


def test_stopped_load_commits_whole_files_and_resumes_on_restart(land, warehouse):
    landing_dir = land(
        {
            "batch_ts=2024-02-05T02.00.00/A.csv": f"{HEADER}{day(0)},A,1\n{day(1)},A,1\nbad\n",
            "batch_ts=2024-02-06T02.00.00/A.csv": f"{HEADER}{day(1)},A,2\n{day(200)},A,2\n",
        }
    )
    with pytest.raises(LoadStoppedError):
        load(landing_dir, warehouse, runs_per_commit=1, should_stop=lambda: True)
    assert stored_rows(warehouse, "close", "ingested_at") == [(1, MONDAY), (1, MONDAY)]
    assert collect_column(warehouse.quarantine.read(), "line_text") == ["bad"]
    for _ in range(2):
        load(landing_dir, warehouse)
        expected = [(1, MONDAY), (2, TUESDAY), (2, TUESDAY)]
        assert stored_rows(warehouse, "close", "ingested_at") == expected
        assert warehouse.quarantine.read().count() == 1


def test_strict_load_raises_on_invalid_date_and_writes_nothing(land, warehouse):
    landing_dir = land({"A.csv": f"{HEADER}{day(0)},A,1\n31.01.2024,A,1\n"})
    with pytest.raises(DateParseError, match="A.csv, line 3"):
        load(landing_dir, warehouse, strict=True)
    assert not warehouse.price_table.exists()


@pytest.mark.parametrize("files", [{}, {"notes.txt": "hello"}])
def test_load_without_csv_files_raises(land, warehouse, files):
    with pytest.raises(EmptyInputError):
        load(land(files), warehouse)
    assert not warehouse.price_table.exists()


def test_empty_file_is_skipped_and_logged(land, warehouse, caplog):
    result = load(land({"A.csv": ""}), warehouse)
    assert (result.upserted_rows, result.skipped_files) == (0, 1)
    assert warehouse.price_table.exists() and "1 files hold no bar" in caplog.text


def test_reload_processes_only_files_with_changed_content(land, warehouse):
    def make_csv(ticker, *closes):
        return HEADER + "".join(
            f"{day(n)},{ticker},{close}\n" for n, close in enumerate(closes)
        )

    def read_state():
        return stored_rows(warehouse, "*"), sorted(
            warehouse.quarantine.read().collect()
        )

    landing_dir = land(
        {"_A.csv": make_csv("A", 1, "bad"), ".B.csv": make_csv("B", 1), "C.csv": ""}
    )
    assert load(landing_dir, warehouse, MONDAY).upserted_rows == 2
    state_before = read_state()
    version = warehouse.price_table.version()
    land({"_A.csv": make_csv("A", 1, "bad")})
    assert load(landing_dir, warehouse).files == 0
    assert read_state() == state_before and warehouse.price_table.version() == version

    report = load(
        land({".B.csv": make_csv("B", 2, 3)}), warehouse, TUESDAY, full_report=True
    ).report
    counts_df = report.select(
        "file_name", "status", "inserted_rows", "updated_rows", "warned"
    )
    assert sorted(counts_df.collect()) == [
        (".B.csv", "changed", 1, 1, False),
        ("C.csv", "unchanged", 0, 0, False),
        ("_A.csv", "unchanged", 0, 0, False),
    ]
    expected = [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)]
    assert stored_rows(warehouse, "close", "ingested_at") == expected
    assert warehouse.quarantine.read().count() == 1


def test_retry_after_crash_keeps_original_batch_timestamp(land, warehouse, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    landing_dir = land({"A.csv": f"{HEADER}{day(0)},A,1\nbad\n"})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PriceTable, "upsert_lines", raise_storage_error)
        load(landing_dir, warehouse, MONDAY)
    assert collect_column(load(landing_dir, warehouse, TUESDAY).report, "status") == [
        "new"
    ]
    assert stored_rows(warehouse, "ingested_at") == [(MONDAY,)]
    assert collect_column(warehouse.quarantine.read(), "batch_ts") == [MONDAY]


def test_single_line_load_writes_only_one_row(spark, sample, land, warehouse):
    table = warehouse.price_table
    table.import_prices(read_table(spark, sample, "raw_prices"))
    dirs_before = table.version().folders
    load(land({"A.csv": f"{HEADER}{day(0)},A,1\n"}), warehouse)
    dirs_after = table.version().folders
    new_dir = dirs_after["2024-01-01"].pop()
    assert (
        dirs_after == dirs_before
        and spark.read.parquet(f"{table.path}/{new_dir}").count() == 1
    )
