"""Test the ingest job and its output files."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from candlemill.errors import EmptyInputError
from candlemill.plans.ingest import ingest
from candlemill.sources.exports import dashboard_document, read_dashboard
from tests.support import frame, input_table

FETCHED_AT = datetime(2025, 6, 28, 2)
HEADER = "date,ticker,open,high,low,close,adjusted_close,volume\n"


@pytest.fixture
def frames(spark):
    dates = ["2025-06-28", "2025-06-27", "2023-01-05"]
    columns = {"Close": [9.0, 10.5, 3.0], "Volume": [1.0, 7.9]}
    rows = [
        frame(1, "elm-b", FETCHED_AT, dates, columns),
        frame(
            2, "FIR", FETCHED_AT, ["2025-06-26"], {"Adj Close": [1.0], "Open": [2.0]}
        ),
        {
            "frame_id": 3,
            "ticker": "HAZEL",
            "fetched_at": FETCHED_AT,
            "failure": "timed out",
        },
    ]
    return input_table(spark, "vendor_frames", rows)


def read_landing_files(warehouse):
    return {path.name: path.read_text() for path in Path(warehouse.landing).iterdir()}


def test_writes_one_file_per_ticker_sorted_by_date(frames, warehouse, caplog):
    result = ingest(frames, warehouse)
    assert read_landing_files(warehouse) == {
        "ELM_B.csv": f"{HEADER}2023-01-05,ELM-B,,,,3.0000,,\n2025-06-27,ELM-B,,,,10.5000,,7\n",
        "FIR.csv": f"{HEADER}2025-06-26,FIR,2.0000,,,,1.0000,\n",
    }
    assert (result.tickers, result.skipped_tickers, result.rows) == (2, 1, 3)
    assert (result.first_date, result.last_date) == (
        date(2023, 1, 5),
        date(2025, 6, 27),
    )
    assert "skipped 1 tickers" in caplog.text


def test_dashboard_export_is_compact_json(spark, frames, warehouse):
    ingest(frames, warehouse)
    part_files = Path(warehouse.dashboard).glob("*.json")
    elm_fields = '"dates":["2023-01-05","2025-06-27"],"close":[3.0,10.5],"volume":[0,7]'
    assert sorted(
        line for path in part_files for line in path.read_text().splitlines()
    ) == [
        f'{{"ticker":"ELM-B",{elm_fields}}}',
        '{"ticker":"FIR","dates":["2025-06-26"],"close":[null],"volume":[0]}',
    ]
    document = dashboard_document(
        read_dashboard(spark, warehouse.dashboard), ["elm-b", "OTHER"]
    )
    assert json.loads(document) == {"ELM-B": json.loads(f"{{{elm_fields}}}")}


def test_rerun_overwrites_only_files_for_requested_tickers(spark, frames, warehouse):
    ingest(frames, warehouse)
    files_before = read_landing_files(warehouse)
    result = ingest(frames, warehouse, tickers=["elm-b", "UNHEARD"], years=1)
    expected_csv = f"{HEADER}2025-06-27,ELM-B,,,,10.5000,,7\n"
    assert read_landing_files(warehouse) == files_before | {"ELM_B.csv": expected_csv}
    assert [row.ticker for row in result.report.filter("kept_rows = 0").collect()] == [
        "UNHEARD"
    ]
    assert read_dashboard(spark, warehouse.dashboard).count() == 1


def test_unsafe_tickers_cause_no_filename_collisions_or_path_traversal(
    spark, warehouse
):
    tickers = ["A-B", "A_B", "A/B", "../A", ".A", "A" * 300]
    rows = [
        frame(n, t, FETCHED_AT, ["2025-06-27"], {"Close": [1]})
        for n, t in enumerate(tickers)
    ]
    ingest(input_table(spark, "vendor_frames", rows), warehouse)
    assert len(read_landing_files(warehouse)) == len(tickers)


def test_ingest_without_bars_fails_before_writing(frames, warehouse):
    with pytest.raises(EmptyInputError):
        ingest(frames, warehouse, tickers=["HAZEL"])
    assert (
        not Path(warehouse.landing).exists() and not Path(warehouse.dashboard).exists()
    )
