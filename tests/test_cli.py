"""End-to-end CLI tests, from ingesting vendor responses to reporting."""

import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.catalog import QUERIES
from candlemill.cli import main
from candlemill.plans.incremental import PerformanceMart
from tests.support import (
    make_arrow_table,
    make_bar,
    collect_column,
    day,
    frame,
    series,
    stored,
    write_data_dir,
)

DELIVERY = make_bar(
    "FIR", 0, 4, delivery_id=1, fetch_id=1, fetched_at=datetime(2024, 1, 2)
)


@pytest.fixture
def data(tmp_path):
    metrics = {"Close": [3.0, 4.0], "Volume": [5.0, 5.0]}
    tables = {
        "raw_prices": stored(series("FIR", [1, 2])),
        "vendor_frames": [
            frame(1, "fir", datetime(2024, 2, 1), [day(1), day(2)], metrics)
        ],
        "bar_deliveries": [DELIVERY],
        "tracked_tickers": [{"ticker": "FIR"}],
    }
    return f"--data={write_data_dir(tmp_path / 'data', tables)}"


def test_subcommands_run_end_to_end(spark, data, warehouse, tmp_path, capsys):
    warehouse_arg = f"--warehouse={warehouse.root}"
    assert main(["build", warehouse_arg]) == main(["load", warehouse_arg]) == 1
    assert (
        main(["import", data, warehouse_arg])
        == main(["import", data, warehouse_arg])
        == 0
    )
    assert warehouse.price_table.prices().count() == 2
    assert main(["ingest", data, warehouse_arg, "--years=1", "--tickers", "fir"]) == 0
    assert (
        main(["load", warehouse_arg, "--strict"]) == main(["build", warehouse_arg]) == 0
    )
    assert main(["test", data, warehouse_arg]) == 0
    assert main(["test", data, warehouse_arg, "--tracked", "OTHER"]) == 1

    main(["dashboard", "FIR", warehouse_arg])
    assert json.loads(capsys.readouterr().out)["FIR"]["close"] == [3, 4]
    main(["sql", "SELECT max(indexed_performance) FROM performance", warehouse_arg])
    assert "400.0000" in capsys.readouterr().out
    main(["compact", warehouse_arg])
    main(["standings", data, warehouse_arg, "--first=2024-01-01"])
    assert "2024-01-03" in capsys.readouterr().out
    output_path = str(tmp_path / "output")
    main(
        [
            "query",
            "exponential_averages",
            f"--data={warehouse.root}",
            f"--output={output_path}",
        ]
    )
    assert collect_column(spark.read.parquet(output_path), "close", "date") == [1, 3, 4]


def test_refresh_exits_nonzero_when_data_tests_fail(data, warehouse):
    command = ["refresh", data, f"--warehouse={warehouse.root}", "--run-id=monday"]
    assert main([*command, "--tracked", "OTHER"]) == 1
    assert main(command) == 0


def test_update_builds_required_marts(spark, data, tmp_path):
    assert main(["update", data, f"--root={tmp_path}"]) == 0
    mart = PerformanceMart(spark, str(tmp_path / "ranked"))
    assert collect_column(mart.table.read(), "indexed_performance", "date") == [100, 50]


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    inbox, root = tmp_path / "inbox", tmp_path / "job"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("bar_deliveries", [DELIVERY]), inbox / "first.parquet"
    )
    assert (
        main(["stream", "watchlist-alerts", f"--inbox={inbox}", f"--root={root}"]) == 1
    )
    assert main(["stream", "archive", f"--inbox={inbox}", f"--root={root}"]) == 0
    assert len(list(root.glob("archive/data/*/part=2024-01-02/*.parquet"))) == 1


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(QUERIES)
