"""Test stored tables and scratch space: commits are atomic and cleanup preserves unrelated files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill import settings
from candlemill.errors import CandlemillError, ConcurrentWriteError
from candlemill.sources.files import Folder
from candlemill.sources.partitioned import KeyedTable, create_bar_table
from candlemill.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_path,
    short_lived_tables,
)
from tests.support import day

SCHEMA = "ticker string, date date, value int"


@pytest.fixture
def table(spark, tmp_path):
    return create_bar_table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def rows(spark):
    def make_df(values_by_day):
        return spark.createDataFrame(
            [("FIR", day(n), v) for n, v in values_by_day.items()], SCHEMA
        )

    return make_df


def values(df):
    return [row.value for row in df.orderBy("date").collect()]


def test_missing_table_reads_empty_and_create_is_idempotent(table, rows):
    assert not table.exists() and table.read().collect() == []
    table.create()
    table.upsert(rows({0: 1}))
    table.create()
    assert table.version().number == 2 and values(table.read()) == [1]


def test_upsert_applies_nulls_without_rewriting_files(table, rows):
    table.replace(rows({0: 1, 1: 2, 200: 3}))
    snapshot_df = table.read()
    table.upsert(rows({1: None, 2: 4}))
    assert values(table.read()) == [1, None, 4, 3]
    assert values(table.read(["2024-07-01"])) == [3]
    assert values(snapshot_df) == [1, 2, 3]
    assert table.superseded_folders() == []


def test_partition_is_compacted_when_write_limit_is_exceeded(table, rows, configure):
    configure(settings.PARTITION_WRITES, 2)
    table.replace(rows({0: 1, 200: 1}))
    unchanged_folders = table.version().folders["2024-07-01"]
    table.upsert(rows({0: 2}))
    table.upsert(rows({0: 3}), batch_id=7)
    version = table.version()
    assert (
        len(version.folders["2024-01-01"]) == 1
        and version.folders["2024-07-01"] == unchanged_folders
    )
    assert version.batch_id == 7 and len(table.superseded_folders()) == 3
    table.upsert(rows({200: 4}))
    assert values(table.read()) == [3, 4]


def test_small_upserts_do_not_rewrite_large_base_files(spark, table, rows, configure):
    configure(settings.PARTITION_WRITES, 3)
    bulk_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")), F.lit(day(0)), "id"
    )
    table.replace(rows({0: -1, 1: -1}).union(bulk_df))
    (base_folder,) = table.version().folders["2024-01-01"]
    for value in range(20):
        table.upsert(rows({0: value}))
    folders = table.version().folders["2024-01-01"]
    assert folders[0] == base_folder and len(folders) <= 3
    assert values(table.read().filter("ticker = 'FIR'")) == [19, -1]
    assert table.read().count() == 20_002


def test_precedence_column_overrides_write_order(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["date"], precedence=F.col("value")
    )
    table.upsert(rows({0: 5, 1: 5}))
    table.upsert(rows({0: 4, 1: 6}))
    assert values(table.read()) == [5, 6]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows({0: 1}))
    failing_expr = F.when(F.col("value") == 3, F.raise_error("disk full")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(rows({0: 2, 200: 3}).withColumn("value", failing_expr))
    assert values(table.read()) == [1]


def test_concurrent_write_is_rejected(table, rows, monkeypatch):
    stale_version = table.version()
    table.upsert(rows({0: 1}))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows({0: 2}))


def test_last_number_returns_highest_file_number(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(20):
        assert folder.last_number() == number
        folder.create_json(f"{number + 1}.json", {})


def test_existing_folder_is_rejected_as_scratch_space(spark, tmp_path):
    with pytest.raises(FileExistsError), Folder(
        spark, str(tmp_path)
    ).create_for_block():
        pass
    assert tmp_path.exists()


def test_temporary_tables_are_deleted_on_context_exit(spark):
    def get_local_path(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    materialized_df = materialize(spark.range(3))
    with short_lived_tables(spark) as materialize_temp:
        temp_file = get_local_path(materialize_temp(spark.range(3)))
        assert temp_file.exists()
    assert not temp_file.exists() and get_local_path(materialized_df).exists()


def test_cluster_requires_shared_checkpoint_dir():
    class ClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(CandlemillError, match=CHECKPOINT_DIR_KEY):
        scratch_path(ClusterSession(), "rows")
