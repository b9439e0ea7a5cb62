"""Load job: upsert CSV files from the landing folder into the price table.

The warehouse tracks the latest version of every file. A load processes only new and changed files,
so its cost scales with the changes, and reloading an unchanged folder is a no-op.
"""

import itertools
import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import EmptyInputError, LoadStoppedError, DateParseError
from candlemill.plans.warehouse import Warehouse
from candlemill.quality.landing_audit import file_outcomes
from candlemill.schemas import BAR_COLUMNS, BAR_KEY
from candlemill.session import run_concurrently
from candlemill.sources.csv_bars import (
    is_accepted,
    parse_lines,
    rejected_lines,
    deduplicate_lines,
)
from candlemill.sources.landing import FILE_COLUMNS, LINE_COLUMNS
from candlemill.sources.landing_folder import (
    UNCHANGED,
    Splits,
    file_versions,
    find_csv_files,
    run_time_column,
)
from candlemill.sources.prices import PriceTable
from candlemill.sources.scratch import short_lived_tables

log = logging.getLogger(__name__)

_ROW_COUNTS = ("accepted_rows", "rejected_rows")
_KEY_COUNTS = ("inserted_rows", "updated_rows")


@dataclass(frozen=True)
class LoadResult:
    """The stored per-file report of a load, and its totals over the new and changed files."""

    report: DataFrame
    files: int
    skipped_files: int
    incomplete_files: int
    upserted_rows: int
    rejected_rows: int


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def lines_to_load(lines: DataFrame) -> DataFrame:
    """Parse lines and select the columns to load, keeping raw text only for rejected lines."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed = parse_lines(lines).withColumn("line_text", rejected_text)
    return parsed.select(*LINE_COLUMNS, *BAR_COLUMNS, "reason")


def load(
    landing_dir: str,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    strict: bool = False,
    full_report: bool = False,
    runs_per_commit: int | None = None,
    bytes_per_commit: int | None = None,
    should_stop: Callable[[], bool] = lambda: False,
) -> LoadResult:
    """Upsert the new and changed CSV files under ``landing_dir`` and quarantine rejected lines.

    ``run_time`` is the batch timestamp for files outside a run subfolder; it defaults to now.
    With ``strict``, an unparseable date fails the load before anything is written. With
    ``full_report``, the report also lists unchanged files and counts inserts and updates
    separately, which requires reading the stored keys of the affected quarters.

    A load is a single commit, unless ``runs_per_commit`` or ``bytes_per_commit`` splits the backlog
    into batches, oldest runs first. A file is never split across commits. ``should_stop`` is
    checked after each commit. Rerunning after a stop or crash is safe: committed data is
    preserved and not duplicated.
    """
    spark = warehouse.spark
    run_time = run_time or utc_now()
    with short_lived_tables(spark) as materialize_fn:
        listing = find_csv_files(spark, landing_dir, run_time)
        files, splits = file_versions(
            listing, warehouse.loaded_files.read(), landing_dir, materialize_fn
        )
        files = files.withColumn("loaded_at", run_time_column(run_time))
        pending = files.filter(~F.col("is_loaded"))
        pending_run = F.when(~F.col("is_loaded"), F.col("batch_ts").cast("string"))
        run_stats = (
            files.groupBy(pending_run).agg(F.sum("size"), F.max("is_read")).collect()
        )
        if not run_stats:
            raise EmptyInputError(f"no CSV file in {landing_dir}")
        if strict:
            _require_readable_dates(parse_lines(splits.lines(pending), ["close"]))

        warehouse.price_table.create()
        if any(is_read for *_, is_read in run_stats):
            # Record the file versions first so that retries reuse the same batch_ts.
            warehouse.loaded_files.upsert(files.filter("is_read"))
        backlog = {run: size for run, size, _ in run_stats if run is not None}
        for batch in _split_into_batches(
            pending, backlog, runs_per_commit, bytes_per_commit
        ):
            _commit(batch, splits, warehouse, full_report)
            if should_stop():
                raise LoadStoppedError(
                    f"stopped after a commit to {warehouse.price_table.path}"
                )
        if full_report and len(run_stats) > len(backlog):
            defaults = dict.fromkeys(_ROW_COUNTS + _KEY_COUNTS, F.lit(0)) | {
                "warned": F.lit(False)
            }
            warehouse.load_reports.upsert(
                files.filter("is_loaded").withColumns(defaults)
            )
    return _build_load_result(warehouse, run_time)


def _require_readable_dates(parsed: DataFrame) -> None:
    bad_row = (
        parsed.filter(F.col("reason") == "bad_date")
        .orderBy("file_name", "line_no")
        .first()
    )
    if bad_row:
        raise DateParseError(
            f"{bad_row.file_name}, line {bad_row.line_no}: {bad_row.line_text}"
        )


def _split_into_batches(
    files: DataFrame,
    backlog: Mapping[str, int],
    max_runs: int | None,
    max_bytes: int | None,
) -> Iterator[DataFrame]:
    """Yield file batches that span at most ``max_runs`` runs and average at most ``max_bytes``."""
    for runs in itertools.batched(sorted(backlog), max_runs or len(backlog) or 1):
        run_files = files.filter(F.col("batch_ts").cast("string").isin(*runs))
        num_batches = max(
            1, math.ceil(sum(map(backlog.get, runs)) / (max_bytes or math.inf))
        )
        yield from (
            run_files.filter(F.pmod("file_id", num_batches) == i)
            for i in range(num_batches)
        )


def _commit(
    files: DataFrame, splits: Splits, warehouse: Warehouse, count_keys: bool
) -> None:
    """Write a batch's outputs. Files are marked as loaded last, so a crashed batch is retried."""
    with short_lived_tables(warehouse.spark) as materialize_fn:
        parsed = materialize_fn(lines_to_load(splits.lines(files)))
        outcomes = file_outcomes(parsed).select(
            "file_id", *_ROW_COUNTS, "missing_columns"
        )
        if count_keys:
            outcomes = outcomes.join(
                _count_inserts_and_updates(parsed, warehouse.price_table),
                "file_id",
                "left",
            )
        file_metadata = files.select("loaded_at", *FILE_COLUMNS, "status")
        report = file_metadata.join(outcomes, "file_id", "left")
        report = report.fillna(0).withColumn("warned", F.col("accepted_rows") == 0)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.price_table.upsert_lines(parsed),
            lambda: warehouse.quarantine.upsert(rejected_lines(parsed)),
            lambda: warehouse.load_reports.upsert(report),
        )
    warehouse.loaded_files.upsert(files.withColumn("is_loaded", F.lit(True)))


def _count_inserts_and_updates(parsed: DataFrame, table: PriceTable) -> DataFrame:
    """Count deduplicated lines per file with new keys (inserts) and existing keys (updates)."""
    stored = table.read(table.partitions_of(parsed.filter(is_accepted())))
    stored_keys = stored.select(*BAR_KEY, F.lit(True).alias("is_stored")).distinct()
    joined = deduplicate_lines(parsed, values=()).join(
        stored_keys, list(BAR_KEY), "left"
    )
    counts = F.count_if(F.col("is_stored").isNull()), F.count("is_stored")
    return joined.groupBy("file_id").agg(*counts).toDF("file_id", *_KEY_COUNTS)


def _build_load_result(warehouse: Warehouse, run_time: datetime) -> LoadResult:
    reports = warehouse.load_reports
    daily_reports = reports.read([run_time.date().isoformat()])
    report = daily_reports.filter(F.col("loaded_at") == run_time_column(run_time))
    totals = report.agg(
        F.count_if(F.col("status") != UNCHANGED).alias("files"),
        F.count_if("warned").alias("skipped_files"),
        F.count_if(F.col("missing_columns") != "").alias("incomplete_files"),
        F.zeroifnull(F.sum("accepted_rows")).alias("upserted_rows"),
        F.zeroifnull(F.sum("rejected_rows")).alias("rejected_rows"),
    ).first()
    result = LoadResult(report, **totals.asDict())
    path = reports.path
    if result.incomplete_files:
        log.warning(
            "%d files lack columns, loaded as null; see %s",
            result.incomplete_files,
            path,
        )
    if result.skipped_files:
        log.warning(
            "%d files hold no bar and were skipped; see %s", result.skipped_files, path
        )
    log.info(
        "upserted %d rows, rejected %d", result.upserted_rows, result.rejected_rows
    )
    return result
