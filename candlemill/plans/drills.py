"""Multi-run simulations that report the warehouse state after job reruns and failures."""

import contextlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import EmptyInputError, ModelBuildError
from candlemill.functions.periods import HISTORY_YEARS
from candlemill.functions.text import canonical_ticker
from candlemill.models.fact import fact_table
from candlemill.operators.rows import last_per_key, union_by_name
from candlemill.plans.build import MARTS, Model, build, read_built_models
from candlemill.plans.load import load
from candlemill.plans.refresh import RetryPolicy, refresh
from candlemill.plans.summaries import describe_models
from candlemill.plans.warehouse import Warehouse
from candlemill.sources.files import Folder, write_text_files
from candlemill.sources.landing_folder import flat_file_path
from candlemill.sources.scratch import materialize

_COMPARED_COLUMNS = ("open", "high", "low", "close", "volume")


def replay_loads(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each archived run's files to the flat landing folder and load them, oldest run first.

    Returns the load reports of all runs, each covering every file present at the time.
    """
    run_key = F.col("batch_ts").cast("string")
    files = last_per_key(archive, ["batch_ts", "file_name"], ["file_id"])
    files = materialize(
        files.select(run_key.alias("run"), flat_file_path().alias("path"), "content")
    )
    for (run_time,) in sorted(files.select("run").distinct().collect()):
        write_text_files(
            files.filter(F.col("run") == run_time).dropna(), warehouse.landing
        )
        with contextlib.suppress(EmptyInputError):
            load(
                warehouse.landing,
                warehouse,
                datetime.fromisoformat(run_time),
                full_report=True,
            )
    reports = warehouse.load_reports.read().drop(
        "file_id", "batch_ts", "missing_columns"
    )
    return reports.withColumnRenamed("loaded_at", "batch_ts")


def simulate_build_failures(warehouse: Warehouse) -> DataFrame:
    """Build, load the landing folder, run two builds that fail mid-write, then build again.

    Returns each model's status per run, with control totals of the data then visible to readers.
    """
    read_prices = warehouse.price_table.prices
    report_path = warehouse.report("build")

    def run_build(run_no: int, **overrides: Model) -> DataFrame:
        with (
            contextlib.suppress(ModelBuildError)
            if overrides
            else contextlib.nullcontext()
        ):
            build(read_prices(), warehouse.models, report_path, overrides)
        reports = Folder(warehouse.spark, report_path)
        statuses = reports.read_json(f"{reports.last_number()}.json")["models"]
        status_map = F.create_map(
            *(F.lit(part) for entry in statuses.items() for part in entry)
        )
        totals = materialize(
            describe_models(read_built_models(read_prices(), warehouse.models))
        )
        run_cols = (
            F.lit(run_no).alias("run_no"),
            "model",
            status_map[F.col("model")].alias("status"),
        )
        return totals.select(*run_cols, *totals.columns[1:])

    baseline = run_build(1)
    load(warehouse.landing, warehouse)
    # Compact now so that later reads do not each have to resolve superseded rows.
    warehouse.price_table.compact()
    fact_failure = run_build(2, fact=_with_injected_failure(fact_table))
    mart_failure = run_build(3, volatility=_with_injected_failure(MARTS["volatility"]))
    return union_by_name([baseline, fact_failure, mart_failure, run_build(4)])


def rerun_with_all_responses(
    frames: DataFrame, tracked: DataFrame, warehouse: Warehouse, retries: RetryPolicy
) -> DataFrame:
    """Refresh from each tracked ticker's first response, then immediately from all responses.

    Returns each stored bar with its change between the runs and its rebuilt performance.
    """

    def run_refresh(responses: DataFrame, tickers: DataFrame | None) -> None:
        refresh(
            responses,
            warehouse,
            tracked,
            tickers=tickers,
            years=HISTORY_YEARS,
            retries=retries,
        )

    first_frame_id = F.min(F.struct("fetched_at", "frame_id"))["frame_id"].alias(
        "frame_id"
    )
    first_frames = frames.groupBy(F.upper("ticker")).agg(first_frame_id)
    with contextlib.suppress(EmptyInputError):
        run_refresh(frames.join(first_frames, "frame_id", "left_semi"), tracked)
    values = F.struct(*_COMPARED_COLUMNS)
    before = warehouse.price_table.prices().select(
        "date", "ticker", values.alias("old")
    )
    run_refresh(frames, None)

    old = F.col("old")
    is_same = F.col("old") == values
    change_type = (
        F.when(old.isNull(), "insert").when(is_same, "unchanged").otherwise("update")
    )
    after = warehouse.price_table.prices()
    mart = read_built_models(after, warehouse.models)["performance"]
    performance = mart.select(
        "date", F.col("ticker").alias("symbol"), "close", "indexed_performance"
    )
    return (
        after.join(before, ["date", "ticker"], "left")
        .withColumn("symbol", canonical_ticker("ticker"))
        .join(performance.distinct(), ["date", "symbol", "close"])
        .select(
            "date",
            "ticker",
            change_type.alias("change_type"),
            old["close"].alias("old_close"),
            "close",
            "volume",
            "indexed_performance",
        )
    )


def _with_injected_failure(model: Model) -> Model:
    """Wrap a model with an extra task that fails after the other tasks have started writing."""

    def failing_model(source: DataFrame) -> DataFrame:
        error_col = (
            F.raise_error("this write is broken off for a drill")
            .cast("date")
            .alias("date")
        )
        failing_df = source.sparkSession.range(0, 1, 1, 1).select(error_col)
        return union_by_name([model(source), failing_df])

    return failing_model
