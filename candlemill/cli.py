"""Ingest, store, model and analyse daily price bars."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import QUERIES
from candlemill.data_folder import DataFolder
from candlemill.errors import CandlemillError, DataTestError
from candlemill.functions.periods import HISTORY_YEARS
from candlemill.models.standings import monthly_standings
from candlemill.plans import build, refresh
from candlemill.plans.incremental import PerformanceMart, RollingMarts, apply_new_files
from candlemill.plans.ingest import Tickers, ingest, ticker_table
from candlemill.plans.load import load
from candlemill.plans.migration import import_history
from candlemill.plans.refresh import REFRESH_YEARS
from candlemill.plans.repair import repair_restated
from candlemill.plans.warehouse import Warehouse
from candlemill.quality.constraints import require_primary_key
from candlemill.session import build_session
from candlemill.sources.exports import dashboard_document, read_dashboard
from candlemill.sources.tables import read_table, table_path
from candlemill.streaming.alerts import CorrectionAlerts, WatchlistAlerts
from candlemill.streaming.archive import DeliveryArchive
from candlemill.streaming.landing import FolderIngest, LandingUpsert
from candlemill.streaming.marts import LiveLeaderboard, LiveMovingAverages
from candlemill.streaming.monitoring import FeedQuality, FeedSessions

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

STREAM_JOBS = {
    "landing": FolderIngest,
    "archived-landing": LandingUpsert,
    "archive": DeliveryArchive,
    "leaderboard": LiveLeaderboard,
    "moving-averages": LiveMovingAverages,
    "feed-quality": FeedQuality,
    "feed-sessions": FeedSessions,
    "correction-alerts": CorrectionAlerts,
    "watchlist-alerts": WatchlistAlerts,
}

_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "job": {"choices": STREAM_JOBS},
    "statement": {"help": "a Spark SQL query"},
    "ticker": {"nargs": "+"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder of everything that the jobs write",
    },
    "--tickers": {
        "nargs": "+",
        "help": "tickers to ingest (default: all that were fetched)",
    },
    "--tracked": {
        "nargs": "+",
        "help": "configured tickers (default: table tracked_tickers)",
    },
    "--years": {
        "type": int,
        "help": "years of 365 days to ingest (default: %(default)s)",
    },
    "--landing": {"help": "folder of CSV files (default: the one that ingest writes)"},
    "--strict": {"action": "store_true", "help": "fail on an unreadable date"},
    "--source": {"help": "Parquet table of prices (default: the warehouse's)"},
    "--run-id": {
        "help": "name under which runs are recorded and resumed (default: %(default)s)"
    },
    "--deliveries": {"action": "store_true", "help": "import bar_deliveries as well"},
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first date to show",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last date to show",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which CSV files or deliveries arrive",
    },
    "--root": {"required": True, "help": "folder of this job's own tables and state"},
    "--watchlists": {"help": "Parquet table of watchlists, for watchlist-alerts"},
    "--every": {"help": "interval such as '5 minutes' (default: stop once caught up)"},
    "--output": {
        "help": "new folder to write the result to (default: print its first rows)"
    },
}


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import raw_prices into the price table, quarantining rows that violate its primary key."""
    deliveries = (
        read_table(spark, args.data, "bar_deliveries") if args.deliveries else None
    )
    prices = read_table(spark, args.data, "raw_prices")
    import_history(Warehouse(spark, args.warehouse), prices, deliveries)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert vendor responses into per-ticker CSV files and the dashboard export."""
    frames = read_table(spark, args.data, "vendor_frames")
    ingest(frames, Warehouse(spark, args.warehouse), args.tickers, args.years)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Upsert CSV files into the price table."""
    warehouse = Warehouse(spark, args.warehouse)
    load(
        args.landing or warehouse.landing,
        warehouse,
        strict=args.strict,
        full_report=True,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each quarterly partition of the price table that loads have appended to."""
    Warehouse(spark, args.warehouse).price_table.compact()


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the fact table and the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    build.build(_read_prices(spark, args), warehouse.models, warehouse.report("build"))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Rescale the history of restated tickers and rebuild. Run this before a refresh."""
    repair_restated(
        read_table(spark, args.data, "vendor_frames"), Warehouse(spark, args.warehouse)
    )


def _test(spark: SparkSession, args: Arguments) -> None:
    """Run data tests on the built models and check the prices' primary key; fail on violations."""
    warehouse = Warehouse(spark, args.warehouse)
    prices = _read_prices(spark, args)
    accepted_tickers = ticker_table(spark, _get_tracked_tickers(spark, args))
    build.check_warehouse(
        prices, warehouse.models, accepted_tickers, warehouse.report("test")
    )
    require_primary_key(prices, warehouse.report("keys"))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the daily pipeline: ingest, load, build and test."""
    frames = read_table(spark, args.data, "vendor_frames")
    warehouse = Warehouse(spark, args.warehouse)
    tracked = _get_tracked_tickers(spark, args)
    scope = {"tickers": args.tickers, "years": args.years}
    _require_success(refresh.refresh(frames, warehouse, tracked, args.run_id, **scope))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a new warehouse with the full history of the configured tickers."""
    frames = read_table(spark, args.data, "vendor_frames")
    warehouse = Warehouse(spark, args.warehouse)
    tracked = _get_tracked_tickers(spark, args)
    _require_success(
        refresh.backfill(frames, warehouse, tracked, args.run_id, years=args.years)
    )


def _update(spark: SparkSession, args: Arguments) -> None:
    """Merge new deliveries into the incremental marts, building the marts first if needed."""
    data = DataFolder(spark, args.data)
    for name, mart_class in {
        "rolling": RollingMarts,
        "ranked": PerformanceMart,
    }.items():
        marts = mart_class(spark, f"{args.root}/{name}")
        if not marts.is_built():
            marts.rebuild(data.bars)
        log_path = table_path(args.data, "bar_deliveries")
        apply_new_files(spark, log_path, f"{args.root}/{name}/applied", marts.update)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    job_class = STREAM_JOBS[args.job]
    if job_class is not WatchlistAlerts:
        job = job_class(spark, args.root)
    elif args.watchlists:
        job = job_class(spark, args.root, spark.read.parquet(args.watchlists))
    else:
        raise CandlemillError(f"{args.job} needs --watchlists")
    job.start(job.follow(args.inbox), args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the views raw, staging, fact, moving_averages, volatility and performance."""
    prices = _read_prices(spark, args)
    models = build.read_built_models(prices, Warehouse(spark, args.warehouse).models)
    for name, df in {"raw": prices, **models}.items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.output)


def _standings(spark: SparkSession, args: Arguments) -> None:
    """Show month-end standings from the stored marts."""
    calendar = read_table(spark, args.data, "market_calendar")
    models = Warehouse(spark, args.warehouse).models
    _write_or_show(
        monthly_standings(spark, models, calendar, args.first, args.last), args.output
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print the exported series for the given tickers as one JSON object."""
    export = read_dashboard(spark, Warehouse(spark, args.warehouse).dashboard)
    print(dashboard_document(export, args.ticker))


def _read_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.source:
        return spark.read.parquet(args.source)
    table = Warehouse(spark, args.warehouse).price_table
    if not table.exists():
        raise CandlemillError(
            f"there is no price table at {table.path}; load one first"
        )
    return table.prices()


def _get_tracked_tickers(spark: SparkSession, args: Arguments) -> Tickers:
    return args.tracked or read_table(spark, args.data, "tracked_tickers")


def _require_success(outcome: refresh.RunOutcome) -> None:
    if not outcome.succeeded:
        raise DataTestError(outcome.error)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, options: str, **defaults: object
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, **defaults)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])

    pipeline_options = "--data --warehouse --tracked --years --run-id"
    add_command("import", _import, "--data --warehouse --deliveries")
    add_command(
        "ingest", _ingest, "--data --warehouse --tickers --years", years=HISTORY_YEARS
    )
    add_command("load", _load, "--warehouse --landing --strict")
    add_command("build", _build, "--warehouse --source")
    add_command("test", _test, "--data --warehouse --source --tracked")
    add_command(
        "refresh",
        _refresh,
        f"{pipeline_options} --tickers",
        years=REFRESH_YEARS,
        run_id="refresh",
    )
    add_command(
        "backfill", _backfill, pipeline_options, years=HISTORY_YEARS, run_id="backfill"
    )
    add_command("repair", _repair, "--data --warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("update", _update, "--data --root")
    add_command("stream", _stream, "job --inbox --root --watchlists --every")
    add_command("query", _query, "name --data --output")
    add_command("sql", _sql, "statement --warehouse --source --output")
    add_command("standings", _standings, "--data --warehouse --first --last --output")
    add_command("dashboard", _dashboard, "ticker --warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it reports a failure, such as a failed data test."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        args.run(build_session(args.local), args)
    except CandlemillError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
