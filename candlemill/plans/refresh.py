"""Run the end-to-end pipeline: ingest, load, build, test.

Scheduling is left to an external scheduler. A run retries failed steps and checkpoints completed
ones. An interrupted run resumes from its checkpoint when resubmitted with the same vendor
responses, tickers and years. Otherwise a new run starts and executes every step.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import DataTestError
from candlemill.functions.periods import HISTORY_YEARS
from candlemill.plans.build import build, check_warehouse
from candlemill.plans.ingest import Tickers, ingest, ticker_table
from candlemill.plans.load import load, utc_now
from candlemill.plans.warehouse import Warehouse
from candlemill.sources.files import Folder

log = logging.getLogger(__name__)

REFRESH_YEARS = 1

_LAST_STEP = "test"


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a step and the delay between attempts."""

    count: int = 2
    delay_seconds: float = 300

    def run(self, name: str, step: Callable[[], object]) -> None:
        """Run a step with retries. Data test failures are not transient and are never retried."""
        for retries_left in range(self.count, -1, -1):
            try:
                step()
                return
            except Exception as error:
                if not retries_left or isinstance(error, DataTestError):
                    raise
                log.warning(
                    "step %s failed, %d retries left: %s", name, retries_left, error
                )
                time.sleep(self.delay_seconds)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run attempt. ``failed_step`` and ``error`` are None on success."""

    failed_step: str | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether all steps finished and all tests passed."""
        return self.failed_step is None


class RunLog:
    """Persisted state of a run ID's latest run: start time, finished steps and attempt outcomes."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._path = warehouse.run_log(run_id)
        self._starts = Folder(self._spark, self._path)

    @property
    def _folder(self) -> Folder:
        return Folder(self._spark, f"{self._path}/{self._starts.last_number()}")

    def begin(self, arguments: dict) -> None:
        """Start a new run, unless the latest run is incomplete and has the same arguments."""
        run_number = self._starts.last_number()
        arguments_match = (
            run_number
            and self._starts.read_json(f"{run_number}.json")["arguments"] == arguments
        )
        if not arguments_match or self.is_finished(_LAST_STEP):
            start_record = {"at": utc_now().isoformat(), "arguments": arguments}
            self._starts.create_json(f"{run_number + 1}.json", start_record)

    def run_time(self) -> datetime:
        """Return the first attempt's start time, which all attempts use to timestamp their rows."""
        start_record = self._starts.read_json(f"{self._starts.last_number()}.json")
        return datetime.fromisoformat(start_record["at"])

    def is_finished(self, step: str) -> bool:
        """Return whether any attempt completed this step."""
        return f"finished-{step}.json" in self._folder.names()

    def finish(self, step: str) -> None:
        """Record that a step is complete."""
        self._folder.create_json(f"finished-{step}.json", {"at": utc_now().isoformat()})

    def outcomes(self) -> list[RunOutcome]:
        """Return the outcome of each attempt, oldest first."""
        file_names = [
            name for name in self._folder.names() if name.startswith("outcome-")
        ]
        return [RunOutcome(**self._folder.read_json(name)) for name in file_names]

    def end(self, outcome: RunOutcome) -> RunOutcome:
        """Record and return the outcome of the current attempt."""
        self._folder.create_json(
            f"outcome-{len(self.outcomes()) + 1:04d}.json", vars(outcome)
        )
        return outcome


def refresh(
    frames: DataFrame,
    warehouse: Warehouse,
    accepted: Tickers,
    run_id: str = "refresh",
    *,
    tickers: Tickers | None = None,
    years: int = REFRESH_YEARS,
    retries: RetryPolicy = RetryPolicy(),
) -> RunOutcome:
    """Upsert the last ``years`` of vendor bars into the price table, then rebuild and test models.

    Each step starts only after the previous one succeeds. Data test failures return a failed
    outcome and leave the tables in place. Any other failure is recorded and re-raised.
    """
    run_log = RunLog(warehouse, run_id)
    tickers_checksum = (
        None
        if tickers is None
        else _table_checksum(ticker_table(warehouse.spark, tickers))
    )
    responses_checksum = _table_checksum(
        frames.select("frame_id", "ticker", "fetched_at")
    )
    run_log.begin(
        {"replies": responses_checksum, "tickers": tickers_checksum, "years": years}
    )
    run_time = run_log.run_time()
    read_prices = warehouse.price_table.prices
    accepted_tickers = ticker_table(warehouse.spark, accepted)
    report_path = warehouse.report("test")

    def rebuild_models() -> None:
        # Compact first so the build and each tested view don't have to filter superseded rows.
        warehouse.price_table.compact()
        build(read_prices(), warehouse.models, warehouse.report("build"))

    steps = {
        "ingest": lambda: ingest(frames, warehouse, tickers, years),
        "load": lambda: load(warehouse.landing, warehouse, run_time),
        "build": rebuild_models,
        _LAST_STEP: lambda: check_warehouse(
            read_prices(), warehouse.models, accepted_tickers, report_path
        ),
    }
    for name, step in steps.items():
        if run_log.is_finished(name):
            continue
        try:
            retries.run(name, step)
        except DataTestError as error:
            log.error("run %s failed: %s", run_id, error)
            run_log.finish(name)
            return run_log.end(RunOutcome(name, str(error)))
        except Exception as error:
            run_log.end(RunOutcome(name, str(error)))
            raise
        run_log.finish(name)
    return run_log.end(RunOutcome())


def _table_checksum(rows: DataFrame) -> str:
    """Compute a DataFrame checksum that is independent of row order."""
    return str(
        rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()[0]
    )


def backfill(
    frames: DataFrame,
    warehouse: Warehouse,
    tracked: Tickers,
    run_id: str = "backfill",
    *,
    years: int = HISTORY_YEARS,
    retries: RetryPolicy = RetryPolicy(),
) -> RunOutcome:
    """Load the full history of tracked tickers only, for an initial run or after adding tickers."""
    return refresh(
        frames,
        warehouse,
        tracked,
        run_id,
        tickers=tracked,
        years=years,
        retries=retries,
    )
