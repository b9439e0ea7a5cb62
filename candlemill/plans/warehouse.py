"""Storage layout of the warehouse's files and tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BAR_SCHEMA
from candlemill.sources.files import FILE_STAMP_SCHEMA
from candlemill.sources.partitioned import KeyedTable
from candlemill.sources.prices import PriceTable
from candlemill.sources.scratch import scratch_path

_QUARANTINE_SCHEMA = (
    "batch_ts timestamp_ntz, file_id bigint, line_no bigint, "
    "file_name string, reason string, line_text string"
)
_REJECTED_SCHEMA = f"source string, source_id bigint, {BAR_SCHEMA}, ingested_at timestamp_ntz, reason string"
_FILES_SCHEMA = (
    f"file_id bigint, {FILE_STAMP_SCHEMA}, digest bigint, batch_ts timestamp_ntz, "
    "status string, is_loaded boolean"
)
_LOAD_REPORT_SCHEMA = (
    "loaded_at timestamp_ntz, file_id bigint, batch_ts timestamp_ntz, file_name string, "
    "status string, accepted_rows bigint, rejected_rows bigint, inserted_rows bigint, "
    "updated_rows bigint, missing_columns string, warned boolean"
)


@dataclass(frozen=True)
class Warehouse:
    """A root folder on shared storage, in which jobs create files and tables on demand."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(
        cls, spark: SparkSession, prices: DataFrame | None = None
    ) -> "Warehouse":
        """Create a temporary warehouse for a trial run, optionally seeded with ``prices``."""
        warehouse = cls(spark, scratch_path(spark, "warehouse"))
        if prices is not None:
            warehouse.price_table.import_prices(prices)
        return warehouse

    @property
    def landing(self) -> str:
        """The folder of CSV files written by the ingest step and read by the load step."""
        return f"{self.root}/landing"

    @property
    def dashboard(self) -> str:
        """The folder containing the dashboard's JSON export."""
        return f"{self.root}/dashboard"

    @property
    def models(self) -> str:
        """The folder containing the fact table and the marts."""
        return f"{self.root}/models"

    @property
    def price_table(self) -> PriceTable:
        """The table of stored prices."""
        return PriceTable(self.spark, f"{self.root}/prices")

    @property
    def quarantine(self) -> KeyedTable:
        """Rejected lines from all loads, partitioned by batch date."""
        return KeyedTable(
            self.spark,
            f"{self.root}/quarantine",
            _QUARANTINE_SCHEMA,
            key=("batch_ts", "file_id", "line_no"),
            partition=F.col("batch_ts").cast("date"),
        )

    @property
    def import_quarantine(self) -> KeyedTable:
        """Rows rejected by imports, keyed by source table and source ID."""
        path = f"{self.root}/import_quarantine"
        return KeyedTable(
            self.spark, path, _REJECTED_SCHEMA, key=("source", "source_id")
        )

    @property
    def loaded_files(self) -> KeyedTable:
        """Each landing file's latest version, the run that discovered it, and its load status."""
        return KeyedTable(
            self.spark, f"{self.root}/loaded_files", _FILES_SCHEMA, ["file_id"]
        )

    @property
    def load_reports(self) -> KeyedTable:
        """Per-file results of each load, partitioned by load date."""
        return KeyedTable(
            self.spark,
            f"{self.root}/load_reports",
            _LOAD_REPORT_SCHEMA,
            key=("loaded_at", "file_id"),
            partition=F.col("loaded_at").cast("date"),
        )

    def report(self, job: str) -> str:
        """Return the path of the report table for a job's latest run."""
        return f"{self.root}/reports/{job}"

    def run_log(self, run_id: str) -> str:
        """Return the folder where runs with this ID record their progress."""
        return f"{self.root}/runs/{run_id}"
