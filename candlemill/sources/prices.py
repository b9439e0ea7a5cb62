"""The stored price table: one row per date and exact ticker string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from candlemill.sources.csv_bars import LOAD_ORDER, deduplicate_lines
from candlemill.sources.partitioned import KeyedTable, quarter_of_date

_ORIGIN_SCHEMA = "struct<batch_ts: timestamp_ntz, file_name: string, line_no: bigint, file_id: bigint>"
_SCHEMA = f"{BAR_SCHEMA}, ingested_at timestamp_ntz, origin {_ORIGIN_SCHEMA}, imported_id bigint"


class PriceTable(KeyedTable):
    """Bars with their ``origin``: the source run, file and line.

    Conflicts are resolved by origin, so loads are idempotent and the result does not depend on
    file order or on how files are split across commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        origin = F.col("origin")
        super().__init__(
            spark, path, _SCHEMA, BAR_KEY, quarter_of_date(), origin, gather=False
        )

    def prices(self) -> DataFrame:
        """Return each bar with the timestamp of the run that last wrote it."""
        return self.read().select(*BAR_COLUMNS, "ingested_at")

    def prices_with_id(self) -> DataFrame:
        """Return `prices` with an ``id`` that sorts rows in load order."""
        load_order = F.struct("origin", "imported_id")
        return self.read().select(load_order.alias("id"), *BAR_COLUMNS, "ingested_at")

    def import_prices(self, prices: DataFrame) -> None:
        """Overwrite the table with an unvalidated copy of ``raw_prices`` for a trial run.

        Any loaded line takes precedence over an imported row. For a permanent migration that
        enforces the key, use `candlemill.plans.migration`.
        """
        self.replace(prices.withColumnRenamed("id", "imported_id"))

    def upsert_lines(self, parsed_lines: DataFrame) -> None:
        """Deduplicate the accepted lines and upsert them in a single commit."""
        lineage_columns = {
            "origin": F.struct(*LOAD_ORDER),
            "ingested_at": F.col("batch_ts"),
        }
        self.upsert(deduplicate_lines(parsed_lines).withColumns(lineage_columns))
