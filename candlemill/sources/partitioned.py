"""Parquet tables with atomic, partition-level updates.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses data if the job fails
midway. Each write therefore goes to a new folder and then publishes a small JSON manifest listing
the folders that make up the table. Readers see the previous version until then. Each table
supports one writer at a time.
"""

import uuid
from collections.abc import Container, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.errors import ConcurrentWriteError
from candlemill.schemas import BAR_KEY
from candlemill.settings import PARTITION_WRITES
from candlemill.sources.files import Folder
from candlemill.sources.tables import empty_table, parquet_writer

_PARTITION = "part"
_WRITTEN_IN = "_written_in"

# A write is considered large if its size exceeds this multiple of all later writes combined.
_SIMILAR_SIZE_RATIO = 2
# Maximum total size of later writes for which Spark is expected to broadcast their keys.
_SMALL_WRITE_BYTES = 8 * 2**20


def quarter_of_date() -> Column:
    """Return a bar's quarterly partition, so daily jobs touch only the latest partitions."""
    return F.trunc("date", "quarter")


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot: the folders of each partition and the last streaming batch included."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None


class PartitionedTable:
    """A table with a fixed schema. ``partition`` is a calendar period, or None if unpartitioned.

    Files are sorted by the ``clustering`` columns so that filters on them skip most Parquet pages.
    Writes rebalance rows by partition first. Disabling ``gather`` avoids that shuffle and writes
    one file per task and partition, which suits input whose tasks are already well sized.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None,
        clustering: Sequence[str] = (),
        gather: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(f"{schema}, {_WRITTEN_IN} int")
        self._clustering = clustering
        self._gathers = gather and partition is not None
        self.partition = F.lit("all") if partition is None else partition.cast("string")
        self._versions = Folder(spark, f"{path}/_versions")

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table does not exist yet."""
        number = self._versions.last_number()
        return (
            TableVersion(**self._versions.read_json(f"{number}.json"))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(TableVersion(1))

    def partitions(self) -> list[str]:
        """Return the non-empty partitions, oldest first."""
        return sorted(self.version().folders)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``rows``. Calendar periods keep the result small."""
        return sorted(
            row[0] for row in rows.select(self.partition).dropna().distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        folders = self.version().folders
        selected = [
            folders.get(part, [])
            for part in (folders if partitions is None else partitions)
        ]
        df = self._scan([names[0] for names in selected if len(names) == 1])
        if folder_groups := [names for names in selected if len(names) > 1]:
            df = df.union(self._reconcile(folder_groups))
        return df.drop(_WRITTEN_IN)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        base = self.version()
        self._commit(
            base, rows, {name for names in base.folders.values() for name in names}
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` at a cost independent of the table's size.

        When a partition accumulates too many writes, the most recent ones are compacted. A write
        is included only if it is not much larger than all later writes combined, which avoids
        rewriting a large old write for a few new rows.
        """
        self._commit(self.version(), rows, batch_id=batch_id)
        base = self.version()
        max_writes = PARTITION_WRITES.of(self.spark)
        fragmented = [
            names for names in base.folders.values() if len(names) > max_writes
        ]
        self._merge(base, [self._newest_of_like_size(names) for names in fragmented])

    def compact(self) -> None:
        """Compact each partition that spans multiple writes into a single write."""
        base = self.version()
        self._merge(base, [names for names in base.folders.values() if len(names) > 1])

    def superseded_folders(self) -> list[str]:
        """List folders not in the current version, for a retention job to expire between writes."""
        active = {name for names in self.version().folders.values() for name in names}
        write_ids = Folder(self.spark, f"{self.path}/data").names()
        folders = (
            name
            for write_id in write_ids
            for name in self._written(f"data/{write_id}").values()
        )
        return [f"{self.path}/{name}" for name in folders if name not in active]

    def _reconcile(self, folder_groups: Sequence[Sequence[str]]) -> DataFrame:
        """Return the current rows across multiple writes, listed oldest first per partition."""
        return self._scan([name for names in folder_groups for name in names])

    def _merge(
        self, base: TableVersion, folder_groups: Sequence[Sequence[str]]
    ) -> None:
        if folder_groups:
            merged_folders = {name for names in folder_groups for name in names}
            self._commit(
                base, self._reconcile(folder_groups), merged_folders, base.batch_id
            )

    def _newest_of_like_size(self, folders: Sequence[str]) -> Sequence[str]:
        sizes = [self._size([name]) for name in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= _SIMILAR_SIZE_RATIO * sum(
            sizes[start:]
        ):
            start -= 1
        return folders[start:]

    def _size(self, folders: Iterable[str]) -> int:
        return sum(Folder(self.spark, f"{self.path}/{name}").size() for name in folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._stored_schema)
        paths = (f"{self.path}/{name}" for name in folders)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _written(self, write_dir: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return {
            n.removeprefix(prefix): f"{write_dir}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        replaced_folders: Container[str] = (),
        batch_id: int | None = None,
    ) -> None:
        next_version = base.number + 1
        write_dir = f"data/{uuid.uuid4().hex}"
        rows = rows.to(self.schema).withColumns(
            {_WRITTEN_IN: F.lit(next_version), _PARTITION: self.partition}
        )
        if self._gathers:
            # Unlike repartition, rebalance splits a large partition across multiple tasks.
            rows = rows.hint("rebalance", _PARTITION)
        rows = rows.sortWithinPartitions(_PARTITION, *self._clustering)
        parquet_writer(rows).partitionBy(_PARTITION).parquet(f"{self.path}/{write_dir}")

        folders = {
            part: retained
            for part, names in sorted(base.folders.items())
            if (retained := [name for name in names if name not in replaced_folders])
        }
        for part, name in self._written(write_dir).items():
            folders[part] = [*folders.get(part, []), name]
        self._publish(TableVersion(next_version, folders, batch_id))

    def _publish(self, version: TableVersion) -> None:
        try:
            self._versions.create_json(f"{version.number}.json", asdict(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from error


class KeyedTable(PartitionedTable):
    """A merge-on-read table in which the latest write of a key supersedes earlier ones.

    An upsert stores only the incoming rows, so a few corrections do not rewrite years of history.
    Superseded rows are filtered out on read until compaction removes them. The key must
    determine the partition.

    If ``precedence`` is given, the row with its highest value is kept, regardless of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        precedence: Column | None = None,
        gather: bool = True,
    ):
        super().__init__(spark, path, schema, partition, clustering=key, gather=gather)
        self.key = list(key)
        write_version = F.col(_WRITTEN_IN)
        self._standing = (
            write_version if precedence is None else F.struct(precedence, write_version)
        )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace all stored rows with matching keys and insert rows with new keys."""
        self.append(rows, batch_id)

    def _reconcile(self, folder_groups: Sequence[Sequence[str]]) -> DataFrame:
        base_folders = [names[0] for names in folder_groups]
        delta_folders = [name for names in folder_groups for name in names[1:]]
        delta_bytes = self._size(delta_folders)
        if (
            delta_bytes > _SMALL_WRITE_BYTES
            or self._size(base_folders) <= _SIMILAR_SIZE_RATIO * delta_bytes
        ):
            return self._winners(self._scan(base_folders + delta_folders))
        # With a large base and small deltas, only keys present in the deltas need deduplicating.
        base_df = self._scan(base_folders)
        delta_df = self._scan(delta_folders)
        delta_keys = delta_df.select(F.struct(*self.key).alias("_key"))
        key_matches = F.struct(*self.key) == F.col("_key")
        candidates_df = base_df.join(delta_keys, key_matches, "left_semi").union(
            delta_df
        )
        return base_df.join(delta_keys, key_matches, "left_anti").union(
            self._winners(candidates_df)
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        # Each key has at most one set of rows per write, and `PARTITION_WRITES` caps the writes.
        max_precedence = F.max(self._standing).over(
            Window.partitionBy(*self.key, _PARTITION)
        )
        # A series compresses much better when its dates are shuffled to the same partition.
        series_columns = (name for name in self.key if name != "date")
        return (
            rows.withColumn(_PARTITION, self.partition)
            .repartition(*series_columns, _PARTITION)
            .withColumn("_counts", self._standing == max_precedence)
            .filter("_counts")
            .drop("_counts", _PARTITION)
        )


def create_bar_table(
    spark: SparkSession, path: str, schema: str, gather: bool = True
) -> KeyedTable:
    """Return a table keyed by ticker and date and partitioned by quarter."""
    return KeyedTable(spark, path, schema, BAR_KEY, quarter_of_date(), gather=gather)
