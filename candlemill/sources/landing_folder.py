"""Detect new or changed CSV files in a landing directory and read their lines.

Tasks read the files directly, in splits of `WHOLE_FILE_BYTES`. All files use the same reader, so
size and name do not affect what is loaded. A line belongs to the split in which it starts.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.errors import EmptyInputError
from candlemill.functions.windows import earlier
from candlemill.operators.groups import GROUP_SIZE, find_oversized_groups
from candlemill.session import task_count
from candlemill.settings import WHOLE_FILE_BYTES
from candlemill.sources.csv_bars import field_positions
from candlemill.sources.files import Folder, list_files, open_folder, write_text_files
from candlemill.sources.landing import BYTE_ORDER_MARK, FILE_COLUMNS, chunk_lines
from candlemill.sources.scratch import Materialize, materialize

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

# Files under a directory such as batch_ts=2025-06-27T02.30.00 take their batch timestamp from it.
_RUN_FOLDER = r"(?s)^(?:.*/)?batch_ts=([0-9-]{10})T([0-9]{2})\.([0-9]{2})\.([0-9.]+)/.*"
# File names cannot contain slashes, so such names are percent-encoded under this subdirectory.
_ENCODED_NAMES = "names=encoded"
_READ_AHEAD = 2**12

_SPLIT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "start": pa.int64(),
        "digest": pa.int64(),
        "line_ends": pa.int64(),
        "blank_lines": pa.int64(),
        "first_line": pa.binary(),
        "content": pa.binary(),
    }
)


def find_csv_files(
    spark: SparkSession, landing_dir: str, run_time: datetime
) -> DataFrame:
    """Recursively list ``*.csv`` files with their `FILE_STAMP` and `FILE_COLUMNS`.

    ``batch_ts`` defaults to ``run_time`` for files outside a ``batch_ts=...`` subdirectory.
    """
    if not Folder(spark, landing_dir).exists():
        raise EmptyInputError(f"the landing folder {landing_dir} does not exist")
    path = F.col("path")
    name = F.substring_index("path", "/", -1)
    path_batch_ts = F.regexp_replace(path, _RUN_FOLDER, "$1 $2:$3:$4").try_cast(
        "timestamp_ntz"
    )
    is_encoded = F.substring_index(path, "/", -2).startswith(f"{_ENCODED_NAMES}/")
    return list_files(spark, landing_dir, ".csv").withColumns(
        {
            "file_id": F.xxhash64(F.lit(Folder(spark, landing_dir).qualified()), path),
            "batch_ts": F.coalesce(path_batch_ts, run_time_column(run_time)),
            "file_name": F.coalesce(F.when(is_encoded, F.try_url_decode(name)), name),
        }
    )


def run_time_column(run_time: datetime) -> Column:
    """Return ``run_time`` as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(run_time.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Splits:
    """A snapshot of file contents, read once, with metadata for each split."""

    contents: DataFrame
    descriptions: DataFrame

    @classmethod
    def read(
        cls, files: DataFrame, landing_dir: str, persist: Materialize = materialize
    ) -> "Splits":
        """Read a subset of the files returned by `find_csv_files`."""
        contents = persist(_read_splits(files, landing_dir))
        window = Window.partitionBy("file_id")
        lines_before = F.zeroifnull(
            F.sum("line_ends").over(earlier(window.orderBy("start")))
        )
        first_line_no = F.col("lines_before") + F.col("blank_lines") + 1
        header = F.struct(
            first_line_no.alias("header_no"), F.col("first_line").alias("header")
        )
        metadata = (
            contents.withColumn("lines_before", lines_before)
            .withColumn(
                "first",
                F.min(F.when(F.col("first_line").isNotNull(), header)).over(window),
            )
            .select("file_id", "start", "digest", "lines_before", "first.*")
        )
        return cls(contents.select("file_id", "start", "content"), persist(metadata))

    def lines(self, files: DataFrame) -> DataFrame:
        """Return `LINE_COLUMNS` rows for a subset of the files that were read."""
        selected_splits = self.descriptions.join(files.select(*FILE_COLUMNS), "file_id")
        chunks = self.contents.join(selected_splits, ["file_id", "start"]).withColumns(
            {
                "places": field_positions(F.col("header").cast("string")),
                "lines": F.split(F.col("content").cast("string"), "\n"),
            }
        )
        return chunk_lines(chunks)


def file_versions(
    listed_files: DataFrame,
    known_files: DataFrame,
    landing_dir: str,
    persist: Materialize,
) -> tuple[DataFrame, Splits]:
    """Return the listed files with ``digest``, ``status`` and ``is_loaded``, plus the splits read.

    ``known_files`` holds these columns for the latest known version of each file. A known file is
    reread only if it has been modified since or its load did not finish. If its content is
    unchanged, it keeps the ``batch_ts`` of the run that first found it, so reloading is idempotent.
    """
    previous = known_files.select("file_id", F.struct("*").alias("before"))
    can_skip = F.col("before.is_loaded")
    for name in ("size", "modified_ns"):
        can_skip &= F.col(name) == F.col(f"before.{name}")
    files = listed_files.join(previous, "file_id", "left")
    files = persist(files.withColumn("is_read", ~can_skip.eqNullSafe(True)))
    splits = Splits.read(files.where("is_read"), landing_dir, persist)

    digests = splits.descriptions.groupBy("file_id").agg(
        F.bit_xor("digest").alias("digest")
    )
    is_unchanged = ~F.col("is_read") | F.col("digest").eqNullSafe(
        F.col("before.digest")
    )
    is_loaded = is_unchanged & F.col("before.is_loaded")
    status = (
        F.when(is_loaded, UNCHANGED)
        .when(is_unchanged, F.col("before.status"))
        .when(F.col("before").isNull(), NEW)
        .otherwise(CHANGED)
    )
    versions = files.join(digests, "file_id", "left").withColumns(
        {
            "digest": F.coalesce("digest", "before.digest"),
            "batch_ts": F.when(is_unchanged, F.col("before.batch_ts")).otherwise(
                F.col("batch_ts")
            ),
            "status": status,
            "is_loaded": is_loaded,
        }
    )
    return persist(versions.drop("before")), splits


def folder_lines(
    spark: SparkSession, landing_dir: str, run_time: datetime
) -> DataFrame:
    """Read the lines of all files returned by `find_csv_files`."""
    files = materialize(find_csv_files(spark, landing_dir, run_time))
    return Splits.read(files, landing_dir).lines(files)


def flat_file_path() -> Column:
    """Return an archived file's path in a flat directory, percent-encoding the name if needed.

    Returns null for names that can only refer to a directory and so cannot be CSV files.
    """
    name = F.col("file_name")
    encoded_path = F.concat(F.lit(f"{_ENCODED_NAMES}/"), F.url_encode(name))
    return F.when(name.rlike(r"[/\x00]"), encoded_path).when(
        ~name.isin("", ".", ".."), name
    )


def restore_folder(files: DataFrame, landing_dir: str) -> int:
    """Restore archived files to a landing directory for repair or reload, partitioned by run.

    Files with duplicate names within a run each go in a subdirectory named after their ``file_id``.
    """
    run_dir = F.concat(
        F.lit("batch_ts="), F.translate(F.col("batch_ts").cast("string"), " :", "T.")
    )
    files = files.where(flat_file_path().isNotNull())
    file_id_dir = F.lit(None)
    duplicate_names = find_oversized_groups(files, ["batch_ts", "file_name"], 1)
    if not duplicate_names.isEmpty():
        files = files.join(
            materialize(duplicate_names), ["batch_ts", "file_name"], "left"
        )
        file_id_dir = F.when(F.col(GROUP_SIZE).isNotNull(), F.col("file_id"))
    path = F.concat_ws("/", run_dir, file_id_dir.cast("string"), flat_file_path())
    return write_text_files(files.select(path.alias("path"), "content"), landing_dir)


def _read_splits(files: DataFrame, landing_dir: str) -> DataFrame:
    """Read file ``content`` in splits aligned to line boundaries. Empty files yield one split."""
    spark = files.sparkSession
    uri = Folder(spark, landing_dir).qualified()
    split_bytes = WHOLE_FILE_BYTES.of(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        buffer, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{split['path']}") as file:
                start, end = (
                    _find_line_start(file, split["start"] + n) for n in (0, split_bytes)
                )
                content = file.read_at(end - start, start) if end > start else b""
            buffer.append(split | _summarize_split(content, split["start"]))
            buffered_bytes += len(content)
            if buffered_bytes >= split_bytes:
                yield pa.RecordBatch.from_pylist(buffer, _SPLIT_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _SPLIT_SCHEMA)

    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("file_id", "path", F.explode(offsets).alias("start"))
    repartitioned = splits.repartition(task_count(spark), "file_id", "start")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_SPLIT_SCHEMA))


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _READ_AHEAD):
        if (newline_index := file.read_at(_READ_AHEAD, position).find(b"\n")) >= 0:
            return position + newline_index + 1
    return file.size()


def _summarize_split(content: bytes, start: int) -> dict:
    """Return a split's partial file digest, line counts, first non-empty line and content."""
    digest = hashlib.blake2b(content, digest_size=8, salt=start.to_bytes(8)).digest()
    while start == 0 and content.startswith(BYTE_ORDER_MARK.encode()):
        content = content.removeprefix(BYTE_ORDER_MARK.encode())
    blank_prefix, first_line = re.match(rb"((?:\r?\n)*+)([^\n]*)", content).groups()
    return {
        "digest": int.from_bytes(digest, signed=True),
        "line_ends": content.count(b"\n"),
        "blank_lines": blank_prefix.count(b"\n"),
        "first_line": first_line.removesuffix(b"\r") or None,
        "content": content,
    }
