"""File utilities for any file system accessible to the cluster."""

import bisect
import itertools
import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.session import task_count

SUPERSEDED = "_superseded"

# A file's relative path and the metadata used to detect modifications.
FILE_STAMP = ("path", "size", "modified_ns")
FILE_STAMP_SCHEMA = "path string, size bigint, modified_ns bigint"


class Folder:
    """A directory for small control files, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children; empty if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._new_path(self._path, name))

    def last_number(self) -> int:
        """Find the last number in ``1.json``, ``2.json``, ... without listing the directory."""
        bound = 1
        while self.has(f"{bound}.json"):
            bound *= 2
        return bisect.bisect(
            range(1, bound), False, key=lambda n: not self.has(f"{n}.json")
        )

    def create_for_session(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        self._create_new()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def create_for_block(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self._create_new()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this directory when the context exits successfully.

        The directory is unchanged until then. Its previous contents are not deleted but moved to
        a sibling `SUPERSEDED` directory, where a retention job can expire them.
        """
        parent = self._path.getParent()
        name = f"{self._path.getName()}-{uuid.uuid4().hex}"
        staging_dir = Folder(
            self._spark, self._new_path(parent, f"_draft-{name}").toString()
        )
        staging_path = self._new_path(staging_dir._path, "content")
        backup_path = self._new_path(parent, f"{SUPERSEDED}/{name}")
        with staging_dir.create_for_block():
            yield staging_path.toString()
            if target_existed := self._fs.exists(self._path):
                self._fs.mkdirs(backup_path.getParent())
                self._rename(self._path, backup_path)
            try:
                self._rename(staging_path, self._path)
            except Exception:
                if target_existed:
                    self._rename(backup_path, self._path)
                raise

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a new JSON file via a temp file and rename, so readers never see partial data."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        target = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _rename(self, source: Any, target: Any) -> None:
        if not self._fs.rename(source, target):
            raise OSError(
                f"{source.toString()} could not be renamed to {target.toString()}"
            )

    def _create_new(self) -> None:
        if self._fs.exists(self._path):
            raise FileExistsError(self.qualified())
        self._fs.mkdirs(self._path)


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `Folder.qualified` URI to a PyArrow file system and path for use in a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def list_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list files ending in ``suffix`` and return their `FILE_STAMP` columns.

    Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and list in a
    single process. This function includes those files and lists subdirectories in parallel tasks.
    """
    uri = Folder(spark, directory).qualified()
    num_partitions = task_count(spark)

    def expand_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                selector = pyarrow.fs.FileSelector(
                    f"{root}/{path}".rstrip("/"), recursive=bool(path)
                )
                matches = (
                    (
                        entry.path[len(root) + 1 :],
                        entry.size,
                        entry.mtime_ns,
                        not entry.is_file,
                    )
                    for entry in file_system.get_file_info(selector)
                    if (entry.path.endswith(suffix) if entry.is_file else not path)
                )
                for chunk in itertools.batched(matches, 10_000):
                    yield pa.record_batch(list(map(list, zip(*chunk))), batch.schema)

    schema = f"{FILE_STAMP_SCHEMA}, is_folder boolean"
    seed = spark.range(0, 1, 1, 1).select(
        F.lit("").alias("path"), F.lit(True).alias("is_folder")
    )
    entries = seed.to(StructType.fromDDL(schema)).mapInArrow(expand_dirs, schema)
    return (
        entries.repartition(num_partitions, "path")
        .mapInArrow(expand_dirs, schema)
        .drop("is_folder")
    )


def write_text_files(files: DataFrame, output_dir: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``output_dir`` and return the file count.

    Spark's built-in writers cannot set file names, and one directory per name is an order of
    magnitude slower to commit and list. Instead, each task writes hidden temp files and renames
    them into place, so readers never see partial files and task retries are idempotent.
    """
    uri = Folder(files.sparkSession, output_dir).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        created_dirs = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = f"{root}/{path}"
                parent = posixpath.dirname(target)
                if parent not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target)
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = files.select("path", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0
