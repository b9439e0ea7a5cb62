"""Read and write a tokenised corpus as Simple-8b files, sorted by document id.

The output directory has one ``.s8b`` file per document id range, plus ``index``, a Parquet table
with one row per frame. A frame holds a few megabytes of whole documents, laid out little-endian as:

- a header: ``S8B1``, the CRC-32 of the body, the counts of documents, null document ids, words,
  block offsets and escapes, and the size of an escape in bytes (32 bits each);
- the document ids, then each document's token offset and a final end offset (64 bits each);
- the packed words (64 bits), each block's word and escape offsets (32 bits), and the escapes.

Each task attempt writes a unique file, and only files listed in the index are read. Writes are
therefore safe under executor loss and speculative execution, without renaming any files.
"""

import struct
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.llm import simple8b
from candlemill.llm.arrays import Batches, split_batches_by_bytes, from_byte_buffer
from candlemill.llm.corpus import broadcast_with_code, stored, select_texts
from candlemill.llm.vocabulary import Vocabulary
from candlemill.session import task_count
from candlemill.sources.files import Folder, open_folder

FRAME_TEXT_BYTES = 8 * 2**20

_MAGIC = b"S8B1"
_HEADER = "<4s7I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX_SCHEMA = (
    "file string, offset bigint, size bigint, first_doc_id bigint, last_doc_id bigint, "
    "n_tokens bigint, start bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class Frame:
    """Packed token ids of consecutive documents. The first ``n_unnamed`` have a null ``doc_id``."""

    doc_ids: np.ndarray
    n_unnamed: int
    offsets: np.ndarray
    packed: simple8b.Packed

    def to_bytes(self) -> bytes:
        """Serialise the frame to its on-disk format."""
        packed = self.packed
        parts = [self.doc_ids.astype("<i8"), self.offsets.astype("<i8"), packed.words]
        parts += [packed.word_offsets, packed.escape_offsets, packed.escapes]
        body = b"".join(part.tobytes() for part in parts)
        counts = [
            len(self.doc_ids),
            self.n_unnamed,
            len(packed.words),
            len(packed.word_offsets),
        ]
        counts += [len(packed.escapes), packed.escapes.itemsize]
        return struct.pack(_HEADER, _MAGIC, zlib.crc32(body), *counts) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> "Frame":
        """Deserialise a frame, raising `ValueError` if it is corrupt."""
        header = struct.unpack(_HEADER, content[:_HEADER_BYTES].ljust(_HEADER_BYTES))
        (
            magic,
            checksum,
            n_docs,
            n_null_ids,
            n_words,
            n_offsets,
            n_escapes,
            escape_bytes,
        ) = header
        body = memoryview(content)[_HEADER_BYTES:]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("a frame of the token files is damaged")
        layout = [("<i8", n_docs), ("<i8", n_docs + 1), ("<u8", n_words)]
        layout += [
            ("<u4", n_offsets),
            ("<u4", n_offsets),
            (f"<u{escape_bytes}", n_escapes),
        ]
        parts = []
        for dtype, count in layout:
            parts.append(np.frombuffer(body, dtype, count))
            body = body[parts[-1].nbytes :]
        return cls(parts[0], n_null_ids, parts[1], simple8b.Packed(*parts[2:]))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frame_text_bytes: int = FRAME_TEXT_BYTES,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to a new directory.

    All rows are written, including duplicates. An empty or null text produces only ``end_id``.
    Null document ids sort first, and rows with the same id are ordered by text hash.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    qualified_path = folder.qualified()
    vocabulary = broadcast_with_code(spark, Vocabulary(tokenizer_path))

    def write(batches: Batches) -> Batches:
        file_system, root = open_folder(qualified_path)
        file_system.create_dir(root)
        file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
        index_rows, start = [], 0
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            for batch in split_batches_by_bytes(
                batches, "text", max_bytes=frame_text_bytes
            ):
                frame = _encode(batch, vocabulary.value, end_id)
                offset, n_tokens = stream.tell(), int(frame.offsets[-1])
                size = stream.write(frame.to_bytes())
                first_doc_id, last_doc_id = (
                    batch["doc_id"][0].as_py(),
                    batch["doc_id"][-1].as_py(),
                )
                index_rows.append(
                    (offset, size, first_doc_id, last_doc_id, n_tokens, start)
                )
                start += n_tokens
        if index_rows:
            numeric_cols = [pa.array(column, pa.int64()) for column in zip(*index_rows)]
            col_names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
            yield pa.record_batch(
                [pa.repeat(file_name, len(index_rows)), *numeric_cols], col_names
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    _with_global_offsets(
        stored(sorted_docs.mapInArrow(write, _INDEX_SCHEMA))
    ).write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``. If
    ``between`` gives an inclusive document id range, only the matching frames and blocks are read.
    """
    qualified_path = Folder(spark, path).qualified()
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    if between:
        min_id, max_id = between
        first_doc_id = F.coalesce("first_doc_id", F.lit(min_id))
        index_df = index_df.filter(
            (first_doc_id <= max_id) & (F.col("last_doc_id") >= min_id)
        )

    def read(batches: Batches) -> Batches:
        file_system, root = open_folder(qualified_path)
        for batch in batches:
            for entry in batch.to_pylist():
                with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                    frame = Frame.from_bytes(
                        file.read_at(entry["size"], entry["offset"])
                    )
                yield _decode(frame, entry["start"], between)

    return index_df.repartition(task_count(spark)).mapInArrow(read, _DOCUMENTS_SCHEMA)


def _encode(batch: pa.RecordBatch, vocabulary: Vocabulary, end_id: int) -> Frame:
    ids, offsets = vocabulary.encode(batch["text"])
    packed = simple8b.pack(np.insert(ids, offsets[1:], end_id))
    doc_ids = batch["doc_id"]
    offsets_with_end_ids = offsets + np.arange(len(offsets))
    return Frame(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.null_count,
        offsets_with_end_ids,
        packed,
    )


def _decode(
    frame: Frame, start: int, between: tuple[int, int] | None
) -> pa.RecordBatch:
    first, stop = 0, len(frame.doc_ids)
    if between:
        non_null_ids = frame.doc_ids[frame.n_unnamed :]
        first = frame.n_unnamed + np.searchsorted(non_null_ids, between[0], "left")
        stop = max(
            first, frame.n_unnamed + np.searchsorted(non_null_ids, between[1], "right")
        )
    offsets = frame.offsets[first : stop + 1]
    ids = frame.packed.unpack(int(offsets[0]), int(offsets[-1]))
    null_mask = np.arange(first, stop) < frame.n_unnamed
    return pa.record_batch(
        {
            "doc_id": pa.array(frame.doc_ids[first:stop], mask=null_mask),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": from_byte_buffer(ids, offsets - offsets[0], pa.binary()),
        }
    )


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset by adding the token counts of all preceding files.

    The unpartitioned window is small: it has one row per file, and each task writes one file.
    """
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    preceding_tokens = F.coalesce(
        F.sum(F.sum("n_tokens")).over(preceding_files), F.lit(0)
    )
    offsets_df = index_df.groupBy("file").agg(preceding_tokens.alias("before"))
    start = F.col("before") + F.col("start")
    return (
        index_df.join(F.broadcast(offsets_df), "file")
        .withColumn("start", start)
        .drop("before")
    )
