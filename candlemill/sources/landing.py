"""Split landing CSV files into numbered lines, each with its file's header layout.

Files come either from an archive table with one row per file, or from a directory read by
`candlemill.sources.landing_folder`. Both sources produce `LINE_COLUMNS` for the non-empty lines of
``*.csv`` files, including header lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.rows import with_columns_once
from candlemill.session import task_count
from candlemill.sources.csv_bars import field_positions

FILE_COLUMNS = ("file_id", "batch_ts", "file_name")
LINE_COLUMNS = (*FILE_COLUMNS, "places", "line_no", "is_header", "line_text")
BYTE_ORDER_MARK = "\ufeff"

_LINES_PER_CHUNK = 2_000


def is_csv_file() -> Column:
    """Return whether the file name ends in ``.csv``, which excludes files like ``X.csv.tmp``."""
    return F.col("file_name").endswith(".csv")


def archive_headers(files: DataFrame) -> DataFrame:
    """Add each archived CSV file's first non-empty line as ``header``; drop files without one."""
    blank_prefix = r"\A(?:\r?\n)*+"
    content_without_bom = F.ltrim("content", F.lit(BYTE_ORDER_MARK))
    return with_columns_once(
        files.filter(is_csv_file()).withColumn("content", content_without_bom),
        {
            "header": F.regexp_extract(
                "content", rf"{blank_prefix}([^\n]*?)(?:\r?\n|\r?\z)", 1
            ),
            "header_no": F.regexp_count(
                F.regexp_extract("content", blank_prefix, 0), F.lit("\n")
            )
            + 1,
        },
    ).filter(F.col("header") != "")


def archive_lines(files: DataFrame) -> DataFrame:
    """Split archived files into lines, distributing chunks of large files across tasks."""

    def build_chunk(offset: Column) -> Column:
        lines = F.slice("lines", offset + 1, _LINES_PER_CHUNK)
        return F.struct(offset.alias("lines_before"), lines.alias("lines"))

    offsets = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(_LINES_PER_CHUNK))
    files_with_lines = archive_headers(files).withColumns(
        {"places": field_positions(F.col("header")), "lines": F.split("content", "\n")}
    )
    chunks = files_with_lines.select(
        *FILE_COLUMNS,
        "header_no",
        "places",
        F.inline(F.transform(offsets, build_chunk)),
    )
    num_partitions = task_count(files.sparkSession)
    return chunk_lines(chunks.repartition(num_partitions, "file_id", "lines_before"))


def chunk_lines(chunks: DataFrame) -> DataFrame:
    """Explode ``lines`` into `LINE_COLUMNS` rows, offsetting line numbers by ``lines_before``."""
    value, line_no = F.col("value"), F.col("line_no")
    line_text = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    return (
        chunks.select("*", F.posexplode("lines").alias("offset", "value"))
        .withColumn(
            "line_no", F.col("lines_before").cast("bigint") + F.col("offset") + 1
        )
        .filter(~value.isin("", "\r") & (line_no >= F.col("header_no")))
        .withColumns(
            {"is_header": line_no == F.col("header_no"), "line_text": line_text}
        )
        .select(*LINE_COLUMNS)
    )
