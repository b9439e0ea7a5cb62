"""Corpus table schemas and readers, plus column and scratch storage helpers shared by operators."""

import os
import pickle
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import default_settings
from candlemill.sources.scratch import Materialize, materialize
from candlemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the Parquet tables defined in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitise_text(col_name: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the user has set a size.

    Spark's default of 10,000 rows per batch costs each task over 100 MB of extra memory on documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "6m")


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` cleaned by `sanitise_text`, and any extra columns.

    The result is intended for Python workers, so this also calls `limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text"), *extra_cols
    )


def stored(rows: DataFrame, keep: Materialize = materialize) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return keep(rows)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, so executors do not need this library installed."""
    payload = zlib.compress(cloudpickle.dumps(value), level=1)
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(zlib.decompress, payload))
    )


@dataclass(frozen=True)
class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(argument)``."""

    function: Callable
    argument: object

    def __reduce__(self):
        return self.function, (self.argument,)
