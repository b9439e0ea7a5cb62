"""Plain Parquet tables: inputs in a data directory and fully refreshed outputs."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, StructType

from candlemill.errors import MissingModelError
from candlemill.schemas import INPUT_SCHEMAS
from candlemill.sources.files import Folder

_DATE_INDEX_FILE = "_dates.json"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for high-cardinality prices and ratios.

    Snappy only compresses repeated sequences, so prices use Zstandard unless a codec is configured.
    """
    fractional_fields = [
        field for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    options = {
        f"parquet.enable.dictionary#{field.name}": False for field in fractional_fields
    }
    if any(isinstance(field.dataType, DecimalType) for field in fractional_fields):
        options["compression"] = df.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd")
    return df.write.options(**options)


def replace_table(df: DataFrame, path: str, index_dates: bool = False) -> DataFrame:
    """Write a table to a staging path, swap it into place and read it back.

    A failed write leaves the existing table intact. ``index_dates`` also writes a date index, so
    `stored_dates` can list the table's dates without scanning it.
    """
    spark = df.sparkSession
    with Folder(spark, path).replacement() as staging_path:
        parquet_writer(df).parquet(staging_path)
        if index_dates:
            dates = (
                spark.read.schema("date date")
                .parquet(staging_path)
                .distinct()
                .dropna()
                .collect()
            )
            Folder(spark, staging_path).create_json(
                _DATE_INDEX_FILE, sorted(row.date.isoformat() for row in dates)
            )
    return spark.read.schema(df.schema).parquet(path)


def read_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a model's output table from ``folder``."""
    if not Folder(spark, f"{folder}/{name}").exists():
        raise MissingModelError(f"the model {name} has not been built in {folder}")
    return spark.read.parquet(f"{folder}/{name}")


def stored_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted dates of a table written with ``index_dates``."""
    return [
        date.fromisoformat(text)
        for text in Folder(spark, path).read_json(_DATE_INDEX_FILE)
    ]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the planner knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)
