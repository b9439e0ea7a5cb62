"""Audit reports on the landing file data that a load accepts, rejects or ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY, VALUE_COLUMNS
from candlemill.sources.csv_bars import (
    ADJUSTED_CLOSE_SOURCES,
    EXPECTED_COLUMNS,
    header_names,
    is_accepted,
    missing_columns,
    deduplicate_lines,
)
from candlemill.sources.landing import FILE_COLUMNS, archive_headers, is_csv_file
from candlemill.sources.scratch import materialize


def header_layouts(files: DataFrame) -> DataFrame:
    """Return each distinct header in an archive, with its missing and ignored columns."""

    def has_column(name: str) -> Column:
        return F.array_contains("names", name)

    def is_ignored(name: Column) -> Column:
        return ~name.isin(*EXPECTED_COLUMNS) & ~name.eqNullSafe(
            F.col("adjusted_source")
        )

    adjusted_source = F.coalesce(
        *(F.when(has_column(name), name) for name in ADJUSTED_CLOSE_SOURCES)
    )
    missing_names = (F.when(~has_column(name), name) for name in EXPECTED_COLUMNS)
    return (
        archive_headers(files)
        .withColumn("names", header_names(F.col("header")))
        .groupBy(F.array_join("names", ",").alias("header"))
        .agg(
            F.count("*").alias("file_count"),
            F.min("batch_ts").alias("first_seen"),
            F.min("names").alias("names"),
        )
        .withColumn("adjusted_source", adjusted_source)
        .withColumn("missing_columns", F.concat_ws(",", *missing_names))
        .withColumn("ignored_columns", F.array_join(F.filter("names", is_ignored), ","))
        .drop("names")
    )


def count_parse_outcomes(parsed: DataFrame) -> DataFrame:
    """Count missing, non-numeric, uncastable and parsed values per batch and numeric column."""

    def count_outcomes(name: str) -> Column:
        numeric_text = F.col(f"{name}_numeral")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(numeric_text.isNull()).alias("absent"),
            F.count_if(numeric_text == "").alias("not_numeric"),
            F.count_if((numeric_text != "") & F.col(name).isNull()).alias("unfit"),
            F.count(name).alias("parsed"),
        )

    return (
        parsed.filter(~F.col("is_header"))
        .groupBy("batch_ts")
        .agg(F.array(*map(count_outcomes, VALUE_COLUMNS)).alias("columns"))
        .select("batch_ts", F.inline("columns"))
    )


def file_outcomes(parsed: DataFrame) -> DataFrame:
    """Return the status, first ticker, line counts and missing columns per file with a header."""
    accepted_rows = F.count_if(is_accepted())
    return parsed.groupBy(*FILE_COLUMNS).agg(
        F.when(accepted_rows > 0, "loaded").otherwise("skipped").alias("status"),
        F.min_by("ticker", F.when(is_accepted(), F.col("line_no"))).alias("ticker"),
        F.count_if(~F.col("is_header")).alias("data_lines"),
        accepted_rows.alias("accepted_rows"),
        F.count("reason").alias("rejected_rows"),
        missing_columns(F.first("places")).alias("missing_columns"),
    )


def archive_outcomes(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return `file_outcomes` per archived file, with its rows left after cross-file deduplication."""
    required_columns = (
        *FILE_COLUMNS,
        "places",
        "line_no",
        "is_header",
        *BAR_KEY,
        "reason",
    )
    parsed = materialize(parsed.select(*required_columns))
    deduplicated = deduplicate_lines(parsed, values=())
    retained_counts = deduplicated.groupBy("file_id").agg(
        F.count("*").alias("surviving_rows")
    )
    unread_status = F.when(is_csv_file(), "skipped").otherwise("ignored")
    count_columns = ("data_lines", "accepted_rows", "rejected_rows", "surviving_rows")
    return (
        files.select("file_id", "file_name")
        .join(file_outcomes(parsed).drop("file_name"), "file_id", "left")
        .join(retained_counts, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            F.coalesce("status", unread_status).alias("status"),
            "ticker",
            *(F.zeroifnull(name).alias(name) for name in count_columns),
        )
    )


def load_preview(parsed: DataFrame, prices: DataFrame) -> DataFrame:
    """Classify each key that a load would upsert as an insert, an update or unchanged."""
    column_diffs = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in VALUE_COLUMNS
    )
    is_new = F.col("old.is_stored").isNull()
    changed_columns = F.when(is_new, "").otherwise(F.concat_ws(",", *column_diffs))
    change_type = (
        F.when(is_new, "insert")
        .when(changed_columns == "", "unchanged")
        .otherwise("update")
    )
    return (
        deduplicate_lines(parsed)
        .alias("new")
        .join(
            prices.withColumn("is_stored", F.lit(True)).alias("old"),
            list(BAR_KEY),
            "left",
        )
        .select(
            "date",
            "ticker",
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
            F.col("old.close").alias("old_close"),
            F.col("new.close").alias("new_close"),
        )
    )
