"""Build the models and run data tests against them."""

import functools
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.errors import DataTestError, ModelBuildError
from candlemill.models.fact import fact_table
from candlemill.models.performance import performance_mart
from candlemill.models.rolling import MovingAverages, Volatility
from candlemill.models.staging import publish_staging, stage_prices
from candlemill.quality.constraints import evaluate_tests
from candlemill.session import run_concurrently
from candlemill.sources.files import Folder
from candlemill.sources.tables import read_model, replace_table

log = logging.getLogger(__name__)

Model = Callable[[DataFrame], DataFrame]

MARTS: dict[str, Model] = {
    "moving_averages": MovingAverages().build,
    "volatility": Volatility().build,
    "performance": performance_mart,
}


def build(
    prices: DataFrame,
    target_dir: str,
    report_path: str | None = None,
    overrides: Mapping[str, Model] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild all models from a price table into ``target_dir`` and return the stored models.

    Staging is a view. The fact table is built from it, then the marts are built concurrently from
    the fact table. A failed model keeps its last good table. If the fact table fails, all marts
    are skipped; a failed mart does not stop the others. Either case raises `ModelBuildError`.

    Each run appends its outcome and every model's status to ``report_path``. ``overrides``
    replace the models with the same names.
    """
    spark = prices.sparkSession
    models = {"fact": fact_table, **MARTS, **(overrides or {})}
    tables = {"staging": publish_staging(prices)}
    errors = {}

    def build_model(name: str, upstream: str) -> None:
        try:
            df = models[name](tables[upstream])
            tables[name] = replace_table(
                df, f"{target_dir}/{name}", name == "performance"
            )
        except Exception as error:
            log.error("model %s failed; models that depend on it are skipped", name)
            errors[name] = error

    build_model("fact", "staging")
    if not errors:
        run_concurrently(
            spark, *(functools.partial(build_model, name, "fact") for name in MARTS)
        )

    statuses = {
        name: "built" if name in tables else "failed" if name in errors else "skipped"
        for name in ("staging", *models)
    }
    if report_path:
        reports = Folder(spark, report_path)
        outcome = {"succeeded": not errors, "models": statuses}
        reports.create_json(f"{reports.last_number() + 1}.json", outcome)
    if errors:
        raise ModelBuildError(statuses) from next(iter(errors.values()))
    return {name: tables[name] for name in statuses}


def read_built_models(prices: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Read the models written by a previous `build`."""
    tables = {
        name: read_model(prices.sparkSession, target_dir, name)
        for name in ("fact", *MARTS)
    }
    return {"staging": stage_prices(prices), **tables}


def store_test_report(
    prices: DataFrame, models: Mapping[str, DataFrame], accepted: DataFrame, path: str
) -> DataFrame:
    """Run every data test, even if some fail, then write and return the report."""
    return replace_table(evaluate_tests({"raw": prices, **models}, accepted), path)


def format_failed_tests(report: DataFrame) -> list[str]:
    """Return one summary line for each failed test in a report."""
    return sorted(
        f"{test.model}.{test.column_name} {test.test_name}: {test.failures}"
        for test in report.filter(~F.col("passed")).collect()
    )


def check_warehouse(
    prices: DataFrame, target_dir: str, accepted: DataFrame, report_path: str
) -> None:
    """Test the built models, write the report, and raise `DataTestError` if any test fails."""
    report = store_test_report(
        prices, read_built_models(prices, target_dir), accepted, report_path
    )
    failed = format_failed_tests(report)
    if failed:
        raise DataTestError(f"{len(failed)} data tests failed: {'; '.join(failed)}")
    log.info("all data tests passed")
