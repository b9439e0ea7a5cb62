"""Registry of named queries, each a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import queries as analytics
from candlemill.learning import queries as learning
from candlemill.models import queries as models
from candlemill.plans import queries as plans
from candlemill.quality import queries as quality
from candlemill.sources import queries as sources
from candlemill.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (plans, sources, models, quality, analytics, streaming, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
