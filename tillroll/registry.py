"""Registry of queries by name. A query is a function that takes a session and a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import queries as analytics_queries
from tillroll.ingest import queries as ingest_queries
from tillroll.ingest import traces
from tillroll.models import queries as model_queries
from tillroll.plans import queries as job_queries
from tillroll.quality import queries as quality_queries
from tillroll.reports import drilldowns
from tillroll.reports import queries as report_queries
from tillroll.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    job_queries,
    ingest_queries,
    traces,
    report_queries,
    drilldowns,
    quality_queries,
    analytics_queries,
    streaming_queries,
    model_queries,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
