"""Registry of named jobs and reports, built from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuelake.plans.dashboard import queries as dashboard
from venuelake.plans.history import queries as history
from venuelake.plans.lake import queries as lake
from venuelake.plans.models import queries as models
from venuelake.plans.quality import queries as quality
from venuelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (lake, quality, dashboard, history, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
