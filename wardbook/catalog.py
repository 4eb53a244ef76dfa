"""Registry of named queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import queries as analytics
from wardbook.models import queries as models
from wardbook.plans import queries as plans
from wardbook.quality import queries as quality
from wardbook.risk import queries as risk
from wardbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (models, plans, quality, analytics, risk, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
