"""Registry of queries by name. A query is a public function in a ``queries`` module taking a session and a folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creaseline.analytics import queries as analytics
from creaseline.landing import queries as landing
from creaseline.models import queries as models
from creaseline.plans import queries as plans
from creaseline.quality import queries as quality
from creaseline.streaming import queries as streaming
from creaseline.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, landing, quality, warehouse, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
