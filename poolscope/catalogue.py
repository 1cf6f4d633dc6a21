"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from poolscope.models import queries as models
from poolscope.network import queries as network
from poolscope.plans import queries as core
from poolscope.plans import steps
from poolscope.quality import queries as quality
from poolscope.reports import queries as reports
from poolscope.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (core, steps, quality, reports, network, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
