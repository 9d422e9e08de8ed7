"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keelwatch.queries import (
    alerts,
    fleet,
    history,
    logs,
    maintenance,
    models,
    readings,
    streams,
    trends,
    uploads,
)
from keelwatch.queries.steps import alerting, cleaning, forecasting, merging, trending

_QUERY_MODULES = (
    fleet,
    uploads,
    logs,
    history,
    maintenance,
    trends,
    readings,
    alerts,
    models,
    streams,
)
_STEP_MODULES = (cleaning, merging, alerting, forecasting, trending)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_QUERY_MODULES, *_STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
