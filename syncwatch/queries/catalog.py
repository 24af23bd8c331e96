"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from syncwatch.queries import (
    alerts,
    exports,
    features,
    ingestion,
    models,
    rules,
    scores,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingestion, features, rules, models, scores, alerts, streams, exports)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
