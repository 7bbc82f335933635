"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import (
    crawl,
    features,
    files,
    history,
    market,
    model,
    pages,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        pages,
        crawl,
        files,
        store,
        history,
        market,
        features,
        model,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
