"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    accounts,
    cleansing,
    csv_files,
    disputes,
    insights,
    settlement,
    streams,
    transfers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        settlement,
        cleansing,
        csv_files,
        accounts,
        transfers,
        disputes,
        insights,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
