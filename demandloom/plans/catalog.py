"""Registry of all named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandloom.plans import (
    audits,
    calendar,
    estimates,
    feed,
    loads,
    mart,
    planning,
    revisions,
    runs,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feed,
        loads,
        audits,
        runs,
        mart,
        calendar,
        revisions,
        planning,
        estimates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
