"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelworks.plans import (
    api,
    databases,
    dependencies,
    gates,
    imports,
    ledger,
    loads,
    models,
    panel,
    reliability,
    streams,
    workdays,
)

JOB_MODULES = (
    imports,
    loads,
    api,
    databases,
    ledger,
    gates,
    workdays,
    reliability,
    dependencies,
    panel,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
