"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    entries: Column | str,
    key: str,
    key_field: str = "id",
    value_field: str = "contents",
) -> Column:
    """Return the value of the first entry matching ``key``, even if that value is null; null if none matches.

    Null entries and null keys are skipped. A map can't be used because keys may be duplicated.
    """
    return F.get(F.filter(entries, lambda entry: entry[key_field] == key), 0)[
        value_field
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how many branches of ``func`` reference it."""
    return F.transform(F.array(value), func)[0]
