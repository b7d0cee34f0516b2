"""Arithmetic on TIMESTAMP_NTZ columns.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone and shift
values that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the whole BIGINT range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(_MICROSECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(F.expr(_EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * _to_column(micros)


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return from_epoch_micros(floor_div(epoch_micros(timestamp), HOUR) * HOUR)
