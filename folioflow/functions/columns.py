"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioflow.sources.schemas import MONEY, NTZ, VALUE

MONEY_MAX = 9999999999.99  # largest decimal(12,2)
SHARES_MAX = 99999999.99  # largest decimal(10,2)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast(NTZ))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def as_ntz(value) -> Column:
    """A literal bound (a date alone means midnight) as a timestamp without zone."""
    if isinstance(value, Column):
        return value.cast(NTZ)
    if isinstance(value, dt.datetime):
        return F.lit(str(value.replace(tzinfo=None))).cast(NTZ)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(NTZ)
    return F.to_timestamp_ntz(F.lit(str(value)))


def position_value(quantity: Column, price: Column) -> Column:
    """quantity x price, exact, as decimal(24,4)."""
    return (quantity * price).cast(VALUE)


def round_cents(value: Column) -> Column:
    """Round half-up to cents, as decimal(12,2)."""
    return F.round(value, 2).cast(MONEY)


def like_prefix(prefix: Column) -> Column:
    """A LIKE pattern matching anything that starts with ``prefix``.

    ``%`` and ``_`` inside the prefix stay wildcards; a backslash is made
    literal so it cannot escape the trailing ``%``.
    """
    return F.concat(F.regexp_replace(prefix, r"\\", r"\\\\"), F.lit("%"))


def ilike_prefix(text: Column, prefix: Column) -> Column:
    """Case-insensitive (Unicode lower case) prefix match with LIKE wildcards."""
    return F.like(F.lower(text), F.lower(like_prefix(prefix)))
