"""Scalar column expressions.

Times in the log are ``TIMESTAMP_NTZ`` (wall-clock, no zone).  Differences are
taken with ``timestamp_diff`` in microseconds, which works on NTZ values and
never passes through the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9

_EPOCH = datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of an NTZ timestamp (no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``: microseconds / 3.6e9."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def usable_value(value: Column | str) -> Column:
    """True for a value that is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def imputed_flag(text: Column | str, marker: str) -> Column:
    """True only when the text is exactly the imputation marker; NULL text gives false."""
    return _col(text).eqNullSafe(F.lit(marker))


def day_of(ts: Column | str) -> Column:
    """Calendar day of an NTZ timestamp."""
    return F.to_date(_col(ts))


def quoted(name: str) -> str:
    """A column name quoted for Spark's parser: dots and backquotes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def equal_within(a: str, b: str) -> Column:
    """Whether two columns are equal, for a join on other keys.

    An equality would itself become a key, by which Spark would shuffle both sides again.
    """
    return (F.col(a) <= F.col(b)) & (F.col(a) >= F.col(b))
