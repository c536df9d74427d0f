"""Clock values for stamping rows.

A job takes its clock as a parameter so that a run can be repeated
exactly; without one it reads Spark's clock, which is fixed for one query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def at_timestamp(at: dt.datetime | None) -> Column:
    """The run time as a session-time-zone timestamp.

    The wall-clock value is read in the session time zone, so it does not
    depend on the Python process's zone.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(_text(at)).cast("timestamp")


def at_timestamp_ntz(at: dt.datetime | None) -> Column:
    """The run time as a timestamp without time zone."""
    if at is None:
        return F.localtimestamp()
    return F.lit(_text(at)).cast("timestamp_ntz")


def on_date(as_of: dt.date | None) -> Column:
    """A calendar day; today's date in the session time zone when omitted."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of.isoformat()).cast("date")
