"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing ASCII spaces (U+0020) only.

    Spark's ``trim`` removes the space character alone, so tabs, no-break
    spaces and inner spaces survive, and case is kept. NULL stays NULL.
    """
    return F.trim(_col(c))


def normalize_code(c: str | Column) -> Column:
    """Trim spaces, then upper-case: ``' u'`` becomes ``'U'``.

    The value is not validated; NULL stays NULL.
    """
    return F.upper(F.trim(_col(c)))


def blank(c: str | Column) -> Column:
    """True when the value is NULL or empty once spaces are trimmed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
