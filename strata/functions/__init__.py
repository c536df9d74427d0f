"""Column expressions shared by the operators.

Each function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own functions, so it runs inside whole-stage code generation.
"""

from strata.functions.clock import at_timestamp, at_timestamp_ntz, on_date
from strata.functions.text import blank, normalize_code, trim_spaces

__all__ = [
    "at_timestamp",
    "at_timestamp_ntz",
    "on_date",
    "blank",
    "normalize_code",
    "trim_spaces",
]
