"""Validation and standardization of landed customer and change lines.

All operators here are narrow: a filter or a projection per row, so Spark
fuses them with the scan into one code-generated stage and pushes the NOT
NULL tests into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import at_timestamp, normalize_code, trim_spaces
from strata.schema import (
    CHANGE_OPS,
    CODE_COLUMNS,
    DELETE_OP,
    KEY,
    OPERATION,
    STAMP,
    TRIMMED_COLUMNS,
)

NULL_KEY = "null_customer_id"
NULL_EMAIL = "null_email"
BAD_OPERATION = "bad_operation"


def require_not_null(df: DataFrame, cols: Iterable[str] = (KEY, "email")) -> DataFrame:
    """Keep rows where every column in ``cols`` is not NULL.

    A blank value is not NULL and passes.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def standardize(df: DataFrame, codes: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """Trim the free-text columns and normalize the code columns in one projection."""
    exprs = {c: trim_spaces(c) for c in TRIMMED_COLUMNS}
    exprs.update({c: normalize_code(c) for c in codes})
    return df.withColumns(exprs)


def clean_records(lines: DataFrame) -> DataFrame:
    """Validate and standardize customer lines, keeping repeats.

    Drops lines without a customer id or an email (a blank email stays),
    then trims the text columns and upper-cases ``status``. Every other
    column passes through unchanged, so cleaning twice changes nothing.
    """
    return standardize(require_not_null(lines, [KEY, "email"]))


def record_rejection_reason() -> Column:
    """Why a customer line fails validation, or NULL when it passes."""
    return (
        F.when(F.col(KEY).isNull(), F.lit(NULL_KEY))
        .when(F.col("email").isNull(), F.lit(NULL_EMAIL))
    )


def rejected_records(lines: DataFrame) -> DataFrame:
    """The customer lines that validation drops, as received, with a reason.

    ``null_customer_id`` wins over ``null_email``. Together with
    :func:`clean_records` this accounts for every input line.
    """
    reason = record_rejection_reason()
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def change_rejection_reason(op: Column | None = None) -> Column:
    """Why a change event fails validation, checked in order, or NULL.

    A key is required; the normalized operation must be I, U or D (NULL
    fails); an email is required unless the event is a delete.
    """
    if op is None:
        op = normalize_code(OPERATION)
    return (
        F.when(F.col(KEY).isNull(), F.lit(NULL_KEY))
        .when(op.isNull() | ~op.isin(CHANGE_OPS), F.lit(BAD_OPERATION))
        .when(F.col("email").isNull() & (op != F.lit(DELETE_OP)), F.lit(NULL_EMAIL))
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Keep change events with a key, an I/U/D operation and, unless D, an email.

    Expects ``operation`` already normalized (see :func:`clean_changes`).
    """
    op = F.col(OPERATION)
    cond = (
        F.col(KEY).isNotNull()
        & op.isin(CHANGE_OPS)
        & (F.col("email").isNotNull() | (op == F.lit(DELETE_OP)))
    )
    return changes.filter(cond)


def clean_changes(changes: DataFrame) -> DataFrame:
    """Standardize change events, then keep the valid ones, repeats included.

    ``' u'`` becomes ``U`` and is kept; ``X``, ``''``, ``Update`` and NULL
    operations are dropped.
    """
    return valid_changes(standardize(changes, codes=[*CODE_COLUMNS, OPERATION]))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """The change events that validation drops, as received, with the first failing reason."""
    return changes.withColumn("reason", change_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def stamp(df: DataFrame, name: str = STAMP, at: dt.datetime | None = None) -> DataFrame:
    """Add one run time, the same on every row."""
    return df.withColumn(name, at_timestamp(at))
