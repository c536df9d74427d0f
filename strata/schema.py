"""Column names and schemas of the customer tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "customer_id"
ORDER_BY = "updated_at"
BATCH = "batch_id"
LINE = "line_no"
OPERATION = "operation"
VERSION = "version"
STAMP = "processed_at"

# The ten columns of one customer record, in table order.
RECORD_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "country",
    "signup_date",
    "status",
    "updated_at",
]

# The nine columns an update replaces.
VALUE_COLUMNS = RECORD_COLUMNS[1:]

# Free-text columns that cleaning trims of leading and trailing spaces.
TRIMMED_COLUMNS = ["first_name", "last_name", "email", "city", "state", "country"]

# Columns holding codes that cleaning trims and upper-cases.
CODE_COLUMNS = ["status"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# A landed file line: the record plus the file it came from and its line.
LINE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# A change-capture file line: the record, the operation, then the file and line.
CHANGE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("operation", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("source_system", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("applied_through", T.TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_before_count", T.LongType()),
        T.StructField("target_after_count", T.LongType()),
        T.StructField("expected_target_after_count", T.LongType()),
        T.StructField("insert_count", T.LongType()),
        T.StructField("update_count", T.LongType()),
        T.StructField("delete_count", T.LongType()),
        T.StructField("dq_status", T.StringType()),
        T.StructField("reconciliation_status", T.StringType()),
        T.StructField("pipeline_status", T.StringType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

GOLD_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "city",
    "state",
    "country",
    "signup_date",
    "signup_year",
    "customer_age_in_days",
    "status",
    "is_active",
    "updated_at",
]

# Batch kinds named in the file manifest.
INITIAL = "initial"
INCREMENTAL = "incremental"
UPSERT = "upsert"
CDC = "cdc"

# Change operations after normalization.
INSERT_OP = "I"
UPDATE_OP = "U"
DELETE_OP = "D"
CHANGE_OPS = [INSERT_OP, UPDATE_OP, DELETE_OP]

# Status values the quality rule accepts, and the one Gold marks active.
VALID_STATUSES = ["ACTIVE", "INACTIVE"]
ACTIVE_STATUS = "ACTIVE"

PASSED = "PASSED"
FAILED = "FAILED"
SUCCESS = "SUCCESS"
