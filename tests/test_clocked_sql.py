"""Stamped results against their DuckDB statements, with the run time fixed."""

import datetime as dt

import pytest

from strata.plans import audits, silver
from tests.helpers import diff, duck, same_multiset, spark_rows, sql_rows

AT = dt.datetime(2027, 1, 1, 6, 30, 0)
AT_TEXT = "2027-01-01 06:30:00"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,template",
    [
        (lambda spark, f: silver.build_silver(spark, f, at=AT), silver.STAMPED_SILVER_SQL_TEMPLATE),
        (lambda spark, f: silver.run_incremental(spark, f, at=AT), silver.REFRESHED_SILVER_SQL_TEMPLATE),
        (lambda spark, f: audits.audit_record(spark, f, "nightly", at=AT), audits.AUDIT_RECORD_SQL_TEMPLATE),
        (lambda spark, f: audits.run_audit(spark, f, "nightly", at=AT), audits.AUDIT_LOG_AFTER_RUN_SQL_TEMPLATE),
    ],
    ids=["build_silver", "run_incremental", "audit_record", "run_audit"],
)
def test_stamped_query_matches_sql(spark, data_dir, scale, query, template):
    folder = f"{data_dir}/{scale}"
    got_cols, got = spark_rows(query(spark, folder))
    sql = template.replace("{at}", AT_TEXT).replace("{name}", "nightly")
    want_cols, want = sql_rows(duck(folder), sql)
    assert got_cols == want_cols
    assert same_multiset(got, want), diff(got, want)
