"""The file-by-file runs against the same fold replayed in DuckDB, one statement per file."""

import datetime as dt

import pytest
from strata.plans.inputs import CLEANED_RECORD_SQL, RECORD_LIST, latest_sql, replace_if_sql
from strata.plans.silver import quality_report_sql
from tests.helpers import diff, duck, same_multiset

AT = dt.datetime(2027, 1, 1, 6, 0, 0)
VALUES = RECORD_LIST.split(", ")[1:]
# Remaining record columns, the greater value first, settle ties between existing rows.
REST = ", ".join(f"{c} DESC NULLS LAST" for c in VALUES if c != "updated_at")
# Every version also has the file and line that each row came from.
TRACED = RECORD_LIST + ", batch_id, line_no"


def _replace_if(condition):
    lineage = "".join(f", CASE WHEN {condition} THEN s.{c} ELSE t.{c} END AS {c}" for c in ("batch_id", "line_no"))
    return replace_if_sql(condition) + lineage


def _batch_lines(batch_id):
    return (
        f"SELECT {CLEANED_RECORD_SQL}, batch_id, line_no FROM customer_batches "
        f"WHERE batch_id = {batch_id} AND customer_id IS NOT NULL AND email IS NOT NULL"
    )


def _batch_events(batch_id):
    return (
        f"SELECT * FROM (SELECT {CLEANED_RECORD_SQL}, upper(trim(operation, ' ')) AS operation, "
        f"batch_id, line_no FROM customer_cdc WHERE batch_id = {batch_id}) WHERE customer_id IS NOT NULL "
        "AND operation IN ('I', 'U', 'D') AND (email IS NOT NULL OR operation = 'D')"
    )


def step_sql(kind, batch_id, cur):
    if kind == "incremental":
        return (
            f"SELECT {TRACED} FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY "
            f"updated_at DESC NULLS LAST, src DESC, file DESC NULLS LAST, line DESC NULLS LAST, {REST}) AS rn "
            f"FROM (SELECT {TRACED}, 1 AS src, NULL::BIGINT AS file, NULL::BIGINT AS line FROM {cur} "
            f"UNION ALL SELECT {TRACED}, 0, batch_id, line_no FROM ({_batch_lines(batch_id)}))) WHERE rn = 1"
        )
    if kind == "upsert":
        return (
            f"WITH t AS (SELECT * FROM {cur}), s AS ({latest_sql(_batch_lines(batch_id), TRACED)}) "
            f"SELECT t.customer_id, {_replace_if('s.updated_at > t.updated_at')} "
            "FROM t LEFT JOIN s ON t.customer_id = s.customer_id "
            f"UNION ALL SELECT {TRACED} FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.customer_id = s.customer_id)"
        )
    events = latest_sql(_batch_events(batch_id), TRACED + ", operation")
    newer_update = "s.operation = 'U' AND s.updated_at > t.updated_at"
    return (
        f"WITH t AS (SELECT * FROM {cur}), s AS ({events}) "
        f"SELECT t.customer_id, {_replace_if(newer_update)} "
        "FROM t LEFT JOIN s ON t.customer_id = s.customer_id WHERE s.operation IS DISTINCT FROM 'D' "
        f"UNION ALL SELECT {TRACED} FROM s WHERE s.operation = 'I' "
        "AND NOT EXISTS (SELECT 1 FROM t WHERE t.customer_id = s.customer_id)"
    )


def _files(con, after=None):
    where = "kind IN ('incremental', 'upsert', 'cdc')"
    if after is not None:
        where += f" AND landed_at > TIMESTAMP '{after}'"
    return con.sql(f"SELECT kind, batch_id FROM batch_manifest WHERE {where} ORDER BY landed_at, batch_id").fetchall()


def _rows(con, rel):
    return [tuple(r) for r in con.sql(f"SELECT {RECORD_LIST} FROM {rel}").fetchall()]


def _dq(con, rel):
    return con.sql(f"SELECT dq_status FROM ({quality_report_sql('SELECT * FROM ' + rel)})").fetchall()[0][0]


def _count(con, sql):
    return con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cdc_stream_matches_sql_fold(spark, data_dir, scale):
    from strata.streaming.changes import stream_cdc_apply

    folder = f"{data_dir}/{scale}"
    con = duck(folder)
    con.execute(
        f"CREATE TABLE c0 AS SELECT {RECORD_LIST}, NULL::BIGINT AS batch_id, NULL::BIGINT AS line_no FROM silver_versions "
        "WHERE version = (SELECT max(version) FROM version_history)"
    )
    files = con.sql(
        "SELECT batch_id FROM batch_manifest WHERE batch_id IN (SELECT batch_id FROM customer_cdc) "
        "ORDER BY landed_at, batch_id").fetchall()
    for i, (batch_id,) in enumerate(files, start=1):
        con.execute(f"CREATE TABLE c{i} AS {step_sql('cdc', batch_id, f'c{i - 1}')}")
    want = _rows(con, f"c{len(files)}")
    got = [tuple(r) for r in stream_cdc_apply(spark, folder).collect()]
    assert same_multiset(got, want), diff(got, want)
