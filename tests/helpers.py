"""Shared helpers: comparing results as multisets and building small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from strata.schema import CHANGE_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA

TABLES = [
    "customer_batches",
    "customer_cdc",
    "batch_manifest",
    "silver_versions",
    "version_history",
    "audit_history",
    "gold_builds",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(a, b) -> bool:
    return Counter(a) == Counter(b)


def diff(a, b, n: int = 5):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:n], list((cb - ca).items())[:n]


T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def ts(days: int | None) -> dt.datetime | None:
    """A timestamp ``days`` after a fixed origin; None stays None."""
    return None if days is None else T0 + dt.timedelta(days=days)


def record(key, name="Ann", email="a@x.test", city="Pune", status="ACTIVE", at=0, **extra):
    """One customer record as a tuple in table order (made up for the test)."""
    row = dict(
        customer_id=key,
        first_name=name,
        last_name="Lee",
        email=email,
        city=city,
        state="MH",
        country="IN",
        signup_date=dt.date(2020, 1, 1),
        status=status,
        updated_at=ts(at),
    )
    row.update(extra)
    return tuple(row[f.name] for f in RECORD_SCHEMA.fields)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def lines_df(spark, rows):
    """Customer lines: records followed by batch id and line number."""
    return spark.createDataFrame(rows, LINE_SCHEMA)


def changes_df(spark, rows):
    """Change lines: records followed by operation, batch id and line number."""
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def write_tables(spark, folder: str, batches, changes, manifest, versions=None, history=None, audit=None):
    """Write a set of source tables, each as ``{folder}/{name}.parquet``."""
    from strata.schema import AUDIT_SCHEMA, HISTORY_SCHEMA, MANIFEST_SCHEMA

    spark.createDataFrame(batches, LINE_SCHEMA).write.parquet(f"{folder}/customer_batches.parquet")
    spark.createDataFrame(changes, CHANGE_SCHEMA).write.parquet(f"{folder}/customer_cdc.parquet")
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).write.parquet(f"{folder}/batch_manifest.parquet")
    version_schema = "version long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields
    )
    spark.createDataFrame(versions or [], version_schema).write.parquet(f"{folder}/silver_versions.parquet")
    spark.createDataFrame(history or [], HISTORY_SCHEMA).write.parquet(f"{folder}/version_history.parquet")
    spark.createDataFrame(audit or [], AUDIT_SCHEMA).write.parquet(f"{folder}/audit_history.parquet")


def landed(batch_id: int, kind: str, day: int):
    """A manifest row: file ``batch_id`` of ``kind`` landed ``day`` days after the origin."""
    return (batch_id, kind, f"customers_{kind}_{batch_id}.csv", ts(day), "crm")
