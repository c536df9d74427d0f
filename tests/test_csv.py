"""Delimited files: landing them as Bronze gives the lines back exactly."""

import datetime as dt

from strata.plans.silver import ingest_csv
from strata.schema import LINE_SCHEMA
from strata.sources.files import read_csv, write_csv
from tests.helpers import same_multiset

# Awkward values a customer export can hold, made up for the test.
ROWS = [
    (1, "", None, "  ", " a,b ", '"q"', "\ttab\xa0", dt.date(2020, 1, 1), None, dt.datetime(2025, 1, 2, 3, 4, 5), 7, 2),
    (None, "x" * 5000, "Ünï", None, "Pune", "MH", "IN", None, " Active", None, 7, 3),
    (5, 'say "hi"', "ends in \\", "\\N", "two\nlines", "a\r\nb", '"', None, "null", None, 7, 4),
    (1000, "नेतो", "O'Brien", "a@b.test", "Saßemmar Vale", "", " ", dt.date(1900, 1, 1), "inactive ", dt.datetime(2026, 12, 31, 23, 59, 59), 8, 2),
]


def test_csv_round_trip_keeps_nulls_blanks_and_spaces(spark, scratch):
    df = spark.createDataFrame(ROWS, LINE_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", LINE_SCHEMA, multi_line=True)
    assert same_multiset([tuple(r) for r in back.collect()], ROWS)


def test_ingest_csv_lands_bronze(spark, scratch):
    with open(f"{scratch}/customers.csv", "w") as f:
        f.write("customer_id,first_name,last_name,email,city,state,country,signup_date,status,updated_at,batch_id,line_no\n")
        f.write("1001, Ann ,Lee,ann@x.test,Pune,MH,IN,2024-01-05,Active,2024-02-01 10:00:00,1,2\n")
        f.write("1002,Raj,,,Goa,GA,IN,,Inactive,,1,3\n")
    bronze = ingest_csv(spark, f"{scratch}/customers.csv", out=f"{scratch}/bronze")
    rows = {r["customer_id"]: r for r in bronze.collect()}
    assert rows[1001]["first_name"] == " Ann " and rows[1001]["updated_at"] == dt.datetime(2024, 2, 1, 10)
    assert rows[1002]["email"] is None and rows[1002]["signup_date"] is None
    assert bronze.columns == LINE_SCHEMA.names


def test_no_file_grows_with_the_table(spark, scratch):
    df = spark.createDataFrame(ROWS * 5, LINE_SCHEMA).coalesce(1)
    write_csv(df, f"{scratch}/csv", rows_per_file=6)
    back = read_csv(spark, f"{scratch}/csv", LINE_SCHEMA, multi_line=True)
    assert len(back.inputFiles()) == 4
    assert same_multiset([tuple(r) for r in back.collect()], ROWS * 5)
