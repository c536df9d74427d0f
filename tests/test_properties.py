"""Operators against plain-Python versions of their rules, on random rows with NULLs and repeats."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from strata.operators.cleaning import clean_records
from strata.operators.dedup import latest_per_key
from strata.schema import LINE_SCHEMA
from tests.helpers import T0

KEYS = st.one_of(st.none(), st.sampled_from([1, 2, 3, 1000]))
TEXT = st.one_of(st.none(), st.sampled_from(["", "  ", "a", " a ", "A\t", "b\xa0"]))
STATUS = st.one_of(st.none(), st.sampled_from(["ACTIVE", " active", "Inactive ", "PENDING", "", "X"]))
WHEN = st.one_of(st.none(), st.integers(0, 3).map(lambda d: T0 + dt.timedelta(days=d)))
DAY = st.one_of(st.none(), st.just(dt.date(2020, 1, 1)))


def _record():
    return st.tuples(KEYS, TEXT, TEXT, TEXT, TEXT, TEXT, TEXT, DAY, STATUS, WHEN)


def _ascii_strip(v):
    return None if v is None else v.strip(" ")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(_record(), st.integers(1, 3), st.integers(2, 6)), max_size=30))
def test_latest_valid_record_matches_rules(spark, lines):
    rows = [rec + (batch, line) for rec, batch, line in lines]
    # Lines equal in file and line number are copies of one line.
    by_position = {}
    for r in rows:
        by_position.setdefault((r[10], r[11]), r)
    rows = [by_position[(r[10], r[11])] for r in rows]
    got = latest_per_key(clean_records(spark.createDataFrame(rows, LINE_SCHEMA))).collect()
    best = {}
    for r in rows:
        if r[0] is None or r[3] is None:
            continue
        rank = (r[9] is not None, r[9] or T0, r[10], r[11])
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    want = {}
    for k, (_, r) in best.items():
        cleaned = list(r)
        for i in range(1, 7):
            cleaned[i] = _ascii_strip(r[i])
        cleaned[8] = None if r[8] is None else r[8].strip(" ").upper()
        want[k] = tuple(cleaned)
    assert {r["customer_id"]: tuple(r) for r in got} == want
