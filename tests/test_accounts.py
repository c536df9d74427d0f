"""Accounts of one person in several source systems, on small invented records."""

import datetime as dt
import random

from strata.plans.accounts import same_persons

DAY = dt.date(2020, 1, 1)
SCHEMA = "source_system string, customer_id long, email string, first_name string, last_name string, signup_date date"


def persons(spark, rows):
    return {(r[0], r[1]): (r[2], r[3]) for r in same_persons(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_emails_or_names_with_signup_day_link(spark):
    rows = [
        ("crm", 1, "Ann@x.test", "Ann", "Lee", DAY),
        ("web", 1, "bob@x.test", "Bob", "Ray", DAY),  # an equal id alone links nothing
        ("web", 2, "ann@X.test", "A.", "Lee", None),
        ("app", 7, "other@x.test", "ANN", "lee", DAY),
        ("app", 8, "", "Cy", "", DAY),
        ("app", 9, "", "Cy", "", DAY),
        ("app", 10, None, "Di", "Fox", None),
        ("app", 11, None, "Di", "Fox", None),
    ]
    found = persons(spark, rows)
    ann = {("crm", 1), ("web", 2), ("app", 7)}
    assert found == {r[:2]: ("app", 7) if r[:2] in ann else r[:2] for r in rows}
    assert persons(spark, []) == {}


def test_long_chains_are_one_person(spark):
    """Neighbours share an email or a name in turn; nothing else joins the ends."""
    n = 300
    rows = [("s", k, f"mail{(k + 1) // 2}", f"name{k // 2}", "Lee", DAY) for k in range(n)]
    rows += [("t", k, "shared", "", "", None) for k in range(n)]
    random.Random(1).shuffle(rows)
    found = persons(spark, rows)
    assert found == {(s, k): (s, 0) for s in "st" for k in range(n)}
