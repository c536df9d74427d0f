"""Find the accounts that one person holds in several source systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import clean_changes, clean_records
from strata.operators.components import connected_components
from strata.operators.dedup import latest_per_key, newest_first
from strata.plans.inputs import VALID_EVENTS_SQL, Tables, valid_lines_sql
from strata.schema import BATCH, DELETE_OP, KEY, LINE, OPERATION, ORDER_BY
from strata.sources.files import write_new
from strata.sources.workspace import workspace

SOURCE = "source_system"
_NAMES = ("first_name", "last_name")

# Reference SQL (DuckDB). Each step of the recursion hands smaller account
# numbers on to the accounts linked with those that got one in the step before.
LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE said AS (
    SELECT *, 0 AS event FROM ({valid_lines_sql(None)})
    UNION ALL BY NAME SELECT * EXCLUDE (operation), 1 AS event FROM ({VALID_EVENTS_SQL}) WHERE operation != 'D'),
accounts AS (
    SELECT row_number() OVER (ORDER BY source_system, customer_id) AS node, source_system, customer_id,
        lower(email) AS email, lower(first_name) AS first_name, lower(last_name) AS last_name, signup_date
    FROM said JOIN batch_manifest USING (batch_id)
    QUALIFY row_number() OVER (PARTITION BY source_system, customer_id
        ORDER BY updated_at DESC NULLS LAST, batch_id DESC, line_no DESC, event DESC) = 1),
firsts AS (
    SELECT node AS a, min(node) OVER (PARTITION BY email) AS b FROM accounts WHERE email != ''
    UNION SELECT node, min(node) OVER (PARTITION BY first_name, last_name, signup_date) FROM accounts
    WHERE first_name != '' AND last_name != '' AND signup_date IS NOT NULL),
links AS (SELECT a, b FROM firsts UNION SELECT b, a FROM firsts),
reached AS (
    SELECT node, node AS person FROM accounts
    UNION SELECT b, min(person) FROM reached JOIN links ON a = node WHERE person < b GROUP BY b),
persons AS (SELECT node, min(person) AS person FROM reached GROUP BY node)
SELECT a.source_system, a.customer_id, f.source_system AS person_source, f.customer_id AS person_customer_id
FROM accounts a JOIN persons p ON p.node = a.node JOIN accounts f ON f.node = p.person"""


def newest_accounts(t: Tables) -> DataFrame:
    """The newest valid record of every account: a customer id as one source system numbers its customers.

    Customer lines and change events count, deletions do not. Ties go to the
    greater file id, then the greater line, then an event before a customer line.
    """
    event = "__event"
    columns = [KEY, "email", *_NAMES, "signup_date", ORDER_BY, BATCH, LINE]
    lines = clean_records(t.batches).select(*columns, F.lit(0).alias(event))
    events = clean_changes(t.changes).filter(F.col(OPERATION) != F.lit(DELETE_OP)).select(*columns, F.lit(1).alias(event))
    said = lines.unionByName(events).join(t.manifest.select(BATCH, SOURCE), BATCH)
    return latest_per_key(said, [SOURCE, KEY], newest_first(tiebreak=(BATCH, LINE, event))).drop(event)


def links_by(accounts: DataFrame, shared: Column) -> DataFrame:
    """Link every account with the first one that has the same value of ``shared``; NULL links nothing.

    A value gives one link per account, not one per pair, however many have it.
    """
    held = accounts.select(F.col("account").alias("a"), shared.alias("shared")).filter(F.col("shared").isNotNull())
    first = held.groupBy("shared").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return held.join(first, "shared").select("a", "b").filter("a != b")


def same_persons(accounts: DataFrame) -> DataFrame:
    """One row per account with the first account of its person: source_system, customer_id, person_source, person_customer_id.

    Two accounts belong to one person when their emails are equal, or their
    first name, last name and signup date all are. Case makes no difference,
    and blank or NULL values are equal to nothing. So do accounts joined by a
    chain of such pairs. The first account is that of the first source system
    by code point, then of the smallest id. ``accounts`` is read several times.
    """
    nodes = accounts.withColumn("account", F.struct(SOURCE, KEY))
    email, *names = (F.nullif(F.lower(c), F.lit("")) for c in ("email", *_NAMES))
    name = F.when(names[0].isNotNull() & names[1].isNotNull() & F.col("signup_date").isNotNull(), F.struct(*names, "signup_date"))
    persons = connected_components(links_by(nodes, email).union(links_by(nodes, name)))
    first = F.coalesce("component", "account")
    return nodes.join(persons, F.col("account") == F.col("node"), "left").select(
        SOURCE, KEY, first[SOURCE].alias("person_source"), first[KEY].alias("person_customer_id")
    )


def link_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account of every source system, with the first account of the person who holds it."""
    path = workspace(spark, "accounts")
    write_new(newest_accounts(Tables(spark, folder)), path)
    return same_persons(spark.read.parquet(path))
