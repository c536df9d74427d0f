"""Reports on feeds and versions: late lines, status changes, city spellings, Gold's origins, shareable counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import is_active, signup_year
from strata.operators.cleaning import clean_changes, clean_records
from strata.plans.history import CUSTOMER_HISTORY_SQL, build_customer_history
from strata.plans.inputs import VALID_EVENTS_SQL, Tables, silver_records, valid_lines_sql
from strata.plans.silver import LATEST_RECORD_PER_KEY_SQL
from strata.schema import BATCH, KEY, ORDER_BY, VERSION
from strata.sources.files import write_new
from strata.sources.workspace import workspace

#: The status of a customer without a row in a version.
ABSENT = "absent"
#: The smallest group of customers that shareable counts show.
LEAST_GROUP = 5

# Reference SQL (DuckDB) for the jobs of this module.

_ALL_LINES_SQL = (
    f"SELECT customer_id, batch_id, updated_at FROM ({valid_lines_sql(None)}) "
    f"UNION ALL SELECT customer_id, batch_id, updated_at FROM ({VALID_EVENTS_SQL})"
)

LATE_LINES_SQL = f"""
WITH placed AS (
    SELECT l.*, f.place FROM ({_ALL_LINES_SQL}) l
    JOIN (SELECT batch_id, row_number() OVER (ORDER BY landed_at, batch_id) AS place FROM batch_manifest) f USING (batch_id)),
judged AS (
    SELECT batch_id, updated_at, max(updated_at) OVER
        (PARTITION BY customer_id ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known FROM placed)
SELECT m.batch_id, m.kind, m.source_system, count(j.batch_id) AS line_count, count(*) FILTER (WHERE updated_at < known) AS late_count,
    max(floor(epoch(known) - epoch(updated_at))) FILTER (WHERE updated_at < known)::BIGINT AS max_late_seconds
FROM batch_manifest m LEFT JOIN judged j USING (batch_id) GROUP BY ALL"""

STATUS_TRANSITIONS_SQL = """
WITH newest AS (
    SELECT version, customer_id, status FROM (SELECT *, row_number() OVER
        (PARTITION BY version, customer_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM silver_versions WHERE customer_id IS NOT NULL) WHERE rn = 1),
steps AS (SELECT version FROM version_history WHERE version - 1 IN (SELECT version FROM version_history)),
pairs AS (
    SELECT s.version, customer_id FROM steps s JOIN newest n ON n.version IN (s.version, s.version - 1) GROUP BY ALL)
SELECT p.version, CASE WHEN a.customer_id IS NULL THEN 'absent' ELSE a.status END AS from_status,
    CASE WHEN b.customer_id IS NULL THEN 'absent' ELSE b.status END AS to_status, count(*) AS customers
FROM pairs p LEFT JOIN newest a ON a.version = p.version - 1 AND a.customer_id = p.customer_id
LEFT JOIN newest b ON b.version = p.version AND b.customer_id = p.customer_id GROUP BY ALL"""

# White space as Unicode lists it; \\s alone is ASCII in both engines.
_UNICODE_SPACES = r"[\s\x{0B}\x{85}\p{Z}]+"

CITY_SPELLINGS_SQL = f"""
WITH cities AS (SELECT city, count(*) AS customers FROM ({LATEST_RECORD_PER_KEY_SQL}) WHERE city IS NOT NULL GROUP BY city)
SELECT city, first_value(city) OVER (PARTITION BY trim(regexp_replace(lower(city), '{_UNICODE_SPACES}', ' ', 'g'), ' ')
    ORDER BY customers DESC, city ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS standard_city, customers FROM cities"""

GOLD_HISTORY_SQL = (
    "SELECT gold_version, g.committed_at, silver_version, applied_through "
    "FROM gold_builds g LEFT JOIN version_history v ON v.version = g.silver_version"
)


def _rounds_sql() -> str:
    """Four rounds, each grouping the customers that are left by fewer places."""
    places, steps = ("country", "state", "city"), []
    left = f"SELECT country, state, city, year(signup_date)::INT AS signup_year, coalesce(status = 'ACTIVE', false) AS is_active FROM ({CUSTOMER_HISTORY_SQL}) WHERE is_current"
    for k in range(4):
        shown = ", ".join(c if i < 3 - k else f"'*' AS {c}" for i, c in enumerate(places))
        steps.append(f"r{k} AS (SELECT *, count(*) OVER (PARTITION BY country, state, city, signup_year, is_active) AS n FROM (SELECT {shown}, signup_year, is_active FROM ({left})))")
        left = f"SELECT * FROM r{k} WHERE n < {LEAST_GROUP}"
    published = " UNION ALL ".join(f"SELECT * FROM r{k} WHERE n >= {LEAST_GROUP}" for k in range(4))
    return f"WITH {', '.join(steps)} SELECT country, state, city, signup_year, is_active, count(*) AS customers FROM ({published}) GROUP BY ALL"


SHAREABLE_COUNTS_SQL = _rounds_sql()


def late_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per landed file that came after newer news of the same customer, and by how much at most.

    Lines are first reduced to one row per customer, file and time, so the running
    maximum over a customer's files sees no more rows than there are files.
    """
    t = Tables(spark, folder)
    columns = (KEY, BATCH, ORDER_BY)
    lines = clean_records(t.batches).select(*columns).unionByName(clean_changes(t.changes).select(*columns))
    said = lines.groupBy(*columns).agg(F.count("*").alias("lines"))
    # The manifest has one row per file.
    files = t.manifest.select(BATCH, F.struct("landed_at", BATCH).alias("place"))
    newest = said.groupBy(KEY, BATCH).agg(F.max(ORDER_BY).alias("newest")).join(files, BATCH)
    earlier = Window.partitionBy(KEY).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    known = newest.select(KEY, BATCH, F.max("newest").over(earlier).alias("known")).filter("known IS NOT NULL")
    judged = said.join(known, [KEY, BATCH], "left")
    late = F.col(ORDER_BY) < F.col("known")
    counts = judged.groupBy(BATCH).agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(late, F.col("lines"))).alias("late_count"),
        F.max(F.when(late, F.col("known") - F.col(ORDER_BY))).cast("interval second").cast("bigint").alias("max_late_seconds"),
    )
    reported = t.manifest.select(BATCH, "kind", "source_system").join(counts, BATCH, "left")
    return reported.fillna(0, ["line_count", "late_count"])


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers went from one status to another, joined or left, from each version to the next.

    One scan: a row counts as the new state of its version and as the old state
    of the next one. Rows are reduced to one per customer and step before the
    shuffle, so repeated keys load no task.
    """
    t = Tables(spark, folder)
    listed = t.history.select(VERSION)
    steps = listed.join(listed.select((F.col(VERSION) + 1).alias(VERSION)), VERSION, "left_semi").distinct()
    sides = F.array(F.struct(F.col(VERSION).alias("step"), F.lit(True).alias("after")), F.struct((F.col(VERSION) + 1).alias("step"), F.lit(False).alias("after")))
    rows = t.versions.filter(F.col(KEY).isNotNull()).select(KEY, "status", ORDER_BY, F.inline(sides))
    rows = rows.join(steps.select(F.col(VERSION).alias("step")), "step", "left_semi")
    newest = F.struct(ORDER_BY, "status")  # NULL ranks lowest in both
    found = rows.groupBy("step", KEY).agg(F.max(F.when(~F.col("after"), newest)).alias("old"), F.max(F.when(F.col("after"), newest)).alias("new"))

    def status(side: str) -> Column:
        return F.when(F.col(side).isNull(), ABSENT).otherwise(F.col(f"{side}.status"))

    pairs = found.select(F.col("step").alias(VERSION), status("old").alias("from_status"), status("new").alias("to_status"))
    return pairs.groupBy(VERSION, "from_status", "to_status").agg(F.count("*").alias("customers"))


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a city in the current customer view, with the most usual one that differs only by case or white space."""
    cities = silver_records(Tables(spark, folder).batches).filter("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("customers"))
    alike = F.trim(F.regexp_replace(F.lower("city"), r"(?U)\s+", " ")).alias("alike")
    standard = cities.groupBy(alike).agg(F.min_by("city", F.struct(-F.col("customers"), F.col("city"))).alias("standard_city"))
    return cities.select("*", alike).join(standard, "alike").select("city", "standard_city", "customers")


def gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of Gold with the Silver version it was built from and the landing time which that includes."""
    t = Tables(spark, folder)
    through = t.history.select(F.col(VERSION).alias("silver_version"), "applied_through")
    builds = t.gold_builds.join(through, "silver_version", "left")
    return builds.select("gold_version", "committed_at", "silver_version", "applied_through")


def shareable_counts(customers: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Customer counts by place, signup year and activity in which no row stands for fewer than ``least``.

    Groups that are too small lose their city, then their state, then their
    country; who is left after that is withheld. Each round only regroups counts.
    """
    places, rest = ["country", "state", "city"], ["signup_year", "is_active"]
    left = customers.groupBy(*places, *rest).agg(F.count("*").alias("customers"))
    published = left.filter(F.col("customers") >= least)
    for place in reversed(places):
        left = left.filter(F.col("customers") < least).withColumn(place, F.lit("*")).groupBy(*places, *rest).agg(F.sum("customers").alias("customers"))
        published = published.unionByName(left.filter(F.col("customers") >= least))
    return published.groupBy(*places, *rest).agg(F.sum("customers").alias("customers"))


def shareable_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of current customers that can be given away, written as a table without any other customer data."""
    current = build_customer_history(spark, folder).filter("is_current")
    out = workspace(spark, "shareable-counts")
    write_new(shareable_counts(current.select("country", "state", "city", signup_year("signup_date").alias("signup_year"), is_active("status").alias("is_active"))), out)
    return spark.read.parquet(out)
