"""Each customer's history from all landed files, and what follows from it.

Files arrive out of order. Here every statement about a customer, from a
customer line or a change event, takes its place by its own timestamp, so
a late line is sorted in as if it had come in time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import clean_changes, clean_records
from strata.operators.dedup import latest_per_key
from strata.operators.slices import in_slices, neighbour_inside, with_edges, with_neighbour
from strata.plans.inputs import VALID_EVENTS_SQL, Tables, valid_lines_sql
from strata.schema import ACTIVE_STATUS, BATCH, CHANGE_SCHEMA, DELETE_OP, KEY, LINE, LINE_SCHEMA, OPERATION, ORDER_BY, RECORD_COLUMNS
from strata.sources.files import land_by_file, write_new
from strata.sources.snapshots import SnapshotTable
from strata.sources.workspace import workspace

#: What a period of a customer's history holds still.
HELD_COLUMNS = [c for c in RECORD_COLUMNS if c not in (KEY, ORDER_BY)]

# Reference SQL (DuckDB) for the jobs of this module.

_HELD = ", ".join(HELD_COLUMNS)

# One statement per customer and timestamp; state is NULL after a deletion.
_STATEMENTS_SQL = (
    f"SELECT customer_id, updated_at, CASE WHEN operation = 'D' THEN NULL ELSE struct_pack({_HELD}) END AS state FROM ("
    "SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY batch_id DESC, line_no DESC, event DESC) AS rn FROM ("
    f"SELECT *, NULL AS operation, 0 AS event FROM ({valid_lines_sql(None)}) "
    f"UNION ALL BY NAME SELECT *, 1 AS event FROM ({VALID_EVENTS_SQL})) WHERE updated_at IS NOT NULL) WHERE rn = 1"
)

CUSTOMER_HISTORY_SQL = (
    f"SELECT customer_id, {', '.join(f'state.{c} AS {c}' for c in HELD_COLUMNS)}, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current "
    "FROM (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM ("
    f"SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY updated_at) AS before FROM ({_STATEMENTS_SQL})) "
    "WHERE state IS DISTINCT FROM before) WHERE state IS NOT NULL"
)

VERSIONS_WITHOUT_CLOSED_SQL = (
    "SELECT * FROM silver_versions WHERE customer_id IS NULL OR customer_id NOT IN ("
    f"SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS newest FROM ({_STATEMENTS_SQL})) "
    "WHERE newest = 1 AND state IS NULL)"
)

MONTHLY_MOVEMENTS_SQL = f"""
WITH periods AS ({CUSTOMER_HISTORY_SQL}),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', greatest(max(valid_from), max(valid_to))), INTERVAL 1 MONTH)) AS month
    FROM periods),
ends AS (
    SELECT month, customer_id, p.state, p.status FROM months JOIN periods p
    ON p.valid_from < month + INTERVAL 1 MONTH AND (p.valid_to IS NULL OR p.valid_to >= month + INTERVAL 1 MONTH)),
pairs AS (
    SELECT m.month, a.customer_id IS NOT NULL AS was, b.customer_id IS NOT NULL AS is_now, a.state AS old, b.state AS new, b.status
    FROM (SELECT month, customer_id FROM ends UNION SELECT month + INTERVAL 1 MONTH, customer_id FROM ends) m
    LEFT JOIN ends a ON a.customer_id = m.customer_id AND a.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN ends b ON b.customer_id = m.customer_id AND b.month = m.month
    WHERE m.month IN (SELECT month FROM months)),
sides AS (
    SELECT month, old AS state, 1 AS opening, 0 AS joined, 0 AS moved_in, (NOT is_now)::INT AS departed,
        (is_now AND old IS DISTINCT FROM new)::INT AS moved_out, 0 AS closing, 0 AS active FROM pairs WHERE was
    UNION ALL
    SELECT month, new, 0, (NOT was)::INT, (was AND old IS DISTINCT FROM new)::INT, 0, 0, 1,
        coalesce(status = 'ACTIVE', false)::INT FROM pairs WHERE is_now)
SELECT month::DATE AS month, state, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined, sum(moved_in)::BIGINT AS moved_in,
    sum(departed)::BIGINT AS departed, sum(moved_out)::BIGINT AS moved_out, sum(closing)::BIGINT AS closing, sum(active)::BIGINT AS active
FROM sides GROUP BY month, state"""


def statements(t: Tables) -> DataFrame:
    """What all files say: one valid statement per customer and timestamp, with its operation (NULL for a customer line).

    Of several with one timestamp, the greatest file id counts, then the greatest
    line, then an event before a customer line. Statements without a timestamp have no place.
    """
    event = "__event"
    lines = clean_records(t.batches).withColumns({OPERATION: F.lit(None).cast("string"), event: F.lit(0)})
    events = clean_changes(t.changes).withColumn(event, F.lit(1))
    said = lines.unionByName(events).filter(F.col(ORDER_BY).isNotNull())
    return latest_per_key(said, [KEY, ORDER_BY], [F.col(BATCH).desc(), F.col(LINE).desc(), F.col(event).desc()]).drop(event)


def _deletes() -> Column:
    return F.coalesce(F.col(OPERATION) == F.lit(DELETE_OP), F.lit(False))


def customer_periods(said: DataFrame, work: str) -> DataFrame:
    """The periods in which each customer's values stood still, from one statement per customer and timestamp.

    A customer with a large share of all statements is spread over many
    slices of the sorted table, so no task gets it whole.
    """
    order = [KEY, ORDER_BY]
    state = F.when(~_deletes(), F.struct(*HELD_COLUMNS)).alias("state")
    sliced = in_slices(said.select(KEY, ORDER_BY, state), order, f"{work}/statements")
    sliced = with_neighbour(sliced, "before", F.struct(KEY, "state"), order)
    in_force = F.when(F.col(f"before.{KEY}") == F.col(KEY), F.col("before.state"))
    changes = sliced.filter(~F.col("state").eqNullSafe(in_force)).drop("before")
    # The slices are still together here, so looking ahead within them shuffles nothing again.
    ahead = F.struct(*order)
    write_new(changes.withColumn("after", neighbour_inside(ahead, order, following=True)), f"{work}/changes")
    changes = with_edges(said.sparkSession.read.parquet(f"{work}/changes"), "after", ahead, order, following=True)
    valid_to = F.when(F.col(f"after.{KEY}") == F.col(KEY), F.col(f"after.{ORDER_BY}"))
    periods = changes.filter(F.col("state").isNotNull())
    return periods.select(
        KEY, "state.*", F.col(ORDER_BY).alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
    )


def build_customer_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What each customer's record said, from when to when, over all landed files, written as a table."""
    root = root or workspace(spark, "customer-history")
    write_new(customer_periods(statements(Tables(spark, folder)), f"{root}/work"), f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def closed_customers(said: DataFrame) -> DataFrame:
    """The ids of customers whose newest statement is a deletion."""
    return latest_per_key(said, order=[F.col(ORDER_BY).desc()]).filter(_deletes()).select(KEY)


@dataclass
class Erasure:
    """Tables written anew without some customers: versioned Silver, customer lines and change events."""

    table: SnapshotTable
    lines: DataFrame
    changes: DataFrame


def erase_customers(t: Tables, table: SnapshotTable, customers: DataFrame, root: str) -> Erasure:
    """Write every version of ``table`` and all landed lines anew under ``root``, without some customers.

    Versions keep their numbers and history. Rows without a customer id stay.
    The old files are left to their owner: delete them once readers have moved.
    """

    def without(df: DataFrame) -> DataFrame:
        return df.join(customers, KEY, "left_anti").select(*df.columns)

    rewritten = table.rewrite(f"{root}/silver", without)
    lines = land_by_file(without(t.batches), f"{root}/bronze/customers", LINE_SCHEMA)
    return Erasure(rewritten, lines, land_by_file(without(t.changes), f"{root}/bronze/changes", CHANGE_SCHEMA))


def erase_closed_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All versions of Silver without the customers whose newest statement is a deletion.

    Their lines go from the landed files, too, so nothing brings them back.
    """
    t, root = Tables(spark, folder), root or workspace(spark, "erasure")
    write_new(closed_customers(statements(t)), f"{root}/closed")
    erased = erase_customers(t, t.attach(f"{root}/attached"), spark.read.parquet(f"{root}/closed"), root)
    return erased.table.all_rows()


def monthly_movements(periods: DataFrame) -> DataFrame:
    """Per month and state: customers at both ends of the month, and those who joined, moved or left.

    Only periods that hold at a month's end count, at most one a month for each
    customer. Each is counted where it begins and where it ends; running sums
    over the few months of a state give the rest, so no customer is counted every month.
    """
    month_of = {c: F.trunc(F.col(c).cast("date"), "month") for c in ("valid_from", "valid_to")}
    # From the first month at whose end a period holds, up to the month at whose end it no longer does.
    held = periods.select(KEY, "state", "status", month_of["valid_from"].alias("since"), month_of["valid_to"].alias("until"))
    last_month = held.agg(F.greatest(F.max("since"), F.max("until"))).first()[0]
    held = held.filter("until IS NULL OR since < until")
    by_customer = Window.partitionBy(KEY).orderBy("since")
    held = held.withColumns({"old": F.lag(F.struct("state", "until")).over(by_customer), "next": F.lead("since").over(by_customer)})

    follows = F.coalesce(F.col("old.until") == F.col("since"), F.lit(False))
    moves = follows & ~F.col("state").eqNullSafe(F.col("old.state"))
    leaves = F.col("until").isNotNull() & ~F.coalesce(F.col("next") == F.col("until"), F.lit(False))
    active = F.coalesce(F.col("status") == F.lit(ACTIVE_STATUS), F.lit(False))
    names = ("joined", "moved_in", "departed", "moved_out", "active")

    def event(when: Column, month: Column | str, state: str, **counts: Column) -> Column:
        values = [F.coalesce(counts.get(n, F.lit(0)).cast("long"), F.lit(0).cast("long")).alias(n) for n in names]
        return F.when(when, F.struct(F.col(month).alias("month"), F.col(state).alias("state"), *values))

    events = F.array(
        event(F.lit(True), "since", "state", joined=~follows, moved_in=moves, active=active),
        event(moves, "since", "old.state", moved_out=F.lit(1)),
        event(F.col("until").isNotNull(), "until", "state", departed=leaves, active=-active.cast("long")),
    )
    sums = held.select(F.inline(F.array_compact(events))).groupBy("state", "month").agg(*(F.sum(n).alias(n) for n in names))
    # A row for every month since a state's first event: months are few, whatever the number of customers.
    months = sums.groupBy("state").agg(F.min("month").alias("first"))
    months = months.select(F.col("state").alias("s"), F.explode(F.sequence("first", F.lit(last_month).cast("date"), F.expr("interval 1 month"))).alias("m"))
    grid = months.join(sums, F.col("s").eqNullSafe(F.col("state")) & (F.col("m") == F.col("month")), "left")
    grid = grid.select(F.col("m").alias("month"), F.col("s").alias("state"), *(F.coalesce(n, F.lit(0)).alias(n) for n in names))
    so_far = Window.partitionBy("state").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("joined") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    grid = grid.withColumns({"closing": F.sum(net).over(so_far), "active": F.sum("active").over(so_far), "net": net})
    rows = grid.withColumn("opening", F.col("closing") - F.col("net"))
    columns = ("opening", "joined", "moved_in", "departed", "moved_out", "closing", "active")
    return rows.filter(F.greatest(*columns) > 0).select("month", "state", *columns)


def monthly_customer_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per month and state, and those who joined, moved or left, for business reports."""
    return monthly_movements(build_customer_history(spark, folder))
