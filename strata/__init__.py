"""strata: layered customer tables on Apache Spark.

Raw customer file lines are landed as Bronze, cleaned and reduced to one
record per customer as Silver, versioned as snapshots, changed by
incremental batches, upserts and change-data-capture (CDC) feeds, checked
for quality, reconciled into an audit log, and served as a Gold business
view with summaries.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans the work and it scales with the
cluster. Jobs in :mod:`strata.plans` chain the operators, write their
results and read them back.
"""

__version__ = "0.1.0"
