"""Repairing Silver from the landed files."""

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import spread
from strata.plans.repair import REPAIRED_SNAPSHOT_SQL
from tests.helpers import diff


def test_rows_of_one_large_part_are_dealt_out(spark):
    rows = spark.range(4000).selectExpr("id", "'x' AS text").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 4000 and max(sizes) < 1000
