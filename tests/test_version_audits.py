"""Change files are assigned to versions by an equality join."""

from strata.plans.audits import audit_every_version


def test_no_cartesian_product(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = audit_every_version(spark, f"{data_dir}/sf0.001")
        result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
