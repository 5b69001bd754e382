"""One-to-one joins that notice repeated keys, and code tables that are measured before they are sent to all tasks."""

import pytest
from pyspark.errors import PySparkException

from heatkit.operators import joins
from heatkit.operators.checks import DataCheckError, require_equal_counts


def test_a_block_with_a_repeated_key_raises(spark):
    spine = spark.createDataFrame([(1,), (2,), (2,), (None,)], "heat long")
    block = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d")], "heat long, x string")
    # A spine may repeat a heat, and a block may repeat one that no spine has.
    found = joins.attach_blocks(spine, [block], "heat")
    assert sorted(found.collect(), key=str) == sorted([(1, "a"), (2, "b"), (2, "b"), (None, None)], key=str)
    twice = spark.createDataFrame([(2, "e"), (2, "f")], "heat long, y string")
    with pytest.raises(PySparkException, match="two rows for one key"):
        joins.attach_blocks(spine, [block, twice], "heat").collect()


def test_the_check_adds_no_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spine, blocks = spark.range(50).withColumnRenamed("id", "heat"), [spark.range(50).selectExpr("id heat", f"id {c}") for c in "xy"]
    plan = joins.attach_blocks(spine, blocks, "heat")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange") == 3


@pytest.mark.parametrize(("limit", "sent"), [(1 << 20, True), (10, False)])
def test_codes_are_sent_to_all_tasks_only_when_small(spark, monkeypatch, limit, sent):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("z", 3), (None, 4)], "name string, n int")
    found = joins.attach_codes(rows, spark.createDataFrame([("a", 0), ("b", 1)], "name string, code int"), "name")
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("BroadcastHashJoin" in plan) == sent
    assert sorted((r.n, r.code) for r in found.collect()) == [(1, 0), (2, 0), (3, None), (4, None)]


def test_a_missing_row_raises(spark):
    require_equal_counts(spark.range(3), spark.range(3), "forecasts")
    with pytest.raises(DataCheckError, match="forecasts: 2 rows, expected 3"):
        require_equal_counts(spark.range(2), spark.range(3), "forecasts")
