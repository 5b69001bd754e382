"""A heat that holds most rows of a series is dealt out over several tasks when it is clipped."""

import datetime

import pytest
from pyspark.sql import functions as F

from heatkit.operators.checks import fail_on_repeats
from heatkit.operators.joins import clip_to_cutoff, clip_to_interval

START = datetime.datetime(2021, 1, 1)


@pytest.fixture
def tables(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    # heat 1 has a row every minute of ten days, the others one row each
    rows = spark.range(14400).select(F.lit(1).cast("long").alias("heat"), (F.lit(START) + F.make_dt_interval(mins=F.col("id"))).cast("timestamp_ntz").alias("t"))
    rows = rows.unionByName(spark.range(2, 60).select(F.col("id").alias("heat"), F.lit(START).cast("timestamp_ntz").alias("t")))
    blows = [(i, START, START + datetime.timedelta(days=9)) for i in range(1, 60)]
    yield rows, spark.createDataFrame(blows, "heat long, start timestamp_ntz, end timestamp_ntz")
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("clip", ["interval", "cutoff"])
def test_no_task_gets_the_whole_heat(tables, clip):
    rows, blows = tables
    blows = fail_on_repeats(blows, ["heat"], "two blows")
    if clip == "interval":
        kept = clip_to_interval(rows, blows, "heat", "t", "start", "end")
    else:
        kept = clip_to_cutoff(rows, blows, "heat", "t", "end")
    assert kept.columns == ["heat", "t"]
    tasks = [r["count"] for r in kept.where("heat = 1").groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 9 * 1440 + 1
    assert len(tasks) > 3 and max(tasks) < 0.6 * sum(tasks)
    assert kept.where("heat > 1").count() == 58


def test_two_blows_still_fail(tables):
    rows, blows = tables
    twice = fail_on_repeats(blows.unionByName(blows.limit(1)), ["heat"], "two blows")
    with pytest.raises(Exception, match="two blows"):
        clip_to_interval(rows, twice, "heat", "t", "start", "end").count()
