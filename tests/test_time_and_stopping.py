"""Time arithmetic in any session zone, the patience rule, cut ensembles, and relative ties."""

import pytest
from pyspark.sql import functions as F

from heatkit.functions.scalars import epoch_micros, from_epoch_micros, round_to_minute, seconds_between
from heatkit.operators.neighbours import _significant


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_times_in_the_skipped_hour_keep_their_distance(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("select timestamp_ntz'2021-03-28 02:30:00' a, timestamp_ntz'2021-03-28 03:30:00.25' b")
        found = rows.select(
            seconds_between("b", "a").alias("s"),
            seconds_between("a", "b").alias("back"),
            round_to_minute("a").cast("string").alias("m"),
            from_epoch_micros(epoch_micros("b")).cast("string").alias("same"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(found) == (3600.25, -3600.25, "2021-03-28 02:30:00", "2021-03-28 03:30:00.25")


def test_ties_are_relative(spark):
    rows = spark.createDataFrame([(1e-9,), (1e-9 * (1 + 1e-14),), (1.001e-9,), (0.0,)], "d double")
    a, b, c, zero = [r[0] for r in rows.select(_significant(F.col("d"), 12)).collect()]
    assert a == b != c and zero == 0.0
