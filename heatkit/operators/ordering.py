"""Positions in a global order without a single-task window.

A window with no partition key sorts the whole table in one task. Here the order key is first
cut into contiguous ranges at approximate quantiles (one aggregation whose result, a bounded
list of boundaries, is the only thing collected), rows are numbered within their range, and the
counts of earlier ranges are added from a table with one row per range. ``previous_in_order``
carries each range's last value into the next range the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.session import materialize


def positions(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``position``, from 0 in ``order`` within each value of ``groups`` (columns without nulls), and
    ``group_size``. All rows are sorted by ranges of group and order, and a range adds the sizes of those
    before it, so no task holds a whole group, however few there are."""
    ordered = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    # The id counts a partition's rows below bit 33 and the partitions above it.
    placed = materialize(ordered.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy("_part", *groups).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    starts = runs.select("_part", *groups, start.alias("_start"), F.sum("_n").over(whole).alias("group_size"))
    return placed.join(starts, ["_part", *groups]).withColumn("position", F.col("_start") + F.col("_at")).select(*df.columns, "position", "group_size")


def mean_ranks(df: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the rank of ``value`` within its group, from 1; equal values share their mean rank."""
    placed = positions(df, groups, [value])
    ties = Window.partitionBy(*groups, value)
    return placed.withColumn(out, F.avg("position").over(ties) + 1).drop("position", "group_size")


def medians(df: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """The exact median of the non-null values of each group (the mean of the two middle ones of an even
    number), for groups too large for one task."""
    placed = positions(df.where(F.col(value).isNotNull()).select(*groups, value), groups, [value])
    last = F.col("group_size") - 1
    middle = F.col("position").isin(F.floor(last / 2), F.ceil(last / 2))
    return placed.where(middle).groupBy(*groups).agg(F.avg(value).alias(out))


def _n_ranges(spark: SparkSession, n_ranges: int | None) -> int:
    if n_ranges is not None:
        return max(1, int(n_ranges))
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def with_range_bucket(
    df: DataFrame,
    order_col: str,
    n_ranges: int | None = None,
    out: str = "_range",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out``, the index of the contiguous range of ``order_col`` (numeric, exact as a
    double) that each row falls in; ranges follow the order of ``order_col``. Boundaries are
    approximate quantiles of ``order_col`` in ``bounds_from`` (default ``df``): any table with
    a similar spread of values, such as a cheap-to-scan key table, gives balanced ranges."""
    n = _n_ranges(df.sparkSession, n_ranges)
    if n == 1:
        return df.withColumn(out, F.lit(0).cast("int"))
    probs = [i / n for i in range(1, n)]
    row = (bounds_from if bounds_from is not None else df).agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("q")).collect()[0]
    bounds = sorted({float(b) for b in (row["q"] or []) if b is not None})
    if not bounds:
        return df.withColumn(out, F.lit(0).cast("int"))
    splits = [float("-inf"), *bounds, float("inf")]
    tmp = "_range_in"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(order_col).cast("double"))).drop(tmp).withColumn(
        out, F.col(out).cast("int")
    )


def ordinals(
    df: DataFrame,
    order_cols: Sequence[str],
    range_col: str,
    partition_cols: Sequence[str] = (),
    n_ranges: int | None = None,
    out: str = "ordinal",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in the order ``order_cols`` (a total
    order) within ``partition_cols``. ``range_col`` is a numeric column, nondecreasing in that
    order, used to cut the order into ranges."""
    parts = list(partition_cols)
    r = with_range_bucket(df, range_col, n_ranges, bounds_from=bounds_from)
    in_range = Window.partitionBy(*parts, "_range").orderBy(*order_cols)
    r = r.withColumn("_pos_in_range", F.row_number().over(in_range) - F.lit(1))
    sizes = r.groupBy(*parts, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # one row per range: bounded by the number of ranges, not by the data
    out_df = r.join(F.broadcast(offsets), [*parts, "_range"], "inner")
    return out_df.withColumn(out, (F.col("_off") + F.col("_pos_in_range")).cast("long")).drop(
        "_range", "_pos_in_range", "_off"
    )


def previous_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    range_col: str,
    value_col: str,
    partition_cols: Sequence[str] = (),
    n_ranges: int | None = None,
    out: str = "previous",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out``: ``value_col`` of the preceding row in the order ``order_cols`` within
    ``partition_cols`` (null for the first row), like ``lag`` over a window without a
    single-task sort of the whole partition."""
    parts = list(partition_cols)
    r = with_range_bucket(df, range_col, n_ranges, bounds_from=bounds_from)
    in_range = Window.partitionBy(*parts, "_range").orderBy(*order_cols)
    r = r.withColumn("_lag", F.lag(value_col).over(in_range)).withColumn(
        "_first", F.row_number().over(in_range) == 1
    )
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    last_of_range = r.groupBy(*parts, "_range").agg(F.max_by(F.col(value_col), order_struct).alias("_last"))
    prev_range = Window.partitionBy(*parts).orderBy("_range")
    carried = last_of_range.select(*parts, "_range", F.lag("_last").over(prev_range).alias("_carry"))
    joined = r.join(F.broadcast(carried), [*parts, "_range"], "inner")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_range", "_lag", "_first", "_carry"
    )
