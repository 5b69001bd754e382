"""Series operators: resampling to a regular grid with linear interpolation, and gap statistics.

``resample_linear`` never joins a generated grid back to the samples. The window functions run
over the samples themselves (a few hundred per heat, not the full grid), and each whole-second
sample then emits the grid seconds up to the next one with values computed arithmetically.
Windows are partitioned by the entity key, so they need the one shuffle on the key and no
more; their size per key is bounded by the clipped phase, not by the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import MICROS_PER_SECOND, epoch_micros, from_epoch_seconds


def resample_linear(
    samples: DataFrame,
    key: str,
    t: str,
    values: Sequence[str],
) -> DataFrame:
    """Puts each key's series on a grid of whole seconds and fills it by linear interpolation.

    The grid runs over every whole second from the floored first to the floored last sample
    time of the key. A grid second takes the sample exactly at it; samples off whole seconds
    only bound the grid. Per column, a grid value between two known values is linear in time
    between the nearest earlier and later known values, takes the last known value after the
    last one, and stays null before the first one. ``(key, t)`` must be unique.

    Every sample, in time order, emits the grid seconds from its own (ceiled) second up to the
    second before the next sample's, so the emitted ranges tile the grid exactly once. Two
    window passes over the samples (ascending and descending running frames) find, per column,
    the nearest known value at or before and after each sample; no grid-to-sample join is needed.

    Output columns: ``key``, ``t`` (TIMESTAMP_NTZ) and the value columns (DOUBLE).
    """
    s = samples.select(
        F.col(key),
        epoch_micros(t).alias("_us"),
        *[F.col(v).cast("double").alias(v) for v in values],
    )
    sec = F.floor(F.col("_us") / F.lit(MICROS_PER_SECOND)).cast("long")
    s = s.withColumn("_sec", sec).withColumn("_on", F.col("_us") == F.col("_sec") * F.lit(MICROS_PER_SECOND))
    s = s.withColumn("_ceil", F.when(F.col("_on"), F.col("_sec")).otherwise(F.col("_sec") + F.lit(1)))

    asc = Window.partitionBy(key).orderBy("_us")
    upto = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the nearest later known value is the last non-null over a running frame in descending
    # order: linear per key, unlike a frame that runs to the unbounded end
    after = Window.partitionBy(key).orderBy(F.col("_us").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cols: list[Column] = [F.col(key), F.col("_us"), F.col("_sec"), F.col("_ceil")]
    for v in values:
        known_v = F.when(F.col("_on"), F.col(v))
        known_t = F.when(F.col("_on") & F.col(v).isNotNull(), F.col("_sec"))
        cols += [
            F.last(known_v, ignorenulls=True).over(upto).alias(f"_{v}_pv"),
            F.last(known_t, ignorenulls=True).over(upto).alias(f"_{v}_pt"),
            F.last(known_v, ignorenulls=True).over(after).alias(f"_{v}_nv"),
            F.last(known_t, ignorenulls=True).over(after).alias(f"_{v}_nt"),
        ]
    cols.append(F.lead("_ceil").over(asc).alias("_next_ceil"))
    cols.append(F.row_number().over(asc).alias("_rn"))
    seg = s.select(*cols)

    lo = F.when(F.col("_rn") == 1, F.col("_sec")).otherwise(F.col("_ceil"))
    hi = F.coalesce(F.col("_next_ceil") - F.lit(1), F.col("_sec"))
    seconds = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    grid = seg.withColumn("_g", F.explode(seconds))

    out_cols: list[Column] = [F.col(key), from_epoch_seconds("_g").alias(t)]
    g = F.col("_g")
    before_sample = g * F.lit(MICROS_PER_SECOND) < F.col("_us")  # leading seconds of the first sample
    for v in values:
        pv, pt, nv, nt = (F.col(f"_{v}_{x}") for x in ("pv", "pt", "nv", "nt"))
        interp = (nv - pv) / (nt - pt).cast("double") * (g - pt).cast("double") + pv
        val = (
            F.when(before_sample | pv.isNull(), F.lit(None).cast("double"))
            .when((g == pt) | nv.isNull(), pv)
            .otherwise(interp)
        )
        out_cols.append(val.alias(v))
    return grid.select(*out_cols)


def gap_stats(samples: DataFrame, key: str, t: str) -> DataFrame:
    """Per key: ``n_samples``; ``n_gaps``, consecutive pairs more than one second apart;
    ``max_gap_seconds``, the longest step (null for one sample); ``n_off_second``, samples off
    whole seconds."""
    w = Window.partitionBy(key).orderBy(t)
    us = epoch_micros(t)
    step = (us - F.lag(us).over(w)) / F.lit(float(MICROS_PER_SECOND))
    steps = samples.select(key, us.alias("_us"), step.alias("_step"))
    return steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("_step") > 1.0, 1)).alias("n_gaps"),
        F.max("_step").alias("max_gap_seconds"),
        F.count(F.when(F.pmod(F.col("_us"), F.lit(MICROS_PER_SECOND)) != 0, 1)).alias("n_off_second"),
    )


def latest_and_so_far(
    grid: DataFrame, key: str, t: str, begin: str, readings: tuple[DataFrame, str, Sequence[str]], amounts: tuple[DataFrame, str, str]
) -> DataFrame:
    """Adds to a grid of whole seconds ``t`` what other series have shown by then.

    ``readings`` is a series, its time and columns: each second gets the columns of the latest row up to
    it as they are, nulls included, as one struct ``reading`` (null before the first row). ``amounts`` is
    a series, its time and a column whose non-null values up to each second add up to ``so_far``, 0
    without any. Both series hold ``begin``, a time not after the key's grid.

    A row shows from the next whole second on, and one from before the grid from ``begin`` on. Rows are
    reduced to one per key and second first, so a long series before the grid costs no window."""
    def shown(at: str) -> Column:
        return F.greatest(-F.floor(-epoch_micros(at) / MICROS_PER_SECOND), F.floor(epoch_micros(begin) / MICROS_PER_SECOND)).cast("long").alias("_s")

    series, at, columns = readings
    latest = series.groupBy(key, shown(at)).agg(F.max_by(F.struct(at, *columns), at).alias("reading"))
    series, at, column = amounts
    added = series.groupBy(key, shown(at)).agg(F.sum(column).alias("_amount"))
    seconds = grid.withColumn("_s", F.floor(epoch_micros(t) / MICROS_PER_SECOND).cast("long")).withColumn("_on_grid", F.lit(True))
    every = seconds.unionByName(latest, allowMissingColumns=True).unionByName(added, allowMissingColumns=True)
    upto = Window.partitionBy(key).orderBy("_s", F.col("_on_grid").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = every.withColumns(
        {"reading": F.last("reading", ignorenulls=True).over(upto), "so_far": F.coalesce(F.sum("_amount").over(upto), F.lit(0.0))}
    )
    return found.where("_on_grid").select(*grid.columns, "reading", "so_far")
