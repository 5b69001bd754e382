"""Jobs on the oxygen-blow series (``produv``): the blow interval, samples inside it, the
one-second series, its statistics and timing, and sampling-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_seconds,
    from_epoch_micros,
    from_epoch_seconds,
    safe_div,
    seconds_between,
    weekday_monday0,
)
from heatkit.operators.aggregates import signal_stat_exprs
from heatkit.operators.joins import attach_blocks, clip_to_cutoff, clip_to_interval
from heatkit.operators.ordering import medians, previous_in_order
from heatkit.operators.timeseries import gap_stats, latest_and_so_far, resample_linear
from heatkit.plans import steel
from heatkit.plans.common import KEY, blow_intervals, on_spine, spine
from heatkit.session import materialize
from heatkit.sources.tables import HeatSources

# ---------------------------------------------------------------- builders on DataFrames


def samples_in_blow(produv: DataFrame, blow: DataFrame) -> DataFrame:
    """Raw samples with blow start <= SEC <= blow end, copied unchanged."""
    return clip_to_interval(produv, blow, KEY, "SEC", "VR_NACH", "VR_KON").select(KEY, "SEC", "RAS", "POL")


def series_1hz(produv: DataFrame, blow: DataFrame) -> DataFrame:
    """Blow samples clipped to the blow, flow per second, on a one-second grid with linear
    interpolation, plus flow-lance product and ratio."""
    clipped = samples_in_blow(produv, blow).withColumn("RAS", F.col("RAS") / F.lit(60.0))
    grid = resample_linear(clipped, KEY, "SEC", ["RAS", "POL"])
    return grid.select(
        KEY,
        "SEC",
        "RAS",
        "POL",
        (F.col("RAS") * F.col("POL")).alias("RAS_MUL_POL"),
        safe_div("RAS", "POL").alias("RAS_REL_POL"),
    )


def blow_series_block(series: DataFrame) -> DataFrame:
    """All per-heat aggregates of the one-second series in one aggregation: the 24 signal
    statistics, span, start calendar, first and last flow, and span times median flow."""
    stats = [e for s in steel.BLOW_SIGNALS for e in signal_stat_exprs(s, "NPLV")]
    agg = series.groupBy(KEY).agg(
        *stats,
        F.min("SEC").alias("_first_sec"),
        F.max("SEC").alias("_last_sec"),
        F.min_by(F.struct("RAS"), F.col("SEC")).alias("_first"),
        F.max_by(F.struct("RAS"), F.col("SEC")).alias("_last"),
    )
    total = seconds_between("_last_sec", "_first_sec")
    return agg.select(
        KEY,
        *[c for c in agg.columns if c.startswith("NPLV_")],
        total.alias("NPLV_total_seconds"),
        weekday_monday0("_first_sec").cast("int").alias("PRODUV_DAYOFWEEK"),
        F.hour("_first_sec").cast("int").alias("PRODUV_START_HOUR"),
        F.col("_first.RAS").alias("NPLV_FIRST_RAS"),
        F.col("_last.RAS").alias("NPLV_LAST_RAS"),
        (total * F.col("NPLV_MEDIAN_RAS")).alias("NPLV_SUM_RAS_VIA_MEDIAN"),
        F.col("_first_sec").alias("_first_sec"),
    )


STAT_COLUMNS = [f"NPLV_{stat}_{s}" for s in steel.BLOW_SIGNALS for stat in ("SUM", "MEDIAN", "MEAN", "STD", "MIN", "MAX")]
TIMING_COLUMNS = [
    "NPLV_total_seconds",
    "PRODUV_DAYOFWEEK",
    "PRODUV_START_HOUR",
    "NPLV_FIRST_RAS",
    "NPLV_LAST_RAS",
    "NPLV_SUM_RAS_VIA_MEDIAN",
]


def first_grid_seconds(produv: DataFrame, blow: DataFrame) -> DataFrame:
    """Per heat, the first second of its one-second series (``_first_sec``): the floored first
    sample inside the blow, taken from the clipped samples without building the grid."""
    clipped = samples_in_blow(produv, blow)
    return clipped.groupBy(KEY).agg(from_epoch_seconds(F.min(floor_seconds("SEC"))).alias("_first_sec"))


def time_since_last_of(first_secs: DataFrame, split_of: DataFrame) -> DataFrame:
    """Per heat with a series: seconds since the preceding heat's first second, in heat-number
    order within its split (null for the first heat of a split)."""
    rows = first_secs.join(split_of, KEY, "inner")
    prev = previous_in_order(
        rows, [KEY], KEY, "_first_sec", partition_cols=["split"], out="_prev", bounds_from=split_of
    )
    return prev.select(KEY, seconds_between("_first_sec", "_prev").alias("NPLV_TIME_SINCE_LAST"))


# ---------------------------------------------------------------- jobs


def blow_phase(spark: SparkSession, root: str) -> DataFrame:
    """The blow interval of each heat: start, end and oxygen of its single dated blow row.
    Fails if a heat has two."""
    return blow_intervals(HeatSources(spark, root).chronom)


def blow_samples_in_phase(spark: SparkSession, root: str) -> DataFrame:
    """Raw blow samples inside their heat's blow interval, bounds included."""
    src = HeatSources(spark, root)
    return samples_in_blow(src.produv, blow_intervals(src.chronom))


def blow_series_1hz(spark: SparkSession, root: str) -> DataFrame:
    """The blow series clipped, converted to flow per second, resampled to one second and
    interpolated, with flow-lance interactions."""
    src = HeatSources(spark, root)
    return series_1hz(src.produv, blow_intervals(src.chronom))


def blow_signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: sum, median, mean, std, min and max of the four blow signals."""
    src = HeatSources(spark, root)
    series = series_1hz(src.produv, blow_intervals(src.chronom))
    return on_spine(src, blow_series_block(series).select(KEY, *STAT_COLUMNS))


def blow_timing_features(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: blow length, start weekday and hour, first and last flow, and length
    times median flow."""
    src = HeatSources(spark, root)
    series = series_1hz(src.produv, blow_intervals(src.chronom))
    return on_spine(src, blow_series_block(series).select(KEY, *TIMING_COLUMNS))


def time_since_last_blow(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: seconds from the previous heat's first blow second to its own, in
    heat-number order within each split."""
    src = HeatSources(spark, root)
    firsts = first_grid_seconds(src.produv, blow_intervals(src.chronom))
    block = time_since_last_of(firsts, spine(src).select(KEY, "split"))
    return on_spine(src, block)


def blow_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per heat with blow samples: sample count, gaps over one second, longest gap and samples
    off whole seconds."""
    src = HeatSources(spark, root)
    return gap_stats(samples_in_blow(src.produv, blow_intervals(src.chronom)), KEY, "SEC").select(
        KEY, "n_samples", "n_gaps", "max_gap_seconds", "n_off_second"
    )


def approx_blow_signal_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per spine heat: approximate 10th, 50th and 90th percentiles of flow and lance height of
    the one-second series. ``percentile_approx`` keeps a bounded sketch per heat, so a heat far
    longer than usual costs bounded memory, unlike an exact median."""
    src = HeatSources(spark, root)
    series = series_1hz(src.produv, blow_intervals(src.chronom))
    probs = [0.1, 0.5, 0.9]
    agg = series.groupBy(KEY).agg(
        F.percentile_approx("RAS", probs, accuracy).alias("_ras"),
        F.percentile_approx("POL", probs, accuracy).alias("_pol"),
    )
    cols = [F.col(KEY)]
    for name, arr in (("RAS", "_ras"), ("POL", "_pol")):
        for i, p in enumerate((10, 50, 90)):
            cols.append(F.col(arr)[i].alias(f"{name}_p{p}"))
    return on_spine(src, agg.select(*cols))


def _phase_counts(rows: DataFrame, t: str, blow: DataFrame, table_name: str) -> DataFrame:
    joined = rows.select(KEY, t).join(blow.select(KEY, "VR_NACH", "VR_KON"), KEY, "inner")
    return joined.groupBy(KEY).agg(
        F.count(F.when(F.col(t) < F.col("VR_NACH"), 1)).alias("n_before"),
        F.count(F.when((F.col(t) >= F.col("VR_NACH")) & (F.col(t) <= F.col("VR_KON")), 1)).alias("n_inside"),
        F.count(F.when(F.col(t) > F.col("VR_KON"), 1)).alias("n_after"),
    ).select(F.lit(table_name).alias("table_name"), KEY, "n_before", "n_inside", "n_after")


def series_outside_blow(spark: SparkSession, root: str) -> DataFrame:
    """Per series table and heat with a blow: samples before, inside and after the blow."""
    src = HeatSources(spark, root)
    blow = blow_intervals(src.chronom)
    return _phase_counts(src.produv, "SEC", blow, "produv").unionByName(_phase_counts(src.gas, "Time", blow, "gas"))

#: Oxygen flow in m3 per minute from which a heat is being blown, and the longest gap between two samples.
BLOWING_FLOW, LONGEST_GAP = 100.0, 60
#: Seconds of a heat's samples that are searched for runs together.
SLOT_SECONDS = 3600


def flow_runs(produv: DataFrame) -> DataFrame:
    """Per heat: the longest unbroken run of samples with blowing flow (the earliest on ties), as
    ``flow_start`` and ``flow_end``. Samples without a flow are left out.

    Runs are found within slots of an hour, then put together across slots. A heat whose logger never
    stopped thus spreads over many tasks, and only its runs meet."""
    micros = epoch_micros("SEC")
    rows = produv.where(F.col("RAS").isNotNull()).select(KEY, micros.alias("us"), (F.col("RAS") >= BLOWING_FLOW).alias("on"))
    rows = rows.withColumn("slot", F.floor(F.col("us") / (SLOT_SECONDS * MICROS_PER_SECOND)))
    slot = Window.partitionBy(KEY, "slot").orderBy("us")
    gap = LONGEST_GAP * MICROS_PER_SECOND
    new = ~F.coalesce(F.lag("on").over(slot) & (F.col("us") - F.lag("us").over(slot) <= gap), F.lit(False))
    rows = rows.withColumns({"new": new, "first": F.lag("us").over(slot).isNull(), "last": F.lead("us").over(slot).isNull()})
    rows = rows.withColumn("run", F.sum(F.col("new").cast("int")).over(slot)).where("on")
    runs = rows.groupBy(KEY, "slot", "run").agg(F.min("us").alias("from"), F.max("us").alias("to"), F.max("first").alias("first"), F.max("last").alias("last"))
    heat = Window.partitionBy(KEY).orderBy("from")
    goes_on = F.col("first") & F.lag("last").over(heat) & (F.col("from") - F.lag("to").over(heat) <= gap)
    runs = runs.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("new").over(heat))
    whole = runs.groupBy(KEY, "run").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    longest = whole.groupBy(KEY).agg(F.max_by(F.struct("from", "to"), F.struct(F.col("to") - F.col("from"), -F.col("from"))).alias("run"))
    return longest.select(KEY, from_epoch_micros("run.from").alias("flow_start"), from_epoch_micros("run.to").alias("flow_end"))


def recovered_blow_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: its blow from the log, or where the log lacks it or its end, from the oxygen flow."""
    src = HeatSources(spark, root)
    logged = blow_intervals(src.chronom).where(F.col("VR_KON").isNotNull()).select(KEY, "VR_NACH", "VR_KON")
    rows = attach_blocks(spine(src).select(KEY), [logged, flow_runs(src.produv)], KEY)
    in_log = F.col("VR_KON").isNotNull()
    return rows.select(
        KEY,
        F.when(in_log, "log").when(F.col("flow_start").isNotNull(), "flow").alias("source"),
        F.when(in_log, F.col("VR_NACH")).otherwise(F.col("flow_start")).alias("VR_NACH"),
        F.when(in_log, F.col("VR_KON")).otherwise(F.col("flow_end")).alias("VR_KON"),
        "flow_start",
        "flow_end",
    )


def practice_deviation(series: DataFrame, train_keys: DataFrame, steps: int = 100) -> DataFrame:
    """Per heat of the one-second ``series``: root mean square difference of its flow and lance height from
    the train heats' median course, both over ``steps`` equal parts of the blow."""
    second = epoch_micros("SEC")
    span = series.groupBy(KEY).agg(F.min(second).alias("from"), F.max(second).alias("to"))
    share = F.coalesce(F.floor(steps * (second - F.col("from")) / F.nullif(F.col("to") - F.col("from"), F.lit(0))), F.lit(0))
    placed = series.join(span, KEY).withColumn("step", F.least(share, F.lit(steps - 1)).cast("int"))
    means = placed.groupBy(KEY, "step").agg(F.avg("RAS").alias("RAS"), F.avg("POL").alias("POL"))
    long = means.select(KEY, "step", F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in ("RAS", "POL")])).alias("at"))
    long = materialize(long.select(KEY, "step", "at.*").where(F.col("value").isNotNull()))
    usual = medians(long.join(train_keys, KEY, "left_semi"), ["signal", "step"], "value", "usual")
    # at most ``steps`` rows a signal
    apart = long.join(F.broadcast(usual), ["signal", "step"]).withColumn("square", F.pow(F.col("value") - F.col("usual"), 2))
    deviation = {s: F.sqrt(F.avg(F.when(F.col("signal") == s, F.col("square")))) for s in ("RAS", "POL")}
    return apart.groupBy(KEY).agg(deviation["RAS"].alias("ras_deviation"), deviation["POL"].alias("pol_deviation"))


def blow_practice_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: how far its oxygen flow and lance height strayed from the shop's usual course."""
    src = HeatSources(spark, root)
    series = series_1hz(src.produv, blow_intervals(src.chronom))
    return on_spine(src, practice_deviation(series, src.heat_target.select(KEY)))


def aligned_process_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per heat and second of the blow: flow and lance height, the latest off-gas reading as it was
    logged, and the oxygen and additives so far."""
    from heatkit.plans.gas import gas_until_blow_end

    src = HeatSources(spark, root)
    blow = blow_intervals(src.chronom)
    grid = series_1hz(src.produv, blow).select(KEY, "SEC", "RAS", "POL")
    additions = clip_to_cutoff(src.sip, blow, KEY, "DAT_OTD", "VR_KON", carry=["VR_NACH"])
    channels = ["V", "T", "O2", "CO", "CO2"]
    found = latest_and_so_far(
        grid, KEY, "SEC", "VR_NACH", (gas_until_blow_end(src.gas, blow), "Time", channels), (additions, "DAT_OTD", "VSSYP")
    )
    upto = Window.partitionBy(KEY).orderBy("SEC").rowsBetween(Window.unboundedPreceding, 0)
    return found.select(
        *grid.columns,
        F.col("reading.Time").alias("gas_time"),
        *[F.col(f"reading.{c}").alias(f"gas_{c}") for c in channels],
        F.coalesce(F.sum("RAS").over(upto), F.lit(0.0)).alias("O2_blown"),
        F.col("so_far").alias("additives"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it.

BLOW_SQL = """
SELECT NPLV, VR_NACH, VR_KON, O2 FROM chronom
WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'
"""

BLOW_PHASE_SQL = BLOW_SQL

BLOW_SAMPLES_IN_PHASE_SQL = f"""
SELECT p.NPLV, p.SEC, p.RAS, p.POL FROM produv p JOIN ({BLOW_SQL}) b
  ON p.NPLV = b.NPLV AND p.SEC >= b.VR_NACH AND p.SEC <= b.VR_KON
"""

BLOW_SERIES_1HZ_SQL = f"""
WITH clip AS (
  SELECT NPLV, epoch_us(SEC) AS us, RAS / 60.0 AS RAS, POL FROM ({BLOW_SAMPLES_IN_PHASE_SQL})
), bounds AS (
  SELECT NPLV, min(floor(us / 1e6))::BIGINT AS lo, max(floor(us / 1e6))::BIGINT AS hi FROM clip GROUP BY NPLV
), grid AS (
  SELECT NPLV, unnest(range(lo, hi + 1)) AS g FROM bounds
), g AS (
  SELECT grid.NPLV, grid.g, c.RAS, c.POL FROM grid LEFT JOIN clip c ON c.NPLV = grid.NPLV AND c.us = grid.g * 1000000
), k AS (
  SELECT NPLV, g,
    last_value(RAS IGNORE NULLS) OVER wp AS ras_pv, last_value(CASE WHEN RAS IS NOT NULL THEN g END IGNORE NULLS) OVER wp AS ras_pt,
    first_value(RAS IGNORE NULLS) OVER wn AS ras_nv, first_value(CASE WHEN RAS IS NOT NULL THEN g END IGNORE NULLS) OVER wn AS ras_nt,
    last_value(POL IGNORE NULLS) OVER wp AS pol_pv, last_value(CASE WHEN POL IS NOT NULL THEN g END IGNORE NULLS) OVER wp AS pol_pt,
    first_value(POL IGNORE NULLS) OVER wn AS pol_nv, first_value(CASE WHEN POL IS NOT NULL THEN g END IGNORE NULLS) OVER wn AS pol_nt
  FROM g
  WINDOW wp AS (PARTITION BY NPLV ORDER BY g ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY NPLV ORDER BY g ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), v AS (
  SELECT NPLV, make_timestamp(g * 1000000) AS SEC,
    CASE WHEN ras_pv IS NULL THEN NULL WHEN g = ras_pt OR ras_nv IS NULL THEN ras_pv
         ELSE (ras_nv - ras_pv) / (ras_nt - ras_pt) * (g - ras_pt) + ras_pv END AS RAS,
    CASE WHEN pol_pv IS NULL THEN NULL WHEN g = pol_pt OR pol_nv IS NULL THEN pol_pv
         ELSE (pol_nv - pol_pv) / (pol_nt - pol_pt) * (g - pol_pt) + pol_pv END AS POL
  FROM k
)
SELECT NPLV, SEC, RAS, POL, RAS * POL AS RAS_MUL_POL, RAS / NULLIF(POL, 0) AS RAS_REL_POL FROM v
"""

SPINE_SQL = "SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission"


def _stats_sql(signal: str) -> str:
    return (
        f"coalesce(sum({signal}), 0) AS NPLV_SUM_{signal}, median({signal}) AS NPLV_MEDIAN_{signal}, "
        f"avg({signal}) AS NPLV_MEAN_{signal}, stddev_samp({signal}) AS NPLV_STD_{signal}, "
        f"min({signal}) AS NPLV_MIN_{signal}, max({signal}) AS NPLV_MAX_{signal}"
    )


BLOW_SIGNAL_STATS_SQL = f"""
SELECT s.NPLV, {', '.join(f'a.NPLV_{st}_{sig}' for sig in steel.BLOW_SIGNALS for st in ('SUM', 'MEDIAN', 'MEAN', 'STD', 'MIN', 'MAX'))}
FROM ({SPINE_SQL}) s LEFT JOIN (
  SELECT NPLV, {', '.join(_stats_sql(sig) for sig in steel.BLOW_SIGNALS)} FROM ({BLOW_SERIES_1HZ_SQL}) GROUP BY NPLV
) a ON a.NPLV = s.NPLV
"""

BLOW_TIMING_FEATURES_SQL = f"""
WITH a AS (
  SELECT NPLV, min(SEC) AS f, max(SEC) AS l, arg_min(RAS, SEC) AS fr, arg_max(RAS, SEC) AS lr, median(RAS) AS med
  FROM ({BLOW_SERIES_1HZ_SQL}) GROUP BY NPLV
)
SELECT s.NPLV, (epoch_us(l) - epoch_us(f)) / 1e6 AS NPLV_total_seconds, (isodow(f) - 1)::INT AS PRODUV_DAYOFWEEK,
  hour(f)::INT AS PRODUV_START_HOUR, fr AS NPLV_FIRST_RAS, lr AS NPLV_LAST_RAS,
  (epoch_us(l) - epoch_us(f)) / 1e6 * med AS NPLV_SUM_RAS_VIA_MEDIAN
FROM ({SPINE_SQL}) s LEFT JOIN a ON a.NPLV = s.NPLV
"""

TIME_SINCE_LAST_BLOW_SQL = f"""
WITH f AS (SELECT NPLV, min(SEC) AS f FROM ({BLOW_SERIES_1HZ_SQL}) GROUP BY NPLV),
sp AS (SELECT NPLV, 'train' AS split FROM heat_target UNION ALL SELECT NPLV, 'test' FROM heat_submission),
o AS (SELECT f.NPLV, (epoch_us(f.f) - epoch_us(lag(f.f) OVER (PARTITION BY sp.split ORDER BY f.NPLV))) / 1e6 AS d
      FROM f JOIN sp ON sp.NPLV = f.NPLV)
SELECT s.NPLV, o.d AS NPLV_TIME_SINCE_LAST FROM ({SPINE_SQL}) s LEFT JOIN o ON o.NPLV = s.NPLV
"""

BLOW_SERIES_GAPS_SQL = f"""
WITH d AS (
  SELECT NPLV, SEC, (epoch_us(SEC) - epoch_us(lag(SEC) OVER (PARTITION BY NPLV ORDER BY SEC))) / 1e6 AS step
  FROM ({BLOW_SAMPLES_IN_PHASE_SQL})
)
SELECT NPLV, count(*) AS n_samples, count(*) FILTER (WHERE step > 1) AS n_gaps, max(step) AS max_gap_seconds,
  count(*) FILTER (WHERE epoch_us(SEC) % 1000000 <> 0) AS n_off_second
FROM d GROUP BY NPLV
"""

SERIES_OUTSIDE_BLOW_SQL = f"""
SELECT 'produv' AS table_name, p.NPLV, count(*) FILTER (WHERE p.SEC < b.VR_NACH) AS n_before,
  count(*) FILTER (WHERE p.SEC >= b.VR_NACH AND p.SEC <= b.VR_KON) AS n_inside, count(*) FILTER (WHERE p.SEC > b.VR_KON) AS n_after
FROM produv p JOIN ({BLOW_SQL}) b ON b.NPLV = p.NPLV GROUP BY p.NPLV
UNION ALL
SELECT 'gas', g.NPLV, count(*) FILTER (WHERE g.Time < b.VR_NACH), count(*) FILTER (WHERE g.Time >= b.VR_NACH AND g.Time <= b.VR_KON),
  count(*) FILTER (WHERE g.Time > b.VR_KON)
FROM gas g JOIN ({BLOW_SQL}) b ON b.NPLV = g.NPLV GROUP BY g.NPLV
"""

RECOVERED_BLOW_INTERVALS_SQL = f"""
WITH r AS (
  SELECT NPLV, SEC, RAS >= 100 AS on_, lag(RAS >= 100) OVER w AND epoch_us(SEC) - epoch_us(lag(SEC) OVER w) <= 60000000 AS goes_on
  FROM produv WHERE RAS IS NOT NULL WINDOW w AS (PARTITION BY NPLV ORDER BY SEC)
), n AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY NPLV ORDER BY SEC) AS run FROM r
), s AS (
  SELECT NPLV, run, min(SEC) AS f, max(SEC) AS t FROM n WHERE on_ GROUP BY NPLV, run
), l AS (
  SELECT *, row_number() OVER (PARTITION BY NPLV ORDER BY t - f DESC, f) AS rn FROM s
)
SELECT sp.NPLV, CASE WHEN b.NPLV IS NOT NULL THEN 'log' WHEN l.f IS NOT NULL THEN 'flow' END AS source,
  CASE WHEN b.NPLV IS NOT NULL THEN b.VR_NACH ELSE l.f END AS VR_NACH, CASE WHEN b.NPLV IS NOT NULL THEN b.VR_KON ELSE l.t END AS VR_KON,
  l.f AS flow_start, l.t AS flow_end
FROM ({SPINE_SQL}) sp LEFT JOIN (SELECT * FROM ({BLOW_SQL}) WHERE VR_KON IS NOT NULL) b ON b.NPLV = sp.NPLV
LEFT JOIN l ON l.NPLV = sp.NPLV AND l.rn = 1
"""

BLOW_PRACTICE_DEVIATION_SQL = f"""
WITH g AS (SELECT NPLV, epoch_us(SEC) AS us, RAS, POL FROM ({BLOW_SERIES_1HZ_SQL})),
b AS (SELECT NPLV, min(us) AS f, max(us) AS t FROM g GROUP BY NPLV),
m AS (
  SELECT NPLV, CASE WHEN t = f THEN 0 ELSE least(floor(100 * (us - f) / (t - f)), 99) END AS step, avg(RAS) AS r, avg(POL) AS p
  FROM g JOIN b USING (NPLV) GROUP BY ALL
),
u AS (SELECT step, median(r) AS ur, median(p) AS up FROM m WHERE NPLV IN (SELECT NPLV FROM heat_target) GROUP BY step),
d AS (SELECT NPLV, sqrt(avg((r - ur) ** 2)) AS ras_deviation, sqrt(avg((p - up) ** 2)) AS pol_deviation FROM m JOIN u USING (step) GROUP BY NPLV)
SELECT s.NPLV, d.ras_deviation, d.pol_deviation FROM ({SPINE_SQL}) s LEFT JOIN d ON d.NPLV = s.NPLV
"""

ALIGNED_PROCESS_SERIES_SQL = f"""
WITH b AS ({BLOW_SQL}), g AS (SELECT NPLV, SEC, RAS, POL FROM ({BLOW_SERIES_1HZ_SQL})),
o AS (SELECT DISTINCT o.NPLV, o.Time, o.V, o.T, o.O2, o.CO, o.CO2 FROM gas o JOIN b ON b.NPLV = o.NPLV AND o.Time <= b.VR_KON),
a AS (
  SELECT g.NPLV, g.SEC, sum(s.VSSYP) AS w FROM g JOIN b ON b.NPLV = g.NPLV
  JOIN sip s ON s.NPLV = g.NPLV AND s.DAT_OTD <= g.SEC AND s.DAT_OTD <= b.VR_KON GROUP BY ALL
)
SELECT g.NPLV, g.SEC, g.RAS, g.POL, o.Time AS gas_time, o.V AS gas_V, o.T AS gas_T, o.O2 AS gas_O2, o.CO AS gas_CO, o.CO2 AS gas_CO2,
  coalesce(sum(g.RAS) OVER (PARTITION BY g.NPLV ORDER BY g.SEC), 0) AS O2_blown, coalesce(a.w, 0) AS additives
FROM g ASOF LEFT JOIN o ON o.NPLV = g.NPLV AND g.SEC >= o.Time LEFT JOIN a ON a.NPLV = g.NPLV AND a.SEC = g.SEC
"""
