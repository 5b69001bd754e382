"""Stream jobs: per-heat aggregates kept current while source rows arrive as a stream.

The series tables (``gas``, ``produv``) are streams joined to the blow intervals, a static
table; the per-heat aggregates are Structured Streaming aggregations whose state lives in the
checkpoint, so late and out-of-order rows are folded in whenever they arrive and are never
dropped (no watermark). Each micro-batch's changed rows go to an upsert log (see
``heatkit.streaming.incremental``). Pre-blow log statistics depend on the blow start, which may
arrive after the operations that precede it; that job recomputes the heats touched by each
micro-batch from every dated row received so far, with the same code as the batch job.

Each ``start_*`` function starts a query and returns it; the job functions run a query over
everything available (``availableNow``) in a new work folder and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatkit.operators.aggregates import zero_sum
from heatkit.operators.joins import clip_to_interval
from heatkit.plans import gas as gas_jobs
from heatkit.plans import oplog, steel
from heatkit.plans.common import KEY, blow_intervals, dated_log, misdated_log
from heatkit.session import ensure_checkpoint_dir, new_run_dir, state_path
from heatkit.sources.tables import HeatSources, table_path
from heatkit.streaming.incremental import (
    StreamPaths,
    latest_rows,
    run_available,
    stream_table,
    upsert_log_writer,
    write_batch_once,
)

GAS_MEAN_COLUMNS = gas_jobs.MEAN_COLUMNS
GAS_LAST_COLUMNS = gas_jobs.LAST_COLUMNS
BLOW_TOTAL_COLUMNS = ["n_samples", "ras_sum", "ras_min", "ras_max", "pol_mean", "first_sec", "last_sec"]


def _start(agg: DataFrame, paths: StreamPaths, name: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    w = agg.writeStream.queryName(name).outputMode("update").foreachBatch(upsert_log_writer(paths))
    w = w.option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> StreamPaths:
    ensure_checkpoint_dir(spark)
    return StreamPaths(work_dir or new_run_dir(state_path(spark, "streams", name)))


# ---------------------------------------------------------------- off-gas channel means


def start_gas_channel_means(
    spark: SparkSession,
    gas_path: str,
    blow: DataFrame,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per heat: mean of the twelve gas channels and plain V sum over rows up to the blow end.
    The state per heat is one sum and count per channel."""
    gas = stream_table(spark, gas_path, "gas", max_files_per_trigger)
    clean = gas_jobs.gas_until_blow_end(gas, blow)
    aggs = [F.avg(c).alias(f"{c}_mean_gas") for c in steel.GAS_MEAN_CHANNELS] + [zero_sum("V").alias("V_sum_gas")]
    return _start(clean.groupBy(KEY).agg(*aggs), paths, "gas_channel_means", available_now, processing_time)


def gas_channel_means_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_rows(spark, paths.updates, [KEY], [KEY, *GAS_MEAN_COLUMNS])


def stream_gas_channel_means(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streams ``gas`` against the static blow intervals and returns the per-heat channel means
    once every available row is read."""
    paths = _paths(spark, "gas_channel_means", work_dir)
    blow = blow_intervals(HeatSources(spark, root).chronom)
    run_available(start_gas_channel_means(spark, table_path(root, "gas"), blow, paths))
    return gas_channel_means_result(spark, paths)


# ---------------------------------------------------------------- off-gas last snapshot


def start_gas_last_snapshot(
    spark: SparkSession,
    gas_path: str,
    blow: DataFrame,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per heat: the nine gas values of the row with the greatest Time up to the blow end. The
    state per heat is that row, so a late row with an earlier Time never replaces it."""
    gas = stream_table(spark, gas_path, "gas", max_files_per_trigger)
    clean = gas_jobs.gas_until_blow_end(gas, blow)
    last = F.max_by(F.struct(*[F.col(c) for c in steel.GAS_LAST_CHANNELS]), F.col("Time")).alias("_last")
    agg = clean.groupBy(KEY).agg(last).select(
        KEY, *[F.col(f"_last.{c}").alias(f"{c}_last_gas") for c in steel.GAS_LAST_CHANNELS]
    )
    return _start(agg, paths, "gas_last_snapshot", available_now, processing_time)


def gas_last_snapshot_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_rows(spark, paths.updates, [KEY], [KEY, *GAS_LAST_COLUMNS])


def stream_gas_last_snapshot(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streams ``gas`` and returns each heat's latest reading up to the blow end."""
    paths = _paths(spark, "gas_last_snapshot", work_dir)
    blow = blow_intervals(HeatSources(spark, root).chronom)
    run_available(start_gas_last_snapshot(spark, table_path(root, "gas"), blow, paths))
    return gas_last_snapshot_result(spark, paths)


# ---------------------------------------------------------------- blow signal totals


def start_blow_signal_totals(
    spark: SparkSession,
    produv_path: str,
    blow: DataFrame,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per heat: count, flow sum, minimum and maximum, mean lance height, and first and last
    sample time of raw samples inside the blow, bounds included."""
    produv = stream_table(spark, produv_path, "produv", max_files_per_trigger)
    inside = clip_to_interval(produv, blow, KEY, "SEC", "VR_NACH", "VR_KON")
    agg = inside.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("RAS").alias("ras_sum"),
        F.min("RAS").alias("ras_min"),
        F.max("RAS").alias("ras_max"),
        F.avg("POL").alias("pol_mean"),
        F.min("SEC").alias("first_sec"),
        F.max("SEC").alias("last_sec"),
    )
    return _start(agg, paths, "blow_signal_totals", available_now, processing_time)


def blow_signal_totals_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_rows(spark, paths.updates, [KEY], [KEY, *BLOW_TOTAL_COLUMNS])


def stream_blow_signal_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streams ``produv`` and returns per-heat totals of raw samples inside the blow."""
    paths = _paths(spark, "blow_signal_totals", work_dir)
    blow = blow_intervals(HeatSources(spark, root).chronom)
    run_available(start_blow_signal_totals(spark, table_path(root, "produv"), blow, paths))
    return blow_signal_totals_result(spark, paths)


# ---------------------------------------------------------------- pre-blow log statistics


def pre_blow_batch_writer(paths: StreamPaths):
    """A ``foreachBatch`` function: quarantines misdated rows to a side table, appends dated
    rows to the received log, and recomputes the pre-blow statistics of the heats the batch
    touched from all their dated rows received up to this batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_once(misdated_log(batch), paths.side("quarantine"), batch_id)
        write_batch_once(dated_log(batch), paths.side("received"), batch_id)
        received = spark.read.parquet(paths.side("received")).where(F.col("batch_id") <= F.lit(int(batch_id)))
        touched = received.where(F.col("batch_id") == F.lit(int(batch_id))).select(KEY).distinct()
        rows = received.drop("batch_id").join(touched, KEY, "left_semi")
        write_batch_once(oplog.pre_blow_block(rows), paths.updates, batch_id)

    return write


def start_pre_blow_log_stats(
    spark: SparkSession,
    chronom_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    log = stream_table(spark, chronom_path, "chronom", max_files_per_trigger)
    w = log.writeStream.queryName("pre_blow_log_stats").foreachBatch(pre_blow_batch_writer(paths))
    w = w.option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def pre_blow_log_stats_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_rows(spark, paths.updates, [KEY], [KEY, *oplog.PRE_BLOW_COLUMNS])


def quarantined_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The misdated log rows set aside so far, with the batch that brought them."""
    return spark.read.parquet(paths.side("quarantine"))


def stream_pre_blow_log_stats(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streams ``chronom`` and returns per-heat pre-blow statistics for every heat with a dated
    row; misdated rows go to the ``quarantine`` side table of the work folder."""
    paths = _paths(spark, "pre_blow_log_stats", work_dir)
    run_available(start_pre_blow_log_stats(spark, table_path(root, "chronom"), paths))
    return pre_blow_log_stats_result(spark, paths)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The final state of each stream, once the whole table is read, over the tables registered as
# views under their own names; tests compare the jobs with it.

STREAM_GAS_CHANNEL_MEANS_SQL = f"""
SELECT NPLV, {', '.join(f'avg({c}) AS {c}_mean_gas' for c in steel.GAS_MEAN_CHANNELS)}, coalesce(sum(V), 0) AS V_sum_gas
FROM ({gas_jobs.GAS_SERIES_CLEAN_SQL}) GROUP BY NPLV
"""

STREAM_GAS_LAST_SNAPSHOT_SQL = f"""
SELECT NPLV, {', '.join(f'{c} AS {c}_last_gas' for c in steel.GAS_LAST_CHANNELS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY NPLV ORDER BY Time DESC) AS rn FROM ({gas_jobs.GAS_SERIES_CLEAN_SQL})
) WHERE rn = 1
"""

STREAM_BLOW_SIGNAL_TOTALS_SQL = """
SELECT p.NPLV, count(*) AS n_samples, sum(p.RAS) AS ras_sum, min(p.RAS) AS ras_min, max(p.RAS) AS ras_max,
  avg(p.POL) AS pol_mean, min(p.SEC) AS first_sec, max(p.SEC) AS last_sec
FROM produv p JOIN (
  SELECT NPLV, VR_NACH, VR_KON FROM chronom
  WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'
) b ON b.NPLV = p.NPLV AND p.SEC >= b.VR_NACH AND p.SEC <= b.VR_KON
GROUP BY p.NPLV
"""

STREAM_PRE_BLOW_LOG_STATS_SQL = f"""
SELECT * FROM ({oplog.PRE_BLOW_LOG_STATS_SQL}) WHERE NPLV IN (
  SELECT NPLV FROM chronom WHERE VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'
)
"""
