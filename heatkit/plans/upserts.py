"""Upsert jobs: per-heat tables kept current while source rows arrive in batches.

Each table lives in a ``KeyedUpsertLog`` folder. Applying batch ``N`` stores the batch's source
rows, recomputes every heat the batch touched from all rows received up to ``N``, writes those
heats' new rows, and commits ``N``. Applying a committed batch again is a no-op, and
``apply_batches`` skips committed batches, so a stopped run resumes at the first batch not yet
applied.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.plans.blow import STAT_COLUMNS, blow_series_block, series_1hz, time_since_last_of
from heatkit.plans.common import KEY, blow_intervals, cleaned_log, dated_log, operation_vocabulary_of, spine
from heatkit.plans.features import Vocabularies, feature_table_of, fit_vocabularies
from heatkit.plans.metadata import earliest_metadata, grade_vocabulary_of
from heatkit.session import ensure_checkpoint_dir
from heatkit.sources.tables import SCHEMAS, TABLES, HeatSources
from heatkit.streaming.incremental import KeyedUpsertLog, write_batch_once

METADATA_COLUMNS = SCHEMAS["plavki"].fieldNames()

# committed batches between snapshots of an upsert table
COMPACT_EVERY = 10


def _maybe_compact(table: KeyedUpsertLog, columns: list[str], every: int) -> None:
    if every > 0 and len(table.committed_batches()) % every == 0:
        table.compact(columns)

# ---------------------------------------------------------------- blow statistics


def apply_blow_stats_batch(
    table: KeyedUpsertLog, batch_id: int, produv: DataFrame, chronom: DataFrame, spine_keys: DataFrame
) -> bool:
    """Applies one batch of ``produv``, ``chronom`` and spine rows (``NPLV``) to the blow
    statistics table. Returns False when the batch was applied before."""
    if table.committed(batch_id):
        return False
    table.stage_input("produv", produv, batch_id)
    table.stage_input("chronom", chronom, batch_id)
    table.stage_input("spine", spine_keys.select(KEY), batch_id)
    touched = (
        table.batch_input("produv", batch_id).select(KEY)
        .unionByName(table.batch_input("chronom", batch_id).select(KEY))
        .unionByName(table.batch_input("spine", batch_id).select(KEY))
        .distinct()
    )
    spine = table.inputs("spine", batch_id).join(touched, KEY, "left_semi").distinct()
    samples = table.inputs("produv", batch_id).join(touched, KEY, "left_semi")
    log = table.inputs("chronom", batch_id).join(touched, KEY, "left_semi")
    stats = blow_series_block(series_1hz(samples, blow_intervals(log))).select(KEY, *STAT_COLUMNS)
    table.write_changes(spine.join(stats, KEY, "left"), batch_id)
    table.commit(batch_id)
    return True


def blow_stats_table(table: KeyedUpsertLog) -> DataFrame:
    """The current blow statistics: one row per spine heat received."""
    return table.current([KEY, *STAT_COLUMNS])


def apply_blow_stats_batches(
    spark: SparkSession,
    table_dir: str,
    batches: Iterable[tuple[int, DataFrame, DataFrame, DataFrame]],
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Applies ``(batch_id, produv, chronom, spine_keys)`` batches in order, skipping those
    already applied, snapshots the table every ``compact_every`` batches, and returns the
    current table."""
    table = KeyedUpsertLog(spark, table_dir, [KEY])
    for batch_id, produv, chronom, spine_keys in batches:
        if apply_blow_stats_batch(table, batch_id, produv, chronom, spine_keys):
            _maybe_compact(table, [KEY, *STAT_COLUMNS], compact_every)
    return blow_stats_table(table)


# ---------------------------------------------------------------- heat metadata


def apply_metadata_batch(table: KeyedUpsertLog, batch_id: int, plavki: DataFrame) -> bool:
    """Applies one batch of raw ``plavki`` rows: per heat, the batch's earliest-starting row
    replaces the kept row only if it starts strictly earlier (or the heat is new). Returns False
    when the batch was applied before."""
    if table.committed(batch_id):
        return False
    table.stage_input("plavki", plavki, batch_id)
    candidates = earliest_metadata(table.batch_input("plavki", batch_id))
    if table.has_rows():
        kept = table.current(METADATA_COLUMNS).select(KEY, F.col("plavka_VR_NACH").alias("_kept_start"))
        candidates = candidates.join(kept, KEY, "left").where(
            F.col("_kept_start").isNull() | (F.col("plavka_VR_NACH") < F.col("_kept_start"))
        ).drop("_kept_start")
    table.write_changes(candidates.select(*METADATA_COLUMNS), batch_id)
    table.commit(batch_id)
    return True


def metadata_table(table: KeyedUpsertLog) -> DataFrame:
    """The current metadata: one raw row per heat received."""
    return table.current(METADATA_COLUMNS)


def apply_metadata_batches(
    spark: SparkSession, table_dir: str, batches: Iterable[tuple[int, DataFrame]], compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Applies ``(batch_id, plavki)`` batches in order, skipping those already applied,
    snapshots the table every ``compact_every`` batches, and returns the current table."""
    table = KeyedUpsertLog(spark, table_dir, [KEY])
    for batch_id, plavki in batches:
        if apply_metadata_batch(table, batch_id, plavki):
            _maybe_compact(table, METADATA_COLUMNS, compact_every)
    return metadata_table(table)


# ---------------------------------------------------------------- wide feature table

GAP = "NPLV_TIME_SINCE_LAST"


def _received_sources(table: KeyedUpsertLog, up_to: int) -> HeatSources:
    src = HeatSources(table.spark, f"{table.path}/inputs")
    for t in TABLES:
        src._cache[t] = table.inputs(t, up_to)
    return src


def _vocabulary_text(src: HeatSources) -> tuple[str, Vocabularies]:
    """The vocabularies fitted on all received train heats, and a canonical text of them that
    changes whenever any code of any heat would change. Vocabularies are bounded by the shop's
    code lists, so collecting them is cheap."""
    train_keys = src.heat_target.select(KEY)
    op_vocab = operation_vocabulary_of(dated_log(src.chronom), train_keys)
    grade_vocab = grade_vocabulary_of(earliest_metadata(src.plavki), train_keys)
    vocab = fit_vocabularies(src, blow_intervals(src.chronom), cleaned_log(src.chronom, train_keys, op_vocab))
    text = json.dumps(
        {
            "codes": asdict(vocab),
            "operations": sorted((r["NOP"], int(r["NOP_le"])) for r in op_vocab.collect()),
            "grades": sorted((r["plavka_NMZ"], int(r["code"])) for r in grade_vocab.collect()),
        },
        sort_keys=True,
        ensure_ascii=False,
    )
    return text, vocab


def _last_vocabulary(table: KeyedUpsertLog) -> str | None:
    done = table.committed_batches()
    if not done:
        return None
    rows = table.spark.read.text(f"{table.path}/vocabulary/batch_id={done[-1]}").collect()
    return rows[0][0] if rows else None


def apply_feature_batch(table: KeyedUpsertLog, batch_id: int, tables: dict[str, DataFrame]) -> bool:
    """Applies one batch of rows of the nine source tables to the wide feature table.

    Heats with a row in the batch are recomputed from all their rows received so far, with
    vocabularies fitted on every received train heat; if the vocabularies changed, every heat
    is recomputed, since codes and per-code columns depend on them. The gap to the previous heat
    is recomputed for all heats from the kept first blow seconds (one small row per heat), and
    heats whose gap changed are written too. Returns False when the batch was applied before."""
    if table.committed(batch_id):
        return False
    spark = table.spark
    for t in TABLES:
        table.stage_input(t, tables[t], batch_id)
    src = _received_sources(table, batch_id)
    text, vocab = _vocabulary_text(src)
    previous = _last_vocabulary(table)
    full = previous is None or previous != text
    touched = None
    if not full:
        touched = None
        for t in TABLES:
            keys = table.batch_input(t, batch_id).select(KEY)
            touched = keys if touched is None else touched.unionByName(keys)
        touched = touched.distinct()
    feats, _ = feature_table_of(src, vocab, restrict=touched, include_gap=False)
    feats = feats.checkpoint(eager=True)
    columns = [*feats.columns, GAP]
    firsts = feats.select(KEY, "_first_sec")
    old = None
    if not full:
        old = table.current(_last_columns(table))
        firsts = old.join(touched, KEY, "left_anti").select(KEY, "_first_sec").unionByName(firsts)
    gaps = time_since_last_of(firsts.where(F.col("_first_sec").isNotNull()), spine(src).select(KEY, "split"))
    gaps = gaps.withColumnRenamed(GAP, "_new_gap")
    changed = feats.join(gaps, KEY, "left").withColumn(GAP, F.col("_new_gap")).drop("_new_gap")
    if old is not None:
        moved = (
            old.join(touched, KEY, "left_anti")
            .join(gaps, KEY, "left")
            .where(~F.col(GAP).eqNullSafe(F.col("_new_gap")))
            .withColumn(GAP, F.col("_new_gap"))
            .drop("_new_gap")
        )
        changed = changed.unionByName(moved.select(*changed.columns))
    write_batch_once(
        spark.createDataFrame([(json.dumps(columns),)], "c STRING").coalesce(1), f"{table.path}/columns", batch_id, fmt="text"
    )
    write_batch_once(
        spark.createDataFrame([(text,)], "v STRING").coalesce(1), f"{table.path}/vocabulary", batch_id, fmt="text"
    )
    table.write_changes(changed.select(*columns), batch_id)
    table.commit(batch_id)
    return True


def _last_columns(table: KeyedUpsertLog) -> list[str]:
    """The columns written by the last committed batch; a vocabulary change can add per-code
    columns, and such a batch rewrites every heat."""
    done = table.committed_batches()
    return json.loads(table.spark.read.text(f"{table.path}/columns/batch_id={done[-1]}").collect()[0][0])


def feature_table(table: KeyedUpsertLog) -> DataFrame:
    """The current wide feature table: one row per spine heat received."""
    return table.current(_last_columns(table)).drop("_first_sec")


def apply_feature_batches(
    spark: SparkSession,
    table_dir: str,
    batches: Iterable[tuple[int, dict[str, DataFrame]]],
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Applies ``(batch_id, {table: rows})`` batches in order, skipping those already applied,
    snapshots the table every ``compact_every`` batches, and returns the current feature
    table."""
    ensure_checkpoint_dir(spark)
    table = KeyedUpsertLog(spark, table_dir, [KEY])
    for batch_id, tables in batches:
        if apply_feature_batch(table, batch_id, tables):
            _maybe_compact(table, _last_columns(table), compact_every)
    return feature_table(table)
