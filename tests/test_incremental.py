"""Streams restart from their checkpoint without losing or double-counting rows; upsert tables
ignore reruns, resume, and end equal to the batch jobs."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heatkit.plans import blow, oplog, streams, upserts
from heatkit.plans.common import KEY, blow_intervals
from heatkit.sources.tables import HeatSources
from heatkit.streaming.incremental import KeyedUpsertLog, StreamPaths, run_available
from tests.conftest import data_dir
from tests.oracle import assert_same


def _split_file(src: str, folder: str, parts: int) -> list[str]:
    """Copies a Parquet table into ``parts`` files that keep its row order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    names = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return names


def test_gas_stream_restarts_from_checkpoint(spark, scratch):
    root = data_dir("sf0.001")
    staging, source = os.path.join(scratch, "gas_staging"), os.path.join(scratch, "gas_stream")
    os.makedirs(source)
    files = _split_file(os.path.join(root, "gas.parquet"), staging, 6)
    blow_df = blow_intervals(HeatSources(spark, root).chronom)
    paths = StreamPaths(os.path.join(scratch, "gas_stream_work"))
    for f in files[:3]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run_available(streams.start_gas_channel_means(spark, source, blow_df, paths, max_files_per_trigger=1))
    for f in files[3:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    run_available(streams.start_gas_channel_means(spark, source, blow_df, paths, max_files_per_trigger=1))
    assert spark.read.parquet(paths.updates).select("batch_id").distinct().count() == 6
    assert_same(streams.gas_channel_means_result(spark, paths), streams.STREAM_GAS_CHANNEL_MEANS_SQL, root)


def test_log_stream_quarantines_and_restarts(spark, scratch):
    root = data_dir("odd")
    staging, source = os.path.join(scratch, "log_staging"), os.path.join(scratch, "log_stream")
    os.makedirs(source)
    files = _split_file(os.path.join(root, "chronom.parquet"), staging, 4)
    paths = StreamPaths(os.path.join(scratch, "log_stream_work"))
    for i in (0, 2):
        for f in files[i : i + 2]:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        run_available(streams.start_pre_blow_log_stats(spark, source, paths, max_files_per_trigger=1))
    assert_same(streams.pre_blow_log_stats_result(spark, paths), streams.STREAM_PRE_BLOW_LOG_STATS_SQL, root)
    quarantined = streams.quarantined_rows(spark, paths).drop("batch_id")
    assert_same(quarantined.select(*HeatSources(spark, root).chronom.columns), oplog.MISDATED_OPERATIONS_SQL, root)


def _batch(df, b, n=3):
    return df.where(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)) == b)


def test_blow_stats_upsert_is_idempotent_and_resumes(spark, scratch):
    root = data_dir("sf0.001")
    src = HeatSources(spark, root)
    spine = src.heat_target.select(KEY).unionByName(src.heat_submission.select(KEY))
    table_dir = os.path.join(scratch, "blow_upsert")
    batches = [(b, _batch(src.produv, b), _batch(src.chronom, b), _batch(spine, b)) for b in range(3)]
    upserts.apply_blow_stats_batches(spark, table_dir, batches[:2], compact_every=2)
    table = KeyedUpsertLog(spark, table_dir, [KEY])
    assert upserts.apply_blow_stats_batch(table, *batches[1]) is False
    # a new driver resumes: applied batches are skipped, the rest applied
    final = upserts.apply_blow_stats_batches(spark, table_dir, batches, compact_every=2)
    assert table.committed_batches() == [0, 1, 2]
    assert os.path.exists(os.path.join(table_dir, "snapshots", "batch_id=1", "_SUCCESS"))
    assert_same(final, blow.BLOW_SIGNAL_STATS_SQL, root)


def test_metadata_upsert_keeps_the_earliest_row(spark, scratch):
    root = data_dir("odd")
    src = HeatSources(spark, root)
    final = upserts.apply_metadata_batches(
        spark, os.path.join(scratch, "meta_upsert"), [(b, _batch(src.plavki, b)) for b in (0, 1, 1, 2)], compact_every=2
    )
    earliest = src.plavki.groupBy(KEY).agg(F.min("plavka_VR_NACH").alias("first"))
    joined = final.join(earliest, KEY, "full")
    assert joined.where(F.col("first").isNull() | (F.col("plavka_VR_NACH") != F.col("first"))).count() == 0
    assert final.count() == src.plavki.select(KEY).distinct().count()


def test_feature_upsert_recomputes_only_touched_heats(spark, scratch):
    """Train heats first, then test heats: test rows leave the train-fitted vocabularies as they
    are, so the second batch takes the incremental path (touched heats plus changed gaps)."""
    from heatkit.plans import features
    from heatkit.sources.tables import TABLES

    root = data_dir("sf0.01")
    src = HeatSources(spark, root)
    train, test = src.heat_target.select(KEY), src.heat_submission.select(KEY)
    batches = [
        (0, {t: src.table(t).join(train, KEY, "left_semi") for t in TABLES}),
        (1, {t: src.table(t).join(test, KEY, "left_semi") for t in TABLES}),
    ]
    table_dir = os.path.join(scratch, "feature_upsert")
    got = upserts.apply_feature_batches(spark, table_dir, batches)
    changed = spark.read.parquet(os.path.join(table_dir, "updates")).where(F.col("batch_id") == 1)
    assert changed.count() == test.count()
    want = features.heat_feature_table(spark, root).toPandas().set_index("NPLV").sort_index()
    have = got.toPandas().set_index("NPLV").sort_index()
    assert sorted(have.columns) == sorted(want.columns) and list(have.index) == list(want.index)
    for c in want.columns:
        a, b = have[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_blow_totals_and_gas_snapshot_streams_restart(spark, scratch):
    root = data_dir("odd")
    blow_df = blow_intervals(HeatSources(spark, root).chronom)
    for table, start, result, sql in (
        ("produv", streams.start_blow_signal_totals, streams.blow_signal_totals_result, streams.STREAM_BLOW_SIGNAL_TOTALS_SQL),
        ("gas", streams.start_gas_last_snapshot, streams.gas_last_snapshot_result, streams.STREAM_GAS_LAST_SNAPSHOT_SQL),
    ):
        staging, source = os.path.join(scratch, f"{table}_staging2"), os.path.join(scratch, f"{table}_stream2")
        os.makedirs(source)
        files = _split_file(os.path.join(root, f"{table}.parquet"), staging, 5)
        paths = StreamPaths(os.path.join(scratch, f"{table}_stream2_work"))
        for part in (files[:2], files[2:]):
            for f in part:
                os.rename(f, os.path.join(source, os.path.basename(f)))
            run_available(start(spark, source, blow_df, paths, max_files_per_trigger=2))
        assert_same(result(spark, paths), sql, root)
