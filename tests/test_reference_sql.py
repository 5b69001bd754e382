"""Every job with a SQL statement of its result equals that statement run by DuckDB over the
same tables, on the smallest data set and on the set with nulls, repeats and repeated keys."""

import pytest

from heatkit.plans import blow, gas, materials, metadata, oplog, quality, similar, streams
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (quality.check_disjoint_spines, quality.CHECK_DISJOINT_SPINES_SQL),
    (quality.check_series_coverage, quality.CHECK_SERIES_COVERAGE_SQL),
    (quality.check_scrap_vocabulary, quality.CHECK_SCRAP_VOCABULARY_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.unseen_test_categories, quality.UNSEEN_TEST_CATEGORIES_SQL),
    (quality.heat_order_ordinals, quality.HEAT_ORDER_ORDINALS_SQL),
    (quality.ordered_holdout_split, quality.ORDERED_HOLDOUT_SPLIT_SQL),
    (quality.load_heat_sources, quality.LOAD_HEAT_SOURCES_SQL),
    (quality.heat_quality_report, quality.HEAT_QUALITY_REPORT_SQL),
    (oplog.misdated_operations, oplog.MISDATED_OPERATIONS_SQL),
    (oplog.heats_without_blow, oplog.HEATS_WITHOUT_BLOW_SQL),
    (oplog.clean_operation_log, oplog.CLEAN_OPERATION_LOG_SQL),
    (oplog.operation_vocabulary, oplog.OPERATION_VOCABULARY_SQL),
    (oplog.pre_blow_log_stats, oplog.PRE_BLOW_LOG_STATS_SQL),
    (oplog.operation_counts_to_blow, oplog.OPERATION_COUNTS_TO_BLOW_SQL),
    (oplog.operation_durations, oplog.OPERATION_DURATIONS_SQL),
    (blow.blow_phase, blow.BLOW_PHASE_SQL),
    (blow.blow_samples_in_phase, blow.BLOW_SAMPLES_IN_PHASE_SQL),
    (blow.blow_series_1hz, blow.BLOW_SERIES_1HZ_SQL),
    (blow.blow_signal_stats, blow.BLOW_SIGNAL_STATS_SQL),
    (blow.blow_timing_features, blow.BLOW_TIMING_FEATURES_SQL),
    (blow.time_since_last_blow, blow.TIME_SINCE_LAST_BLOW_SQL),
    (blow.blow_series_gaps, blow.BLOW_SERIES_GAPS_SQL),
    (blow.series_outside_blow, blow.SERIES_OUTSIDE_BLOW_SQL),
    (blow.recovered_blow_intervals, blow.RECOVERED_BLOW_INTERVALS_SQL),
    (blow.blow_practice_deviation, blow.BLOW_PRACTICE_DEVIATION_SQL),
    (blow.aligned_process_series, blow.ALIGNED_PROCESS_SERIES_SQL),
    (oplog.operation_flow_graph, oplog.OPERATION_FLOW_GRAPH_SQL),
    (oplog.reblow_report, oplog.REBLOW_REPORT_SQL),
    (gas.gas_series_clean, gas.GAS_SERIES_CLEAN_SQL),
    (gas.gas_channel_means, gas.GAS_CHANNEL_MEANS_SQL),
    (gas.gas_last_snapshot, gas.GAS_LAST_SNAPSHOT_SQL),
    (gas.gas_component_volumes_in_blow, gas.GAS_COMPONENT_VOLUMES_IN_BLOW_SQL),
    (gas.main_lance, gas.MAIN_LANCE_SQL),
    (gas.gas_minute_temperature, gas.GAS_MINUTE_TEMPERATURE_SQL),
    (gas.iron_gas_temperature, gas.IRON_GAS_TEMPERATURE_SQL),
    (gas.gas_resent_rows, gas.GAS_RESENT_ROWS_SQL),
    (materials.scrap_composition, materials.SCRAP_COMPOSITION_SQL),
    (materials.scrap_weights_by_type, materials.SCRAP_WEIGHTS_BY_TYPE_SQL),
    (materials.additions_until_blow_end, materials.ADDITIONS_UNTIL_BLOW_END_SQL),
    (materials.additive_composition, materials.ADDITIVE_COMPOSITION_SQL),
    (materials.additive_weights_by_type, materials.ADDITIVE_WEIGHTS_BY_TYPE_SQL),
    (materials.mass_balance, materials.MASS_BALANCE_SQL),
    (metadata.heat_metadata_clean, metadata.HEAT_METADATA_CLEAN_SQL),
    (metadata.grade_vocabulary, metadata.GRADE_VOCABULARY_SQL),
    (metadata.iron_features, metadata.IRON_FEATURES_SQL),
    (similar.similar_heats_by_iron, similar.SIMILAR_HEATS_BY_IRON_SQL),
    (similar.neighbour_candidates_top10, similar.NEIGHBOUR_CANDIDATES_TOP10_SQL),
    (similar.similar_heats_lookback, similar.SIMILAR_HEATS_LOOKBACK_SQL),
    (similar.neighbour_baseline_hit_rate, similar.NEIGHBOUR_BASELINE_HIT_RATE_SQL),
    (streams.stream_gas_channel_means, streams.STREAM_GAS_CHANNEL_MEANS_SQL),
    (streams.stream_gas_last_snapshot, streams.STREAM_GAS_LAST_SNAPSHOT_SQL),
    (streams.stream_blow_signal_totals, streams.STREAM_BLOW_SIGNAL_TOTALS_SQL),
    (streams.stream_pre_blow_log_stats, streams.STREAM_PRE_BLOW_LOG_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_neighbour_search_past_warm_up(spark):
    """The smallest sets end inside the 250-heat warm-up; sf0.1 has queries past it."""
    root = data_dir("sf0.1")
    assert_same(similar.neighbour_candidates_top10(spark, root), similar.NEIGHBOUR_CANDIDATES_TOP10_SQL, root)
    assert similar.neighbour_candidates_top10(spark, root).count() > 0
