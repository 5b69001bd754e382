"""Worked cases of the edge-case rules, on small made-up rows built here."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from heatkit.functions.scalars import round_to_minute
from heatkit.operators.aggregates import category_weights, composition_wide, signal_stats
from heatkit.operators.checks import DataCheckError, require_empty, repeated_keys
from heatkit.operators.joins import clip_to_cutoff, clip_to_interval
from heatkit.operators.neighbours import median_of_neighbours, prior_neighbours, relative_term
from heatkit.operators.ordering import ordinals, previous_in_order
from heatkit.operators.timeseries import resample_linear
from heatkit.plans.common import blow_intervals
from heatkit.plans.gas import iron_gas_block, main_lance_of, minute_temperatures
from heatkit.plans.oplog import pre_blow_block
from heatkit.plans.quality import holdout_split_of
from heatkit.plans.similar import hit_rate_of

T0 = datetime(2021, 3, 1, 8, 0, 0)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_interval_clip_keeps_bounds_and_cutoff_has_no_lower_bound(spark):
    phase = spark.createDataFrame([(1, at(10), at(14))], "NPLV LONG, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ")
    rows = spark.createDataFrame([(1, at(t)) for t in (9, 10, 14, 15)], "NPLV LONG, t TIMESTAMP_NTZ")
    inside = sorted(r.t for r in clip_to_interval(rows, phase, "NPLV", "t", "s", "e").collect())
    cut = sorted(r.t for r in clip_to_cutoff(rows, phase, "NPLV", "t", "e").collect())
    assert inside == [at(10), at(14)]
    assert cut == [at(9), at(10), at(14)]


def test_two_blows_for_one_heat_fail(spark):
    blow = "Продувка"
    log = spark.createDataFrame(
        [(1, 1, blow, at(0), at(5), None), (2, 1, blow, at(10), at(15), None)],
        "row_label LONG, NPLV LONG, NOP STRING, VR_NACH TIMESTAMP_NTZ, VR_KON TIMESTAMP_NTZ, O2 DOUBLE",
    )
    with pytest.raises(Exception, match="two blow rows"):
        blow_intervals(log).collect()


def test_resample_converts_then_interpolates_then_multiplies(spark):
    rows = spark.createDataFrame([(1, at(10), 1.0, 4.0), (1, at(12), 3.0, 2.0)], "NPLV LONG, t TIMESTAMP_NTZ, RAS DOUBLE, POL DOUBLE")
    grid = resample_linear(rows, "NPLV", "t", ["RAS", "POL"]).orderBy("t").collect()
    assert [r.RAS for r in grid] == [1.0, 2.0, 3.0]
    assert [r.POL for r in grid] == [4.0, 3.0, 2.0]
    assert [r.RAS * r.POL for r in grid] == [4.0, 6.0, 6.0]


def test_interpolation_keeps_leading_nulls_and_carries_the_last_value(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    rows = spark.createDataFrame([(1, at(i), v) for i, v in enumerate(vals)], "NPLV LONG, t TIMESTAMP_NTZ, x DOUBLE")
    got = [r.x for r in resample_linear(rows, "NPLV", "t", ["x"]).orderBy("t").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_off_second_samples_only_bound_the_grid(spark):
    rows = spark.createDataFrame(
        [(1, at(0.5), 9.0), (1, at(2), 2.0), (1, at(4), 4.0), (1, at(5.5), 7.0)], "NPLV LONG, t TIMESTAMP_NTZ, x DOUBLE"
    )
    got = [(r.t, r.x) for r in resample_linear(rows, "NPLV", "t", ["x"]).orderBy("t").collect()]
    assert [t for t, _ in got] == [at(s) for s in range(0, 6)]
    assert [x for _, x in got] == [None, None, 2.0, 3.0, 4.0, 4.0]


def test_signal_statistics(spark):
    rows = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (2, None)], "NPLV LONG, RAS DOUBLE")
    r = {x.NPLV: x for x in signal_stats(rows, "NPLV", ["RAS"], "NPLV").collect()}
    assert (r[1].NPLV_SUM_RAS, r[1].NPLV_MEDIAN_RAS, r[1].NPLV_MEAN_RAS) == (6.0, 2.0, 2.0)
    assert (r[1].NPLV_STD_RAS, r[1].NPLV_MIN_RAS, r[1].NPLV_MAX_RAS) == (1.0, 1.0, 3.0)
    assert r[2].NPLV_SUM_RAS == 0.0 and r[2].NPLV_MEDIAN_RAS is None and r[2].NPLV_STD_RAS is None


def test_pre_blow_statistics(spark):
    log = spark.createDataFrame(
        [(1, "другое", at(0), 5.0), (1, "Завалка лома", at(4), None), (1, "Продувка", at(10), 7.0), (2, "другое", at(0), 3.0)],
        "NPLV LONG, NOP STRING, VR_NACH TIMESTAMP_NTZ, O2 DOUBLE",
    )
    r = {x.NPLV: x for x in pre_blow_block(log).collect()}
    assert (r[1].PLAVKI_O2, r[1].OPERATIONS_COUNT_TO_PRODUV) == (5.0, 2)
    assert (r[1].TIME_FROM_PLAVKI_TO_PRODUV, r[1].TIME_FROM_START_TO_PRODUV) == (6.0, 10.0)
    assert r[1].HAS_DODUVKA_T is None
    # without a blow: zero oxygen and count, null durations
    assert (r[2].PLAVKI_O2, r[2].OPERATIONS_COUNT_TO_PRODUV, r[2].TIME_FROM_START_TO_PRODUV) == (0.0, 0, None)


def test_minutes_round_half_to_even(spark):
    rows = spark.createDataFrame([(T0.replace(hour=0, minute=0, second=s),) for s in (30,)] + [(datetime(2021, 3, 1, 0, 1, 30),), (datetime(2021, 3, 1, 0, 2, 30),)], "t TIMESTAMP_NTZ")
    got = [r.m for r in rows.select(round_to_minute("t").alias("m")).collect()]
    assert [(m.hour, m.minute) for m in got] == [(0, 0), (0, 2), (0, 2)]


def test_iron_gas_temperature(spark):
    chugun = spark.createDataFrame([(1, 1400.0, at(60))], "NPLV LONG, T DOUBLE, DATA_ZAMERA TIMESTAMP_NTZ")
    blow = spark.createDataFrame([(1, at(300))], "NPLV LONG, VR_NACH TIMESTAMP_NTZ")
    gas = spark.createDataFrame([(1, at(50), 600.0), (1, at(70), 800.0), (1, at(300), 900.0)], "NPLV LONG, Time TIMESTAMP_NTZ, T DOUBLE")
    r = iron_gas_block(chugun, blow, minute_temperatures(gas)).collect()[0]
    assert (r.T_GAS_ZAMER, r.T_CHUGUN_REL_GAS, r.T_GAS_DELTA_SINCE_ZAMER) == (700.0, 2.0, -200.0)


def test_composition_zero_fills_listed_codes_and_totals_all(spark):
    rows = spark.createDataFrame([(1, "a", 10.0), (1, "a", 20.0), (1, "z", 10.0)], "NPLV LONG, cat STRING, w DOUBLE")
    per = category_weights(rows, "NPLV", "cat", "w", "sum")
    r = composition_wide(per, "NPLV", "cat", ["a", "b"], "", "SUM").collect()[0]
    assert (r.a, r.b, r.SUM, r.a_REL, r.b_REL) == (30.0, 0.0, 40.0, 0.75, 0.0)


def test_main_lance(spark):
    rows = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0), (1.0, 2.0), (None, 1.0)], "a DOUBLE, b DOUBLE")
    assert [r.m for r in rows.select(main_lance_of("a", "b").alias("m")).collect()] == [1, -1, 0, 0]


def test_gap_since_previous_in_key_order(spark):
    rows = spark.createDataFrame([(1, "x", 100), (2, "x", 400), (3, "x", 300)], "k LONG, split STRING, v LONG")
    got = previous_in_order(rows, ["k"], "k", "v", partition_cols=["split"], n_ranges=2)
    d = {r.k: (None if r.previous is None else r.v - r.previous) for r in got.collect()}
    assert d == {1: None, 2: 300, 3: -100}


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
def test_ordinals_do_not_depend_on_partitioning(spark, n_ranges):
    rows = spark.range(0, 200).select((F.col("id") * 7 % 200).alias("k")).repartition(5)
    got = ordinals(rows, ["k"], "k", n_ranges=n_ranges).collect()
    assert sorted((r.k, r.ordinal) for r in got) == [(i, i) for i in range(200)]


def test_relative_distance_terms(spark):
    rows = spark.createDataFrame([(4.0, 2.0), (0.0, 2.0), (-2.0, 2.0), (None, 2.0), (0.0, 0.0)], "c DOUBLE, q DOUBLE")
    got = [r.d for r in rows.select(relative_term(F.col("c"), F.col("q")).alias("d")).collect()]
    assert got == [0.5, math.inf, -2.0, 0.0, 0.0]


def test_neighbour_median_is_null_when_a_label_is_missing(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 9.0, None)], "NPLV LONG, neighbour_TST DOUBLE, neighbour_C DOUBLE"
    )
    r = median_of_neighbours(rows, "NPLV", ["TST", "C"]).collect()[0]
    assert (r.TST_SIMILAR, r.C_SIMILAR) == (2.0, None)


def test_prior_neighbours_equal_a_brute_force_search(spark):
    import random

    rnd = random.Random(3)
    data = []
    for i in range(60):
        data.append((1000 + i, i, i < 45, rnd.choice([None, 0.0, rnd.uniform(-3, 5)]), rnd.uniform(1, 2), float(i)))
    df = spark.createDataFrame(data, "k LONG, ord LONG, cand BOOLEAN, a DOUBLE, b DOUBLE, y DOUBLE")

    def term(c, q):
        if c is None or q is None:
            return 0.0
        if c == 0:
            return 0.0 if abs(c - q) == 0 else math.inf
        return abs(c - q) / c

    want = {}
    for q in data:
        if q[1] < 10:
            continue
        cands = [c for c in data if c[2] and c[1] < q[1]]
        scored = sorted(cands, key=lambda c: (round(term(c[3], q[3]) + term(c[4], q[4]), 9), c[1]))[:3]
        want[q[0]] = [c[0] for c in scored]
    for block in (4, 7, 256):
        got_df = prior_neighbours(df, "k", "ord", "cand", ["a", "b"], carry=["y"], k=3, warm_up=10, block_size=block, tie_digits=9)
        got = {}
        for r in got_df.collect():
            got.setdefault(r.k, []).append((r.rank, r.neighbour_k))
        assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == want


def test_holdout_split_of_seven(spark):
    labels = spark.createDataFrame([(i, 1.0, 1.0 if i != 3 else None) for i in range(7)], "NPLV LONG, TST DOUBLE, C DOUBLE")
    rows = holdout_split_of(labels).collect()
    tst = sorted((r.NPLV, r.split) for r in rows if r.target == "TST")
    assert [s for _, s in tst] == ["fit"] * 5 + ["holdout"] * 2
    assert sum(1 for r in rows if r.target == "C") == 6


def test_hit_rate_counts_nulls_as_misses(spark):
    rows = spark.createDataFrame([(100.0, 0.05, 119.0, 0.06), (100.0, None, 120.0, 0.05)], "TST DOUBLE, C DOUBLE, pt DOUBLE, pc DOUBLE")
    assert hit_rate_of(rows, "pt", "pc").collect()[0].hit_rate == 0.5


def test_repeated_key_check(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,)], "k LONG")
    with pytest.raises(DataCheckError):
        require_empty(repeated_keys(rows, ["k"]), "k repeats")
