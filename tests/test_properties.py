"""Property tests on made-up random series: the one-second resampler equals a brute-force
interpolation, whatever the gaps, half-second samples, nulls and partitioning."""

import math
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from heatkit.operators.timeseries import resample_linear

T0 = datetime(2021, 5, 4, 12, 0, 0)

value = st.one_of(st.none(), st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 3)))
series = st.dictionaries(
    keys=st.integers(min_value=1, max_value=3),
    values=st.dictionaries(st.integers(min_value=0, max_value=80), st.tuples(value, value), min_size=1, max_size=12),
    min_size=1,
    max_size=3,
)


def brute_force(samples: dict[int, tuple]) -> list[tuple]:
    """Grid of whole seconds from the floored first to the floored last sample; values from
    whole-second samples only, linear between known points, last value carried, leading null."""
    halves = sorted(samples)
    lo, hi = math.floor(halves[0] / 2), math.floor(halves[-1] / 2)
    out = []
    for g in range(lo, hi + 1):
        row = []
        for col in range(2):
            known = [(h // 2, samples[h][col]) for h in halves if h % 2 == 0 and samples[h][col] is not None]
            before = [(t, v) for t, v in known if t <= g]
            after = [(t, v) for t, v in known if t >= g]
            if not before:
                row.append(None)
            elif before[-1][0] == g or not after:
                row.append(before[-1][1])
            else:
                (t0, v0), (t1, v1) = before[-1], after[0]
                row.append((v1 - v0) / (t1 - t0) * (g - t0) + v0)
        out.append((g, *row))
    return out


@settings(max_examples=25, deadline=None)
@given(data=series, parts=st.integers(min_value=1, max_value=4))
def test_resample_equals_brute_force(spark, data, parts):
    rows = [
        (k, T0 + timedelta(seconds=h / 2), a, b) for k, samples in data.items() for h, (a, b) in samples.items()
    ]
    df = spark.createDataFrame(rows, "NPLV LONG, t TIMESTAMP_NTZ, a DOUBLE, b DOUBLE").repartition(parts)
    got = {}
    for r in resample_linear(df, "NPLV", "t", ["a", "b"]).collect():
        got.setdefault(r.NPLV, []).append((int((r.t - T0).total_seconds()), r.a, r.b))
    for k, samples in data.items():
        want = brute_force(samples)
        have = sorted(got.get(k, []))
        assert [g for g, *_ in have] == [g for g, *_ in want]
        for (g, a1, b1), (_, a2, b2) in zip(have, want):
            for x, y in ((a1, a2), (b1, b2)):
                assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))


def test_results_do_not_depend_on_shuffle_partitions(spark):
    from heatkit.plans import blow, gas, quality, similar
    from tests.conftest import data_dir
    from tests.oracle import rows_of

    root = data_dir("sf0.1")
    jobs = [quality.heat_order_ordinals, blow.time_since_last_blow, blow.blow_signal_stats, gas.gas_last_snapshot,
            similar.neighbour_candidates_top10]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(rows_of(job(spark, root).toPandas(), job(spark, root).columns), key=str) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for one, many in zip(*results):
        assert len(one) == len(many)
        for a, b in zip(one, many):
            assert all(
                (x is None and y is None) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)) or x == y
                for x, y in zip(a, b)
            )
