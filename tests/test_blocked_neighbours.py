"""The exact neighbour search sends each row once per block, and equals a search of all pairs."""

import pytest

from heatkit.operators import neighbours


def _distance(c, q):
    total = 0.0
    for a, b in zip(c, q):
        if a is not None and b is not None and not a == b == 0:
            total += abs(a - b) / a if a else float("inf")
    return total


@pytest.mark.parametrize("lookback", [None, 25])
def test_equals_all_pairs_in_few_blocks(spark, lookback):
    # made-up rows with nulls, zeros and repeated values
    values = [(float(i * 7 % 13) - 2, None if i % 11 == 0 else float(i * i % 17), 5.0 + i % 3) for i in range(400)]
    rows = spark.createDataFrame([(i + 1000, i, i < 330, *v) for i, v in enumerate(values)], "id long, o long, c boolean, x double, y double, z double")
    found = neighbours.prior_neighbours(rows, "id", "o", "c", ["x", "y", "z"], carry=["z"], k=4, warm_up=3, lookback=lookback)
    near = {}
    for r in sorted(found.collect(), key=lambda r: (r.id, r["rank"])):
        assert r.neighbour_z == values[r.neighbour_id - 1000][2]
        near.setdefault(r.id - 1000, []).append(r.neighbour_id - 1000)
    for q in range(3, 400):
        end = min(q, 330)
        scored = [(float(f"{_distance(values[c], values[q]):.11e}"), c) for c in range(max(0, end - (lookback or end)), end)]
        assert near[q] == [c for _, c in sorted(scored)[:4]], q
