"""The pruned neighbour search equals a search of all pairs, and skips most of them where rows differ
in their zeros."""

import logging
import re

import numpy as np
import pytest

from heatkit.operators.pruned_neighbours import Candidates, pruned_prior_neighbours


def all_pairs(values, candidate, k, warm_up):
    found = {}
    for q in range(warm_up, len(values)):
        scored = []
        for c in range(q):
            if not candidate[c]:
                continue
            infinite, total = 0, 0.0
            for a, b in zip(values[c], values[q]):
                if a is None or b is None or a == b == 0:
                    continue
                if a == 0:
                    infinite += 1
                else:
                    total += abs(a - b) / a
            scored.append((infinite, float(f"{total:.11e}"), c))
        found[q] = [c for _, _, c in sorted(scored)[:k]]
    return found


@pytest.mark.parametrize("kinds,most", [(1, 1.0), (12, 0.7)])
def test_equals_all_pairs(spark, caplog, kinds, most):
    rng = np.random.default_rng(kinds)
    n, width = 420, 14
    masks = rng.random((kinds, width)) < 0.5
    values = []
    for i in range(n):
        row = np.round(rng.normal(3, 4, width), 2)
        row[masks[i % kinds]] = 0.0
        values.append([None if rng.random() < 0.04 else float(x) for x in row])
    values[300] = values[20] = values[10]
    candidate = [i < 360 for i in range(n)]
    rows = [(i, candidate[i], *v) for i, v in enumerate(values)]
    names = [f"f{j}" for j in range(width)]
    table = spark.createDataFrame(rows, "ordinal long, candidate boolean, " + ", ".join(f"{c} double" for c in names))
    with caplog.at_level(logging.INFO, logger="heatkit.operators.pruned_neighbours"):
        near = pruned_prior_neighbours(table.repartition(4), "ordinal", "candidate", names, k=5, warm_up=3, block_size=16).collect()
    found = {}
    for r in sorted(near, key=lambda r: (r.ordinal, r.rank)):
        found.setdefault(r.ordinal, []).append(r.near)
    assert found == all_pairs(values, candidate, 5, 3)
    scored, pairs = map(int, re.search(r"scored (\d+) of (\d+)", caplog.text).groups())
    assert scored <= most * pairs


def test_no_rows(spark):
    empty = spark.createDataFrame([], "ordinal long, candidate boolean, a double")
    assert pruned_prior_neighbours(empty, "ordinal", "candidate", ["a"]).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.9])
def test_only_wanted_pairs_are_summed(share):
    # made-up rows with zeros, nulls and negative values
    rng = np.random.default_rng(3)
    q, c = [np.where(rng.random((n, 9)) < 0.2, 0.0, np.round(rng.normal(1, 3, (n, 9)), 1)) for n in (20, 30)]
    q[3, 2] = c[4, 5] = np.nan
    wanted = rng.random((20, 30)) < share
    sums, infinite = Candidates(c).finite_sums(q, wanted), Candidates(c).infinite_terms(q)
    for i in range(20):
        for j in range(30):
            terms = [(a, b) for a, b in zip(c[j], q[i]) if not (np.isnan(a) or np.isnan(b))]
            assert infinite[i, j] == sum(a == 0 != b for a, b in terms)
            assert sums[i, j] == (pytest.approx(sum(abs(a - b) / a for a, b in terms if a)) if wanted[i, j] else np.inf)
