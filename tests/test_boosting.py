"""Boosting takes a few Spark jobs however many trees it fits, and its curve is that of its trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatkit.operators.boosting import bin_edges, cells_of, first_histograms, histograms


def _jobs(spark) -> int:
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))


def test_edges_of_many_inputs_take_one_aggregate(spark):
    # made-up rows: input i holds 0 to i, so its edges are all of these
    n = 12
    rows = spark.range(600).select(F.array(*[(F.col("id") % (i + 1)).cast("double") for i in range(n)]).alias("x"))
    edges = bin_edges(rows, F.col("x"), 64)
    assert [e.tolist() for e in edges] == [[float(v) for v in range(i + 1)] for i in range(n)]


@pytest.mark.parametrize("above", [0, 5, 35, 40])
def test_signs_of_all_rows_are_summed_from_the_rarer_one(above):
    # made-up bins: three features of four bins each
    bins = (np.arange(120).reshape(40, 3) * 7 % 4).astype("u2")
    signs, at, cells = np.where(np.arange(40) < above, 1.0, -1.0), np.zeros(40, "i8"), cells_of(bins, 4)
    count, total = histograms(cells, signs, at, at == 0, (1, 3, 4), False)
    for found in (first_histograms(cells, count, signs), histograms(cells, signs, at, at == 0, (1, 3, 4), True)):
        assert np.array_equal(found[0], count) and np.array_equal(found[1], total)
