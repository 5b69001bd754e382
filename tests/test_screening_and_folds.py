"""Feature screening and out-of-fold predictions against pandas, on the given and on made-up tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from heatkit.plans import screening


def test_screening_equals_pandas(spark):
    rng = np.random.default_rng(4)
    n = 300
    made = pd.DataFrame({"NPLV": np.arange(n), "split": np.where(np.arange(n) < 220, "train", "test")})
    made["TST"] = np.where(made.split == "train", rng.integers(1600, 1640, n), np.nan)
    made["C"] = np.where((made.split == "train") & (rng.random(n) < 0.9), rng.normal(size=n), np.nan)
    made["fa"] = made.TST.fillna(1620) + rng.normal(0, 5, n)
    made["fb"] = np.where(rng.random(n) < 0.5, 0.0, rng.integers(-3, 3, n))
    made["fc"] = np.where(made.split == "test", np.nan, made.C.round(1))
    made["fd"] = 7.0
    made["fe"] = np.nan
    table = spark.createDataFrame(made.astype(object).where(made.notna(), None).values.tolist(), "NPLV long, split string, TST double, C double, fa double, fb double, fc double, fd double, fe double")
    found = screening.screening_report(table.repartition(5)).toPandas().set_index("feature")
    names = ["fa", "fb", "fc", "fd", "fe"]
    assert sorted(found.index) == names
    train, test = made[made.split == "train"], made[made.split == "test"]
    for f in names:
        x, y = train[f].dropna().round(9), test[f].dropna().round(9)
        assert (found.n_train[f], found.n_test[f]) == (len(x), len(y))
        if len(x) and len(y):
            every = np.union1d(x, y)
            apart = np.abs(np.searchsorted(np.sort(x), every, "right") / len(x) - np.searchsorted(np.sort(y), every, "right") / len(y)).max()
            assert found.drift[f] == pytest.approx(apart)
        else:
            assert pd.isna(found.drift[f])
        for t in ("TST", "C"):
            both = train[[f, t]].dropna()
            want = both[f].rank().corr(both[t].rank()) if both[f].nunique() > 1 else np.nan
            assert found[f"corr_{t.lower()}"][f] == pytest.approx(want, nan_ok=True)


@pytest.fixture
def heats(spark):
    rows = spark.range(113).select(F.col("id").alias("NPLV"), F.lit("train").alias("split"), (F.col("id") % 10).cast("double").alias("VDL_1"))
    return rows.withColumns({"TST": F.col("VDL_1") * 10 + 1600, "C": F.when(F.col("NPLV") == 5, 0.1)})
