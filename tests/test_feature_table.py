"""The wide feature table carries the same values as the per-block jobs, each of which is
compared with SQL of its result elsewhere."""

import numpy as np
import pandas as pd
import pytest

from heatkit.plans import blow, features, gas, materials, metadata, oplog
from tests.conftest import data_dir

BLOCKS = [
    blow.blow_signal_stats,
    blow.blow_timing_features,
    blow.time_since_last_blow,
    gas.gas_channel_means,
    gas.gas_last_snapshot,
    gas.gas_component_volumes_in_blow,
    gas.main_lance,
    gas.iron_gas_temperature,
    materials.scrap_composition,
    materials.additive_composition,
    materials.mass_balance,
    metadata.iron_features,
    metadata.heat_metadata_clean,
    oplog.pre_blow_log_stats,
]


@pytest.fixture(scope="module")
def wide(spark):
    return features.heat_feature_table(spark, data_dir("sf0.01")).toPandas().set_index("NPLV").sort_index()


@pytest.mark.parametrize("job", BLOCKS, ids=[j.__name__ for j in BLOCKS])
def test_wide_table_matches_block(spark, wide, job):
    block = job(spark, data_dir("sf0.01")).toPandas().set_index("NPLV").sort_index()
    shared = [c for c in block.columns if c in wide.columns]
    assert shared, job.__name__
    left = wide.loc[block.index, shared]
    for c in shared:
        a, b = left[c], block[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            same = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)
        else:
            same = (a == b) | (a.isna() & b.isna())
        assert bool(np.all(same)), (c, a[~same].head(), b[~same].head())


def test_one_row_per_spine_heat(spark, wide):
    from heatkit.sources.tables import HeatSources

    src = HeatSources(spark, data_dir("sf0.01"))
    spine = {r.NPLV for r in src.heat_target.select("NPLV").unionByName(src.heat_submission.select("NPLV")).collect()}
    assert wide.index.is_unique and set(wide.index) == spine
