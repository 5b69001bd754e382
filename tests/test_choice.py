"""Features chosen by name: only their tables are read, and their values are those of the wide table."""

import os

import numpy as np
import pytest

from heatkit.plans import choice
from heatkit.plans.features import heat_feature_table
from heatkit.sources.tables import HeatSources
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_charge_features_equal_sql(spark, scale):
    root = data_dir(scale)
    assert_same(choice.charge_feature_table(spark, root), choice.CHARGE_FEATURE_TABLE_SQL, root)


def test_charge_features_read_no_series(spark, tmp_path):
    for table in ("heat_target", "heat_submission", "lom", "chugun", "plavki"):
        os.symlink(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet")
    assert choice.charge_feature_table(spark, str(tmp_path)).count() > 0
    assert choice.charge_feature_table(spark, str(tmp_path), ["VDL_SUM"]).columns == ["NPLV", "VDL_SUM"]


def test_unknown_features_fail(spark):
    with pytest.raises(ValueError, match="VDL_SUMM"):
        choice.charge_feature_table(spark, data_dir("sf0.001"), ["VDL_SUM", "VDL_SUMM"])


def test_every_feature_of_the_wide_table_can_be_chosen(spark):
    root = data_dir("sf0.001")
    wide = heat_feature_table(spark, root).drop("split", "TST", "C").toPandas().set_index("NPLV").sort_index()
    names = list(wide.columns)[::-1]
    chosen = choice.chosen_features(HeatSources(spark, root), names).toPandas().set_index("NPLV").sort_index()
    assert list(chosen.columns) == names
    for c in names:
        assert np.allclose(chosen[c].astype(float), wide[c].astype(float), rtol=1e-9, equal_nan=True), c
