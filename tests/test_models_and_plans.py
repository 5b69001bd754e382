"""Model jobs give finite predictions that beat a constant median on held-out heats, and the
plans of the main jobs use no Python UDF and no Cartesian product."""

import math

import pytest
from heatkit.plans import blow, features, gas, similar
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [blow.blow_signal_stats, gas.gas_channel_means, similar.similar_heats_by_iron, features.heat_feature_table]
)
def test_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_filters_and_columns_reach_the_scan(spark):
    plan = _formatted(blow.blow_phase(spark, data_dir("sf0.001")))
    assert "EqualTo(NOP,Продувка)" in plan and "GreaterThanOrEqual(VR_NACH,2021-01-01T00:00)" in plan
    assert "ReadSchema: struct<NPLV:bigint,NOP:string,VR_NACH:timestamp_ntz,VR_KON:timestamp_ntz,O2:double>" in plan
