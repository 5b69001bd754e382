"""The off-gas series by minute: what it holds, and that Spark hashes the rows instead of sorting them."""

from datetime import datetime

import pytest

from heatkit.plans.gas import gas_until_blow_end, minute_partials
from heatkit.sources.tables import SCHEMAS

START = datetime(2021, 3, 1, 10, 0)


@pytest.fixture
def minutes(spark):
    def row(second, v, t):
        return {"NPLV": 1, "Time": START.replace(second=second), "V": v, "T": t}

    rows = [row(1, 5.0, 600.0), row(20, 7.0, None), row(10, 6.0, 620.0)]
    gas = spark.createDataFrame(rows, SCHEMAS["gas"])
    blow = spark.createDataFrame([(1, START, START.replace(minute=9))], "NPLV long, VR_NACH timestamp_ntz, VR_KON timestamp_ntz")
    return minute_partials(gas_until_blow_end(gas, blow))


def test_latest_row_of_a_minute_keeps_its_nulls(minutes):
    (found,) = minutes.collect()
    assert (found["_last"].Time, found["_last"].V, found["_last"]["T"]) == (START.replace(second=20), 7.0, None)
    assert (found["_s_T"], found["_n_T"], found.n_rows) == (1220.0, 2, 3)


def test_rows_are_not_sorted_by_minute(minutes, capsys):
    minutes.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
