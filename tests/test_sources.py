"""Tables read by column name with declared types, from Parquet or CSV, in any column order."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from heatkit.plans.quality import load_heat_sources
from heatkit.session import state_root
from heatkit.sources.tables import SCHEMAS, read_csv_indexed, read_table, write_csv
from tests.conftest import data_dir


def test_csv_round_trip_with_row_label_and_shuffled_columns(spark, scratch):
    root = data_dir("odd")
    want = read_table(spark, root, "gas")
    cols = list(reversed(want.columns))
    labelled = want.select(F.monotonically_increasing_id().alias("row"), *cols)
    path = os.path.join(scratch, "gas_csv")
    write_csv(labelled, path)
    got = read_csv_indexed(spark, path, "gas")
    assert got.schema == SCHEMAS["gas"]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_extra_columns_are_ignored_and_null_keys_rejected(spark, scratch):
    root = data_dir("sf0.001")
    spine = read_table(spark, root, "heat_target")
    with_extra = spine.withColumn("note", F.lit("x")).unionByName(
        spark.createDataFrame([(None, 1.0, 2.0, "y")], "NPLV LONG, TST DOUBLE, C DOUBLE, note STRING")
    )
    folder = os.path.join(scratch, "extra")
    with_extra.select("note", "C", "TST", "NPLV").write.parquet(os.path.join(folder, "heat_target.parquet"))
    got = read_table(spark, folder, "heat_target")
    assert got.columns == ["NPLV", "TST", "C"]
    assert got.exceptAll(spine).count() == 0 and got.count() == spine.count()


def test_sources_load_from_csv(spark, scratch):
    root, folder = data_dir("sf0.001"), os.path.join(scratch, "as_csv")
    for name in SCHEMAS:
        write_csv(read_table(spark, root, name), os.path.join(folder, f"{name}.csv"))
    got = load_heat_sources(spark, folder, os.path.join(scratch, "from_csv"), fmt="csv").collect()
    assert sorted(got) == sorted(load_heat_sources(spark, root, os.path.join(scratch, "from_parquet")).collect())


def test_state_needs_a_shared_folder_on_a_cluster():
    settings = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    session.sparkContext = SimpleNamespace(master="local[4]")
    assert state_root(session).startswith("file:/home/me/spark-warehouse/")
    session.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        state_root(session)
    settings["spark.checkpoint.dir"] = "/shared"
    assert state_root(session).startswith("/shared/")
