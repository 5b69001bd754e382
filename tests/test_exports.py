"""CSV exports keep what they hold, and a value of the wrong type stops the load."""

import datetime

import pytest

from heatkit.sources import exports

# made-up log rows with quotes, commas, blanks and line breaks in the operation names
LOG = ''',NOP,NPLV,O2,VR_NACH,VR_KON
0," a ""b"", c ",510001,NaN,2021-01-02 00:00:00.000001,
1,"two
lines",510001,3.5,2021-01-01 00:00:01.5,2021-01-01 00:00:02
2,"two\r\nlines",510002,,2021-01-01 00:00:01.5,2021-01-01 00:00:02
'''


def test_texts_survive(spark, tmp_path):
    (tmp_path / "log.csv").write_bytes(LOG.encode())
    rows = exports.read_export(spark, str(tmp_path / "log.csv"), "chronom").collect()
    assert [r.NOP for r in rows] == [' a "b", c ', "two\nlines", "two\r\nlines"]
    assert [r.O2 for r in rows] == [None, 3.5, None]
    assert rows[0].VR_NACH == datetime.datetime(2021, 1, 2, 0, 0, 0, 1) and rows[0].VR_KON is None
    totals = exports.load_exports(spark, {"chronom_train": str(tmp_path / "log.csv")}, str(tmp_path / "out")).collect()
    found = {r.column_name: tuple(r)[2:] for r in totals}
    assert found["NOP"] == (3, 3, 3, 10 + 9 + 10) and found["O2"] == (3, 1, 1, 3.5)
    assert found["VR_NACH"] == (3, 3, 2, pytest.approx(86403.000001))


@pytest.mark.parametrize("value", ["12.5", "x", "99999999999999999999"])
def test_wrong_types_fail(spark, tmp_path, value):
    (tmp_path / "scrap.csv").write_text(f"NPLV,VDL,NML,VES\n510001,3,a,1\n{value},3,a,1\n")
    with pytest.raises(Exception, match=f"lom.NPLV is no bigint: {value}"):
        exports.read_export(spark, str(tmp_path / "scrap.csv"), "lom").collect()


def test_missing_columns_fail(spark, tmp_path):
    (tmp_path / "scrap.csv").write_text("NPLV,VDL,NML\n510001,3,a\n")
    with pytest.raises(ValueError, match="VES"):
        exports.read_export(spark, str(tmp_path / "scrap.csv"), "lom")


def test_files_without_texts_are_split(spark, tmp_path):
    # made-up labels
    (tmp_path / "target.csv").write_text("NPLV,TST,C\n" + "".join(f"{510000 + i},{1600 + i % 50},0.05\n" for i in range(4000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = exports.read_export(spark, str(tmp_path / "target.csv"), "heat_target")
        assert rows.rdd.getNumPartitions() > 1 and rows.distinct().count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
