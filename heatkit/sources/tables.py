"""Typed access to the nine heat tables.

Every table is read by column name and cast to a declared type, so the physical column order
and any extra columns of the files do not matter. Rows with a null heat number are rejected at
ingest: grouping drops null keys while joins would not, and no job has a use for such rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "NPLV"

_TS = T.TimestampNTZType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "heat_target": _schema(("NPLV", _L), ("TST", _D), ("C", _D)),
    "heat_submission": _schema(("NPLV", _L), ("TST", _D), ("C", _D)),
    "chronom": _schema(
        ("row_label", _L), ("NPLV", _L), ("NOP", _S), ("VR_NACH", _TS), ("VR_KON", _TS), ("O2", _D)
    ),
    "produv": _schema(("NPLV", _L), ("SEC", _TS), ("RAS", _D), ("POL", _D)),
    "gas": _schema(
        ("NPLV", _L), ("Time", _TS), ("V", _D), ("T", _D), ("O2", _D), ("N2", _D), ("H2", _D),
        ("CO2", _D), ("CO", _D), ("AR", _D), ("T_furmy_1", _D), ("T_furmy_2", _D), ("O2_pressure", _D),
    ),
    "lom": _schema(("NPLV", _L), ("VDL", _I), ("NML", _S), ("VES", _D)),
    "sip": _schema(("NPLV", _L), ("VDSYP", _I), ("NMSYP", _S), ("VSSYP", _D), ("DAT_OTD", _TS)),
    "plavki": _schema(
        ("NPLV", _L), ("plavka_VR_NACH", _TS), ("plavka_VR_KON", _TS), ("plavka_NMZ", _S),
        ("plavka_NAPR_ZAD", _S), ("plavka_STFUT", _I), ("plavka_TIPE_FUR", _S), ("plavka_ST_FURM", _I),
        ("plavka_TIPE_GOL", _S), ("plavka_ST_GOL", _I),
    ),
    "chugun": _schema(
        ("NPLV", _L), ("VES", _D), ("T", _D), ("SI", _D), ("MN", _D), ("S", _D), ("P", _D), ("CR", _D),
        ("NI", _D), ("CU", _D), ("V", _D), ("TI", _D), ("DATA_ZAMERA", _TS),
    ),
}

TABLES = tuple(SCHEMAS)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Selects the declared columns of table ``name`` by name, cast to their declared types."""
    schema = SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise ValueError(f"table {name!r} lacks column {f.name!r}; it has {df.columns}")
        cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table by column name with declared types, keeping null-key rows."""
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(df, name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one table by column name with declared types, rejecting null heat numbers."""
    return read_raw(spark, root, name, fmt).where(F.col(KEY).isNotNull())


def read_csv_indexed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads a headered CSV whose first column is a row label of the export, not data."""
    df = spark.read.option("header", True).csv(path)
    return conform(df.drop(df.columns[0]), name).where(F.col(KEY).isNotNull())


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``df`` as headered CSV into a new folder ``path`` (an existing one is an error).
    ``single_file`` funnels all rows through one task and is meant only for small outputs such
    as a submission."""
    out = df.coalesce(1) if single_file else df
    # microsecond timestamps, which the default millisecond format would truncate
    writer = out.write.mode("errorifexists").option("header", True)
    writer = writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer.csv(path)


@dataclass
class HeatSources:
    """Lazily opened heat tables under one root folder (``{root}/{table}.parquet``)."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
