"""Loads the plant's CSV exports strictly: a value either fits its column's type or stops the load.

Columns are found by header name, in any order. Text keeps its blanks, quotes and line breaks; empty
text, and NaN in a column of numbers, are null. Every file becomes a typed Parquet table, with totals
per column to hold against the system that it came from.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatkit.functions.scalars import ntz, seconds_between
from heatkit.session import new_run_dir, state_path
from heatkit.sources.tables import SCHEMAS

#: Times are totalled in seconds since then.
TIME_ZERO = "2021-01-01 00:00:00"
#: Columns that hold a row's label in the export, under an empty header.
ROW_LABELS = {"chronom": "row_label"}


def export_tables() -> dict[str, str]:
    """The sixteen files of an export, by name, and the table that each belongs to."""
    split = [t for t in SCHEMAS if t not in ("heat_target", "heat_submission")]
    return {"target_train": "heat_target", "sample_submission": "heat_submission"} | {f"{t}_{s}": t for t in split for s in ("train", "test")}


def _typed(name: str, field: T.StructField, file: str) -> Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(field.dataType, T.StringType):
        return text.alias(field.name)
    known = F.when(F.lower(F.trim(text)) != "nan", text)
    value = known.try_cast(field.dataType)
    wrong = F.concat(F.lit(f"{file}.{field.name} is no {field.dataType.simpleString()}: "), known)
    return F.when(known.isNotNull() & value.isNull(), F.raise_error(wrong)).otherwise(value).alias(field.name)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One CSV file with a header (or a folder of such parts) with the declared columns and types of
    ``table``, but for row labels. Fails on a missing column, and while running on a value of another type."""
    form = dict(header=True, quote='"', escape='"', inferSchema=False)
    rows = spark.read.csv(path, multiLine=True, **form)
    texts = {f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)}
    if set(rows.columns) <= set(SCHEMAS[table].fieldNames()) - texts:
        # Only text can hold line breaks: without any, several tasks can share a file.
        rows = spark.read.csv(path, **form)
    fields = [f for f in SCHEMAS[table].fields if f.name != ROW_LABELS.get(table)]
    missing = [f.name for f in fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return rows.select(*[_typed(f.name, f, table) for f in fields])


def control_totals(rows: DataFrame, file: str) -> DataFrame:
    """Per column: rows, non-null and distinct values, and their sum; text counts by its length."""
    def number(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType):
            return F.length(field.name)
        return seconds_between(field.name, ntz(TIME_ZERO)) if isinstance(field.dataType, T.TimestampNTZType) else F.col(field.name)

    per_column = []
    for i, field in enumerate(rows.schema.fields):
        totals = [F.count(F.lit(1)), F.count(field.name), F.count_distinct(field.name), F.sum(number(field).cast("double"))]
        named = [c.alias(n) for c, n in zip(totals, ("n_rows", "n_values", "n_distinct", "total"))]
        per_column.append(F.struct(F.lit(file).alias("file_name"), F.lit(field.name).alias("column_name"), *named).alias(f"_{i}"))
    return rows.agg(*per_column).select(F.explode(F.array(*[f"_{i}" for i in range(len(per_column))])).alias("at")).select("at.*")


def load_exports(spark: SparkSession, paths: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Loads the files ``paths`` (export file name to path), writes one typed table for each into a new folder
    under ``out_dir`` (default: the shared state folder), and returns the totals of what was written."""
    target, tables = new_run_dir(out_dir or state_path(spark, "exports")), export_tables()
    found = None
    for file, path in paths.items():
        read_export(spark, path, tables[file]).write.parquet(f"{target}/{file}")
        totals = control_totals(spark.read.parquet(f"{target}/{file}"), file)
        found = totals if found is None else found.unionByName(totals)
    return found
