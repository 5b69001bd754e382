"""Data checks. Each returns a DataFrame of violations; ``require_empty`` turns one into an error.

Checks are lazy like any other DataFrame. ``fail_on_repeats`` embeds a uniqueness check into a
plan instead, so it fires while the rows are produced and costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when a strict check finds violations."""


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with their row count ``n_rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def shared_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct key values present in both tables."""
    return a.select(key).intersect(b.select(key))


def values_not_in(test: DataFrame, train: DataFrame, col: str) -> DataFrame:
    """Values of ``test[col]`` (null excluded) that ``train[col]`` never has, with row counts."""
    vocab = train.select(col).where(F.col(col).isNotNull()).distinct()
    return (
        test.where(F.col(col).isNotNull())
        .join(vocab, col, "left_anti")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def require_empty(violations: DataFrame, what: str) -> None:
    """Raises ``DataCheckError`` with a few examples if ``violations`` has rows."""
    sample = violations.limit(5).collect()
    if sample:
        raise DataCheckError(f"{what}: {[r.asDict() for r in sample]}")


def require_equal_counts(found: DataFrame, expected: DataFrame, what: str) -> None:
    """Raises ``DataCheckError`` if the tables differ in their number of rows."""
    n, wanted = found.count(), expected.count()
    if n != wanted:
        raise DataCheckError(f"{what}: {n} rows, expected {wanted}")


def fail_if(condition: Column, message: str) -> Column:
    """A predicate for ``where`` that keeps every row and raises once ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).isNull()


def fail_on_repeats(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Passes ``df`` through and raises while running if a key value occurs twice.

    The count runs as a window over the key, so it reuses the partitioning that the following
    join or aggregation on the same key needs."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(w))
    return counted.where(fail_if(F.col("_key_rows") > 1, f"{what}: key {list(keys)} repeats")).drop(
        "_key_rows"
    )
