"""Per-key aggregates and category pivots.

Each helper builds a list of aggregate expressions so that a caller can put all the statistics
of one source into a single ``groupBy(key).agg(...)``: one shuffle per source, with partial
(map-side) aggregation, which also keeps a key that holds a large share of the rows from
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import safe_div

STAT_NAMES = ("SUM", "MEDIAN", "MEAN", "STD", "MIN", "MAX")


def zero_sum(col: Column | str) -> Column:
    """Sum of non-null values, 0 when a group has rows but every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def median_of_few(col: Column) -> Column:
    """Exact median of non-null values, from the sorted list of a group's values. For groups that fit a task's
    memory easily: there it takes a fraction of the time of ``F.median``, which counts every value in a map."""
    held = F.sort_array(F.collect_list(col.cast("double")))
    n = F.size(held)
    return F.lit(0.5) * F.get(held, F.floor((n - 1) / 2).cast("int")) + F.lit(0.5) * F.get(held, F.floor(n / 2).cast("int"))


def signal_stat_exprs(col: str, name: str) -> list[Column]:
    """Sum (0 for all-null), exact median, mean, sample std (null below two values), min and
    max of one signal, named ``{name}_{STAT}_{col}``."""
    c = F.col(col)
    return [
        zero_sum(c).alias(f"{name}_SUM_{col}"),
        median_of_few(c).alias(f"{name}_MEDIAN_{col}"),
        F.avg(c).alias(f"{name}_MEAN_{col}"),
        F.stddev_samp(c).alias(f"{name}_STD_{col}"),
        F.min(c).alias(f"{name}_MIN_{col}"),
        F.max(c).alias(f"{name}_MAX_{col}"),
    ]


def signal_stats(df: DataFrame, key: str, signals: Sequence[str], prefix: str) -> DataFrame:
    """One row per key with the six statistics of every signal, in one aggregation."""
    exprs = [e for s in signals for e in signal_stat_exprs(s, prefix)]
    return df.groupBy(key).agg(*exprs)


def category_weights(df: DataFrame, key: str, category: str, weight: str, how: str) -> DataFrame:
    """Per key and category: ``weight``, the ``mean`` or zero-filled ``sum`` of the rows'
    weights, and ``n_rows``."""
    if how == "mean":
        agg = F.avg(weight)
    elif how == "sum":
        agg = zero_sum(weight)
    else:
        raise ValueError(how)
    return df.groupBy(key, category).agg(agg.alias("weight"), F.count(F.lit(1)).alias("n_rows"))


def with_shares(per_cat: DataFrame, key: str) -> DataFrame:
    """Adds ``share``, each category's weight over the key's total (0 when the total is 0).
    The total is a window over the key on already-aggregated rows, a few per key."""
    total = F.sum("weight").over(Window.partitionBy(key))
    return per_cat.withColumn("share", F.coalesce(safe_div(F.col("weight"), total), F.lit(0.0)))


def composition_wide(
    per_cat: DataFrame,
    key: str,
    category: str,
    codes: Sequence[str | int],
    prefix: str,
    total_name: str,
) -> DataFrame:
    """Turns per-category rows (one per key and category) into one row per key:
    ``{total_name}`` over all categories, listed or not, and for each listed code
    ``{prefix}{code}`` and ``{prefix}{code}_REL`` (its share of the total), both 0 for a key
    without that code and shares 0 for a zero total.

    Written as conditional sums in a single aggregation rather than ``pivot``: the output schema
    is fixed by ``codes``, and no extra pass collects distinct values."""
    aggs = [F.sum("weight").alias(total_name)]
    for v in codes:
        hit = F.col(category) == F.lit(v)
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("weight"))), F.lit(0.0)).alias(f"{prefix}{v}"))
    out = per_cat.groupBy(key).agg(*aggs)
    shares = [
        F.coalesce(safe_div(F.col(f"{prefix}{v}"), F.col(total_name)), F.lit(0.0)).alias(f"{prefix}{v}_REL")
        for v in codes
    ]
    return out.select(key, total_name, *[f"{prefix}{v}" for v in codes], *shares)
