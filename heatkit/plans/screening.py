"""Screens model features: how complete they are, whether test heats drift away from train heats, and
how strongly each goes with the targets.

The wide table is turned into one row per heat and feature, and all features are ranked at once by range
sorts, so neither a feature nor the table has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import safe_div
from heatkit.operators.ordering import mean_ranks, positions
from heatkit.plans import steel
from heatkit.plans.common import KEY
from heatkit.session import materialize

#: Decimals that count: sums added up in another order may differ beyond them.
DECIMALS = 9


def _shares_apart(long: DataFrame) -> DataFrame:
    """Per feature: the largest difference between the shares of train and of test values up to any number."""
    counts = long.groupBy("feature", "value").agg(F.count_if("train").alias("a"), F.count_if(~F.col("train")).alias("b"))
    placed = positions(counts, ["feature"], ["value"])
    # A range's sums are added to those of the ranges before it.
    placed = materialize(placed.withColumn("range", F.floor(F.col("position") / 4096)))
    sums = placed.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        "feature", "range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("a", "b")],
    )
    upto = Window.partitionBy("feature", "range").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("feature", "range", *[F.sum(c).over(upto).alias(c) for c in ("a", "b")]).join(carried, ["feature", "range"])
    share = [(F.col(c) + F.col(f"{c}_before")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("a", "b")]
    return running.groupBy("feature").agg(F.max(F.abs(share[0] - share[1])).alias("drift"))


def _rank_correlations(long: DataFrame) -> DataFrame:
    """Per feature: the correlation of its ranks with each target's, over heats that have both."""
    labels = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("label")) for t in steel.TARGETS])).alias("of")
    pairs = long.where("train").select("feature", "value", labels).select("feature", "value", "of.*").where(F.col("label").isNotNull())
    groups = ["feature", "target"]
    ranked = mean_ranks(mean_ranks(pairs, groups, "value", "x"), groups, "label", "y")
    # not corr, which fails on a constant side
    corr = safe_div(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = ranked.groupBy(*groups).agg(corr.alias("corr"))
    return found.groupBy("feature").agg(*[F.max(F.when(F.col("target") == t, F.col("corr"))).alias(f"corr_{t.lower()}") for t in steel.TARGETS])


def screening_report(table: DataFrame) -> DataFrame:
    """One row per numeric feature of ``table`` (``split``, the targets and the features), all-null ones too:
    ``n_train`` and ``n_test`` values, ``drift``, and ``corr_tst`` and ``corr_c``. Equal values share their mean
    rank. ``drift`` is null where a side has no values, a correlation where either side is constant."""
    features = [c for c, kind in table.dtypes if kind != "string" and not kind.startswith("timestamp") and c not in (KEY, *steel.TARGETS)]
    train = F.col("split") == "train"
    # adding 0 turns a negative zero into zero
    values = F.array(*[F.struct(F.lit(f).alias("feature"), (F.round(F.col(f"`{f}`").cast("double"), DECIMALS) + 0.0).alias("value")) for f in features])
    every = materialize(table.select(train.alias("train"), *steel.TARGETS, F.explode(values).alias("at")).select("train", *steel.TARGETS, "at.*"))
    known = F.col("value").isNotNull()
    counts = every.groupBy("feature").agg(F.count_if(known & F.col("train")).alias("n_train"), F.count_if(known & ~F.col("train")).alias("n_test"))
    long = every.where(known)
    return counts.join(_shares_apart(long), "feature", "left").join(_rank_correlations(long), "feature", "left")


def feature_screening_report(spark: SparkSession, root: str) -> DataFrame:
    """Screens every column of the wide feature table."""
    from heatkit.plans.features import heat_feature_table

    return screening_report(heat_feature_table(spark, root))
