"""Similar-heat jobs: for each heat after a warm-up, the ten nearest earlier train heats and the
medians of their labels, by hot-iron measurements or by the full feature row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.functions.scalars import safe_div
from heatkit.operators.neighbours import approx_prior_neighbours, median_of_neighbours, prior_neighbours
from heatkit.operators.pruned_neighbours import pruned_prior_neighbours
from heatkit.plans import steel
from heatkit.plans.common import KEY, spine
from heatkit.plans.quality import stacked_ordinals
from heatkit.session import materialize
from heatkit.sources.tables import HeatSources

# ---------------------------------------------------------------- builders on DataFrames


def neighbour_rows(src: HeatSources, features: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Stacked heats with ordinal, candidate flag (train heats), labels and feature columns;
    ``features`` holds one row per heat (heats without one get null features)."""
    ords = stacked_ordinals(src)
    labels = spine(src).select(KEY, "TST", "C")
    extra = [c for c in feature_cols if c != KEY]
    rows = ords.join(labels, KEY, "inner").join(features.select(KEY, *extra), KEY, "left")
    return rows.withColumn("_is_candidate", F.col("split") == F.lit("train")).withColumn(
        "_key_feature", F.col(KEY).cast("double")
    )


def iron_rows(src: HeatSources) -> DataFrame:
    return neighbour_rows(src, src.chugun, steel.IRON_NEIGHBOUR_FEATURES)


def _feature_list(cols: list[str]) -> list[str]:
    # the heat number takes part in the distance as a plain numeric feature
    return ["_key_feature" if c == KEY else c for c in cols]


def top_neighbours(
    rows: DataFrame,
    feature_cols: list[str],
    lookback: int | None = None,
    warm_up: int = steel.WARM_UP,
    search: str = "exact",
) -> DataFrame:
    """The ten nearest earlier train heats of each heat past the warm-up. ``search`` is
    'exact' (all earlier train heats, or the ``lookback`` latest of them) or 'approx' (heats
    near the query along random projections, exact for queries that find too few)."""
    common = dict(
        key=KEY,
        ordinal="ordinal",
        is_candidate="_is_candidate",
        features=_feature_list(feature_cols),
        carry=["TST", "C"],
        k=steel.NEIGHBOURS,
        warm_up=warm_up,
    )
    if search == "approx":
        return approx_prior_neighbours(rows, **common)
    if search != "exact":
        raise ValueError(f"unknown search {search!r}")
    return prior_neighbours(rows, lookback=lookback, **common)


def similar_labels(src: HeatSources, neighbours: DataFrame) -> DataFrame:
    """One row per spine heat with the neighbour medians; warm-up heats get nulls."""
    med = median_of_neighbours(neighbours, KEY, steel.TARGETS)
    return spine(src).select(KEY).join(med, KEY, "left")


def hit_rate_of(pairs: DataFrame, pred_t: str, pred_c: str) -> DataFrame:
    """Tolerance hit rate: ``|pred - label|`` strictly below 20 for TST and 0.02 for C; a null on
    either side is a miss that still counts in the denominator."""
    hit_t = F.coalesce(F.abs(F.col(pred_t) - F.col("TST")) < F.lit(steel.TOLERANCE["TST"]), F.lit(False))
    hit_c = F.coalesce(F.abs(F.col(pred_c) - F.col("C")) < F.lit(steel.TOLERANCE["C"]), F.lit(False))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_heats"),
        F.count(F.when(hit_t, 1)).alias("_ht"),
        F.count(F.when(hit_c, 1)).alias("_hc"),
    )
    return agg.select(
        "n_heats",
        safe_div("_ht", "n_heats").alias("hit_rate_tst"),
        safe_div("_hc", "n_heats").alias("hit_rate_c"),
        safe_div(F.col("_ht") + F.col("_hc"), F.col("n_heats") * 2).alias("hit_rate"),
    )


# ---------------------------------------------------------------- jobs


def similar_heats_by_iron(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat after the 250-heat warm-up: median labels of the ten nearest earlier
    train heats by hot-iron measurements."""
    src = HeatSources(spark, root)
    return similar_labels(src, top_neighbours(iron_rows(src), steel.IRON_NEIGHBOUR_FEATURES))


def neighbour_candidates_top10(spark: SparkSession, root: str) -> DataFrame:
    """Per heat after the warm-up: its ten nearest earlier train heats with rank and distance."""
    src = HeatSources(spark, root)
    nb = top_neighbours(iron_rows(src), steel.IRON_NEIGHBOUR_FEATURES)
    return nb.select(KEY, "rank", F.col("neighbour_NPLV").alias("neighbour_nplv"), "distance")


def similar_heats_lookback(spark: SparkSession, root: str, lookback: int = 500) -> DataFrame:
    """As the iron search, but each query looks only at the 500 latest earlier train heats:
    linear in the number of heats instead of quadratic."""
    src = HeatSources(spark, root)
    return similar_labels(src, top_neighbours(iron_rows(src), steel.IRON_NEIGHBOUR_FEATURES, lookback=lookback))


def approx_similar_heats(spark: SparkSession, root: str, n_projections: int = 4, bucket_size: int = 128) -> DataFrame:
    """As the iron search (same ordinals, features, distance, warm-up, tie rule and medians),
    but each query scores only the earlier train heats near it along a few random projections
    of the log-scaled features: linear in the number of heats instead of quadratic. Queries
    that find fewer than ten candidates that way get the exact answer."""
    src = HeatSources(spark, root)
    rows = iron_rows(src)
    nb = approx_prior_neighbours(
        rows,
        key=KEY,
        ordinal="ordinal",
        is_candidate="_is_candidate",
        features=_feature_list(steel.IRON_NEIGHBOUR_FEATURES),
        carry=["TST", "C"],
        k=steel.NEIGHBOURS,
        warm_up=steel.WARM_UP,
        n_projections=n_projections,
        bucket_size=bucket_size,
    )
    return similar_labels(src, nb)


def full_row_labels(src: HeatSources, table: DataFrame, warm_up: int = steel.WARM_UP) -> DataFrame:
    """Per spine heat: median labels of its ten nearest earlier train heats over every numeric column of
    the feature table ``table`` but the labels. Heats before the warm-up get nulls, as does a label that
    one of the ten lacks."""
    features = [c for c, kind in table.dtypes if kind != "string" and not kind.startswith("timestamp") and c not in (KEY, *steel.TARGETS)]
    rows = materialize(neighbour_rows(src, table, features))
    near = pruned_prior_neighbours(rows, "ordinal", "_is_candidate", _feature_list([KEY, *features]), k=steel.NEIGHBOURS, warm_up=warm_up)
    labels = rows.select(F.col("ordinal").alias("near"), *[F.col(t).alias(f"neighbour_{t}") for t in steel.TARGETS])
    return similar_labels(src, near.join(labels, "near").join(rows.select(KEY, "ordinal"), "ordinal"))


def similar_heat_labels_full_row(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat after the warm-up: median labels of the ten nearest earlier train heats over the
    full feature row, the heat number and all codes included as numbers."""
    from heatkit.plans.features import heat_feature_table

    return full_row_labels(HeatSources(spark, root), heat_feature_table(spark, root))


def neighbour_baseline_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """The iron-neighbour medians scored as predictions of train heats past the warm-up."""
    src = HeatSources(spark, root)
    sim = similar_labels(src, top_neighbours(iron_rows(src), steel.IRON_NEIGHBOUR_FEATURES))
    pairs = src.heat_target.select(KEY, "TST", "C").join(sim, KEY, "inner").where(F.col("TST_SIMILAR").isNotNull())
    return hit_rate_of(pairs, "TST_SIMILAR", "C_SIMILAR")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it. Distances are rounded before ranking, as the
# job does, so float noise cannot reorder near ties.


def _term(f: str) -> str:
    c, q = f"c.{f}", f"q.{f}"
    return (
        f"(CASE WHEN {c} IS NULL OR {q} IS NULL THEN 0.0 WHEN {c} = 0 THEN "
        f"(CASE WHEN abs({c} - {q}) = 0 THEN 0.0 ELSE 'inf'::DOUBLE END) ELSE abs({c} - {q}) / {c} END)"
    )


_IRON_ROWS_SQL = """
SELECT s.NPLV, s.split, s.ordinal, s.TST, s.C, s.NPLV::DOUBLE AS F_NPLV, i.VES AS F_VES, i.T AS F_T, i.SI AS F_SI,
  i.MN AS F_MN, i.S AS F_S, i.P AS F_P
FROM (
  SELECT NPLV, split, TST, C, row_number() OVER (ORDER BY r, NPLV) - 1 AS ordinal FROM (
    SELECT NPLV, 'train' AS split, 0 AS r, TST, C FROM heat_target
    UNION ALL SELECT NPLV, 'test', 1, NULL::DOUBLE, NULL::DOUBLE FROM heat_submission)
) s LEFT JOIN chugun i ON i.NPLV = s.NPLV
"""

_DIST_SQL = " + ".join(_term(f"F_{f}") for f in steel.IRON_NEIGHBOUR_FEATURES)


def _top10_sql(lookback: int | None) -> str:
    window = "" if lookback is None else f" AND c.ordinal >= least(q.ordinal, (SELECT count(*) FROM heat_target)) - {lookback}"
    return f"""
WITH r AS ({_IRON_ROWS_SQL}),
p AS (
  SELECT q.NPLV, c.NPLV AS neighbour_nplv, c.ordinal AS c_ord, c.TST, c.C, {_DIST_SQL} AS distance
  FROM r q JOIN r c ON c.split = 'train' AND c.ordinal < q.ordinal{window}
  WHERE q.ordinal >= {steel.WARM_UP}
)
SELECT * FROM (
  SELECT NPLV, row_number() OVER (PARTITION BY NPLV ORDER BY round(distance, 12), c_ord)::INT AS rank,
    neighbour_nplv, distance, TST, C FROM p
) WHERE rank <= {steel.NEIGHBOURS}
"""


NEIGHBOUR_CANDIDATES_TOP10_SQL = f"SELECT NPLV, rank, neighbour_nplv, distance FROM ({_top10_sql(None)})"


def _similar_sql(lookback: int | None) -> str:
    return f"""
SELECT s.NPLV, m.TST_SIMILAR, m.C_SIMILAR FROM (SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission) s
LEFT JOIN (
  SELECT NPLV, median(TST) AS TST_SIMILAR, CASE WHEN count(C) = count(*) THEN median(C) END AS C_SIMILAR
  FROM ({_top10_sql(lookback)}) GROUP BY NPLV
) m ON m.NPLV = s.NPLV
"""


SIMILAR_HEATS_BY_IRON_SQL = _similar_sql(None)
SIMILAR_HEATS_LOOKBACK_SQL = _similar_sql(500)

NEIGHBOUR_BASELINE_HIT_RATE_SQL = f"""
WITH p AS (SELECT t.TST, t.C, s.TST_SIMILAR, s.C_SIMILAR FROM heat_target t JOIN ({SIMILAR_HEATS_BY_IRON_SQL}) s
           ON s.NPLV = t.NPLV WHERE s.TST_SIMILAR IS NOT NULL),
h AS (SELECT count(*) AS n_heats, count(*) FILTER (WHERE abs(TST_SIMILAR - TST) < 20) AS ht,
        count(*) FILTER (WHERE abs(C_SIMILAR - C) < 0.02) AS hc FROM p)
SELECT n_heats, ht / NULLIF(n_heats, 0) AS hit_rate_tst, hc / NULLIF(n_heats, 0) AS hit_rate_c,
  (ht + hc) / NULLIF(2 * n_heats, 0) AS hit_rate FROM h
"""
