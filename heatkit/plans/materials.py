"""Jobs on charged materials: scrap (``lom``) and additives (``sip``), their per-type weights and
shares, and the iron mass balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.functions.scalars import prefix_code, safe_div
from heatkit.operators.aggregates import category_weights, composition_wide, with_shares
from heatkit.operators.joins import clip_to_cutoff
from heatkit.plans import steel
from heatkit.plans.common import KEY, blow_intervals, on_spine
from heatkit.sources.tables import HeatSources

SCRAP_COLUMNS = ["VDL_SUM"] + [f"VDL_{c}" for c in steel.SCRAP_CODES] + [f"VDL_{c}_REL" for c in steel.SCRAP_CODES]
ADDITIVE_NAMES = [f"VDSYP_{c}" for c in steel.ADDITIVE_CODES]
ADDITIVE_COLUMNS = ["VDSYP_SUM"] + ADDITIVE_NAMES + [f"{c}_REL" for c in ADDITIVE_NAMES]
MASS_COLUMNS = [
    "VES_CHUGUN_REL_LOM",
    "VES_CHUGUN_REL_SIP",
    "VES_CHUGUN_SUM_LOM",
    "VES_CHUGUN_SUM_SIP",
    "VES_CHUGUN_SUM_SIP_LOM",
]

# ---------------------------------------------------------------- builders on DataFrames


def scrap_by_type(lom: DataFrame) -> DataFrame:
    """Per heat and scrap code: mean weight of its rows (a type listed twice counts once at its
    average) and row count."""
    return category_weights(lom, KEY, "VDL", "VES", how="mean")


def scrap_block(lom: DataFrame) -> DataFrame:
    return composition_wide(scrap_by_type(lom), KEY, "VDL", steel.SCRAP_CODES, "VDL_", "VDL_SUM")


def additions_until_end(sip: DataFrame, blow: DataFrame) -> DataFrame:
    """Additions made up to the blow end (before the blow included), codes prefixed."""
    cut = clip_to_cutoff(sip, blow, KEY, "DAT_OTD", "VR_KON", carry=["VR_KON"])
    return cut.select(KEY, prefix_code("VDSYP_", "VDSYP").alias("VDSYP"), "NMSYP", "VSSYP", "DAT_OTD", "VR_KON")


def additives_by_type(additions: DataFrame) -> DataFrame:
    """Per heat and prefixed additive code: summed non-null weight (0 if all null), row count."""
    return category_weights(additions, KEY, "VDSYP", "VSSYP", how="sum")


def additive_block(additions: DataFrame) -> DataFrame:
    return composition_wide(additives_by_type(additions), KEY, "VDSYP", ADDITIVE_NAMES, "", "VDSYP_SUM")


def mass_balance_columns() -> dict[str, Column]:
    """Iron weight ``VES`` over and plus the scrap and additive totals; null operands and zero
    divisors give null."""
    ves, lom, sip = F.col("VES"), F.col("VDL_SUM"), F.col("VDSYP_SUM")
    return {
        "VES_CHUGUN_REL_LOM": safe_div(ves, lom),
        "VES_CHUGUN_REL_SIP": safe_div(ves, sip),
        "VES_CHUGUN_SUM_LOM": ves + lom,
        "VES_CHUGUN_SUM_SIP": ves + sip,
        "VES_CHUGUN_SUM_SIP_LOM": ves + sip + lom,
    }


# ---------------------------------------------------------------- jobs


def scrap_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: weight of each of the ten listed scrap types, total over all types, and
    each listed type's share."""
    src = HeatSources(spark, root)
    return on_spine(src, scrap_block(src.lom))


def scrap_weights_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per heat and every scrap type it charged: weight, row count and share of the total."""
    src = HeatSources(spark, root)
    return with_shares(scrap_by_type(src.lom), KEY).select(KEY, "VDL", "weight", "n_rows", "share")


def additions_until_blow_end(spark: SparkSession, root: str) -> DataFrame:
    """Additive additions made up to the blow end, codes prefixed."""
    src = HeatSources(spark, root)
    return additions_until_end(src.sip, blow_intervals(src.chronom))


def additive_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: summed weight of each of nine additives up to the blow end, total over all
    additives, and each listed additive's share."""
    src = HeatSources(spark, root)
    return on_spine(src, additive_block(additions_until_end(src.sip, blow_intervals(src.chronom))))


def additive_weights_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per heat and every additive added up to the blow end: weight, row count and share."""
    src = HeatSources(spark, root)
    per = additives_by_type(additions_until_end(src.sip, blow_intervals(src.chronom)))
    return with_shares(per, KEY).select(KEY, "VDSYP", "weight", "n_rows", "share")


def mass_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: iron weight divided by, and added to, the scrap and additive totals."""
    src = HeatSources(spark, root)
    scrap = scrap_block(src.lom).select(KEY, "VDL_SUM")
    adds = additive_block(additions_until_end(src.sip, blow_intervals(src.chronom))).select(KEY, "VDSYP_SUM")
    rows = on_spine(src, src.chugun.select(KEY, "VES")).join(scrap, KEY, "left").join(adds, KEY, "left")
    return rows.select(KEY, *[c.alias(name) for name, c in mass_balance_columns().items()])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it.

_BLOW_SQL = """
SELECT NPLV, VR_NACH, VR_KON FROM chronom
WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'
"""
_SPINE_SQL = "SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission"

SCRAP_WEIGHTS_BY_TYPE_SQL = """
WITH w AS (SELECT NPLV, VDL, avg(VES) AS weight, count(*) AS n_rows FROM lom GROUP BY NPLV, VDL)
SELECT NPLV, VDL, weight, n_rows,
  coalesce(weight / NULLIF(sum(weight) OVER (PARTITION BY NPLV), 0), 0) AS share FROM w
"""

SCRAP_COMPOSITION_SQL = f"""
WITH w AS (SELECT NPLV, VDL, avg(VES) AS weight FROM lom GROUP BY NPLV, VDL),
p AS (
  SELECT NPLV, sum(weight) AS VDL_SUM,
    {', '.join(f'coalesce(sum(weight) FILTER (WHERE VDL = {c}), 0) AS VDL_{c}' for c in steel.SCRAP_CODES)}
  FROM w GROUP BY NPLV
)
SELECT s.NPLV, p.VDL_SUM, {', '.join(f'p.VDL_{c}' for c in steel.SCRAP_CODES)},
  {', '.join(f'CASE WHEN p.NPLV IS NULL THEN NULL ELSE coalesce(p.VDL_{c} / NULLIF(p.VDL_SUM, 0), 0) END AS VDL_{c}_REL' for c in steel.SCRAP_CODES)}
FROM ({_SPINE_SQL}) s LEFT JOIN p ON p.NPLV = s.NPLV
"""

ADDITIONS_UNTIL_BLOW_END_SQL = f"""
SELECT s.NPLV, 'VDSYP_' || s.VDSYP::VARCHAR AS VDSYP, s.NMSYP, s.VSSYP, s.DAT_OTD, b.VR_KON
FROM sip s JOIN ({_BLOW_SQL}) b ON b.NPLV = s.NPLV WHERE s.DAT_OTD <= b.VR_KON
"""

ADDITIVE_WEIGHTS_BY_TYPE_SQL = f"""
WITH w AS (SELECT NPLV, VDSYP, coalesce(sum(VSSYP), 0) AS weight, count(*) AS n_rows
           FROM ({ADDITIONS_UNTIL_BLOW_END_SQL}) GROUP BY NPLV, VDSYP)
SELECT NPLV, VDSYP, weight, n_rows,
  coalesce(weight / NULLIF(sum(weight) OVER (PARTITION BY NPLV), 0), 0) AS share FROM w
"""

ADDITIVE_COMPOSITION_SQL = f"""
WITH w AS (SELECT NPLV, VDSYP, coalesce(sum(VSSYP), 0) AS weight FROM ({ADDITIONS_UNTIL_BLOW_END_SQL}) GROUP BY NPLV, VDSYP),
p AS (
  SELECT NPLV, sum(weight) AS VDSYP_SUM,
    {', '.join(f"coalesce(sum(weight) FILTER (WHERE VDSYP = 'VDSYP_{c}'), 0) AS VDSYP_{c}" for c in steel.ADDITIVE_CODES)}
  FROM w GROUP BY NPLV
)
SELECT s.NPLV, p.VDSYP_SUM, {', '.join(f'p.VDSYP_{c}' for c in steel.ADDITIVE_CODES)},
  {', '.join(f'CASE WHEN p.NPLV IS NULL THEN NULL ELSE coalesce(p.VDSYP_{c} / NULLIF(p.VDSYP_SUM, 0), 0) END AS VDSYP_{c}_REL' for c in steel.ADDITIVE_CODES)}
FROM ({_SPINE_SQL}) s LEFT JOIN p ON p.NPLV = s.NPLV
"""

MASS_BALANCE_SQL = f"""
WITH l AS (SELECT NPLV, VDL_SUM FROM ({SCRAP_COMPOSITION_SQL})),
a AS (SELECT NPLV, VDSYP_SUM FROM ({ADDITIVE_COMPOSITION_SQL}))
SELECT s.NPLV, c.VES / NULLIF(l.VDL_SUM, 0) AS VES_CHUGUN_REL_LOM, c.VES / NULLIF(a.VDSYP_SUM, 0) AS VES_CHUGUN_REL_SIP,
  c.VES + l.VDL_SUM AS VES_CHUGUN_SUM_LOM, c.VES + a.VDSYP_SUM AS VES_CHUGUN_SUM_SIP,
  c.VES + a.VDSYP_SUM + l.VDL_SUM AS VES_CHUGUN_SUM_SIP_LOM
FROM ({_SPINE_SQL}) s LEFT JOIN chugun c ON c.NPLV = s.NPLV LEFT JOIN l ON l.NPLV = s.NPLV LEFT JOIN a ON a.NPLV = s.NPLV
"""
