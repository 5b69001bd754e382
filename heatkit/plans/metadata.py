"""Jobs on heat metadata (``plavki``) and hot iron (``chugun``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import recode_binary, recode_contains, recode_exact, seconds_between
from heatkit.operators.joins import attach_codes
from heatkit.plans import steel
from heatkit.plans.common import KEY, blow_intervals, on_spine
from heatkit.sources.tables import SCHEMAS, HeatSources

METADATA_COLUMNS = [
    "plavka_NAPR_ZAD",
    "plavka_STFUT",
    "plavka_TIPE_FUR",
    "plavka_ST_FURM",
    "plavka_TIPE_GOL",
    "plavka_ST_GOL",
    "plavka_NMZ",
]
IRON_COLUMNS = steel.IRON_VALUES + ["CHUGUN_SINCE_ZAME_SECONDS"]

# ---------------------------------------------------------------- builders on DataFrames


def earliest_metadata(plavki: DataFrame) -> DataFrame:
    """One raw metadata row per heat: the one with the earliest start. ``min_by`` in a
    ``groupBy`` aggregates partially before the shuffle, so repeated heats cost nothing extra.
    Ties on the start keep the row whose remaining columns sort first."""
    cols = [c for c in SCHEMAS["plavki"].fieldNames() if c != KEY]
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col("plavka_VR_NACH"), packed)
    return plavki.groupBy(KEY).agg(F.min_by(packed, order).alias("_r")).select(
        KEY, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def grade_vocabulary_of(meta: DataFrame, train_keys: DataFrame) -> DataFrame:
    """Distinct non-null grades of train heats' metadata rows: 0-based code in code-point order
    and heat count. The sort runs over distinct grades only."""
    counts = (
        meta.join(train_keys, KEY, "left_semi")
        .where(F.col("plavka_NMZ").isNotNull())
        .groupBy("plavka_NMZ")
        .agg(F.count(F.lit(1)).alias("n_heats"))
    )
    w = Window.orderBy("plavka_NMZ")
    return counts.select("plavka_NMZ", (F.row_number().over(w) - 1).cast("int").alias("code"), "n_heats")


def coded_metadata(meta: DataFrame, vocab: DataFrame) -> DataFrame:
    """Metadata with casting route, lance type, lance head and grade turned into codes."""
    joined = attach_codes(meta, vocab.select("plavka_NMZ", "code"), "plavka_NMZ")
    return joined.select(
        KEY,
        recode_exact("plavka_NAPR_ZAD", steel.CASTING_ROUTE_CODES).alias("plavka_NAPR_ZAD"),
        "plavka_STFUT",
        recode_binary("plavka_TIPE_FUR", steel.LANCE_TYPE_CYLINDRICAL, 1, 2).alias("plavka_TIPE_FUR"),
        "plavka_ST_FURM",
        recode_contains("plavka_TIPE_GOL", steel.LANCE_HEAD_CODES, 0).alias("plavka_TIPE_GOL"),
        "plavka_ST_GOL",
        F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("plavka_NMZ"),
    )


def metadata_block(plavki: DataFrame, train_keys: DataFrame, grade_vocab: DataFrame | None = None) -> DataFrame:
    """Coded metadata per heat; ``grade_vocab`` defaults to the vocabulary of ``plavki``."""
    meta = earliest_metadata(plavki)
    return coded_metadata(meta, grade_vocab if grade_vocab is not None else grade_vocabulary_of(meta, train_keys))


def iron_block(chugun: DataFrame, first_secs: DataFrame) -> DataFrame:
    """Hot-iron values and the absolute seconds between measurement and the first blow second."""
    rows = chugun.join(first_secs, KEY, "left")
    return rows.select(
        KEY,
        *steel.IRON_VALUES,
        F.abs(seconds_between("DATA_ZAMERA", "_first_sec")).alias("CHUGUN_SINCE_ZAME_SECONDS"),
    )


# ---------------------------------------------------------------- jobs


def heat_metadata_clean(spark: SparkSession, root: str) -> DataFrame:
    """One coded metadata row per heat of ``plavki``."""
    src = HeatSources(spark, root)
    return metadata_block(src.plavki, src.heat_target.select(KEY))


def grade_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Steel grades of train heats' deduplicated metadata with codes and heat counts."""
    src = HeatSources(spark, root)
    return grade_vocabulary_of(earliest_metadata(src.plavki), src.heat_target.select(KEY))


def iron_features(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: hot-iron values and seconds between measurement and first blow second."""
    from heatkit.plans.blow import first_grid_seconds

    src = HeatSources(spark, root)
    firsts = first_grid_seconds(src.produv, blow_intervals(src.chronom))
    return on_spine(src, iron_block(src.chugun, firsts))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it. Ties on the earliest start are resolved the
# same way as the job does, by the remaining columns.

_EARLIEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY NPLV ORDER BY plavka_VR_NACH, plavka_VR_KON, plavka_NMZ COLLATE "C",
    plavka_NAPR_ZAD COLLATE "C" NULLS FIRST, plavka_STFUT NULLS FIRST, plavka_TIPE_FUR COLLATE "C" NULLS FIRST,
    plavka_ST_FURM NULLS FIRST, plavka_TIPE_GOL COLLATE "C" NULLS FIRST, plavka_ST_GOL NULLS FIRST) AS rn
  FROM plavki
) WHERE rn = 1
"""

GRADE_VOCABULARY_SQL = f"""
SELECT plavka_NMZ, (row_number() OVER (ORDER BY plavka_NMZ COLLATE "C") - 1)::INT AS code, n_heats FROM (
  SELECT plavka_NMZ, count(*) AS n_heats FROM ({_EARLIEST_SQL})
  WHERE NPLV IN (SELECT NPLV FROM heat_target) AND plavka_NMZ IS NOT NULL GROUP BY plavka_NMZ
)
"""

HEAT_METADATA_CLEAN_SQL = f"""
SELECT m.NPLV,
  (CASE m.plavka_NAPR_ZAD WHEN 'МНЛС' THEN 1 WHEN 'МНЛЗ' THEN 2 WHEN 'Изл' THEN 3 END)::INT AS plavka_NAPR_ZAD,
  m.plavka_STFUT,
  (CASE WHEN m.plavka_TIPE_FUR = 'цилиндрическая' THEN 1 ELSE 2 END)::INT AS plavka_TIPE_FUR,
  m.plavka_ST_FURM,
  (CASE WHEN contains(m.plavka_TIPE_GOL, '5 сопловая') THEN 1 WHEN contains(m.plavka_TIPE_GOL, '4-сопл х54') THEN 2 ELSE 0 END)::INT AS plavka_TIPE_GOL,
  m.plavka_ST_GOL,
  coalesce(v.code, -1)::INT AS plavka_NMZ
FROM ({_EARLIEST_SQL}) m LEFT JOIN ({GRADE_VOCABULARY_SQL}) v ON v.plavka_NMZ = m.plavka_NMZ
"""

IRON_FEATURES_SQL = """
WITH b AS (SELECT NPLV, VR_NACH, VR_KON FROM chronom
           WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'),
f AS (SELECT p.NPLV, min(floor(epoch_us(p.SEC) / 1e6))::BIGINT AS f FROM produv p JOIN b ON b.NPLV = p.NPLV
      AND p.SEC >= b.VR_NACH AND p.SEC <= b.VR_KON GROUP BY p.NPLV),
sp AS (SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission)
SELECT sp.NPLV, c.VES, c.T, c.SI, c.MN, c.S, c.P, c.CR, c.NI, c.CU, c.V, c.TI,
  abs(epoch_us(c.DATA_ZAMERA) - f.f * 1000000) / 1e6 AS CHUGUN_SINCE_ZAME_SECONDS
FROM sp LEFT JOIN chugun c ON c.NPLV = sp.NPLV LEFT JOIN f ON f.NPLV = sp.NPLV
"""
