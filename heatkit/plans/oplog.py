"""Jobs on the operation log (``chronom``): cleaning and quarantine, the operation vocabulary,
pre-blow statistics, operation counts up to the blow, and heats without a blow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import in_calendar_year, safe_div, seconds_between
from heatkit.operators.aggregates import zero_sum
from heatkit.operators.joins import attach_blocks
from heatkit.operators.ordering import medians
from heatkit.plans import steel
from heatkit.plans.common import (
    KEY,
    blow_intervals,
    cleaned_log,
    dated_log,
    misdated_log,
    on_spine,
    operation_vocabulary_of,
    spine,
)
from heatkit.session import materialize, new_run_dir, state_path
from heatkit.sources.tables import HeatSources

PRE_BLOW_COLUMNS = [
    "HAS_DODUVKA_T",
    "HAS_DODUVKA_C",
    "PLAVKI_O2",
    "OPERATIONS_COUNT_TO_PRODUV",
    "TIME_FROM_PLAVKI_TO_PRODUV",
    "TIME_FROM_START_TO_PRODUV",
]

# ---------------------------------------------------------------- builders on DataFrames


def blow_anchor(log: DataFrame) -> DataFrame:
    """Per heat with a blow row: ``_anchor``, its earliest blow start."""
    return log.where(F.col("NOP") == F.lit(steel.BLOW)).groupBy(KEY).agg(F.min("VR_NACH").alias("_anchor"))


def with_anchor(log: DataFrame) -> DataFrame:
    """Adds ``_anchor``, the heat's earliest blow start (null without a blow). The anchor is
    aggregated to one row per heat and joined back, so a heat holding a large share of the log
    is split by the join's skew handling instead of being buffered whole by a window."""
    return log.join(blow_anchor(log), KEY, "left")


def pre_blow_block(log: DataFrame) -> DataFrame:
    """Per heat of the dated log: re-blow flags (1 or null), oxygen and operation count strictly
    before the blow start (0 without a blow), and signed seconds to the blow start from the
    first scrap charge and from the first operation."""
    rows = with_anchor(log)
    before = F.col("VR_NACH") < F.col("_anchor")
    agg = rows.groupBy(KEY).agg(
        F.max(F.when(F.col("NOP") == F.lit(steel.REBLOW_T), F.lit(1))).cast("int").alias("HAS_DODUVKA_T"),
        F.max(F.when(F.col("NOP") == F.lit(steel.REBLOW_C), F.lit(1))).cast("int").alias("HAS_DODUVKA_C"),
        zero_sum(F.when(before, F.col("O2"))).alias("PLAVKI_O2"),
        F.count(F.when(before, 1)).alias("OPERATIONS_COUNT_TO_PRODUV"),
        F.min("_anchor").alias("_anchor"),
        F.min(F.when(F.col("NOP") == F.lit(steel.SCRAP_CHARGE), F.col("VR_NACH"))).alias("_scrap"),
        F.min("VR_NACH").alias("_start"),
    )
    return agg.select(
        KEY,
        "HAS_DODUVKA_T",
        "HAS_DODUVKA_C",
        "PLAVKI_O2",
        "OPERATIONS_COUNT_TO_PRODUV",
        seconds_between("_anchor", "_scrap").alias("TIME_FROM_PLAVKI_TO_PRODUV"),
        seconds_between("_anchor", "_start").alias("TIME_FROM_START_TO_PRODUV"),
    )


def operation_counts(coded_log: DataFrame) -> DataFrame:
    """Per heat with a blow and operation code: rows that started at or before the blow start
    (the blow itself included)."""
    rows = with_anchor(coded_log).where(F.col("VR_NACH") <= F.col("_anchor"))
    return rows.groupBy(KEY, "NOP_le").agg(F.count(F.lit(1)).alias("n_ops"))


def operation_counts_wide(coded_log: DataFrame, codes: list[int]) -> DataFrame:
    """One column ``{code}_CHRONO_NOP`` per vocabulary code, 0 for absent pairs, for each heat
    with a blow; a heat without one gets no row (null after the spine join). A single
    conditional aggregation, so the columns are fixed by ``codes``."""
    rows = with_anchor(coded_log).where(F.col("VR_NACH") <= F.col("_anchor"))
    aggs = [F.count(F.when(F.col("NOP_le") == F.lit(c), 1)).cast("double").alias(f"{c}_CHRONO_NOP") for c in codes]
    return rows.groupBy(KEY).agg(*aggs)


# ---------------------------------------------------------------- jobs


def clean_operation_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dated operation-log rows without the row label, names coded by the train vocabulary.

    Writes the misdated rows (``quarantine``) and the cleaned log (``cleaned``) as Parquet into a
    new folder under ``out_dir`` (default: the shared state folder) and returns the written
    cleaned log, so later jobs can read it instead of recleaning."""
    src = HeatSources(spark, root)
    target = new_run_dir(out_dir or state_path(spark, "operation_log"))
    misdated_log(src.chronom).write.mode("errorifexists").parquet(f"{target}/quarantine")
    cleaned_log(src.chronom, src.heat_target.select(KEY)).write.mode("errorifexists").parquet(f"{target}/cleaned")
    return spark.read.parquet(f"{target}/cleaned")


def misdated_operations(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined operation-log rows whose start does not fall in the plant year."""
    return misdated_log(HeatSources(spark, root).chronom)


def operation_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Operation names of train heats' dated rows with their codes and row counts."""
    src = HeatSources(spark, root)
    return operation_vocabulary_of(dated_log(src.chronom), src.heat_target.select(KEY))


def pre_blow_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: re-blow flags, oxygen and operations before the blow, and seconds to the
    blow from scrap charge and from the first operation."""
    src = HeatSources(spark, root)
    return on_spine(src, pre_blow_block(dated_log(src.chronom)))


def operation_counts_to_blow(spark: SparkSession, root: str) -> DataFrame:
    """Per heat and operation code: operations that started at or before the blow start."""
    src = HeatSources(spark, root)
    return operation_counts(cleaned_log(src.chronom, src.heat_target.select(KEY)))


def heats_without_blow(spark: SparkSession, root: str) -> DataFrame:
    """Spine heats without a dated blow row: 'misdated' if a blow row exists in another year,
    else 'no_blow_row'."""
    src = HeatSources(spark, root)
    blows = src.chronom.where(F.col("NOP") == F.lit(steel.BLOW))
    per_heat = blows.groupBy(KEY).agg(
        F.max(F.coalesce(in_calendar_year("VR_NACH", steel.YEAR), F.lit(False))).alias("_dated")
    )
    rows = spine(src).select(KEY, "split").join(per_heat, KEY, "left")
    return rows.where(~F.coalesce(F.col("_dated"), F.lit(False))).select(
        KEY, "split", F.when(F.col("_dated").isNull(), F.lit("no_blow_row")).otherwise(F.lit("misdated")).alias("reason")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it.

_DATED_SQL = "SELECT * FROM chronom WHERE VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'"
_SPINE_SQL = "SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission"

MISDATED_OPERATIONS_SQL = """
SELECT * FROM chronom WHERE NOT (VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01')
"""

OPERATION_VOCABULARY_SQL = f"""
SELECT NOP, (row_number() OVER (ORDER BY NOP COLLATE "C") - 1)::INT AS NOP_le, n_rows FROM (
  SELECT NOP, count(*) AS n_rows FROM ({_DATED_SQL}) WHERE NPLV IN (SELECT NPLV FROM heat_target) GROUP BY NOP
)
"""

CLEAN_OPERATION_LOG_SQL = f"""
SELECT d.NPLV, d.NOP, d.VR_NACH, d.VR_KON, d.O2, coalesce(v.NOP_le, -1)::INT AS NOP_le
FROM ({_DATED_SQL}) d LEFT JOIN ({OPERATION_VOCABULARY_SQL}) v ON v.NOP = d.NOP
"""

PRE_BLOW_LOG_STATS_SQL = f"""
WITH a AS (SELECT *, min(CASE WHEN NOP = 'Продувка' THEN VR_NACH END) OVER (PARTITION BY NPLV) AS anchor FROM ({_DATED_SQL})),
g AS (
  SELECT NPLV,
    max(CASE WHEN NOP = 'Додувка на t' THEN 1 END)::INT AS HAS_DODUVKA_T,
    max(CASE WHEN NOP = 'Додувка на C' THEN 1 END)::INT AS HAS_DODUVKA_C,
    coalesce(sum(O2) FILTER (WHERE VR_NACH < anchor), 0) AS PLAVKI_O2,
    count(*) FILTER (WHERE VR_NACH < anchor) AS OPERATIONS_COUNT_TO_PRODUV,
    (epoch_us(min(anchor)) - epoch_us(min(VR_NACH) FILTER (WHERE NOP = 'Завалка лома'))) / 1e6 AS TIME_FROM_PLAVKI_TO_PRODUV,
    (epoch_us(min(anchor)) - epoch_us(min(VR_NACH))) / 1e6 AS TIME_FROM_START_TO_PRODUV
  FROM a GROUP BY NPLV
)
SELECT s.NPLV, g.HAS_DODUVKA_T, g.HAS_DODUVKA_C, g.PLAVKI_O2, g.OPERATIONS_COUNT_TO_PRODUV,
  g.TIME_FROM_PLAVKI_TO_PRODUV, g.TIME_FROM_START_TO_PRODUV
FROM ({_SPINE_SQL}) s LEFT JOIN g ON g.NPLV = s.NPLV
"""

OPERATION_COUNTS_TO_BLOW_SQL = f"""
WITH a AS (SELECT *, min(CASE WHEN NOP = 'Продувка' THEN VR_NACH END) OVER (PARTITION BY NPLV) AS anchor
           FROM ({CLEAN_OPERATION_LOG_SQL}))
SELECT NPLV, NOP_le, count(*) AS n_ops FROM a WHERE VR_NACH <= anchor GROUP BY NPLV, NOP_le
"""

HEATS_WITHOUT_BLOW_SQL = """
WITH sp AS (SELECT NPLV, 'train' AS split FROM heat_target UNION ALL SELECT NPLV, 'test' FROM heat_submission),
b AS (SELECT NPLV, bool_or(VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01') AS dated
      FROM chronom WHERE NOP = 'Продувка' GROUP BY NPLV)
SELECT sp.NPLV, sp.split, CASE WHEN b.NPLV IS NULL THEN 'no_blow_row' ELSE 'misdated' END AS reason
FROM sp LEFT JOIN b ON b.NPLV = sp.NPLV WHERE coalesce(b.dated, false) = false
"""


def operation_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per heat and operation name of the dated log: ``n_ops``, the rows; ``total_seconds``,
    the summed length of rows with an end time (null if none has one); and
    ``first_start_to_blow_seconds``, the blow start minus the operation's first start (null for a
    heat without a blow; negative for operations first started after it). Shows where a heat's
    time went around the blow."""
    log = with_anchor(dated_log(HeatSources(spark, root).chronom))
    return log.groupBy(KEY, "NOP").agg(
        F.count(F.lit(1)).alias("n_ops"),
        F.sum(seconds_between("VR_KON", "VR_NACH")).alias("total_seconds"),
        seconds_between(F.min("_anchor"), F.min("VR_NACH")).alias("first_start_to_blow_seconds"),
    )


OPERATION_DURATIONS_SQL = f"""
WITH d AS ({_DATED_SQL}),
a AS (SELECT NPLV, min(VR_NACH) AS anchor FROM d WHERE NOP = 'Продувка' GROUP BY NPLV)
SELECT d.NPLV, d.NOP, count(*) AS n_ops, sum((epoch_us(d.VR_KON) - epoch_us(d.VR_NACH)) / 1e6) AS total_seconds,
  (epoch_us(min(a.anchor)) - epoch_us(min(d.VR_NACH))) / 1e6 AS first_start_to_blow_seconds
FROM d LEFT JOIN a ON a.NPLV = d.NPLV GROUP BY d.NPLV, d.NOP
"""


def operation_flow_graph(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of operation names that follow each other within a heat: how often, in how many heats, and
    the median and total seconds from the end of one to the start of the next (negative if they
    overlap, null if no end is logged). An operation entered twice counts once."""
    log = dated_log(HeatSources(spark, root).chronom).select(KEY, "NOP", "VR_NACH", "VR_KON", "O2").distinct()
    heat = Window.partitionBy(KEY).orderBy("VR_NACH", "NOP", F.col("VR_KON").asc_nulls_first(), F.col("O2").asc_nulls_first())
    following = F.lead(F.struct("NOP", "VR_NACH")).over(heat)
    steps = log.withColumn("next", following).where(F.col("next").isNotNull())
    names = ["from_nop", "to_nop"]
    steps = materialize(steps.select(KEY, F.col("NOP").alias("from_nop"), F.col("next.NOP").alias("to_nop"), seconds_between("next.VR_NACH", "VR_KON").alias("wait")))
    # heats are counted per pair before they are summed, as one pair may hold much of the log
    per_heat = steps.groupBy(*names, KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("wait").alias("wait"))
    pairs = per_heat.groupBy(*names).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_heats"), F.sum("wait").alias("total_wait"))
    return pairs.join(medians(steps, names, "wait", "median_wait"), names, "left").select(*names, "n", "n_heats", "median_wait", "total_wait")


OPERATION_FLOW_GRAPH_SQL = f"""
WITH d AS (SELECT DISTINCT NPLV, NOP, VR_NACH, VR_KON, O2 FROM ({_DATED_SQL})),
n AS (
  SELECT NPLV, NOP AS from_nop, lead(NOP) OVER w AS to_nop, (epoch_us(lead(VR_NACH) OVER w) - epoch_us(VR_KON)) / 1e6 AS wait
  FROM d WINDOW w AS (PARTITION BY NPLV ORDER BY VR_NACH, NOP COLLATE "C", VR_KON NULLS FIRST, O2 NULLS FIRST)
)
SELECT from_nop, to_nop, count(*) AS n, count(DISTINCT NPLV) AS n_heats, median(wait) AS median_wait, sum(wait) AS total_wait
FROM n WHERE to_nop IS NOT NULL GROUP BY from_nop, to_nop
"""


def reblow_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the blow and steel grade: heats, those blown again for temperature, for carbon and for
    either, oxygen per tonne of iron, and mean end temperature and carbon."""
    src = HeatSources(spark, root)
    # of metadata rows with the same earliest start, the grade that sorts first
    grade = src.plavki.groupBy(KEY).agg(F.min(F.struct("plavka_VR_NACH", "plavka_NMZ")).alias("_first")).select(KEY, F.col("_first.plavka_NMZ").alias("grade"))
    reblows = pre_blow_block(dated_log(src.chronom)).select(KEY, "HAS_DODUVKA_T", "HAS_DODUVKA_C")
    rows = blow_intervals(src.chronom).join(spine(src), KEY)
    rows = attach_blocks(rows, [grade, reblows, src.chugun.select(KEY, "VES")], KEY)
    both = F.col("O2").isNotNull() & F.col("VES").isNotNull()
    t, c = F.col("HAS_DODUVKA_T").isNotNull(), F.col("HAS_DODUVKA_C").isNotNull()
    return rows.groupBy(F.trunc("VR_NACH", "month").alias("month"), "grade").agg(
        F.count(F.lit(1)).alias("n_heats"),
        F.count_if(t).alias("n_reblow_t"),
        F.count_if(c).alias("n_reblow_c"),
        F.count_if(t | c).alias("n_reblow"),
        safe_div(F.sum(F.when(both, F.col("O2"))), F.sum(F.when(both, F.col("VES"))) / 1000).alias("o2_per_tonne"),
        F.avg("TST").alias("tst_mean"),
        F.avg("C").alias("c_mean"),
    )


REBLOW_REPORT_SQL = f"""
WITH b AS (SELECT * FROM ({_DATED_SQL}) WHERE NOP = 'Продувка'),
s AS (SELECT NPLV, TST, C FROM heat_target UNION ALL SELECT NPLV, NULL, NULL FROM heat_submission),
g AS (SELECT NPLV, plavka_NMZ, row_number() OVER (PARTITION BY NPLV ORDER BY plavka_VR_NACH, plavka_NMZ COLLATE "C") AS rn FROM plavki),
p AS (SELECT NPLV, HAS_DODUVKA_T = 1 AS t, HAS_DODUVKA_C = 1 AS c FROM ({PRE_BLOW_LOG_STATS_SQL}))
SELECT date_trunc('month', b.VR_NACH)::DATE AS month, g.plavka_NMZ AS grade, count(*) AS n_heats,
  count(*) FILTER (WHERE p.t) AS n_reblow_t, count(*) FILTER (WHERE p.c) AS n_reblow_c,
  count(*) FILTER (WHERE coalesce(p.t, false) OR coalesce(p.c, false)) AS n_reblow,
  sum(b.O2) FILTER (WHERE c.VES IS NOT NULL) / NULLIF(sum(c.VES) FILTER (WHERE b.O2 IS NOT NULL) / 1000, 0) AS o2_per_tonne,
  avg(s.TST) AS tst_mean, avg(s.C) AS c_mean
FROM b JOIN s ON s.NPLV = b.NPLV LEFT JOIN g ON g.NPLV = b.NPLV AND g.rn = 1 LEFT JOIN p ON p.NPLV = b.NPLV LEFT JOIN chugun c ON c.NPLV = b.NPLV
GROUP BY ALL
"""
