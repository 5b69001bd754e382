"""Load and validation jobs: typed copies of the sources, key checks, vocabulary coverage, and
the heat orderings that the similar-heat search and the holdout split rely on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.operators.checks import repeated_keys, shared_keys, values_not_in
from heatkit.operators.ordering import ordinals
from heatkit.plans import steel
from heatkit.plans.common import KEY, blow_rows, dated_log, spine
from heatkit.session import new_run_dir, state_path
from heatkit.sources.tables import TABLES, HeatSources, read_raw

log = logging.getLogger(__name__)

SERIES_TABLES = ["chronom", "produv", "gas", "lom", "sip", "plavki", "chugun"]

# ---------------------------------------------------------------- builders on DataFrames


def _key_text(cols: list[str], df: DataFrame) -> F.Column:
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        if dtype.startswith("timestamp"):
            # the written time with six decimals; date_format would go through the session zone
            text = F.col(c).cast("string")
            parts.append(F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def unique_key_violations(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """One row per check and key value that occurs more than once: ``key_text`` and
    ``n_rows``."""
    out = None
    for name, df, keys in checks:
        rep = repeated_keys(df.select(*keys), keys)
        rows = rep.select(F.lit(name).alias("check_name"), _key_text(keys, rep).alias("key_text"), "n_rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def coverage_gaps(table_keys: dict[str, DataFrame], spine_keys: DataFrame) -> DataFrame:
    """Per table: heats it holds that no spine has ('not_in_spine') and spine heats it lacks
    ('missing'), from one full outer join of distinct keys per table."""
    spine_k = spine_keys.select(KEY).distinct().withColumn("_in_spine", F.lit(True))
    out = None
    for name, df in table_keys.items():
        keys = df.select(KEY).distinct().withColumn("_in_table", F.lit(True))
        both = keys.join(spine_k, KEY, "full")
        rows = both.where(F.col("_in_table").isNull() | F.col("_in_spine").isNull()).select(
            F.lit(name).alias("table_name"),
            KEY,
            F.when(F.col("_in_spine").isNull(), F.lit("not_in_spine")).otherwise(F.lit("missing")).alias("problem"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def stacked_ordinals(src: HeatSources) -> DataFrame:
    """Train heats by ascending heat number take 0 .. n_train - 1, then test heats continue."""
    s = spine(src).select(KEY, "split").withColumn("_split_rank", F.when(F.col("split") == "train", 0).otherwise(1))
    within = ordinals(s, [KEY], KEY, partition_cols=["_split_rank"], out="_pos")
    # the train count is one number; the test ordinals continue after it
    n_train = s.where(F.col("_split_rank") == 0).count()
    return within.select(
        KEY,
        "split",
        (F.col("_pos") + F.when(F.col("_split_rank") == 1, F.lit(n_train)).otherwise(F.lit(0))).cast("long").alias("ordinal"),
    )


def holdout_split_of(labels: DataFrame, share: float = steel.FIT_SHARE) -> DataFrame:
    """Per target, labelled train heats in heat-number order: the first ``floor(share * n)`` are
    'fit', the rest 'holdout'. Heats with a null label are absent from that target's split."""
    parts = []
    for target in steel.TARGETS:
        parts.append(labels.where(F.col(target).isNotNull()).select(F.lit(target).alias("target"), KEY))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    pos = ordinals(rows, [KEY], KEY, partition_cols=["target"], out="_pos")
    sizes = rows.groupBy("target").agg(F.count(F.lit(1)).alias("_n"))
    # one row per target
    with_n = pos.join(F.broadcast(sizes), "target", "inner")
    cut = F.floor(F.col("_n") * F.lit(share))
    return with_n.select(
        "target", KEY, F.when(F.col("_pos") < cut, F.lit("fit")).otherwise(F.lit("holdout")).alias("split")
    )


# ---------------------------------------------------------------- jobs


def check_disjoint_spines(spark: SparkSession, root: str) -> DataFrame:
    """Heat numbers present in both the train and the test spine; empty when disjoint."""
    src = HeatSources(spark, root)
    return shared_keys(src.heat_target, src.heat_submission, KEY)


def check_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: heats absent from both spines, and spine heats the table lacks."""
    src = HeatSources(spark, root)
    return coverage_gaps({t: src.table(t) for t in SERIES_TABLES}, spine(src))


def check_scrap_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Scrap codes charged in test heats that no train heat has, with their test row counts."""
    src = HeatSources(spark, root)
    train = src.lom.join(src.heat_target.select(KEY), KEY, "left_semi")
    test = src.lom.join(src.heat_submission.select(KEY), KEY, "left_semi")
    return values_not_in(test, train, "VDL").select("VDL", "n_rows")


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values repeated where the jobs need one row: spines, iron, metadata, train scrap
    pairs, blows and blow samples."""
    src = HeatSources(spark, root)
    train_lom = src.lom.join(src.heat_target.select(KEY), KEY, "left_semi")
    return unique_key_violations(
        [
            ("heat_target", src.heat_target, [KEY]),
            ("heat_submission", src.heat_submission, [KEY]),
            ("chugun", src.chugun, [KEY]),
            ("plavki", src.plavki, [KEY]),
            ("lom_train", train_lom, [KEY, "VDL"]),
            ("blow", blow_rows(src.chronom), [KEY]),
            ("produv", src.produv, [KEY, "SEC"]),
        ]
    )


def unseen_test_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category values of test heats that the train vocabularies lack, with test row counts."""
    src = HeatSources(spark, root)
    train_k, test_k = src.heat_target.select(KEY), src.heat_submission.select(KEY)
    kinds = [
        ("NOP", dated_log(src.chronom), "NOP"),
        ("plavka_NMZ", src.plavki, "plavka_NMZ"),
        ("VDL", src.lom, "VDL"),
        ("VDSYP", src.sip, "VDSYP"),
    ]
    out = None
    for kind, df, col in kinds:
        vals = df.select(KEY, F.col(col).cast("string").alias("value"))
        train = vals.join(train_k, KEY, "left_semi")
        test = vals.join(test_k, KEY, "left_semi")
        rows = values_not_in(test, train, "value").select(F.lit(kind).alias("kind"), "value", "n_rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def heat_order_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Train heats then test heats, each by ascending heat number, numbered from 0."""
    return stacked_ordinals(HeatSources(spark, root))


def ordered_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per target, labelled train heats in heat-number order split 80/20 into fit and holdout."""
    return holdout_split_of(HeatSources(spark, root).heat_target)


def load_heat_sources(
    spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Reads the nine tables (``fmt``: parquet or csv) by column name with declared types, reports validations, and
    writes one typed Parquet copy per table (rows with a null heat number rejected) into a new
    run folder under ``out_dir`` (default: a folder under the session's checkpoint directory);
    nothing that exists is overwritten. Returns one row
    per table with its input rows and distinct heats."""
    target = new_run_dir(out_dir or state_path(spark, "typed_sources"))
    raw = {t: read_raw(spark, root, t, fmt) for t in TABLES}
    for t, df in raw.items():
        df.where(F.col(KEY).isNotNull()).write.mode("errorifexists").parquet(f"{target}/{t}.parquet")
    src = HeatSources(spark, target)
    report = {
        "spine_overlap": check_disjoint_spines(spark, target),
        "produv_coverage": coverage_gaps({"produv": src.produv}, spine(src)),
        "lom_train_repeats": repeated_keys(src.lom.join(src.heat_target.select(KEY), KEY, "left_semi"), [KEY, "VDL"]),
        "lom_unseen_test_codes": check_scrap_vocabulary(spark, target),
        "null_heat_rows": _null_key_counts(raw),
    }
    for name, df in report.items():
        df.write.mode("errorifexists").parquet(f"{target}/_validation/{name}")
        n = spark.read.parquet(f"{target}/_validation/{name}").count()
        if n:
            log.warning("load_heat_sources: %s has %d rows", name, n)
    out = None
    for t, df in raw.items():
        row = df.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_distinct(F.col(KEY)).alias("heats")
        ).select(F.lit(t).alias("table_name"), "rows_in", "heats")
        out = row if out is None else out.unionByName(row)
    return out


def _null_key_counts(raw: dict[str, DataFrame]) -> DataFrame:
    out = None
    for t, df in raw.items():
        row = df.where(F.col(KEY).isNull()).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        out = row if out is None else out.unionByName(row)
    return out.where(F.col("n_rows") > 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it.

CHECK_DISJOINT_SPINES_SQL = """
SELECT DISTINCT t.NPLV FROM heat_target t JOIN heat_submission s ON s.NPLV = t.NPLV
"""

CHECK_SERIES_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, coalesce(a.NPLV, b.NPLV) AS NPLV,
  CASE WHEN b.NPLV IS NULL THEN 'not_in_spine' ELSE 'missing' END AS problem
FROM (SELECT DISTINCT NPLV FROM {t} WHERE NPLV IS NOT NULL) a
FULL JOIN (SELECT DISTINCT NPLV FROM (SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission)) b
  ON a.NPLV = b.NPLV
WHERE a.NPLV IS NULL OR b.NPLV IS NULL"""
    for t in SERIES_TABLES
)

CHECK_SCRAP_VOCABULARY_SQL = """
SELECT VDL, count(*) AS n_rows FROM lom
WHERE NPLV IN (SELECT NPLV FROM heat_submission)
  AND VDL NOT IN (SELECT VDL FROM lom WHERE NPLV IN (SELECT NPLV FROM heat_target))
GROUP BY VDL
"""

_TS = "strftime(%s, '%%Y-%%m-%%d %%H:%%M:%%S.%%f')"
CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, {text} AS key_text, count(*) AS n_rows FROM ({src}) GROUP BY {keys} HAVING count(*) > 1"
    for name, src, keys, text in [
        ("heat_target", "SELECT NPLV FROM heat_target", "NPLV", "NPLV::VARCHAR"),
        ("heat_submission", "SELECT NPLV FROM heat_submission", "NPLV", "NPLV::VARCHAR"),
        ("chugun", "SELECT NPLV FROM chugun", "NPLV", "NPLV::VARCHAR"),
        ("plavki", "SELECT NPLV FROM plavki", "NPLV", "NPLV::VARCHAR"),
        (
            "lom_train",
            "SELECT NPLV, VDL FROM lom WHERE NPLV IN (SELECT NPLV FROM heat_target)",
            "NPLV, VDL",
            "NPLV::VARCHAR || '|' || VDL::VARCHAR",
        ),
        (
            "blow",
            "SELECT NPLV FROM chronom WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'",
            "NPLV",
            "NPLV::VARCHAR",
        ),
        ("produv", "SELECT NPLV, SEC FROM produv", "NPLV, SEC", "NPLV::VARCHAR || '|' || " + _TS % "SEC"),
    ]
)

UNSEEN_TEST_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{kind}' AS kind, value, count(*) AS n_rows FROM (
  SELECT {col}::VARCHAR AS value FROM ({src}) WHERE NPLV IN (SELECT NPLV FROM heat_submission) AND {col} IS NOT NULL
) WHERE value NOT IN (
  SELECT {col}::VARCHAR FROM ({src}) WHERE NPLV IN (SELECT NPLV FROM heat_target) AND {col} IS NOT NULL
) GROUP BY value"""
    for kind, src, col in [
        ("NOP", "SELECT * FROM chronom WHERE VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'", "NOP"),
        ("plavka_NMZ", "SELECT * FROM plavki", "plavka_NMZ"),
        ("VDL", "SELECT * FROM lom", "VDL"),
        ("VDSYP", "SELECT * FROM sip", "VDSYP"),
    ]
)

HEAT_ORDER_ORDINALS_SQL = """
SELECT NPLV, split, (row_number() OVER (ORDER BY r, NPLV) - 1)::BIGINT AS ordinal FROM (
  SELECT NPLV, 'train' AS split, 0 AS r FROM heat_target UNION ALL SELECT NPLV, 'test', 1 FROM heat_submission
)
"""

ORDERED_HOLDOUT_SPLIT_SQL = """
SELECT target, NPLV, CASE WHEN rn < floor(0.8 * n) THEN 'fit' ELSE 'holdout' END AS split FROM (
  SELECT target, NPLV, row_number() OVER (PARTITION BY target ORDER BY NPLV) - 1 AS rn, count(*) OVER (PARTITION BY target) AS n
  FROM (SELECT 'TST' AS target, NPLV FROM heat_target WHERE TST IS NOT NULL
        UNION ALL SELECT 'C', NPLV FROM heat_target WHERE C IS NOT NULL)
)
"""

LOAD_HEAT_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(DISTINCT NPLV) AS heats FROM {t}" for t in TABLES
)


# ---------------------------------------------------------------- per-heat quality report


def heat_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per spine heat summarising what its sources hold before modelling: whether it
    has a dated blow, blow samples inside the blow, gas rows up to the blow end and surplus
    resent gas copies, misdated log rows, and its iron and metadata row counts. Each source is
    reduced to one row per heat by one aggregation and left-joined onto the spine."""
    from heatkit.plans.blow import samples_in_blow
    from heatkit.plans.common import blow_intervals, misdated_log
    from heatkit.plans.gas import gas_until_blow_end

    src = HeatSources(spark, root)
    blow = blow_intervals(src.chronom)
    gas_copies = src.gas.groupBy(*src.gas.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = [
        blow.select(KEY, F.lit(True).alias("has_blow")),
        samples_in_blow(src.produv, blow).groupBy(KEY).agg(F.count(F.lit(1)).alias("blow_samples")),
        gas_until_blow_end(src.gas, blow).groupBy(KEY).agg(F.count(F.lit(1)).alias("gas_rows_to_blow_end")),
        gas_copies.groupBy(KEY).agg(F.sum(F.col("_n") - 1).cast("long").alias("gas_resent_copies")),
        misdated_log(src.chronom).groupBy(KEY).agg(F.count(F.lit(1)).alias("misdated_log_rows")),
        src.chugun.groupBy(KEY).agg(F.count(F.lit(1)).alias("iron_rows")),
        src.plavki.groupBy(KEY).agg(F.count(F.lit(1)).alias("metadata_rows")),
    ]
    out = spine(src).select(KEY, "split")
    for b in blocks:
        out = out.join(b, KEY, "left")
    counts = ["blow_samples", "gas_rows_to_blow_end", "gas_resent_copies", "misdated_log_rows", "iron_rows", "metadata_rows"]
    return out.select(
        KEY,
        "split",
        F.coalesce(F.col("has_blow"), F.lit(False)).alias("has_blow"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


HEAT_QUALITY_REPORT_SQL = """
WITH b AS (SELECT NPLV, VR_NACH, VR_KON FROM chronom
           WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'),
sp AS (SELECT NPLV, 'train' AS split FROM heat_target UNION ALL SELECT NPLV, 'test' FROM heat_submission),
ps AS (SELECT p.NPLV, count(*) AS n FROM produv p JOIN b ON b.NPLV = p.NPLV AND p.SEC >= b.VR_NACH AND p.SEC <= b.VR_KON GROUP BY p.NPLV),
gs AS (SELECT g.NPLV, count(*) AS n FROM gas g JOIN b ON b.NPLV = g.NPLV AND g.Time <= b.VR_KON GROUP BY g.NPLV),
gc AS (SELECT NPLV, sum(n - 1)::BIGINT AS n FROM (
         SELECT NPLV, count(*) AS n FROM gas GROUP BY NPLV, Time, V, T, O2, N2, H2, CO2, CO, AR, T_furmy_1, T_furmy_2, O2_pressure
       ) GROUP BY NPLV),
md AS (SELECT NPLV, count(*) AS n FROM chronom
       WHERE NOT (VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01') GROUP BY NPLV),
ir AS (SELECT NPLV, count(*) AS n FROM chugun GROUP BY NPLV),
mt AS (SELECT NPLV, count(*) AS n FROM plavki GROUP BY NPLV)
SELECT sp.NPLV, sp.split, b.NPLV IS NOT NULL AS has_blow, coalesce(ps.n, 0)::BIGINT AS blow_samples,
  coalesce(gs.n, 0)::BIGINT AS gas_rows_to_blow_end, coalesce(gc.n, 0)::BIGINT AS gas_resent_copies,
  coalesce(md.n, 0)::BIGINT AS misdated_log_rows, coalesce(ir.n, 0)::BIGINT AS iron_rows, coalesce(mt.n, 0)::BIGINT AS metadata_rows
FROM sp LEFT JOIN b ON b.NPLV = sp.NPLV LEFT JOIN ps ON ps.NPLV = sp.NPLV LEFT JOIN gs ON gs.NPLV = sp.NPLV
LEFT JOIN gc ON gc.NPLV = sp.NPLV LEFT JOIN md ON md.NPLV = sp.NPLV LEFT JOIN ir ON ir.NPLV = sp.NPLV LEFT JOIN mt ON mt.NPLV = sp.NPLV
"""
