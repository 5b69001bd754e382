"""Jobs on the off-gas series (``gas``): samples cut at the blow end with derived channels,
per-heat channel means, last snapshot, in-blow component volumes, the hotter lance, minute
temperatures, and the iron-to-gas temperature comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.functions.scalars import round_to_minute, safe_div
from heatkit.operators.aggregates import zero_sum
from heatkit.operators.joins import clip_to_cutoff
from heatkit.plans import steel
from heatkit.plans.common import KEY, blow_intervals, on_spine
from heatkit.sources.tables import HeatSources

MEAN_COLUMNS = [f"{c}_mean_gas" for c in steel.GAS_MEAN_CHANNELS] + ["V_sum_gas"]
LAST_COLUMNS = [f"{c}_last_gas" for c in steel.GAS_LAST_CHANNELS]
IN_BLOW_COLUMNS = [f"{c}_V_SUM_PRODUVKA" for c in steel.GAS_COMPONENTS]

# ---------------------------------------------------------------- builders on DataFrames


def gas_until_blow_end(gas: DataFrame, blow: DataFrame) -> DataFrame:
    """Gas rows with Time <= blow end (samples before the blow stay), with the blow bounds,
    ``T_rel = T / V`` and each component's volume ``X_V = X / 100 * V`` from the row's own V."""
    cut = clip_to_cutoff(gas, blow, KEY, "Time", "VR_KON", carry=["VR_NACH", "VR_KON"])
    derived = [safe_div("T", "V").alias("T_rel")] + [
        (F.col(c) / F.lit(100.0) * F.col("V")).alias(f"{c}_V") for c in steel.GAS_COMPONENTS
    ]
    return cut.select(*gas.columns, "VR_NACH", "VR_KON", *derived)


def minute_partials(clean: DataFrame) -> DataFrame:
    """One row per heat and rounded minute with the partial aggregates every per-heat gas
    feature and the minute temperature lookup are built from: per channel the sum and count of
    non-null values, the row count, the minute's latest row (Time and the snapshot channels),
    and the row count and component-volume sums from the blow start on.

    Both the per-heat block and the minute lookup read this one aggregation, so the off-gas
    series is scanned, clipped and shuffled once. Grouping by minute also spreads a heat with
    a very long series over many groups."""
    in_blow = F.col("Time") >= F.col("VR_NACH")
    aggs = []
    for c in steel.GAS_MEAN_CHANNELS:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    # numbers one by one, not a struct, with which Spark would sort all rows instead of hashing them
    aggs.append(F.max("Time").alias("_last_time"))
    aggs += [F.max_by(c, "Time").alias(f"_last_{c}") for c in steel.GAS_LAST_CHANNELS]
    aggs.append(F.count(F.when(in_blow, 1)).alias("_n_in_blow"))
    aggs += [F.sum(F.when(in_blow, F.col(f"{c}_V"))).alias(f"_{c}_in") for c in steel.GAS_COMPONENTS]
    found = clean.groupBy(KEY, round_to_minute("Time").alias("minute")).agg(*aggs)
    latest = [F.col("_last_time").alias("Time"), *[F.col(f"_last_{c}").alias(c) for c in steel.GAS_LAST_CHANNELS]]
    return found.withColumn("_last", F.struct(*latest)).drop("_last_time", *[f"_last_{c}" for c in steel.GAS_LAST_CHANNELS])


def gas_block_from_minutes(partials: DataFrame) -> DataFrame:
    """Every per-heat gas feature from the minute partials: channel means, plain V sum (0 when
    a heat has rows but no V), the latest row's values (nulls kept), and component volumes
    summed from the blow start (null for a heat with no row from the blow start on)."""
    aggs = []
    for c in steel.GAS_MEAN_CHANNELS:
        aggs.append(safe_div(F.sum(f"_s_{c}"), F.sum(f"_n_{c}")).alias(f"{c}_mean_gas"))
    aggs.append(zero_sum("_s_V").alias("V_sum_gas"))
    aggs.append(F.max_by(F.col("_last"), F.col("_last.Time")).alias("_last"))
    aggs.append(F.sum("_n_in_blow").alias("_n_in_blow"))
    aggs += [F.sum(f"_{c}_in").alias(f"_{c}_in") for c in steel.GAS_COMPONENTS]
    agg = partials.groupBy(KEY).agg(*aggs)
    in_blow_cols = [
        F.when(F.col("_n_in_blow") > 0, F.coalesce(F.col(f"_{c}_in"), F.lit(0.0))).alias(f"{c}_V_SUM_PRODUVKA")
        for c in steel.GAS_COMPONENTS
    ]
    return agg.select(
        KEY,
        *MEAN_COLUMNS,
        *[F.col(f"_last.{c}").alias(f"{c}_last_gas") for c in steel.GAS_LAST_CHANNELS],
        *in_blow_cols,
    )


def gas_block(clean: DataFrame) -> DataFrame:
    """Every per-heat gas feature of the cleaned series (see ``gas_block_from_minutes``)."""
    return gas_block_from_minutes(minute_partials(clean))


def minute_temperatures_from(partials: DataFrame) -> DataFrame:
    """Per heat and rounded minute: mean non-null gas T and the row count."""
    return partials.select(KEY, "minute", safe_div(F.col("_s_T"), F.col("_n_T")).alias("t_mean"), "n_rows")


def main_lance_of(a: str, b: str) -> F.Column:
    """1 if lance one ran hotter, -1 if equal, 0 otherwise (null included)."""
    return F.when(F.col(a) > F.col(b), 1).when(F.col(a) == F.col(b), -1).otherwise(0).cast("int")


def minute_temperatures(clean: DataFrame) -> DataFrame:
    """Per heat and rounded minute: mean non-null gas T and the row count; needs only the heat,
    ``Time`` and ``T``."""
    return clean.groupBy(KEY, round_to_minute("Time").alias("minute")).agg(
        F.avg("T").alias("t_mean"), F.count(F.lit(1)).alias("n_rows")
    )


def iron_gas_block(chugun: DataFrame, blow: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per heat: gas temperature in the minute of the iron measurement, iron T relative to it,
    and its change to the blow-start minute. The minute table is aggregated before it is
    joined, and both lookups are equi-joins on (heat, minute)."""
    m = minutes.select(KEY, "minute", "t_mean")
    at_measure = (
        chugun.select(KEY, "T", round_to_minute("DATA_ZAMERA").alias("minute"))
        .join(m, [KEY, "minute"], "left")
        .select(KEY, F.col("T").alias("_iron_t"), F.col("t_mean").alias("T_GAS_ZAMER"))
    )
    at_start = (
        blow.select(KEY, round_to_minute("VR_NACH").alias("minute"))
        .join(m, [KEY, "minute"], "left")
        .select(KEY, F.col("t_mean").alias("_t_start"))
    )
    both = at_measure.join(at_start, KEY, "full")
    return both.select(
        KEY,
        "T_GAS_ZAMER",
        safe_div("_iron_t", "T_GAS_ZAMER").alias("T_CHUGUN_REL_GAS"),
        (F.col("T_GAS_ZAMER") - F.col("_t_start")).alias("T_GAS_DELTA_SINCE_ZAMER"),
    )


def _clean(src: HeatSources) -> DataFrame:
    return gas_until_blow_end(src.gas, blow_intervals(src.chronom))


# ---------------------------------------------------------------- jobs


def gas_series_clean(spark: SparkSession, root: str) -> DataFrame:
    """Off-gas samples up to the blow end with relative temperature and component volumes."""
    return _clean(HeatSources(spark, root))


def gas_channel_means(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: mean of twelve gas channels and plain sum of gas flow up to the blow end."""
    src = HeatSources(spark, root)
    return on_spine(src, gas_block(_clean(src)).select(KEY, *MEAN_COLUMNS))


def gas_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: nine gas values of the latest sample up to the blow end, nulls kept."""
    src = HeatSources(spark, root)
    return on_spine(src, gas_block(_clean(src)).select(KEY, *LAST_COLUMNS))


def gas_component_volumes_in_blow(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: summed volume of six gas components from the blow start to its end."""
    src = HeatSources(spark, root)
    return on_spine(src, gas_block(_clean(src)).select(KEY, *IN_BLOW_COLUMNS))


def main_lance(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: which lance ran hotter on average (1 lance one, -1 equal, else 0)."""
    src = HeatSources(spark, root)
    means = gas_block(_clean(src)).select(KEY, "T_furmy_1_mean_gas", "T_furmy_2_mean_gas")
    return on_spine(src, means).select(KEY, main_lance_of("T_furmy_1_mean_gas", "T_furmy_2_mean_gas").alias("MAIN_FURMA"))


def gas_minute_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per heat and rounded minute: mean gas temperature up to the blow end and row count."""
    return minute_temperatures(_clean(HeatSources(spark, root)))


def iron_gas_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per spine heat: gas temperature in the iron-measurement minute, iron temperature
    relative to it, and its change to the blow-start minute."""
    src = HeatSources(spark, root)
    blow = blow_intervals(src.chronom)
    minutes = minute_temperatures(gas_until_blow_end(src.gas, blow))
    return on_spine(src, iron_gas_block(src.chugun, blow, minutes))


def gas_resent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per heat with resent rows: its row count and distinct-row count (nulls equal)."""
    gas = HeatSources(spark, root).gas
    copies = gas.groupBy(*gas.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy(KEY)
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > F.col("n_distinct"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes what its job returns, over the tables registered as views under
# their own names; tests compare the job with it.

_BLOW_SQL = """
SELECT NPLV, VR_NACH, VR_KON FROM chronom
WHERE NOP = 'Продувка' AND VR_NACH >= TIMESTAMP '2021-01-01' AND VR_NACH < TIMESTAMP '2022-01-01'
"""
_SPINE_SQL = "SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission"

GAS_SERIES_CLEAN_SQL = f"""
SELECT g.*, b.VR_NACH, b.VR_KON, g.T / NULLIF(g.V, 0) AS T_rel,
  {', '.join(f'g.{c} / 100.0 * g.V AS {c}_V' for c in steel.GAS_COMPONENTS)}
FROM gas g JOIN ({_BLOW_SQL}) b ON b.NPLV = g.NPLV WHERE g.Time <= b.VR_KON
"""

GAS_CHANNEL_MEANS_SQL = f"""
SELECT s.NPLV, {', '.join(f'a.{c}_mean_gas' for c in steel.GAS_MEAN_CHANNELS)}, a.V_sum_gas
FROM ({_SPINE_SQL}) s LEFT JOIN (
  SELECT NPLV, {', '.join(f'avg({c}) AS {c}_mean_gas' for c in steel.GAS_MEAN_CHANNELS)}, coalesce(sum(V), 0) AS V_sum_gas
  FROM ({GAS_SERIES_CLEAN_SQL}) GROUP BY NPLV
) a ON a.NPLV = s.NPLV
"""

GAS_LAST_SNAPSHOT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY NPLV ORDER BY Time DESC) AS rn FROM ({GAS_SERIES_CLEAN_SQL}))
SELECT s.NPLV, {', '.join(f'r.{c} AS {c}_last_gas' for c in steel.GAS_LAST_CHANNELS)}
FROM ({_SPINE_SQL}) s LEFT JOIN r ON r.NPLV = s.NPLV AND r.rn = 1
"""

GAS_COMPONENT_VOLUMES_IN_BLOW_SQL = f"""
SELECT s.NPLV, {', '.join(f'a.{c}_V_SUM_PRODUVKA' for c in steel.GAS_COMPONENTS)}
FROM ({_SPINE_SQL}) s LEFT JOIN (
  SELECT NPLV, {', '.join(f'coalesce(sum({c}_V), 0) AS {c}_V_SUM_PRODUVKA' for c in steel.GAS_COMPONENTS)}
  FROM ({GAS_SERIES_CLEAN_SQL}) WHERE Time >= VR_NACH GROUP BY NPLV
) a ON a.NPLV = s.NPLV
"""

MAIN_LANCE_SQL = f"""
SELECT NPLV, (CASE WHEN T_furmy_1_mean_gas > T_furmy_2_mean_gas THEN 1
                   WHEN T_furmy_1_mean_gas = T_furmy_2_mean_gas THEN -1 ELSE 0 END)::INT AS MAIN_FURMA
FROM ({GAS_CHANNEL_MEANS_SQL})
"""

GAS_MINUTE_TEMPERATURE_SQL = f"""
SELECT NPLV, make_timestamp(round_even(epoch_us(Time) / 60000000.0, 0)::BIGINT * 60000000) AS minute,
  avg(T) AS t_mean, count(*) AS n_rows
FROM ({GAS_SERIES_CLEAN_SQL}) GROUP BY ALL
"""

IRON_GAS_TEMPERATURE_SQL = f"""
WITH m AS ({GAS_MINUTE_TEMPERATURE_SQL}),
z AS (
  SELECT c.NPLV, c.T, m.t_mean AS tz FROM chugun c LEFT JOIN m ON m.NPLV = c.NPLV
    AND m.minute = make_timestamp(round_even(epoch_us(c.DATA_ZAMERA) / 60000000.0, 0)::BIGINT * 60000000)
),
st AS (
  SELECT b.NPLV, m.t_mean AS ts FROM ({_BLOW_SQL}) b LEFT JOIN m ON m.NPLV = b.NPLV
    AND m.minute = make_timestamp(round_even(epoch_us(b.VR_NACH) / 60000000.0, 0)::BIGINT * 60000000)
)
SELECT s.NPLV, z.tz AS T_GAS_ZAMER, z.T / NULLIF(z.tz, 0) AS T_CHUGUN_REL_GAS, z.tz - st.ts AS T_GAS_DELTA_SINCE_ZAMER
FROM ({_SPINE_SQL}) s LEFT JOIN z ON z.NPLV = s.NPLV LEFT JOIN st ON st.NPLV = s.NPLV
"""

GAS_RESENT_ROWS_SQL = """
SELECT NPLV, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct FROM (
  SELECT NPLV, count(*) AS n FROM gas
  GROUP BY NPLV, Time, V, T, O2, N2, H2, CO2, CO, AR, T_furmy_1, T_furmy_2, O2_pressure
) GROUP BY NPLV HAVING sum(n) > count(*)
"""
