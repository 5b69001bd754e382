"""The wide per-heat feature table and each target's model inputs.

Every source is reduced to one row per heat by a single aggregation, and the blocks are
left-joined onto the spine of train and test heats. Per-code columns (scrap and additive
weights and shares, operation counts) are fixed by vocabularies fitted on train heats; the
vocabularies are the only values collected to the driver, and their size is bounded by the
shop's code lists, not by the data volume.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.operators.aggregates import composition_wide
from heatkit.operators.joins import attach_blocks
from heatkit.plans import steel
from heatkit.plans.blow import blow_series_block, series_1hz, time_since_last_of
from heatkit.plans.common import KEY, blow_intervals, cleaned_log, dated_log, operation_vocabulary_of, spine
from heatkit.plans.gas import (
    gas_block_from_minutes,
    gas_until_blow_end,
    iron_gas_block,
    main_lance_of,
    minute_partials,
    minute_temperatures_from,
)
from heatkit.plans.materials import additions_until_end, additives_by_type, mass_balance_columns, scrap_by_type
from heatkit.plans.metadata import earliest_metadata, grade_vocabulary_of, iron_block, metadata_block
from heatkit.plans.oplog import operation_counts_wide, pre_blow_block
from heatkit.session import materialize
from heatkit.sources.tables import HeatSources


@dataclass(frozen=True)
class Vocabularies:
    """Codes fitted on train heats that decide the per-code columns."""

    scrap_codes: list[int]
    additive_codes: list[str]
    operation_codes: list[int]

    @property
    def per_code_features(self) -> list[str]:
        scrap = [f"VDL_{c}" for c in self.scrap_codes]
        adds = list(self.additive_codes)
        return scrap + [f"{c}_REL" for c in scrap] + adds + [f"{c}_REL" for c in adds]

    @property
    def operation_features(self) -> list[str]:
        return [f"{c}_CHRONO_NOP" for c in self.operation_codes]


def fit_vocabularies(src: HeatSources, blow: DataFrame, coded_log: DataFrame) -> Vocabularies:
    """Listed scrap and additive codes plus any other code seen in train heats (so every train
    category gets its weight and share), and every operation code of the train vocabulary."""
    train = src.heat_target.select(KEY)
    scrap = [r[0] for r in src.lom.join(train, KEY, "left_semi").select("VDL").distinct().collect()]
    adds = [
        r[0]
        for r in additions_until_end(src.sip, blow).join(train, KEY, "left_semi").select("VDSYP").distinct().collect()
    ]
    ops = [r[0] for r in coded_log.where(F.col("NOP_le") >= 0).select("NOP_le").distinct().collect()]
    listed_adds = [f"VDSYP_{c}" for c in steel.ADDITIVE_CODES]
    scrap_codes = list(steel.SCRAP_CODES) + sorted(c for c in set(scrap) if c not in steel.SCRAP_CODES)
    add_codes = listed_adds + sorted(c for c in set(adds) if c not in listed_adds)
    return Vocabularies(scrap_codes, add_codes, sorted(set(ops)))


def feature_table_of(
    src: HeatSources,
    vocab: Vocabularies | None = None,
    restrict: DataFrame | None = None,
    include_gap: bool = True,
) -> tuple[DataFrame, Vocabularies]:
    """One row per spine heat: ``NPLV``, ``split``, the labels ``TST`` and ``C``, and every
    feature block, plus ``_first_sec`` (the first blow second, input of the gap feature).

    Vocabularies (codes of operations, grades, scrap and additive types) are always fitted on
    all train heats of ``src``. With ``restrict`` (one column ``NPLV``) only those heats' rows
    are computed: every detail table is semi-joined to them before its per-heat block. The gap
    to the previous heat depends on other heats, so ``include_gap=False`` leaves it out for a
    caller that computes it over all heats."""
    def part(df: DataFrame) -> DataFrame:
        return df if restrict is None else df.join(restrict.select(KEY), KEY, "left_semi")

    train_keys = src.heat_target.select(KEY)
    chronom = part(src.chronom)
    blow = materialize(blow_intervals(chronom))
    sp = part(spine(src))
    with ThreadPoolExecutor(max_workers=2) as pool:
        # both are read by several blocks with different columns; computing them once means one
        # pass over the blow and off-gas series. They run while the small tables are worked on.
        series_found = pool.submit(lambda: materialize(blow_series_block(series_1hz(part(src.produv), blow))))
        minutes_found = pool.submit(lambda: materialize(minute_partials(gas_until_blow_end(part(src.gas), blow))))
        op_vocab = materialize(operation_vocabulary_of(dated_log(src.chronom), train_keys))
        grade_vocab = grade_vocabulary_of(earliest_metadata(src.plavki), train_keys)
        log = cleaned_log(chronom, train_keys, op_vocab)
        if vocab is None:
            whole = restrict is None
            vocab = fit_vocabularies(
                src, blow if whole else blow_intervals(src.chronom), log if whole else cleaned_log(src.chronom, train_keys, op_vocab)
            )
        scrap = composition_wide(scrap_by_type(part(src.lom)), KEY, "VDL", vocab.scrap_codes, "VDL_", "VDL_SUM")
        adds = composition_wide(
            additives_by_type(additions_until_end(part(src.sip), blow)), KEY, "VDSYP", vocab.additive_codes, "", "VDSYP_SUM"
        )
        metadata = metadata_block(part(src.plavki), train_keys, grade_vocab)
        pre_blow = pre_blow_block(dated_log(chronom))
        operations = operation_counts_wide(log, vocab.operation_codes)
        series, gas_minutes = series_found.result(), minutes_found.result()
    firsts = series.select(KEY, "_first_sec")
    blocks = [
        series,
        gas_block_from_minutes(gas_minutes),
        scrap,
        adds,
        metadata,
        iron_block(part(src.chugun), firsts),
        pre_blow,
        iron_gas_block(part(src.chugun), blow, minute_temperatures_from(gas_minutes)),
        operations,
    ]
    if include_gap:
        blocks.insert(1, time_since_last_of(firsts, sp.select(KEY, "split")))
    table = attach_blocks(sp, blocks, KEY)
    table = table.withColumns(
        mass_balance_columns() | {"MAIN_FURMA": main_lance_of("T_furmy_1_mean_gas", "T_furmy_2_mean_gas")}
    )
    return table, vocab


def model_feature_names(vocab: Vocabularies) -> list[str]:
    """The inputs shared by both models, before each target's similar-heat label."""
    return list(steel.MODEL_FEATURES) + vocab.operation_features + vocab.per_code_features


def heat_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per train and test heat with every feature block."""
    table, _ = feature_table_of(HeatSources(spark, root))
    return table.drop("_first_sec")
