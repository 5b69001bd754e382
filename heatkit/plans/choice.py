"""Builds only the features that are asked for by name.

Features are grouped into blocks that one aggregation yields. A block names what it is made from, and
that in turn is made from other parts or read from a table, so a request opens just the tables that
its features need: scrap and iron features never touch the blow or off-gas series. A part that
several blocks share is built once. Values do not depend on what else is asked for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.operators.aggregates import composition_wide
from heatkit.operators.joins import attach_blocks
from heatkit.plans import blow, gas, materials, metadata, oplog, steel
from heatkit.plans.common import KEY, blow_intervals, cleaned_log, dated_log, spine, spine_keys
from heatkit.sources.tables import HeatSources

IRON_GAS_COLUMNS = ["T_GAS_ZAMER", "T_CHUGUN_REL_GAS", "T_GAS_DELTA_SINCE_ZAMER"]
#: Features of one code: scrap and additive weights with their shares, and operation counts.
SCRAP_CODE = re.compile(r"VDL_(\d+)(?:_REL)?")
ADDITIVE_CODE = re.compile(r"(VDSYP_\d+)(?:_REL)?")
OPERATION_CODE = re.compile(r"(\d+)_CHRONO_NOP")


class Parts:
    """What blocks are built from, each made when first used."""

    def __init__(self, src: HeatSources, names: Sequence[str]):
        self.src, self.names = src, names

    def codes(self, pattern: re.Pattern[str]) -> list[str]:
        return sorted({m[1] for n in self.names if (m := pattern.fullmatch(n))})

    @cached_property
    def blow(self) -> DataFrame:
        return blow_intervals(self.src.chronom)

    @cached_property
    def first_seconds(self) -> DataFrame:
        return blow.first_grid_seconds(self.src.produv, self.blow)

    @cached_property
    def gas_minutes(self) -> DataFrame:
        return gas.minute_partials(gas.gas_until_blow_end(self.src.gas, self.blow))

    @cached_property
    def scrap(self) -> DataFrame:
        codes = [int(c) for c in self.codes(SCRAP_CODE)]
        return composition_wide(materials.scrap_by_type(self.src.lom), KEY, "VDL", codes, "VDL_", "VDL_SUM")

    @cached_property
    def additives(self) -> DataFrame:
        weights = materials.additives_by_type(materials.additions_until_end(self.src.sip, self.blow))
        return composition_wide(weights, KEY, "VDSYP", self.codes(ADDITIVE_CODE), "", "VDSYP_SUM")

    @cached_property
    def gas_block(self) -> DataFrame:
        return gas.gas_block_from_minutes(self.gas_minutes)

    def blow_series(self) -> DataFrame:
        return blow.blow_series_block(blow.series_1hz(self.src.produv, self.blow)).drop("_first_sec")

    def gap(self) -> DataFrame:
        return blow.time_since_last_of(self.first_seconds, spine(self.src).select(KEY, "split"))

    def iron(self) -> DataFrame:
        return self.src.chugun.select(KEY, *steel.IRON_VALUES)

    def iron_age(self) -> DataFrame:
        return metadata.iron_block(self.src.chugun, self.first_seconds).select(KEY, "CHUGUN_SINCE_ZAME_SECONDS")

    def iron_gas(self) -> DataFrame:
        return gas.iron_gas_block(self.src.chugun, self.blow, gas.minute_temperatures_from(self.gas_minutes))

    def heat_metadata(self) -> DataFrame:
        return metadata.metadata_block(self.src.plavki, self.src.heat_target.select(KEY))

    def before_blow(self) -> DataFrame:
        return oplog.pre_blow_block(dated_log(self.src.chronom))

    def operations(self) -> DataFrame:
        log = cleaned_log(self.src.chronom, self.src.heat_target.select(KEY))
        return oplog.operation_counts_wide(log, [int(c) for c in self.codes(OPERATION_CODE)])


#: Features of each block, and how to build it.
BLOCKS: list[tuple[Sequence[str] | re.Pattern[str], Callable[[Parts], DataFrame]]] = [
    ([*blow.STAT_COLUMNS, *blow.TIMING_COLUMNS], Parts.blow_series),
    (["NPLV_TIME_SINCE_LAST"], Parts.gap),
    ([*gas.MEAN_COLUMNS, *gas.LAST_COLUMNS, *gas.IN_BLOW_COLUMNS], lambda parts: parts.gas_block),
    (["VDL_SUM"], lambda parts: parts.scrap),
    (SCRAP_CODE, lambda parts: parts.scrap),
    (["VDSYP_SUM"], lambda parts: parts.additives),
    (ADDITIVE_CODE, lambda parts: parts.additives),
    (metadata.METADATA_COLUMNS, Parts.heat_metadata),
    (steel.IRON_VALUES, Parts.iron),
    (["CHUGUN_SINCE_ZAME_SECONDS"], Parts.iron_age),
    (IRON_GAS_COLUMNS, Parts.iron_gas),
    (oplog.PRE_BLOW_COLUMNS, Parts.before_blow),
    (OPERATION_CODE, Parts.operations),
]

#: Features computed from other features of the same heat.
DERIVED = {
    "VES_CHUGUN_REL_LOM": ["VES", "VDL_SUM"],
    "VES_CHUGUN_SUM_LOM": ["VES", "VDL_SUM"],
    "VES_CHUGUN_REL_SIP": ["VES", "VDSYP_SUM"],
    "VES_CHUGUN_SUM_SIP": ["VES", "VDSYP_SUM"],
    "VES_CHUGUN_SUM_SIP_LOM": ["VES", "VDSYP_SUM", "VDL_SUM"],
    "MAIN_FURMA": ["T_furmy_1_mean_gas", "T_furmy_2_mean_gas"],
}


def _block_of(name: str) -> int:
    for i, (columns, _) in enumerate(BLOCKS):
        if columns.fullmatch(name) if isinstance(columns, re.Pattern) else name in columns:
            return i
    raise ValueError(f"unknown feature {name!r}")


def chosen_features(src: HeatSources, names: Sequence[str]) -> DataFrame:
    """One row per spine heat: ``NPLV`` and the features ``names``, in that order. Raises for a name that no
    block has."""
    needed = list(dict.fromkeys(c for n in names for c in DERIVED.get(n, [n])))
    by_block: dict[int, list[str]] = {}
    for name in needed:
        by_block.setdefault(_block_of(name), []).append(name)
    parts = Parts(src, needed)
    blocks = [BLOCKS[i][1](parts).select(KEY, *columns) for i, columns in sorted(by_block.items())]
    derived = materials.mass_balance_columns() | {"MAIN_FURMA": gas.main_lance_of("T_furmy_1_mean_gas", "T_furmy_2_mean_gas")}
    values = [derived[n].alias(n) if n in DERIVED else F.col(n) for n in names]
    return attach_blocks(spine_keys(src), blocks, KEY).select(KEY, *values)


#: What is known of a heat once iron and scrap are charged, before the blow.
CHARGE_FEATURES = [
    *steel.IRON_VALUES, *materials.SCRAP_COLUMNS, "VES_CHUGUN_REL_LOM", "VES_CHUGUN_SUM_LOM", *metadata.METADATA_COLUMNS,
]


def charge_feature_table(spark: SparkSession, root: str, names: Sequence[str] = CHARGE_FEATURES) -> DataFrame:
    """Per spine heat: iron, scrap, their balance and the metadata, without reading any series."""
    return chosen_features(HeatSources(spark, root), names)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHARGE_FEATURE_TABLE_SQL = f"""
SELECT s.NPLV, {', '.join(f'c.{c}' for c in steel.IRON_VALUES)}, {', '.join(f'l.{c}' for c in materials.SCRAP_COLUMNS)},
  c.VES / NULLIF(l.VDL_SUM, 0) AS VES_CHUGUN_REL_LOM, c.VES + l.VDL_SUM AS VES_CHUGUN_SUM_LOM,
  {', '.join(f'm.{c}' for c in metadata.METADATA_COLUMNS)}
FROM (SELECT NPLV FROM heat_target UNION ALL SELECT NPLV FROM heat_submission) s
LEFT JOIN chugun c ON c.NPLV = s.NPLV
LEFT JOIN ({materials.SCRAP_COMPOSITION_SQL}) l ON l.NPLV = s.NPLV
LEFT JOIN ({metadata.HEAT_METADATA_CLEAN_SQL}) m ON m.NPLV = s.NPLV
"""
