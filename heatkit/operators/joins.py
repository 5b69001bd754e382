"""Equi-joins on an entity key, and the interval joins that clip series to a phase.

Interval tables (one row per key) are joined to detail rows on the key, with the time bounds
as extra join conditions. The key equality keeps the join an equi-join (hash or sort-merge,
or broadcast when adaptive execution measures the interval side as small), never a nested
loop. A key may hold a large share of the detail rows, such as a logger that never stopped. Its rows are
dealt out by time range over ``PARTS`` parts, and its interval goes to each of them, so no task gets the
whole key even where the interval side is too big to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatkit.functions.scalars import MICROS_PER_SECOND, epoch_micros
from heatkit.operators.checks import fail_on_repeats
from heatkit.session import materialize

#: Parts that a key's rows are dealt out over, and the length in seconds of the ranges dealt.
PARTS, RANGE_SECONDS = 16, 600
#: Code tables of up to so many bytes are sent to every task.
BROADCAST_BYTES = 32 << 20


def _part(t: str) -> Column:
    return F.pmod(F.floor(epoch_micros(t) / F.lit(RANGE_SECONDS * MICROS_PER_SECOND)), F.lit(PARTS)).cast("int")


def _for_each_part(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def clip_to_interval(
    rows: DataFrame, intervals: DataFrame, key: str, t: str, start: str, end: str
) -> DataFrame:
    """Rows with ``start <= t <= end`` of their key's interval, bounds included; keys without an
    interval lose all rows. Output columns are those of ``rows``."""
    iv = _for_each_part(
        intervals.select(F.col(key).alias("_iv_key"), F.col(start).alias("_iv_start"), F.col(end).alias("_iv_end"))
    )
    cond = (
        (F.col(key) == F.col("_iv_key"))
        & (_part(t) == F.col("_part"))
        & (F.col(t) >= F.col("_iv_start"))
        & (F.col(t) <= F.col("_iv_end"))
    )
    return rows.join(iv, cond, "left_semi")


def clip_to_cutoff(
    rows: DataFrame,
    intervals: DataFrame,
    key: str,
    t: str,
    end: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows with ``t <= end`` of their key's interval (no lower bound), carrying the interval
    columns listed in ``carry``; keys without an interval lose all rows."""
    extra = [c for c in carry if c != end]
    iv = _for_each_part(intervals.select(key, end, *extra))
    return rows.withColumn("_part", _part(t)).join(iv, on=[key, "_part"], how="inner").where(F.col(t) <= F.col(end)).select(
        *rows.columns, *([end] if end in carry else []), *extra
    )


def attach_blocks(spine: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-joins per-key feature blocks onto a spine. Raises while running if a block has two rows for
    a key of the spine.

    Blocks made by ``groupBy(key)`` are hash-partitioned on the key already, so the chain of
    joins reuses that partitioning instead of reshuffling at every step, and so does the check."""
    out = spine.withColumn("_spine_row", F.monotonically_increasing_id())
    for b in blocks:
        out = out.join(b, on=key, how="left")
    return fail_on_repeats(out, [key, "_spine_row"], "a block has two rows for one key").drop("_spine_row")


def attach_codes(rows: DataFrame, codes: DataFrame, name: str) -> DataFrame:
    """Left-joins ``codes`` (unique on ``name``) onto detail rows. The codes are computed and measured first.
    Up to ``BROADCAST_BYTES`` they go to every task, so rows are not shuffled by a name that most of them may
    share; a larger table is joined by an ordinary shuffle."""
    codes = materialize(codes)
    width = F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) + 8 * len(codes.columns)
    size = codes.agg(F.sum(width)).first()[0] or 0
    return rows.join(F.broadcast(codes) if size <= BROADCAST_BYTES else codes, name, "left")
