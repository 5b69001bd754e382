"""Building blocks shared by the heat jobs: the spine of heats, the blow interval, the cleaned
operation log and its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatkit.functions.scalars import in_calendar_year
from heatkit.operators.checks import fail_on_repeats
from heatkit.operators.joins import attach_blocks, attach_codes
from heatkit.plans import steel
from heatkit.sources.tables import HeatSources

KEY = steel.KEY


def spine(src: HeatSources) -> DataFrame:
    """Every heat of the train spine (``split`` 'train', with labels) and of the test spine
    ('test', labels null)."""
    train = src.heat_target.select(KEY, F.lit("train").alias("split"), "TST", "C")
    test = src.heat_submission.select(
        KEY, F.lit("test").alias("split"), F.lit(None).cast("double").alias("TST"), F.lit(None).cast("double").alias("C")
    )
    return train.unionByName(test)


def spine_keys(src: HeatSources) -> DataFrame:
    return spine(src).select(KEY)


def on_spine(src: HeatSources, block: DataFrame) -> DataFrame:
    """One row per spine heat with the block's columns; heats without a row get nulls."""
    return attach_blocks(spine_keys(src), [block], KEY)


def dated_log(chronom: DataFrame) -> DataFrame:
    """Operation-log rows whose start falls in the plant year; other rows are misdated."""
    return chronom.where(in_calendar_year("VR_NACH", steel.YEAR))


def misdated_log(chronom: DataFrame) -> DataFrame:
    """Operation-log rows whose start does not fall in the plant year (or is missing)."""
    return chronom.where(~F.coalesce(in_calendar_year("VR_NACH", steel.YEAR), F.lit(False)))


def blow_rows(chronom: DataFrame) -> DataFrame:
    """Dated log rows of the main oxygen blow, name compared exactly."""
    return dated_log(chronom).where(F.col("NOP") == F.lit(steel.BLOW))


def blow_intervals(chronom: DataFrame) -> DataFrame:
    """One row per heat with a blow: ``VR_NACH`` (start), ``VR_KON`` (end) and ``O2``. Raises
    while running if a heat has two dated blow rows."""
    rows = blow_rows(chronom).select(KEY, "VR_NACH", "VR_KON", "O2")
    return fail_on_repeats(rows, [KEY], "a heat has two blow rows")


def operation_vocabulary_of(log: DataFrame, train_keys: DataFrame) -> DataFrame:
    """Distinct operation names of the train heats' dated rows with their 0-based position in
    code-point order (``NOP_le``) and row count. Sorting runs over distinct names only, a
    set bounded by the shop's operation list, not by the log."""
    counts = log.join(train_keys, KEY, "left_semi").groupBy("NOP").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("NOP")
    return counts.select("NOP", (F.row_number().over(w) - 1).cast("int").alias("NOP_le"), "n_rows")


def cleaned_log(chronom: DataFrame, train_keys: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Dated log rows without the row label, with ``NOP_le`` from the train vocabulary
    (-1 for names outside it). ``vocab`` (``NOP``, ``NOP_le``) defaults to the vocabulary of
    ``chronom`` itself."""
    log = dated_log(chronom).drop("row_label")
    vocab = (vocab if vocab is not None else operation_vocabulary_of(log, train_keys)).select("NOP", "NOP_le")
    return attach_codes(log, vocab, "NOP").select(
        KEY, "NOP", "VR_NACH", "VR_KON", "O2", F.coalesce(F.col("NOP_le"), F.lit(-1)).cast("int").alias("NOP_le")
    )
