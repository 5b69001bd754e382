"""Column expressions shared by the heat jobs.

All time arithmetic works on epoch microseconds of TIMESTAMP_NTZ values, so results never
depend on the session time zone. Every division goes through ``safe_div``: with ANSI mode on,
a plain ``/`` raises on a zero divisor, and MLlib rejects the infinities a non-ANSI division
would give.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal; constant-folded, so filters on it reach the Parquet scan."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` of two TIMESTAMP_NTZ in whole microseconds. Subtraction keeps to the
    written times, whereas ``timestamp_diff`` converts them through the session zone."""
    # whole numbers all the way, as decimals are slower
    return F.call_function("div", later - earlier, F.lit(timedelta(microseconds=1)))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return micros_between(F.col(ts) if isinstance(ts, str) else ts, ntz(_EPOCH))


def from_epoch_micros(us: Column | str) -> Column:
    """Inverse of ``epoch_micros``: a TIMESTAMP_NTZ from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", F.col(us) if isinstance(us, str) else us, ntz(_EPOCH))


def from_epoch_seconds(s: Column | str) -> Column:
    """A TIMESTAMP_NTZ from whole epoch seconds."""
    return F.timestamp_add("SECOND", F.col(s) if isinstance(s, str) else s, ntz(_EPOCH))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds; null if either side is null."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_SECOND))


def floor_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of the second that contains ``ts`` (floor, also before 1970)."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("long")


def is_whole_second(ts: Column | str) -> Column:
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_SECOND)) == 0


def round_to_minute(ts: Column | str) -> Column:
    """Nearest whole minute since 1970-01-01 as a TIMESTAMP_NTZ; exact half minutes go to the
    even minute (banker's rounding), as calendar rounding to minutes does."""
    minute_no = F.bround(epoch_micros(ts) / F.lit(float(MICROS_PER_MINUTE)), 0).cast("long")
    return F.timestamp_add("MINUTE", minute_no, ntz(_EPOCH))


def in_calendar_year(ts: Column | str, year: int) -> Column:
    """``ts`` falls in the given calendar year, written as a range so it can be pushed down."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(f"{year:04d}-01-01 00:00:00")) & (col < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE; null when either side is null or ``den`` is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def prefix_code(prefix: str, code: Column | str) -> Column:
    """Turns code 104 into ``'VDSYP_104'`` for a prefix ``'VDSYP_'``."""
    code = F.col(code) if isinstance(code, str) else code
    return F.concat(F.lit(prefix), code.cast("string"))


def recode_exact(col: Column | str, mapping: dict[str, int]) -> Column:
    """Exact-match recode; values outside ``mapping`` (and null) give null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for value, code in mapping.items():
        expr = F.when(col == F.lit(value), F.lit(code)) if expr is None else expr.when(col == F.lit(value), F.lit(code))
    return expr.cast("int")


def recode_binary(col: Column | str, value: str, hit: int, miss: int) -> Column:
    """``hit`` for exactly ``value``; ``miss`` otherwise, null included."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit(value), F.lit(hit)).otherwise(F.lit(miss)).cast("int")


def recode_contains(col: Column | str, substrings: list[tuple[str, int]], default: int) -> Column:
    """First listed substring found in the text gives its code; else ``default``, null included.
    Matching is exact and case-sensitive."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for sub, code in substrings:
        cond = F.coalesce(col.contains(F.lit(sub)), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")
