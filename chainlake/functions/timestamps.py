"""Time columns.

Hedera keys transactions by ``"seconds.nanos"`` strings.  Spark timestamps keep only
microseconds, so comparisons and joins use exact ``long`` nanoseconds instead.  Calendar
days are derived arithmetically from epoch seconds, so they are UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1_000_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def consensus_ns(c: Column | str) -> Column:
    """``"seconds.nanos"`` text to integer nanoseconds.

    A fraction shorter than nine digits is right-padded (``"5.5"`` is 5.5 s); text that is
    not a number gives null.
    """
    c = _col(c)
    seconds = F.substring_index(c, ".", 1).try_cast("bigint")
    fraction = F.when(F.instr(c, ".") > 0, F.substring_index(c, ".", -1)).otherwise(F.lit(""))
    nanos = F.when(F.length(fraction) == 0, F.lit(0).cast("bigint")).otherwise(
        F.rpad(fraction, 9, "0").try_cast("bigint"))
    return seconds * F.lit(NANOS_PER_SECOND) + nanos


def whole_seconds(ns: Column | str) -> Column:
    """Floor of nanoseconds / 10^9, computed exactly (a double quotient would round up)."""
    return F.floor(_col(ns).cast("decimal(20,0)") / F.lit(NANOS_PER_SECOND)).cast("bigint")


def consensus_text(ns: Column | str) -> Column:
    """Integer nanoseconds back to canonical ``"seconds.nanos"`` text (nine fraction digits)."""
    ns = _col(ns)
    seconds = whole_seconds(ns)
    nanos = ns - seconds * F.lit(NANOS_PER_SECOND)
    return F.concat(seconds.cast("string"), F.lit("."), F.lpad(nanos.cast("string"), 9, "0"))


def date_of_epoch_seconds(seconds: Column) -> Column:
    """UTC calendar day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def consensus_date(c: Column | str) -> Column:
    """UTC day of the consensus second of a ``"seconds.nanos"`` string."""
    return date_of_epoch_seconds(whole_seconds(consensus_ns(c)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp column, independent of the session time zone."""
    return date_of_epoch_seconds(F.unix_seconds(_col(ts)))


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text such as ``2024-06-01T00:00:00Z`` to a timestamp (null when unreadable)."""
    return F.try_to_timestamp(_col(c))


def xrp_close_date(c: Column | str) -> Column:
    """Day of an XRP human close time such as ``2023-Jan-05 23:59:51.000000000 UTC``."""
    return F.try_to_date(F.substring_index(_col(c), " ", 1), "yyyy-MMM-dd")


def xrp_close_time(c: Column | str) -> Column:
    """Timestamp of an XRP human close time; the trailing ``UTC`` is read as offset zero."""
    c = _col(c)
    text = F.concat(F.substring_index(c, " ", 2), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MMM-dd HH:mm:ss[.SSSSSSSSS]X"))
