"""Column expressions shared by batch and streaming operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The last epoch millisecond a Spark timestamp holds: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MS = 253402300799999

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, or 0.0 unless ``den`` is positive."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def percent_half_up(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half up to 2 decimals; 0.0 when ``den`` is 0.

    For non-negative counts the result is exact: the hundredths are
    ``floor((20000 * num + den) / (2 * den))``, computed in integers, so no
    binary fraction can tip a tie the wrong way.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    top = num * 20000 + den
    bottom = den * 2
    whole = (top - F.pmod(top, bottom)).cast("decimal(38,0)")
    hundredths = (whole / bottom.cast("decimal(38,0)")).cast("long")
    return F.when(den > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day) -> Column:
    """Timestamp literal for 00:00 UTC of ``day`` (a ``datetime.date``)."""
    return F.timestamp_seconds(F.lit(day.toordinal() - 719163) * _SECONDS_PER_DAY)


def epoch_ms_text_to_ts(text: Column | str) -> Column:
    """Epoch milliseconds written as decimal digits -> timestamp, else null.

    Only plain digit strings from 0 to ``MAX_EPOCH_MS`` qualify; anything
    else (signs, fractions, exponents, words, out of range) gives null
    instead of an error, so one bad record cannot fail a batch.
    """
    text = _col(text)
    ms = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))
    return F.when(ms <= MAX_EPOCH_MS, F.timestamp_millis(ms))


def integral_text_to_long(text: Column | str) -> Column:
    """A number written as text -> long when its value is integral, else null.

    ``4``, ``4.0`` and ``"4"`` give 4; ``4.5``, ``NaN``, words, exponents, spaces
    and values outside the long range give null. Going through a decimal keeps large
    ids exact, unlike a double.
    """
    text = _col(text)
    dec = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("decimal(38,18)"))
    return F.when(dec == F.floor(dec), dec.try_cast("long"))


def double_to_long_id(value: Column | str) -> Column:
    """A purchase id stored as a double -> long; NaN and null give null."""
    value = _col(value)
    return F.when(~F.isnan(value), value.try_cast("long"))


def stable_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped id derived from ``parts``: equal parts, equal id.

    Used where a retried micro-batch must reproduce the ids it wrote before.
    """
    h = F.md5(F.concat_ws("\u001f", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def sorted_text(items: Column | str, sep: str = ",") -> Column:
    """An array of ids as text, sorted by code point and joined by ``sep``."""
    return F.array_join(F.array_sort(_col(items)), sep)
