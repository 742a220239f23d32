"""Scalar column helpers.

Every log time is a UTC instant.  Sessions that run adlens jobs use the UTC
session time zone (see :func:`adlens.sources.session.use_utc`), so ``to_date``
and ``date_format`` give UTC calendar values.  Day filters are written as
half-open ranges of timestamp literals so that Parquet min/max statistics can
skip row groups (the filter shows up under ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.config import NULL_TEXT


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(value) -> dt.datetime:
    """Midnight UTC of a day, as a time-zone-aware ``datetime``."""
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def day_range_filter(ts: str | Column, start, end=None) -> Column:
    """``ts`` falls on a UTC day from ``start`` to ``end`` inclusive.

    Written as ``ts >= start 00:00 AND ts < (end + 1 day) 00:00`` so that the
    predicate reaches the Parquet scan.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    end = start if end is None else end
    lo = day_start(start)
    hi = day_start(as_date(end) + dt.timedelta(days=1))
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def minute_text(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm`` text (UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd HH:mm")


def null_text(c: str | Column) -> Column:
    """Column as text with NULL replaced by the literal ``'null'``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def is_json(c: str | Column) -> Column:
    """Whether the whole text is one JSON value in standard notation.

    Spark's readers stop after the first value.  Only text that is a single value
    can stand both in an array and behind a key, so what follows it shows up.
    """
    col = F.col(c) if isinstance(c, str) else c
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_array = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"value":'), col, F.lit("}")), "value string", strict)
    return F.coalesce((F.size(in_array) == 1) & in_object["value"].isNotNull(), F.lit(False))


def json_text(c: str | Column, key: str) -> Column:
    """Value at a top-level JSON key as text; NULL for bad JSON or a missing key."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_json(col), F.get_json_object(col, f"$.{key}"))


def json_int(c: str | Column, key: str) -> Column:
    """Integer at a top-level JSON key; NULL when absent, malformed or no whole number (text such as ``"7"`` is none)."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.try_variant_get(F.try_parse_json(col), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", json_text(col, key).try_cast("int"))


def rounded_mean(c: str | Column, places: int, scale: int = 4) -> Column:
    """Mean of a decimal column with ``scale`` digits, rounded once, half away from zero; NULL without values.

    The exact sum and the count meet in whole numbers, because a decimal division
    would round before the rounding asked for.
    """
    total = F.sum((F.col(c) if isinstance(c, str) else c) * F.lit(10**scale).cast("decimal(5,0)")).cast("decimal(38,0)")
    unit = F.lit(10 ** (scale - places)).cast("decimal(5,0)") * F.count(c).cast("decimal(20,0)")
    steps = F.call_function("div", 2 * F.abs(total) + unit, 2 * unit)
    return F.when(F.count(c) > 0, (F.signum(total.cast("double")) * steps.cast("double")) / 10**places)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (sub-second part dropped)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(col)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
