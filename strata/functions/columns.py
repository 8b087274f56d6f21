"""Scalar column helpers shared by the reports and loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(text: Column | str) -> Column:
    """True when text is neither NULL nor ''; white space alone counts as filled."""
    text = _col(text)
    return text.isNotNull() & (text != F.lit(""))


def decode_codes(code: Column | str, mapping: dict, default: str) -> Column:
    """Map exact codes to labels; unknown codes and NULL take ``default``."""
    code = _col(code)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == F.lit(key), F.lit(label)) if out is None
               else out.when(code == F.lit(key), F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def fill_sentinel(value: Column | str, sentinel=-1) -> Column:
    """Replace a missing value with the sentinel (-1, or '-1' for text)."""
    return F.coalesce(_col(value), F.lit(sentinel))


def stamp_load_time(at: Column | str, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, as timestamp_ntz.

    ``at`` is an instant (a TIMESTAMP such as a file's modification time or
    a literal fixed by the caller), so a rerun of the same batch stamps the
    same time whatever the session's time zone.
    """
    return F.convert_timezone(None, F.lit(zone), _col(at))


# Grain names accepted by ``time_bucket_label``: English names and the
# Russian ones used by the dashboard parameter (minute, hour, day, week).
GRAINS = {
    "minute": "minute", "Минута": "minute",
    "hour": "hour", "Час": "hour",
    "day": "day", "День": "day",
    "week": "week", "Неделя": "week",
}


def time_bucket_label(ts: Column | str, grain: str) -> Column:
    """Text label of a timestamp's bucket; labels sort in time order.

    minute 'yyyy-MM-dd HH:mm', hour 'yyyy-MM-dd HH', day 'yyyy-MM-dd', and
    week the ISO week-numbering year, '-', and the two-digit ISO week
    (2023-01-01 is '2022-52'). NULL stays NULL. Labels of a wall-clock
    (timestamp_ntz) value come from its own digits, so they never depend on
    the session's time zone (a local time skipped by a clock change keeps
    its label).
    """
    ts = _col(ts)
    try:
        unit = GRAINS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}") from None
    if unit in ("minute", "hour", "day"):
        return wall_clock_prefix(ts, unit)
    day = F.to_date(ts)
    year = F.extract(F.lit("YEAROFWEEK"), day)
    return F.concat(year.cast("string"), F.lit("-"),
                    F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


_PREFIX = {"minute": 16, "hour": 13, "day": 10}


def wall_clock_prefix(ts: Column | str, unit: str) -> Column:
    """'yyyy-MM-dd HH:mm' cut to the minute, hour or day; sorts in time order."""
    return F.substring(_col(ts).cast("string"), 1, _PREFIX[unit])


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
