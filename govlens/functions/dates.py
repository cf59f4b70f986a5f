"""Date and time parsing of export text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from govlens.functions.text import strip

# Accepted date layouts: (name, whole-text regex with year, month, day groups).
# The default reads year-month-day with hyphens only; the lenient preset also reads
# year-first slashes and month-first slashes.
ISO_DATE = ("iso", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3))
YEAR_SLASH = ("year_slash", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", (1, 2, 3))
MONTH_SLASH = ("month_slash", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2))

STRICT_DATE_FORMATS = (ISO_DATE,)
LENIENT_DATE_FORMATS = (ISO_DATE, YEAR_SLASH, MONTH_SLASH)

_SIGNIN = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
           r"(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$")


def _try_make_date(y: Column, m: Column, d: Column) -> Column:
    return F.call_function("try_make_timestamp_ntz", y, m, d, F.lit(0), F.lit(0),
                           F.lit(0)).cast("date")


def parse_date(c: Column | str, formats=STRICT_DATE_FORMATS) -> Column:
    """Calendar date from stripped text in one of ``formats``; null otherwise."""
    s = strip(c)
    out = None
    for _, pattern, (yi, mi, di) in formats:
        parts = [F.regexp_extract(s, pattern, i).try_cast("int") for i in (yi, mi, di)]
        parsed = _try_make_date(*parts)
        out = (F.when(s.rlike(pattern), parsed) if out is None
               else out.when(s.rlike(pattern), parsed))
    return out


def iso_date_text(c: Column | str, formats=STRICT_DATE_FORMATS) -> Column:
    """``YYYY-MM-DD`` text of a parsed date, null when the text cannot be read."""
    return F.date_format(parse_date(c, formats), "yyyy-MM-dd")


def parse_signin(c: Column | str) -> Column:
    """Zone-less timestamp from sign-in text.

    Reads year-month-day (one- or two-digit month and day), optionally followed by a
    space or ``T`` and hours:minutes:seconds; a date alone means midnight. ``never`` in
    any case, blanks and any other text give null.
    """
    s = strip(c)
    part = [F.regexp_extract(s, _SIGNIN, i) for i in range(1, 7)]
    hms = [F.when(p == "", F.lit(0)).otherwise(p.try_cast("int")) for p in part[3:]]
    made = F.call_function("try_make_timestamp_ntz", part[0].try_cast("int"), part[1].try_cast("int"),
                           part[2].try_cast("int"), hms[0], hms[1], hms[2])
    return F.when(s.rlike(_SIGNIN), made)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
