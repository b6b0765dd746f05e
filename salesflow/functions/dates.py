"""Sale-date parsing over the several formats that delivered feeds use.

The parse is two cheap passes of built-in expressions:

1. :func:`date_parts` matches the text once, against one pattern of all accepted
   layouts, and splits it into ``separator, year, a, b, hour, minute, second,
   fraction``. ``a`` is the month and ``b`` the day, except in the ambiguous
   ``d/M/yyyy`` and ``d-M-yyyy`` layouts, which alone have a separator. Any other
   text has no parts.
2. :func:`timestamp_from_parts` builds the value with ``try_make_timestamp_ntz``,
   which yields null for dates that do not exist.

Callers stage the parts as a column of their own (see
:func:`salesflow.operators.cleaning.parse_dates`), so they are computed once
per row instead of once per use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d, then optionally ' ' or 'T' and H:mm[:ss[.fraction]], then optionally
# 'Z' or a UTC offset, which is dropped (the written wall time is kept).
ISO_DATE = (
    r"(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?"
)
SLASH_YMD = r"(\d{4})/(\d{1,2})/(\d{1,2})"
COMPACT_YMD = r"(\d{4})(\d{2})(\d{2})"
# d/M/yyyy or d-M-yyyy (the same separator, group 15 of the whole pattern, twice).
DAY_MONTH_YEAR = r"(\d{1,2})([/-])(\d{1,2})\15(\d{4})"
ANY_DATE = rf"(?s)^(?:{ISO_DATE}|{SLASH_YMD}|{COMPACT_YMD}|{DAY_MONTH_YEAR}|.*)$"
# Groups of the layouts that did not match are empty.
_PARTS = "$15|$1$8$11$17|$2$9$12$14|$3$10$13$16|$4|$5|$6|$7"

MIN_YEAR = 1677
MAX_YEAR = 2262


def canonical_date_text(s: Column) -> Column:
    """The parts of a trimmed date text, joined by bars; null when it has no accepted layout (see module doc)."""
    return F.nullif(F.regexp_replace(s, ANY_DATE, _PARTS), F.lit("|||||||"))


def date_parts(s: Column) -> Column:
    return F.split(canonical_date_text(s), r"\|")


def _part(parts: Column, i: int) -> Column:
    # Tested first: a failing cast costs far more than this.
    return F.when(parts[i] != "", parts[i].cast("int"))


def timestamp_from_parts(parts: Column, day_first: bool = True) -> Column:
    """The ``timestamp_ntz`` of a date's parts; null when they are no real moment."""
    y, a, b, hh, mi = (_part(parts, i) for i in range(1, 6))
    hh, mi = F.coalesce(hh, F.lit(0)), F.coalesce(mi, F.lit(0))
    zero = F.lit(0).cast("decimal(8,6)")
    sec = F.when(parts[6] != "", F.concat(parts[6], F.lit("."), parts[7], F.lit("0")).cast("decimal(8,6)")).otherwise(zero)
    month_first = F.when((hh < 24) & (mi < 60) & (sec < 60), F.try_make_timestamp_ntz(y, a, b, hh, mi, sec))
    # Only dates without a time are ambiguous.
    day_before_month = F.when(parts[0] != "", F.try_make_timestamp_ntz(y, b, a, F.lit(0), F.lit(0), zero))
    return F.coalesce(day_before_month, month_first) if day_first else F.coalesce(month_first, day_before_month)


def within_year_range(ts: Column) -> Column:
    """The value when its year lies in 1677-2262, else null."""
    return F.when(F.year(ts).between(MIN_YEAR, MAX_YEAR), ts).cast("timestamp_ntz")


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since 1970-01-01 of a ``timestamp_ntz``, reading it as UTC.

    Built from the value's own fields, so the session time zone plays no part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(ts.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction
    return (
        days * 86_400_000
        + F.hour(ts).cast("long") * 3_600_000
        + F.minute(ts).cast("long") * 60_000
        + F.floor(seconds * 1000).cast("long")
    )
