"""Date and time parsing with explicit, strict spellings.

Each accepted spelling is matched by a regular expression first and then
parsed with a strict pattern, so impossible dates (30 February) and junk give
null instead of an error under ANSI mode.  Offsets are dropped and the wall
clock is kept, which is why the result is ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted archive spellings, as regular expressions over the whole string.
_STAMP = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})( UTC|[+-]\d{2}:\d{2})$"
_ISO_DAY = r"^\d{4}-\d{1,2}-\d{1,2}$"
_DAY_FIRST = r"^\d{2}/\d{2}/\d{4}$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_news_time(col: Column | str) -> Column:
    """Parse an archive date string to a wall-clock ``timestamp_ntz``.

    Spellings: ``yyyy-MM-dd HH:mm:ss UTC``, the same with an offset such as
    ``-04:00`` and with ``T`` or a space before the time, ``yyyy-MM-dd``,
    ``yyyy-M-d`` and ``dd/MM/yyyy``.  Anything else gives null.
    """
    s = _c(col)
    day_part = F.regexp_extract(s, _STAMP, 1)
    time_part = F.regexp_extract(s, _STAMP, 2)
    good_stamp = (
        s.rlike(_STAMP)
        & F.try_to_date(day_part, "yyyy-MM-dd").isNotNull()
        & time_part.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")
    )
    return (
        F.when(good_stamp, F.to_timestamp_ntz(F.concat_ws(" ", day_part, time_part), F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(_ISO_DAY), F.try_to_date(s, "yyyy-M-d").cast("timestamp_ntz"))
        .when(s.rlike(_DAY_FIRST), F.try_to_date(s, "dd/MM/yyyy").cast("timestamp_ntz"))
    )


def parse_page_date(col: Column | str) -> Column:
    """Parse a page's publication stamp to a date.

    Accepts an ISO date or date-time (the date part is kept, any offset is
    ignored) or an English date such as ``May 02, 2019`` or ``May 2, 2019``.
    """
    s = strip_text_simple(_c(col))
    iso = F.regexp_extract(s, r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$", 1)
    english = F.regexp_extract(s, r"^([A-Za-z]+ \d{1,2}, \d{4})$", 1)
    return F.coalesce(
        F.when(F.length(iso) > 0, F.try_to_date(iso, "yyyy-MM-dd")),
        F.when(F.length(english) > 0, F.coalesce(
            F.try_to_date(english, "MMMM d, yyyy"), F.try_to_date(english, "MMM d, yyyy"))),
    )


def strip_text_simple(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, tabs and newlines included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, ``yyyy-MM-dd`` and ``yyyyMMdd`` of a timestamp or date."""
    t = _c(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "iso_day": F.date_format(t, "yyyy-MM-dd"),
        "compact_day": F.date_format(t, "yyyyMMdd"),
    }
