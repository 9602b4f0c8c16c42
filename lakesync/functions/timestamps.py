"""Time parsing and formatting as built-in column expressions.

Everything stays inside whole-stage code generation: no Python runs per row.
The session time zone must be UTC (see ``lakesync.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts the school information system uses for its change time.
CHANGE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ssX")
CHANGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}\.\d{3}|T\d{2}:\d{2}:\d{2}Z)$"

# ISO-8601 instants as the directory feeds send them: a 'T' separator, up to
# seven fraction digits, and either 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,7})?(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_change_time(c: Column | str) -> Column:
    """Read a warehouse change time in either layout as a UTC timestamp.

    NULL or text in neither layout gives NULL.
    """
    c = _col(c)
    # The second format alone would also read offsets.
    return F.when(c.rlike(CHANGE_TIME_PATTERN), F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in CHANGE_TIME_FORMATS]))


def is_iso_instant(c: Column | str) -> Column:
    """True when the text is an ISO-8601 instant with a zone (NULL stays NULL)."""
    return _col(c).rlike(ISO_INSTANT_PATTERN)


def parse_iso_instant(c: Column | str, strict: bool = False) -> Column:
    """ISO-8601 text with 'Z' or an offset to a UTC timestamp.

    Fractions beyond microseconds are cut, not rounded.  Text of any other
    shape gives NULL, or fails the job when ``strict``.
    """
    c = _col(c)
    parsed = F.when(is_iso_instant(c), c.try_cast("timestamp"))
    if strict:
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("not an ISO-8601 instant: "), c)),
        ).otherwise(parsed).cast("timestamp")
    return parsed


def timestamp_text(c: Column | str) -> Column:
    """Datetime as 'yyyy-MM-dd HH:mm:ss', with a fraction only when non-zero."""
    return _col(c).cast("string")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")
