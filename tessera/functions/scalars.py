"""Column expressions: safe division, rounding, calendar parts, recoding.

Every function returns a :class:`~pyspark.sql.Column`, so the work stays in
whole-stage generated code on the executors; there is no Python UDF here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.names import col

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Meteorological seasons by month number: Dec-Feb Winter, Mar-May Spring,
# Jun-Aug Summer, Sep-Nov Fall.
SEASON_OF_MONTH = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring", 5: "Spring",
    6: "Summer", 7: "Summer", 8: "Summer",
    9: "Fall", 10: "Fall", 11: "Fall",
}

# Seasons in calendar order, starting with the one that holds January.
SEASON_ORDER = ["Winter", "Spring", "Summer", "Fall"]


def _c(x: Column | str) -> Column:
    return col(x) if isinstance(x, str) else x


def divide(numerator: Column | str, denominator: Column | str, zero_rule: str = "null") -> Column:
    """``numerator / denominator`` with an explicit rule for a zero divisor.

    ``zero_rule="null"``: any zero divisor gives NULL (SQL style).
    ``zero_rule="ieee"``: x/0 is +Infinity or -Infinity by the sign of x, and
    0/0 gives NULL rather than NaN, because Spark sorts NaN above Infinity and a
    NaN would otherwise lead a descending ranking. NULL operands give NULL.
    """
    a, b = _c(numerator), _c(denominator)
    if zero_rule == "null":
        return F.try_divide(a, b)
    if zero_rule == "ieee":
        inf = F.lit(float("inf"))
        return (
            F.when(b == 0, F.when(a > 0, inf).when(a < 0, -inf))
            .otherwise(F.try_divide(a, b))
        )
    raise ValueError(f"zero_rule must be 'null' or 'ieee', not {zero_rule!r}")


def round_half_even(x: Column | str, places: int = 0) -> Column:
    """Round to ``places`` decimals with ties to even (``F.round`` rounds ties up)."""
    return F.bround(_c(x), places)


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def is_missing(x: Column | str, floating: bool = True) -> Column:
    """True when the value is NULL, or NaN for a floating column; never NULL."""
    c = _c(x)
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def sentinel_to_null(x: Column | str, sentinel: float) -> Column:
    """A code such as -200 that means "no value" becomes NULL."""
    return F.nullif(_c(x), F.lit(sentinel))


def indicator(condition: Column) -> Column:
    """1 where ``condition`` holds, otherwise 0; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def parse_date(x: Column | str, fmt: str = "M/d/yyyy") -> Column:
    """Parse date text; one-digit months and days are accepted, bad text gives NULL."""
    return F.try_to_date(_c(x), fmt)


def time_of_day_seconds(x: Column | str, fmt: str = "H:mm:ss") -> Column:
    """Seconds since midnight of ``HH:MM:SS`` text; bad text gives NULL."""
    ts = F.try_to_timestamp(_c(x), F.lit(fmt))
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def day_type(date: Column | str) -> Column:
    """``Weekend`` on Saturday and Sunday, otherwise ``Weekday``; NULL date gives NULL."""
    d = _c(date)
    # weekday(): 0 is Monday ... 6 is Sunday.
    return F.when(d.isNotNull(), F.when(F.weekday(d) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday")))


def time_type(time_text: Column | str) -> Column:
    """``PM`` from 12:00:00 inclusive, otherwise ``AM``; unreadable time gives NULL."""
    secs = time_of_day_seconds(time_text)
    return F.when(secs.isNotNull(), F.when(secs >= 12 * 3600, F.lit("PM")).otherwise(F.lit("AM")))


def month_name(date: Column | str) -> Column:
    """Full English month name of a date."""
    return recode(F.month(_c(date)), dict(enumerate(MONTH_NAMES, start=1)))


def season(date: Column | str) -> Column:
    """Season of a date: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    return recode(F.month(_c(date)), SEASON_OF_MONTH)


def recode(x: Column | str, mapping: Mapping) -> Column:
    """Dictionary lookup; a value missing from ``mapping`` becomes NULL.

    The map is a literal inside the expression, so it suits small code lists.
    For a large lookup, join to a table instead.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(x))


def level_rank(x: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of the value in an ordered level list; NULL when unknown."""
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, _c(x)), F.lit(0)).cast("int")


def safe_log(x: Column | str) -> Column:
    """Natural logarithm; NULL for values <= 0 or NULL."""
    c = _c(x)
    return F.when(c > 0, F.ln(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, two timestamps of one kind, fractions kept; no time zone plays a part."""
    gap = _c(end) - _c(start)
    days, hours, minutes = (F.extract(F.lit(unit), gap).cast("bigint") for unit in ("DAY", "HOUR", "MINUTE"))
    return (days * 86400 + hours * 3600 + minutes * 60).cast("double") + F.extract(F.lit("SECOND"), gap).cast("double")


def instant(time: Column | str) -> Column:
    """A timestamp without time zone as the moment it is in UTC, so that gaps between times stay as they are."""
    return F.timestamp_seconds(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time))


def hour_start(time: Column | str) -> Column:
    """The start of a timestamp's clock hour, as a timestamp without time zone."""
    return F.concat(F.substring(_c(time).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
