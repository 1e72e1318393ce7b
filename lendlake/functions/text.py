"""Column expressions for cleaning source text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, including the ideographic space U+3000.
_EDGE_SPACE = r"^[\s　]+|[\s　]+$"


def strip_space(col: Column | str) -> Column:
    """Remove white space at both ends (tabs and ideographic spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_code(col: Column | str, upper: bool = True, empty_as_null: bool = False) -> Column:
    """Trim a code, optionally upper-case it, optionally turn '' into null."""
    c = strip_space(col)
    if upper:
        c = F.upper(c)
    if empty_as_null:
        c = F.nullif(c, F.lit(""))
    return c


def clean_label(col: Column | str) -> Column:
    """Trim and lower-case a free-text label; an empty label is null."""
    return F.nullif(F.lower(strip_space(col)), F.lit(""))


def descending_text(col: Column | str, null_wins: bool = True) -> Column:
    """An order-reversing key for text: the smaller the text, the larger the
    key. Null gets the largest key when ``null_wins`` (null sorting before
    all text) and the smallest otherwise (null sorting after all text).

    The key is the UTF-8 bytes in hexadecimal with every digit complemented
    (0 <-> F), followed by 'Z', which sorts above every hexadecimal digit so
    that a prefix ranks above its extensions.
    """
    c = F.col(col) if isinstance(col, str) else col
    flipped = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(flipped, F.lit("Z")), F.lit("ZZ" if null_wins else ""))


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive Python datetime.

    Extract timestamps are local wall-clock times without a zone. A plain
    datetime literal would become a zoned timestamp in the session time zone;
    going through its ISO text keeps the wall-clock value exactly.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` value, read as
    wall-clock time. Built from the date and the time of day, so no session
    time zone (and no daylight-saving gap) can shift it."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
    clock = F.hour(c).cast("bigint") * F.lit(3_600_000_000) + F.minute(c).cast("bigint") * F.lit(60_000_000)
    seconds = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return day + clock + seconds


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (negative when earlier)."""
    return wall_clock_micros(end) - wall_clock_micros(start)
