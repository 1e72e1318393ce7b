"""Report formatting: date labels, percentage text and display widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-point ranges of East Asian wide and full-width characters, which take
# two columns on screen and in spreadsheet cells.
WIDE_RANGES = [
    ("1100", "115F"),
    ("2E80", "A4CF"),
    ("AC00", "D7A3"),
    ("F900", "FAFF"),
    ("FE30", "FE4F"),
    ("FF00", "FF60"),
    ("FFE0", "FFE6"),
]

WIDE_CLASS = "[" + "".join(f"\\x{{{lo}}}-\\x{{{hi}}}" for lo, hi in WIDE_RANGES) + "]"


def display_length(col: Column | str) -> Column:
    """Characters of ``col``, wide characters counting as two."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c) + F.regexp_count(c, F.lit(WIDE_CLASS))


def percent_text(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """The exact ratio times 100, rounded half up to ``digits`` decimals, with
    a trailing '%'. Integer arithmetic keeps the rounding exact; a zero or
    null denominator gives null text."""
    scale = 10 ** digits
    num = numerator.cast("decimal(28,0)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(28,0)")
    doubled = num * F.lit(200 * scale) + den
    # Division of decimals rounds its quotient, so take the remainder off and divide evenly.
    units = F.call_function("div", doubled - F.pmod(doubled, den * F.lit(2)), den * F.lit(2))
    whole = F.floor(units / F.lit(scale)).cast("bigint").cast("string")
    frac = F.lpad(F.pmod(units, F.lit(scale)).cast("string"), digits, "0")
    text = F.concat(whole, F.lit("."), frac, F.lit("%")) if digits else F.concat(whole, F.lit("%"))
    return F.when(den.isNotNull() & numerator.isNotNull(), text)


def day_label(col: Column | str) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def month_label(col: Column | str) -> Column:
    return F.date_format(col, "yyyy-MM")


def chinese_date_label(col: Column | str) -> Column:
    """Four-digit year, '年', two-digit month, '月', two-digit day, '日'."""
    return F.date_format(col, "yyyy'年'MM'月'dd'日'")


def iso_week_label(col: Column | str) -> Column:
    """ISO week-based year, '-W', two-digit ISO week number."""
    c = F.col(col) if isinstance(col, str) else col
    year = F.extract(F.lit("YEAROFWEEK"), c)
    week = F.weekofyear(c)
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0"))


def format_percent(df, rate_cols, digits: int = 2):
    """Add ``<rate>_pct`` text beside each declared rate column: the rate
    times 100, rounded half up on its decimal value to ``digits`` places,
    with a trailing '%'. A null rate gives null text."""
    out = df
    for c in rate_cols:
        scaled = F.round((F.col(c) * F.lit(100)).cast("decimal(38,10)"), digits)
        text = F.concat(scaled.cast(f"decimal(38,{digits})").cast("string"), F.lit("%"))
        out = out.withColumn(f"{c}_pct", F.when(F.col(c).isNotNull(), text))
    return out
