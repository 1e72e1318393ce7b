"""Line-first quality rules: drop bad lines, then reject documents that lose too much.

Everything is a column expression, so the rules run inside the scan's stage
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of menus, notices and sign-up prompts; a line is not prose if they make up STOCK_PERCENT of it.
STOCK_PERCENT = 20
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "click here",
    "read more", "sign up", "subscribe to", "enable javascript", "skip to content", "share this", "lorem ipsum",
)
DEFAULTS = {"min_words": 50, "max_repeat_percent": 50, "max_lost_percent": 30, "max_mark_percent": 15, "min_menu_items": 4}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, which the optimiser would otherwise inline."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_fails(line: Column, max_mark_percent: int, min_menu_items: int) -> Column:
    """Whether a line is symbol noise, a menu, or boilerplate. Lines without a word pass."""
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    noisy = (marks > 2) & (marks * 100 > F.length(line) * max_mark_percent)
    menu = F.regexp_count(line, F.lit(r"\s[|»•·]\s|\s[|»•·]$")) >= min_menu_items - 1
    held = lambda low: reduce(add, (F.when(F.contains(low, F.lit(p)), len(p)).otherwise(0) for p in BOILERPLATE))
    stock = bound(F.lower(line), held)
    return noisy | menu | ((stock > 0) & (stock * 100 >= F.length(F.trim(line)) * STOCK_PERCENT))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included.

    Windows are compared by 64-bit hash: sorted with their positions, equal ones
    are neighbours, and the covered words follow from the gaps between positions.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeats = bound(F.sort_array(placed), lambda ordered: bound(F.sort_array(starts(ordered)), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(repeats)

    none = F.lit(0).cast("long")
    return F.when(F.size(words) < 3, none).otherwise(bound(windows, count))


def quality_rules(
    docs: DataFrame,
    min_words: int = DEFAULTS["min_words"],
    max_repeat_percent: int = DEFAULTS["max_repeat_percent"],
    max_lost_percent: int = DEFAULTS["max_lost_percent"],
    max_mark_percent: int = DEFAULTS["max_mark_percent"],
    min_menu_items: int = DEFAULTS["min_menu_items"],
    text_col: str = "text",
) -> DataFrame:
    """Add a ``quality`` struct to every row and leave the other columns as they are.

    Its fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed`` (too short or too repetitive),
    ``clean_text`` (the lines that pass, joined), ``lost_percent`` (share of
    characters in failed lines) and ``kept``. A null or empty text has no words
    and is rejected. An existing ``quality`` column is replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    long = lambda c: c.cast("long")

    def measures(part: Column) -> Column:
        lines = F.filter(part["lines"], lambda line: line.rlike(WORD))
        passed = F.filter(part["lines"], lambda line: ~line_fails(line, max_mark_percent, min_menu_items))
        return F.struct(
            long(F.size(part["words"])).alias("n_words"),
            long(F.length(F.array_join(part["words"], ""))).alias("word_chars"),
            long(F.regexp_count(part["text"], F.lit(SYMBOLS))).alias("n_symbols"),
            bound(lines, lambda x: long(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            repeated_words(part["words"]).alias("n_repeat_words"),
            F.array_join(passed, "\n").alias("clean_text"),
            F.length(part["text"]).alias("chars"),
        )

    def verdict(q: Column) -> Column:
        base_failed = (q["n_words"] < min_words) | (q["n_repeat_words"] * 100 > q["n_words"] * max_repeat_percent)
        lost = F.coalesce(F.try_divide((q["chars"] - F.length(q["clean_text"])) * 100.0, q["chars"]), F.lit(0.0))
        return F.struct(
            *(q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            base_failed.alias("base_failed"),
            q["clean_text"].alias("clean_text"),
            lost.alias("lost_percent"),
            (~base_failed & (lost <= max_lost_percent)).alias("kept"),
        )

    parts = F.struct(
        text.alias("text"),
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    # A generator is evaluated once; a filter on the verdict would repeat a plain expression.
    return docs.withColumn("quality", F.explode(F.transform(F.array(bound(parts, measures)), verdict)))
