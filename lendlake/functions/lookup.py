"""Risk bands as a column expression.

A price list has a handful of bands whatever the size of the ledgers. As a CASE
expression they run inside whole-stage code generation, without a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

#: More bands than this are joined instead (``operators.profiles.assign_tier``).
MAX_CASE_BANDS = 64


def tier_expression(bands: Iterable[Row], score: Column | str, unknown: str = "UNKNOWN") -> Column:
    """CASE expression placing ``score`` in the band ``lo <= score < hi``.

    A null bound is open. Overlapping bands are rejected, so the order of the
    WHEN branches cannot change a result. A null or uncovered score gives
    ``unknown``.
    """
    s = F.col(score) if isinstance(score, str) else score
    spans = sorted(
        ((r.lo, r.hi, r.risk_tier) for r in bands),
        key=lambda t: (float("-inf") if t[0] is None else t[0]),
    )
    for (lo1, hi1, t1), (lo2, hi2, t2) in zip(spans, spans[1:]):
        if hi1 is None or (lo2 is None) or hi1 > lo2:
            raise ValueError(f"risk bands {t1!r} and {t2!r} overlap")
    expr = None
    for lo, hi, tier in spans:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (s >= F.lit(lo))
        if hi is not None:
            cond = cond & (s < F.lit(hi))
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    if expr is None:
        return F.lit(unknown)
    return F.when(s.isNull(), F.lit(unknown)).otherwise(expr.otherwise(F.lit(unknown)))
