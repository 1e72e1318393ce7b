"""Sequences of stages that many cases have in common.

Paths grow by one stage at a time. A case that contains a path is kept with the
earliest event at which the path can end, so one join with the case's later
events finds every longer path that it contains. Only paths that enough cases
contain are extended: a longer path never has more cases. No case's events are
gathered into one list, and paths may be of any length.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import shared_dir


def frequent_paths(events: DataFrame, case: str, stage: str, order: list[str], min_share: str = "0.01") -> DataFrame:
    """Every path (``path``, its stages in order) that at least ``min_share`` of
    all cases contain, with ``cases`` and ``share``.

    Other events may lie between those of a path. ``order`` orders the events of a
    case; events equal in it and in their stage count once.
    """
    shared_dir(events.sparkSession)
    steps = events.select(
        F.col(case).alias("_case"), F.col(stage).alias("_stage"), F.struct(*order, stage).alias("_at")
    ).distinct().checkpoint(eager=True)
    total = steps.agg(F.count_distinct("_case")).first()[0]
    enough = F.lit(Decimal(min_share) * total)

    def counted(reached: DataFrame) -> DataFrame:
        return reached.groupBy("path").agg(F.count("*").alias("cases")).where(F.col("cases") >= enough)

    reached = steps.groupBy("_case", F.array("_stage").alias("path")).agg(F.min("_at").alias("_end"))
    found = None
    while True:
        reached = reached.checkpoint(eager=True)
        frequent = counted(reached).checkpoint(eager=True)
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found.withColumn("share", F.col("cases") / F.lit(max(total, 1)))
        longer = reached.join(frequent, "path", "left_semi").join(steps, "_case").where(F.col("_at") > F.col("_end"))
        reached = longer.groupBy("_case", F.concat("path", F.array("_stage")).alias("path")).agg(F.min("_at").alias("_end"))
