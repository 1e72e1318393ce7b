"""Ordered stage funnels over process events.

A case reaches its first stage at the earliest event of that stage, and each
later stage at its earliest event strictly after the previous stage was
reached; an unreached stage ends the case. The reach times found so far are
carried along: each further stage is one left join with its events on the
case key and a grouped minimum, which needs no shuffle of its own. No case's
events are ever gathered into one list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import clean_code

STAGES = ["APPLY", "REVIEW", "APPROVE", "DRAW"]


def reach_column(stage: str) -> str:
    return f"{stage.lower()}_at"


def stage_reach_times(
    events: DataFrame,
    case_col: str = "app_id",
    stage_col: str = "stage",
    time_col: str = "event_at",
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """One row per case that reached the first stage, with one reach-time
    column per stage (null when not reached). Stage text is trimmed and
    upper-cased; other stages are ignored. Repeated deliveries of an event
    cannot change a minimum, so they need no removal here."""
    ev = events.select(case_col, clean_code(stage_col).alias("_stage"), F.col(time_col).alias("_t")).where(
        F.col("_stage").isin(list(stages))
    )
    reached = [reach_column(stages[0])]
    reach = ev.where(F.col("_stage") == stages[0]).groupBy(case_col).agg(F.min("_t").alias(reached[0]))
    for stage in stages[1:]:
        step = ev.where(F.col("_stage") == stage).select(case_col, "_t")
        after = F.when(F.col("_t") > F.col(reached[-1]), F.col("_t"))
        reach = (
            reach.join(step, case_col, "left")
            .groupBy(case_col, *reached)
            .agg(F.min(after).alias(reach_column(stage)))
        )
        reached.append(reach_column(stage))
    return reach


def last_stage_reached(stages: Sequence[str] = STAGES) -> F.Column:
    """Name of the furthest stage reached, from the reach-time columns."""
    expr = F.lit(None).cast("string")
    for stage in stages:
        expr = F.when(F.col(reach_column(stage)).isNotNull(), F.lit(stage)).otherwise(expr)
    return expr


def stage_counts(reach: DataFrame, by: Sequence[str], stages: Sequence[str] = STAGES) -> DataFrame:
    """Cases reaching each stage per group, one row per group and stage, with
    drop-off and step conversion against the previous stage. Every stage
    appears for every group, with 0 where no case reached it."""
    wide = reach.groupBy(*by).agg(*[F.count(reach_column(s)).alias(s) for s in stages])
    pairs = [
        F.struct(
            F.lit(s).alias("stage"),
            F.lit(i).alias("_pos"),
            F.col(s).alias("cases"),
            (F.col(stages[i - 1]) if i else F.lit(None).cast("bigint")).alias("_prev"),
        )
        for i, s in enumerate(stages)
    ]
    long = wide.select(*by, F.explode(F.array(*pairs)).alias("_p")).select(*by, "_p.*")
    return long.withColumns(
        {
            "drop_off": F.col("_prev") - F.col("cases"),
            "step_rate": F.try_divide(F.col("cases").cast("double"), F.nullif(F.col("_prev"), F.lit(0)).cast("double")),
        }
    ).drop("_pos", "_prev")
