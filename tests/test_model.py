"""The propensity trainer learns a planted signal on rows built here and is
judged on credits it never saw."""

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendlake.plans.model import (
    CATEGORICAL, NUMERIC, cross_scored, draw_propensity_model, first_payment_default_model, fit_and_score, recent_visits,
    score_new_credits,
)
from tests.oracle import duck

FIRST_BILL_OUTCOMES_SQL = """
WITH b AS (SELECT DISTINCT * FROM repayments), f AS (SELECT app_id, min(due_date) AS due FROM b GROUP BY 1),
c AS (SELECT app_id, borrower_id FROM credit_apps QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY version DESC) = 1)
SELECT b.app_id, any_value(c.borrower_id),
       bool_or(NOT coalesce(upper(trim(b.status)) = 'PAID' AND CAST(b.paid_at AS DATE) < f.due + 30, false))
FROM b JOIN f ON b.app_id = f.app_id AND b.due_date = f.due JOIN c ON c.app_id = b.app_id
WHERE f.due + 30 <= DATE '2026-06-30' GROUP BY b.app_id"""


def test_time_split_model_finds_a_planted_signal(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(1500):
        decided = start + dt.timedelta(hours=2 * i)
        rate = rng.uniform(0.05, 0.30)
        # made-up credits whose draws depend on the rate, for the test only
        drawn = 1.0 if rng.random() < (0.95 if rate < 0.15 else 0.05) else 0.0
        values = {c: rng.random() for c in NUMERIC}
        values["annual_rate"] = rate
        rows.append((i, decided, decided + dt.timedelta(days=30), drawn, "CASHLINE", "salaried", "app",
                     *[values[c] for c in NUMERIC]))
    schema = ", ".join(
        ["app_id long", "decided_at timestamp_ntz", "_label_end timestamp_ntz", "label double",
         *[f"{c} string" for c in CATEGORICAL], *[f"{c} double" for c in NUMERIC]]
    )
    df = spark.createDataFrame(rows, schema)
    labelled_until = start + dt.timedelta(hours=2 * 1400)
    scored = fit_and_score(df, 0.6, labelled_until)
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert set(splits) == {"train", "holdout", "unlabelled"}
    holdout = scored.where(F.col("split") == "holdout")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(holdout)
    assert auc > 0.85
    assert scored.where(F.col("score").isNull()).count() == 0


def test_first_payment_default_scores_and_saved_model(spark, sf_small, tmp_path):
    found = first_payment_default_model(spark, sf_small, out_dir=str(tmp_path))
    rows = found.toPandas()
    wanted = duck(sf_small).sql(FIRST_BILL_OUTCOMES_SQL).fetchall()
    assert sorted(zip(rows.app_id, rows.borrower_id, rows.defaulted)) == sorted(wanted)
    assert rows.score.between(0, 1).all()
    bad, good = rows.score[rows.defaulted].values, rows.score[~rows.defaulted].values
    outscored = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
    assert len(bad) >= 30 and outscored > 0.6
    folds = spark.read.parquet(str(tmp_path / "scores")).groupBy("borrower_id").agg(F.count_distinct("fold").alias("n"))
    assert folds.agg(F.max("n")).first()[0] == 1
    assert spark.read.parquet(str(tmp_path / "quality")).agg(F.sum("credits")).first()[0] == len(rows)
    new = score_new_credits(spark, sf_small, str(tmp_path))
    assert new.count() > 0 and new.where(~F.col("score").between(0, 1)).isEmpty()


def test_visits_before_the_decision(spark):
    at = lambda day, hour=12: dt.datetime(2026, 3, day, hour)
    credits = spark.createDataFrame([(1, 7, at(31)), (2, 7, at(10)), (3, 8, at(5))], "app_id long, borrower_id long, decided_at timestamp_ntz")
    # Made-up visits: one at the moment of the decision, one repeated row, one without a length.
    visits = [(1, 7, at(31), 600, "limit"), (2, 7, at(30), 60, " LIMIT"), (2, 7, at(30), 60, " LIMIT"), (3, 7, at(24, 11), 120, "home"),
              (4, 7, at(24, 13), None, None), (5, 7, at(1, 11), 60, "help"), (6, 7, at(1, 13), 60, "bank_card"), (7, 9, at(1), 60, "home")]
    sessions = spark.createDataFrame([(*v, "ios") for v in visits], "session_id long, borrower_id long, started_at timestamp_ntz, seconds int, screen string, device string")
    found = {r.app_id: (r.visits_7, r.visits_30, r.draw_visits_30, r.minutes_30) for r in recent_visits(credits, sessions).collect()}
    assert found == {1: (2, 4, 2, 4), 2: (0, 2, 1, 2), 3: (0, 0, 0, 0)}


def test_propensity_scores_tell_drawn_credits_apart(spark, sf_small):
    held = draw_propensity_model(spark, sf_small).where("split = 'holdout'")
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held) > 0.6


def test_few_or_no_outcomes_still_score(spark):
    schema = ", ".join(["borrower_id long", "label double", *[f"{c} string" for c in CATEGORICAL], *[f"{c} double" for c in NUMERIC]])
    alike = [(i, 0.0, "A", "b", "c", *[1.0] * len(NUMERIC)) for i in range(4)]
    assert {r.score for r in cross_scored(spark.createDataFrame(alike, schema)).collect()} == {0.0}
    assert cross_scored(spark.createDataFrame([], schema)).collect() == []
