"""Draw propensity: the likelihood that an approved credit is drawn (a
current SUCCESS draw at or after the decision) within 30 days.

Features come from the profile (city tier, segment, channel, risk score),
the price (the credit's rate, the borrower's latest quote for the product
before the application and its direction) and the history (earlier
applications and approvals of the borrower, and the rate change since the
borrower's previous application). Every history feature uses only events
before the credit's own application, so no label leaks into the features.
Visits to the mobile client count up to the decision.

The split is by decision time: credits decided in the earliest share of the
period train a logistic regression (Spark ML, distributed), the rest are held
out. Credits decided within 30 days of the last observed draw do neither and
are left unlabelled, because their window is not yet complete.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import clean_label, wall_clock
from lendlake.operators.ledger import (
    carry_forward,
    current_credits,
    current_draws,
    draw_totals,
    previous_in_order,
    running_before,
)
from lendlake.operators.profiles import profile_dimension
from lendlake.plans.monitors import quote_changes
from lendlake.plans.repayments import bills
from lendlake.session import run_folder
from lendlake.sources.sinks import replace_table
from lendlake.sources.tables import Extracts

CATEGORICAL = ["product", "segment", "channel"]
NUMERIC = [
    "annual_rate", "log_limit", "log_apply", "city_tier", "risk_score", "score_missing", "prior_apps",
    "prior_approved", "rate_change", "last_quote_rate", "quote_gap", "last_quote_up", "has_quote",
]


def _as_of_quotes(credits: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each credit with its borrower's latest quote for the product made
    before the application: quotes and credits are merged into one time line
    per (borrower, product) and the last quote is carried forward."""
    q = quotes.select(
        "borrower_id", "product", F.col("quoted_at").alias("_t"), F.lit(0).alias("_kind"),
        F.col("quote_id").alias("_id"), F.lit(None).cast("bigint").alias("app_id"),
        F.struct(
            F.col("annual_rate").cast("double").alias("rate"), (F.col("direction") == "UP").cast("double").alias("up")
        ).alias("_quote"),
    )
    c = credits.select(
        "borrower_id", "product", F.col("applied_at").alias("_t"), F.lit(1).alias("_kind"),
        F.col("app_id").alias("_id"), "app_id", F.lit(None).cast("struct<rate:double,up:double>").alias("_quote"),
    )
    line = carry_forward(
        q.unionByName(c), ["borrower_id", "product"], ["_t", "_kind", "_id"], "_quote", F.to_date("_t"), "_last"
    )
    return line.where(F.col("_kind") == 1).select(
        "app_id", F.col("_last.rate").alias("last_quote_rate"), F.col("_last.up").alias("last_quote_up")
    )


#: Screens where borrowers prepare a draw.
DRAW_SCREENS = ["limit", "repayment_plan", "bank_card"]
VISITS = ["visits_7", "visits_30", "draw_visits_30", "minutes_30"]


def recent_visits(credits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per credit, its borrower's visits to the mobile client in the 7 and 30 days
    before the decision, those to screens where draws are prepared, and their minutes.

    Visits are summed up along each borrower's time line, day by day, so one who
    logs in by script is not sorted in one task; a period is a difference of sums.
    """
    ago = F.explode(F.array(*[F.lit(n) for n in (0, 7, 30)])).alias("_ago")
    marks = credits.select("borrower_id", "app_id", "decided_at", ago).select(
        "borrower_id", (F.col("decided_at") - F.make_interval(days=F.col("_ago"))).alias("_t"), F.lit(0).alias("_kind"),
        F.col("app_id").alias("_id"), "_ago", *[F.lit(0).cast("double").alias(c) for c in ("visits", "draw_visits", "minutes")],
    )
    wanted = F.coalesce(clean_label("screen").isin(DRAW_SCREENS), F.lit(False))
    visits = sessions.distinct().select(
        "borrower_id", F.col("started_at").alias("_t"), F.lit(1).alias("_kind"), F.col("session_id").alias("_id"),
        F.lit(None).cast("int").alias("_ago"), F.lit(1.0).alias("visits"), wanted.cast("double").alias("draw_visits"),
        (F.coalesce(F.col("seconds"), F.lit(0)) / 60).alias("minutes"),
    )
    sums = {f"_{c}": F.col(c) for c in ("visits", "draw_visits", "minutes")}
    line = running_before(marks.union(visits), ["borrower_id"], ["_t", "_kind", "_id"], F.to_date("_t"), sums)
    until = {n: {c: F.max(F.when(F.col("_ago") == n, F.col(c))) for c in sums} for n in (0, 7, 30)}
    return line.where(F.col("_kind") == 0).groupBy(F.col("_id").alias("app_id")).agg(
        (until[0]["_visits"] - until[7]["_visits"]).alias("visits_7"),
        (until[0]["_visits"] - until[30]["_visits"]).alias("visits_30"),
        (until[0]["_draw_visits"] - until[30]["_draw_visits"]).alias("draw_visits_30"),
        (until[0]["_minutes"] - until[30]["_minutes"]).alias("minutes_30"),
    )


def credit_features(x: Extracts, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Profile, price and history features of the ``chosen`` current credits.
    Per-borrower history is computed per application day and carried across
    days, so a borrower with a very long history is not sorted in one task."""
    credits = current_credits(x.credit_apps)
    day = F.to_date("applied_at")
    # An approval counts from its decision on: before that, an applicant's later success is not known.
    applications = credits.withColumns({"_t": F.col("applied_at"), "_approval": F.lit(0)})
    approvals = credits.where((F.col("status") == "APPROVED") & F.col("decided_at").isNotNull()).withColumns(
        {"_t": F.greatest("applied_at", "decided_at"), "_approval": F.lit(1)}
    )
    credits = running_before(
        applications.unionByName(approvals), ["borrower_id"], ["_t", "_approval", "app_id"], F.to_date("_t"),
        {"prior_apps": F.lit(1) - F.col("_approval"), "prior_approved": F.col("_approval")},
    ).where(F.col("_approval") == 0).drop("_t", "_approval")
    credits = previous_in_order(credits, ["borrower_id"], ["applied_at", "app_id"], "annual_rate", day, "_prev_rate")
    credits = credits.withColumn(
        "rate_change", F.coalesce((F.col("annual_rate") - F.col("_prev_rate")).cast("double"), F.lit(0.0))
    )
    rows = chosen(credits)
    dims = profile_dimension(x.borrowers, x.risk_bands).select(
        "borrower_id", "city_tier", "segment", "channel", "risk_score"
    )
    quotes = _as_of_quotes(rows, quote_changes(x.rate_quotes))
    return rows.join(dims, "borrower_id", "left").join(quotes, "app_id", "left").select(
        "app_id", "borrower_id", "product", "decided_at",
        F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment"),
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("annual_rate").cast("double"), F.lit(0.0)).alias("annual_rate"),
        F.log1p(F.greatest(F.coalesce(F.col("credit_limit").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_limit"),
        F.log1p(F.greatest(F.coalesce(F.col("apply_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_apply"),
        F.coalesce(F.col("city_tier").cast("double"), F.lit(0.0)).alias("city_tier"),
        (F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)) / F.lit(10000.0)).alias("risk_score"),
        F.col("risk_score").isNull().cast("double").alias("score_missing"),
        F.col("prior_apps").cast("double").alias("prior_apps"),
        F.col("prior_approved").cast("double").alias("prior_approved"),
        "rate_change",
        F.coalesce(F.col("last_quote_rate"), F.lit(0.0)).alias("last_quote_rate"),
        F.coalesce(F.col("annual_rate").cast("double") - F.col("last_quote_rate"), F.lit(0.0)).alias("quote_gap"),
        F.coalesce(F.col("last_quote_up"), F.lit(0.0)).alias("last_quote_up"),
        F.col("last_quote_rate").isNotNull().cast("double").alias("has_quote"),
    )


def propensity_features(x: Extracts, horizon_days: int = 30) -> DataFrame:
    """One row per approved, decided current credit with features and label."""

    def approved(credits: DataFrame) -> DataFrame:
        return credits.where((F.col("status") == "APPROVED") & F.col("decided_at").isNotNull())

    first = draw_totals(approved(current_credits(x.credit_apps)), current_draws(x.draw_requests))
    within = F.col("first_draw_at") <= F.col("decided_at") + F.make_interval(days=F.lit(horizon_days))
    visits = recent_visits(approved(current_credits(x.credit_apps)), x.client_sessions)
    rows = credit_features(x, approved).join(first.select("app_id", "first_draw_at"), "app_id", "left").join(visits, "app_id")
    return rows.withColumn("label", F.coalesce(within, F.lit(False)).cast("double")).drop("first_draw_at")


def _pipeline(numeric: Sequence[str] = NUMERIC) -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*numeric, *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_and_score(
    rows: DataFrame, train_share: float, labelled_until: dt.datetime, numeric: Sequence[str] = NUMERIC
) -> DataFrame:
    """Train on the earliest ``train_share`` of ``rows`` by decision time and
    score every row. Rows decided after the training cut are held out. Rows
    whose label window ends after ``labelled_until`` are unlabelled and do
    neither."""
    cut = rows.select(F.percentile_approx("decided_at", train_share, 10000)).first()[0]
    rows = rows.withColumn(
        "split",
        F.when(F.col("_label_end") > wall_clock(labelled_until), F.lit("unlabelled"))
        .when(F.col("decided_at") <= wall_clock(cut), F.lit("train"))
        .otherwise(F.lit("holdout")),
    )
    fitted = _pipeline(numeric).fit(rows.where(F.col("split") == "train"))
    return fitted.transform(rows).withColumn("score", vector_to_array("probability")[1])


def draw_propensity_model(
    spark: SparkSession, data_dir: str, train_share: float = 0.7, horizon_days: int = 30
) -> DataFrame:
    """Score every approved credit with its probability of a successful draw
    within ``horizon_days``; ``split`` says whether it trained the model, is
    held out with a complete label window, or is unlabelled."""
    x = Extracts(spark, data_dir)
    rows = propensity_features(x, horizon_days).withColumn(
        "_label_end", F.col("decided_at") + F.make_interval(days=F.lit(horizon_days))
    )
    # Written once: the cut, the indexer, the fit and the scores all read them.
    features = run_folder(spark, "propensity_features")
    rows.write.mode("overwrite").parquet(features)
    rows = spark.read.parquet(features)
    last_draw = x.draw_requests.agg(F.max("requested_at")).first()[0]
    scored = fit_and_score(rows, train_share, last_draw, [*NUMERIC, *VISITS])
    return scored.select(
        "app_id", "borrower_id", "product", "decided_at", "split",
        F.when(F.col("split") != "unlabelled", F.col("label")).alias("label"),
        "score",
    )


FOLDS = 5


def first_bill_outcomes(repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per credit whose first bill has been due for 30 days: did that bill stay
    unpaid for so long? Of several bills on the first due date, one is enough."""
    rows = bills(repayments)
    first = rows.groupBy("app_id").agg(F.min("due_date").alias("due_date"))
    on_time = F.coalesce(F.col("paid_on") < F.date_add("due_date", 30), F.lit(False))
    outcomes = rows.join(first, ["app_id", "due_date"]).where(F.date_add("due_date", 30) <= F.lit(as_of))
    return outcomes.groupBy("app_id").agg(F.max(~on_time).alias("defaulted"))


def cross_scored(rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, each from a model trained on other borrowers.

    All credits of a borrower share a fold, chosen by hash. A fold whose training
    rows are all alike, or missing, scores everyone by their share of defaults.
    """
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("borrower_id"), F.lit(FOLDS)))
    scored = []
    for fold in range(FOLDS):
        train, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        share = train.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            scored.append(held.withColumn("score", F.lit(share or 0.0)))
            continue
        fitted = _pipeline().fit(train).transform(held).withColumn("score", vector_to_array("probability")[1])
        scored.append(fitted.select(*held.columns, "score"))
    return reduce(DataFrame.union, scored)


def first_payment_default_model(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 6, 30), out_dir: str | None = None
) -> DataFrame:
    """Score drawn credits by the risk that their first bill stays unpaid for 30 days.

    Every score comes from a model that saw no credit of the same borrower.
    Below ``out_dir``, ``scores`` holds the result, ``quality`` the probability
    per fold that a defaulted credit outscores another one, and ``model`` the
    pipeline fitted on all rows, for new credits (``score_new_credits``).
    """
    x = Extracts(spark, data_dir)
    root = out_dir or run_folder(spark, "first_payment_default")
    outcomes = first_bill_outcomes(x.repayments, as_of)
    rows = credit_features(x, lambda credits: credits.join(outcomes.select("app_id"), "app_id", "left_semi"))
    rows = rows.join(outcomes, "app_id").withColumn("label", F.col("defaulted").cast("double"))
    # Written once: every fold reads them.
    features = os.path.join(root, "features")
    replace_table(rows, features)
    rows = spark.read.schema(rows.schema).parquet(features)
    replace_table(cross_scored(rows), os.path.join(root, "scores"))
    scores = spark.read.parquet(os.path.join(root, "scores"))

    judge = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    counts = scores.groupBy("fold").agg(F.count("*").alias("credits"), F.count_if("defaulted").alias("defaults")).collect()
    quality = [
        (r.fold, r.credits, r.defaults, judge.evaluate(scores.where(F.col("fold") == r.fold)) if 0 < r.defaults < r.credits else None)
        for r in counts
    ]
    schema = "fold long, credits long, defaults long, outscored double"
    replace_table(spark.createDataFrame(quality, schema), os.path.join(root, "quality"))
    if sum(r.defaults for r in counts):
        _pipeline().fit(rows).write().overwrite().save(os.path.join(root, "model"))
    return scores.select("app_id", "borrower_id", "defaulted", "score")


def score_new_credits(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Default risk of the current credits without a bill, by the model saved below ``out_dir``."""
    x = Extracts(spark, data_dir)
    billed = x.repayments.select("app_id").distinct()
    rows = credit_features(x, lambda credits: credits.join(billed, "app_id", "left_anti"))
    scored = PipelineModel.load(os.path.join(out_dir, "model")).transform(rows)
    return scored.select("app_id", "borrower_id", vector_to_array("probability")[1].alias("score"))
