"""Churn prediction: what is known of each customer on a day, and a model of who leaves next.

The model is a regularized logistic regression over a handful of measures. Each
measure is zero, or near its usual value, where nothing is known, so customers
without events or tickets need no special case.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date, utc_date
from usagelens.operators.customers import at_risk, rating, resolution_hours
from usagelens.operators.relational import snapshot_rows

Day = dt.date | str

FEATURES = ("satisfaction", "resolution", "open_tickets", "tickets", "events", "trend", "active_days", "users",
            "ai_share", "tenure")
USAGE_DAYS = 90
TREND_DAYS = 30
TICKET_DAYS = 180

# Means over few tickets lean towards a usual value, as if this many more tickets had it.
PRIOR_TICKETS = 2
USUAL_SATISFACTION = 60.0
USUAL_LOG_HOURS = 3.5

FOLDS = 5
REGULARIZATION = 0.02


def ticket_measures(tickets: DataFrame, as_of_dates: Sequence[Day]) -> DataFrame:
    """Support experience per (as_of, org_id), from what was known at the end of that day.

    A ticket's resolution and rating count once it is resolved; until then it is open.
    """
    opened = tickets.where(F.col("org_id").isNotNull()).withColumn("opened", utc_date(F.col("created_at")))
    known = snapshot_rows(opened, as_of_dates, TICKET_DAYS, bounded=True, column="opened")
    resolved = F.coalesce(utc_date(F.col("resolved_at")) <= F.col("as_of"), F.lit(False))
    stars = F.when(resolved, rating(F.col("satisfaction")))
    hours = F.when(resolved, F.log1p(resolution_hours(F.col("created_at"), F.col("resolved_at"))))

    def leaning(values, usual):
        return (F.coalesce(F.sum(values), F.lit(0.0)) + usual * PRIOR_TICKETS) / (F.count(values) + PRIOR_TICKETS) - usual

    return known.groupBy("as_of", "org_id").agg(
        (leaning(stars, USUAL_SATISFACTION) / 10).alias("satisfaction"), leaning(hours, USUAL_LOG_HOURS).alias("resolution"),
        F.log1p(F.count_if(~resolved)).alias("open_tickets"), F.log1p(F.count(F.lit(1))).alias("tickets"))


def usage_measures(daily: DataFrame, as_of_dates: Sequence[Day]) -> DataFrame:
    """Product usage per (as_of, org_id), from the daily mart up to that day."""
    rows = snapshot_rows(daily.select("org_id", "activity_date", "total_event_count", "unique_user_count", "ai_events"),
                         as_of_dates, USAGE_DAYS, bounded=True)
    events, late = F.col("total_event_count"), F.datediff("as_of", "activity_date") < TREND_DAYS
    recent, earlier = F.sum(F.when(late, events).otherwise(0)), F.sum(F.when(late, 0).otherwise(events))
    return rows.groupBy("as_of", "org_id").agg(
        F.log1p(F.sum(events)).alias("events"),
        (F.log1p(recent) - F.log1p(earlier * TREND_DAYS / (USAGE_DAYS - TREND_DAYS))).alias("trend"),
        (F.count_distinct("activity_date") / USAGE_DAYS).alias("active_days"),
        F.log1p(F.max("unique_user_count")).alias("users"),
        (F.sum("ai_events") / F.sum(events)).alias("ai_share"))


def customer_measures(daily: DataFrame, tickets: DataFrame, organizations: DataFrame, churn: DataFrame,
                      as_of_dates: Sequence[Day]) -> DataFrame:
    """``FEATURES`` for every organization of ``churn`` that was still a customer, per date.

    ``churned_on`` stays beside them for labels; no measure reads it.
    """
    dates = F.array(*[F.lit(as_date(d)) for d in as_of_dates])
    customers = churn.withColumn("as_of", F.explode(dates)).where(at_risk(F.col("as_of"), F.col("churned_on")))
    created = organizations.select(F.col("id").alias("org_id"), utc_date(F.col("created_at")).alias("created"))
    keys = ["as_of", "org_id"]
    rows = (customers.join(usage_measures(daily, as_of_dates), keys, "left")
            .join(ticket_measures(tickets, as_of_dates), keys, "left").join(created, "org_id", "left")
            .withColumn("tenure", F.log1p(F.greatest(F.datediff("as_of", "created"), F.lit(0)) / 30)))
    return rows.select(*keys, "churned_on", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def fit_churn_model(rows: DataFrame) -> PipelineModel:
    """A model of ``churned`` from ``FEATURES``.

    Two half-weight rows with average measures, one of each outcome, keep the
    odds finite when the rows have one outcome only, or are none.
    """
    means = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in FEATURES]).withColumn("weight", F.lit(0.5))
    average = means.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    labelled = rows.select(*FEATURES, F.lit(1.0).alias("weight"), F.col("churned").cast("double").alias("label"))
    regression = LogisticRegression(weightCol="weight", regParam=REGULARIZATION, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(labelled.union(average))


def churn_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``churn_probability``, from 0 to 1."""
    scored = model.transform(rows).withColumn("churn_probability", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "churn_probability")


def cross_fitted_scores(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores rows with known outcomes, each by a model that never saw its organization.

    Organizations are dealt into folds by a hash of their id; a fold is scored
    by a model of all other folds.
    """
    fold = F.pmod(F.xxhash64("org_id"), F.lit(folds))
    return reduce(DataFrame.union, [churn_scores(fit_churn_model(rows.where(fold != n)), rows.where(fold == n)) for n in range(folds)])


def prediction_quality(scored: DataFrame) -> DataFrame:
    """One row: how well ``churn_probability`` tells who ``churned``.

    ``ranking`` is the share of pairs of a churned and a staying organization in
    which the churned one has the higher probability; null if one kind is
    missing. ``base_log_loss`` is that of always predicting the overall rate.
    """
    churned, p = F.col("churned").cast("double"), F.col("churn_probability")
    rate = F.avg(churned)
    loss = -F.avg(F.log(F.when(F.col("churned"), p).otherwise(1 - p)))
    base = -(F.when(rate > 0, rate * F.log(rate)).otherwise(0.0) + F.when(rate < 1, (1 - rate) * F.log(1 - rate)).otherwise(0.0))
    quality = scored.agg(F.count(F.lit(1)).alias("organizations"), F.count_if("churned").alias("churned"),
                         loss.alias("log_loss"), base.alias("base_log_loss"))
    both = scored.select("churned").distinct().count() == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", numBins=0)
    ranking = area.evaluate(scored.withColumn("label", churned)) if both else None
    return quality.withColumn("ranking", F.lit(ranking).cast("double"))
