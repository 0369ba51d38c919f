"""Jobs on customer contracts: renewals due, support experience, and who is likely to leave."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.columns import as_date
from usagelens.operators import churn, customers
from usagelens.operators.readiness import readiness_snapshots
from usagelens.plans.marts import DEFAULT_AS_OF, Marts
from usagelens.session import fresh_dir
from usagelens.sinks.tables import VersionedTable, keep, replace_table
from usagelens.sources import read_renewals, read_tickets

Day = dt.date | str

BACKTEST_DATES = ("2024-08-01", "2024-09-01", "2024-10-01")


def retention_risk_backtest(spark: SparkSession, location: str, dates: tuple[Day, ...] = BACKTEST_DATES,
                            days: int = 90) -> DataFrame:
    """How many organizations of each past retention-risk level left within 90 days."""
    marts = Marts(spark, location)
    past = readiness_snapshots(marts.daily, marts.sources.users, marts.sources.accounts, dates, bounded=True)
    outcomes = customers.churn_dates(marts.sources.accounts, read_renewals(spark, location))
    return customers.retention_risk_outcomes(past, outcomes, days)


def renewal_pipeline(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Organizations with a renewal in the next 30, 60 and 90 days, with their health and risk."""
    marts = Marts(spark, location, as_of=as_of)
    return customers.renewal_pipeline(marts.sources.accounts, read_renewals(spark, location),
                                      marts.sources.organizations, marts.readiness, as_of)


def support_ticket_health(spark: SparkSession, location: str, as_of: Day = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Support tickets per organization, and health with measured support sentiment."""
    return customers.support_ticket_health(read_tickets(spark, location), Marts(spark, location, as_of=as_of).readiness,
                                           as_of, days)


def _measures(spark: SparkSession, location: str, dates: list[Day]) -> DataFrame:
    marts = Marts(spark, location)
    outcomes = customers.churn_dates(marts.sources.accounts, read_renewals(spark, location))
    return churn.customer_measures(marts.daily, read_tickets(spark, location), marts.sources.organizations, outcomes, dates)


def churn_prediction(spark: SparkSession, location: str, past: Day = "2024-10-02", as_of: Day = DEFAULT_AS_OF,
                     days: int = 90, store: str | None = None) -> DataFrame:
    """Learn from who left within ``days`` days of ``past``, and score the customers of both dates.

    Past rows are scored by models that never saw their organization, so no
    outcome influences its own probability. The model of all past rows scores
    today's. It is saved under ``store``; the table ``store/quality`` names it and
    tells how well held-out organizations were told apart.
    """
    root = store or fresh_dir(spark, "churn")
    rows = keep(_measures(spark, location, [past, as_of]), "customer-measures")
    past_day = F.lit(as_date(past))
    outcome = customers.churned_within(F.col("as_of"), F.col("churned_on"), days)
    known = rows.where(F.col("as_of") == past_day).withColumn("churned", outcome)
    held_out = keep(churn.cross_fitted_scores(known), "held-out-scores")
    model, name = churn.fit_churn_model(known), f"model-{uuid.uuid4().hex[:12]}"
    model.save(f"{root}/{name}")
    quality = churn.prediction_quality(held_out).select(past_day.alias("learned_from"), F.lit(name).alias("model"), "*")
    replace_table(VersionedTable(spark, f"{root}/quality"), quality)
    today = churn.churn_scores(model, rows.where(F.col("as_of") != past_day).withColumn("churned", F.lit(None).cast("boolean")))
    return held_out.union(today).select("as_of", "org_id", "churned", "churn_probability")


def score_customers(spark: SparkSession, location: str, store: str, as_of: Day) -> DataFrame:
    """Scores the customers of a later day by the model last saved under ``store``."""
    name = VersionedTable(spark, f"{store}/quality").read().first().model
    rows = _measures(spark, location, [as_of])
    return churn.churn_scores(PipelineModel.load(f"{store}/{name}"), rows).select("as_of", "org_id", "churn_probability")
