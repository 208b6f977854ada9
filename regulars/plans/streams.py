"""Replay the tables in a data folder through the streaming jobs.

A replay is a job's initial load. To continue with live data, create the same job with the same `output` folder
and `start` it on `<output>/inbox-0` (and `inbox-1`), then deliver new files there.
"""

from pyspark.sql import DataFrame, SparkSession

from regulars.models.classifiers import Forest
from regulars.models.training import MAX_TRAINING_ROWS, build_training_table
from regulars.operators.cohorts import segmented_users
from regulars.operators.rule import AdoptionRule
from regulars.plans._shared import train_and_save
from regulars.sources.storage import exists, resolve_output_folder
from regulars.sources.tables import read_history, read_table
from regulars.streaming.activation import SignupActivation
from regulars.streaming.alerts import AdoptionEvents, InactivityAlerts
from regulars.streaming.predictions import LivePredictions
from regulars.streaming.replay import replay
from regulars.streaming.sessions import DailyActivity, SessionLanding, VisitStats
from regulars.streaming.spells import WorkingSpells


def stream_land_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each record of the session feed into a table exactly once."""
    job = SessionLanding(spark, resolve_output_folder(spark, output))
    return replay(job, read_table(spark, data_dir, "engagement_feed"))


def stream_visit_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's visit count and mean session gap."""
    job = VisitStats(spark, resolve_output_folder(spark, output))
    return replay(job, read_table(spark, data_dir, "engagement"))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update visit and active user counts per day and signup source."""
    job = DailyActivity(
        spark,
        resolve_output_folder(spark, output),
        read_table(spark, data_dir, "users"),
    )
    return replay(job, read_table(spark, data_dir, "engagement_feed"))


def stream_adoption_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_visits: int = 3,
    max_days: int = 7,
) -> DataFrame:
    """Emit an event as soon as a user meets the adoption rule (by default, three active days within a week)."""
    job = AdoptionEvents(
        spark, resolve_output_folder(spark, output), min_visits, max_days
    )
    return replay(job, read_table(spark, data_dir, "engagement"))


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    silent_days: int = 14,
    min_account_days: int = 30,
) -> DataFrame:
    """Emit an alert when an established user becomes inactive, and retract it if a late-arriving visit invalidates it."""
    users_df, sessions_df = read_history(spark, data_dir)
    job = InactivityAlerts(
        spark,
        resolve_output_folder(spark, output),
        users_df,
        silent_days,
        min_account_days,
    )
    return replay(job, sessions_df)


def stream_signup_activation(
    spark: SparkSession, data_dir: str, output: str | None = None, *, hours: int = 168
) -> DataFrame:
    """Join the signup and session streams to find which users visit in their first week."""
    job = SignupActivation(spark, resolve_output_folder(spark, output), hours)
    return replay(
        job,
        read_table(spark, data_dir, "user_updates"),
        read_table(spark, data_dir, "engagement_feed"),
    )


def stream_action_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize product actions to measure each session's duration and action count."""
    job = WorkingSpells(spark, resolve_output_folder(spark, output), gap_minutes)
    return replay(job, read_table(spark, data_dir, "product_actions"))


def stream_adoption_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_path: str | None = None,
    rule: AdoptionRule = AdoptionRule(),
    forest: Forest = Forest(),
    seed: int = 0,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rescore accounts as their sessions arrive, using a saved model or else one trained on historical data."""
    output_folder = resolve_output_folder(spark, output)
    history = read_history(spark, data_dir)
    default_model_path = f"{output_folder}/model"
    if model_path is None and not exists(spark, default_model_path):
        train_and_save(
            build_training_table(segmented_users(*history, rule)),
            default_model_path,
            forest,
            seed,
            max_training_rows,
        )
    job = LivePredictions(spark, output_folder, model_path or default_model_path)
    job.features.load(*history)
    return replay(job, read_table(spark, data_dir, "engagement_feed"))
