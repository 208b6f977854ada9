"""Early-activity features and an adoption label, computed over disjoint time windows to prevent leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.functions.values import total
from regulars.operators.sessions import aggregate_daily_visits, latest_log_date

EARLY_FEATURES = ("early_visits", "early_days", "last_early_age")


def early_features(
    users: DataFrame,
    sessions: DataFrame,
    feature_days: int = 14,
    label_days: int = 90,
    min_visits: int = 3,
    max_days: int = 7,
) -> DataFrame:
    """Build features and a label for each account old enough for the log to cover both time windows.

    `label` is 1 if the label window contains `min_visits` active days that are at most `max_days` apart.
    """
    max_age = feature_days + label_days - 1
    age = F.datediff("visit_date", "signup_date")
    in_feature_window = age.between(0, feature_days - 1)
    label_age = F.when(age.between(feature_days, max_age), age)
    user_window = Window.partitionBy("user_id").orderBy("visit_date")
    return (
        users.select("user_id", day_of("creation_time").alias("signup_date"))
        .filter(F.datediff(latest_log_date(sessions), "signup_date") >= max_age)
        .join(aggregate_daily_visits(sessions), "user_id", "left")
        .withColumn(
            "run_days", label_age - F.lag(label_age, min_visits - 1).over(user_window)
        )
        .groupBy("user_id", "signup_date")
        .agg(
            total(F.when(in_feature_window, F.col("n_visits"))).alias("early_visits"),
            F.count_if(in_feature_window).cast("int").alias("early_days"),
            F.coalesce(F.max(F.when(in_feature_window, age)), F.lit(-1)).alias(
                "last_early_age"
            ),
            (F.count_if(F.col("run_days") <= max_days) > 0).cast("int").alias("label"),
        )
    )
