"""Adoption metrics by signup month, account age, organisation and inviter.

Each function takes the output of `cohorts.accounts_with_activity`: one row per account, with or without sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import day_of
from regulars.functions.values import is_set, percent, total
from regulars.operators.rule import NO_SEGMENT, SEGMENTS
from regulars.operators.running import add_running_aggregates, running_sum
from regulars.operators.skew import lookup_join


def _with_adoption_percent(counts: DataFrame) -> DataFrame:
    return counts.withColumn("adoption_percent", percent("n_adopted", "n_users"))


def signup_cohort_adoption(accounts: DataFrame) -> DataFrame:
    """Compute cohort sizes and adoption rates by signup month and source, with subtotals and a grand total."""
    count_exprs = {"n_users": F.count("*")}
    count_exprs |= {
        f"n_{name}": F.count_if(F.col("segment") == name) for name in SEGMENTS
    }
    count_exprs |= {"n_never": F.count_if(F.col("segment").isNull())}
    # Pre-aggregate to the finest grain, because the cube expands every input row into four.
    base_counts = (
        accounts.groupBy(
            F.trunc(day_of("creation_time"), "month").alias("month"), "creation_source"
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumns(
            {
                "signup_month": F.date_format("month", "yyyy-MM"),
                "source": F.col("creation_source"),
            }
        )
        .fillna("unknown")
    )
    level = F.get(
        F.lit(["month_source", "month", "source", "total"]), F.grouping_id().cast("int")
    )
    return _with_adoption_percent(
        base_counts.cube("signup_month", "source")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in count_exprs))
        .fillna("all")
        .select("level", "signup_month", "source", *count_exprs)
    )


def adoption_curve(accounts: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute the Kaplan-Meier estimate of cumulative adoption by account age, for invited and other users.

    Accounts that haven't adopted are right-censored at `as_of_date`, so recent signups don't bias the curve down.
    """
    age = F.datediff(F.coalesce("adopted_on", as_of_date), day_of("creation_time"))
    group_window = Window.partitionBy("invited")
    at_risk_window = group_window.orderBy(F.desc("age_days"))
    cumulative_window = group_window.orderBy("age_days")
    survival_factor = 1 - F.col("n_adopted") / F.col("n_at_risk")
    return (
        accounts.filter(F.col("creation_time").isNotNull())
        .withColumns(
            {
                "invited": is_set("invited_by_user_id"),
                "age_days": F.greatest(age, F.lit(0)),
            }
        )
        .groupBy("invited", "age_days")
        .agg(F.count("*").alias("n_users"), F.count_if("adopted").alias("n_adopted"))
        .select(
            "invited",
            "age_days",
            F.sum("n_users").over(at_risk_window).alias("n_at_risk"),
            "n_adopted",
        )
        .filter(F.col("n_adopted") > 0)
        .withColumn(
            "adopted_share", 1 - F.product(survival_factor).over(cumulative_window)
        )
    )


def org_adoption(accounts: DataFrame) -> DataFrame:
    """Compute each organisation's size, usage, adoption rate and first adopter (ties go to the lowest id)."""
    adopter = F.struct(
        F.col("adopted_on").alias("first_adopted_on"),
        F.col("user_id").alias("first_adopter_id"),
    )
    counts = (
        accounts.filter(F.col("org_id").isNotNull())
        .groupBy("org_id")
        .agg(
            F.count("*").alias("n_users"),
            F.count("segment").alias("n_logged"),
            F.count_if("adopted").alias("n_adopted"),
            total("n_visits").alias("n_visits"),
            F.min(F.when(F.col("adopted"), adopter)).alias("first"),
        )
    )
    return _with_adoption_percent(counts).select(
        "org_id",
        "n_users",
        "n_logged",
        "n_adopted",
        "adoption_percent",
        "n_visits",
        "first.*",
    )


def org_peer_features(accounts: DataFrame) -> DataFrame:
    """For each user, count the organisation's members who had signed up and adopted before the user's signup day.

    Uses running totals of daily signups and adoptions per organisation, which avoids a pairwise self-join
    of its members.
    """
    members = accounts.dropna(subset=["org_id", "creation_time"]).withColumn(
        "day", day_of("creation_time")
    )

    def build_event(day: Column, signups: int, adoptions: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(signups).alias("signups"),
            F.lit(adoptions).alias("adoptions"),
        )

    # Clamp the adoption date to the signup date, so it isn't counted before the account exists.
    adoption_day = F.when(F.col("adopted"), F.greatest("adopted_on", "day"))
    daily_counts = (
        members.select(
            "org_id",
            F.inline(
                F.array(
                    build_event(F.col("day"), 1, 0), build_event(adoption_day, 0, 1)
                )
            ),
        )
        .filter(F.col("day").isNotNull())
        .groupBy("org_id", "day")
        .agg(F.sum("signups").alias("signups"), F.sum("adoptions").alias("adoptions"))
    )
    peer_aggs = {
        "n_peers": running_sum("signups"),
        "n_adopted_peers": running_sum("adoptions"),
    }
    peer_counts = add_running_aggregates(
        daily_counts, ["org_id"], ["day"], peer_aggs
    ).filter(F.col("signups") > 0)
    return lookup_join(
        members.select("user_id", "org_id", "day"), peer_counts, ["org_id", "day"]
    ).select(
        "user_id",
        "org_id",
        *peer_aggs,
        percent("n_adopted_peers", "n_peers").alias("peer_adoption_percent"),
    )


def repeat_inviters(accounts: DataFrame) -> DataFrame:
    """Summarise invitations per cohort, including those from users who invited at least two of its members."""
    is_repeat_inviter = F.col("count") >= 2
    return (
        accounts.filter(F.col("segment").isNotNull() & is_set("invited_by_user_id"))
        .groupBy("segment", "invited_by_user_id")
        .count()
        .groupBy("segment")
        .agg(
            F.sum("count").alias("n_invitees"),
            F.count("*").alias("n_inviters"),
            F.count_if(is_repeat_inviter).alias("n_repeat_inviters"),
            total(F.when(is_repeat_inviter, F.col("count"))).alias("n_from_repeat"),
            F.max("count").alias("max_invitees"),
        )
    )


def inviter_segment_effect(accounts: DataFrame) -> DataFrame:
    """Compute the adoption rate of accounts by their inviter's segment.

    Each account is exploded into an invitee row keyed by its inviter's id and a potential inviter row keyed by
    its own id. One aggregation then replaces a self-join, and combines hot keys map-side before the shuffle.
    """
    inviter = F.col("invited_by_user_id")
    fixed_status = F.when(~is_set(inviter), "not_invited").when(
        inviter == F.col("user_id"), "self"
    )
    as_invitee = F.col("as_invitee")
    return _with_adoption_percent(
        accounts.withColumn("as_invitee", F.explode(F.lit([True, False])))
        .groupBy(
            F.when(as_invitee, inviter).otherwise(F.col("user_id")).alias("inviter_id"),
            F.when(as_invitee, fixed_status).alias("fixed_status"),
        )
        .agg(
            F.count_if(as_invitee).alias("n_users"),
            F.count_if(as_invitee & F.col("adopted")).alias("n_adopted"),
            F.max(F.when(~as_invitee, F.coalesce("segment", F.lit(NO_SEGMENT)))).alias(
                "own_segment"
            ),
        )
        .filter(F.col("n_users") > 0)
        .groupBy(
            F.coalesce("fixed_status", "own_segment", F.lit("unknown")).alias(
                "inviter_status"
            )
        )
        .agg(F.sum("n_users").alias("n_users"), F.sum("n_adopted").alias("n_adopted"))
    )
