"""Analyze in-session user actions, `(action_id, ts, user_id, action_name)`, and how they relate to adoption."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.times import duration, epoch_hours, seconds_between
from regulars.functions.values import normalize_text, percent
from regulars.operators.cohorts import user_activity
from regulars.operators.rule import NO_SEGMENT, AdoptionRule
from regulars.operators.running import add_running_aggregates, running_max
from regulars.operators.sessions import drop_null_users
from regulars.operators.skew import (
    HotKeys,
    get_hot_key_threshold,
    broadcast_join_if_small,
    lookup_join,
)
from regulars.sources.storage import Scratch, materialize

# Onboarding funnel steps, in the order a new user is expected to complete them.
FUNNEL_STEPS = (
    "open_workspace",
    "create_project",
    "create_task",
    "assign_task",
    "complete_task",
)
# All actions that the product tracks.
ACTION_NAMES = (
    *FUNNEL_STEPS,
    "view_inbox",
    "search",
    "open_help",
    "comment",
    "upload_file",
    "invite_member",
    "export_data",
)
PATH_SEPARATOR = ">"

# Approximate row limit per path extension task, as a multiple of the hot key threshold.
_HOT_KEYS_PER_TASK = 20


def _has_user_and_timestamp() -> Column:
    return F.col("user_id").isNotNull() & F.col("ts").isNotNull()


def funnel_depths(actions: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return `(user_id, depth)`, the number of steps each user completed in order at strictly increasing times.

    `steps` must be lowercase; action names are normalized before comparison.
    """

    def is_next_step(step_index: int) -> Column:
        is_step = F.col("step") == steps.index(steps[step_index]) + 1
        return is_step & (F.col("ts") > F.col("reached_at")) if step_index else is_step

    def compute_with_windows(df: DataFrame) -> DataFrame:
        progress = df.withColumn("depth", F.lit(0))
        for step_index in range(len(steps)):
            reached_at = F.min(F.when(is_next_step(step_index), F.col("ts"))).over(
                Window.partitionBy("user_id")
            )
            next_depth = F.col("depth") + F.col("reached_at").isNotNull().cast("int")
            progress = progress.withColumn("reached_at", reached_at).withColumn(
                "depth", next_depth
            )
        return (
            progress.filter(F.col("depth") > 0)
            .groupBy("user_id")
            .agg(F.max("depth").alias("depth"))
        )

    def compute_with_aggregates(df: DataFrame) -> DataFrame:
        # Each step reads only its own partition and joins it to one row per hot user.
        df = materialize(df, partition_by=["step"])
        completions_by_step = []
        for step_index in range(len(steps)):
            candidates = (
                df.join(F.broadcast(completions_by_step[-1]), "user_id")
                if step_index
                else df
            )
            completions_by_step.append(
                candidates.filter(is_next_step(step_index))
                .groupBy("user_id")
                .agg(F.min("ts").alias("reached_at"))
            )
        return (
            reduce(DataFrame.union, completions_by_step)
            .groupBy("user_id")
            .agg(F.count("*").cast("int").alias("depth"))
        )

    # Most names are already normalized, so skip normalization for exact matches.
    action_name = F.when(
        F.col("action_name").isin(*steps), F.col("action_name")
    ).otherwise(normalize_text("action_name"))
    step = F.array_position(F.lit(list(steps)), action_name).cast("int")
    funnel_actions = (
        actions.filter(_has_user_and_timestamp())
        .select("user_id", "ts", step.alias("step"))
        .filter(F.col("step") > 0)
    )
    return HotKeys.find(drop_null_users(actions), "user_id").route(
        funnel_actions, ordinary=compute_with_windows, hot=compute_with_aggregates
    )


def usage_funnel(
    actions: DataFrame,
    sessions: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Return the user count and conversion percentage from the first step, for each cohort and funnel step."""
    step_stats = [
        F.struct(
            F.lit(step_number).alias("step"),
            F.lit(name).alias("action_name"),
            F.count_if(F.col("depth") >= step_number).alias("n_users"),
            percent(F.count_if(F.col("depth") >= step_number), F.count("*")).alias(
                "percent"
            ),
        )
        for step_number, name in enumerate(steps, start=1)
    ]
    return (
        funnel_depths(actions, steps)
        .join(user_activity(sessions, rule), "user_id", "left")
        .groupBy(F.coalesce("segment", F.lit(NO_SEGMENT)).alias("segment"))
        .agg(F.array(*step_stats).alias("reached"))
        .select("segment", F.inline("reached"))
    )


def _filter_early_actions(
    actions: DataFrame, accounts: DataFrame, early_hours: int
) -> DataFrame:
    """Return actions within `early_hours` after signup, joined to their accounts, with normalized, non-blank names."""
    signup_ts = F.col("creation_time")
    return (
        lookup_join(drop_null_users(actions), accounts, ["user_id"])
        .filter(
            (F.col("ts") >= signup_ts)
            & (F.col("ts") < signup_ts + duration(hours=early_hours))
        )
        .filter(F.trim("action_name") != "")
        .withColumn("action_name", normalize_text("action_name"))
    )


def _get_eligible_accounts(
    users: DataFrame, sessions: DataFrame, rule: AdoptionRule
) -> tuple[DataFrame, dict]:
    """Return accounts with a signup time and at least one session, plus their `n_users` and `n_adopted` totals."""
    return Scratch(users.sparkSession).store_measured(
        users.filter(F.col("creation_time").isNotNull())
        .join(user_activity(sessions, rule), "user_id")
        .select("user_id", "creation_time", "adopted"),
        n_users=F.count("*"),
        n_adopted=F.count_if("adopted"),
    )


def _user_counts() -> list[Column]:
    return [F.count("*").alias("n_users"), F.count_if("adopted").alias("n_adopted")]


def with_early_action_counts(
    users: DataFrame,
    actions: DataFrame,
    action_names: Sequence[str] = ACTION_NAMES,
    early_hours: int = 168,
) -> DataFrame:
    """Add `early_<name>` columns with each user's deduplicated action counts within `early_hours` after signup."""
    events = actions.select("action_id", "user_id", "ts", "action_name")
    aggregates = {
        f"early_{name}": F.count_if(F.col("action_name") == name)
        for name in action_names
    }
    early_actions = _filter_early_actions(
        events, users.select("user_id", "creation_time"), early_hours
    ).distinct()
    counts = early_actions.groupBy("user_id").agg(
        *(count.alias(column) for column, count in aggregates.items())
    )
    return users.join(counts, "user_id", "left").fillna(0, list(aggregates))


def action_adoption_lift(
    actions: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    early_hours: int = 168,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Compare adoption rates of users who did and didn't perform each action within `early_hours` after signup."""
    accounts, totals = _get_eligible_accounts(users, sessions, rule)
    counts_without_action = {
        name: F.lit(count) - F.col(name) for name, count in totals.items()
    }
    return (
        _filter_early_actions(
            actions.select("user_id", "ts", "action_name"), accounts, early_hours
        )
        .select("action_name", "user_id", "adopted")
        .distinct()
        .groupBy("action_name")
        .agg(*_user_counts())
        .withColumn("percent_with", percent("n_adopted", "n_users"))
        .withColumn(
            "percent_without",
            percent(
                counts_without_action["n_adopted"], counts_without_action["n_users"]
            ),
        )
        .withColumn("lift", F.try_divide("percent_with", "percent_without"))
    )


def frequent_action_paths(
    actions: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    min_steps: int = 2,
    max_steps: int = 5,
    support: float = 0.01,
    early_hours: int = 168,
    rule: AdoptionRule = AdoptionRule(),
) -> DataFrame:
    """Mine early action sequences completed by at least a `support` fraction of users, with their adoption rates.

    A user completes a path by performing its actions at strictly increasing times; other actions may occur in
    between. Each iteration extends only the frequent paths by one step, since extending a path cannot increase its
    support. Only the earliest completion time is kept per user and path. An iteration produces many times more rows
    than it reads, so its partition count is based on an upper bound on the output size.
    """
    if not (1 <= min_steps <= max_steps and 0 < support <= 1):
        raise ValueError(
            "paths need 1 <= min_steps <= max_steps, and a support above 0 and up to 1"
        )
    accounts, totals = _get_eligible_accounts(users, sessions, rule)
    min_users = math.ceil(totals["n_users"] * Fraction(str(support)))
    paths_by_length = []
    with Scratch(users.sparkSession) as scratch:
        early_actions = _filter_early_actions(
            actions.select("user_id", "ts", "action_name"), accounts, early_hours
        )
        events, event_stats = scratch.store_measured(
            early_actions.filter(~F.col("action_name").contains(PATH_SEPARATOR)).drop(
                "creation_time"
            ),
            n_rows=F.count("*"),
        )
        hot_keys = HotKeys.find(events, "user_id", **event_stats)
        next_completions = hot_keys.route(
            events.withColumnRenamed("action_name", "path"),
            ordinary=lambda df: _first_completions(
                _repartition_by_user(df, event_stats["n_rows"])
            ),
            hot=_first_completions,
        )
        for n_steps in range(1, max_steps + 1):
            completions = scratch.store(next_completions)
            counts = completions.groupBy("path").agg(*_user_counts())
            frequent_paths, path_stats = Scratch(users.sparkSession).store_measured(
                counts.filter(F.col("n_users") >= min_users),
                n_paths=F.count("*"),
                n_followers=F.sum("n_users"),
            )
            paths_by_length.append(
                frequent_paths.select(
                    "path", F.lit(n_steps).alias("n_steps"), "n_users", "n_adopted"
                )
            )
            if n_steps == 1:
                frequent_actions, n_frequent_actions = (
                    frequent_paths.select(F.col("path").alias("action_name")),
                    path_stats["n_paths"],
                )
                events = broadcast_join_if_small(
                    events, frequent_actions, ["action_name"]
                )
            if n_steps < max_steps:
                n_rows = max(
                    event_stats["n_rows"],
                    (path_stats["n_followers"] or 0) * n_frequent_actions,
                )
                completions = broadcast_join_if_small(
                    completions, frequent_paths.select("path"), ["path"]
                )
                next_completions = _extend_paths(events, completions, hot_keys, n_rows)
    paths = reduce(DataFrame.union, paths_by_length[min_steps - 1 :])
    return paths.withColumn("adoption_percent", percent("n_adopted", "n_users"))


def _repartition_by_user(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by user into enough partitions to process `n_rows` rows, even if fewer rows are shuffled."""
    spark = df.sparkSession
    n_partitions = math.ceil(
        n_rows / (_HOT_KEYS_PER_TASK * get_hot_key_threshold(spark))
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), "user_id"
    )


def _first_completions(completions: DataFrame) -> DataFrame:
    return completions.groupBy("user_id", "adopted", "path").agg(
        F.min("ts").alias("done")
    )


def _extend_paths(
    actions: DataFrame, completions: DataFrame, hot_keys: HotKeys, n_rows: int
) -> DataFrame:
    """Extend paths by one action and return each user's first completions. `n_rows` is an upper bound on the output."""
    collected_paths = F.collect_list(F.struct("path", "done")).alias("paths")

    def append_action(joined: DataFrame) -> DataFrame:
        completed_paths = F.filter("paths", lambda path: path["done"] < F.col("ts"))[
            "path"
        ]
        extended_path = F.concat_ws(PATH_SEPARATOR, "path", "action_name")
        return _first_completions(
            joined.withColumn("path", F.explode(completed_paths)).withColumn(
                "path", extended_path
            )
        )

    def extend_for_ordinary_keys(df: DataFrame) -> DataFrame:
        paths = (
            _repartition_by_user(completions, n_rows)
            .groupBy("user_id")
            .agg(collected_paths)
        )
        return append_action(
            _repartition_by_user(df, n_rows).join(paths.hint("merge"), "user_id")
        )

    def extend_for_hot_keys(df: DataFrame) -> DataFrame:
        return append_action(
            hot_keys.join(
                df, hot_keys.only(completions).groupBy("user_id").agg(collected_paths)
            )
        )

    return hot_keys.route(
        actions, ordinary=extend_for_ordinary_keys, hot=extend_for_hot_keys
    )


def session_actions(
    actions: DataFrame, sessions: DataFrame, max_hours: int = 12
) -> DataFrame:
    """Match each distinct action to the user's latest login at or before it, if within `max_hours`.

    This as-of join avoids generating row pairs by unioning logins and actions into one timeline and forward-filling
    the latest login. Duplicate events are dropped afterwards, when the data is already partitioned by user.
    """
    latest_login = {"session_ts": running_max(F.when(F.col("is_login"), F.col("ts")))}

    def forward_fill_logins(
        timeline: DataFrame, time_bucket: Column | None = None
    ) -> DataFrame:
        filled = add_running_aggregates(
            timeline, ["user_id"], ["ts", F.desc("is_login")], latest_login, time_bucket
        )
        return filled.filter(~F.col("is_login")).drop("is_login")

    def match_by_distinct_timestamps(timeline: DataFrame) -> DataFrame:
        timeline = materialize(timeline.distinct())
        session_lookup = forward_fill_logins(
            timeline.drop("action_id").distinct(), epoch_hours("ts")
        )
        hot_user_actions = timeline.filter(~F.col("is_login")).drop("is_login")
        return HotKeys.find(hot_user_actions, "user_id", "ts").join(
            hot_user_actions, session_lookup
        )

    events = actions.select("action_id", "user_id", "ts")
    timeline = (
        events.withColumn("is_login", F.lit(False))
        .unionByName(
            sessions.select("user_id", "ts", F.lit(True).alias("is_login")),
            allowMissingColumns=True,
        )
        .filter(_has_user_and_timestamp())
    )
    user_ids = (
        actions.select("user_id").unionByName(sessions.select("user_id")).dropna()
    )
    hot_keys = HotKeys.find(user_ids, "user_id")
    matched = hot_keys.route(
        timeline,
        ordinary=lambda df: forward_fill_logins(df).distinct(),
        hot=match_by_distinct_timestamps,
    )
    has_recent_login = F.col("ts") <= F.col("session_ts") + duration(hours=max_hours)
    return (
        matched.withColumn("session_ts", F.when(has_recent_login, F.col("session_ts")))
        .unionByName(
            events.filter(~_has_user_and_timestamp()).distinct(),
            allowMissingColumns=True,
        )
        .withColumn(
            "seconds_in", F.floor(seconds_between("session_ts", "ts")).cast("long")
        )
    )
