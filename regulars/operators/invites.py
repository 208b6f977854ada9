"""Invitation graph traversal: the root of each chain and the downstream adoption of each inviter.

A user's parent is their inviter, if that is another known account. Chains may be of any length and may end
in cycles. Both jobs use pointer jumping, doubling the distance on each iteration, so a chain of n hops takes
log2(n) iterations and no table ever has more than one row per account.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import is_set, total
from regulars.operators.running import add_running_aggregates, running_max, running_sum
from regulars.operators.skew import HotKeys, get_hot_key_threshold, lookup_join
from regulars.sources.storage import Scratch, materialize


def with_parent(users: DataFrame) -> DataFrame:
    """Add `parent`, the inviter's id, which is null if the inviter is unset, unknown or a self-reference."""
    inviter = F.col("invited_by_user_id")
    accounts = users.select(
        F.col("user_id").alias("invited_by_user_id"), F.lit(True).alias("is_known")
    )
    is_valid_parent = (
        F.col("is_known") & is_set(inviter) & (inviter != F.col("user_id"))
    )
    return lookup_join(users, accounts, ["invited_by_user_id"], "left").select(
        *users.columns, F.when(is_valid_parent, inviter).alias("parent")
    )


def _join_ancestor(
    pointers: DataFrame, n_pointers: int, ancestors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the ancestor referenced by `up`, prefixing the ancestor's columns with `next_`."""
    prefixed_columns = [
        F.col(name).alias(f"next_{name}")
        for name in ancestors.columns
        if name != "user_id"
    ]
    lookup = ancestors.select(F.col("user_id").alias("up"), *prefixed_columns)
    return HotKeys.find(pointers, "up", n_rows=n_pointers).join(pointers, lookup, how)


def invite_roots(users: DataFrame) -> DataFrame:
    """Return each account's root inviter and depth, setting `endless` if its chain leads into a cycle instead."""
    is_root = F.col("parent").isNull()
    initial_state = with_parent(
        users.select("user_id", "invited_by_user_id", "creation_source")
    ).select(
        "user_id",
        F.coalesce("parent", "user_id").alias("up"),
        (~is_root).cast("long").alias("steps"),
        is_root.alias("rooted"),
        F.when(is_root, F.col("creation_source")).alias("source"),
    )
    has_root = F.col("rooted")
    metric_exprs = {"n_rooted": F.count_if(has_root), "n_open": F.count_if(~has_root)}
    with Scratch(users.sparkSession) as scratch:
        state, metrics = scratch.store_measured(initial_state, **metric_exprs)
        resolved = state.filter(has_root)
        # Depths are contiguous, so once an iteration resolves no rows, all remaining chains lead into cycles.
        while metrics["n_rooted"] and metrics["n_open"]:
            unresolved = state.filter(~has_root)
            next_state = _join_ancestor(
                unresolved, metrics["n_open"], resolved.unionByName(unresolved)
            ).select(
                "user_id",
                F.col("next_up").alias("up"),
                (F.col("steps") + F.col("next_steps")).alias("steps"),
                F.col("next_rooted").alias("rooted"),
                F.col("next_source").alias("source"),
            )
            state, metrics = scratch.store_measured(next_state, **metric_exprs)
            resolved = resolved.unionByName(state.filter(has_root))
        return materialize(
            resolved.unionByName(state.filter(~has_root)).select(
                "user_id",
                F.when(has_root, F.col("up")).alias("root_id"),
                F.when(has_root, F.col("steps")).cast("int").alias("depth"),
                F.col("source").alias("root_source"),
                (~has_root).alias("endless"),
            )
        )


def _propagate_subtree_sums(state: DataFrame, stride: int, n_rows: int) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the depth covered by the subtree sums.

    Each row aggregates its user and the descendants fewer than `stride` hops below, and `up` is the ancestor
    `stride` hops above. Adding each row to that ancestor's covers twice the depth. `received` marks the rows that
    received a message from a descendant; only those can be pointer targets.
    """
    has_ancestor = F.col("up").isNotNull()
    self_message = F.struct(
        "user_id",
        F.col("next_up").alias("up"),
        "height",
        F.lit(False).alias("received"),
    )
    ancestor_message = F.struct(
        F.col("up").alias("user_id"),
        F.lit(None).cast("long").alias("up"),
        (F.col("height") + stride).alias("height"),
        F.lit(True).alias("received"),
    )
    return (
        _join_ancestor(
            state.filter(has_ancestor),
            n_rows,
            state.filter(has_ancestor & F.col("received")).select("user_id", "up"),
            "left",
        )
        .select("size", "adopters", F.inline(F.array(self_message, ancestor_message)))
        .unionByName(state.filter(~has_ancestor).withColumn("received", F.lit(False)))
        .groupBy("user_id")
        .agg(
            F.max("up").alias("up"),
            F.sum("size").alias("size"),
            F.sum("adopters").alias("adopters"),
            F.max("height").alias("height"),
            F.bool_or("received").alias("received"),
        )
    )


def _aggregate_subtrees(
    nodes: DataFrame, n_nodes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return subtree totals `(user_id, size, adopters, height)` for non-cycle users, and the ids of cycle members.

    A user who receives no message in an iteration has no deeper descendants. Once the receiver count stops
    decreasing, the remaining receivers are therefore exactly the cycle members.
    """
    state = nodes.select(
        "user_id",
        F.col("parent").alias("up"),
        F.lit(1).cast("long").alias("size"),
        F.col("adopted").cast("long").alias("adopters"),
        F.lit(0).cast("long").alias("height"),
        F.lit(True).alias("received"),
    )
    received = F.col("received")
    is_active = received | F.col("up").isNotNull()
    finished, stride, n_receivers = [], 1, n_nodes
    while True:
        state, metrics = scratch.store_measured(
            _propagate_subtree_sums(state, stride, n_nodes),
            n_receivers=F.count_if(received),
        )
        if metrics["n_receivers"] in (0, n_receivers):
            break
        finished.append(state.filter(~is_active))
        state = state.filter(is_active)
        stride = 2 * stride
        n_receivers = metrics["n_receivers"]
    subtrees = reduce(DataFrame.unionByName, finished, state.filter(~received))
    return subtrees.drop("up", "received"), state.filter(received).select("user_id")


def _compute_cycle_positions(
    cycle_nodes: DataFrame, n_nodes: int, scratch: Scratch
) -> DataFrame:
    """For `(user_id, parent)` rows in cycles, find the cycle's lowest id (`ring`) and the distance to it (`steps`)."""
    state = cycle_nodes.select(
        "user_id",
        F.col("parent").alias("up"),
        F.col("user_id").alias("ring"),
        F.lit(0).cast("long").alias("steps"),
    )
    stride = 1
    metrics = {"n_changed": n_nodes}
    found_lower_id = F.col("next_ring") < F.col("ring")
    while metrics["n_changed"]:
        next_state = _join_ancestor(state, n_nodes, state).select(
            "user_id",
            F.col("next_up").alias("up"),
            F.least("ring", "next_ring").alias("ring"),
            F.when(found_lower_id, F.col("next_steps") + stride)
            .otherwise(F.col("steps"))
            .alias("steps"),
            found_lower_id.alias("changed"),
        )
        state, metrics = scratch.store_measured(
            next_state, n_changed=F.count_if("changed")
        )
        stride *= 2
    return state.select("user_id", "ring", "steps")


def _aggregate_cycles(positions: DataFrame, subtrees_by_parent: DataFrame) -> DataFrame:
    """Compute `(user_id, size, adopters, height)` for cycle members.

    Every user attached to a cycle is a descendant of all its members. The distance from member u to member v is
    `steps(u) - steps(v)`, plus the cycle length if that is negative, so a running maximum along the cycle gives
    the deepest descendant.
    """
    subtree_totals = subtrees_by_parent.groupBy(F.col("parent").alias("user_id")).agg(
        total("size").alias("size"),
        total("adopters").alias("adopters"),
        (F.max("height") + 1).alias("height"),
    )
    running_aggs = {
        "members_before": running_sum(F.lit(1)),
        "size_before": running_sum(F.col("size") + 1),
        "adopters_before": running_sum(
            F.col("adopters") + F.col("adopted").cast("long")
        ),
        "farthest_before": running_max(F.col("steps") + F.col("height")),
    }
    cycle_totals = add_running_aggregates(
        positions.join(subtree_totals, "user_id", "left").fillna(0),
        ["ring"],
        ["steps"],
        running_aggs,
        slices=F.floor(F.col("steps") / get_hot_key_threshold(positions.sparkSession)),
        totals={name.replace("before", "in_all"): name for name in running_aggs},
    )
    max_distance = F.greatest(
        "farthest_in_all", F.col("farthest_before") + F.col("members_in_all")
    )
    return cycle_totals.select(
        "user_id",
        F.col("size_in_all").alias("size"),
        F.col("adopters_in_all").alias("adopters"),
        (max_distance - F.col("steps")).alias("height"),
    )


def compute_downstream_adoption(accounts: DataFrame) -> DataFrame:
    """Count each parent's descendants and adopted descendants from `(user_id, invited_by_user_id, adopted)` rows."""
    with Scratch(accounts.sparkSession) as scratch:
        invitations = accounts.select("user_id", "invited_by_user_id", "adopted")
        nodes, metrics = scratch.store_measured(
            with_parent(invitations).drop("invited_by_user_id"), n_rows=F.count("*")
        )
        subtrees, cycle_user_ids = _aggregate_subtrees(
            nodes, metrics["n_rows"], scratch
        )
        cycle_nodes, metrics = scratch.store_measured(
            nodes.join(cycle_user_ids, "user_id"), n_rows=F.count("*")
        )
        if metrics["n_rows"]:
            positions = _compute_cycle_positions(
                cycle_nodes, metrics["n_rows"], scratch
            ).join(cycle_nodes.drop("parent"), "user_id")
            cycle_children = lookup_join(
                nodes,
                cycle_nodes.select(F.col("user_id").alias("parent")),
                ["parent"],
                "left_semi",
            )
            subtrees = subtrees.unionByName(
                _aggregate_cycles(positions, cycle_children.join(subtrees, "user_id"))
            )
        child_counts = (
            nodes.dropna(subset="parent")
            .groupBy(F.col("parent").alias("user_id"))
            .count()
        )
        return materialize(
            child_counts.join(subtrees, "user_id")
            .join(nodes, "user_id")
            .select(
                "user_id",
                F.col("count").alias("n_direct"),
                (F.col("size") - 1).alias("n_descendants"),
                (F.col("adopters") - F.col("adopted").cast("long")).alias("n_adopted"),
                F.col("height").cast("int").alias("generations"),
            )
        )
