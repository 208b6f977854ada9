"""Decompose each user's random forest prediction into per-feature contributions.

Along the path from a tree's root to a leaf, each split changes the adoption probability, and that change is
attributed to the split's feature (Palczewska et al., "Interpreting random forest models using a feature
contribution method", 2013). Averaged over the trees, the contributions sum exactly to the prediction minus the
baseline probability at the roots.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.values import named, safe_divide
from regulars.models.classifiers import AdoptionModel
from regulars.operators.skew import broadcast_join_if_small, lookup_join

# Pickle by value so executors can run `_tree_leaf_contributions` without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tree_leaf_contributions(
    nodes: pd.DataFrame, contribution_cols: Sequence[str]
) -> pd.DataFrame:
    """Return the feature contributions for each leaf of one tree, left to right. Node ids are in preorder."""
    nodes = nodes.sort_values("id")
    node_probs = nodes["share"].to_numpy()
    contributions = np.zeros((len(nodes), len(contribution_cols)))
    is_leaf = nodes["leftChild"].to_numpy() < 0
    for split in nodes[~is_leaf].itertuples():
        for child in (split.leftChild, split.rightChild):
            contributions[child] = contributions[split.id]
            contributions[child, split.featureIndex] += (
                node_probs[child] - node_probs[split.id]
            )
    leaves = pd.DataFrame(contributions[is_leaf], columns=contribution_cols)
    return leaves.assign(
        tree=nodes["tree"].iloc[0], leaf=np.arange(len(leaves)), baseline=node_probs[0]
    )


def _forest_leaf_contributions(
    nodes: DataFrame, contribution_cols: Sequence[str]
) -> DataFrame:
    """Return `(tree, leaf, baseline)` and per-feature contributions from a saved forest's node table."""
    weights = F.col("nodeData.impurityStats")
    return (
        nodes.select(
            F.col("treeID").alias("tree"),
            *(
                f"nodeData.{name}"
                for name in ("id", "leftChild", "rightChild", "split.featureIndex")
            ),
            safe_divide(weights[1], weights[0] + weights[1]).alias("share"),
        )
        .groupBy("tree")
        .applyInPandas(
            lambda tree: _tree_leaf_contributions(tree, contribution_cols),
            "tree int, leaf int, baseline double, "
            + ", ".join(f"{name} double" for name in contribution_cols),
        )
    )


def explain_predictions(df: DataFrame, model_path: str) -> DataFrame:
    """Return each feature's `value` and `contribution` to a saved forest's prediction for each user.

    `probability` is `baseline` plus the user's contributions. `main_obstacle` flags the feature with the most
    negative contribution, if any is negative. Contributions are computed once per distinct feature vector.
    """
    model = AdoptionModel.load(df.sparkSession, model_path)
    assembler, forest = model.pipeline.stages
    feature_by_col = {
        f"credit_{i}": feature for i, feature in enumerate(model.features)
    }
    leaves = _forest_leaf_contributions(
        df.sparkSession.read.parquet(f"{model_path}/stages/1_{forest.uid}/data"),
        list(feature_by_col),
    )
    leaf_per_tree = vector_to_array("leaves").cast("array<int>")
    vector_hash = F.unhex(F.md5(F.to_json(F.struct(*map(named, model.features)))))
    user_features = df.select(
        "user_id", *map(named, model.features), vector_hash.alias("vector")
    )
    distinct_vectors = assembler.transform(user_features.drop("user_id").distinct())
    leaf_assignments = forest.transform(
        distinct_vectors, {forest.leafCol: "leaves"}
    ).select("vector", F.posexplode(leaf_per_tree).alias("tree", "leaf"))
    vector_contributions = (
        broadcast_join_if_small(leaf_assignments, leaves, ["tree", "leaf"])
        .groupBy("vector")
        .agg(*(F.avg(name).alias(name) for name in ("baseline", *feature_by_col)))
    )

    def build_contribution_struct(contribution_col: str, feature: str) -> Column:
        value = named(feature).cast("double").alias("value")
        return F.struct(
            F.col(contribution_col).alias("contribution"),
            F.lit(feature).alias("feature"),
            value,
        )

    contributions = F.array(
        *(
            build_contribution_struct(name, feature)
            for name, feature in feature_by_col.items()
        )
    )
    return (
        lookup_join(user_features, vector_contributions, ["vector"])
        .withColumns(
            {
                "probability": sum(map(F.col, feature_by_col), F.col("baseline")),
                "lowest": F.array_min(contributions),
            }
        )
        .select("user_id", "baseline", "probability", "lowest", F.inline(contributions))
        .withColumn(
            "main_obstacle",
            (F.col("feature") == F.col("lowest.feature")) & (F.col("contribution") < 0),
        )
        .select(
            "user_id",
            "feature",
            "value",
            "contribution",
            "main_obstacle",
            "baseline",
            "probability",
        )
    )
