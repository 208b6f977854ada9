"""Connected components of a graph of linked documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.groups import find_hot_keys
from regulars.sources.storage import Scratch


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. On entry and exit, `roots` maps each node to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, endpoint_indices[0::2], endpoint_indices[1::2])
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def _relabel(df: DataFrame, n_rows: int, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined = find_hot_keys(df, column, n_rows).join(df, lookup, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = 500_000
) -> DataFrame:
    """Return `(node, label)` for each endpoint of the edges `(a, b)`; the label is the component's smallest node.

    In each iteration, every task finds the local components of about `links_per_task` edges. A node seen by several
    tasks takes one of their labels at random, and the graph is contracted to the edges between different labels.
    A component's smallest node keeps its label throughout.
    """
    label_history = []
    while True:
        edges, metrics = scratch.store_measured(
            edges.filter(F.col("a") != F.col("b")).distinct(), n=F.count("*")
        )
        n_tasks = max(1, math.ceil(metrics["n"] / links_per_task))
        labels = edges.repartition(n_tasks).mapInArrow(
            _local_components, "node long, label long"
        )
        if n_tasks == 1:
            break
        label_hash = F.xxhash64("label", F.lit(len(label_history)))
        labels = scratch.store(
            labels.groupBy("node").agg(F.min_by("label", label_hash).alias("label"))
        )
        label_history.append((labels, 2 * metrics["n"]))
        edges = _relabel(
            _relabel(edges, metrics["n"], "a", labels), metrics["n"], "b", labels
        )
    for prev_labels, n_nodes in reversed(label_history):
        labels = _relabel(prev_labels, n_nodes, "label", labels)
    return labels
