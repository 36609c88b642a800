"""Connected components, computed with Spark for a full edge table or with NumPy for task-local edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from skyheft.operators.joins import materialize_lookup
from skyheft.sources.scratch import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``df`` is an edge list with two non-null columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a logarithmic number of iterations in practice. A node's neighbours
    are never collected in a single task: their minimum is pre-aggregated and joined back as a lookup table.
    """
    node_cols = df.columns
    edges_df = df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    ).filter("node != root")
    edges_df = materialize(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees_df.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_root_df = materialize_lookup(
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return (
        edges_df.join(min_root_df, "root", "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_root_df = materialize_lookup(
        edges_df.groupBy("node").agg(F.min("root").alias("least"))
    )
    return (
        edges_df.join(min_root_df, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair in place, labelling every element with the smallest index in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parents := labels[labels]) != labels).any():
            labels[:] = parents
