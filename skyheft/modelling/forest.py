"""Random forest regressor that predicts take-off weight from a feature table.

Fully grown trees have millions of small nodes, so shuffling a histogram per node and partition is quadratic in
the number of flights. Instead, Spark quantizes each feature to a one-byte bin index and replicates the binned data
to tasks that each train a subset of the trees. The trees are stored in a table and broadcast in batches for scoring.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from skyheft.features.encoding import Encoder
from skyheft.features.table import MODEL_INPUTS
from skyheft.modelling import trees
from skyheft.modelling.trees import (
    Tree,
    concatenate_trees,
    train_tree,
    predict_per_tree,
)
from skyheft.operators.sampling import train_condition
from skyheft.session import shuffle_partitions
from skyheft.sources.files import Folder
from skyheft.sources.outputs import read_parquet, write_parquet
from skyheft.sources.scratch import materialize

# Pickle these modules by value into task closures, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURES_COLUMN = "model_inputs"
_TREES_PER_BATCH = 64
_ROWS_PER_PARTITION = 10_000
_NODE_ARRAY_DTYPES = {"inputs": "<i2", "cuts": "u1", "links": "<i4", "values": "<f8"}
_TREE_TABLE_SCHEMA = "tree long, inputs binary, cuts binary, links binary, values binary, depth long, reductions array<double>"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers ``sqrt(len(inputs))`` features.

    Tree growth is limited by ``min_node_size``; ``max_depth`` is only a safeguard. The resulting forest has
    about 100 nodes of 11 bytes per training flight, held in memory by the driver and every scoring worker.
    To bound its size, it is fitted on a random sample of at most ``max_train_rows`` flights.
    """

    trees: int = 500
    sample_share: float = 0.7
    min_node_size: int = 5
    max_depth: int = 30
    split_candidates: int = 64
    max_train_rows: int = 200_000
    seed: int = 23
    inputs: Sequence[str] = MODEL_INPUTS

    def __post_init__(self) -> None:
        if not 2 <= self.split_candidates <= 256:
            raise ValueError(
                f"split_candidates must be between 2 and 256, not {self.split_candidates}"
            )


@dataclass(frozen=True)
class LabelSummary:
    """Summary statistics of the training labels (take-off weights)."""

    count: int
    mean: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class TreeBatch:
    """A batch of tree table rows that are read and broadcast together. Size properties follow MLlib naming."""

    table: DataFrame

    @property
    def trees(self) -> list[Tree]:
        """The deserialized trees, ordered by tree id."""
        rows = self.table.drop("reductions").toArrow().sort_by("tree").to_pylist()
        return [
            Tree(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _NODE_ARRAY_DTYPES.items()
                ),
                row["depth"],
            )
            for row in rows
        ]

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return self.table.count()

    @property
    def totalNumNodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(len(tree.inputs) for tree in self.trees)


@dataclass(frozen=True)
class WeightForest:
    """A trained random forest: its feature encoder, bin edges and a table with one row per tree."""

    settings: ForestSettings
    labels: LabelSummary
    encoder: Encoder
    edges: Sequence[Sequence[float]]
    tree_table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ForestSettings) -> WeightForest:
        """Train the forest on labelled feature rows. The result is independent of partitioning and cluster size."""
        label_stats = LabelSummary(
            *train_df.selectExpr(
                "count(tow)", "avg(tow)", "min(tow)", "max(tow)"
            ).first()
        )
        if not label_stats.count:
            raise ValueError("There are no labelled flights to train on.")
        sample_fraction = Fraction(
            min(settings.max_train_rows, label_stats.count), label_stats.count
        )
        if sample_fraction < 1:
            train_df = train_df.filter(
                train_condition(
                    train_df, "flight_id", sample_fraction, settings.seed + 1
                )
            )
        encoder = Encoder.fit(train_df)
        repartitioned_df = train_df.repartition(
            partition_count(int(sample_fraction * label_stats.count)), "flight_id"
        )
        encoded_df = encoder.with_vector(
            repartitioned_df, settings.inputs, _FEATURES_COLUMN
        )
        examples = materialize(
            encoded_df.select("flight_id", "tow", _serialize_vectors(_FEATURES_COLUMN)),
            "examples",
            dictionary=False,
        )
        edges = _compute_bin_edges(examples, settings.split_candidates)
        return cls(
            settings,
            label_stats,
            encoder,
            edges,
            materialize(_train_trees(examples, edges, settings), "trees"),
        )

    @property
    def groves(self) -> list[TreeBatch]:
        """The forest split into batches of at most ``_TREES_PER_BATCH`` trees."""
        batch_starts = range(0, self.settings.trees, _TREES_PER_BATCH)
        tree_id = col("tree")
        return [
            TreeBatch(
                self.tree_table.filter(
                    tree_id.between(start, start + _TREES_PER_BATCH - 1)
                )
            )
            for start in batch_starts
        ]

    @cached_property
    def shared_groves(self) -> list[Broadcast]:
        """Broadcast variables holding each tree batch's nodes and roots, loaded lazily on first access."""
        sc = self.tree_table.sparkSession.sparkContext
        tree_batches = (concatenate_trees(batch.trees) for batch in self.groves)
        return [sc.broadcast((tuple(nodes), roots)) for nodes, roots in tree_batches]

    def predict(self, features: DataFrame, repartition: bool = True) -> DataFrame:
        """Add a ``prediction`` column in kg. It is never null and is clipped to the range of the training labels.

        Tree traversal costs far more than a shuffle, so rows are first repartitioned across all tasks and sorted so
        that similar flights, which follow the same paths, are adjacent. Disable ``repartition`` for small batches.
        """
        if repartition:
            repartitioned_df = features.repartition(
                shuffle_partitions(features.sparkSession), "flight_id"
            )
            features = repartitioned_df.sortWithinPartitions(
                "aircraft_type", "flown_distance"
            )
        encoded_df = self.encoder.with_vector(
            features, self.settings.inputs, _FEATURES_COLUMN
        )
        return encoded_df.withColumn("prediction", self._estimate()).drop(
            _FEATURES_COLUMN
        )

    def _estimate(self) -> Column:
        broadcasts = self.shared_groves
        edges = self.edges
        label_range = (self.labels.lowest, self.labels.highest)

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            bins = _bin_features(vectors, edges)
            tree_batches = [broadcast.value for broadcast in broadcasts]
            total = sum(
                leaf_values
                for nodes, roots in tree_batches
                for leaf_values in predict_per_tree(Tree(*nodes), roots, bins)
            )
            return pa.array(
                np.clip(
                    total / sum(len(roots) for _, roots in tree_batches), *label_range
                )
            )

        return predict_batch(_FEATURES_COLUMN)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (fraction of the total squared error reduction), ranked in descending order."""
        tree_reductions = (
            self.tree_table.select("tree", "reductions").toArrow().sort_by("tree")
        )
        reductions = _to_feature_matrix(
            tree_reductions["reductions"].combine_chunks()
        ).sum(axis=1)
        feature_importances = zip(
            self.settings.inputs,
            (reductions / (reductions.sum() or 1)).tolist(),
            strict=True,
        )
        names, importances = zip(
            *sorted(feature_importances, key=lambda pair: (-pair[1], pair[0])),
            strict=True,
        )
        ranks = pa.array(range(1, len(names) + 1), pa.int32())
        ranking = pa.table(
            {"feature_name": names, "importance": importances, "importance_rank": ranks}
        )
        return spark.createDataFrame(ranking)

    def save(self, folder: Folder) -> None:
        """Save the forest to a new folder."""
        write_parquet(self.tree_table, folder / "trees")
        self.encoder.save(folder)
        metadata = {
            "settings": asdict(self.settings),
            "labels": asdict(self.labels),
            "edges": self.edges,
        }
        folder.write_json("forest.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> WeightForest:
        """Load a forest written by ``save``."""
        metadata = folder.read_json("forest.json")
        if "edges" not in metadata:
            raise ValueError(
                f"The forest in {folder.path} has an earlier format. Train this version again."
            )
        settings = ForestSettings(**metadata["settings"])
        label_stats = LabelSummary(**metadata["labels"])
        return cls(
            settings,
            label_stats,
            Encoder.load(folder),
            metadata["edges"],
            read_parquet(folder / "trees"),
        )


def partition_count(n_rows: int) -> int:
    """Return the number of partitions used to encode the training data."""
    return math.ceil(n_rows / _ROWS_PER_PARTITION)


def _serialize_vectors(column_name: str) -> Column:
    """Serialize each vector to a single binary value, so Spark can write and read it without per-element overhead."""

    @arrow_udf("binary")
    def vectors_to_bytes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _to_feature_matrix(vectors).T], pa.binary()
        )

    return vectors_to_bytes(column_name).alias(column_name)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert numeric lists or serialized vectors to a matrix of shape (n_features, n_vectors)."""
    if vectors.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(b"".join(vectors.to_pylist())).reshape(len(vectors), -1).T
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T


def _bin_features(vectors: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin index for each feature and flight: the number of that feature's edges below the value."""
    return np.array(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(edges, _to_feature_matrix(vectors), strict=True)
        ]
    )


def _compute_bin_edges(examples: DataFrame, n_bins: int) -> list[list[float]]:
    """Compute each feature's bin edges as the midpoints between consecutive distinct values.

    If a feature has more than ``n_bins`` distinct values, only the midpoints after its exact quantiles are used.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = zip(
                *(
                    np.unique(row, return_counts=True)
                    for row in _to_feature_matrix(batch[_FEATURES_COLUMN])
                )
            )
            yield pa.record_batch(
                {
                    "input": range(len(values)),
                    "values": list(values),
                    "counts": list(counts),
                }
            )

    def compute_midpoints(value_counts: pa.Table) -> pa.Table:
        values, counts = (
            value_counts[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        )
        values, inverse_indices = np.unique(values, return_inverse=True)
        split_indices = np.arange(len(values) - 1)
        cumulative_counts = np.bincount(inverse_indices, counts).cumsum()
        if len(values) > n_bins:
            # A frequent value can span several quantiles. Shift duplicate edges to the next unused split positions.
            offsets = np.arange(n_bins - 1)
            quantile_indices = cumulative_counts.searchsorted(
                (offsets + 1) * cumulative_counts[-1] / n_bins
            )
            split_indices = offsets + np.minimum(
                np.maximum.accumulate(quantile_indices - offsets), len(values) - n_bins
            )
        return pa.table(
            {
                "input": value_counts["input"][:1],
                "edges": [values[split_indices] / 2 + values[split_indices + 1] / 2],
            }
        )

    counts_df = examples.select(_FEATURES_COLUMN).mapInArrow(
        count_values, "input long, values array<double>, counts array<long>"
    )
    edges_df = counts_df.groupBy("input").applyInArrow(
        compute_midpoints, "input long, edges array<double>"
    )
    return [edges for _, edges in sorted(edges_df.collect())]


def _train_trees(
    examples: DataFrame, edges: Sequence[Sequence[float]], settings: ForestSettings
) -> DataFrame:
    """Train the trees with a single shuffle and return one row per tree.

    For a given seed, each tree's random sampling depends only on its tree id and the flight ids.
    """
    n_trees, seed = settings.trees, settings.seed
    n_tasks = min(n_trees, examples.sparkSession.sparkContext.defaultParallelism)
    tree_params = settings.sample_share, settings.min_node_size, settings.max_depth

    @arrow_udf("binary")
    def pack_bins(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _bin_features(vectors, edges).T], pa.binary()
        )

    def train_partition(partition: pa.Table) -> pa.Table:
        sorted_rows = partition.sort_by("flight_id")
        task_id = partition["task"][0].as_py()
        tree_rows = []
        packed_bins = np.frombuffer(b"".join(sorted_rows["bins"].to_pylist()), np.uint8)
        bins = packed_bins.reshape(len(partition), -1).T.copy()
        labels = sorted_rows["tow"].to_numpy()
        for tree_id in range(
            task_id * n_trees // n_tasks, (task_id + 1) * n_trees // n_tasks
        ):
            tree, reductions = train_tree(
                bins, labels, [seed, tree_id], *tree_params, by_flight=packed_bins
            )
            node_arrays = {
                name: getattr(tree, name).astype(dtype).tobytes()
                for name, dtype in _NODE_ARRAY_DTYPES.items()
            }
            tree_rows.append(
                {
                    "tree": tree_id,
                    **node_arrays,
                    "depth": tree.depth,
                    "reductions": reductions,
                }
            )
        return pa.Table.from_pylist(tree_rows)

    binned_df = examples.select(
        "flight_id", "tow", pack_bins(_FEATURES_COLUMN).alias("bins")
    )
    replicated_df = binned_df.withColumn(
        "task", expr(f"explode(sequence(0, {n_tasks - 1}))")
    ).repartitionById(n_tasks, "task")
    return replicated_df.groupBy("task").applyInArrow(
        train_partition, _TREE_TABLE_SCHEMA
    )
