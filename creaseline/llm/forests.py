"""Random forests trained with Spark ML and exported as Python trees for rule extraction or scoring on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Matches a split or a leaf in the model's toDebugString, which lists each tree depth-first.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_SPLIT_CANDIDATES = 512

# A conjunction of conditions, each (feature index, True for <= or False for >, threshold).
Rule = tuple[tuple[int, bool, float], ...]


@dataclass(frozen=True)
class Branch:
    """A split node: rows with ``feature <= threshold`` go to ``low``. A leaf is its fraction of positive labels."""

    feature: int
    threshold: float
    low: Branch | float
    high: Branch | float


def fit_forest(
    spark: SparkSession,
    features: np.ndarray,
    labels: Sequence[float],
    num_trees: int,
    max_depth: int,
) -> list[Branch | float]:
    """Fit a random forest on a bounded sample with 0/1 labels, where regression splits are equivalent to Gini splits.

    Bootstrap sampling depends on partitioning, so a single partition makes the forest reproducible across clusters.
    """
    df = spark.createDataFrame(
        pa.table({"features": list(features), "label": np.array(labels, float)})
    )
    training_data = df.coalesce(1).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    regressor = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=_SPLIT_CANDIDATES,
        maxMemoryInMB=64,
        seed=0,
    )
    nodes = iter(_NODE_PATTERN.findall(regressor.fit(training_data).toDebugString))

    def parse_tree() -> Branch | float:
        feature, threshold, prediction = next(nodes)
        return (
            float(prediction)
            if prediction
            else Branch(int(feature), float(threshold), parse_tree(), parse_tree())
        )

    return [parse_tree() for _ in range(num_trees)]


def predict(forest: Sequence[Branch | float], features: np.ndarray) -> np.ndarray:
    """Return the mean prediction across all trees for each row of ``features``."""
    total = np.zeros(len(features))
    stack = [(tree, np.arange(len(features))) for tree in forest]
    while stack:
        node, indices = stack.pop()
        if not isinstance(node, Branch):
            total[indices] += node
        elif len(indices):
            is_low = features[indices, node.feature] <= node.threshold
            stack += [(node.low, indices[is_low]), (node.high, indices[~is_low])]
    return total / len(forest)


def iter_decision_paths(tree: Branch | float, prefix: Rule = ()) -> Iterator[Rule]:
    """Yield the decision path to every node except the root."""
    if isinstance(tree, Branch):
        for is_low, child in ((True, tree.low), (False, tree.high)):
            path = (*prefix, (tree.feature, is_low, tree.threshold))
            yield path
            yield from iter_decision_paths(child, path)
