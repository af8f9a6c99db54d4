"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.plans.common import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: bigint) but the roots; a root is its component's smallest node.

    Each round hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones too, until only stars are left. Minima are
    pre-aggregated before the shuffle, so a node with many links is no hot key;
    each round is written to the shared folder, which cuts the lineage. Loops,
    repeated edges and an empty graph are fine.
    """
    now = materialize(spark, _downward(edges), "edges")
    before = None
    while (state := tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = materialize(spark, _downward(small), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each node's smallest known index) after joining the nodes ``a[i]`` and ``b[i]``."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up
