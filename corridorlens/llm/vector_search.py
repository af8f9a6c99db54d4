"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorlens.plans.common import materialize
from corridorlens.sources.tables import read_table

#: Vectors in one tree, entries in one page (node), and queries that meet a tree at once.
TREE_ROWS = 16384
PAGE = 256
QUERY_BLOCK = 2048

#: Components are multiplied by this and rounded down.
SCALE = 1024


@dataclass
class Page:
    """A node: entries with their distances to the node's pivot, and what each covers.

    In a leaf the entries are vectors (``rows``) with radius 0; above, they are
    child pages.
    """

    points: np.ndarray
    to_pivot: np.ndarray
    radii: np.ndarray
    rows: np.ndarray
    children: list[Page] = field(default_factory=list)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=1))


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, pivot: np.ndarray | None = None) -> Page:
    """An M-tree over ``points``, loaded in bulk.

    Points too many for a page go to the nearest of some of them, spread over the
    set; the parts become its entries. Parts that do not shrink (copies of one
    point) are cut by number instead.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    pivot = own.mean(axis=0) if pivot is None else pivot
    if len(rows) <= PAGE:
        return Page(own, _distances(own, pivot), np.zeros(len(rows)), rows)
    seeds = own[np.linspace(0, len(rows) - 1, min(PAGE, -(-2 * len(rows) // PAGE))).astype(int)]
    nearest = (np.square(seeds).sum(axis=1) - 2 * own @ seeds.T).argmin(axis=1)
    parts = [np.flatnonzero(nearest == i) for i in range(len(seeds))]
    if max(map(len, parts)) == len(rows):
        parts = np.array_split(np.arange(len(rows)), len(seeds))
    kept = [(seed, part) for seed, part in zip(seeds, parts) if len(part)]
    centres = np.array([seed for seed, _ in kept])
    radii = np.array([_distances(own[part], seed).max() for seed, part in kept])
    return Page(centres, _distances(centres, pivot), radii, rows[:0], [build_tree(points, rows[part], seed) for seed, part in kept])


def nearest_rows(root: Page, pivot: np.ndarray, query: np.ndarray, k: int, score) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id) under ``root``, best page first.

    ``score(rows)`` gives exact scores and ids, and how far such a score is away.
    An entry whose distance to the pivot differs from the query's by more than
    the k-th best distance plus its radius can't matter; its own distance is then never
    computed. Bounds have some slack for rounding, so ties are seen.
    """
    best: list[tuple[int, int]] = []
    limit = np.inf
    waiting = [(0.0, 0, root, float(np.sqrt(np.square(query - pivot).sum())))]
    made = 1
    while waiting and waiting[0][0] <= limit:
        _, _, page, to_pivot = heapq.heappop(waiting)
        near = np.flatnonzero(np.abs(page.to_pivot - to_pivot) <= limit + page.radii)
        if page.children:
            distance = _distances(page.points[near], query)
            for i, d in zip(near.tolist(), distance.tolist()):
                if (bound := d - page.radii[i]) <= limit:
                    heapq.heappush(waiting, (max(bound, 0.0), made, page.children[i], d))
                    made += 1
        elif len(near):
            scores, ids, away = score(page.rows[near])
            top = np.lexsort((ids, -scores))[:k] if len(scores) > k else range(len(scores))
            best = heapq.nlargest(k, best + [(int(scores[i]), -int(ids[i])) for i in top])
            if len(best) == k:
                limit = away(best[-1][0]) * (1 + 1e-9) + 1e-3
    return best


def _search(trees: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one block of vectors."""
    width = max(map(len, [*trees["vector"], *queries["vector"]]))
    wide = lambda vectors: np.array([np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(-1, width)
    data, asked, ids = wide(trees["vector"]), wide(queries["vector"]), trees["vec_id"].to_numpy()
    exact = np.abs(data).max(initial=0).astype(float) * np.abs(asked).max(initial=0) * max(width, 1) < 2**53
    scored = data.astype(float) if exact else data.astype(object)
    norms = np.square(data.astype(float)).sum(axis=1)
    longest = norms.max()
    # One more component makes all vectors equally long; then the nearest has the largest inner product.
    points = np.column_stack([data, np.sqrt(longest - norms)])
    pivot = points.mean(axis=0)
    root = build_tree(points, pivot=pivot)
    out = []
    for query_id, query in zip(queries["vec_id"].tolist(), asked):
        base = float(np.square(query.astype(float)).sum()) + longest
        away = lambda s, base=base: float(np.sqrt(max(0.0, base - 2.0 * s)))

        def score(rows, query_id=query_id, query=query, away=away):
            rows = rows[ids[rows] != query_id]
            return scored[rows] @ query.astype(scored.dtype), ids[rows], away

        out += [(query_id, -i, max(-(2**63), min(s, 2**63 - 1))) for s, i in nearest_rows(root, pivot, np.append(query, 0.0), k, score)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products, ties to the smaller vec_id.

    ``vectors`` and ``queries`` hold vec_id and embedding. A component x counts as
    ``floor(1024 * x)``. Candidates are all rows of ``vectors`` but those with the
    query's own id. Vectors that are null, or hold a null, NaN or infinite
    component, and rows without an id take no part; shorter vectors count as
    filled up with zeros; a repeated row counts once; a score beyond the range of
    bigint is cut there. With no queries or no
    candidates there are no rows.

    Vectors are dealt by a hash of their ids into blocks of bounded size, a tree
    each; queries come to every tree in blocks. Each tree gives at most ``k`` rows a
    query, of which the best are kept.
    """
    data = materialize(spark, _whole_vectors(vectors), "vectors")
    asked = materialize(spark, _whole_vectors(queries), "queries")
    trees, blocks = (-(-df.count() // rows) or 1 for df, rows in ((data, TREE_ROWS), (asked, QUERY_BLOCK)))
    trees = max(trees, min(spark.sparkContext.defaultParallelism, 64))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", own_part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(data, "tree", trees, "block", blocks).groupBy("tree", "block")
    right = dealt(asked, "block", blocks, "tree", trees).groupBy("tree", "block")

    def search(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if tree.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _search(tree, block, k)

    found = left.cogroup(right).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _whole_vectors(df: DataFrame) -> DataFrame:
    """(vec_id, vector of whole numbers) of the rows that take part."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return df.where(F.col("vec_id").isNotNull() & whole).select("vec_id", vector.alias("vector")).distinct()


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows of every hundredth row of the ``embeddings`` table."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(spark, vectors, vectors.where("vec_id % 100 = 0"))
