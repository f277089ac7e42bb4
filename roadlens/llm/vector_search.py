"""Exact search for the vectors with the largest inner product, by KD-trees.

All vectors are dealt to shards of bounded size, and each shard has a tree:
every node holds the tight box around its vectors, and the median along the
box's longest side parts them.  A query visits boxes best-first, by the largest
score that any vector in the box could have, and stops at the first box that
can't beat its k-th score.  A query first searches one shard; the k-th score
found there goes with it to all the others, where it shuts out most boxes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from roadlens.llm import tables

#: Vectors in a shard and queries in a block, on average: what one task holds at a time.
SHARD_ROWS, BLOCK_ROWS = 16_384, 4_096

LEAF_ROWS = 256


class Tree:
    """A KD-tree over whole-number vectors; ties between equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high, self.rows, self.children = [], [], [], []
        if len(ids):
            self._grow(np.arange(len(ids)))
            self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray) -> int:
        node, part = len(self.rows), self.vectors[rows]
        low, high = part.min(0), part.max(0)
        self.low.append(low)
        self.high.append(high)
        self.rows.append(rows)
        self.children.append(())
        side = int(np.argmax(high - low))
        if len(rows) > LEAF_ROWS and high[side] > low[side]:
            middle = len(rows) // 2
            parted = np.argpartition(part[:, side], middle)
            self.rows[node] = None
            self.children[node] = (self._grow(np.sort(rows[parted[:middle]])), self._grow(np.sort(rows[parted[middle:]])))
        return node

    def search(self, own_id: int, query: np.ndarray, k: int, kth: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score ``kth`` or more, without the query's own id."""
        if not len(self.ids):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # The best score in a box takes the better end of each side.
        bounds = np.where(query > 0, self.high, self.low) @ query
        waiting = [(-bounds[0], 0)]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        while waiting and -waiting[0][0] >= kth:
            _, node = heapq.heappop(waiting)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            rows = self.rows[node]
            score = self.vectors[rows] @ query
            near = np.flatnonzero((score >= kth) & (self.ids[rows] != own_id))
            best_ids, best = np.append(best_ids, self.ids[rows[near]]), np.append(best, score[near])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                kth = max(kth, best[-1])
        return best_ids, best


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole numbers as doubles while every inner product is exact in them, else as 64-bit integers."""
    matrix = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
    return matrix.astype(np.float64)


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found = [(np.zeros(0, np.int64),) * 3]
    if len(queries) and len(vectors):
        points, asked = _matrix(vectors["vector"]), _matrix(queries["query"])
        largest = max(np.abs(points).max(initial=0), np.abs(asked).max(initial=0))
        if largest**2 * points.shape[1] >= 2**53:
            points, asked = points.astype(np.int64), asked.astype(np.int64)
        tree = Tree(vectors["id"].to_numpy(), points)
        for query_id, query, kth in zip(queries["query_id"].tolist(), asked, queries["kth"].tolist()):
            ids, scores = tree.search(query_id, query, k, kth)
            found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(df: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str | Column = "embedding",
                     shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row that ``queries`` marks, the ``k`` other rows with the largest inner product.

    ``vector`` is an array of whole numbers (as doubles) of one length.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a query with fewer others gets them all.  Rows
    without an id take no part, nor do null vectors, those with null or
    non-finite components, and those of another length than most rows have.
    Rows that repeat an id count once for each different vector.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    rows = df.select(F.col(vec_id).cast("long").alias("id"), vector.alias("vector"), queries.alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = tables.keep(rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite), "vectors")
    head = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.mode(F.size("vector"))).first()
    n, n_queries, size = head
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // block_rows))
    rows = rows.where(F.size("vector") == F.lit(size or 0))
    rows = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "block": F.pmod(F.xxhash64(F.lit(0), "id"), F.lit(blocks))})

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def search(asked: DataFrame) -> DataFrame:
        """Blocks of queries against the shards that they name."""
        vectors = rows.select("id", "vector", "shard", each(blocks).alias("block"))
        return asked.groupBy("shard", "block").cogroup(vectors.groupBy("shard", "block")).applyInPandas(
            lambda left, right: _search(left, right, k), "query_id long, vec_id long, score long")

    asked = rows.where("is_query").select(*(F.col(a).alias(b) for a, b in (
        ("id", "query_id"), ("vector", "query"), ("shard", "shard"), ("block", "block"))))
    home = tables.keep(_best(search(asked.withColumn("kth", F.lit(float("-inf")))), k), "nearest-at-home")
    if shards == 1:
        return home.select("query_id", "rank", "vec_id", "score")
    kth = home.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
    others = asked.join(kth, "query_id", "left").fillna(float("-inf"), ["kth"]).withColumnRenamed("shard", "home")
    others = others.withColumn("shard", each(shards)).where("shard != home").drop("home")
    return _best(search(others).unionByName(home.drop("rank")), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in steps of 1/256.

    A component that isn't finite becomes null, so its vector takes no part;
    rounded down, it would be an ordinary number.
    """
    embeddings = tables.read(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256).cast("double")))
    return largest_products(embeddings, F.col("vec_id") % 50 == 0, vector=steps)
