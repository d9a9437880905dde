"""Exact search for the vectors of largest inner product, with a KD-tree per shard.

A tree halves its vectors at the median of their widest component and keeps the tight box
around each half. The largest inner product that a box allows bounds its vectors' scores, so
the search takes the most promising box first and stops when no box can beat the k-th score.
Each query searches the shard it lies in first; its k-th score there then serves as the bound
in all other shards.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 1024
FOUND = "query_id long, vec_id long, score long"


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 20_000,
    block_queries: int = 4_000,
) -> DataFrame:
    """(query_id, rank, id, score): each query's k best other rows, ties to the smaller id.

    Components count as floor(scale * x) and scores are their exact integer inner products.
    Queries are the rows of vectors for which is_query holds. Rows with a NULL id or vector,
    an empty vector, or a NULL or non-finite component take no part, and vectors of different
    length aren't compared. A query with fewer than k other ids gets all of them. Rows that
    share an id count as one: each query id has one result, which holds another id once, with
    the greatest score among their rows. Other columns play no part. Queries meet
    shards in blocks of bounded size, so no task holds more than one of each.
    """
    parts = F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & whole).select(
        F.col(id_column).cast("long").alias("id"), parts.alias("parts"), F.size(vector_column).alias("length"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = total // shard_rows + 1, asking // block_queries + 1
    place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    rows = rows.withColumns({"shard": place(shards, 1), "block": place(blocks, 2)})
    queries = rows.where("asks").withColumn("least", F.lit(None).cast("long"))

    search = lambda asked, held: _search(asked, held, k)
    shard = ["length", "shard"]
    first = _grouped(queries, [*shard, "block"]).cogroup(_grouped(_for_blocks(rows, blocks), [*shard, "block"])).applyInArrow(search, FOUND)
    first = _once(first)
    if shards > 1:
        first = first.checkpoint()
        full = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        bounded = queries.drop("least").join(full, F.col("id") == F.col("query_id"), "left").withColumnRenamed("shard", "home")
        others = bounded.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
        rest = _grouped(others, [*shard, "block"]).cogroup(_grouped(_for_blocks(rows, blocks), [*shard, "block"])).applyInArrow(search, FOUND)
        first = _once(first.unionByName(rest))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = first.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("vec_id").alias(id_column), "score")


def _once(found: DataFrame) -> DataFrame:
    """Each pair of ids once, with its greatest score."""
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def _for_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Every row once for each block of queries."""
    return rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def _grouped(rows: DataFrame, keys: list[str]):
    """rows by their keys; new aliases keep both sides of a cogroup apart."""
    columns = [*keys, "id", "parts", *(["least"] if "least" in rows.columns else [])]
    return rows.select(*(F.col(c).alias(c) for c in columns)).groupBy(*keys)


def _matrix(table: pa.Table) -> np.ndarray:
    parts = table["parts"].combine_chunks()
    return parts.flatten().to_numpy().reshape(len(table), -1)


def _search(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The best rows of a shard for each query of a block that can enter its k best."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(asked) and len(held):
        queries, vectors = _matrix(asked), _matrix(held)
        largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64  # both exact; products of floats are faster
        tree = Tree(vectors.astype(kind), held["id"].to_numpy())
        for query, own, least in zip(queries.astype(kind), asked["id"].to_pylist(), asked["least"].to_pylist()):
            scores, ids = tree.best(query, own, k, least)
            found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ()))]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


class Tree:
    """A KD-tree; node n has the children 2n + 1 and 2n + 2, or else rows of its own."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        order = np.arange(len(ids))
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.leaves: dict[int, slice] = {}
        waiting = [(0, 0, len(ids))]
        while waiting:
            node, start, end = waiting.pop()
            members = vectors[order[start:end]]
            low, high = members.min(0), members.max(0)
            self.boxes[node] = (low, high)
            if end - start <= LEAF:
                self.leaves[node] = slice(start, end)
                continue
            middle = (end - start) // 2
            halves = np.argpartition(members[:, int(np.argmax(high - low))], middle)
            order[start:end] = order[start:end][halves]
            waiting += [(2 * node + 1, start, start + middle), (2 * node + 2, start + middle, end)]
        self.vectors, self.ids = vectors[order], ids[order]
        self.repeated = len(np.unique(ids)) < len(ids)

    def bound(self, node: int, query: np.ndarray):
        low, high = self.boxes[node]
        return np.maximum(query * low, query * high).sum()

    def best(self, query: np.ndarray, own: int, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of up to k different ids, none below `least`."""
        scores, ids = np.zeros(0, query.dtype), np.zeros(0, self.ids.dtype)
        waiting = [(-self.bound(0, query), 0)]
        while waiting:
            bound, node = heappop(waiting)
            if least is not None and -bound < least:
                break
            if node not in self.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(waiting, (-self.bound(child, query), child))
                continue
            rows = self.leaves[node]
            new, named = self.vectors[rows] @ query, self.ids[rows]
            keep = named != own if least is None else (new >= least) & (named != own)
            scores, ids = np.concatenate([scores, new[keep]]), np.concatenate([ids, named[keep]])
            if self.repeated:
                order = np.lexsort((-scores, ids))
                order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
                scores, ids = scores[order], ids[order]
            if len(ids) > k:
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
            if len(ids) == k:
                least = scores.min() if least is None else max(least, scores.min())
        return scores, ids
