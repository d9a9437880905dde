"""Approximate nearest neighbours: lists of close vectors, scanned a few dimensions at a time.

Every vector is in the list of its nearest centre, and a query visits the lists whose centres
lie nearest to it. Vectors are compared after a random rotation, which spreads distances evenly
over all dimensions. So the distance over the first ones already tells, by a hypothesis test,
whether a vector can still be among the nearest; most are given up after a block or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.vectors import matrix, sound_vectors

BLOCK = 16  # dimensions compared before each test
DOUBT = 2.1  # how many deviations beyond the limit a partial distance must lie to give a vector up
SAMPLE = 20_000  # vectors that centres are fitted on; all vectors are indexed
LIST_ROWS, MOST_LISTS = 500, 512
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Lists:
    """Centres of the lists, how many of them a query visits, and each list's share of all vectors."""

    centres: np.ndarray
    visited: int
    shares: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Each vector's nearest lists, nearest first."""
        apart = (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        return np.argsort(apart, 1, kind="stable")[:, :count]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    piece_rows: int = 20_000,
    block_queries: int = 20_000,
) -> DataFrame:
    """(query_id, rank, id, score): for each query k other rows at the smallest Euclidean distances found.

    Queries are the rows for which is_query holds. Scores are exact distances between the vectors
    as given; equal ones are ranked by id. The number of lists that a query visits is set on a
    sample, so that they hold about the given share of its true neighbours. Rows with a NULL id, a
    zero vector, or one that sound_vectors leaves out take no part. With k other ids or fewer, a
    query gets all. Rows that share an id count as one, at the smallest distance of any of them.
    Other columns play no part.

    Equal vectors are searched as one, with the k + 1 smallest of their ids, which is all that any
    query can need. Lists are cut into pieces and queries into blocks, so that a task holds a bounded
    number of each however close together the vectors lie.
    """
    rows, length, count = sound_vectors(vectors.withColumn("_asks", is_query), id_column, vector_column, "_asks")
    rows = rows.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)).withColumn("id", F.col("id").cast("long"))
    lists = fit_lists(rows, length, count, k, recall)
    pieces = np.ceil(lists.shares * count / piece_rows).astype(int).clip(1)
    blocks = rows.where("_asks").count() // block_queries + 1
    rng = np.random.default_rng(5)
    rotation = np.linalg.qr(rng.normal(size=(length, length)))[0] if length else np.zeros((0, 0))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lists.nearest(matrix(batch["vector"], length), 1)[:, 0]
            parts = [(ids[0].as_py() * 0x9E3779B1 >> 8) % pieces[at] for ids, at in zip(batch["ids"], found)]
            yield _placed(found, np.array(parts, int), batch, "ids")

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start : start + 1000]
                found = lists.nearest(matrix(part["vector"], length), lists.visited)
                row = np.repeat(np.arange(len(part)), pieces[found].sum(1))
                visited = np.repeat(found.ravel(), pieces[found].ravel())
                parts = np.concatenate([np.arange(n) for n in pieces[found].ravel()])
                yield _placed(visited, parts, part.take(pa.array(row)), "id")

    kind = rows.schema["vector"].dataType.simpleString()
    held = distinct_vectors(rows, k + 1, count).mapInArrow(listed, f"list int, piece int, ids array<long>, vector {kind}")
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where("_asks").select("id", "vector").mapInArrow(visiting, f"list int, piece int, id long, vector {kind}")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    keys = ["list", "piece", "block"]

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return scan_list(queries, candidates, rotation, k)

    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    best = once.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("vec_id").alias(id_column), "score")


def distinct_vectors(rows: DataFrame, most: int, count: int) -> DataFrame:
    """(ids, vector): each different vector with its smallest ids, gathered in two steps so that no task takes all copies."""
    salt = F.pmod(F.xxhash64("id"), F.lit(32 + count // 100_000))
    smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, most)
    parts = rows.groupBy("vector", salt.alias("salt")).agg(smallest(F.collect_set("id")).alias("ids"))
    return parts.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")).select("ids", "vector")


def fit_lists(rows: DataFrame, length: int, count: int, k: int, recall: float) -> Lists:
    """Centres by k-means on a sample of up to SAMPLE vectors, chosen by a hash of their ids."""
    chosen = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample = np.unique(matrix(chosen["vector"].combine_chunks(), length), axis=0) if length else np.zeros((0, 0))
    lists = Lists(sample[:1], 1, np.ones(1))
    wanted = min(MOST_LISTS, count // LIST_ROWS, len(sample) // (2 * k + 2))
    if wanted < 2:
        return lists
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(len(sample), wanted, replace=False)]
    for turn in range(8 + wanted):
        home = Lists(centres, 1, np.ones(1)).nearest(sample, 1)[:, 0]
        members = np.bincount(home, minlength=len(centres))
        if turn < 8:
            sums = np.zeros_like(centres)
            np.add.at(sums, home, sample)
            centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
        elif members.min() > k:
            break
        else:  # a list of more than k sampled vectors can serve any query alone
            centres = np.delete(centres, members.argmin(), 0)
    lists = Lists(centres, len(centres), members / len(sample))
    tried = sample[rng.choice(len(sample), min(len(sample), 500), replace=False)]
    apart = (sample**2).sum(1) - 2 * tried @ sample.T
    true = np.argpartition(apart, k, 1)[:, : k + 1]
    order = np.argsort(lists.nearest(tried, len(centres)), 1)  # place of each list in a query's order
    places = np.take_along_axis(order, home[true], 1)
    return Lists(centres, int(np.quantile(places, recall, method="higher")) + 1, lists.shares)


def _placed(lists: np.ndarray, pieces: np.ndarray, batch: pa.RecordBatch, ids: str) -> pa.RecordBatch:
    columns = [pa.array(lists, pa.int32()), pa.array(pieces, pa.int32()), batch[ids], batch["vector"]]
    return pa.record_batch(columns, ["list", "piece", ids, "vector"])


def scan_list(queries: pa.Table, candidates: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    """(query_id, vec_id, score) of the k nearest candidates found for each query in one piece of a list."""
    found: list[tuple[int, int, float]] = []
    if len(queries) and len(candidates):
        length = len(rotation)
        given = matrix(candidates["vector"].combine_chunks(), length)
        ids = candidates["ids"].to_pylist()
        turned = given @ rotation
        blocks = [np.ascontiguousarray(turned[:, at : at + BLOCK]) for at in range(0, length, BLOCK)]
        asked = matrix(queries["vector"].combine_chunks(), length)
        for own, query, rotated in zip(queries["id"].to_pylist(), asked, asked @ rotation):
            near = nearest_rows(blocks, rotated, k + 1)
            scores = np.sqrt(((given[near] - query) ** 2).sum(1)).tolist()
            pairs = sorted((score, i) for score, row in zip(scores, near) for i in ids[row] if i != own)
            found += [(own, i, score) for score, i in pairs[:k]]
    columns = zip(*found) if found else ((), (), ())
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def nearest_rows(blocks: list[np.ndarray], query: np.ndarray, most: int) -> np.ndarray:
    """The rows that may be among the `most` nearest, given the rotated vectors in blocks of columns.

    The first rows set a limit. The others are compared block by block and given up once their
    partial distance is too great for a true distance within the limit to be likely."""
    rows, length = len(blocks[0]), len(query)
    first = min(rows, 4 * most)
    parts = [query[at : at + BLOCK] for at in range(0, length, BLOCK)]
    known = sum(((block[:first] - part) ** 2).sum(1) for block, part in zip(blocks, parts))
    places = np.arange(first)
    start, step = first, 256
    while True:
        if len(places) > most:
            limit = np.partition(known, most - 1)[most - 1]
            keep = known <= limit * (1 + 1e-12)
            places, known = places[keep], known[keep]
        if start >= rows:
            return places
        limit = known.max() if len(places) >= most else np.inf
        left = np.arange(start, min(rows, start + step))
        partial = np.zeros(len(left))
        for number, (block, part) in enumerate(zip(blocks, parts), 1):
            partial = partial + ((block[left] - part) ** 2).sum(1)
            seen = min(number * BLOCK, length)
            doubt = (1 + DOUBT / np.sqrt(seen)) ** 2 if seen < length else 1 + 1e-12
            keep = partial <= limit * seen / length * doubt
            left, partial = left[keep], partial[keep]
            if not len(left):
                break
        places, known = np.concatenate([places, left]), np.concatenate([known, partial])
        start += step
        step *= 4
