"""Similarity join of texts by the Jaccard index of their word shingles.

Two sets with index t or more differ in at most (1 - t) / (1 + t) of their summed sizes.
The join rests on parity sketches, bit vectors in which each shingle's hash flips one bit. The
Hamming distance of two sketches never exceeds the difference of their sets.

1. A full-length sketch has a position for every 64-bit hash. Of sets of sizes a and b, a
   linked pair leaves at most a - i of the first set's bits unmatched, where i is the least
   intersection that the sizes allow.
2. By the pigeonhole principle the pair agrees in one of the first a - i + 1 bits of either
   set, whatever order all sets use. The order here is rarest first, from a fixed-size table
   of shingle counts over all texts, so passages that many texts share rarely bring texts
   together. Only sets of one size band, within the index of each other, count as pairs.
3. Texts that share a bit are paired along a random order of each bit's members,
   which needs one pair per member, not all pairs of a group. Pairs whose short
   sketches have a Hamming distance above the bound are dropped; the rest are checked exactly.
4. What these links leave apart is compared in full: every pair that shares a bit but
   not a component. So no link between components is missed.

Equal sets are one node throughout: copies cost one row each. Hashes have 64 bits; two
different sets count as equal with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.llm.components import connected_components
from claimlake.llm.expressions import WORD
from claimlake.llm.shingles import mix, shingle_sets, small_batches
from claimlake.session import new_workspace

COUNT_BITS = 20
BLOCK = 1 << 14
MEMBER_BITS = 24


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75, width: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) per row of docs; linked texts share a component_id.

    Two texts are linked when 100 * |intersection| >= percent * |union| of their shingle
    sets. component_id is the smallest id reachable over links, the row's own id included.
    NULL texts and texts without words have no shingles and are linked with nothing. Rows
    with equal ids are compared by their texts like any others; a NULL id is returned as it
    is. Other columns of docs are ignored. Intermediate tables go to the session's shared
    checkpoint folder.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs.mapInArrow(
        lambda batches: _profiles(batches, width),
        "id long, size long, node long, sketch binary, block int, counts binary",
    ).write.parquet(f"{home}/profiles")
    profiles = spark.read.parquet(f"{home}/profiles")
    texts = profiles.where("block IS NULL").select("id", "size", "node", "sketch")

    levels = _count_levels(profiles)
    bits = docs.select("text").mapInArrow(
        lambda batches: _first_bits(batches, width, percent, levels), "bit long, node long, size int, place int"
    )
    by_bit = Window.partitionBy("bit").orderBy(F.xxhash64("node", "bit"), "node")
    # A copy of a set in another task gives an equal row, so neighbours may be the same node.
    bits.withColumns({"next": F.lead("node").over(by_bit), "previous": F.lag("node").over(by_bit)}).where(
        "next != node OR previous != node"
    ).select("bit", "node", "size", "place", "next").write.parquet(f"{home}/shared")
    shared = spark.read.parquet(f"{home}/shared")

    nodes = texts.where("node IS NOT NULL").groupBy("node").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    neighbours = shared.where("next IS NOT NULL").select(F.col("node").alias("a"), F.col("next").alias("b"))
    links = _checked(neighbours, nodes, texts, docs, percent, width, f"{home}/first")
    roots = connected_components(links)

    apart = shared.select("bit", "node", "size", "place").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = apart.groupBy("bit").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = apart.join(mixed.select("bit"), "bit", "left_semi")
    other = apart.select("bit", *(F.col(c).alias(f"{c}_b") for c in ("node", "size", "place", "root")))
    common = F.ceil(percent * (F.col("size") + F.col("size_b")) / (100 + percent))
    rest = apart.join(other, "bit").where(
        (F.col("root") < F.col("root_b"))
        & (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
        & (F.col("place") <= F.col("size") - common)
        & (F.col("place_b") <= F.col("size_b") - common)
    )
    late = _checked(rest.select(F.col("node").alias("a"), F.col("node_b").alias("b")), nodes, texts, docs, percent, width, f"{home}/rest")
    roots = connected_components(links.unionByName(late))

    rooted = texts.select("id", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id")).alias("component_id"),
    )


def one_per_component(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs with one row of each group of near duplicates, the one with the smallest id.

    Only their texts link rows: those that share an id, or have none, all stay unless they are
    near duplicates. A NULL id comes after all others. Rows without words all stay.
    """
    # Rows are told apart by a hash of id and text; rows equal in both are copies, of which one stays.
    keyed = docs.withColumn("_row", F.xxhash64(id_column, text_column))
    worded = F.coalesce(F.col(text_column).rlike(WORD), F.lit(False))
    texts = keyed.where(worded)
    groups = near_duplicates(texts, "_row", text_column).select("_row", "component_id")
    ids = texts.select("_row", F.col(id_column).alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row"))
    kept = groups.join(ids, "_row").groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    single = texts.join(kept, "_row", "left_semi").dropDuplicates(["_row", id_column])
    return single.select(docs.columns).unionByName(docs.where(~worded))


def _checked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, docs: DataFrame, percent: int, width: int, home: str) -> DataFrame:
    """The pairs (a, b) of nodes that are linked: first by their sketches, then exactly."""
    spark = pairs.sparkSession
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in "ab":
        own = nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    pairs.mapInArrow(lambda batches: _close_sketches(batches, percent), "a long, b long").write.parquet(f"{home}-close")
    close = spark.read.parquet(f"{home}-close")

    wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = _members(texts.join(wanted, "node", "left_semi").select("id"), spark)
    slot = _slot("id").alias("slot")
    docs.select("text", slot).mapInArrow(lambda batches: _chosen_sets(batches, width, chosen), "node long, members binary").join(
        wanted, "node", "left_semi"
    ).dropDuplicates(["node"]).write.parquet(f"{home}-sets")
    sets = spark.read.parquet(f"{home}-sets")
    for side in "ab":
        close = close.join(sets.select(F.col("node").alias(side), F.col("members").alias(f"set_{side}")), side)
    close.mapInArrow(lambda batches: _linked(batches, percent), "a long, b long").write.parquet(f"{home}-links")
    return spark.read.parquet(f"{home}-links")


def _slot(column: str):
    return F.xxhash64(column).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1))


def _members(ids: DataFrame, spark: SparkSession) -> np.ndarray:
    """A bit table of fixed size (2 MB) that holds every given id, and by chance a few others.

    It spares later scans the hashing of texts that no pair needs; the exact join follows.
    """
    slots = ids.select(_slot("id").alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")
    )
    table = np.zeros(1 << (MEMBER_BITS - 6), np.int64)
    found = words.toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _node(members: np.ndarray) -> int:
    """A set's 64-bit name, equal for equal sets."""
    total = np.add.reduce(mix(members ^ np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)
    return int(mix(np.array([total]) + np.uint64(len(members))).view(np.int64)[0])


def _sketch(members: np.ndarray) -> bytes:
    """One parity bit per position of a table with at least two positions per member."""
    bits = 1 << max(6, int(2 * len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _hamming(a: bytes, b: bytes) -> int:
    """Differing bits; the longer table is folded by XOR, which never adds differences."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each text's size, node and sketch, then this task's shingle counts in fixed blocks."""
    counts = np.zeros(1 << COUNT_BITS, np.uint32)
    names = ["id", "size", "node", "sketch", "block", "counts"]
    for batch in small_batches(batches):
        sizes, nodes, sketches = [], [], []
        for members in shingle_sets(batch["text"], width):
            sizes.append(len(members))
            nodes.append(_node(members) if len(members) else None)
            sketches.append(_sketch(members) if len(members) else None)
            np.add.at(counts, (members >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        n = len(batch)
        columns = [batch["id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.record_batch([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
    blocks = [k for k in range(0, len(counts), BLOCK) if counts[k : k + BLOCK].any()]
    n = len(blocks)
    empty = [pa.nulls(n, kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
    held = pa.array([counts[k : k + BLOCK].tobytes() for k in blocks], pa.binary())
    yield pa.record_batch([*empty, pa.array([k // BLOCK for k in blocks], pa.int32()), held], names)


def _count_levels(profiles: DataFrame) -> np.ndarray:
    """The logarithm of each count table entry over all texts: one byte each, 1 MB in all."""
    blocks = profiles.where("block IS NOT NULL").select("block", "counts").repartition("block")
    levels = np.zeros(1 << COUNT_BITS, np.uint8)
    for row in blocks.mapInArrow(_summed_blocks, "block int, levels binary").toLocalIterator():
        levels[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _summed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            sums.setdefault(block, np.zeros(BLOCK, np.uint64))
            sums[block] += np.frombuffer(counts.as_buffer(), np.uint32)
    held = pa.array([np.log2(x + 1.0).astype(np.uint8).tobytes() for x in sums.values()], pa.binary())
    yield pa.record_batch([pa.array(list(sums), pa.int32()), held], ["block", "levels"])


def _first_bits(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's rarest members in order, one more than the most that a linked set may lack.

    Copies within a task are written once.
    """
    seen: set[int] = set()
    for batch in small_batches(batches):
        bits, nodes, sizes, places = [], [], [], []
        for members in shingle_sets(batch["text"], width):
            if not len(members) or (node := _node(members)) in seen:
                continue
            if len(seen) < 200_000:
                seen.add(node)
            rarity = levels[(members >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            first = np.lexsort((members, rarity))[: len(members) * (100 - percent) // 100 + 1]
            bits.append(members[first])
            nodes.append(np.full(len(first), node, np.int64))
            sizes.append(np.full(len(first), len(members), np.int32))
            places.append(np.arange(len(first), dtype=np.int32))
        if bits:
            columns = [np.concatenate(bits).view(np.int64), *map(np.concatenate, (nodes, sizes, places))]
            yield pa.record_batch([pa.array(c) for c in columns], ["bit", "node", "size", "place"])


def _close_sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = zip(batch["size_a"].to_pylist(), batch["size_b"].to_pylist())
        sketches = zip(batch["sketch_a"], batch["sketch_b"])
        keep = [
            100 * min(a, b) >= percent * max(a, b)
            and (100 + percent) * _hamming(x.as_buffer(), y.as_buffer()) <= (100 - percent) * (a + b)
            for (a, b), (x, y) in zip(sizes, sketches)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _chosen_sets(batches: Iterator[pa.RecordBatch], width: int, chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        slots = batch["slot"].to_numpy().astype(np.uint64)
        held = (chosen[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1)
        texts = batch["text"].filter(pa.array(held.astype(bool)))
        sets = [members for members in shingle_sets(texts, width) if len(members)]
        columns = [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
        yield pa.record_batch(columns, ["node", "members"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"]):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
