"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open sequences. A piece
goes to the open sequence with the least room that still holds it; when none does, the
fullest one is emitted and a new one opened. What is open at the end of a task goes to a
second round over all tasks' leftovers, largest pieces first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimlake.llm.tokens import encoding
from claimlake.session import new_workspace

LEFTOVER_TOKENS = 16_000_000
FIELDS = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
NAMES = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "open"]


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    open_sequences: int = 128,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece of a document: where it starts there, and where it lies in a sequence.

    A document is its text's token ids followed by end_id; `<|endoftext|>` in a text is
    the vocabulary's token of that name, and a NULL text counts as an empty one. Documents longer than a sequence are cut
    into whole sequences and a rest. token_ids holds the piece's ids as little-endian
    unsigned 32-bit numbers. Rows with equal or NULL ids are packed as separate documents;
    other columns are dropped; an empty table gives no pieces. ranks_file is read once, on the
    session's side, and sent along with the work.
    """
    spark = docs.sparkSession
    ranks = Path(ranks_file).read_bytes()
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, {FIELDS}"
    types = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_pieces(batches, ranks, sequence_length, end_id), sequence_length, open_sequences, types)

    def pack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.select(NAMES[:5]).to_pylist())
        return _packed(rows, sequence_length, open_sequences, types, last=True)

    home = new_workspace(spark, "packing") + "/pieces"
    docs.mapInArrow(pack_texts, schema).write.option("compression", "zstd").parquet(home)
    packed = spark.read.schema(schema).parquet(home)
    leftovers = packed.where("open")
    tokens = leftovers.agg(F.sum("length")).first()[0] or 0
    merged = (
        leftovers.repartition(tokens // LEFTOVER_TOKENS + 1, F.xxhash64("id", "start", "sequence_id"))
        .sortWithinPartitions(F.desc("length"), "id", "start", "sequence_id")
        .mapInArrow(pack_leftovers, schema)
    )
    return packed.where("NOT open").unionByName(merged).drop("open").withColumnRenamed("id", id_column)


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, longest: int, end_id: int) -> Iterator[tuple]:
    """(id, start, length, token_ids, doc_tokens) of each document, cut to fit a sequence."""
    end = np.array([end_id], "<u4").tobytes()
    encode = partial(encoding(ranks).encode, allowed_special="all")
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            doc, ids = doc.as_py(), np.array(encode(text.as_py()), "<u4").tobytes() + end
            total = len(ids) // 4
            for start in range(0, total, longest):
                part = ids[4 * start : 4 * (start + longest)]
                yield doc, start, len(part) // 4, part, total


def _packed(pieces: Iterator[tuple], longest: int, most_open: int, types: pa.Schema, last: bool = False) -> Iterator[pa.RecordBatch]:
    """Pieces with their places. Sequence ids are unique over tasks; last: the round that leaves nothing open."""
    numbers = count((last << 62) | (TaskContext.get().partitionId() << 32))
    by_room: dict[int, list[list[tuple]]] = {}
    rooms = 0  # bit r is set when a sequence with room r is open
    held, done, size = 0, [], 0

    def close(sequence: list[tuple], still_open: bool) -> None:
        number, offset = next(numbers), 0
        for piece in sequence:
            done.append((*piece, number, offset, still_open))
            offset += piece[2]

    def take(room: int) -> list[tuple]:
        nonlocal rooms, held
        sequence = by_room[room].pop()
        if not by_room[room]:
            rooms ^= 1 << room
        held -= 1
        return sequence

    for piece in pieces:
        length = piece[2]
        size += length
        fitting = rooms >> length
        if length == longest:
            close([piece], False)
        else:
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = take(room)
            else:
                if held == most_open:
                    close(take((rooms & -rooms).bit_length() - 1), False)
                room, sequence = longest, []
            sequence.append(piece)
            room -= length
            if room:
                by_room.setdefault(room, []).append(sequence)
                rooms |= 1 << room
                held += 1
            else:
                close(sequence, False)
        if size > 2_000_000 and done:
            yield _batch(done, types)
            done, size = [], 0
    for room in sorted(by_room):
        for sequence in by_room[room]:
            close(sequence, not last)
    if done:
        yield _batch(done, types)


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types.types)], schema=types)
