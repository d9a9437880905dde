"""A quality classifier for texts: a factorisation machine over words and text statistics.

Each pair of features has a weight of its own, the product of two short vectors. The sum
over all pairs is half of (the square of the summed vectors less the sum of their squares),
so scoring takes time linear in a text's features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shingles import small_batches, text_chunks, word_hashes

WORD_BITS = 15
STEPS = 16
# Bytes counted for the text statistics, as a share of the text.
CLASSES = {
    "symbols": rb"#$%&*<>@\^_`{|}~+=/[]",
    "exclamations": b"!?",
    "digits": b"0123456789",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stops": b".,;:",
    "lines": b"\n",
}
STATISTICS = (*CLASSES, "word length", "distinct words", "neighbouring repeats", "words", "stated length")
FEATURES = (1 << WORD_BITS) + STEPS * len(STATISTICS)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probabilities of texts whose features lie from each start to the next."""
        x = values[:, None]
        vectors = self.factors[features] * x
        pairs = np.add.reduceat(vectors, starts) ** 2 - np.add.reduceat(vectors**2, starts)
        linear = np.add.reduceat(self.weights[features] * values, starts)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs.sum(1) / 2, -30, 30)))


def text_features(texts: pa.Array, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(features, starts, values) of consecutive texts; lengths are stated ones, -1 if unknown.

    A text's features are its distinct words, hashed, with values whose squares sum to one,
    and one step per statistic. Every text has the latter, an empty one too.
    """
    for first, raw, offsets in text_chunks(texts):
        n = len(offsets) - 1
        words, at = word_hashes(raw, offsets)
        owner = np.repeat(np.arange(n), np.diff(at))
        distinct = np.unique((owner << WORD_BITS) | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        held = np.bincount(distinct >> WORD_BITS, minlength=n)
        again = np.concatenate(([0], np.cumsum((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))))
        count = np.diff(at)
        ends = np.maximum(at[1:] - 1, 0)
        length = np.maximum(np.diff(offsets), 1)
        shares = []
        for members in CLASSES.values():
            table = np.zeros(256, bool)
            table[list(members)] = True
            total = np.concatenate(([0], np.cumsum(table[raw])))
            shares.append((total[offsets[1:]] - total[offsets[:-1]]) / length)
        repeats = (again[ends] - again[np.minimum(at[:-1], ends)]) / np.maximum(count, 1) if len(words) else np.zeros(n)
        steps = [np.ceil(np.log2(np.maximum(s, 1e-4) / 1e-4)) for s in shares]
        steps += [length / np.maximum(count, 1), 15 * held / np.maximum(count, 1), np.ceil(np.log2(np.maximum(repeats, 1e-4) / 1e-4))]
        steps += [np.log2(count + 1.0), np.log2(lengths[first : first + n] + 2.0)]
        base = (1 << WORD_BITS) + STEPS * np.arange(len(steps))
        statistics = base + np.clip(np.array(steps).T, 0, STEPS - 1).astype(np.int64)

        owners = np.concatenate([distinct >> WORD_BITS, np.repeat(np.arange(n), len(steps))])
        features = np.concatenate([distinct & ((1 << WORD_BITS) - 1), statistics.ravel()])
        values = np.concatenate([1 / np.sqrt(held[distinct >> WORD_BITS]), np.full(statistics.size, 0.5)])
        order = np.argsort(owners, kind="stable")
        starts = np.concatenate(([0], np.cumsum(held + len(steps))[:-1]))
        yield features[order], starts, values[order]


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
    label_column: str = "quality",
    most_rows: int = 12_000,
    rank: int = 8,
    updates: int = 1_000,
    rate: float = 0.1,
) -> FactorisationMachine:
    """Fit a model to labelled documents (label 1: good, 0: bad).

    most_rows bounds the labelled rows that are learned from; the choice depends on a hash of
    their ids only. Their features, at most a few tens of megabytes, are brought together and
    fitted in `updates` steps over 32 rows each. Rows without an id or a label teach nothing. Without any
    labelled row every text scores 0.5.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        id_column, F.col(label_column).cast("int").alias("label")
    )
    place = F.xxhash64(id_column)
    chosen = chosen.distinct().orderBy(place, id_column, "label").limit(most_rows)
    rows = docs.select(id_column, F.col(text_column).alias("text"), F.col(length_column).cast("long").alias("length"))
    rows = rows.join(chosen, id_column).select("text", "length", "label", place.alias("place"))
    found = rows.mapInArrow(_training_rows, "place long, label int, features array<int>, values array<float>").toArrow()
    found = found.sort_by([("place", "ascending"), ("label", "ascending")]).combine_chunks()
    labelled = found["label"].to_numpy().astype(float)
    features = [np.asarray(x.values) for x in found["features"]]
    values = [np.asarray(x.values) for x in found["values"]]

    random = np.random.default_rng(7)
    parameters = np.concatenate([np.zeros((FEATURES, 1)), random.normal(0, 0.05, (FEATURES, rank))], 1)
    bias, seen, bias_seen = 0.0, np.full(parameters.shape, 1e-2), 1e-2
    if len(labelled):
        for _ in range(updates):
            group = random.choice(len(labelled), min(32, len(labelled)), replace=False)
            index = np.concatenate([features[k] for k in group])
            x = np.concatenate([values[k] for k in group])[:, None].astype(float)
            sizes = np.array([len(features[k]) for k in group])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            model = FactorisationMachine(bias, parameters[:, 0], parameters[:, 1:])
            error = (model.score(index, starts, x[:, 0]) - labelled[group]) / len(group)
            vectors = parameters[index, 1:] * x
            sums = np.repeat(np.add.reduceat(vectors, starts), sizes, 0)
            slope = np.repeat(error, sizes)[:, None] * x * np.concatenate([np.ones_like(x), sums - vectors], 1)
            touched, place_of = np.unique(index, return_inverse=True)
            total = np.stack([np.bincount(place_of, column, len(touched)) for column in slope.T], 1) + 1e-6 * parameters[touched]
            seen[touched] += total**2
            parameters[touched] -= rate * total / np.sqrt(seen[touched])
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
    if not len(labelled):
        parameters[:] = 0
    parameters = parameters.astype(np.float32)
    return FactorisationMachine(float(bias), parameters[:, 0].copy(), parameters[:, 1:].copy())


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        features, values = [], []
        for index, starts, x in text_features(batch["text"], _lengths(batch)):
            features += np.split(index.astype(np.int32), starts[1:])
            values += np.split(x.astype(np.float32), starts[1:])
        columns = [batch["place"], batch["label"], pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        yield pa.record_batch(columns, ["place", "label", "features", "values"])


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return np.clip(batch["length"].fill_null(-1).to_numpy(), -1, None)


def score(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text", length_column: str = "n_chars", name: str = "score"
) -> DataFrame:
    """docs with each text's probability of being good, from 0 to 1.

    Whole texts count; NULL counts as an empty text, and a NULL length as unknown. All rows
    and other columns stay as they are; `name` replaces a column of that name.
    """
    fields = [field for field in docs.schema.fields if field.name != name]
    row = F.struct(*(docs[f.name] for f in fields)).alias("row")
    rest = docs.select(row, docs[text_column].alias("text"), docs[length_column].cast("long").alias("length"))
    schema = f"row {rest.schema['row'].dataType.simpleString()}, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [model.score(*features) for features in text_features(batch["text"], _lengths(batch))]
            found = pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())
            yield pa.record_batch([batch["row"], found], ["row", "score"])

    return rest.mapInArrow(scan, schema).select(*(F.col("row")[f.name].alias(f.name) for f in fields), F.col("score").alias(name))
