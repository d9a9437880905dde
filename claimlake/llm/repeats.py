"""Periodic runs: stretches of a text that repeat a passage of q words at least four times over.

The suffixes of a text, sorted, form a tree of intervals that share a prefix. Two places whose
shared prefix ends together (they part ways in their interval) and begins together (other words
stand before them) are a maximal pair. If they lie at most a third of that prefix apart, the
stretch they cover is exactly a run, and their distance its smallest period. So runs fall out of
one pass over the intervals from the longest prefix up, without extending anything.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

REPEATS = 4  # a run is at least so many periods long
LEAST_WORDS = 6  # and so many words
SHARED = LEAST_WORDS - 1  # the shortest prefix that the two places of a run share

RUN = "struct<start:long,length:long,period:long>"
FOUND = f"runs array<{RUN}>, collapsed string"


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch_words: int = 500_000) -> DataFrame:
    """(id, runs, collapsed): each text's periodic runs, by start and then period, and the text without their repeats.

    Words are separated by ASCII white space, and numbered from 0. A run is a stretch of at least
    six words and four periods, with its smallest period, that no neighbouring word extends. The
    collapsed text keeps each run's first period; words are joined by one space. A NULL or empty
    text has no runs and an empty collapsed text. Each row is judged alone, so NULL and repeated
    ids keep a result each; other columns play no part. Texts are taken whole, in groups of about
    batch_words words at a time.
    """

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, words, held = 0, [], 0
            for end, text in enumerate(batch["text"], 1):
                words.append((text.as_py() or "").encode().split())
                held += len(words[-1])
                if held >= batch_words or end == len(batch):
                    found = runs_of(words)
                    runs = [[dict(zip(("start", "length", "period"), run)) for run in text_runs] for text_runs in found]
                    columns = [batch["id"][start:end], pa.array(runs, RUNS), pa.array(map(collapse, words, found), pa.string())]
                    yield pa.record_batch(columns, ["id", "runs", "collapsed"])
                    start, words, held = end, [], 0

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(results, f"id {kind}, {FOUND}").withColumnRenamed("id", id_column)


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> str:
    """The words outside all runs' repeats, joined by one space."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep)).decode()


def runs_of(texts: Sequence[Sequence[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period), sorted by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    if not sizes.sum():
        return runs
    # All texts in one row, each followed by an end mark of its own, so no shared prefix leaves its text.
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    words = np.full(starts[-1], -1, np.int64)
    spoken = np.ones(starts[-1], bool)
    spoken[starts[1:] - 1] = False
    flat = pa.array([w for t in texts for w in t], pa.binary())
    words[spoken] = pc.dictionary_encode(flat).indices.to_numpy()
    order, shared = sorted_suffixes(words, owner)
    for block in near_blocks(order, shared):
        places = order[block]
        text = owner[places[0]]
        # The end mark of the text before stands left of a text's first word.
        for first, second, length in maximal_pairs(places.tolist(), shared[block][1:].tolist(), words[places - 1].tolist()):
            runs[text].append((first - int(starts[text]), length + second - first, second - first))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def sorted_suffixes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the order of their suffixes, text by text, and the words each shares with the one before.

    Ranks by the first word are doubled to ranks by the first 2, 4, 8, ... words, for places whose
    rank isn't unique yet."""
    size = len(words)
    key = owner * (int(words.max()) + 2) + words + 1
    order = np.argsort(key, kind="stable")
    rank = np.empty(size, np.int64)
    fresh = np.diff(key[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    levels, reach = [rank.astype(np.int32 if size < 2**31 else np.int64)], 1
    while True:
        held = np.bincount(rank, minlength=size)
        open_places = np.flatnonzero(held[rank] > 1)
        if not len(open_places):
            break
        group, following = rank[open_places], rank[open_places + reach]
        by = np.lexsort((following, group))
        places, group, following = open_places[by], group[by], following[by]
        first_of_group = np.diff(group, prepend=-1) != 0
        fresh = first_of_group | (np.diff(following, prepend=-1) != 0)
        at = np.arange(len(places))
        offset = at - np.maximum.accumulate(np.where(first_of_group, at, 0))
        rank[places] = np.maximum.accumulate(np.where(fresh, group + offset, 0))
        levels.append(rank.astype(levels[0].dtype))
        reach *= 2
    order = np.empty(size, np.int64)
    order[rank] = np.arange(size)
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size, np.int64)
    for power in range(len(levels) - 1, -1, -1):
        step = (levels[power][left] == levels[power][right]).astype(np.int64) << power
        shared[1:] += step
        left += step
        right += step
    return order, shared


def near_blocks(order: np.ndarray, shared: np.ndarray) -> Iterator[slice]:
    """Stretches of the sorted places that share enough words and hold two places near enough for a run."""
    long = shared >= SHARED
    edges = np.flatnonzero(np.diff(np.concatenate([[False], long, [False]]).astype(np.int8)))
    begins, ends = edges[::2] - 1, edges[1::2]
    if not len(begins):
        return
    lengths = ends - begins
    at = np.cumsum(lengths) - lengths
    block = np.repeat(np.arange(len(begins)), lengths)
    inside = np.arange(lengths.sum()) + (begins - at)[block]
    common = shared[inside]
    common[at] = 0
    places = order[inside][np.lexsort((order[inside], block))]
    gaps = np.diff(places, prepend=0)
    gaps[at] = len(order)
    longest, nearest = np.maximum.reduceat(common, at), np.minimum.reduceat(gaps, at)
    for i in np.flatnonzero(nearest * (REPEATS - 1) <= longest):
        yield slice(int(begins[i]), int(ends[i]))


def maximal_pairs(places: list[int], shared: list[int], left_words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, second, shared words) of the maximal pairs that are near enough for a run.

    places are sorted by their suffixes; shared tells how many words each but the first has in
    common with the one before, and left_words name the class of each: the word before it."""
    left = dict(zip(places, left_words))
    waiting: list[tuple[int, list[list[int]]]] = [(0, [])]  # open intervals: shared words, finished parts
    for place, length in zip(places, [*shared, 0]):
        part = [place]
        while waiting[-1][0] > length:
            depth, parts = waiting.pop()
            part, neighbours = join([*parts, part])
            for first, second in neighbours:
                apart = second - first
                if apart * (REPEATS - 1) <= depth and depth + apart >= LEAST_WORDS and left[first] != left[second]:
                    yield first, second, depth
        if waiting[-1][0] == length:
            waiting[-1][1].append(part)
        else:
            waiting.append((length, [part]))


def join(parts: list[list[int]]) -> tuple[list[int], list[tuple[int, int]]]:
    """All places in text order, and the pairs of direct neighbours that come from different parts.

    Only direct neighbours can be a period apart: a place between them would make it shorter.
    The largest part takes in the others, so a place moves at most log(n) times."""
    parts.sort(key=len)
    whole = parts.pop()
    joining = sorted((place, part) for part, places in enumerate(parts) for place in places)
    spots = [bisect_left(whole, place) for place, _ in joining]
    pairs = []
    for n, ((place, part), spot) in enumerate(zip(joining, spots)):
        if n and spots[n - 1] == spot:
            if joining[n - 1][1] != part:
                pairs.append((joining[n - 1][0], place))
        elif spot:
            pairs.append((whole[spot - 1], place))
        if spot < len(whole) and (n + 1 == len(joining) or spots[n + 1] != spot):
            pairs.append((place, whole[spot]))
    if len(joining) > 8:
        whole = sorted(whole + [place for place, _ in joining])
    else:
        for n, ((place, _), spot) in enumerate(zip(joining, spots)):
            whole.insert(spot + n, place)
    return whole, pairs
