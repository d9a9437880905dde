"""Finding license notices and full license texts.

Winnowed fingerprints of every wording stand in an inverted index. Texts that share enough of
them are candidates, and a banded alignment tells how much of the wording a text holds, and where.
"""

from __future__ import annotations

import json
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.shingles import small_batches, text_chunks, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Every license's usual wordings, from short notices to its full text.
CATALOGUE: dict[str, list[str]] = json.loads(Path(__file__).with_name("licenses.json").read_text("utf-8"))
TEMPLATES = {name: wordings[0] for name, wordings in CATALOGUE.items()}
GRAM, WINDOW, BAND = 3, 2, 4
MARKS = ".,;:!?()[]{}<>\"'`*#/|=_-"
IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))


def _grams(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - GRAM + 1, 0)
    return sum((words[k : k + n] * np.uint64(2 * k + 3) for k in range(GRAM)), np.zeros(n, np.uint64))


def _aligned(template: np.ndarray, words: np.ndarray, start: int, band: int) -> tuple[int, int]:
    """(matched, last): how many words match the template in order, at most band from the diagonal at
    start, and the first place by which all of them have."""
    low, width = start - band, 2 * band + 1
    lane = np.zeros(len(template) + 2 * band, np.uint64)
    part = words[max(low, 0) : max(low + len(lane), 0)]
    lane[max(-low, 0) :][: len(part)] = part
    best = np.zeros(width + 1, np.int32)
    for i, wanted in enumerate(template):
        best[:width] = np.maximum.accumulate(np.maximum(best[:-1] + (lane[i : i + width] == wanted), best[1:]))
    return int(best[width - 1]), low + len(template) - 1 + int(np.argmax(best == best[width - 1]))


def _plain(word: str) -> str:
    return word.strip(MARKS).lower()


def _without_marks(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes of texts with spaces for the marks around words, as _plain takes them off."""
    marks, at = IS_MARK[raw], np.arange(len(raw))
    core = ~marks & (raw != 32) & ((raw < 9) | (raw > 13))
    lengths = np.diff(offsets)
    before = np.maximum.accumulate(np.where(marks, -1, at))
    after = np.minimum.accumulate(np.where(marks, len(raw), at)[::-1])[::-1]
    inside = (before >= np.repeat(offsets[:-1], lengths)) & (after < np.repeat(offsets[1:], lengths))
    inside &= core[np.maximum(before, 0)] & core[np.minimum(after, len(raw) - 1)]
    return np.where(marks & ~inside, np.uint8(32), raw)


def _hashes(text: str) -> np.ndarray:
    return next(word_hashes(_without_marks(raw, at), at)[0] for _, raw, at in text_chunks(pa.array([text])))


@dataclass(frozen=True)
class Wording:
    """One wording of a license: its words' hashes, and those of versions and abbreviations, which name the license."""

    license: str
    words: np.ndarray
    names: np.ndarray
    coverage: float

    @classmethod
    def of(cls, name: str, text: str, coverage: float) -> Wording:
        words = [w for w in text.split() if _plain(w)]
        naming = [any(c.isdigit() for c in w) or (len(_plain(w)) > 1 and w.isupper()) for w in words]
        hashes = _hashes(text)
        return cls(name, hashes, np.unique(hashes[np.array(naming, bool)]), coverage)

    def fingerprints(self) -> dict[int, int]:
        """The places whose gram is the smallest of a window, with that gram."""
        grams = _grams(self.words).tolist()
        starts = range(max(len(grams) - WINDOW + 1, min(len(grams), 1)))
        places = {min(range(k, min(k + WINDOW, len(grams))), key=grams.__getitem__) for k in starts}
        return {place: grams[place] for place in sorted(places)}

    def copies(self, words: np.ndarray, hits: np.ndarray, places: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, matched words) of each copy in a text; hits are the places of the
        text's grams that equal the wording's at places. Diagonals with the most hits come first.

        A copy strays from its main diagonal by no more than the words it may lack. So where an
        alignment finds none, the diagonals within the rest of its band need none of their own."""
        size = len(self.words)
        slack = int((1 - self.coverage) * size)
        band = max(BAND, 2 * slack)
        words = words.copy()
        order = np.argsort(hits - places, kind="stable")
        ranked, left = (hits - places)[order], np.ones(len(hits), bool)
        diagonals, begins, counts = np.unique(ranked, return_index=True, return_counts=True)
        barren = np.zeros(len(diagonals), bool)
        for k in np.argsort(-counts, kind="stable").tolist():
            start = int(diagonals[k])
            low, high = np.searchsorted(ranked, [start - band, start + band + 1])
            near = order[low:high]
            if barren[k] or not left[order[begins[k] : begins[k] + counts[k]]].any() or len(np.unique(places[near[left[near]]])) < least:
                continue
            matched, last = _aligned(self.words, words, start, band)
            if matched < self.coverage * size:
                barren[slice(*np.searchsorted(diagonals, [start - band + slack, start + band - slack + 1]))] = True
                continue
            # Read backwards from there, the first place by which all have matched is the latest start.
            first = last - _aligned(self.words[::-1], words[last::-1], last - size + 1 - start, band)[1]
            named = np.isin(self.names, words[first : last + 1]).sum() >= self.coverage * len(self.names)
            left[slice(*np.searchsorted(hits, [first, last + 1]))] = False
            words[first : last + 1] = 0
            if named:
                yield first, last, matched


def _apart(notices: set[tuple]) -> list[tuple]:
    """Notices (license, start, end, coverage, matched words) of one text, without those that overlap a longer match."""
    kept: list[tuple] = []
    for notice in sorted(notices, key=lambda n: (-n[4], -n[3], n)):
        place = bisect(kept, notice[1], key=lambda n: n[1])
        if (not place or kept[place - 1][2] <= notice[1]) and (place == len(kept) or notice[2] <= kept[place][1]):
            kept.insert(place, notice)
    return kept


def find_licenses(
    docs: DataFrame,
    templates: dict[str, str | list[str]] = CATALOGUE,
    id_column: str = "doc_id",
    text_column: str = "text",
    coverage: float = 0.8,
) -> DataFrame:
    """(id, license, start, end, coverage) per notice that holds enough of a template's words in order.

    templates has one wording or several per license. Marks around words play no part. Of the
    versions and abbreviations in a wording, the same share must occur. Positions count code points.
    Of overlapping notices, the one that matches the most words counts. ids are whole numbers.
    Repeated rows and rows with a NULL id give their notices too; NULL and empty texts and an empty
    table have none. Other columns are dropped.
    """
    wordings = [Wording.of(name, text, coverage) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    index: dict[int, list[tuple[int, int]]] = {}
    least = []
    for n, wording in enumerate(wordings):
        prints = wording.fingerprints()
        for place, gram in prints.items():
            index.setdefault(gram, []).append((n, place))
        # A word that is missing breaks up to GRAM grams, and with them the same share of fingerprints.
        least.append(max(int((1 - GRAM * (1 - coverage)) * len(prints)) - GRAM, 1))
    known = np.array(list(index), np.uint64)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def notices(text: str, words: np.ndarray, grams: dict[int, int]) -> list[tuple]:
        """The notices in one text, given the places and values of its known grams."""
        shared: dict[int, list[tuple[int, int]]] = {}
        for hit, gram in grams.items():
            for n, place in index[gram]:
                shared.setdefault(n, []).append((hit, place))
        found = [(wordings[n], copy) for n, pairs in shared.items() for copy in wordings[n].copies(words, *np.array(pairs).T, least[n])]
        spans = [m.span() for m in WORD.finditer(text) if _plain(m[0])] if found else []
        return _apart({(w.license, spans[a][0], spans[b][1], size / len(w.words), size) for w, (a, b, size) in found})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for first, raw, offsets in text_chunks(batch["text"]):
                hashes, at = word_hashes(_without_marks(raw, offsets), offsets)
                grams = _grams(hashes)
                hits = np.flatnonzero(np.isin(grams, known))
                owners = np.searchsorted(at, hits, "right") - 1
                for row in np.unique(owners).tolist():
                    own = hits[owners == row]
                    listed = dict(zip((own - at[row]).tolist(), grams[own].tolist()))
                    end = at[row + 1] if row + 1 < len(at) else len(hashes)
                    its = notices(batch["text"][first + row].as_py(), hashes[at[row] : end], listed)
                    found += [(batch["id"][first + row].as_py(), *notice[:4]) for notice in its]
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "license", "start", "end", "coverage"])

    return rows.mapInArrow(scan, "id long, license string, start long, end long, coverage double").withColumnRenamed("id", id_column)
