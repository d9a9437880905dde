"""The corpus pipeline, stage by stage and as a whole, on a small corpus."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline as pipeline
from conftest import data
from pyspark.sql import functions as F

from claimlake.llm.parity_join import near_duplicates


def as_counter(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_stages_keep_rows_and_take_effect(spark):
    folder = data("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good(spark, docs, folder)
    assert not as_counter(good) - as_counter(docs) and 0 < good.count() < docs.count()

    alone = pipeline.drop_near_duplicates(spark, good, folder)
    groups = {r.component_id for r in near_duplicates(good).collect()}
    assert not as_counter(alone) - as_counter(good) and alone.count() == len(groups)

    # A credential made up for this test, as the small corpus may hold none here.
    made_up = {"doc_id": F.lit(-1).cast("long"), "text": F.lit('see token = "q8Zr2LxW7vTn4KbY" here')}
    alone = alone.unionByName(alone.limit(1).withColumns(made_up))
    masked = pipeline.mask_secrets(spark, alone, folder)
    texts = {r.doc_id: r.text for r in alone.collect()}
    changed = 0
    for r in masked.collect():
        assert r.n_chars == len(r.text) and (r.text == texts[r.doc_id] or "[secret]" in r.text)
        changed += r.text != texts.pop(r.doc_id)
    assert not texts and changed

    mixed = as_counter(pipeline.mix_sources(spark, masked, folder))
    assert set(mixed) <= set(as_counter(masked)) and max(mixed.values()) <= 2


def test_whole_run_packs_every_token_once(spark):
    pieces = pipeline.run(spark, data("sf0.001")).collect()
    sequences, taken = defaultdict(list), defaultdict(Counter)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        taken[r.doc_id, r.doc_tokens][r.start, r.length] += 1
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for (_, size), parts in taken.items():
        total = sum(length * n for (_, length), n in parts.items())
        assert total % size == 0 and total <= 2 * size
