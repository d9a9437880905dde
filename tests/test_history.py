"""Line versions, changed extract layouts and delivery delays, against plain Python statements."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from compare import spark_rows
from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.deliveries import sent_documents
from claimlake.operators.merge import upsert_landing
from claimlake.plans import catalog as K
from claimlake.plans.ingest import ingest_extract, keep_versions, read_versions


def rows(df):
    return spark_rows(df)[1]


def low(value):
    """An ordering value with NULL lowest."""
    return (value is not None, value)


def test_line_versions(spark):
    inp = K.Inputs(spark, data("odd"))
    versions = defaultdict(dict)
    for r in inp.claim_lines.unionByName(inp.claim_lines_later).collect():
        if r.CHAVE_NOTA is not None and r.NR_SEQ_ITEM is not None:
            held = versions[r.CHAVE_NOTA, r.NR_SEQ_ITEM]
            rank = (low(r.DT_CARGA), tuple(map(low, r)))
            if r.DT_ALTERACAO not in held or rank > held[r.DT_ALTERACAO][0]:
                held[r.DT_ALTERACAO] = (rank, tuple(r))
    expected = Counter()
    for held in versions.values():
        times = sorted(held, key=low)
        for n, t in enumerate(times):
            expected[held[t][1] + (n + 1, times[n + 1] if n + 1 < len(times) else None)] += 1
    found = K.keep_line_versions(spark, data("odd"))
    assert Counter(map(tuple, found.collect())) == expected
    layers = inp.layers("backwards")
    for lines in (inp.claim_lines_later, inp.claim_lines, inp.claim_lines_later):
        keep_versions(layers, lines)
    assert rows(read_versions(layers)) == rows(found)


def test_changed_layouts(spark):
    inp = K.Inputs(spark, data("odd"))
    later = inp.claim_lines_later
    layers = inp.layers("moved", "bronze_lines", "ingest_log")
    moved = later.select(*[F.col(c).alias(c.lower()) for c in reversed(later.columns)], F.lit(1).alias("extra"))
    report = ingest_extract(layers, moved)
    assert report.extra == {"missing": [], "new": ["extra"]} and report.count == later.count()
    assert rows(layers.read("bronze_lines")) == rows(upsert_landing(inp.bronze_lines, later))

    layers = inp.layers("missing", "bronze_lines", "ingest_log")
    report = ingest_extract(layers, later.drop("STATUS"))
    assert report.extra["missing"] == ["STATUS"]
    newest = {}
    for r in sorted(inp.bronze_lines.collect(), key=lambda r: (low(r.DT_ALTERACAO), tuple(map(low, r)))):
        newest[r.CHAVE_NOTA, r.NR_SEQ_ITEM] = r.STATUS
    batch = later.select(*S.LINE_KEY).distinct()
    merged = layers.read("bronze_lines").join(batch, S.LINE_KEY, "left_semi").collect()
    assert merged and all(r.STATUS == newest.get((r.CHAVE_NOTA, r.NR_SEQ_ITEM)) for r in merged)

    before = rows(layers.read("bronze_lines"))
    with pytest.raises(ValueError, match="NR_SEQ_ITEM"):
        ingest_extract(layers, later.drop("NR_SEQ_ITEM"))
    assert rows(layers.read("bronze_lines")) == before
    assert layers.read("ingest_log").where("mode = 'extract' AND outcome = 'error'").count() == 1


def test_delivery_delay(spark):
    inp = K.Inputs(spark, data("odd"))
    loaded, sent, months = {}, {}, defaultdict(list)
    for r in inp.claim_lines.collect():
        try:
            t = datetime.strptime(r.DT_CARGA or "", "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        if r.CHAVE_NOTA is not None:
            loaded[r.CHAVE_NOTA] = min(t, loaded.get(r.CHAVE_NOTA, t))
    for key, at in sent_documents(inp.table("outbox")).select(S.CLAIM_KEY, F.unix_micros("dateCreated")).collect():
        sent[key] = min(at, sent.get(key, at))
    for key, t in loaded.items():
        months[t.date().replace(day=1)].append((sent[key] / 1e6 - t.timestamp()) / 3600 if key in sent else None)
    found = {r.load_month: r for r in K.delivery_delay(spark, data("odd")).collect()}
    assert found.keys() == months.keys()
    for month, delays in months.items():
        known, r = sorted(d for d in delays if d is not None), found[month]
        assert (r.claims, r.delivered, r.waiting) == (len(delays), len(known), len(delays) - len(known))
        for share, value in ((50, r.median_hours), (95, r.p95_hours)):
            expected = known[math.ceil(len(known) * share / 100) - 1] if known else None
            assert value == expected or abs(value - expected) < 1e-6
