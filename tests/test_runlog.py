"""Run-log logic on made-up logs: coverage gaps against a brute-force interval merge."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from claimlake import schema as S
from claimlake.sources.runlog import coverage_gaps


def brute_gaps(rows):
    out = []
    for mode in ("incremental", "backfill"):
        spans = sorted((s, e) for s, e, c, x, m, o in rows if m == mode and o in ("ok", "empty") and s and e and s < e)
        reach = None
        for s, e in spans:
            if reach is not None and reach < s:
                out.append((mode, reach, s))
            reach = e if reach is None else max(reach, e)
    return sorted(out)


def test_gaps_match_interval_merge(spark):
    # A made-up run log: random windows, overlaps, gaps and outcomes.
    rng = random.Random(7)
    base = datetime(2023, 1, 1, tzinfo=timezone.utc)
    rows = []
    for mode in ("incremental", "backfill", "keys", None):
        t = base
        for _ in range(400):
            t += timedelta(minutes=rng.choice([-30, 0, 5, 60, 240]))
            length = timedelta(minutes=rng.choice([10, 60, 480]))
            outcome = rng.choice(["ok", "ok", "empty", "error", "missing_target", None])
            rows.append((t, t + length, 1, None, mode, outcome))
            t += length
    rows.append((None, base, 1, None, "incremental", "ok"))
    far = base + timedelta(days=400)
    rows += [(far, far - timedelta(days=3), 0, None, "backfill", "empty"), (far, far, 0, None, "incremental", "ok")]
    log = spark.createDataFrame(rows, S.log_schema()).repartition(7)
    got = sorted(
        (r["mode"], r["gap_start"].replace(tzinfo=timezone.utc), r["gap_end"].replace(tzinfo=timezone.utc))
        for r in coverage_gaps(log).collect()
    )
    assert got == brute_gaps(rows)
    assert got
