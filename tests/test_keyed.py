"""The keyed table and change labels, checked against brute force over small write logs."""

import datetime as dt
import random

import pytest

from rows import ENTITIES_DDL, lst
from ledgerlake.operators import keyed

WRITES_DDL = f"seq bigint, document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at timestamp"
UTC = dt.timezone.utc


def random_writes(n=400, seed=7):
    """Write log with a hot key, null and empty ids, a trailing-space key and null categories."""
    rng = random.Random(seed)
    keys = ["unknown"] * 6 + [f"uploads/{i}" for i in range(25)] + ["uploads/1 ", None, ""]
    cats = ["Meals", "Fuel", None, "meals", "Meals "]
    seqs = rng.sample(range(1, 100_000), n)
    rows = []
    for s in seqs:
        t = dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(200_000))
        rows.append((s, rng.choice(keys), "b", {"total": lst(str(s % 97))}, rng.choice(cats), None if s % 50 == 0 else t))
    return rows


def valid(rows):
    return [r for r in rows if r[1] not in (None, "")]


def test_current_documents(spark):
    rows = random_writes()
    got = {r.document_id: (r.seq, r.category) for r in keyed.current_documents(spark.createDataFrame(rows, WRITES_DDL)).collect()}
    want = {}
    for r in sorted(valid(rows)):
        want[r[1]] = (r[0], r[4])
    assert got == want
    assert "uploads/1 " in got and "uploads/1" in got


def test_change_feed(spark):
    rows = random_writes()
    got = {r.seq: (r.document_id, r.event_name, r.category) for r in keyed.change_feed(spark.createDataFrame(rows, WRITES_DDL)).collect()}
    first = {}
    for r in sorted(valid(rows)):
        first.setdefault(r[1], r[0])
    want = {r[0]: (r[1], "INSERT" if first[r[1]] == r[0] else "MODIFY", r[4]) for r in valid(rows)}
    assert got == want
    inserts = sum(1 for v in got.values() if v[1] == "INSERT")
    assert inserts == len(first)
    assert len(got) - inserts == len(valid(rows)) - len(first)


@pytest.mark.parametrize("large", [keyed.LARGE_BUCKET, 50, 0])  # no key in blocks, the hot key, all keys
@pytest.mark.parametrize("block_size", [1 << 20, 1000, 7])
def test_write_history(spark, block_size, large):
    rows = random_writes()
    df = spark.createDataFrame(rows, WRITES_DDL)
    got = {r.document_id: tuple(r)[1:] for r in keyed.document_write_history(df, block_size, large).collect()}
    by_key = {}
    for r in sorted(valid(rows)):
        by_key.setdefault(r[1], []).append(r)
    want = {}
    for key, ws in by_key.items():
        changes = sum(1 for a, b in zip(ws, ws[1:]) if a[4] != b[4])
        want[key] = (len(ws), ws[0][0], ws[-1][0], ws[0][4], ws[-1][4], changes)
    assert got == want


def test_write_history_shuffles_rows_of_small_keys_once(spark):
    df = spark.createDataFrame(random_writes(), WRITES_DDL).select("document_id", "seq", "category")
    plan = keyed._whole_summary(df, "document_id", "seq", "category")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_documents_as_of(spark):
    rows = random_writes()
    as_of = dt.datetime(2025, 3, 1, tzinfo=UTC)
    got = {r.document_id: (r.seq, r.category) for r in keyed.documents_as_of(spark.createDataFrame(rows, WRITES_DDL), as_of).collect()}
    want = {}
    for r in sorted(valid(rows)):
        if r[5] is not None and r[5] < as_of:
            want[r[1]] = (r[0], r[4])
    assert got == want


def test_validate(spark):
    rows = [(1, "a", None, None, None, None), (2, "", None, None, None, None), (3, None, None, None, None, None), (4, " ", None, None, None, None)]
    now = dt.datetime(2025, 7, 1, tzinfo=UTC)
    got = {r.seq: (r.valid, r.stamped_at) for r in keyed.document_validate(spark.createDataFrame(rows, WRITES_DDL), now).collect()}
    stamp = now.replace(tzinfo=None)
    assert got == {1: (True, stamp), 2: (False, None), 3: (False, None), 4: (True, stamp)}


def test_hot_key_never_shuffled_whole(spark):
    # The per-key work is a partial aggregation: the plan aggregates before the exchange.
    df = spark.createDataFrame(random_writes(), WRITES_DDL)
    plan = keyed.change_feed(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert "Window" not in plan
