"""Streaming jobs replayed from small invented record files, compared with the batch answer and restarted."""

import datetime as dt
import os
import sqlite3
import uuid

import pytest

from kiln.session import local_path, scratch_path
from kiln.streaming import store

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _rec(offset, key, value, sec, topic="app-log", partition=0, producer=1, seq=None):
    return (topic, partition, offset, key, value, T0 + dt.timedelta(seconds=sec), producer, offset if seq is None else seq)


@pytest.fixture
def dirs(spark):
    base = scratch_path(spark, "stream-test")
    os.makedirs(local_path(base) + "/in", exist_ok=True)
    return base


def _sequence_rows(offsets):
    return [_rec(offset, "u1", "a", sec, seq=seq) for offset, sec, seq in offsets]


def test_totals_count_a_repeated_batch_once(spark, tmp_path):
    def connect():
        (tmp_path / f"opened-{uuid.uuid4().hex}").touch()
        return sqlite3.connect(tmp_path / "totals.db", timeout=60)

    schema = "day string, city string, orders long, amount long"
    one = spark.createDataFrame([("d1", "x", 1, 10), ("d1", "", 2, -4), ("d2", "o'x", 1, 5)], schema)
    two = spark.createDataFrame([("d1", "x", 3, 7)], schema)
    keys, sums = ["day", "city"], ["orders", "amount"]
    store.create_totals(connect, "t", {"day": "VARCHAR(10)", "city": "VARCHAR(99)"}, sums)
    # The first attempt of batch 0 ended after one of its rows.
    store.add_to_totals(one.limit(1), 0, connect, "t", keys, sums)
    for batch_id, rows in ((0, one), (0, one), (1, two), (1, two)):
        opened = len(list(tmp_path.glob("opened-*")))
        store.add_to_totals(rows.coalesce(1), batch_id, connect, "t", keys, sums)
        assert len(list(tmp_path.glob("opened-*"))) == opened + 1
    found = store.read_totals(spark, connect, "t", schema, split_by="amount", parts=3).collect()
    assert sorted(map(tuple, found)) == [("d1", "", 2, -4), ("d1", "x", 4, 17), ("d2", "o'x", 1, 5)]
