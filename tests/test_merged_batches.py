"""Append-only tables whose small batches are merged in tiers."""

import os

import pytest
from pyspark.sql import functions as F

from strata.sources import sinks


def append(spark, table, number):
    sinks.append_batch(spark.range(number * 10, number * 10 + 10, 1, 1), table, f"{number:06d}")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_reads_open_few_folders_however_many_batches(spark, tmp_path):
    table = str(tmp_path / "t")
    for number in range(70):
        append(spark, table, number)
        sinks.merge_batches(spark, table, fan_in=4)
    parts = sinks.table_parts(spark, table)
    assert [p.tier for p in parts] == [3, 1, 0, 0]
    assert ids(sinks.read_batches(spark, table)) == list(range(700))
    # As it was before a batch inside merged folders.
    assert ids(sinks.read_history(spark, [], table, before="000037")) == list(range(370))
    assert sinks.merge_batches(spark, table, fan_in=4) == 0


def test_stops_and_late_batches_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    for number in (0, 1, 3, 4):
        append(spark, table, number)
    want = [i for n in (0, 1, 3, 4) for i in range(n * 10, n * 10 + 10)]

    # Stopped after the rows are written, before the folder counts.
    class Stopped(Exception):
        pass

    real = sinks._fs

    def stop(session, path):
        if path.endswith(sinks.COVERS) and not os.path.exists(path) and monkeypatch_on:
            raise Stopped
        return real(session, path)

    monkeypatch_on = True
    monkeypatch.setattr(sinks, "_fs", stop)
    with pytest.raises(Stopped):
        sinks.merge_batches(spark, table, fan_in=4)
    monkeypatch_on = False
    assert ids(sinks.read_batches(spark, table)) == want
    # A marker that was cut short doesn't count either; made up for the test.
    attempt = next((tmp_path / "t").glob("merged=*/attempt=*"))
    (attempt / sinks.COVERS).write_text("000000\n000001")
    assert ids(sinks.read_batches(spark, table)) == want
    assert sinks.merge_batches(spark, table, fan_in=4) == 1
    assert ids(sinks.read_batches(spark, table)) == want
    append(spark, table, 2)
    assert ids(sinks.read_batches(spark, table)) == list(range(50))
    assert [p.tier for p in sinks.table_parts(spark, table)] == [1, 0]


def test_merging_may_reduce_rows(spark, tmp_path):
    table = str(tmp_path / "t")

    def newest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    for number in range(9):
        rows = spark.range(5, numPartitions=1).select((F.col("id") % 3).alias("k"), (F.col("id") + number).alias("v"))
        sinks.append_batch(newest(rows), table, f"{number:03d}")
        sinks.merge_batches(spark, table, fan_in=3, combine=newest)
    stored = sinks.read_batches(spark, table)
    assert stored.count() == 3
    assert {r.k: r.v for r in stored.collect()} == {0: 11, 1: 12, 2: 10}
