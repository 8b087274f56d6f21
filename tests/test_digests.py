"""Loads by stored digests append what a comparison with the whole history appends."""

import datetime
import random

from strata.operators.history import detect_changes, latest_per_key, newest_first
from strata.plans import digests, staging
from strata.plans.snapshots import PLAN_PAYLOAD
from strata.sources.sinks import read_history
from tests.compare import assert_same_rows

SCHEMA = "id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, update_ts timestamp_ntz"
TEXTS = ['[{"id": 1, "title": "a"}]', '[{"title":"a","id":1}]', '[{"id": "1", "title": "a"}]', "[]", None, "not JSON"]


def test_nights_equal_whole_comparisons(spark, tmp_path):
    rng = random.Random(11)

    def record(key):
        at = rng.choice([None, *range(6)])
        return (key, rng.choice(TEXTS), rng.choice(TEXTS),
                None if at is None else datetime.datetime(2024, 1, 1) + datetime.timedelta(days=at))

    seed, table = str(tmp_path / "seed"), str(tmp_path / "plan_history")
    spark.createDataFrame([record(k) for k in [1, 1, 1, 2, 3, 4, 5, 6] * 2], SCHEMA).write.parquet(seed)
    for night in range(12):
        run = f"run-{night:03d}"
        incoming = spark.createDataFrame([record(k) for k in range(1, 14) if rng.random() < 0.7], SCHEMA)
        before = read_history(spark, [seed], table, before=run)
        newest = latest_per_key(before, ["id"], newest_first("update_ts", *PLAN_PAYLOAD))
        expected = detect_changes(incoming, newest, ["id"], PLAN_PAYLOAD, staging.JSON_TEXT).collect()
        written = digests.append_changed(incoming, before, table, run)
        assert digests.append_changed(incoming, before, table, run) == written
        assert_same_rows([tuple(r) for r in spark.read.parquet(written).collect()], [tuple(r) for r in expected], run)


def test_a_later_load_reads_no_stored_version(spark, tmp_path):
    table = str(tmp_path / "plan_history")
    rows = spark.createDataFrame([(1, "[]", "[]", datetime.datetime(2024, 1, 1))], SCHEMA)
    digests.append_changed(rows, rows.limit(0), table, "run-1")
    stored = digests.stored_digests(spark, table)
    changed = digests.changed_records(rows, stored, "id", PLAN_PAYLOAD)
    assert changed.count() == 0
    files = changed.inputFiles()
    assert files and all("plan_history_digests" in f for f in files)
