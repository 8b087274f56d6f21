"""Queries without reference SQL, checked against plain-Python versions."""

import os

import pyarrow.parquet as pq
import pytest

from strata.plans import graphs, jobs, snapshots, staging
from strata.streaming import changes, statuses
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = os.environ.get("REFERENCE_FOLDERS", "sf0.01,odd").split(",")


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def spark_rows(df, json_columns=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_columns:
            d[c] = brute.canon(d[c])
        out.append(tuple(d.values()))
    return out


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_load_plans(spark, base):
    expected = brute.load_plans(rows(base, "plan_pages"), rows(base, "plan_history"))
    actual = spark_rows(staging.load_plans(spark, base),
                        ["academic_plan_in_field_of_study", "wp_in_academic_plan"])
    assert_same_rows(actual, expected, "load_plans")


def test_load_units(spark, base):
    expected = brute.load_units(rows(base, "unit_files"), rows(base, "unit_history"))
    actual = spark_rows(staging.load_units(spark, base), ["wp_list"])
    assert_same_rows(actual, expected, "load_units")


def test_load_plan_details(spark, base):
    plan_ids = {r["id"] for r in rows(base, "plan_history")}
    expected = brute.load_plan_details(rows(base, "detail_docs"), plan_ids,
                                       rows(base, "detail_history"))
    actual = spark_rows(staging.load_plan_details(spark, base),
                        ["academic_plan_in_field_of_study"])
    assert_same_rows(actual, expected, "load_plan_details")


def test_load_disciplines(spark, base):
    expected = brute.load_disciplines(rows(base, "plan_history"), rows(base, "discipline_history"))
    actual = spark_rows(staging.load_disciplines(spark, base))
    assert_same_rows(actual, expected, "load_disciplines")


def test_plan_feed_records(spark, base):
    cols = ["page_id", "position", "fetched_at", "id", "academic_plan_in_field_of_study",
            "wp_in_academic_plan", "disciplines"]
    expected = [tuple(brute.canon(r[c]) if c in cols[4:6] else r[c] for c in cols)
                for r in brute.feed_records(rows(base, "plan_pages"))]
    actual = spark_rows(staging.plan_feed_records(spark, base), cols[4:6])
    assert_same_rows(actual, expected, "plan_feed_records")


def test_unit_feed_units(spark, base):
    cols = ["file_name", "position", "fetched_at", "fak_id", "fak_title", "disciplines", "editors"]
    expected = [tuple(r[c] for c in cols) for r in brute.unit_records(rows(base, "unit_files"))]
    actual = spark_rows(staging.unit_feed_units(spark, base))
    assert_same_rows(actual, expected, "unit_feed_units")


def test_keyed_plan_details(spark, base):
    plan_ids = {r["id"] for r in rows(base, "plan_history")}
    chosen = {}
    for d in rows(base, "detail_docs"):
        if d["plan_id"] in plan_ids:
            cur = chosen.get(d["plan_id"])
            if cur is None or (d["fetched_at"], d["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
                chosen[d["plan_id"]] = d
    expected = []
    for d in chosen.values():
        f = brute.detail_fields(d)
        if f is not None:
            expected.append((f["id"], f["fetch_id"], f["fetched_at"], f["ap_isu_id"], f["on_check"],
                             f["laboriousness"], brute.canon(f["academic_plan_in_field_of_study"])))
    actual = spark_rows(staging.keyed_plan_details(spark, base), ["academic_plan_in_field_of_study"])
    assert_same_rows(actual, expected, "keyed_plan_details")


def test_spurious_plan_versions(spark, base):
    expected = brute.spurious(rows(base, "plan_history"))
    actual = spark_rows(snapshots.spurious_plan_versions(spark, base))
    assert_same_rows(actual, expected, "spurious_plan_versions")


def test_plan_groups(spark, base):
    current = [r.asDict() for r in snapshots.current_plans(spark, base).collect()]
    expected = brute.plan_groups(current)
    actual = spark_rows(graphs.plan_groups_by_shared_disciplines(spark, base))
    assert_same_rows(actual, expected, "plan_groups_by_shared_disciplines")


def test_prerequisite_stages(spark, base):
    expected = brute.prerequisite_stages(rows(base, "discipline_markup"))
    actual = spark_rows(graphs.discipline_prerequisite_stage(spark, base))
    assert_same_rows(actual, expected, "discipline_prerequisite_stage")


def test_stream_plan_changes(spark, base):
    expected = brute.stream_plans(rows(base, "plan_pages"), rows(base, "plan_history"))
    actual = spark_rows(changes.stream_plan_changes(spark, base),
                        ["academic_plan_in_field_of_study", "wp_in_academic_plan"])
    assert_same_rows(actual, expected, "stream_plan_changes")


def test_stream_unit_changes(spark, base):
    expected = brute.stream_units(rows(base, "unit_files"), rows(base, "unit_history"))
    actual = spark_rows(changes.stream_unit_changes(spark, base), ["wp_list"])
    assert_same_rows(actual, expected, "stream_unit_changes")


def test_stream_detail_changes(spark, base):
    plan_ids = {r["id"] for r in rows(base, "plan_history")}
    expected = brute.stream_details(rows(base, "detail_docs"), plan_ids,
                                    rows(base, "detail_history"))
    actual = spark_rows(changes.stream_detail_changes(spark, base),
                        ["academic_plan_in_field_of_study"])
    assert_same_rows(actual, expected, "stream_detail_changes")


def test_backfill_discipline_history(spark, base):
    expected = brute.backfill_disciplines(rows(base, "plan_history"))
    assert_same_rows(spark_rows(jobs.backfill_discipline_history(spark, base)), expected, "backfill")


def test_replay_plan_runs(spark, base):
    expected = brute.replay_runs(rows(base, "plan_page_runs"))
    actual = spark_rows(jobs.replay_plan_runs(spark, base),
                        ["academic_plan_in_field_of_study", "wp_in_academic_plan"])
    assert any(r[-1] for r in expected)
    assert_same_rows(actual, expected, "replay_plan_runs")


def test_stream_discipline_status_changes(spark, base):
    expected = brute.status_changes(rows(base, "plan_page_runs"))
    actual = spark_rows(statuses.stream_discipline_status_changes(spark, base))
    assert expected
    assert_same_rows(actual, expected, "stream_discipline_status_changes")


def test_plan_prerequisite_gaps(spark, base):
    current = [r.asDict() for r in snapshots.current_plans(spark, base).collect()]
    expected = brute.prerequisite_gaps(current, rows(base, "discipline_markup"))
    assert expected
    assert_same_rows(spark_rows(graphs.plan_prerequisite_gaps(spark, base)), expected, "plan_prerequisite_gaps")
