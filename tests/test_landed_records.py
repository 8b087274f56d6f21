"""Fates of landed records; the broken documents here are made up for the tests."""

import json
import os
from collections import Counter
from datetime import datetime

import pytest

from strata.plans import landed, staging
from strata.sources.sinks import read_batches

NIGHT, EARLIER = datetime(2024, 7, 1), datetime(2024, 6, 30)


def plan(i, **more):
    return {"id": i, "academic_plan_in_field_of_study": [], "wp_in_academic_plan": [{"id": 1}], **more}


def table(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_record_has_its_fate_and_unusable_ones_are_kept(spark, tmp_path):
    base = str(tmp_path / "in")
    page = [plan(1), plan("2"), plan(1), plan("x"), {"name": "no id", "deep": {"é": [1, None]}}]
    table(spark, base, "plan_pages", "page_id bigint, body string, fetched_at timestamp_ntz", [
        (1, json.dumps({"count": 5, "results": page}), NIGHT), (2, json.dumps({"results": [plan(2), plan(3)]}), EARLIER),
        (3, json.dumps({"results": []}), NIGHT), (4, "<html>busy</html>", NIGHT), (5, '{"detail": "error"}', NIGHT)])
    table(spark, base, "plan_history", "id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, "
          "update_ts timestamp_ntz", [(1, "[]", '[{"id":1}]', EARLIER), (9, "[]", "[]", None)])
    table(spark, base, "unit_files", "file_name string, body string, fetched_at timestamp_ntz", [
        ("a", json.dumps([{"id": 1, "title": "u", "work_programs": None}, 7]), NIGHT), ("b", "{}", NIGHT)])
    table(spark, base, "unit_history", "fak_id bigint, fak_title string, wp_list string, update_ts timestamp_ntz", [
        (5, "other", None, EARLIER)])
    table(spark, base, "detail_docs", "fetch_id bigint, plan_id bigint, body string, fetched_at timestamp_ntz", [
        (1, 1, '{"id": 1, "on_check": "verified"}', NIGHT), (2, 1, '{"id": 1}', EARLIER), (3, 9, "null", NIGHT),
        (4, 9, '{"id": 9}', EARLIER), (5, 77, '{"id": 77}', NIGHT), (6, 3, '{"id": 3}', NIGHT)])
    table(spark, base, "detail_history", "id bigint, ap_isu_id bigint, on_check string, laboriousness int, "
          "academic_plan_in_field_of_study string, update_ts timestamp_ntz", [(3, -1, "-1", -1, None, EARLIER)])
    got = {(r.source[0], r.source_id, r.position): (r.record_id, r.fate)
           for r in landed.account_for_records(spark, base, str(tmp_path / "wh"), "r1").collect()}
    assert got == {
        ("p", "1", 1): (1, "unchanged"), ("p", "1", 2): (2, "appended"), ("p", "1", 3): (1, "superseded"),
        ("p", "1", 4): (None, "unusable"), ("p", "1", 5): (None, "unusable"), ("p", "2", 1): (2, "superseded"),
        ("p", "2", 2): (3, "appended"), ("p", "4", 0): (None, "unusable"), ("p", "5", 0): (None, "unusable"),
        ("u", "a", 1): (1, "appended"), ("u", "a", 2): (None, "unusable"), ("u", "b", 0): (None, "unusable"),
        ("d", "1", 1): (1, "appended"), ("d", "2", 1): (1, "superseded"), ("d", "3", 1): (9, "unusable"),
        ("d", "4", 1): (9, "superseded"), ("d", "5", 1): (77, "unknown_plan"), ("d", "6", 1): (3, "unchanged")}
    kept = {(r.source[0], r.source_id, r.position): r.record
            for r in read_batches(spark, str(tmp_path / "wh/quarantine")).collect()}
    assert kept.keys() == {k for k, (_, fate) in got.items() if fate == "unusable"}
    assert kept["p", "4", 0] == "<html>busy</html>" and json.loads(kept["u", "a", 2]) == 7
    assert json.loads(kept["p", "1", 5]) == page[4] and json.loads(kept["p", "1", 4]) == page[3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appended_records_are_those_of_the_loads(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = Counter((r.source, r.fate) for r in landed.landed_record_fates(spark, base).collect())
    assert got["plan_pages", "appended"] == staging.load_plans(spark, base).count()
    assert got["unit_files", "appended"] == staging.load_units(spark, base).count()
    assert got["detail_docs", "appended"] == staging.load_plan_details(spark, base).count()
    assert sum(n for (source, _), n in got.items() if source == "plan_pages") >= staging.plan_feed_records(spark, base).count()
