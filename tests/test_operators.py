"""Edge cases and properties of the generic operators, on rows built here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import is_filled, time_bucket_label
from strata.functions.json import PLAN_FIELD, canonical_json, parse_array
from strata.operators.history import detect_changes, latest_per_key, newest_first
from strata.operators.metrics import cumulative_share, running_totals
from strata.operators.nested import explode_zipped
from strata.operators.relational import not_in
from strata.plans import reports
from tests.compare import assert_same_rows

A, B = '[{"a": 1, "b": "x"}]', '[{"a": 2}]'
A_REFORMATTED = '[ {"b":"\\u0078", "a":1} ]'


def history_df(spark, rows):
    return spark.createDataFrame(rows, "k bigint, payload string, update_ts timestamp_ntz")


@pytest.mark.parametrize("stored, incoming, appended", [
    ([], A, True),
    ([A], A, False),
    ([A], A_REFORMATTED, False),
    ([A], B, True),
    ([A, B], A, True),
    ([None], None, False),
    ([A], None, True),
])
def test_change_detection_cases(spark, stored, incoming, appended):
    t0 = dt.datetime(2024, 1, 1)
    hist = history_df(spark, [(1, p, t0 + dt.timedelta(days=i)) for i, p in enumerate(stored)])
    latest = latest_per_key(hist, ["k"], newest_first("update_ts", "payload"))
    new = history_df(spark, [(1, incoming, dt.datetime(2024, 6, 1))])
    out = detect_changes(new, latest, ["k"], ["payload"], {"payload": canonical_json})
    assert (out.count() == 1) is appended


def test_absent_key_appends_nothing(spark):
    hist = history_df(spark, [(1, A, dt.datetime(2024, 1, 1))])
    new = history_df(spark, [])
    assert detect_changes(new, hist, ["k"], ["payload"]).count() == 0


def test_canonical_json_keeps_order_and_types(spark):
    df = spark.createDataFrame([('[1, 2]', '[2, 1]'), ('{"a": 1}', '{"a": "1"}'),
                                ('{"a":1,"b":2}', '{"b": 2, "a": 1}')], "x string, y string")
    same = [r[0] for r in df.select(canonical_json("x") == canonical_json("y")).collect()]
    assert same == [False, False, True]


def test_object_text_is_not_an_array(spark):
    df = spark.createDataFrame([('{"ap_isu_id": 1}',), ('-1',), ('[{"ap_isu_id": "7"}]',)], "t string")
    got = [r[0] for r in df.select(parse_array("t", PLAN_FIELD)).collect()]
    assert got[0] is None and got[1] is None and got[2][0].ap_isu_id == "7"


def test_zip_pads_the_shorter_side(spark):
    df = spark.createDataFrame([(["a", "b", "c"], ["x"]), (None, ["y"])],
                               "l array<string>, r array<string>")
    got = [(r.z.l, r.z.r) for r in explode_zipped(df, F.col("l"), F.col("r")).collect()]
    assert_same_rows(got, [("a", "x"), ("b", None), ("c", None), (None, "y")], "zip")


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "v bigint")
    without = spark.createDataFrame([(1,)], "v bigint")
    empty = spark.createDataFrame([], "v bigint")
    assert not_in(left, "id", with_null, "v").count() == 0
    assert sorted(r.id for r in not_in(left, "id", without, "v").collect()) == [2]
    assert not_in(left, "id", empty, "v").count() == 3


def test_iso_week_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 5),), (dt.datetime(2023, 1, 2),), (None,)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(time_bucket_label("ts", "week")).collect()] == [
        "2022-52", "2023-01", None]


def literal_trend(kept, grain):
    """The running count over rows ordered by time, closed per bucket (max per label)."""
    w = Window.orderBy(F.col("update_ts").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = kept.select(time_bucket_label("update_ts", grain).alias("label"),
                         F.count(F.lit(1)).over(w).alias("n"),
                         F.sum(is_filled("wp_description").cast("int")).over(w).alias("m"))
    return ranked.groupBy("label").agg(F.max("n"), F.max("m"))


@pytest.mark.parametrize("grain", ["minute", "hour", "day", "week"])
def test_bucket_first_rewrite_equals_literal_window(spark, data_root, grain):
    kept = reports.annotation_kept_rows(spark, os.path.join(data_root, "odd"))
    fast = {r[0]: (r[1], r[2]) for r in cumulative_share(
        kept, "update_ts", is_filled("wp_description"), grain, ("l", "n", "m", "s")).collect()}
    slow = {r[0]: (r[1], r[2]) for r in literal_trend(kept, grain).collect()}
    assert fast == slow
    totals = [v[0] for k, v in sorted(fast.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))]
    assert totals == sorted(totals)


def test_running_totals_equal_range_window(spark, data_root):
    kept = reports.annotation_kept_rows(spark, os.path.join(data_root, "odd"))
    w = Window.orderBy(F.col("update_ts").asc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    slow = kept.select("wp_id", F.count(F.lit(1)).over(w).alias("n"),
                       F.sum(is_filled("wp_description").cast("int")).over(w).alias("m"))
    fast = running_totals(kept, "update_ts", is_filled("wp_description"), ("n", "m"))
    assert sorted(tuple(r) for r in fast.select("wp_id", "n", "m").collect()) == \
        sorted(tuple(r) for r in slow.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = [tuple(r) for r in reports.approved_share_trend_day(spark, base).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = [tuple(r) for r in reports.approved_share_trend_day(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(after, before, "partitioning")


def test_split_version_sequence_equals_single_window(spark):
    from strata.operators.history import oldest_first, version_sequence
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(minutes=17 * i), f"p{i % 5}") for i in range(300)]
    rows += [(1, base + dt.timedelta(hours=3), "tie-b"), (1, base + dt.timedelta(hours=3), "tie-a")]
    rows += [(2, base, "only"), (3, base + dt.timedelta(days=40), "x"), (3, base, "y")]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, p string")
    order = oldest_first("ts", "p")
    cols = ["k", "ts", "p", "version_no", "is_last", "prev_p", "next_p", "prev_ts", "next_ts"]
    whole = version_sequence(df, ["k"], order, ["p", "ts"]).select(*cols)
    split = version_sequence(df, ["k"], order, ["p", "ts"], split_by="ts").select(*cols)
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in whole.collect()],
                     "split")


def test_a_bad_array_element_loses_only_itself(spark):
    from strata.functions.json import PLAN_DISCIPLINE, parse_array
    rows = spark.createDataFrame([('[1, {"id": 2}]',), ('[{"id": "3"}, null]',), ('{"id": 4}',), ("[oops",)], "t string")
    got = [r.a and [e and e.id for e in r.a] for r in rows.select(parse_array("t", PLAN_DISCIPLINE).alias("a")).collect()]
    assert got == [[None, "2"], ["3", None], None, None]


def test_credit_load_counts_every_unit_of_a_plan(spark, tmp_path):
    # One plan with a single field of study, three disciplines and three units; all made up.
    from datetime import datetime
    now = datetime(2024, 1, 1)
    disciplines = [{"id": i, "discipline_code": f"C{i}", "status": "AC"} for i in (1, 2, 3)]
    tables = {
        "plan_history": ([(7, json.dumps([{"ap_isu_id": 70}]), json.dumps(disciplines), now)],
                         "id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, update_ts timestamp_ntz"),
        "unit_history": ([(i, f"U{i}", json.dumps([{"id": i, "title": "t", "discipline_code": f"C{i}"}]), now)
                          for i in (1, 2, 3)],
                         "fak_id bigint, fak_title string, wp_list string, update_ts timestamp_ntz"),
        "detail_history": ([(7, 70, "verified", 100, json.dumps([{"year": 2023, "qualification": "bachelor"}]), now)],
                           "id bigint, ap_isu_id bigint, on_check string, laboriousness int, "
                           "academic_plan_in_field_of_study string, update_ts timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = reports.credit_load_by_unit(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1, 1.0), (2, 1, 1, 1.0), (3, 1, 1, 1.0)]


def test_kept_rows_need_one_scan_of_the_plans(spark, data_root):
    kept = reports.approved_kept_rows(spark, os.path.join(data_root, "odd"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("wp_in_academic_plan") and plan.count("FileScan parquet [id") + plan.count("FileScan parquet [wp_in") == 1


def test_components_cross_a_long_chain(spark):
    from strata.operators.graph import components_by_shared_attribute
    n = 120
    members = spark.createDataFrame([(i,) for i in range(n)] + [(1000,)], "member bigint")
    # member i and i + 1 share attribute i; member 1000 shares nothing
    links = spark.createDataFrame([(i, i) for i in range(n - 1)] + [(i + 1, i) for i in range(n - 1)],
                                  "member bigint, attr bigint")
    got = {r.member: r.component for r in components_by_shared_attribute(members, links).collect()}
    assert all(got[i] == 0 for i in range(n)) and got[1000] == 1000


def test_stage_is_the_shortest_chain(spark):
    from strata.operators.graph import distance_to_sinks
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "node bigint")
    # 1 -> 2 -> 3 (sink); 1 -> 3 as well; 4 <-> 5 is a cycle; 6 -> 4
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (4, 5), (5, 4), (6, 4)],
                                  "src bigint, dst bigint")
    got = {r.node: r.stage for r in distance_to_sinks(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: None, 5: None, 6: None}


def test_stage_crosses_a_long_chain(spark):
    from strata.operators.graph import distance_to_sinks
    n = 14
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src bigint, dst bigint")
    got = {r.node: r.stage for r in distance_to_sinks(nodes, edges).collect()}
    assert got == {i: i for i in range(n)}


def test_upsert_replaces_matched_rows_whole_and_keeps_the_rest(spark):
    from strata.operators.history import upsert
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, u string, e string")
    source = spark.createDataFrame([(2, "B", None), (3, "c", "z")], "id bigint, u string, e string")
    once = upsert(target, source, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", "x"), (2, "B", None), (3, "c", "z")]
    twice = upsert(once, source, ["id"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_serialize_nested_keeps_null_fields(spark):
    from strata.functions.json import serialize_nested
    df = spark.createDataFrame([((1, None),), (None,)], "s struct<a:int,b:string>")
    assert [r[0] for r in df.select(serialize_nested("s")).collect()] == ['{"a":1,"b":null}', None]


def test_labels_do_not_depend_on_the_session_time_zone(spark, data_root):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    base = os.path.join(data_root, "odd")
    utc = [tuple(r) for r in reports.approved_share_trend_hour(spark, base).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; the wall-clock label stays.
        got = df.select(*[time_bucket_label("ts", g) for g in ["minute", "hour", "day", "week"]]).first()
        assert tuple(got) == ("2024-03-10 02:30", "2024-03-10 02", "2024-03-10", "2024-10")
        shifted = [tuple(r) for r in reports.approved_share_trend_hour(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc, "trend under another session zone")
