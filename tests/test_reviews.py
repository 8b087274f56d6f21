"""Discipline periods, audits of approvals, study orders and editors' open work."""

import datetime
import os
import random

import pyarrow.parquet as pq
import pytest

from strata.operators.history import latest_time_before
from strata.plans import detail, periods, reports, reviews, slices, snapshots, study_order
from strata.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = os.environ.get("REFERENCE_FOLDERS", "sf0.01,odd").split(",")


def rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def day(n, hour=0):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n, hours=hour)


def test_periods_follow_the_stored_versions(spark, base):
    expected = brute.discipline_periods(rows(base, "plan_history"))
    assert expected
    assert_same_rows(tuples(periods.plan_discipline_periods(spark, base)), expected, "periods")


def test_a_discipline_that_returns_has_two_periods(spark):
    lists = ['[{"id": 7}, {"id": 8}]', '[{"id": "7"}]', "[]", None, '[{"id": 7}, {"id": 7}]', "{}"]
    made = [(1, None, text, day(n)) for n, text in enumerate(lists)] * 2 + [(1, None, '[{"id": 9}]', None)]
    df = spark.createDataFrame(made, "id bigint, academic_plan_in_field_of_study string, "
                                     "wp_in_academic_plan string, update_ts timestamp_ntz")
    assert_same_rows(tuples(periods.discipline_periods(df)), [
        (1, 7, day(0), day(2), False), (1, 8, day(0), day(1), False), (1, 7, day(4), None, True)])
    assert periods.discipline_periods(df.limit(0)).count() == 0


def test_verifications_meet_the_plan_as_it_was(spark, base):
    expected = brute.verification_audit(rows(base, "detail_history"), rows(base, "plan_history"))
    assert expected
    assert_same_rows(tuples(reviews.plan_verification_audit(spark, base)), expected, "audit")


def test_latest_time_before_equals_a_search_per_event(spark):
    rng = random.Random(3)
    pick = lambda: (rng.choice([1, 1, 1, 2, None]), day(rng.randrange(9), rng.randrange(24)))
    times, events = [pick() for _ in range(60)] + [(2, None)], [(*pick(), n) for n in range(80)] + [(5, day(3), 80)]
    found = latest_time_before(spark.createDataFrame(events, "k int, at timestamp_ntz, n int"),
                               spark.createDataFrame(times, "k int, t timestamp_ntz"), ["k"], "at", "t", "before")
    expected = [(k, at, n, max((t for q, t in times if q == k and t is not None and t <= at), default=None))
                for k, at, n in events]
    assert_same_rows(tuples(found), expected)


def test_study_order_equals_the_closure_of_requirements(spark, base):
    current = [r.asDict() for r in snapshots.current_plans(spark, base).collect()]
    expected = brute.study_order(current, rows(base, "discipline_markup"))
    assert expected
    assert_same_rows(tuples(study_order.plan_study_order(spark, base)), expected, "study order")


def test_blocks_of_random_requirements():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randrange(1, 9)
        requires = {a: {b for b in range(n) if b != a and rng.random() < 0.25} for a in range(n)}
        reach = {a: {a} | requires[a] for a in requires}
        for k in requires:
            for a in requires:
                if k in reach[a]:
                    reach[a] = reach[a] | reach[k]
        seen = set()
        for block in study_order.blocks_in_order(requires):
            assert set(block) == {b for b in reach[block[0]] if block[0] in reach[b]}
            assert reach[block[0]] <= seen | set(block)
            seen |= set(block)
        assert len(seen) == n
    chain = {n: {n + 1} for n in range(50_000)} | {50_000: set()}
    assert study_order.blocks_in_order(chain)[0] == [50_000]


def test_worklist_agrees_with_the_reports(spark, base):
    history = read_table(spark, base, "plan_history")
    taught = {}
    for plan, wp in tuples(slices.taught_disciplines(history)):
        taught.setdefault(wp, set()).add(plan)
    approved = {r.wp_id for r in reports.approved_kept_rows(spark, base).collect() if r.cop_state == "AC"}
    filled = {r.wp_id for r in reports.annotation_kept_rows(spark, base).collect() if r.wp_description}
    unmarked = {r["id"] for r in rows(base, "discipline_markup") if "[]" in (r["prerequisites"], r["outcomes"])}
    editors = {}
    for unit in snapshots.current_units(spark, base).collect():
        for wp, elements in brute._elements(unit.wp_list).items():
            found = {brute.as_int(ed.get("id")) for e in elements for ed in e.get("editors") or []}
            editors.setdefault(wp, set()).update(found - {None})
    emails = {r.id: r.email for r in detail.build_editors(spark, base).collect()}
    expected = [(ed, emails.get(ed), wp, wp not in approved, wp not in filled, wp in unmarked, len(plans))
                for wp, plans in taught.items() if wp not in approved or wp not in filled or wp in unmarked
                for ed in editors.get(wp) or [None]]
    assert expected
    assert_same_rows(tuples(reviews.editor_worklist(spark, base)), expected, "worklist")
