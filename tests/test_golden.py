"""A small hand-checked warehouse: every detail build and report on 13 rows.

All rows are made up for the test; the expected values were derived by hand.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.plans import detail, reports
from strata.plans.snapshots import current_plan_details_table

PLAN_SCHEMA = ("id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string, "
               "update_ts timestamp_ntz")
UNIT_SCHEMA = "fak_id bigint, fak_title string, wp_list string, update_ts timestamp_ntz"
DETAIL_SCHEMA = ("id bigint, ap_isu_id bigint, on_check string, laboriousness int, "
                 "academic_plan_in_field_of_study string, update_ts timestamp_ntz")


def ts(text):
    return dt.datetime.fromisoformat(text)


def j(value):
    return None if value is None else json.dumps(value, ensure_ascii=False)


def disc(i, code, title, description, status):
    return {"id": i, "discipline_code": code, "title": title, "description": description,
            "status": status}


@pytest.fixture(scope="module")
def plans(spark):
    rows = [
        (1, j([{"ap_isu_id": 101}]),
         j([disc(11, "D11", "Algebra", None, "WK"), disc(12, "D12", "Physics", "text", "AC")]),
         ts("2023-01-01 10:00:00")),
        (1, j([{"ap_isu_id": 101}]),
         j([disc(11, "D11", "Algebra", "filled", "AC"), disc(12, "D12", "Physics", "text", "AC")]),
         ts("2023-01-02 10:00:00")),
        (2, j([{"ap_isu_id": 201}, {"ap_isu_id": 202}]),
         j([disc(13, "D13", "History", "", "EX")]), ts("2023-01-01 10:00:00")),
        (3, j([]), j([disc(14, "D14", "Drawing", " ", "RE"), disc("15", "D15", "Logic", None, "WK")]),
         ts("2023-01-09 08:30:00")),
        (4, j([{"ap_isu_id": 401}]), None, ts("2023-01-09 08:30:00")),
    ]
    return spark.createDataFrame(rows, PLAN_SCHEMA)


@pytest.fixture(scope="module")
def units(spark):
    def wp(i, code, title, editors):
        return {"id": i, "title": title, "discipline_code": code, "editors": editors}
    rows = [
        (7, "Unit A", j([wp(11, "D11", "Algebra", [{"id": 1, "username": "u1", "email": "old@example.org"},
                                                   {"id": 2, "username": "u2"}]),
                         wp(12, "D12", "Physics", [])]), ts("2023-01-01 11:00:00")),
        (7, "Unit A", j([wp(11, "D11", "Algebra", [{"id": 1, "username": "u1", "email": "new@example.org"}]),
                         wp(12, "D12", "Physics", [])]), ts("2023-01-02 11:00:00")),
        (8, "Unit B", j([wp(12, "D12", "Physics", [{"id": 3, "username": "u3"}, {"id": None}]),
                         wp(13, "D13", "History", [{"id": 3, "username": "u3"}])]),
         ts("2023-01-01 11:00:00")),
    ]
    return spark.createDataFrame(rows, UNIT_SCHEMA)


@pytest.fixture(scope="module")
def details(spark):
    def f(year, q):
        return {"year": year, "qualification": q}
    rows = [
        (1, 101, "in_work", 238, j([f(2023, "bachelor")]), ts("2023-01-01 12:00:00")),
        (1, 101, "verified", 240, j([f(2023, "bachelor")]), ts("2023-01-02 12:00:00")),
        (2, 201, "verified", 120, j([f(2023, "master"), f(2022, "master")]), ts("2023-01-01 12:00:00")),
        (3, -1, "-1", -1, j([f(2023, "bachelor")]), ts("2023-01-09 12:00:00")),
        (4, 401, "in_work", 300, j([f(2023, "specialist")]), ts("2023-01-09 12:00:00")),
    ]
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


@pytest.fixture(scope="module")
def markup(spark):
    rows = [(11, "D11", "[]", "[1]"), (12, "D12", "[1]", "[]"), (13, "D13", "[]", "[]"),
            (14, "D14", "[]", "[]"), (15, "D15", "[1]", "[1]")]
    return spark.createDataFrame(rows, "id bigint, discipline_code string, prerequisites string, "
                                       "outcomes string")


@pytest.fixture(scope="module")
def intake(spark):
    return spark.createDataFrame([(101, "2022"), (201, "2022"), (202, "2023")],
                                 "id bigint, selection_year string")


@pytest.fixture(scope="module")
def states(plans):
    return detail.states_table(plans)


@pytest.fixture(scope="module")
def disciplines(plans, units, states):
    return detail.disciplines_table(plans, units, states)


def test_states(states):
    assert sorted(tuple(r) for r in states.collect()) == [
        (1, "AC", "одобрено"), (2, "EX", "на экспертизе"), (3, "RE", "на доработке"),
        (4, "WK", "в работе")]


def test_editors(spark, units):
    registry = spark.createDataFrame([], "id bigint, username string, first_name string, "
                                         "last_name string, email string, isu_number string")
    got = {r.id: r for r in detail.editors_table(units, registry).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].email == "new@example.org"


def test_plans(details):
    rows = detail.plans_table(details).collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r.year == 2023) == 5


def test_disciplines(disciplines):
    rows = disciplines.collect()
    assert len(rows) == 9
    per_id = {}
    for r in rows:
        per_id.setdefault(r.wp_id, []).append(r)
    assert {k: len(v) for k, v in per_id.items()} == {11: 2, 12: 4, 13: 1, 14: 1, 15: 1}
    for k in (14, 15):
        assert per_id[k][0].wp_title is None and per_id[k][0].unit_id is None


def test_discipline_editors(units):
    assert sorted(tuple(r) for r in detail.discipline_editors_table(units).collect()) == [
        (11, 1), (11, 2), (12, 3), (13, 3)]


def test_discipline_plans(plans):
    zipped = {(r.wp_id, r.up_id): r.links for r in detail.discipline_plans_zipped(plans).collect()}
    assert zipped == {(11, 101): 4, (13, 201): 1, (13, 202): 1}
    pairs = sorted(tuple(r) for r in detail.discipline_plans_all_pairs(plans).collect())
    assert pairs == [(11, 101), (12, 101), (13, 201), (13, 202)]


def test_verified_and_invalid_shares(details):
    every = detail.plans_table(details)
    current = detail.plans_table(current_plan_details_table(details))
    assert reports.verified_share(every).first().ratio == pytest.approx(0.4)
    assert reports.verified_share(current).first().ratio == pytest.approx(0.5)
    assert reports.verified_share(every, year=1999).first().ratio is None
    assert reports.invalid_workload(every).first().ratio == pytest.approx(0.6)
    assert reports.invalid_workload(current).first().ratio == pytest.approx(0.5)


def test_approved_trend(disciplines, states):
    kept = reports.kept_disciplines(disciplines, states)
    by_day = [tuple(r) for r in reports.approved_share_trend(kept, "day").collect()]
    assert by_day == [("2023-01-01", 1, 0, 0.0), ("2023-01-02", 3, 2, pytest.approx(2 / 3)),
                      ("2023-01-09", 5, 2, pytest.approx(0.4))]
    by_week = [r.time_interval for r in reports.approved_share_trend(kept, "Неделя").collect()]
    assert by_week == ["2022-52", "2023-01", "2023-02"]


def test_annotation_trend(disciplines):
    kept = reports.kept_disciplines(disciplines)
    by_day = [tuple(r) for r in reports.annotation_share_trend(kept, "day").collect()]
    assert by_day == [("2023-01-01", 1, 0, 0.0), ("2023-01-02", 3, 2, pytest.approx(2 / 3)),
                      ("2023-01-09", 5, 3, pytest.approx(0.6))]


def test_unknown_grain_is_refused(disciplines):
    with pytest.raises(ValueError):
        reports.annotation_share_trend(reports.kept_disciplines(disciplines), "fortnight")


def test_markup_audits(plans, markup, intake, disciplines):
    fields = reports.fields_of_intake(intake)
    zipped = detail.disciplines_of_fields_zipped(plans, fields)
    pairs = detail.disciplines_of_fields_all_pairs(plans, fields)

    def count(linked):
        rows = reports.unmarked_markup_rows(markup, linked)
        return rows.agg(F.count_distinct("discipline_code")).first()[0]

    def remark(linked):
        from strata.operators.relational import not_in
        rows = reports.unmarked_markup_rows(markup, linked)
        excluded = disciplines.where(F.col("wp_status") == 4).select("wp_id")
        return sorted(r.discipline_code for r in
                      not_in(rows, "id", excluded, "wp_id").select("discipline_code")
                      .distinct().collect())

    assert count(zipped) == 2
    assert count(pairs) == 3
    assert remark(zipped) == ["D13"]
    assert remark(pairs) == ["D12", "D13"]
