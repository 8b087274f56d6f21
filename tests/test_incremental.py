"""The discipline table kept by nightly changes against full rebuilds."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest

from strata.plans import detail, incremental
from strata.sources.sinks import read_current, read_history
from strata.sources.tables import table_path
from tests.compare import assert_same_rows

PLANS = "id bigint, wp_in_academic_plan string, update_ts timestamp_ntz"
UNITS = "fak_id bigint, wp_list string, update_ts timestamp_ntz"


def rows(df):
    return [tuple(r) for r in df.select(*detail.DISCIPLINE_COLUMNS).collect()]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_random_nights_equal_full_rebuilds(spark):
    rng = random.Random(5)
    plans, units, state, removals = [], [], None, 0
    for night in range(4):
        at = datetime(2024, 1, 1) + timedelta(days=night)
        statuses = ["EX", "RE", None, "AC", "AR"][:3 + night]  # new codes renumber the others
        new_plans = [(rng.randrange(9), rng.choice([None, "[]"] + [json.dumps([
            {"id": rng.choice([k, None]), "discipline_code": rng.choice([f"c{k}", None]), "description": rng.choice(["", "x"]),
             "status": rng.choice(statuses)} for k in rng.choices(range(12), k=3)])] * 4), rng.choice([at, None]))
            for _ in range(15 if night == 0 else 4)]
        new_units = [(rng.randrange(4), json.dumps([{"discipline_code": f"c{rng.randrange(12)}", "title": rng.choice("ab")}
                                                    for _ in range(2)]), at) for _ in range(2)]
        if plans:  # what is stored already may come again
            new_plans.append(plans[0])
        plans, units = plans + new_plans, units + new_units
        full = detail.disciplines_table(spark.createDataFrame(plans, PLANS), spark.createDataFrame(units, UNITS))
        if state is None:
            state = incremental.DisciplineState.built(spark.createDataFrame(plans, PLANS), spark.createDataFrame(units, UNITS))
        else:
            changes, state = incremental.discipline_changes(
                state, spark.createDataFrame(new_plans, PLANS), spark.createDataFrame(new_units, UNITS))
            removals += changes.where("change = 'removed'").count()
        state = incremental.DisciplineState(*[getattr(state, t).checkpoint() for t in state.TABLES])
        assert_same_rows(rows(state.disciplines), rows(full), f"night {night}")
    assert removals


def test_a_night_does_not_shuffle_the_stored_table(spark):
    at = datetime(2024, 1, 1)
    plans = [(k, json.dumps([{"id": k, "discipline_code": f"c{k}", "status": "EX"}]), at + timedelta(days=k)) for k in range(9)]
    units = [(1, json.dumps([{"discipline_code": "c1", "title": "a"}]), at)]
    tonight = [(1, json.dumps([{"id": 1, "discipline_code": "c1", "status": "EX"}]), at + timedelta(days=9))]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # any stored table is too large then
    try:
        plans, units = spark.createDataFrame(plans, PLANS), spark.createDataFrame(units, UNITS)
        built = incremental.DisciplineState.built(plans, units)
        old = incremental.DisciplineState(*[getattr(built, t).checkpoint() for t in built.TABLES])
        changes, after = incremental.discipline_changes(old, spark.createDataFrame(tonight, PLANS), units.limit(0))
        assert [r.change for r in changes.collect()] == ["added"]
        assert "hashpartitioning" not in plan_of(after.disciplines)
        # Only rows of tonight's times reach the join on the versions.
        same = plan_of(incremental._same_versions(old.disciplines, detail.plan_side(spark.createDataFrame(tonight, PLANS))))
        assert same.index("hashpartitioning") < same.index("BroadcastNestedLoopJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_lead_from_one_table_to_the_next(spark, data_root, tmp_path, folder):
    base, wh = os.path.join(data_root, folder), str(tmp_path / "wh")
    changes = incremental.run_discipline_changes(spark, base, wh, "r1").collect()
    before = set(rows(detail.build_disciplines(spark, base)))
    histories = [read_history(spark, [table_path(base, t)], f"{wh}/{t}") for t in ("plan_history", "unit_history")]
    after = set(rows(detail.disciplines_table(*histories)))
    assert {tuple(r)[1:] for r in changes if r.change == "removed"} == before - after
    assert {tuple(r)[1:] for r in changes if r.change == "added"} == after - before
    assert len(changes) == len(before ^ after)
    assert_same_rows(rows(read_current(spark, f"{wh}/detail/disciplines")), sorted(after, key=str), "stored table")
    # Started again with its id the run reports the same; the next one finds nothing new.
    assert_same_rows(incremental.run_discipline_changes(spark, base, wh, "r1").collect(), changes, "rerun")
    assert incremental.run_discipline_changes(spark, base, wh, "r2").count() == 0
