"""Approximate queries stay within their stated error; plans keep their shape."""

import os
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from strata.plans import detail, reports, snapshots, staging

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_credit_quantiles_within_rank_error(spark, base):
    rows = detail.build_plans(spark, base).where("laboriousness is not null and laboriousness != -1")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.qualification, []).append(r.laboriousness)
    got = {r.qualification: r for r in reports.approx_credit_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for q, values in groups.items():
        values.sort()
        n = len(values)
        assert got[q].plan_rows == n
        for target, v in ((0.5, got[q].p50), (0.9, got[q].p90)):
            assert bisect_left(values, v) / n <= target + 0.01
            assert bisect_right(values, v) / n >= target - 0.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    reports.approved_share_trend_day, reports.annotation_share_trend_week,
    reports.running_discipline_counts, reports.approved_share_as_of_day,
    reports.disciplines_to_remark, detail.build_disciplines,
    detail.build_discipline_plans_zipped, snapshots.plan_history_validity,
    staging.load_plans, staging.load_plan_details,
    reports.credit_load_by_unit, reports.compliance_by_programme_year,
    reports.plan_verification_lead_time,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_latest_per_key_limits_before_the_shuffle(spark, data_root):
    df = snapshots.current_plans(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_trend_windows_only_see_bucket_rows(spark, data_root):
    """The unpartitioned window runs after the per-label aggregation."""
    df = reports.approved_share_trend_day(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.find("Window [sum(")
    assert window_at >= 0
    assert "Aggregate [time_interval" in plan[window_at:]
