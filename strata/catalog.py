"""Every query by name, for the command line and for scheduling code.

Each entry takes (spark, base_dir) - the folder holding one
``<table>.parquet`` per staged table and landed feed - and returns a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (audits, detail, graphs, incremental, jobs, landed, periods, reports, reviews, slices, snapshots,
                          staging, study_order)
from strata.streaming import changes, statuses, trend

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [staging, detail, snapshots, reports, slices, audits, graphs, jobs, landed, incremental, periods, reviews,
            study_order, changes, statuses, trend]

QUERY_NAMES = [
    # staging loads and landed feeds
    "load_plans", "load_units", "load_plan_details", "load_disciplines", "staging_nightly_run",
    "warehouse_nightly_run", "landed_record_fates", "distinct_disciplines_per_unit",
    "discipline_table_changes",
    "plan_feed_records", "unit_feed_units", "keyed_plan_details",
    # detail builds
    "build_states", "build_editors", "build_plans", "build_disciplines",
    "build_discipline_editors", "build_discipline_plans_zipped",
    "build_discipline_plans_all_pairs", "detail_nightly_rebuild",
    # snapshots and versions
    "current_plans", "current_units", "current_plan_details", "current_disciplines",
    "plan_history_validity", "discipline_history_validity", "unit_history_validity",
    "detail_history_validity", "spurious_plan_versions", "plan_version_stats",
    "status_transition_counts", "backfill_discipline_history", "replay_plan_runs",
    # ratios and trends
    "verified_plan_share", "verified_plan_share_current", "verified_share_by_year",
    "invalid_workload_share", "invalid_workload_share_current", "invalid_plan_count",
    "invalid_workload_by_year_qualification", "credit_load_histogram", "approx_credit_quantiles",
    "approved_share_trend_minute", "approved_share_trend_hour", "approved_share_trend_day",
    "approved_share_trend_week", "annotation_share_trend_minute", "annotation_share_trend_hour",
    "annotation_share_trend_day", "annotation_share_trend_week", "running_discipline_counts",
    "approved_share_as_of_day",
    "verified_share_as_of_day", "approved_share_by_unit", "annotation_share_by_unit",
    "approved_share_by_editor", "credit_load_by_unit", "compliance_by_programme_year",
    "approved_share_trend_by_unit", "annotation_share_trend_by_unit", "annotation_share_by_editor",
    "verified_share_by_qualification", "discipline_shares_by_programme_year",
    "discipline_shares_by_qualification", "discipline_share_cube", "verified_share_by_unit",
    "plan_verification_lead_time", "description_completeness_by_status", "mart_refresh",
    # mark-up and quality audits
    "unmarked_discipline_count", "unmarked_discipline_count_all_pairs", "disciplines_to_remark",
    "disciplines_to_remark_all_pairs", "discipline_prerequisite_stage",
    "conform_discipline_history", "conform_editors", "checked_discipline_load", "staging_duplicate_audit",
    "editor_conflicts", "orphan_plan_details", "unassigned_disciplines",
    "multi_unit_disciplines", "plans_per_intake_year", "approx_distinct_disciplines_per_unit",
    "plan_groups_by_shared_disciplines", "plan_feed_completeness", "feed_absent_plans",
    "plan_prerequisite_gaps", "plan_study_order", "plan_discipline_periods", "plan_verification_audit",
    "editor_worklist",
    # streams
    "stream_plan_changes", "stream_unit_changes", "stream_detail_changes",
    "stream_annotation_trend", "stream_approved_trend", "stream_discipline_status_changes",
]


def _find(name: str) -> Query:
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def queries() -> dict[str, Query]:
    """Name -> query function, in a stable order."""
    return {name: _find(name) for name in QUERY_NAMES}
