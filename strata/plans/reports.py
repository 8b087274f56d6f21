"""Dashboard reports: compliance ratios, cumulative trends and mark-up audits.

Trends count each discipline once, at its last update ("kept rows"), so a
past bucket changes when later versions arrive; ``approved_share_as_of_day``
is the point-in-time alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_filled, ratio
from strata.functions.json import (DETAIL_FIELD, PLAN_DISCIPLINE, as_bigint, as_int, element_count,
                                   parse_array)
from strata.operators.history import latest_per_key, newest_first
from strata.operators.metrics import (conditional_share, cumulative_share, daily_point_in_time,
                                     running_totals)
from strata.operators.relational import not_in
from strata.plans import detail
from strata.plans.snapshots import (current_disciplines_table, current_plan_details_table,
                                    current_plans_table)
from strata.sources.tables import read_table

APPROVED = "AC"
VERIFIED = "verified"
REPORT_YEAR = 2023
INTAKE_YEAR = "2022"
# Status id whose disciplines are left out of the re-markup list.
EXCLUDED_STATUS_ID = 4
# Credit loads that fit a qualification: bachelor 240, master 120.
VALID_WORKLOADS = (("bachelor", 240), ("master", 120))

KEPT_TIEBREAK = ("discipline_code", "wp_title", "wp_status", "unit_id", "wp_description")


# ---------------------------------------------------------------- kept rows

def kept_disciplines(disciplines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """One row per wp_id of the discipline table: its last update.

    With ``states`` the rows are first inner-joined to the status dimension
    (rows without a known status drop out) and gain ``cop_state``. A NULL
    update_ts counts as newest; ties go to the smallest remaining columns.
    """
    rows = disciplines
    if states is not None:
        rows = rows.join(states.select(F.col("id").alias("__sid"), "cop_state"),
                         F.col("wp_status") == F.col("__sid")).drop("__sid")
    return latest_per_key(rows, ["wp_id"],
                          newest_first("update_ts", *KEPT_TIEBREAK, null_ts_newest=True))


def kept_from_history(plans: DataFrame, units: DataFrame, with_status: bool = False) -> DataFrame:
    """The kept rows straight from the stored plan and unit versions.

    Equal to ``kept_disciplines`` over the whole discipline table, with the
    status code as ``cop_state``; ``with_status`` leaves out versions without one.
    Each discipline is first reduced to its newest versions with the smallest
    code, ties included: the join to the units drops no version, so the kept row
    is always among them, and no other row is shuffled or joined. Codes sort as
    their status ids do, so the status dimension isn't needed.
    """
    return kept_from_versions(detail.plan_side(plans), units, with_status)


def kept_from_versions(versions: DataFrame, units: DataFrame, with_status: bool = False) -> DataFrame:
    """``kept_from_history``, given the discipline versions that the plans list."""
    versions = versions.withColumnRenamed("status", "cop_state")
    if with_status:
        versions = versions.where(F.col("cop_state").isNotNull())
    newest = Window.partitionBy("wp_id").orderBy(
        *newest_first("update_ts", "discipline_code", null_ts_newest=True))
    versions = versions.withColumn("__rank", F.rank().over(newest)).where("__rank = 1").drop("__rank")
    rows = versions.join(detail.unit_side(units), F.col("discipline_code") == F.col("unit_code"), "left")
    tiebreak = ["cop_state" if c == "wp_status" else c for c in KEPT_TIEBREAK]
    return latest_per_key(rows.drop("unit_code"), ["wp_id"],
                          newest_first("update_ts", *tiebreak, null_ts_newest=True))


def _history(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "plan_history", ["id", "wp_in_academic_plan", "update_ts"]),
            read_table(spark, base_dir, "unit_history", ["fak_id", "wp_list", "update_ts"]))


def approved_kept_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows of disciplines with a known status."""
    return kept_from_history(*_history(spark, base_dir), with_status=True)


def annotation_kept_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows of all disciplines."""
    return kept_from_history(*_history(spark, base_dir))


# ---------------------------------------------------------------- trends

APPROVED_TREND_COLUMNS = ("time_interval", "total_count_disc", "count_ac_status", "ac_status_share")
ANNOTATION_TREND_COLUMNS = ("time_interval", "total_count_annotations",
                            "count_completed_annotations", "annotation_share")


def approved_share_trend(kept: DataFrame, grain: str) -> DataFrame:
    """Cumulative count of kept disciplines and of approved ones per time bucket."""
    out = cumulative_share(kept, "update_ts", F.col("cop_state") == F.lit(APPROVED), grain,
                           APPROVED_TREND_COLUMNS)
    return out.orderBy(F.col("time_interval").asc_nulls_last())


def annotation_share_trend(kept: DataFrame, grain: str) -> DataFrame:
    """Cumulative count of kept disciplines and of those with a filled description."""
    out = cumulative_share(kept, "update_ts", is_filled("wp_description"), grain,
                           ANNOTATION_TREND_COLUMNS)
    return out.orderBy(F.col("time_interval").asc_nulls_last())


def approved_share_trend_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved-discipline trend by minute."""
    return approved_share_trend(approved_kept_rows(spark, base_dir), "minute")


def approved_share_trend_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved-discipline trend by hour."""
    return approved_share_trend(approved_kept_rows(spark, base_dir), "hour")


def approved_share_trend_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved-discipline trend by day."""
    return approved_share_trend(approved_kept_rows(spark, base_dir), "day")


def approved_share_trend_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved-discipline trend by ISO week."""
    return approved_share_trend(approved_kept_rows(spark, base_dir), "week")


def annotation_share_trend_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled-annotation trend by minute."""
    return annotation_share_trend(annotation_kept_rows(spark, base_dir), "minute")


def annotation_share_trend_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled-annotation trend by hour."""
    return annotation_share_trend(annotation_kept_rows(spark, base_dir), "hour")


def annotation_share_trend_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled-annotation trend by day."""
    return annotation_share_trend(annotation_kept_rows(spark, base_dir), "day")


def annotation_share_trend_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled-annotation trend by ISO week."""
    return annotation_share_trend(annotation_kept_rows(spark, base_dir), "week")


def approved_share_trend_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved-discipline trend by day within each structural unit."""
    return cumulative_share(approved_kept_rows(spark, base_dir), "update_ts", F.col("cop_state") == F.lit(APPROVED),
                            "day", APPROVED_TREND_COLUMNS, by=["unit_id"])


def annotation_share_trend_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled-annotation trend by day within each structural unit."""
    return cumulative_share(annotation_kept_rows(spark, base_dir), "update_ts", is_filled("wp_description"),
                            "day", ANNOTATION_TREND_COLUMNS, by=["unit_id"])


def running_discipline_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of kept disciplines and filled annotations on every kept row."""
    kept = annotation_kept_rows(spark, base_dir)
    out = running_totals(kept, "update_ts", is_filled("wp_description"),
                         ("running_total", "running_filled"))
    return out.select("wp_id", "update_ts", "running_total", "running_filled")


# ---------------------------------------------------------------- breakdowns

def _share_by(kept: DataFrame, by: str, cond: Column, count_name: str) -> DataFrame:
    out = conditional_share(kept, cond, [by], (count_name, "disciplines", "share"))
    return out.select(by, "disciplines", count_name, "share")


def approved_share_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of approved disciplines per structural unit (NULL unit is one group)."""
    kept = approved_kept_rows(spark, base_dir)
    return _share_by(kept, "unit_id", F.col("cop_state") == F.lit(APPROVED), "approved")


def annotation_share_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of disciplines with a filled annotation per structural unit."""
    kept = annotation_kept_rows(spark, base_dir)
    return _share_by(kept, "unit_id", is_filled("wp_description"), "filled")


def credit_load_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per structural unit, how many current 2023 plan rows with a discipline
    of that unit have a credit load that does not fit their qualification.

    A plan reaches a unit through any discipline listed with it in a plan
    version and the unit of the discipline's kept row; each plan row counts once
    per distinct unit it reaches (NULL unit is one group). The (plan, unit)
    pairs are made distinct before they meet the plan rows, so a unit's
    many disciplines in one plan never multiply that plan.
    """
    plans = read_table(spark, base_dir, "plan_history",
                       ["id", "wp_in_academic_plan", "academic_plan_in_field_of_study"])
    kept = annotation_kept_rows(spark, base_dir)
    plan_units = (detail.discipline_plans_all_pairs(plans)
                  .join(kept.select("wp_id", "unit_id"), "wp_id")
                  .select("up_id", "unit_id").distinct())
    rows = (_plan_rows(spark, base_dir, True).where(F.col("year") == REPORT_YEAR)
            .select("app_isu_id", "laboriousness", "qualification"))
    joined = rows.join(plan_units, rows["app_isu_id"] == plan_units["up_id"])
    out = conditional_share(joined, _invalid(), ["unit_id"],
                            ("invalid_rows", "plan_rows", "share"))
    return out.select("unit_id", "plan_rows", "invalid_rows", "share")


def _share_by_editor(kept: DataFrame, units: DataFrame, cond: Column, count_name: str) -> DataFrame:
    """The editor bridge holds distinct pairs and kept rows are one per wp_id,
    so counting joined rows counts distinct disciplines."""
    bridge = detail.discipline_editors_table(units)
    return _share_by(kept.where(F.col("wp_id").isNotNull()).join(bridge, "wp_id"), "editor_id", cond, count_name)


def annotation_share_by_editor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per editor, how many of their kept disciplines have a filled annotation."""
    return _share_by_editor(annotation_kept_rows(spark, base_dir), _history(spark, base_dir)[1],
                            is_filled("wp_description"), "filled")


def approved_share_by_editor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per editor, how many of their kept disciplines are approved."""
    return _share_by_editor(approved_kept_rows(spark, base_dir), _history(spark, base_dir)[1],
                            F.col("cop_state") == F.lit(APPROVED), "approved")


# ---------------------------------------------------------------- point in time

def approved_share_as_of(history: DataFrame) -> DataFrame:
    """Daily share of approved disciplines, each in its state as of that day's end."""
    approved = F.coalesce(F.col("status") == F.lit(APPROVED), F.lit(False)).cast("int")
    out = daily_point_in_time(history, "id", "update_ts",
                              ["discipline_code", "title", "description", "status"],
                              {"disciplines": F.lit(1), "approved": approved})
    return out.withColumn("share", ratio("approved", "disciplines")).orderBy("day")


def approved_share_as_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time daily share of approved disciplines from the discipline history."""
    return approved_share_as_of(read_table(spark, base_dir, "discipline_history"))


# ---------------------------------------------------------------- plan ratios

def valid_workload() -> Column:
    """True when the row's credit load fits its qualification exactly."""
    valid = F.lit(False)
    for qualification, credits in VALID_WORKLOADS:
        valid = valid | ((F.col("laboriousness") == credits)
                         & (F.col("qualification") == qualification))
    return F.coalesce(valid, F.lit(False))


def _invalid() -> Column:
    return ~valid_workload()


def _plan_rows(spark: SparkSession, base_dir: str, current_only: bool) -> DataFrame:
    details = read_table(spark, base_dir, "detail_history")
    if current_only:
        details = current_plan_details_table(details)
    return detail.plans_table(details)


def verified_share(plans: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One row: share of the plan rows of ``year`` whose on_check is 'verified'."""
    rows = plans.where(F.col("year") == year)
    return conditional_share(rows, F.col("on_check") == F.lit(VERIFIED)).select("ratio")


def invalid_workload(plans: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """One row: invalid-credit-load rows of ``year``, all rows of ``year`` and the share."""
    rows = plans.where(F.col("year") == year)
    return conditional_share(rows, _invalid(), names=("invalid_count", "total_count", "ratio"))


def verified_plan_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 2023 plan rows that are verified, over all stored detail versions."""
    return verified_share(_plan_rows(spark, base_dir, False))


def verified_plan_share_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 2023 plan rows that are verified, current detail versions only."""
    return verified_share(_plan_rows(spark, base_dir, True))


def invalid_workload_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 2023 plan rows whose credit load does not fit the qualification."""
    return invalid_workload(_plan_rows(spark, base_dir, False)).select("ratio")


def invalid_workload_share_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``invalid_workload_share`` over current detail versions only."""
    return invalid_workload(_plan_rows(spark, base_dir, True)).select("ratio")


def invalid_plan_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid 2023 plan rows beside the total and the share."""
    return invalid_workload(_plan_rows(spark, base_dir, False)).select(
        "invalid_count", "total_count", "ratio")


def verified_share_by_qualification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of verified 2023 plan rows per education level, over all stored versions."""
    rows = _plan_rows(spark, base_dir, False).where(F.col("year") == REPORT_YEAR)
    out = conditional_share(rows, F.col("on_check") == F.lit(VERIFIED), ["qualification"],
                            ("verified_rows", "total_rows", "ratio"))
    return out.select("qualification", "total_rows", "verified_rows", "ratio")


def verified_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of verified plan rows per year (NULL year is one group)."""
    out = conditional_share(_plan_rows(spark, base_dir, False),
                            F.col("on_check") == F.lit(VERIFIED), ["year"],
                            ("verified_rows", "total_rows", "ratio"))
    return out.select("year", "total_rows", "verified_rows", "ratio")


def invalid_workload_by_year_qualification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of plan rows with an invalid credit load per (year, qualification)."""
    out = conditional_share(_plan_rows(spark, base_dir, False), _invalid(),
                            ["year", "qualification"], ("invalid_rows", "total_rows", "ratio"))
    return out.select("year", "qualification", "total_rows", "invalid_rows", "ratio")


def verified_share_as_of(details: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Daily share of verified plan rows of ``year``, each plan as of that day's end.

    A plan's detail version contributes its fields of study of ``year`` (the
    plan-table rule), all of them verified when its on_check is 'verified'.
    """
    fields = parse_array("academic_plan_in_field_of_study", DETAIL_FIELD)
    of_year = F.coalesce(element_count(F.filter(fields, lambda f: as_int(f["year"]) == year)),
                         F.lit(0))
    verified = F.when(F.col("on_check") == F.lit(VERIFIED), of_year).otherwise(F.lit(0))
    out = daily_point_in_time(details, "id", "update_ts",
                              ["ap_isu_id", "on_check", "laboriousness",
                               "academic_plan_in_field_of_study"],
                              {"plan_rows": of_year, "verified_rows": verified})
    return out.withColumn("ratio", ratio("verified_rows", "plan_rows")).orderBy("day")


def verified_share_as_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time daily share of verified 2023 plan rows from the detail history."""
    return verified_share_as_of(read_table(spark, base_dir, "detail_history"))


def compliance_by_programme_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (programme, year) of the current plan versions: plan rows, verified
    rows, rows whose credit load does not fit the qualification, and both shares.

    The programme is the field-of-study number of a plan's field element; an
    element without one is the NULL programme group, as a NULL year is.
    """
    details = current_plan_details_table(read_table(spark, base_dir, "detail_history"))
    rows = detail.plans_table(details, with_programme=True)
    verified = F.coalesce(F.col("on_check") == F.lit(VERIFIED), F.lit(False))
    out = (rows.groupBy("programme", "year")
               .agg(F.count(F.lit(1)).cast("bigint").alias("plan_rows"),
                    F.count_if(verified).cast("bigint").alias("verified_rows"),
                    F.count_if(_invalid()).cast("bigint").alias("invalid_rows")))
    return out.select("programme", "year", "plan_rows", "verified_rows",
                      ratio("verified_rows", "plan_rows").alias("verified_share"),
                      "invalid_rows", ratio("invalid_rows", "plan_rows").alias("invalid_share"))


def verification_lead_time(details: DataFrame) -> DataFrame:
    """Per plan: its first stored detail version, its first verified one and
    the hours between them (NULL while the plan was never verified).

    Versions without a timestamp are left out of both instants. One grouped
    aggregation, partially aggregated map-side, so a plan with a long
    history never sends its rows to one task.
    """
    verified_at = F.when(F.col("on_check") == F.lit(VERIFIED), F.col("update_ts"))
    out = (details.groupBy("id")
                  .agg(F.min("update_ts").alias("first_seen"),
                       F.min(verified_at).alias("first_verified")))
    hours = (F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("first_verified"))
             / F.lit(3.6e9))
    return out.select(F.col("id").alias("plan_id"), "first_seen", "first_verified",
                      hours.cast("double").alias("hours_to_verify"))


def plan_verification_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from each plan's first stored detail version to its first verified one."""
    details = read_table(spark, base_dir, "detail_history", ["id", "on_check", "update_ts"])
    return verification_lead_time(details)


def credit_load_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (qualification, credit load) across current plan versions."""
    return (_plan_rows(spark, base_dir, True)
            .groupBy("qualification", "laboriousness")
            .agg(F.count(F.lit(1)).cast("bigint").alias("plan_rows")))


def approx_credit_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of credit load per qualification.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged map-side, so no group is ever sorted whole.
    """
    rows = _plan_rows(spark, base_dir, False).where(
        F.col("laboriousness").isNotNull() & (F.col("laboriousness") != -1))
    q = F.percentile_approx("laboriousness", [0.5, 0.9], 10000)
    return (rows.groupBy("qualification")
                .agg(F.count(F.lit(1)).cast("bigint").alias("plan_rows"), q.alias("__q"))
                .select("qualification", "plan_rows",
                        F.col("__q")[0].cast("int").alias("p50"),
                        F.col("__q")[1].cast("int").alias("p90")))


# ---------------------------------------------------------------- mark-up audits

def unmarked_markup_rows(markup: DataFrame, linked: DataFrame) -> DataFrame:
    """Mark-up rows lacking prerequisites or outcomes ('[]') of disciplines in ``linked``."""
    unmarked = markup.where((F.col("prerequisites") == "[]") | (F.col("outcomes") == "[]"))
    return unmarked.join(linked.select(F.col("wp_id").alias("__wp")), F.col("id") == F.col("__wp"), "left_semi")


def fields_of_intake(intake: DataFrame, year: str = INTAKE_YEAR) -> DataFrame:
    """Distinct up_id of the fields of study with this intake year."""
    return intake.where(F.col("selection_year") == F.lit(year)).select(F.col("id").alias("up_id")).distinct()


def _markup_inputs(spark: SparkSession, base_dir: str, all_pairs: bool):
    plans = read_table(spark, base_dir, "plan_history",
                       ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts"])
    link = detail.disciplines_of_fields_all_pairs if all_pairs else detail.disciplines_of_fields_zipped
    linked = link(plans, fields_of_intake(read_table(spark, base_dir, "plan_intake")))
    return unmarked_markup_rows(read_table(spark, base_dir, "discipline_markup"), linked), plans


def _count_codes(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_distinct("discipline_code").cast("bigint").alias("count"))


def unmarked_discipline_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct codes of unmarked disciplines in 2022-intake plans (positional bridge)."""
    return _count_codes(_markup_inputs(spark, base_dir, False)[0])


def unmarked_discipline_count_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``unmarked_discipline_count`` with the corrected all-pairs bridge."""
    return _count_codes(_markup_inputs(spark, base_dir, True)[0])


def _to_remark(spark: SparkSession, base_dir: str, all_pairs: bool) -> DataFrame:
    rows, plans = _markup_inputs(spark, base_dir, all_pairs)
    coded = detail.plan_side(plans).select("wp_id", "status").distinct()
    states = detail.number_states(coded.select(F.col("status").alias("cop_state")).distinct())
    code = states.where(F.col("id") == EXCLUDED_STATUS_ID).select("cop_state")  # one row at most
    excluded = coded.join(F.broadcast(code), F.col("status") == F.col("cop_state"), "left_semi")
    return not_in(rows, "id", excluded, "wp_id").select("discipline_code").distinct()


def disciplines_to_remark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of unmarked 2022-intake disciplines never in the excluded status."""
    return _to_remark(spark, base_dir, False)


def disciplines_to_remark_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``disciplines_to_remark`` with the corrected all-pairs bridge."""
    return _to_remark(spark, base_dir, True)


def description_completeness_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review status, current disciplines and those with a filled description."""
    current = current_disciplines_table(read_table(spark, base_dir, "discipline_history"))
    out = conditional_share(current, is_filled("description"), ["status"],
                            ("filled", "disciplines", "share"))
    return out.select("status", "disciplines", "filled", "share")
