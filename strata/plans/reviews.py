"""Work on disciplines that reviews leave open: audits of approvals, and lists for editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_filled
from strata.functions.json import as_bigint
from strata.operators.history import latest_per_key, latest_time_before, oldest_first, version_sequence
from strata.plans import detail
from strata.plans.reports import APPROVED, VERIFIED
from strata.plans.slices import discipline_facts, taught_disciplines
from strata.plans.snapshots import DETAIL_PAYLOAD, PLAN_PAYLOAD, current_units_table
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

MISSING = "-1"
UNMARKED = "[]"


def verifications(details: DataFrame) -> DataFrame:
    """(id, verified_at): each time a plan turned from another review state to verified.

    States without a time or with a missing value are left out; of several at one
    time the smallest counts.
    """
    known = details.where(F.col("update_ts").isNotNull() & ~F.col("on_check").eqNullSafe(MISSING))
    states = latest_per_key(known, ["id", "update_ts"], [F.col(c).asc_nulls_last() for c in DETAIL_PAYLOAD])
    checkpoint_dir(details.sparkSession)
    rows = version_sequence(states.select("id", "update_ts", "on_check").checkpoint(), ["id"],
                            oldest_first("update_ts"), ["on_check"], split_by="update_ts")
    turned = (F.col("version_no") == 1) | ~F.col("prev_on_check").eqNullSafe(VERIFIED)
    return rows.where((F.col("on_check") == VERIFIED) & turned).select("id", F.col("update_ts").alias("verified_at"))


def verification_audit(details: DataFrame, plans: DataFrame) -> DataFrame:
    """How many disciplines of a plan weren't ready when the plan was verified.

    Each verification is judged by the plan version stored last before it
    (``plan_ts``); without one the counts are NULL. A discipline that a version lists
    more than once is ready if one of its entries is.
    """
    checkpoint_dir(plans.sparkSession)
    dated = latest_time_before(verifications(details), plans, ["id"], "verified_at", "update_ts", "plan_ts").checkpoint()
    seen = dated.where(F.col("plan_ts").isNotNull()).select("id", F.col("plan_ts").alias("update_ts")).distinct()
    versions = latest_per_key(plans.join(seen, ["id", "update_ts"], "left_semi"), ["id", "update_ts"],
                              [F.col(c).asc_nulls_last() for c in PLAN_PAYLOAD])
    listed = (detail.plan_discipline_rows(versions)
              .groupBy(F.col("plan_id").alias("id"), F.col("update_ts").alias("plan_ts"), as_bigint("e.id").alias("wp_id"))
              .agg(F.max(F.coalesce(F.col("e.status") == APPROVED, F.lit(False))).alias("approved"),
                   F.max(is_filled("e.description")).alias("annotated"))
              .where(F.col("wp_id").isNotNull()))
    counts = listed.groupBy("id", "plan_ts").agg(
        F.count("*").alias("disciplines"), F.count_if(~F.col("approved")).alias("not_approved"),
        F.count_if(~F.col("annotated")).alias("not_annotated"))
    of_version = lambda c: F.when(F.col("plan_ts").isNotNull(), F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
    return dated.join(counts, ["id", "plan_ts"], "left").select(
        "id", "verified_at", "plan_ts", *[of_version(c) for c in ("disciplines", "not_approved", "not_annotated")])


def open_work(plans: DataFrame, units: DataFrame, markup: DataFrame, registry: DataFrame) -> DataFrame:
    """What disciplines of current plans still need, one row for each of their editors.

    A discipline needs approval unless its last known status is approved, an
    annotation if its last description is empty, and mark-up if its prerequisites or
    outcomes are an empty list. Editors are those whom the units list now; without
    any, a discipline keeps one row with no editor. ``plans`` counts the current plans
    that wait for it.
    """
    unmarked = (markup.where((F.col("prerequisites") == UNMARKED) | (F.col("outcomes") == UNMARKED))
                .select(F.col("id").alias("wp_id"), F.lit(True).alias("needs_markup")).distinct())
    waiting = taught_disciplines(plans).groupBy("wp_id").agg(F.count("*").alias("plans"))
    needs = (waiting.join(discipline_facts(plans, units), "wp_id", "left").join(unmarked, "wp_id", "left")
             .select("wp_id", "plans", (~F.col("cop_state").eqNullSafe(APPROVED)).alias("needs_approval"),
                     (~F.coalesce("is_filled", F.lit(False))).alias("needs_annotation"),
                     F.coalesce("needs_markup", F.lit(False)).alias("needs_markup"))
             .where("needs_approval or needs_annotation or needs_markup"))
    editors = detail.discipline_editors_table(current_units_table(units))
    emails = detail.editors_table(units, registry).select(F.col("id").alias("editor_id"), "email")
    return needs.join(editors, "wp_id", "left").join(emails, "editor_id", "left").select(
        "editor_id", "email", "wp_id", "needs_approval", "needs_annotation", "needs_markup", "plans")


def plan_verification_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a plan was verified, and how many of its disciplines weren't ready then."""
    return verification_audit(read_table(spark, base_dir, "detail_history"), read_table(spark, base_dir, "plan_history"))


def editor_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each editor still has to do for the disciplines of current plans."""
    return open_work(*[read_table(spark, base_dir, t)
                       for t in ("plan_history", "unit_history", "discipline_markup", "editor_registry")])
