"""Current snapshots and version histories of the staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import array_length, canonical_json
from strata.operators.history import latest_per_key, newest_first, oldest_first, version_sequence
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

PLAN_PAYLOAD = ["academic_plan_in_field_of_study", "wp_in_academic_plan"]
UNIT_PAYLOAD = ["fak_title", "wp_list"]
DETAIL_PAYLOAD = ["ap_isu_id", "on_check", "laboriousness", "academic_plan_in_field_of_study"]
DISCIPLINE_PAYLOAD = ["discipline_code", "title", "description", "status"]


# ---------------------------------------------------------------- current rows

def current_plans_table(plans: DataFrame) -> DataFrame:
    """Latest stored version per plan id (NULL update_ts oldest; ties by payload text)."""
    return latest_per_key(plans, ["id"], newest_first("update_ts", *PLAN_PAYLOAD))


def current_units_table(units: DataFrame) -> DataFrame:
    """Latest stored version per unit, with the number of listed disciplines."""
    latest = latest_per_key(units, ["fak_id"], newest_first("update_ts", *UNIT_PAYLOAD))
    return latest.withColumn("disciplines", array_length("wp_list"))


def current_plan_details_table(details: DataFrame) -> DataFrame:
    """Latest stored detail version per plan; sentinel values stay as stored."""
    return latest_per_key(details, ["id"], newest_first("update_ts", *DETAIL_PAYLOAD))


def current_disciplines_table(disciplines: DataFrame) -> DataFrame:
    """Latest stored version per discipline."""
    return latest_per_key(disciplines, ["id"], newest_first("update_ts", *DISCIPLINE_PAYLOAD))


def current_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot of plans."""
    return current_plans_table(read_table(spark, base_dir, "plan_history"))


def current_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot of structural units with their discipline counts."""
    return current_units_table(read_table(spark, base_dir, "unit_history"))


def current_plan_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot of plan details."""
    return current_plan_details_table(read_table(spark, base_dir, "detail_history"))


def current_disciplines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot of disciplines."""
    return current_disciplines_table(read_table(spark, base_dir, "discipline_history"))


# ---------------------------------------------------------------- versions

def _versions(history: DataFrame, key: str, payload: list[str],
              carry: dict[str, Column] | None = None) -> DataFrame:
    """Distinct rows with a timestamp, numbered per key in time then payload order.

    The payload only orders versions of one time, so its place among them stands
    in for it. The narrow rows left (key, time, place and ``carry``) are written
    once; the numbering, which needs them twice, doesn't read the history again.
    """
    carry = carry or {}
    distinct = history.where(F.col("update_ts").isNotNull()).distinct()
    same_time = Window.partitionBy(key, "update_ts").orderBy(*[F.col(c).asc_nulls_last() for c in payload])
    narrow = distinct.select(key, "update_ts", F.row_number().over(same_time).alias("__place"),
                             *[value.alias(name) for name, value in carry.items()])
    checkpoint_dir(history.sparkSession)
    return version_sequence(narrow.checkpoint(), [key], oldest_first("update_ts", "__place"),
                            ["update_ts", *carry], split_by="update_ts")


def validity_intervals(history: DataFrame, key: str, payload: list[str],
                       extra: list[str] = ()) -> DataFrame:
    """Type-2 view of an append-only history: valid_from, valid_to, is_current.

    Exact repeats count once and rows without a timestamp are left out.
    valid_to is the next version's timestamp (possibly equal), NULL for the
    last version, which alone is current.
    """
    v = _versions(history, key, payload, {c: F.col(c) for c in extra})
    return v.select(key, F.col("version_no").cast("int").alias("version_no"), *extra,
                    F.col("update_ts").alias("valid_from"),
                    F.col("next_update_ts").alias("valid_to"),
                    F.col("is_last").alias("is_current"))


def plan_history_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan versions with validity intervals and a current flag."""
    return validity_intervals(read_table(spark, base_dir, "plan_history"), "id", PLAN_PAYLOAD)


def discipline_history_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discipline versions with validity intervals, status and a current flag."""
    return validity_intervals(read_table(spark, base_dir, "discipline_history"), "id",
                              DISCIPLINE_PAYLOAD, ["status"])


def unit_history_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural-unit versions with validity intervals and a current flag."""
    return validity_intervals(read_table(spark, base_dir, "unit_history"), "fak_id", UNIT_PAYLOAD)


def detail_history_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan-detail versions with their review state, validity intervals and a current flag."""
    return validity_intervals(read_table(spark, base_dir, "detail_history"), "id",
                              DETAIL_PAYLOAD, ["on_check"])


def spurious_versions(plans: DataFrame) -> DataFrame:
    """Plan versions equal to the previous version as JSON (only reformatted).

    Equality ignores key order, spacing and escapes; array order and the
    difference between a number and a string still count.
    """
    content = F.sha2(F.to_json(F.struct(*[canonical_json(c).alias(c) for c in PLAN_PAYLOAD])), 256)
    v = _versions(plans.select("id", "update_ts", *PLAN_PAYLOAD), "id", PLAN_PAYLOAD, {"content": content})
    same = F.col("content") == F.col("prev_content")
    return (v.where((F.col("version_no") > 1) & same)
             .select("id", F.col("version_no").cast("int").alias("version_no"), "update_ts",
                     F.col("prev_update_ts").alias("previous_update_ts")))


def spurious_plan_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored plan versions that only reformat the previous version's JSON."""
    return spurious_versions(read_table(spark, base_dir, "plan_history"))


def status_transitions(disciplines: DataFrame) -> DataFrame:
    """Counts of (previous status, next status) over consecutive discipline versions."""
    v = _versions(disciplines, "id", DISCIPLINE_PAYLOAD, {"status": F.col("status")})
    return (v.where(F.col("version_no") > 1)
             .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("transitions")))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How disciplines move between review statuses from version to version."""
    return status_transitions(read_table(spark, base_dir, "discipline_history"))


def version_stats(plans: DataFrame) -> DataFrame:
    """Per plan: stored rows, distinct rows, rows without timestamp, first and last time.

    Rows are grouped on every column first, which collapses exact repeats
    map-side; the per-plan figures then come from those groups.
    """
    per_row = plans.groupBy(*plans.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy("id").agg(
        F.sum("__n").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("update_ts").isNull(), F.col("__n"))), F.lit(0))
         .cast("bigint").alias("null_ts_rows"),
        F.min("update_ts").alias("first_update_ts"),
        F.max("update_ts").alias("last_update_ts"))


def plan_version_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version counts and first/last stored time per plan."""
    return version_stats(read_table(spark, base_dir, "plan_history"))
