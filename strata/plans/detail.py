"""Detail layer: dimensions, versioned entities and bridges built from staging.

Every build reads all stored versions, not only the current ones, so a
rebuild always reflects the whole history. The DataFrame functions take and
return DataFrames; the functions named after the tables they build take a
session and the folder holding the staged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import decode_codes
from strata.functions.json import (DETAIL_FIELD, PLAN_DISCIPLINE, PLAN_FIELD,
                                   UNIT_DISCIPLINE, as_bigint, as_int, element_count,
                                   parse_array)
from strata.operators.history import (assign_surrogate_keys, latest_per_key, newest_first,
                                     upsert)
from strata.operators.nested import explode_json_array, explode_nested, explode_zipped
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

# Labels of the review statuses: approved, archived, under review, being
# revised; every other code (and NULL) is "in progress".
STATE_LABELS = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
}
OTHER_STATE_LABEL = "в работе"
BROADCAST_STATES = 10_000

EDITOR_ATTRIBUTES = ["username", "first_name", "last_name", "email", "isu_number"]


# ---------------------------------------------------------------- flattening

def plan_discipline_rows(plans: DataFrame) -> DataFrame:
    """One row per discipline element of every stored plan version.

    Columns: plan_id, update_ts and the element struct ``e`` (all text).
    """
    return explode_json_array(
        plans.select(F.col("id").alias("plan_id"), "update_ts", "wp_in_academic_plan"),
        "wp_in_academic_plan", PLAN_DISCIPLINE, "e").drop("wp_in_academic_plan")


def unit_discipline_rows(units: DataFrame) -> DataFrame:
    """One row per discipline element of every stored unit version (struct ``e``)."""
    return explode_json_array(units.select("fak_id", "update_ts", "wp_list"),
                              "wp_list", UNIT_DISCIPLINE, "e").drop("wp_list")


def unit_editor_rows(units: DataFrame) -> DataFrame:
    """One row per editor element of every discipline of every unit version.

    Editors without an integer id are dropped; attributes are text, NULL
    when missing.
    """
    rows = explode_nested(unit_discipline_rows(units), "e", "editors", "ed")
    return (rows.select(as_bigint("ed.id").alias("id"),
                        *[F.col(f"ed.{a}").alias(a) for a in EDITOR_ATTRIBUTES],
                        "fak_id", "update_ts")
                .where(F.col("id").isNotNull()))


# ---------------------------------------------------------------- builds

def number_states(codes: DataFrame) -> DataFrame:
    """Status dimension from distinct codes (column ``cop_state``).

    Ids run 1, 2, ... in code order (binary, i.e. code point order) with
    NULL last; labels come from the fixed list. Only distinct codes reach
    the numbering step, which is a single ordered pass over them.
    """
    numbered = assign_surrogate_keys(codes, [F.col("cop_state").asc_nulls_last()])
    return numbered.select(F.col("id").cast("int").alias("id"), "cop_state",
                           decode_codes("cop_state", STATE_LABELS, OTHER_STATE_LABEL)
                           .alias("state_name"))


def states_table(plans: DataFrame) -> DataFrame:
    """Status dimension: one row per status code seen in any plan version.

    Codes are raw text (no trimming or case change), NULL included.
    """
    codes = plan_discipline_rows(plans).select(F.col("e.status").alias("cop_state")).distinct()
    return number_states(codes)


def plan_side(plans: DataFrame) -> DataFrame:
    """Discipline versions as the plans hold them; repeats stay."""
    return plan_discipline_rows(plans).select(
        as_bigint("e.id").alias("wp_id"),
        F.col("e.discipline_code").alias("discipline_code"),
        F.col("e.description").alias("wp_description"),
        F.col("e.status").alias("status"),
        "update_ts")


def unit_side(units: DataFrame) -> DataFrame:
    """Distinct (unit_id, wp_title, unit_code) listings of the units."""
    return (unit_discipline_rows(units)
            .select(F.col("fak_id").alias("unit_id"),
                    F.col("e.title").alias("wp_title"),
                    F.col("e.discipline_code").alias("unit_code"))
            .where(F.col("unit_code").isNotNull())
            .distinct())


def discipline_versions(plans: DataFrame, units: DataFrame,
                        states: DataFrame | None = None) -> DataFrame:
    """Distinct discipline versions with unit, unit-side title, status id and code.

    Discipline versions from the plans are matched to unit listings on the
    exact discipline code (a NULL code matches nothing), so a code listed by
    two units fans out into two rows; unmatched versions keep a NULL title
    and unit. Both sides are made distinct before the joins, so the result
    is. Without ``states`` the status dimension is numbered from these same
    distinct versions, which are written once for that, so the plan history is
    scanned and parsed once. ``status`` (the raw code) is kept: it is NULL
    exactly when ``wp_status`` is.
    """
    left = plan_side(plans).distinct()
    if states is None:
        checkpoint_dir(plans.sparkSession)
        left = left.checkpoint()
        states = number_states(left.select(F.col("status").alias("cop_state")).distinct()).checkpoint()
    return with_units_and_states(left, unit_side(units), states)


def with_units_and_states(left: DataFrame, right: DataFrame, states: DataFrame) -> DataFrame:
    """Discipline versions ``left`` matched to unit listings ``right`` and status ids.

    There are few statuses, and a shuffle by them would use few tasks, so they
    are broadcast once counted; only a list beyond ``BROADCAST_STATES`` is not.
    """
    status_ids = states.select(F.col("id").alias("wp_status"), F.col("cop_state"))
    if states.limit(BROADCAST_STATES + 1).count() <= BROADCAST_STATES:
        status_ids = F.broadcast(status_ids)
    joined = (left.join(right, F.col("discipline_code") == F.col("unit_code"), "left")
                  .join(status_ids, F.col("status") == F.col("cop_state"), "left"))
    return joined.select("wp_id", "discipline_code", "wp_title", "wp_status", "unit_id",
                         "wp_description", "update_ts", "status")


DISCIPLINE_COLUMNS = ["wp_id", "discipline_code", "wp_title", "wp_status", "unit_id",
                      "wp_description", "update_ts"]


def disciplines_table(plans: DataFrame, units: DataFrame,
                      states: DataFrame | None = None) -> DataFrame:
    """The discipline table: every distinct discipline version, enriched.

    See ``discipline_versions``; the raw status code is dropped.
    """
    return discipline_versions(plans, units, states).select(*DISCIPLINE_COLUMNS)


def plans_table(details: DataFrame, with_programme: bool = False) -> DataFrame:
    """One row per field of study of every stored plan-detail version (a bag).

    A NULL, '-1', unparsable or non-array value gives no rows. The year is
    read as an integer (digit text accepted) and the qualification is cut to
    20 characters. With ``with_programme`` the field-of-study number (the
    programme code, NULL when the element has none) is added as ``programme``.
    """
    rows = explode_json_array(details, "academic_plan_in_field_of_study", DETAIL_FIELD, "f")
    cols = [F.col("ap_isu_id").cast("bigint").alias("app_isu_id"),
            "on_check",
            F.col("laboriousness").cast("int").alias("laboriousness"),
            as_int("f.year").alias("year"),
            F.substring("f.qualification", 1, 20).alias("qualification"),
            "update_ts"]
    if with_programme:
        cols.append(F.get_json_object("f.field_of_study", "$.number").alias("programme"))
    return rows.select(*cols)


def discipline_editors_table(units: DataFrame) -> DataFrame:
    """Distinct (discipline, editor) pairs over every stored unit version."""
    rows = unit_discipline_rows(units).select(
        as_bigint("e.id").alias("wp_id"), F.explode(F.col("e.editors")).alias("ed"))
    return (rows.select("wp_id", as_bigint("ed.id").alias("editor_id"))
                .where(F.col("wp_id").isNotNull() & F.col("editor_id").isNotNull())
                .distinct())


def editors_table(units: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert the editors found in unit versions into the editor registry.

    Per id the row from the newest unit version wins (ties: smallest
    attributes, NULLs last); found ids take all five found values, NULLs
    included, and registry rows of other ids are kept unchanged. Nothing is
    ever deleted.
    """
    found = latest_per_key(unit_editor_rows(units), ["id"],
                           newest_first("update_ts", *EDITOR_ATTRIBUTES))
    return upsert(registry.select("id", *EDITOR_ATTRIBUTES),
                  found.select("id", *EDITOR_ATTRIBUTES), ["id"])


def _plan_arrays(plans: DataFrame) -> DataFrame:
    return plans.select(
        F.col("id").alias("plan_id"),
        parse_array("wp_in_academic_plan", PLAN_DISCIPLINE).alias("wps"),
        parse_array("academic_plan_in_field_of_study", PLAN_FIELD).alias("fields"))


def _zipped_disciplines(arrays: DataFrame) -> DataFrame:
    """(plan_id, wp_id) for every discipline paired with a field of study by position."""
    return (explode_zipped(arrays, F.col("wps"), F.col("fields"), "z")
            .select("plan_id", as_bigint("z.l.id").alias("wp_id"),
                    as_bigint("z.r.ap_isu_id").alias("pair_up"))
            .where(F.col("wp_id").isNotNull() & F.col("pair_up").isNotNull())
            .select("plan_id", "wp_id"))


def _plan_fields(arrays: DataFrame) -> DataFrame:
    """(plan_id, up_id) for every field of study of every plan version."""
    return (arrays.select("plan_id", F.explode("fields").alias("f"))
            .select("plan_id", as_bigint("f.ap_isu_id").alias("up_id")))


def disciplines_of_fields_zipped(plans: DataFrame, fields: DataFrame) -> DataFrame:
    """Distinct wp_id linked to any up_id of ``fields`` by ``discipline_plans_zipped``.

    That bridge links a plan's paired disciplines to all its fields of study, so
    it is enough to know which plans have one of the fields.
    """
    arrays = _plan_arrays(plans)
    chosen = _plan_fields(arrays).join(fields, "up_id", "left_semi").select("plan_id").distinct()
    return _zipped_disciplines(arrays).join(chosen, "plan_id", "left_semi").select("wp_id").distinct()


def disciplines_of_fields_all_pairs(plans: DataFrame, fields: DataFrame) -> DataFrame:
    """Distinct wp_id listed in a plan version that has any up_id of ``fields``."""
    return (_version_ids(plans).select("wp_ids", F.explode("up_ids").alias("up_id"))
            .join(fields, "up_id", "left_semi").select("wp_ids").distinct()
            .select(F.explode("wp_ids").alias("wp_id")).distinct())


def discipline_plans_zipped(plans: DataFrame) -> DataFrame:
    """Discipline-to-plan links made by array position, as the source links them.

    In each stored plan version the k-th discipline is paired with the k-th
    field of study; pairs where either id is missing are dropped, so a plan
    with k fields of study links only its first k disciplines. Each kept
    discipline is then linked to every field of study of every version of
    the same plan, and ``links`` counts how often each pair arises.

    That re-expansion is a product over a plan's versions, which would be
    quadratic for a plan with many versions. It is computed from counts
    instead: per plan, how often each discipline was kept and how often each
    field id occurs; a pair's links are the sum over plans of the products.
    Both count tables are pre-aggregated before the join on the plan id.
    """
    arrays = _plan_arrays(plans)
    kept = (_zipped_disciplines(arrays)
            .groupBy("plan_id", "wp_id").agg(F.count(F.lit(1)).alias("__kept")))
    fields = (_plan_fields(arrays)
              .groupBy("plan_id", "up_id").agg(F.count(F.lit(1)).alias("__fields")))
    return (kept.join(fields, "plan_id")
                .groupBy("wp_id", "up_id")
                .agg(F.sum(F.col("__kept") * F.col("__fields")).cast("bigint").alias("links")))


def _version_ids(plans: DataFrame) -> DataFrame:
    """Distinct (wp_ids, up_ids) of the plan versions that have both."""
    return _plan_arrays(plans).select(
        F.array_distinct(F.filter(F.transform("wps", lambda x: as_bigint(x["id"])),
                                  lambda v: v.isNotNull())).alias("wp_ids"),
        F.array_distinct(F.filter(F.transform("fields", lambda x: as_bigint(x["ap_isu_id"])),
                                  lambda v: v.isNotNull())).alias("up_ids"),
    ).where((element_count("wp_ids") > 0) & (element_count("up_ids") > 0)).distinct()


def discipline_plans_all_pairs(plans: DataFrame) -> DataFrame:
    """Distinct (discipline, field of study) pairs listed together in a plan version.

    Each version's id lists are reduced to distinct non-NULL values and equal
    versions are merged before expanding, so the expansion is done once per
    distinct version content.
    """
    return (_version_ids(plans).select(F.explode("wp_ids").alias("wp_id"), "up_ids")
               .select("wp_id", F.explode("up_ids").alias("up_id"))
               .distinct())


# ---------------------------------------------------------------- runners

def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "plan_history",
                      ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts"])


def _units(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "unit_history", ["fak_id", "wp_list", "update_ts"])


def build_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status dimension rebuilt from every status code in stored plan versions."""
    return states_table(read_table(spark, base_dir, "plan_history",
                                   ["id", "wp_in_academic_plan", "update_ts"]))


def build_disciplines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discipline table: every distinct discipline version with unit, title and status id."""
    plans = read_table(spark, base_dir, "plan_history", ["id", "wp_in_academic_plan", "update_ts"])
    return disciplines_table(plans, _units(spark, base_dir))


def build_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan table: one row per field of study of every stored plan-detail version."""
    return plans_table(read_table(spark, base_dir, "detail_history"))


def build_discipline_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discipline-to-editor bridge over every stored unit version."""
    return discipline_editors_table(_units(spark, base_dir))


def build_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Editor dimension after upserting the editors found in unit versions."""
    return editors_table(_units(spark, base_dir), read_table(spark, base_dir, "editor_registry"))


def build_discipline_plans_zipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discipline-to-plan bridge linked by array position, with link counts."""
    return discipline_plans_zipped(_plans(spark, base_dir))


def build_discipline_plans_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected discipline-to-plan bridge: every discipline with every field of study."""
    return discipline_plans_all_pairs(_plans(spark, base_dir))
