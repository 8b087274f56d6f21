"""Staging loads: landed feeds in, new or changed versions appended to history.

Landed documents arrive as text: plan pages (a ``{count, results}``
envelope), unit files (a top-level array) and one detail document per
fetch. Each is parsed once with an explicit schema. A load keeps the newest
incoming record per key and appends it when the key is new or its payload
differs from the key's latest stored version; JSON payloads are compared as
JSON (key order, spacing and escapes ignored). Deletions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import fill_sentinel
from strata.functions.json import (DETAIL_DOCUMENT, PLAN_PAGE, UNIT_DISCIPLINE, UNIT_RECORD,
                                   array_length, as_bigint, as_int, canonical_json, element_count,
                                   parse_array, parse_object)
from strata.operators.history import (detect_changes, latest_per_key, newest_first, oldest_first,
                                      version_sequence)
from strata.plans.detail import plan_discipline_rows
from strata.plans.snapshots import (DETAIL_PAYLOAD, DISCIPLINE_PAYLOAD, PLAN_PAYLOAD,
                                    UNIT_PAYLOAD, current_disciplines_table,
                                    current_plan_details_table, current_plans_table,
                                    current_units_table)
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

PLAN_COLUMNS = ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts"]
UNIT_COLUMNS = ["fak_id", "fak_title", "wp_list", "update_ts"]
DETAIL_COLUMNS = ["id", "ap_isu_id", "on_check", "laboriousness",
                  "academic_plan_in_field_of_study", "update_ts"]
DISCIPLINE_COLUMNS = ["id", "discipline_code", "title", "description", "status", "update_ts"]

# Columns compared as JSON, not as text.
JSON_TEXT = {"academic_plan_in_field_of_study": canonical_json,
             "wp_in_academic_plan": canonical_json,
             "wp_list": canonical_json}


# ---------------------------------------------------------------- landed feeds

def plan_pages_parsed(pages: DataFrame) -> DataFrame:
    """Plan pages with the envelope parsed into ``doc`` (NULL unless an object)."""
    return pages.select("page_id", "fetched_at", parse_object("body", PLAN_PAGE).alias("doc"))


def plan_feed_rows(pages: DataFrame) -> DataFrame:
    """One row per plan record of every page, with page, position and fetch time."""
    parsed = plan_pages_parsed(pages).select(
        "page_id", "fetched_at", F.posexplode("doc.results").alias("__pos", "r"))
    return parsed.select(
        "page_id", (F.col("__pos") + 1).cast("int").alias("position"), "fetched_at",
        as_bigint("r.id").alias("id"),
        F.col("r.academic_plan_in_field_of_study").alias("academic_plan_in_field_of_study"),
        F.col("r.wp_in_academic_plan").alias("wp_in_academic_plan"),
        array_length("r.wp_in_academic_plan").alias("disciplines"))


def unit_feed_rows(files: DataFrame) -> DataFrame:
    """One row per unit of every landed unit file, with its size."""
    parsed = files.select("file_name", "fetched_at",
                          F.posexplode(parse_array("body", UNIT_RECORD)).alias("__pos", "u"))
    programs = parse_array("u.work_programs", UNIT_DISCIPLINE)
    editors = F.aggregate(programs, F.lit(0),
                          lambda acc, x: acc + F.coalesce(element_count(x["editors"]), F.lit(0)))
    return parsed.select(
        "file_name", (F.col("__pos") + 1).cast("int").alias("position"), "fetched_at",
        as_bigint("u.id").alias("fak_id"),
        F.col("u.title").alias("fak_title"),
        F.col("u.work_programs").alias("wp_list"),
        array_length("u.work_programs").alias("disciplines"),
        editors.cast("int").alias("editors"))


def detail_document_fields(docs: DataFrame) -> DataFrame:
    """Fields of detail documents whose body is an object holding ``id``.

    ap_isu_id and laboriousness are read as integers (digit text accepted);
    missing scalars become -1 ('-1' for on_check); the array stays JSON
    text, NULL when missing.
    """
    parsed = docs.select("plan_id", "fetch_id", "fetched_at",
                         parse_object("body", DETAIL_DOCUMENT).alias("doc"))
    return parsed.where(F.col("doc.id").isNotNull()).select(
        F.col("plan_id").alias("id"), "fetch_id", "fetched_at",
        fill_sentinel(as_bigint("doc.ap_isu_id")).cast("bigint").alias("ap_isu_id"),
        fill_sentinel("doc.on_check", "-1").alias("on_check"),
        fill_sentinel(as_int("doc.laboriousness")).cast("int").alias("laboriousness"),
        F.col("doc.academic_plan_in_field_of_study").alias("academic_plan_in_field_of_study"))


def keyed_details(docs: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """Today's detail document of every known plan, fields read with sentinels.

    Only documents of known plans are kept (a semi join against the distinct
    plan ids, so each key is read once however many versions it has). Per
    plan the latest fetch wins; if its body is not an object holding ``id``
    the plan gives nothing.
    """
    known = docs.join(plan_ids.select(F.col("id").alias("plan_id")).distinct(),
                      "plan_id", "left_semi")
    chosen = latest_per_key(known, ["plan_id"],
                            [F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc()])
    return detail_document_fields(chosen)


def plan_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed plan feed flattened to one row per record."""
    return plan_feed_rows(read_table(spark, base_dir, "plan_pages"))


def unit_feed_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed unit files flattened to one row per unit, with sizes."""
    return unit_feed_rows(read_table(spark, base_dir, "unit_files")).drop("wp_list")


def keyed_plan_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's detail document for every known plan, with sentinel-filled fields."""
    return keyed_details(read_table(spark, base_dir, "detail_docs"),
                         read_table(spark, base_dir, "plan_history", ["id"]))


# ---------------------------------------------------------------- loads

def incoming_plans(pages: DataFrame) -> DataFrame:
    """The newest landed record of each plan."""
    records = plan_feed_rows(pages).where(F.col("id").isNotNull())
    newest = latest_per_key(records, ["id"], [F.col("fetched_at").desc_nulls_last(),
                                              F.col("page_id").asc(), F.col("position").asc()])
    return newest.select("id", *PLAN_PAYLOAD, F.col("fetched_at").alias("update_ts"))


def incoming_units(files: DataFrame) -> DataFrame:
    """The newest landed record of each unit."""
    records = unit_feed_rows(files).where(F.col("fak_id").isNotNull())
    newest = latest_per_key(records, ["fak_id"], [F.col("fetched_at").desc_nulls_last(),
                                                  F.col("file_name").asc(), F.col("position").asc()])
    return newest.select("fak_id", *UNIT_PAYLOAD, F.col("fetched_at").alias("update_ts"))


def incoming_details(docs: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """The newest landed detail record of each known plan."""
    return keyed_details(docs, plan_ids).select("id", *DETAIL_PAYLOAD, F.col("fetched_at").alias("update_ts"))


def plan_changes(pages: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan records to append: new ids, or payload different from the stored latest."""
    return detect_changes(incoming_plans(pages), current_plans_table(plans.select(*PLAN_COLUMNS)),
                          ["id"], PLAN_PAYLOAD, JSON_TEXT)


def unit_changes(files: DataFrame, units: DataFrame) -> DataFrame:
    """Units to append: new ids, or title or discipline list different from the stored latest."""
    stored = current_units_table(units.select(*UNIT_COLUMNS)).drop("disciplines")
    return detect_changes(incoming_units(files), stored, ["fak_id"], UNIT_PAYLOAD, JSON_TEXT)


def plan_detail_changes(docs: DataFrame, plans: DataFrame, details: DataFrame) -> DataFrame:
    """Detail records of known plans that are new or differ from the stored latest."""
    stored = current_plan_details_table(details.select(*DETAIL_COLUMNS))
    return detect_changes(incoming_details(docs, plans.select("id")), stored, ["id"], DETAIL_PAYLOAD, JSON_TEXT)


def discipline_rows(plans: DataFrame) -> DataFrame:
    """Disciplines as the stored plan versions list them, one row per listing.

    Code and status are cut to 20 characters; ids that are not integers
    are dropped; the plan row's update_ts dates the version.
    """
    return plan_discipline_rows(plans).select(
        as_bigint("e.id").alias("id"),
        F.substring("e.discipline_code", 1, 20).alias("discipline_code"),
        F.col("e.title").alias("title"),
        F.col("e.description").alias("description"),
        F.substring("e.status", 1, 20).alias("status"),
        "update_ts").where(F.col("id").isNotNull())


def discipline_candidates(plans: DataFrame) -> DataFrame:
    """Discipline versions derived from plan versions, newest per id."""
    return newest_disciplines(discipline_rows(plans))


def discipline_changes(plans: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Derived discipline versions that are new or differ from the stored latest.

    A version that the history already holds, with the same time and content, is
    left out even when a newer one is stored, so a second run appends nothing.
    """
    return changes_of_disciplines(discipline_candidates(plans), disciplines)


def changes_of_disciplines(newest: DataFrame, disciplines: DataFrame) -> DataFrame:
    """``discipline_changes``, given each discipline's ``newest`` derived version."""
    history = disciplines.select(*DISCIPLINE_COLUMNS)
    changed = detect_changes(newest, current_disciplines_table(history), ["id"], DISCIPLINE_PAYLOAD)
    # Only rows of the few changed disciplines are compared in full.
    held = history.join(changed.select("id").distinct(), "id", "left_semi").select(
        *[F.col(c).alias(f"held_{c}") for c in DISCIPLINE_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in DISCIPLINE_COLUMNS]
    return changed.join(held, same, "left_anti")


def newest_disciplines(rows: DataFrame) -> DataFrame:
    """The newest version of each discipline, as ``discipline_candidates`` picks it."""
    return latest_per_key(rows, ["id"], newest_first("update_ts", *DISCIPLINE_PAYLOAD))


def newest_disciplines_tonight(new_plans: DataFrame, stored: DataFrame) -> DataFrame:
    """The newest versions of the disciplines that ``new_plans`` lists.

    ``stored`` holds newest versions from earlier plan versions, which needn't be
    read again: the newest of both is the newest of all.
    """
    listed = newest_disciplines(discipline_rows(new_plans))
    return newest_disciplines(listed.unionByName(stored.select(*DISCIPLINE_COLUMNS).join(
        listed.select("id"), "id", "left_semi")))


def discipline_versions_backfilled(plans: DataFrame) -> DataFrame:
    """Every discipline's changes over all stored plan versions.

    Plans may list different copies of a discipline at one time; the smallest
    counts. A version is kept when it is the discipline's first or differs from
    the one just before it, so going back to an earlier state is a change too.
    Versions without a time are left out. A discipline that most plans list is
    reduced before the shuffle and then spread over tasks by time.
    """
    rows = discipline_rows(plans).where(F.col("update_ts").isNotNull())
    one_each = latest_per_key(rows, ["id", "update_ts"],
                              [F.col(c).asc_nulls_last() for c in DISCIPLINE_PAYLOAD])
    checkpoint_dir(plans.sparkSession)
    content = F.sha2(F.to_json(F.struct(*DISCIPLINE_PAYLOAD)), 256)
    versions = version_sequence(one_each.withColumn("content", content).checkpoint(), ["id"],
                                oldest_first("update_ts"), ["content"], split_by="update_ts")
    return (versions.where((F.col("version_no") == 1) | (F.col("content") != F.col("prev_content")))
                    .select(*DISCIPLINE_COLUMNS))


def load_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan records from today's feed to append to the plan history."""
    return plan_changes(read_table(spark, base_dir, "plan_pages"),
                        read_table(spark, base_dir, "plan_history"))


def load_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units from today's unit files to append to the unit history."""
    return unit_changes(read_table(spark, base_dir, "unit_files"),
                        read_table(spark, base_dir, "unit_history"))


def load_plan_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail records of known plans to append to the plan-detail history."""
    return plan_detail_changes(read_table(spark, base_dir, "detail_docs"),
                               read_table(spark, base_dir, "plan_history", ["id"]),
                               read_table(spark, base_dir, "detail_history"))


def load_disciplines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discipline versions derived from stored plans to append to the discipline history."""
    return discipline_changes(
        read_table(spark, base_dir, "plan_history", ["id", "wp_in_academic_plan", "update_ts"]),
        read_table(spark, base_dir, "discipline_history"))
