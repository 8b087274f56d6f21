"""Nightly jobs: staging loads, the detail-layer rebuild and the mart refresh.

Each job writes to a warehouse folder through ``strata.sources.sinks`` and
is safe to rerun: a run id names every batch or version it writes, so a job
stopped at any point and started again with the same id ends exactly as one
uninterrupted run. Each job returns a small DataFrame read back from what it
wrote (one row per table).

The ``*_run``/``*_rebuild``/``*_refresh`` functions taking (spark, base_dir)
run a job into a fresh warehouse under the session's checkpoint folder,
seeded from the staged tables in ``base_dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_filled
from strata.functions.json import as_bigint
from strata.operators.distinct import distinct_bitmaps, distinct_counts, merge_bitmaps
from strata.operators.metrics import conditional_share
from strata.plans import detail, digests, reports, runs, staging
from strata.session import checkpoint_dir
from strata.sources.sinks import (append_batch, current_version, merge_batches, read_batches, read_current,
                                  read_history, replace_table, version_of)
from strata.sources.tables import read_table, table_path

def _counts(spark: SparkSession, folders: dict[str, str], column: str) -> DataFrame:
    frames = [spark.read.parquet(folder).agg(F.count(F.lit(1)).cast("bigint").alias(column))
                   .select(F.lit(name).alias("table_name"), column)
              for name, folder in folders.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- staging

def run_staging(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """Run the four loads in order and report how many rows each appended.

    Units and plans load first; plan details and disciplines then read the
    plan history including the batch just appended. History tables are the
    staged files in ``source_dir`` plus committed batches in
    ``warehouse_dir``; every table is appended at most once per run id. After the
    first run, incoming records are compared with stored digests.
    """
    wh = warehouse_dir.rstrip("/")

    def history(name: str) -> DataFrame:
        return read_history(spark, [table_path(source_dir, name)], f"{wh}/{name}")

    def append_changed(incoming: DataFrame, name: str) -> str:
        stored = read_history(spark, [table_path(source_dir, name)], f"{wh}/{name}", before=run_id)
        return digests.append_changed(incoming, stored, f"{wh}/{name}", run_id)

    written = {
        "unit_history": append_changed(staging.incoming_units(read_table(spark, source_dir, "unit_files")), "unit_history"),
        "plan_history": append_changed(staging.incoming_plans(read_table(spark, source_dir, "plan_pages")), "plan_history"),
    }
    plans = history("plan_history")
    new_plans = spark.read.parquet(written["plan_history"])
    known = digests.stored_digests(spark, f"{wh}/plan_history").select(F.col("key").alias("id"))
    written["detail_history"] = append_changed(
        staging.incoming_details(read_table(spark, source_dir, "detail_docs"), known), "detail_history")
    newest = newest_discipline_versions(plans, new_plans, f"{wh}/newest_disciplines", run_id)
    written["discipline_history"] = append_batch(
        staging.changes_of_disciplines(newest, history("discipline_history")),
        f"{wh}/discipline_history", run_id)
    report = _counts(spark, written, "appended_rows")
    for name in written:
        merge_batches(spark, f"{wh}/{name}")
    return report


def newest_discipline_versions(plans: DataFrame, new_plans: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """The newest derived version of every discipline that this run's plan versions list.

    ``table_dir`` keeps the newest versions of all disciplines from run to run, so
    only ``new_plans``, the versions appended in this run, are parsed. The first run
    derives them from ``plans``, all stored versions, and returns every discipline.
    """
    spark = plans.sparkSession
    stored = read_batches(spark, table_dir, before=run_id)
    newest = (staging.discipline_candidates(plans) if stored is None
              else staging.newest_disciplines_tonight(new_plans, stored))
    written = spark.read.parquet(append_batch(newest, table_dir, run_id))
    merge_batches(spark, table_dir, combine=staging.newest_disciplines)
    return written


# ---------------------------------------------------------------- detail layer

DETAIL_TARGETS = ["editors", "states", "plans", "disciplines", "discipline_editors",
                  "discipline_plans"]


def rebuild_detail(spark: SparkSession, plans: DataFrame, units: DataFrame, details: DataFrame,
                   seed_registry: DataFrame, warehouse_dir: str, run_id: str) -> DataFrame:
    """Rebuild every detail table from the given staged histories and report their sizes.

    Each target is written as a new version and becomes visible only when
    complete. The editor dimension is upserted into its current version
    (``seed_registry`` on the first run), never emptied. The discipline
    table is built from the committed states version, so states always
    finish first.
    """
    wh = warehouse_dir.rstrip("/")
    target = {name: f"{wh}/{name}" for name in DETAIL_TARGETS}
    current_editors = current_version(spark, target["editors"])
    if current_editors and version_of(current_editors) != run_id:
        registry = spark.read.parquet(current_editors)
    else:
        registry = seed_registry
    # The plans' disciplines are parsed once, for the states and the discipline table.
    checkpoint_dir(spark)
    versions = detail.plan_side(plans).distinct().checkpoint()
    codes = versions.select(F.col("status").alias("cop_state")).distinct()
    written = {
        "editors": replace_table(detail.editors_table(units, registry), target["editors"], run_id),
        "states": replace_table(detail.number_states(codes), target["states"], run_id),
    }
    states = spark.read.parquet(written["states"])
    written["plans"] = replace_table(detail.plans_table(details), target["plans"], run_id)
    written["disciplines"] = replace_table(
        detail.with_units_and_states(versions, detail.unit_side(units), states).select(*detail.DISCIPLINE_COLUMNS),
        target["disciplines"], run_id)
    written["discipline_editors"] = replace_table(
        detail.discipline_editors_table(units), target["discipline_editors"], run_id)
    written["discipline_plans"] = replace_table(
        detail.discipline_plans_zipped(plans), target["discipline_plans"], run_id)
    return _counts(spark, written, "row_count")


def run_detail_rebuild(spark: SparkSession, staging_dir: str, warehouse_dir: str,
                       run_id: str) -> DataFrame:
    """Rebuild the detail tables from the staged tables in ``staging_dir``."""
    return rebuild_detail(spark, read_table(spark, staging_dir, "plan_history"),
                          read_table(spark, staging_dir, "unit_history"),
                          read_table(spark, staging_dir, "detail_history"),
                          read_table(spark, staging_dir, "editor_registry"),
                          warehouse_dir, run_id)


def run_nightly(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """The whole nightly chain for one run id: loads, detail rebuild, marts.

    The staged histories are the files in ``source_dir`` plus the batches
    the loads append under ``warehouse_dir``/staging; they are read in
    place, never copied. Marts are computed from the rebuilt detail tables.
    Returns the three reports one after another, with a ``step`` column.
    """
    wh = warehouse_dir.rstrip("/")
    loads = run_staging(spark, source_dir, f"{wh}/staging", run_id)

    def history(name: str) -> DataFrame:
        return read_history(spark, [table_path(source_dir, name)], f"{wh}/staging/{name}")

    rebuilt = rebuild_detail(spark, history("plan_history"), history("unit_history"),
                             history("detail_history"),
                             read_table(spark, source_dir, "editor_registry"),
                             f"{wh}/detail", run_id)
    marts = run_mart_refresh(spark, source_dir, f"{wh}/marts", run_id, detail_dir=f"{wh}/detail")
    return (loads.select(F.lit("staging").alias("step"), "table_name",
                         F.col("appended_rows").alias("rows"))
            .unionByName(rebuilt.select(F.lit("detail").alias("step"), "table_name",
                                        F.col("row_count").alias("rows")))
            .unionByName(marts.select(F.lit("marts").alias("step"), "table_name",
                                      F.col("row_count").alias("rows"))))


# ---------------------------------------------------------------- marts

MARTS = {
    "verified_share": reports.verified_plan_share,
    "invalid_workload": reports.invalid_plan_count,
    "approved_trend_day": reports.approved_share_trend_day,
    "annotation_trend_day": reports.annotation_share_trend_day,
}


def marts_from_detail(spark: SparkSession, detail_dir: str) -> dict[str, DataFrame]:
    """The four marts computed from committed detail tables, without parsing JSON."""
    dd = detail_dir.rstrip("/")
    plans = read_current(spark, f"{dd}/plans")
    disciplines = read_current(spark, f"{dd}/disciplines")
    states = read_current(spark, f"{dd}/states")
    return {
        "verified_share": reports.verified_share(plans),
        "invalid_workload": reports.invalid_workload(plans).select(
            "invalid_count", "total_count", "ratio"),
        "approved_trend_day": reports.approved_share_trend(
            reports.kept_disciplines(disciplines, states), "day"),
        "annotation_trend_day": reports.annotation_share_trend(
            reports.kept_disciplines(disciplines), "day"),
    }


def marts_from_staging(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four marts computed from the staged tables.

    Each trend mart reduces the plan history to one kept row per discipline
    before anything is joined.
    """
    plans = read_table(spark, base_dir, "plan_history", ["id", "wp_in_academic_plan", "update_ts"])
    units = read_table(spark, base_dir, "unit_history", ["fak_id", "wp_list", "update_ts"])
    plan_rows = detail.plans_table(read_table(spark, base_dir, "detail_history"))
    return {
        "verified_share": reports.verified_share(plan_rows),
        "invalid_workload": reports.invalid_workload(plan_rows).select(
            "invalid_count", "total_count", "ratio"),
        "approved_trend_day": reports.approved_share_trend(
            reports.kept_from_history(plans, units, with_status=True), "day"),
        "annotation_trend_day": reports.annotation_share_trend(
            reports.kept_from_history(plans, units), "day"),
    }


def run_mart_refresh(spark: SparkSession, base_dir: str, warehouse_dir: str,
                     run_id: str, detail_dir: str | None = None) -> DataFrame:
    """Write the four dashboard metrics as new mart versions and report their sizes.

    With ``detail_dir`` (a folder written by ``run_detail_rebuild``) the marts
    are computed from the rebuilt detail tables, which skips re-parsing the
    staged JSON; otherwise from the staged tables in ``base_dir``.
    """
    wh = warehouse_dir.rstrip("/")
    if detail_dir is not None:
        frames = marts_from_detail(spark, detail_dir)
    else:
        frames = marts_from_staging(spark, base_dir)
    written = {name: replace_table(df, f"{wh}/{name}", run_id) for name, df in frames.items()}
    return _counts(spark, written, "row_count")


# ---------------------------------------------------------------- metrics moved by a night

def dashboard_metrics(plans: DataFrame, approved: DataFrame, annotated: DataFrame, when: str) -> DataFrame:
    """One row per dashboard metric: rows counted and the share that matches.

    ``plans`` holds plan rows, ``approved`` and ``annotated`` the kept disciplines
    of the two trends; ``when`` ends the names of both figures.
    """
    of_year = plans.where(F.col("year") == reports.REPORT_YEAR)
    rows = {
        "verified_plans": (of_year, F.col("on_check") == F.lit(reports.VERIFIED)),
        "invalid_workload": (of_year, ~reports.valid_workload()),
        "approved_disciplines": (approved, F.col("cop_state") == F.lit(reports.APPROVED)),
        "filled_annotations": (annotated, is_filled("wp_description")),
    }
    total, share = f"total_{when}", f"share_{when}"
    frames = [conditional_share(df, matches, names=("matching", total, share))
              .select(F.lit(metric).alias("metric"), total, share)
              for metric, (df, matches) in rows.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """The whole nightly chain, and how far it moved each dashboard metric.

    The state before the run is the histories without its own batches, so a
    restarted run reports the same as an uninterrupted one.
    """
    wh = warehouse_dir.rstrip("/")
    run_nightly(spark, source_dir, wh, run_id)

    def before(name: str) -> DataFrame:
        return read_history(spark, [table_path(source_dir, name)], f"{wh}/staging/{name}", before=run_id)

    plans, units = before("plan_history"), before("unit_history")
    old = dashboard_metrics(detail.plans_table(before("detail_history")),
                            reports.kept_from_history(plans, units, with_status=True),
                            reports.kept_from_history(plans, units), "before")
    disciplines = read_current(spark, f"{wh}/detail/disciplines")
    new = dashboard_metrics(read_current(spark, f"{wh}/detail/plans"),
                            reports.kept_disciplines(disciplines, read_current(spark, f"{wh}/detail/states")),
                            reports.kept_disciplines(disciplines), "after")
    return old.join(new, "metric")


# ---------------------------------------------------------------- distinct counts

def run_distinct_disciplines(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """(unit_id, disciplines): how many different disciplines each unit has ever listed.

    The ids are kept as bitmaps from run to run; a run reads only the unit versions
    that it appends, the first one the whole history too.
    """
    wh = warehouse_dir.rstrip("/")
    table = f"{wh}/unit_discipline_ids"
    units = read_history(spark, [table_path(source_dir, "unit_history")], f"{wh}/unit_history", before=run_id)
    new = spark.read.parquet(append_batch(
        staging.unit_changes(read_table(spark, source_dir, "unit_files"), units), f"{wh}/unit_history", run_id))
    if read_batches(spark, table, before=run_id) is None:
        new = new.unionByName(units.select(*new.columns))
    listed = detail.unit_discipline_rows(new).select(F.col("fak_id").alias("unit_id"), as_bigint("e.id").alias("wp_id"))
    append_batch(distinct_bitmaps(listed, ["unit_id"], "wp_id"), table, run_id)
    merge_batches(spark, table, combine=merge_bitmaps)
    return distinct_counts(read_batches(spark, table), "disciplines")


# ---------------------------------------------------------------- histories rebuilt whole

def rebuild_table(df: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Write ``df`` as the table's new contents and read them back."""
    return df.sparkSession.read.parquet(replace_table(df, table_dir, run_id))


# ---------------------------------------------------------------- runners

def fresh_warehouse(spark: SparkSession) -> str:
    """A new folder for the tables of one run."""
    return f"{checkpoint_dir(spark)}/strata-warehouse-{uuid.uuid4().hex}"


def staging_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly staging run over the landed feeds in ``base_dir``."""
    return run_staging(spark, base_dir, fresh_warehouse(spark), "run-000001")


def detail_nightly_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly detail-layer rebuild from the staged tables in ``base_dir``."""
    return run_detail_rebuild(spark, base_dir, fresh_warehouse(spark), "run-000001")


def distinct_disciplines_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many different disciplines each unit has ever listed, tonight's lists included."""
    return run_distinct_disciplines(spark, base_dir, fresh_warehouse(spark), "run-000001")


def mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard mart refresh from the staged tables in ``base_dir``."""
    return run_mart_refresh(spark, base_dir, fresh_warehouse(spark), "run-000001")


def warehouse_nightly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly chain over the landed feeds, and the dashboard metrics before and after."""
    return run_warehouse(spark, base_dir, fresh_warehouse(spark), "run-000001")


def backfill_discipline_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every discipline's change history rebuilt from all stored plan versions."""
    plans = read_table(spark, base_dir, "plan_history", ["id", "wp_in_academic_plan", "update_ts"])
    return rebuild_table(staging.discipline_versions_backfilled(plans),
                         f"{fresh_warehouse(spark)}/discipline_changes", "run-000001")


def replay_plan_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan versions rebuilt from the archived feed runs, with removals and returns."""
    return rebuild_table(runs.plan_versions_of_runs(read_table(spark, base_dir, "plan_page_runs")),
                         f"{fresh_warehouse(spark)}/plan_versions", "run-000001")
