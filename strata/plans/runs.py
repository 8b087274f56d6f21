"""The archived plan feed: what changed from one daily run to the next.

A run is everything fetched on one date. Unlike the stored histories, which only
ever gain versions, successive runs also show which plans left the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.json import PLAN_DISCIPLINE, as_bigint, canonical_json, parse_array
from strata.operators.history import latest_per_key
from strata.plans.snapshots import PLAN_PAYLOAD
from strata.plans.staging import plan_feed_rows


def run_date() -> Column:
    """The date of the run that fetched a page."""
    return F.col("fetched_at").cast("date")


def plan_versions_of_runs(pages: DataFrame) -> DataFrame:
    """Type-2 versions of every plan over the runs in ``pages``.

    A version lasts while successive runs show the plan with equal content (JSON
    compared as JSON). It ends at the next run, where the plan either looks
    different or is ``removed``; a plan that returns starts a new version. Runs
    without any record count as runs.
    """
    dates = pages.select(run_date().alias("run_date")).distinct()
    # One short row a day goes through this ordering.
    runs = dates.select("run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_run"))
    records = plan_feed_rows(pages).where(F.col("id").isNotNull()).withColumn("run_date", run_date())
    states = latest_per_key(records, ["id", "run_date"],
                            [F.col("fetched_at").desc(), F.col("page_id").asc(), F.col("position").asc()])
    content = F.sha2(F.to_json(F.struct(*[canonical_json(c).alias(c) for c in PLAN_PAYLOAD])), 256)
    states = states.withColumn("content", content).join(runs, "run_date")

    # A plan has one row a run at most.
    plan = Window.partitionBy("id").orderBy("run_date")
    goes_on = (F.lag("next_run").over(plan) == F.col("run_date")) & (F.lag("content").over(plan) == F.col("content"))
    states = (states.withColumn("starts", F.when(goes_on, 0).otherwise(1))
                    .withColumn("seen_next", F.coalesce(F.lead("run_date").over(plan) == F.col("next_run"), F.lit(False)))
                    .withColumn("version_no", F.sum("starts").over(plan).cast("int")))
    versions = states.groupBy("id", "version_no").agg(
        F.min_by(F.struct(*PLAN_PAYLOAD, "disciplines"), "run_date").alias("first"),
        F.min("run_date").alias("valid_from"),
        F.max_by(F.struct("next_run", "seen_next"), "run_date").alias("last"))
    return versions.select(
        "id", "version_no", *[f"first.{c}" for c in PLAN_PAYLOAD], "first.disciplines", "valid_from",
        F.col("last.next_run").alias("valid_to"), F.col("last.next_run").isNull().alias("is_current"),
        (F.col("last.next_run").isNotNull() & ~F.col("last.seen_next")).alias("removed"))


# ---------------------------------------------------------------- discipline statuses

def _last_listing(rows: DataFrame, status: Column, place: Column) -> DataFrame:
    return rows.groupBy("wp_id", "run_date").agg(
        F.max_by(F.struct(status.alias("status"), place.alias("place")), place).alias("last")
    ).select("wp_id", "run_date", "last.status", "last.place")


def daily_statuses(pages: DataFrame) -> DataFrame:
    """Each discipline's status on each run date, from its last listing that day.

    ``place`` tells where that listing stands in the feed's order, so results of
    parts of the feed can be merged (``merge_daily_statuses``). Disciplines that
    most plans list are reduced before the shuffle.
    """
    listed = plan_feed_rows(pages).select(
        "fetched_at", "page_id", "position",
        F.posexplode(parse_array("wp_in_academic_plan", PLAN_DISCIPLINE)).alias("element", "e"))
    rows = listed.select("*", as_bigint("e.id").alias("wp_id"), run_date().alias("run_date"))
    return _last_listing(rows.where(F.col("wp_id").isNotNull()), F.col("e.status"),
                         F.struct("fetched_at", "page_id", "position", "element"))


def merge_daily_statuses(parts: DataFrame) -> DataFrame:
    """One row for each discipline and date out of several parts' ``daily_statuses``."""
    return _last_listing(parts, F.col("status"), F.col("place"))


def status_changes(daily: DataFrame) -> DataFrame:
    """Dates on which a discipline's status differs from that on the date before it.

    Only dates that list the discipline count, and the first gives no change.
    """
    dates = Window.partitionBy("wp_id").orderBy("run_date")
    before = daily.select("wp_id", F.col("run_date").alias("change_date"),
                          F.lag("status").over(dates).alias("from_status"), F.col("status").alias("to_status"),
                          F.row_number().over(dates).alias("listing"))
    changed = ~F.col("from_status").eqNullSafe(F.col("to_status"))
    return before.where((F.col("listing") > 1) & changed).drop("listing")
