"""The daily discipline trends kept current while plan versions stream in.

A trend counts each discipline once, in the bucket of its last update. Each micro-batch
turns its plan versions into discipline rows (matched to the fixed unit listings),
and where a discipline's kept row moves, its old bucket loses one and its new bucket gains
one. The trend is the sum of these changes per bucket; disciplines that a batch doesn't
list are never shuffled or counted again. The kept row is the newest of all batches' rows,
and that choice is associative, so arrival order does not matter.

Both the kept rows and the changes are batches named by the batch id, and old ones are
merged. A replayed batch finds them committed and writes nothing twice, so a restart from
the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_filled, time_bucket_label
from strata.functions.json import as_bigint
from strata.operators.history import latest_per_key, newest_first
from strata.operators.metrics import accumulated_share
from strata.plans import detail
from strata.plans.reports import ANNOTATION_TREND_COLUMNS, APPROVED, APPROVED_TREND_COLUMNS
from strata.session import checkpoint_dir
from strata.sources.sinks import append_batch, committed_attempt, merge_batches, read_batches, replace_table
from strata.sources.tables import read_table
from strata.streaming.changes import read_stream

KEPT_COLUMNS = ["wp_id", "discipline_code", "wp_title", "status", "unit_id", "wp_description",
                "update_ts"]
CHANGES_SCHEMA = "label string, disciplines bigint, matching bigint"


@dataclass(frozen=True)
class Trend:
    """Which discipline versions a trend counts, which of them match, and its columns."""

    counts: Column
    matches: Column
    columns: tuple[str, str, str, str]


def annotation_trend() -> Trend:
    return Trend(F.lit(True), is_filled("wp_description"), ANNOTATION_TREND_COLUMNS)


def approved_trend() -> Trend:
    return Trend(F.col("status").isNotNull(), F.col("status") == APPROVED, APPROVED_TREND_COLUMNS)


def discipline_rows(plans: DataFrame, unit_side: DataFrame) -> DataFrame:
    """Distinct discipline versions of some plan versions, matched to unit listings.

    The status code stands in for the status id: ids number the codes in
    code order, so ordering by either gives the same kept row.
    """
    left = (detail.plan_discipline_rows(plans)
            .select(as_bigint("e.id").alias("wp_id"),
                    F.col("e.discipline_code").alias("discipline_code"),
                    F.col("e.description").alias("wp_description"),
                    F.col("e.status").alias("status"), "update_ts")
            .distinct())
    joined = left.join(unit_side, F.col("discipline_code") == F.col("unit_code"), "left")
    return joined.select(*KEPT_COLUMNS).distinct()


def unit_listing(units: DataFrame) -> DataFrame:
    return (detail.unit_discipline_rows(units)
            .select(F.col("fak_id").alias("unit_id"), F.col("e.title").alias("wp_title"),
                    F.col("e.discipline_code").alias("unit_code"))
            .where(F.col("unit_code").isNotNull())
            .distinct())


def merge_kept(rows: DataFrame) -> DataFrame:
    """The kept row per wp_id: newest update_ts (NULL newest), then smallest columns."""
    return latest_per_key(rows, ["wp_id"],
                          newest_first("update_ts", "discipline_code", "wp_title", "status",
                                       "unit_id", "wp_description", null_ts_newest=True))


def bucket_changes(old: DataFrame, new: DataFrame, matches: Column, grain: str = "day") -> DataFrame:
    """What each bucket gains or loses when the kept rows ``old`` become ``new``."""
    signed = new.withColumn("__sign", F.lit(1)).unionByName(old.withColumn("__sign", F.lit(-1)))
    hit = F.when(matches, F.col("__sign")).otherwise(0)
    return summed(signed.select(time_bucket_label("update_ts", grain).alias("label"),
                                F.col("__sign").cast("bigint").alias("disciplines"), hit.cast("bigint").alias("matching")))


def summed(changes: DataFrame) -> DataFrame:
    """The changes of each bucket added up; those that cancel out are left out."""
    return (changes.groupBy("label").agg(F.sum("disciplines").alias("disciplines"), F.sum("matching").alias("matching"))
            .where("disciplines != 0 or matching != 0"))


def run_trend(spark: SparkSession, plan_stream: DataFrame, units: DataFrame, work_dir: str, trend: Trend) -> DataFrame:
    """Run a live trend over everything available and return the trend."""
    kept_dir, changes_dir = f"{work_dir}/kept", f"{work_dir}/bucket_changes"
    listing = spark.read.parquet(replace_table(unit_listing(units), f"{work_dir}/units", "initial"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        if committed_attempt(spark, f"{changes_dir}/batch={version}") is not None:
            return
        listed = spark.read.parquet(append_batch(
            merge_kept(discipline_rows(batch, listing).where(trend.counts)), kept_dir, version))
        stored = read_batches(spark, kept_dir, before=version)
        if stored is None:
            old = listed.limit(0)
        else:
            ids = listed.select(F.col("wp_id").alias("__wp"))
            old = merge_kept(stored.join(ids, F.col("wp_id").eqNullSafe(F.col("__wp")), "left_semi"))
        append_batch(bucket_changes(old, merge_kept(old.unionByName(listed)), trend.matches), changes_dir, version)
        merge_batches(spark, kept_dir, combine=merge_kept)
        merge_batches(spark, changes_dir, combine=summed)

    query = (plan_stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    changes = read_batches(spark, changes_dir)
    if changes is None:
        changes = spark.createDataFrame([], CHANGES_SCHEMA)
    label = trend.columns[0]
    buckets = summed(changes).where("disciplines > 0").withColumnRenamed("label", label)
    return accumulated_share(buckets, "disciplines", "matching", trend.columns).orderBy(F.col(label).asc_nulls_last())


def _stream_trend(spark: SparkSession, base_dir: str, trend: Trend) -> DataFrame:
    work = f"{checkpoint_dir(spark)}/strata-trend-{uuid.uuid4().hex}"
    plans = read_stream(spark, base_dir, "plan_history").select("id", "wp_in_academic_plan", "update_ts")
    units = read_table(spark, base_dir, "unit_history", ["fak_id", "wp_list", "update_ts"])
    return run_trend(spark, plans, units, work, trend)


def stream_annotation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream stored plan versions and return the daily annotation trend at the end."""
    return _stream_trend(spark, base_dir, annotation_trend())


def stream_approved_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream stored plan versions and return the daily trend of approved disciplines at the end."""
    return _stream_trend(spark, base_dir, approved_trend())
