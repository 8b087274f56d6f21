"""Changes of discipline statuses, kept current while the feed's pages stream in.

Pages may arrive in any order, so a late one can add, alter or withdraw earlier
changes. Each micro-batch stores the statuses it brings and derives anew the
changes of only the disciplines that it lists. Both are append-only tables with
one batch for each micro-batch, written at most once, so a restart neither loses
nor repeats anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import latest_per_key
from strata.plans.runs import daily_statuses, merge_daily_statuses, status_changes
from strata.session import checkpoint_dir
from strata.sources.sinks import append_batch, merge_batches, read_batches
from strata.streaming.changes import read_stream

RESULT_SCHEMA = ("wp_id bigint, batch bigint, "
                 "changes array<struct<change_date: date, from_status: string, to_status: string>>")


def current_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """All status changes as of the last finished micro-batch."""
    rows = read_batches(spark, f"{work_dir}/changes")
    if rows is None:
        rows = spark.createDataFrame([], RESULT_SCHEMA)
    return _newest(rows).select("wp_id", F.inline("changes"))


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["wp_id"], [F.col("batch").desc()])


def run_status_changes(pages: DataFrame, work_dir: str) -> DataFrame:
    """Take in every page the stream ``pages`` has; return all changes so far."""
    spark = pages.sparkSession
    statuses, changes = f"{work_dir}/statuses", f"{work_dir}/changes"

    def take_in(batch: DataFrame, number: int) -> None:
        name = f"{number:012d}"
        listed = spark.read.parquet(append_batch(daily_statuses(batch), statuses, name)).select("wp_id").distinct()
        known = read_batches(spark, statuses).join(listed, "wp_id", "left_semi")
        found = status_changes(merge_daily_statuses(known)).groupBy("wp_id").agg(
            F.collect_list(F.struct("change_date", "from_status", "to_status")).alias("changes"))
        # Disciplines without changes are written too: earlier ones may have been withdrawn.
        result = listed.join(found, "wp_id", "left").select("wp_id", F.lit(number).cast("bigint").alias("batch"), "changes")
        append_batch(result, changes, name)
        merge_batches(spark, statuses)
        merge_batches(spark, changes, combine=_newest)

    query = (pages.writeStream.foreachBatch(take_in)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_changes(spark, work_dir)


def stream_discipline_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archived feed runs and return every change of a discipline's status."""
    work = f"{checkpoint_dir(spark)}/strata-status-changes-{uuid.uuid4().hex}"
    return run_status_changes(read_stream(spark, base_dir, "plan_page_runs"), work)
