"""Change capture as Structured Streaming queries.

A landed feed is read as a file stream whose records are stored as they arrive.
A record is a change when it differs from its key's version before it: the
record before it in the feed's order, else the key's stored latest version.
Comparison uses canonical forms (JSON text normalised, scalars as text), so a
record that only reformats its JSON changes nothing.

Each micro-batch appends to the history of changes. A file that lands late takes
its place in the feed's order, which can add, alter or withdraw changes made
before; so a micro-batch derives the changes of every key that it lists anew, from
the key's stored records, and its rows replace the key's earlier ones. The history
is thus the same for any micro-batch size and any restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import canonical_json
from strata.operators.history import version_sequence
from strata.plans import staging
from strata.plans.snapshots import (current_plan_details_table, current_plans_table,
                                    current_units_table)
from strata.session import checkpoint_dir
from strata.sources.sinks import append_batch, merge_batches, read_batches, read_current, replace_table
from strata.sources.tables import read_table

# Files per micro-batch: bounds the work of one batch, never its result.
TRIGGER_FILES = 1000


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files: int = TRIGGER_FILES, pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    The table may be one file or a folder of files. Files and folders matching
    ``pattern`` (default ``<name>.parquet``) are read as their files arrive, at most
    ``max_files`` per micro-batch. The schema is taken from the files present at the
    start and fixed for the stream.
    """
    # A file stream takes a single file only by a pattern, so a plain name becomes one.
    path = f"{folder.rstrip('/')}/{pattern or f'{{{name}.parquet}}'}"
    schema = spark.read.option("basePath", folder).parquet(path).schema
    return (spark.readStream.schema(schema)
            .option("basePath", folder)
            .option("maxFilesPerTrigger", max_files)
            .parquet(path))


@dataclass(frozen=True)
class Feed:
    """How a feed's records are keyed, ordered, compared and stored.

    ``compare`` maps names to expressions whose values tell versions apart; they
    must hold on records and on stored rows alike. ``order`` starts with the
    fetch time, which is never NULL.
    """

    key: str
    order: tuple[str, ...]
    compare: dict[str, Callable[[], Column]]
    output: tuple[str, ...]

    def content(self) -> Column:
        """Check value of a row's compared content; formatting doesn't matter."""
        parts = [make().cast("string").alias(name) for name, make in self.compare.items()]
        return F.sha2(F.to_json(F.struct(*parts)), 256)


def changed_records(arrived: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """The arrived records that change their key's version.

    Records are taken in the feed's order, whenever they arrived; a key's first
    one is compared with its ``stored_content`` in ``stored`` (at most one row for
    each key). A key with very many records is spread over tasks by fetch time.
    """
    order = [F.col(c).asc_nulls_last() for c in feed.order]
    versions = version_sequence(arrived, [feed.key], order, ["content"], split_by=feed.order[0])
    previous = F.when(F.col("version_no") > 1, F.col("prev_content")).otherwise(F.col("stored_content"))
    return (versions.join(stored, feed.key, "left")
                    .where(~F.col("content").eqNullSafe(previous)).select(*feed.output))


def change_history(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The history of changes that a stream has appended, or None before its first
    micro-batch: of each key, the rows of the last micro-batch that listed it."""
    rows, listed = read_batches(spark, f"{work_dir}/history"), read_batches(spark, f"{work_dir}/listed")
    if rows is None or listed is None:
        return None
    return rows.join(_last_listed(listed), [listed.columns[0], "micro_batch"], "left_semi").drop("micro_batch")


def _last_listed(listed: DataFrame) -> DataFrame:
    return listed.groupBy(listed.columns[0]).agg(F.max("micro_batch").alias("micro_batch"))


def run_to_end(records: DataFrame, stored: DataFrame, feed: Feed, work_dir: str) -> DataFrame:
    """Take in everything the stream has; return the history of all changes so far.

    Each micro-batch appends to three tables in ``work_dir``, each at most once: its
    records to ``arrived``, the changes of the keys that it lists to ``history``, and
    those keys to ``listed``, which makes the changes count. Only records of these
    keys are read again. Old batches are merged as their number grows.
    """
    spark = records.sparkSession
    columns = dict.fromkeys([feed.key, *feed.order, *feed.output])
    records = records.select(*columns, feed.content().alias("content"))
    before = _snapshot(stored.select(feed.key, feed.content().alias("stored_content")), work_dir)

    def take_in(batch: DataFrame, number: int) -> None:
        name = f"{number:012d}"
        arrived = spark.read.parquet(append_batch(batch, f"{work_dir}/arrived", name))
        keys = arrived.select(feed.key).distinct()
        known = read_batches(spark, f"{work_dir}/arrived").join(keys, feed.key, "left_semi")
        numbered = F.lit(number).cast("bigint").alias("micro_batch")
        append_batch(changed_records(known, before, feed).select("*", numbered), f"{work_dir}/history", name)
        append_batch(keys.select(feed.key, numbered), f"{work_dir}/listed", name)
        merge_batches(spark, f"{work_dir}/arrived")
        merge_batches(spark, f"{work_dir}/history")
        merge_batches(spark, f"{work_dir}/listed", combine=_last_listed)

    query = (records.writeStream.foreachBatch(take_in)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    history = change_history(spark, work_dir)
    return history if history is not None else spark.createDataFrame([], records.select(*feed.output).schema)


def _snapshot(stored: DataFrame, work_dir: str) -> DataFrame:
    """Write a static table once, so micro-batches do not compute it again."""
    replace_table(stored, f"{work_dir}/snapshot", "initial")
    return read_current(stored.sparkSession, f"{work_dir}/snapshot")


def _work_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/strata-{name}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- the three feeds

PLAN_OUTPUT = ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts"]
UNIT_OUTPUT = ["fak_id", "fak_title", "wp_list", "update_ts"]
DETAIL_OUTPUT = ["id", "ap_isu_id", "on_check", "laboriousness",
                 "academic_plan_in_field_of_study", "update_ts"]


PLANS = Feed("id", ("fetched_at", "page_id", "position"),
             {c: partial(canonical_json, c) for c in ("academic_plan_in_field_of_study", "wp_in_academic_plan")},
             tuple(PLAN_OUTPUT))
UNITS = Feed("fak_id", ("fetched_at", "file_name", "position"),
             {"fak_title": partial(F.col, "fak_title"), "wp_list": partial(canonical_json, "wp_list")},
             tuple(UNIT_OUTPUT))
DETAILS = Feed("id", ("fetched_at", "fetch_id"),
               {**{c: partial(F.col, c) for c in ("ap_isu_id", "on_check", "laboriousness")},
                "fields": partial(canonical_json, "academic_plan_in_field_of_study")},
               tuple(DETAIL_OUTPUT))


def plan_records(pages: DataFrame) -> DataFrame:
    return (staging.plan_feed_rows(pages).where(F.col("id").isNotNull())
            .withColumn("update_ts", F.col("fetched_at")))


def unit_records(files: DataFrame) -> DataFrame:
    return (staging.unit_feed_rows(files).where(F.col("fak_id").isNotNull())
            .withColumn("update_ts", F.col("fetched_at")))


def detail_records(docs: DataFrame, plan_ids: DataFrame) -> DataFrame:
    """Detail documents of known plans; ``plan_ids`` holds distinct ids."""
    known = docs.join(plan_ids.select(F.col("id").alias("plan_id")), "plan_id", "left_semi")
    return staging.detail_document_fields(known).withColumn("update_ts", F.col("fetched_at"))


def stream_plan_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the plan feed and return every plan version that changed something."""
    work = _work_dir(spark, "plan-changes")
    stored = current_plans_table(read_table(spark, base_dir, "plan_history"))
    return run_to_end(plan_records(read_stream(spark, base_dir, "plan_pages")), stored, PLANS, work)


def stream_unit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the unit files and return every unit version that changed something."""
    work = _work_dir(spark, "unit-changes")
    stored = current_units_table(read_table(spark, base_dir, "unit_history", UNIT_OUTPUT))
    return run_to_end(unit_records(read_stream(spark, base_dir, "unit_files")), stored, UNITS, work)


def stream_detail_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream detail documents of known plans and return every change of a plan's detail."""
    work = _work_dir(spark, "detail-changes")
    stored = current_plan_details_table(read_table(spark, base_dir, "detail_history", DETAIL_OUTPUT))
    plan_ids = _snapshot(read_table(spark, base_dir, "plan_history", ["id"]).distinct(), f"{work}/plan_ids")
    records = detail_records(read_stream(spark, base_dir, "detail_docs"), plan_ids)
    return run_to_end(records, stored, DETAILS, work)
