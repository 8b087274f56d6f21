"""From when until when each plan listed each discipline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import PLAN_DISCIPLINE, array_length, as_bigint, parse_array
from strata.operators.history import latest_per_key, oldest_first, version_sequence
from strata.plans import jobs
from strata.plans.snapshots import PLAN_PAYLOAD
from strata.session import checkpoint_dir
from strata.sources.tables import read_table


def listed_ids(text: str) -> Column:
    """The distinct integer ids of a JSON array of disciplines; empty for anything else."""
    ids = F.transform(parse_array(text, PLAN_DISCIPLINE), lambda e: as_bigint(e["id"]))
    return F.coalesce(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())), F.array().cast("array<bigint>"))


def discipline_periods(plans: DataFrame) -> DataFrame:
    """One row per plan, discipline and unbroken stretch of versions that list it.

    Versions without a time or a JSON array say nothing and are left out; of several
    at one time the smallest text counts. A stretch ends when the next version no
    longer lists the discipline (``valid_to``). Only the disciplines that enter or
    leave between neighbouring versions become rows, never each version's whole list.
    """
    told = plans.where(F.col("update_ts").isNotNull() & array_length("wp_in_academic_plan").isNotNull())
    one_each = latest_per_key(told, ["id", "update_ts"], [F.col(c).asc_nulls_last() for c in PLAN_PAYLOAD])
    checkpoint_dir(plans.sparkSession)
    narrow = one_each.select("id", "update_ts", listed_ids("wp_in_academic_plan").alias("wp_ids")).checkpoint()
    versions = version_sequence(narrow, ["id"], oldest_first("update_ts"), ["update_ts", "wp_ids"], split_by="update_ts")

    none = F.array().cast("array<bigint>")
    entered = F.array_except("wp_ids", F.coalesce("prev_wp_ids", none))
    left = F.array_except("wp_ids", F.coalesce("next_wp_ids", none))
    marks = F.concat(F.transform(entered, lambda w: F.struct(w.alias("wp_id"), F.lit(0).alias("is_end"))),
                     F.transform(left, lambda w: F.struct(w.alias("wp_id"), F.lit(1).alias("is_end"))))
    events = versions.select("id", "version_no", "update_ts", "next_update_ts", F.explode(marks).alias("m")).select(
        "id", "m.wp_id", "m.is_end", "version_no", "update_ts", "next_update_ts")
    # Starts and ends take turns, so the event after a start is its end.
    order = Window.partitionBy("id", "wp_id").orderBy("version_no", "is_end")
    return (events.withColumn("valid_to", F.lead("next_update_ts").over(order)).where("is_end = 0")
            .select("id", "wp_id", F.col("update_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def plan_discipline_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated bridge between plans and disciplines, written anew as a table."""
    return jobs.rebuild_table(discipline_periods(read_table(spark, base_dir, "plan_history")),
                              f"{jobs.fresh_warehouse(spark)}/plan_discipline_periods", "run-000001")
