"""Checks of declared limits: text lengths and key uniqueness.

Violations are reported as rows; the checked table is never altered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.sources.sinks import append_batch, committed_attempt


def length_violations(df: DataFrame, limits: dict[str, int], carry: Sequence[str]) -> DataFrame:
    """One row per row and text column longer than its limit (in characters).

    Columns: ``carry`` columns, ``rule`` ('<column>_length') and ``value``,
    the offending text. NULL breaks no rule. All rules are checked in one
    pass: each row yields an array of its broken rules, which is exploded.
    """
    broken = [F.when(F.char_length(F.col(c)) > n,
                     F.struct(F.lit(f"{c}_length").alias("rule"), F.col(c).alias("value")))
              for c, n in limits.items()]
    hits = F.filter(F.array(*broken), lambda x: x.isNotNull())
    return (df.select(*carry, F.explode(hits).alias("__v"))
              .select(*carry, "__v.rule", "__v.value"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], rule: str = "duplicate_id") -> DataFrame:
    """One row per key value held by more than one row: the keys, ``rule``, NULL value."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.select(*keys, F.lit(rule).alias("rule"), F.lit(None).cast("string").alias("value"))


def violation_counts(limits: dict[str, int], required: Sequence[str] = ()) -> dict[str, Column]:
    """For each rule an aggregate that counts the rows breaking it: too long texts, missing values."""
    too_long = {f"{c}_length": F.count_if(F.char_length(F.col(c)) > n) for c, n in limits.items()}
    return too_long | {f"{c}_missing": F.count_if(F.col(c).isNull()) for c in required}


def append_checked(df: DataFrame, table_dir: str, batch_id: str, limits: dict[str, int],
                   required: Sequence[str] = ()) -> tuple[str, DataFrame]:
    """Append ``df`` as a batch and count broken rules in the same pass.

    Nothing is held back: the rows are written as they are. Returns the batch's folder and
    one row per rule (rule, row_count, violations). A batch that was written before isn't written
    again; its stored rows are counted then.
    """
    spark = df.sparkSession
    rules = violation_counts(limits, required)
    counts = [F.count(F.lit(1)).alias("row_count"), *[count.alias(rule) for rule, count in rules.items()]]
    folder, found = committed_attempt(spark, f"{table_dir.rstrip('/')}/batch={batch_id}"), None
    if folder is None:
        seen = Observation()
        folder = append_batch(df.observe(seen, *counts), table_dir, batch_id)
        found = seen.get
    # Spark observes nothing where it finds out early that there are no rows.
    if not found:
        found = spark.read.parquet(folder).agg(*counts).first().asDict()
    report = [(rule, found["row_count"], found[rule]) for rule in rules]
    return folder, spark.createDataFrame(report, "rule string, row_count bigint, violations bigint")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
