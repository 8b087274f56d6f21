"""Landed API responses kept as files: one JSON document per file.

A fetch job lands each response as it came - a page of the plan list, a
unit list, one plan's detail - in a folder. These readers turn such a
folder into the same tables the loads read (``plan_pages``, ``unit_files``,
``detail_docs``): the whole file is the body, the file's modification time
is the fetch time (as wall-clock time in ``zone``), and ids number the
files in name order. Files are read in parallel, one task per group of
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import stamp_load_time
from strata.session import checkpoint_dir


def read_landed_documents(spark: SparkSession, folder: str, glob: str = "*.json",
                          zone: str = "UTC") -> DataFrame:
    """One row per landed file: file_name, body (the whole text), fetched_at."""
    docs = (spark.read.option("wholetext", True).option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).text(folder))
    return docs.select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("value").alias("body"),
                       stamp_load_time(F.col("_metadata.file_modification_time"), zone)
                       .alias("fetched_at"))


def number_in_order(names: DataFrame, column: str, number: str) -> DataFrame:
    """``names`` numbered 1, 2, ... in order of ``column``, without one task seeing all.

    The rows are sorted over many tasks and written once; a row's number is its
    place in its task's range plus the sizes of the ranges before.
    """
    checkpoint_dir(names.sparkSession)
    # The upper bits of the id are the range's number, the lower 33 the place in it.
    ids = names.orderBy(column).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    rows = ids.select(*names.columns, F.shiftright("__id", 33).alias("__range"),
                      F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)).alias("__place"))
    ranges = rows.groupBy("__range").agg(F.count("*").alias("__size"))
    before = ranges.select("__range", (F.sum("__size").over(Window.orderBy("__range")) - F.col("__size")).alias("__before"))
    return rows.join(F.broadcast(before), "__range").select(
        *names.columns, (F.col("__before") + F.col("__place") + 1).cast("bigint").alias(number))


def _with_file_numbers(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with its files numbered 1, 2, ... in file-name order.

    Only the names (one short row per file) are sorted; the bodies stay spread
    over their read tasks and meet their numbers in a join on the name, which
    AQE broadcasts once it has measured the name list.
    """
    return docs.join(number_in_order(docs.select("file_name"), "file_name", name), "file_name")


def landed_plan_pages(docs: DataFrame) -> DataFrame:
    """Landed plan-list pages as ``plan_pages`` rows (page_id in file-name order)."""
    return _with_file_numbers(docs, "page_id").select("page_id", "body", "fetched_at")


def landed_unit_files(docs: DataFrame) -> DataFrame:
    """Landed unit lists as ``unit_files`` rows."""
    return docs.select("file_name", "body", "fetched_at")


def landed_detail_docs(docs: DataFrame, plan_id: Column | None = None) -> DataFrame:
    """Landed plan-detail responses as ``detail_docs`` rows.

    The plan a response was fetched for comes from ``plan_id``, by default
    the last run of digits in the file name (``.../1041.json`` is plan 1041),
    since a not-found body carries no id.
    """
    key = plan_id if plan_id is not None else F.regexp_extract(
        "file_name", r"(\d+)[^/\d]*$", 1).try_cast("bigint")
    return _with_file_numbers(docs, "fetch_id").select("fetch_id", key.alias("plan_id"), "body",
                                                       "fetched_at")
