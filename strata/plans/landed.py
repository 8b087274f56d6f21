"""What became of every landed record, and the unusable ones set aside.

Loads keep what they can use and pass over the rest in silence. This account names
each record's fate, so that a feed that goes bad shows the same night, and keeps the
unusable records with their text for repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import DETAIL_DOCUMENT, as_bigint, parse_object, serialize_nested
from strata.plans import jobs, staging
from strata.session import checkpoint_dir
from strata.sources.sinks import append_batch
from strata.sources.tables import read_table

KEY = ["source", "source_id", "position"]


def _elements(docs: DataFrame, source: str, id_col: str, array: Column) -> DataFrame:
    """One row for each element of ``array``, an array of variants; a document without
    an array gives one row at position 0 that holds the whole body."""
    numbered = F.transform(array, lambda e, i: F.struct((i + 1).alias("position"), e.alias("element")))
    nothing = F.array(F.struct(F.lit(0).alias("position"), F.lit(None).cast("variant").alias("element")))
    rows = docs.select(F.col(id_col).cast("string").alias("source_id"), "fetched_at", "body",
                       F.explode(F.coalesce(numbered, nothing)).alias("r"))
    at, element = F.col("r.position"), F.col("r.element")
    record_id = as_bigint(F.try_variant_get(element, "$.id", "string"))
    return rows.select(F.lit(source).alias("source"), "source_id", at.cast("int").alias("position"),
                       record_id.alias("record_id"), "fetched_at", record_id.isNotNull().alias("usable"),
                       F.when(at == 0, F.col("body")).otherwise(serialize_nested(element)).alias("record"))


def landed_records(pages: DataFrame, files: DataFrame, docs: DataFrame) -> DataFrame:
    """Every record of the three feeds with its place, integer id and text.

    (source, source_id, position, record_id, fetched_at, usable, record). Elements are
    read as typed JSON of any kind, so a broken one costs only itself, and written back
    as text.
    """
    results = F.from_json("body", "results array<variant>")["results"]
    units = F.when(F.col("body").rlike(r"^\s*\["), F.from_json("body", "array<variant>"))
    details = docs.select(
        F.lit("detail_docs").alias("source"), F.col("fetch_id").cast("string").alias("source_id"),
        F.lit(1).alias("position"), F.col("plan_id").alias("record_id"), "fetched_at",
        parse_object("body", DETAIL_DOCUMENT)["id"].isNotNull().alias("usable"), F.col("body").alias("record"))
    return (_elements(pages, "plan_pages", "page_id", results)
            .unionByName(_elements(files, "unit_files", "file_name", units)).unionByName(details))


def record_fates(records: DataFrame, plan_ids: DataFrame, appended: DataFrame) -> DataFrame:
    """``records`` with their ``fate``, the first that applies:

    * ``unknown_plan``: a detail of a plan that isn't among ``plan_ids``;
    * ``unusable``: no integer id, or a detail that is no object with an id;
    * ``superseded``: the load takes another record of the same id;
    * ``appended`` if ``appended`` has the record's (source, record_id), else ``unchanged``.
    """
    detail = F.col("source") == "detail_docs"
    known = plan_ids.select(F.col("id").alias("record_id")).distinct().withColumn("known", F.lit(True))
    # Of equally late records plans and units take the first, details the last. A detail
    # that can't be used still keeps earlier ones from being taken.
    number = F.when(F.col("source") != "unit_files", F.col("source_id").cast("bigint"))
    # Records without an id each stand alone.
    newest = Window.partitionBy("source", "record_id", F.when(~detail, F.col("usable")),
                                F.when(F.col("record_id").isNull(), F.col("source_id"))).orderBy(
        F.col("fetched_at").desc_nulls_last(), F.when(detail, -number).otherwise(number), "source_id", "position")
    return (records.withColumn("turn", F.row_number().over(newest)).join(known, "record_id", "left")
            .join(appended.withColumn("new", F.lit(True)), ["source", "record_id"], "left")
            .withColumn("fate", F.when(detail & F.col("known").isNull(), "unknown_plan")
                        .when(~F.col("usable"), "unusable").when(F.col("turn") > 1, "superseded")
                        .when(F.col("new"), "appended").otherwise("unchanged"))
            .select(*KEY, "record_id", "fate"))


def account_for_records(spark: SparkSession, source_dir: str, warehouse_dir: str, run_id: str) -> DataFrame:
    """(source, source_id, position, record_id, fate) of every record that landed.

    Unusable records are appended to the table ``quarantine`` with their text, once
    for each run id.
    """
    checkpoint_dir(spark)
    pages, files, docs = (read_table(spark, source_dir, t) for t in ("plan_pages", "unit_files", "detail_docs"))
    plans = read_table(spark, source_dir, "plan_history")
    new_plans = staging.plan_changes(pages, plans).select("id").checkpoint()
    plan_ids = plans.select("id").unionByName(new_plans).distinct()
    new_units = staging.unit_changes(files, read_table(spark, source_dir, "unit_history"))
    new_details = staging.plan_detail_changes(docs, plan_ids, read_table(spark, source_dir, "detail_history"))
    appended = new_plans.select(F.lit("plan_pages").alias("source"), F.col("id").alias("record_id"))
    appended = appended.unionByName(new_units.select(F.lit("unit_files").alias("source"), F.col("fak_id").alias("record_id")))
    appended = appended.unionByName(new_details.select(F.lit("detail_docs").alias("source"), F.col("id").alias("record_id")))
    records = landed_records(pages, files, docs)
    # The texts stay out of the windows and joins; only those set aside are read again.
    fates = record_fates(records.drop("record"), plan_ids, appended).checkpoint()
    aside = records.select(*KEY, "fetched_at", "record").join(
        fates.where("fate = 'unusable'").select(*KEY, "record_id"), KEY)
    append_batch(aside, f"{warehouse_dir.rstrip('/')}/quarantine", run_id)
    return fates


def landed_record_fates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fate of every record that landed tonight."""
    return account_for_records(spark, base_dir, jobs.fresh_warehouse(spark), "run-000001")
