"""Graph views of the curriculum: plan clusters and prerequisite stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.json import MARKUP_ITEM, as_bigint, parse_array
from strata.operators.graph import components_by_shared_attribute, distance_to_sinks
from strata.plans.detail import plan_discipline_rows
from strata.plans.snapshots import current_plans_table
from strata.sources.tables import read_table


def plan_groups(plans: DataFrame) -> DataFrame:
    """Current plans grouped into clusters that share disciplines.

    A plan lists discipline d when one of its elements has integer id d;
    plans sharing a discipline, directly or through other plans, form a
    group named by its smallest plan id.
    """
    latest = current_plans_table(plans)
    current = latest.select(F.col("id").alias("member"))
    links = (plan_discipline_rows(latest)
             .select(F.col("plan_id").alias("member"), as_bigint("e.id").alias("attr"))
             .where(F.col("attr").isNotNull()))
    labels = components_by_shared_attribute(current, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("member").alias("id"), F.col("component").alias("group_id"), "group_size")


def plan_groups_by_shared_disciplines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current plans with the connected cluster of plans they share disciplines with."""
    return plan_groups(read_table(spark, base_dir, "plan_history"))


def _items(markup: DataFrame, column: str) -> DataFrame:
    return (markup.select("id", F.explode(parse_array(column, MARKUP_ITEM)).alias("it"))
                  .select("id", as_bigint("it.item_id").alias("item"))
                  .where(F.col("item").isNotNull())
                  .distinct())


def prerequisite_stages(markup: DataFrame) -> DataFrame:
    """Each discipline's direct requirements and its stage in the prerequisite chain.

    B requires A (A not B) when an item is among B's prerequisites and A's
    outcomes. The requirement edges are made distinct; items are made
    distinct per discipline first, so a pair sharing several items is
    produced once per shared item at most. The stage is the shortest chain
    to a discipline requiring nothing (0 for those), NULL when only cycles
    follow.
    """
    needs = _items(markup, "prerequisites").withColumnRenamed("id", "src")
    gives = _items(markup, "outcomes").withColumnRenamed("id", "dst")
    edges = (needs.join(gives, "item").where(F.col("src") != F.col("dst"))
                  .select("src", "dst").distinct())
    nodes = markup.select(F.col("id").alias("node")).distinct()
    requires = edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requires"))
    stages = distance_to_sinks(nodes, edges)
    return stages.join(requires, "node", "left").select(
        F.col("node").alias("id"),
        F.coalesce("requires", F.lit(0)).cast("bigint").alias("requires"),
        F.col("stage").cast("int").alias("stage"))


def discipline_prerequisite_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage of every discipline in the prerequisite chain derived from mark-up items."""
    return prerequisite_stages(read_table(spark, base_dir, "discipline_markup"))


def discipline_items(markup: DataFrame) -> DataFrame:
    """(wp_id, item_id, needs, teaches): the items of each discipline, marked 1 or 0."""
    needed = _items(markup, "prerequisites").select("*", F.lit(1).alias("needs"), F.lit(0).alias("teaches"))
    taught = _items(markup, "outcomes").select("*", F.lit(0).alias("needs"), F.lit(1).alias("teaches"))
    return (needed.unionByName(taught).groupBy(F.col("id").alias("wp_id"), F.col("item").alias("item_id"))
            .agg(F.max("needs").alias("needs"), F.max("teaches").alias("teaches")))


def prerequisite_gaps(plans: DataFrame, markup: DataFrame) -> DataFrame:
    """Items that a current plan's disciplines need and no other one of the plan teaches.

    Each discipline's items come with two marks, needed and taught. Counting the
    teachers of an item within a plan takes one pass over its disciplines' items;
    disciplines are never paired with each other. ``taught_by`` counts the other
    disciplines anywhere that teach the item, so 0 means that none could be added
    to close the gap.
    """
    listed = (plan_discipline_rows(current_plans_table(plans))
              .select(F.col("plan_id").alias("id"), as_bigint("e.id").alias("wp_id"))
              .where(F.col("wp_id").isNotNull()).distinct())
    items = discipline_items(markup)
    teachers = items.groupBy("item_id").agg(F.sum("teaches").alias("teachers"))
    in_plan = F.sum("teaches").over(Window.partitionBy("id", "item_id"))
    gaps = (listed.join(items, "wp_id").withColumn("others", in_plan - F.col("teaches"))
            .where((F.col("needs") == 1) & (F.col("others") == 0)))
    return gaps.join(teachers, "item_id").select(
        "id", "wp_id", "item_id", (F.col("teachers") - F.col("teaches")).cast("bigint").alias("taught_by"))


def plan_prerequisite_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each current plan takes for granted: needed items that it doesn't teach."""
    return prerequisite_gaps(read_table(spark, base_dir, "plan_history"),
                             read_table(spark, base_dir, "discipline_markup"))
