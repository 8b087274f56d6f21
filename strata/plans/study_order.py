"""An order in which the disciplines of a plan can be studied."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.graphs import discipline_items
from strata.plans.slices import taught_disciplines
from strata.sources.tables import read_table

ORDER_SCHEMA = "id bigint, wp_id bigint, requires bigint, block_id bigint, block_size bigint, stage int"


def blocks_in_order(requires: dict[int, set[int]]) -> list[list[int]]:
    """Nodes grouped into blocks that require each other, required blocks first.

    One depth-first walk with a stack of its own, so long chains are no problem.
    """
    index, low, path, blocks, placed = {}, {}, [], [], set()
    for root in requires:
        if root in index:
            continue
        index[root] = low[root] = len(index)
        path.append(root)
        walk = [(root, iter(requires[root]))]
        while walk:
            node, rest = walk[-1]
            for other in rest:
                if other not in index:
                    index[other] = low[other] = len(index)
                    path.append(other)
                    walk.append((other, iter(requires[other])))
                    break
                if other not in placed:
                    low[node] = min(low[node], index[other])
            else:
                walk.pop()
                if walk:
                    low[walk[-1][0]] = min(low[walk[-1][0]], low[node])
                if low[node] == index[node]:
                    block = [path.pop()]
                    while block[-1] != node:
                        block.append(path.pop())
                    blocks.append(block)
                    placed.update(block)
    return blocks


def order_of_plan(rows: pd.DataFrame) -> pd.DataFrame:
    """The study order of one plan from its disciplines (wp_id, needs, teaches)."""
    teachers = defaultdict(set)
    for wp_id, items in zip(rows["wp_id"], rows["teaches"]):
        for item in items:
            teachers[item].add(wp_id)
    requires = {wp_id: set().union(*[teachers.get(item, ()) for item in items]) - {wp_id}
                for wp_id, items in zip(rows["wp_id"], rows["needs"])}
    stage, out = {}, []
    for block in blocks_in_order(requires):
        outside = set().union(*[requires[w] for w in block]).difference(block)
        level = 1 + max((stage[w] for w in outside), default=0)
        for wp_id in block:
            stage[wp_id] = level
            out.append((rows["id"].iloc[0], wp_id, len(requires[wp_id]), min(block), len(block), level))
    return pd.DataFrame(out, columns=["id", "wp_id", "requires", "block_id", "block_size", "stage"])


def study_order(plans: DataFrame, markup: DataFrame) -> DataFrame:
    """The stage at which each discipline of each current plan can be studied.

    A discipline requires those of its plan that teach an item it needs. Disciplines
    that require each other form a block and share a stage. A task orders one plan at
    a time: its disciplines all come from one stored version, so they are few.
    """
    items = discipline_items(markup).groupBy("wp_id").agg(
        F.collect_list(F.when(F.col("needs") == 1, F.col("item_id"))).alias("needs"),
        F.collect_list(F.when(F.col("teaches") == 1, F.col("item_id"))).alias("teaches"))
    none = F.array().cast("array<bigint>")
    rows = taught_disciplines(plans).join(items, "wp_id", "left").select(
        "id", "wp_id", F.coalesce("needs", none).alias("needs"), F.coalesce("teaches", none).alias("teaches"))
    return rows.groupBy("id").applyInPandas(order_of_plan, ORDER_SCHEMA)


def plan_study_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current plan's disciplines with their stage, blocks of mutual requirements included."""
    return study_order(read_table(spark, base_dir, "plan_history"), read_table(spark, base_dir, "discipline_markup"))
