"""Shards that a filter on any of several columns can skip.

Documents sorted by one column spread all values of the others over every file. A
Hilbert curve runs through the cells of all columns together, and neighbours on it
are neighbours in every column: cut into equal stretches, each shard spans a narrow
range of each, which the statistics of Parquet files show to readers.

Each column is cut into cells that hold about equal numbers of rows. A value never
lies in two cells, so a value that many rows share takes one cell and the range of
several. Places on the curve come from a small table that follows its turns. Rows
are numbered along the curve over many tasks, a frequent place by the row's id, so
all shards have the same number of rows, give or take one.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.feeds import number_in_order
from strata.sources.tables import read_table

SHARDS = 40
CELL_BITS = 5
DIMENSIONS = ("lang", "source", "size")


def _cuts(rows: DataFrame, column: str, cells: int) -> Column:
    """Array of (value, cell): the smallest value of each cell but the first.

    Only the column's distinct values are sorted, over many tasks; no more than
    ``cells`` of them come to the driver.
    """
    values = rows.groupBy(column).agg(F.count("*").alias("n"))
    # The upper bits of the id are the number of the sorted range, the lower 33 the place in it.
    placed = values.orderBy(column).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("range", F.shiftright("id", 33))
    ranges = placed.groupBy("range").agg(F.sum("n").alias("size"))
    before = ranges.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("range").orderBy("id")) - F.col("n")
    total = F.lit(placed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    cuts = (placed.withColumn("within", within).join(F.broadcast(before), "range")
                  .withColumn("cell", F.floor((F.col("before") + F.col("within")) * cells / total).cast("int"))
                  .where(F.col(column).isNotNull() & (F.col("cell") > 0))
                  .groupBy("cell").agg(F.min(column).alias("value")).orderBy("cell").collect())
    kind = f"array<struct<value:{rows.schema[column].dataType.simpleString()},cell:int>>"
    return F.array(*[F.struct(F.lit(c["value"]).alias("value"), F.lit(c["cell"]).alias("cell")) for c in cuts]).cast(kind)


def cell(value: Column, cuts: Column) -> Column:
    """Number of the cell that ``value`` lies in; NULL is in the first."""
    below = F.filter(cuts, lambda c: c["value"] <= value)
    return F.coalesce(F.array_max(F.transform(below, lambda c: c["cell"])), F.lit(0))


def curve_table(dimensions: int) -> tuple[list[int], list[int]]:
    """Steps of a Hilbert curve: for each state and corner, the corner's place and next state.

    Both lists are indexed by state * 2^dimensions + corner. A state is where the
    curve enters a cell (a corner) and along which axis it leaves.
    """
    corners = 1 << dimensions

    def gray(i):
        return i ^ (i >> 1)

    def turned(bits, by):
        by %= dimensions
        return ((bits << by) | (bits >> (dimensions - by))) & (corners - 1)

    place_of = {gray(i): i for i in range(corners)}
    places, states = [], []
    for state in range(corners * dimensions):
        enter, axis = divmod(state, dimensions)
        for corner in range(corners):
            place = place_of[turned(corner ^ enter, -axis - 1)]
            entry = gray((place - 1) // 2 * 2) if place else 0
            odd = place if place % 2 else place - 1  # its trailing ones name the axis
            along = ((~odd & (odd + 1)).bit_length() - 1) % dimensions if place else 0
            places.append(place)
            states.append((enter ^ turned(entry, axis + 1)) * dimensions + (axis + along + 1) % dimensions)
    return places, states


def curve_index(cells: Sequence[Column], bits: int = CELL_BITS) -> Column:
    """Place on the Hilbert curve of the point with these cell numbers below 2^bits."""
    places, states = (F.lit(t) for t in curve_table(len(cells)))
    corners = F.array(*[sum((F.shiftright(c, bit).bitwiseAND(F.lit(1)) * (1 << k) for k, c in enumerate(cells)), F.lit(0))
                        for bit in reversed(range(bits))])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))

    def step(walk, corner):
        at = walk["state"] * (1 << len(cells)) + corner
        return F.struct(F.get(states, at).alias("state"),
                        (walk["index"] * (1 << len(cells)) + F.get(places, at)).alias("index"))

    return F.aggregate(corners, start, step, lambda walk: walk["index"])


def place_in_shards(rows: DataFrame, dimensions: Sequence[str], shards: int = SHARDS, id_col: str = "doc_id",
                    bits: int = CELL_BITS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in it (from 0).

    Shards are stretches of a Hilbert curve through ``dimensions`` and differ by one
    row at most. NULL is the smallest value of a dimension. Rows of one place are
    ordered by ``id_col``; which of several equal ones comes first is left open.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    index = curve_index([cell(F.col(d), _cuts(rows, d, 1 << bits)) for d in dimensions], bits)
    placed = number_in_order(rows.withColumn("__at", F.struct(index.alias("index"), id_col)), "__at", "__place")
    total, before = F.lit(rows.count()), F.col("__place") - 1
    first = F.call_function("div", F.col("shard") * total + (shards - 1), F.lit(shards))
    return (placed.withColumn("shard", F.call_function("div", before * shards, total).cast("int"))
                  .withColumn("slot", before - first).drop("__at", "__place"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write each shard as Parquet under ``folder``, its rows in order of their slots."""
    (placed.repartitionByRange("shard").sortWithinPartitions("shard", "slot")
           .write.partitionBy("shard").parquet(folder))


def shard_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes and 16 more; NULL texts count as empty. The
    law that shards obey is ``rows``: equal numbers of rows. It says nothing about a
    larger number of shards, so ``grown_shard`` is NULL.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32")).checkpoint()
    return place_in_shards(rows, DIMENSIONS, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_report(read_table(spark, base_dir, "documents", ["doc_id", "lang", "source", "text"]))
