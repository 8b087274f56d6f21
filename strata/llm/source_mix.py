"""Mixing sources to target weights by capped water-filling.

Every source should supply words in proportion to its weight, but none more
than ``max_epochs`` times what it has. Sources that hit this cap are clamped
and their excess goes to the others by weight, until all fit. The result of
that repetition has a closed form: the common water level is the highest that
any number of clamped sources asks for, so one window over the sources (one row
each) finds it.

A source then needs its documents ``target / size`` times: each whole
repetition takes every document, the fractional rest a seeded sample of them.
Among ``SEEDS`` samples, told apart by hashing document ids, a source uses the
one whose words come nearest its target. Documents are only ever hashed and
counted, so a source that holds most of them costs nothing extra.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEEDS = 64
# The plan has one row for each source; it is broadcast up to this many.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
               max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, NULL last, take ``weights`` in turn. Together
    they get ``share`` of all sizes, or all they can give if that is less.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))
    weighed = sources.select(
        "*", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).alias("w"),
        (F.col("source_size") * max_epochs).alias("cap"))
    everyone = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.sum("cap").over(fullest_first) - F.col("cap")
    rest = F.sum("w").over(fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everyone) * share
    return (weighed.withColumn("level", (wanted - before) / rest)
                   .withColumn("level", F.max("level").over(everyone))
                   .withColumn("target", F.least(F.col("w") * F.col("level"), F.col("cap")).cast("double"))
                   .drop("w", "cap", "level"))


def _sampled(doc_id: Column, seed, fraction: Column) -> Column:
    """1 for a document in the sample of this seed, else 0."""
    point = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) / float(1 << 40)
    return (point < fraction).cast("int")


def plan_mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target, whole, fraction, seed) from (doc_id, source, size).

    A document of the source is taken ``whole`` times, and once more if it is
    in the sample of ``seed``, which holds about ``fraction`` of the documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (water_fill(totals, weights, share, max_epochs)
               .withColumn("whole", F.floor(epochs).cast("int"))
               .withColumn("fraction", epochs - F.floor(epochs)).checkpoint())
    tried = (_by_source(sizes, targets).groupBy("source")
             .agg(*[F.sum(F.col("size") * _sampled(F.col("doc_id"), F.lit(i), F.col("fraction")))
                     .alias(f"s{i}") for i in range(SEEDS)]))
    misses = F.array(*[F.struct(
        F.abs(F.col(f"s{i}") - F.col("fraction") * F.col("source_size")).alias("miss"),
        F.lit(i).alias("seed")) for i in range(SEEDS)])
    return (targets.alias("t").join(tried.withColumnRenamed("source", "__s"),
                                    F.col("source").eqNullSafe(F.col("__s")))
                   .select("source", "source_size", "target", "whole", "fraction",
                           F.array_min(misses)["seed"].alias("seed"))
                   .checkpoint())


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row in ``plan``."""
    plan = plan.withColumnRenamed("source", "__source")
    if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return rows.join(plan, rows["source"].eqNullSafe(plan["__source"])).drop("__source")


def _repeats() -> Column:
    return F.col("whole") + _sampled(F.col("doc_id"), F.col("seed"), F.col("fraction"))


def _sizes(docs: DataFrame) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mix_report(docs: DataFrame, **targets) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs``.

    ``taken`` counts the words of all repetitions of the document; it is 0 for
    one left out. Rows that share a doc_id, or lack one, are taken alike.
    """
    sizes = _sizes(docs)
    return (_by_source(sizes, plan_mix(sizes, **targets))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken")))


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    plan = plan_mix(_sizes(docs), **targets).select(
        F.struct("whole", "fraction", "seed").alias("__plan"), "source")
    repeats = F.col("__plan.whole") + _sampled(F.col("doc_id"), F.col("__plan.seed"), F.col("__plan.fraction"))
    return (_by_source(docs, plan).withColumn("__copy", F.explode(F.array_repeat(F.lit(0), repeats)))
            .select(*docs.columns))


def documents_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_report(read_table(spark, base_dir, "documents", ["doc_id", "source", "text"]))
