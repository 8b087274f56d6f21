"""Loads that know the stored content of each key by its digest.

Beside a history table lies a small one, ``<table>_digests``: the time and content
digest of each key's newest version. A load compares incoming records with these and
reads no stored version again, so its cost follows the feed and the number of keys,
not the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import content_digest, latest_per_key, newest_first
from strata.plans.staging import JSON_TEXT
from strata.sources.sinks import append_batch, merge_batches, read_batches

TIME = "update_ts"


def _digest(payload: list[str]) -> Column:
    return content_digest(payload, {c: JSON_TEXT[c] for c in payload if c in JSON_TEXT})


def newest_digests(versions: DataFrame, key: str, payload: list[str], run_id: str) -> DataFrame:
    """(key, update_ts, digest, run) of each key's newest version."""
    newest = latest_per_key(versions, [key], newest_first(TIME, *payload))
    return newest.select(F.col(key).alias("key"), TIME, _digest(payload).alias("digest"), F.lit(run_id).alias("run"))


def of_last_run(rows: DataFrame) -> DataFrame:
    """Each key's digest as the last run that changed the key left it."""
    return rows.groupBy("key").agg(F.max_by(F.struct(TIME, "digest", "run"), "run").alias("s")).select("key", "s.*")


def stored_digests(spark: SparkSession, table_dir: str, before: str | None = None) -> DataFrame | None:
    """The digests kept beside a history table, or None while there are none."""
    rows = read_batches(spark, f"{table_dir}_digests", before)
    return None if rows is None else of_last_run(rows)


def changed_records(incoming: DataFrame, stored: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Incoming rows whose key is new or whose content differs from the stored digest."""
    old = stored.select(F.col("key").alias("__key"), F.col("digest").alias("__old"))
    return (incoming.join(old, F.col(key) == F.col("__key"), "left")
            .where(~_digest(payload).eqNullSafe(F.col("__old"))).select(*incoming.columns))


def digests_after(appended: DataFrame, stored: DataFrame, history: DataFrame, key: str, payload: list[str],
                  run_id: str) -> DataFrame:
    """The digests of the keys whose newest version is among the ``appended`` rows.

    A row older than its key's newest version changes nothing. At equal times the
    smaller text is the newest; only for such keys is the history read.
    """
    new = appended.join(stored.select(F.col("key").alias("__key"), F.col(TIME).alias("__time")),
                        F.col(key) == F.col("__key"), "left")
    newer = F.col("__key").isNull() | (F.col(TIME) > F.col("__time")) | (F.col(TIME).isNotNull() & F.col("__time").isNull())
    found = newest_digests(new.where(newer), key, payload, run_id)
    tied = new.where(F.col("__key").isNotNull() & F.col(TIME).eqNullSafe(F.col("__time"))).select(*appended.columns)
    if tied.limit(1).count() == 0:
        return found
    rivals = history.select(*appended.columns).join(tied.select(key), key, "left_semi")
    return found.unionByName(newest_digests(rivals.unionByName(tied), key, payload, run_id))


def append_changed(incoming: DataFrame, history: DataFrame, table_dir: str, run_id: str) -> str:
    """Append the ``incoming`` records that are new or changed as batch ``run_id``.

    ``incoming`` has one row per key: the key, its content, then the time.
    ``history`` is the table as it was before the run; only the first run reads it whole, to
    make the digests. Returns the folder of the appended rows.
    """
    spark = incoming.sparkSession
    key, *payload, _ = incoming.columns
    digests = f"{table_dir}_digests"
    if stored_digests(spark, table_dir, before=run_id) is None:
        append_batch(newest_digests(history, key, payload, ""), digests, f"0-before-{run_id}")
    stored = stored_digests(spark, table_dir, before=run_id)
    written = append_batch(changed_records(incoming, stored, key, payload), table_dir, run_id)
    append_batch(digests_after(spark.read.parquet(written), stored, history, key, payload, run_id), digests, run_id)
    merge_batches(spark, digests, combine=of_last_run)
    return written
