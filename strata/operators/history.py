"""Operators over append-only histories: current rows, changes and versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import wall_clock_prefix


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def newest_first(ts: str, *tiebreak: str, null_ts_newest: bool = False) -> list[Column]:
    """Sort order 'greatest ts first, then tiebreak ascending, NULLs last'.

    ``null_ts_newest`` puts rows with a NULL timestamp before all others
    (a descending sort with NULLs first); by default they count as oldest.
    """
    first = F.col(ts).desc_nulls_first() if null_ts_newest else F.col(ts).desc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tiebreak]


def oldest_first(ts: str, *tiebreak: str) -> list[Column]:
    """Sort order 'ts ascending, then tiebreak ascending', NULLs last throughout."""
    return [F.col(c).asc_nulls_last() for c in (ts, *tiebreak)]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a NULL key is one group).

    Planned as a top-1 window: Spark inserts a partial WindowGroupLimit before
    the shuffle, so each map task forwards at most one row per key and a hot
    key costs no more shuffle than a cold one.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def detect_changes(incoming: DataFrame, stored_latest: DataFrame, keys: Sequence[str],
                   compare: Sequence[str],
                   normalize: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Incoming rows whose key is new or whose compared columns differ.

    ``stored_latest`` holds at most one row per key (see ``latest_per_key``).
    Columns are compared null-safely (NULL equals NULL); ``normalize`` maps a
    column to a function applied on both sides first, such as canonical JSON.
    Keys absent from ``incoming`` produce nothing, so deletions are ignored.
    """
    normalize = normalize or {}
    right = stored_latest.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        F.lit(True).alias("__stored"),
        *[normalize.get(c, lambda x: x)(F.col(c)).alias(f"__old_{i}")
          for i, c in enumerate(compare)])
    cond = [F.col(k) == F.col(f"__key_{i}") for i, k in enumerate(keys)]
    joined = incoming.join(right, cond, "left")
    same = F.lit(True)
    for i, c in enumerate(compare):
        new = normalize.get(c, lambda x: x)(F.col(c))
        same = same & new.eqNullSafe(F.col(f"__old_{i}"))
    changed = F.col("__stored").isNull() | ~same
    return joined.where(changed).select(*[F.col(c) for c in incoming.columns])


def content_digest(compare: Sequence[str], normalize: dict[str, Callable[[Column], Column]] | None = None) -> Column:
    """A digest that two rows share when ``detect_changes`` finds no difference between them."""
    normalize = normalize or {}
    return F.sha2(F.to_json(F.struct(*[normalize.get(c, lambda x: x)(F.col(c)).alias(c) for c in compare])), 256)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace matched rows whole; other target rows stay.

    Matched keys take every column from ``source``, NULLs included. Nothing
    is deleted. ``source`` must hold at most one row per key (see
    ``latest_per_key``). One anti join on the keys plus a union, written by
    the caller as a new table version, since Parquet has no in-place merge.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return source.select(*target.columns).unionByName(kept)


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in ``order``.

    Meant for small dimension sets (one row per distinct code): the numbering
    is a single ordered pass, so feed it distinct values, never raw history.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias(name), *df.columns)


def version_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     carry: Sequence[str] = (), split_by: str | None = None,
                     grain: str = "hour") -> DataFrame:
    """Number each key's rows in ``order`` and attach neighbour values.

    Adds ``version_no`` (1-based), ``is_last``, and for each column in
    ``carry`` a ``prev_<c>`` and ``next_<c>`` column holding the previous and
    next row's value within the key.

    With ``split_by`` (a timestamp column that is never NULL and is the
    first sort key, ascending) a key's rows are not sent to one task:

    1. windows run per (key, time bucket), giving local numbers and
       neighbours;
    2. each (key, bucket) contributes one small row - its size and its first
       and last row's values;
    3. a window per key over those bucket rows gives each bucket's offset and
       its neighbouring buckets' edge values;
    4. joined back on (key, bucket), local values become global ones.

    The only shuffle of full rows is the first one, on (key, bucket); a key
    holding a large share of the rows is spread over its buckets.
    """
    if split_by is None:
        w = Window.partitionBy(*_cols(keys)).orderBy(*order)
        out = df.withColumn("version_no", F.row_number().over(w))
        out = out.withColumn("is_last", F.lead(F.lit(1)).over(w).isNull())
        for c in carry:
            out = (out.withColumn(f"prev_{c}", F.lag(F.col(c)).over(w))
                      .withColumn(f"next_{c}", F.lead(F.col(c)).over(w)))
        return out

    part = [*keys, "__bucket"]
    local = Window.partitionBy(*part).orderBy(*order)
    rows = (df.withColumn("__bucket", wall_clock_prefix(split_by, grain))
              .withColumn("__r", F.row_number().over(local))
              .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    for c in carry:
        rows = (rows.withColumn(f"__lag_{c}", F.lag(F.col(c)).over(local))
                    .withColumn(f"__lead_{c}", F.lead(F.col(c)).over(local)))
    edge = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.struct(F.lit(1).alias("_"))
    buckets = (rows.where((F.col("__r") == 1) | (F.col("__r") == F.col("__n")))
                   .groupBy(*part)
                   .agg(F.max("__n").alias("__size"),
                        F.first(F.when(F.col("__r") == 1, edge), ignorenulls=True).alias("__first"),
                        F.first(F.when(F.col("__r") == F.col("__n"), edge),
                                ignorenulls=True).alias("__last")))
    per_key = Window.partitionBy(*_cols(keys)).orderBy("__bucket")
    buckets = buckets.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        F.col("__bucket").alias("__b"),
        F.coalesce(F.sum("__size").over(per_key.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
        F.lag("__last").over(per_key).alias("__prev_last"),
        F.lead("__first").over(per_key).alias("__next_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{i}")) for i, k in enumerate(keys)]
    cond.append(F.col("__bucket") == F.col("__b"))
    out = rows.join(buckets, cond)
    out = out.withColumn("version_no", (F.col("__r") + F.col("__offset")).cast("int"))
    out = out.withColumn("is_last", (F.col("__r") == F.col("__n")) & F.col("__next_first").isNull())
    for c in carry:
        out = (out.withColumn(f"prev_{c}", F.when(F.col("__r") > 1, F.col(f"__lag_{c}"))
                                            .otherwise(F.col("__prev_last").getField(c)))
                  .withColumn(f"next_{c}", F.when(F.col("__r") < F.col("__n"), F.col(f"__lead_{c}"))
                                            .otherwise(F.col("__next_first").getField(c))))
    return out.drop("__bucket", "__r", "__n", "__offset", "__prev_last", "__next_first", "__b",
                    *[f"__k_{i}" for i in range(len(keys))],
                    *[f"__lag_{c}" for c in carry], *[f"__lead_{c}" for c in carry])


def latest_time_before(events: DataFrame, times: DataFrame, keys: Sequence[str], at: str, time: str,
                       name: str, grain: str = "day") -> DataFrame:
    """Each event with its key's greatest ``time`` at or before ``at``, as column ``name``.

    ``name`` is NULL where the key has no such time. Events aren't paired with times:
    both are read in one order per (key, time bucket), and one small row per bucket
    carries its last time to the following ones, so a key with very many times is
    spread over tasks. NULL keys are one key; ``at`` must not be NULL.
    """
    marks = (times.where(F.col(time).isNotNull())
             .select(*keys, F.col(time).alias("__at"), F.col(time).alias("__time")).distinct())
    rows = (events.withColumn("__at", F.col(at)).unionByName(marks, allowMissingColumns=True)
            .withColumn("__bucket", wall_clock_prefix("__at", grain)))
    # All rows of one moment see each other, so a time equal to the event's counts.
    upto = Window.partitionBy(*keys, "__bucket").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("__local", F.max("__time").over(upto)).where(F.col("__time").isNull())
    earlier = Window.partitionBy(*[f"__k_{i}" for i in range(len(keys))]).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = (rows.groupBy(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)], F.col("__bucket").alias("__b"))
               .agg(F.max("__time").alias("__last")).withColumn("__earlier", F.max("__last").over(earlier)))
    same = [F.col(k).eqNullSafe(F.col(f"__k_{i}")) for i, k in enumerate(keys)]
    return (found.join(buckets, [*same, F.col("__bucket") == F.col("__b")])
            .select(*events.columns, F.coalesce("__local", "__earlier").alias(name)))


def exact_duplicates(df: DataFrame, name: str) -> DataFrame:
    """One row: total rows, distinct rows (NULL equal to NULL) and duplicates.

    Grouping on every column pre-aggregates map-side, so repeated rows are
    collapsed before the shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    stats = per_row.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return stats.select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))
