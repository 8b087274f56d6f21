"""Shares, cumulative trends and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import ratio, time_bucket_label, wall_clock_prefix
from strata.operators.history import latest_per_key, newest_first


def conditional_share(df: DataFrame, cond: Column, by: Sequence[str] = (),
                      names: tuple[str, str, str] = ("matching", "total", "ratio")) -> DataFrame:
    """Rows matching ``cond`` over all rows, overall or per group.

    A NULL condition counts as not matching. Without groups the result is a
    single row, with counts 0 and a NULL ratio on empty input.
    """
    matching, total, share = names
    agg = [F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(matching),
           F.count(F.lit(1)).cast("bigint").alias(total)]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.withColumn(share, ratio(matching, total))


def cumulative_share(df: DataFrame, ts: str, cond: Column, grain: str,
                     names: tuple[str, str, str, str], by: Sequence[str] = ()) -> DataFrame:
    """Cumulative row count and matching count per time bucket, with their ratio.

    With ``by`` each group of these columns (NULL is a value) has its own totals,
    and only the buckets in which it has rows.

    Each bucket reports the totals over all rows whose label is at most its
    own; the NULL label sorts last and so reports every row. Rows are first
    counted per bucket (partial aggregation before the shuffle), and only the
    bucket rows, one per label, are accumulated in label order. Labels sort
    in time order for every grain, so this equals a running count over the
    rows ordered by time, closed at each bucket.
    """
    label = names[0]
    per_bucket = (df.select(*by, time_bucket_label(F.col(ts), grain).alias(label),
                            F.coalesce(cond, F.lit(False)).alias("__hit"))
                    .groupBy(*by, label)
                    .agg(F.count(F.lit(1)).alias("__n"), F.count_if("__hit").alias("__m")))
    return accumulated_share(per_bucket, "__n", "__m", names, by)


def accumulated_share(per_bucket: DataFrame, rows: str, hits: str, names: tuple[str, str, str, str],
                      by: Sequence[str] = ()) -> DataFrame:
    """``cumulative_share`` from one row per bucket that counts its rows and matching rows."""
    label, total, matching, share = names
    upto = Window.partitionBy(*by).orderBy(F.col(label).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_bucket
            .select(*by, label,
                    F.sum(rows).over(upto).cast("bigint").alias(total),
                    F.sum(hits).over(upto).cast("bigint").alias(matching))
            .withColumn(share, ratio(matching, total)))


def running_totals(df: DataFrame, ts: str, cond: Column,
                   names: tuple[str, str] = ("running_total", "running_matching"),
                   bucket: str = "hour") -> DataFrame:
    """Per row: rows with ``ts`` at most this row's, and matching ones among them.

    Rows with equal ``ts`` share their values, and a NULL ``ts`` sorts after
    every timestamp. No global sort of the rows is needed:

    1. count rows per distinct ``ts`` (hot timestamps collapse map-side);
    2. total those counts per coarse time bucket and accumulate over the
       buckets, which are few, to get each bucket's opening offset;
    3. accumulate within each bucket over its distinct timestamps only;
    4. join the totals back to the rows on ``ts`` (NULL matching NULL).
    """
    total, matching = names
    per_ts = (df.select(F.col(ts).alias("__ts"), F.coalesce(cond, F.lit(False)).alias("__hit"))
                .groupBy("__ts")
                .agg(F.count(F.lit(1)).alias("__n"), F.count_if("__hit").alias("__m"))
                .withColumn("__b", wall_clock_prefix("__ts", bucket)))
    per_bucket = per_ts.groupBy("__b").agg(F.sum("__n").alias("__bn"), F.sum("__m").alias("__bm"))
    before = Window.orderBy(F.col("__b").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col("__b").alias("__ob"),
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__bm").over(before), F.lit(0)).alias("__om"))
    within = Window.partitionBy("__b").orderBy(F.col("__ts").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_ts = (per_ts
              .withColumn("__cn", F.sum("__n").over(within))
              .withColumn("__cm", F.sum("__m").over(within))
              .join(offsets, F.col("__b").eqNullSafe(F.col("__ob")))
              .select("__ts",
                      (F.col("__cn") + F.col("__on")).cast("bigint").alias(total),
                      (F.col("__cm") + F.col("__om")).cast("bigint").alias(matching)))
    return df.join(per_ts, F.col(ts).eqNullSafe(F.col("__ts"))).drop("__ts")


def daily_point_in_time(versions: DataFrame, key: str, ts: str, tiebreak: Sequence[str],
                        measures: dict[str, Column], day: str = "day") -> DataFrame:
    """Per day, measures summed over keys, each key in its state as of that day's end.

    Days are the dates on which any version was stored (rows without a
    timestamp are ignored). A key's state from a day on is its last version
    of that day (greatest ``ts``, then smallest ``tiebreak``, NULLs last).

    Days are never paired with keys. Each key contributes only on the days
    it changed: the difference between its new and previous measures. The
    differences are summed per day and accumulated over the days, which
    are few. Per-key work sees one row per day the key changed.
    """
    names = list(measures)
    rows = versions.where(F.col(ts).isNotNull()).withColumn("__day", F.to_date(ts))
    end_of_day = latest_per_key(rows, [key, "__day"], newest_first(ts, *tiebreak))
    values = end_of_day.select(key, "__day", *[F.coalesce(expr, F.lit(0)).alias(n)
                                               for n, expr in measures.items()])
    per_key = Window.partitionBy(key).orderBy("__day")
    changes = values.select("__day", *[(F.col(n) - F.coalesce(F.lag(n).over(per_key), F.lit(0)))
                                       .alias(n) for n in names])
    per_day = changes.groupBy("__day").agg(*[F.sum(n).alias(n) for n in names])
    upto = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(F.col("__day").cast("string").alias(day),
                          *[F.sum(n).over(upto).cast("bigint").alias(n) for n in names])
