"""Joins with SQL semantics that the DataFrame API does not spell directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` where ``col NOT IN (SELECT other_col FROM other)``.

    SQL meaning is kept: a single NULL in ``other`` empties the result, and a
    NULL ``col`` survives only when ``other`` is empty. The bulk of the work
    is a hash anti join on the key, which shuffles both sides by the key
    instead of broadcasting ``other`` as a null-aware anti join must. The two
    NULL rules become one-row gates (a global aggregate), which never grow.
    """
    values = other.select(F.col(other_col).alias("__v")).distinct()
    stats = values.agg(F.count(F.lit(1)).alias("__rows"),
                       F.count_if(F.col("__v").isNull()).alias("__nulls"))
    kept = (df.where(F.col(col).isNotNull())
              .join(values.where(F.col("__v").isNotNull()), F.col(col) == F.col("__v"), "left_anti")
              .join(F.broadcast(stats.where(F.col("__nulls") == 0)), how="left_semi"))
    null_keys = (df.where(F.col(col).isNull())
                   .join(F.broadcast(stats.where(F.col("__rows") == 0)), how="left_semi"))
    return kept.unionByName(null_keys)
