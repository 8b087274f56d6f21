"""Flattening nested JSON arrays into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.json import parse_array


def explode_json_array(df: DataFrame, text: str | Column, element: StructType,
                       alias: str = "e", position: str | None = None) -> DataFrame:
    """One row per element of a JSON array held as text, parent columns kept.

    A NULL, non-array or empty value drops the parent row. The array is
    parsed once and exploded once, so fields of one element stay together.
    With ``position`` the 1-based element index is added under that name.
    """
    parsed = parse_array(text, element)
    if position is None:
        return df.select("*", F.explode(parsed).alias(alias))
    return (df.select("*", F.posexplode(parsed).alias("__pos", alias))
              .withColumn(position, (F.col("__pos") + 1).cast("int"))
              .drop("__pos"))


def explode_nested(df: DataFrame, parent: str, child_field: str, alias: str) -> DataFrame:
    """Second-level flatten: one row per element of ``parent.child_field``."""
    return df.select("*", F.explode(F.col(parent).getField(child_field)).alias(alias))


def explode_zipped(df: DataFrame, left: Column, right: Column, alias: str = "z") -> DataFrame:
    """Expand two arrays side by side by position, padding the shorter with NULL.

    NULL arrays count as empty, so one missing side does not lose the other.
    The struct ``alias`` has fields ``l`` and ``r``.
    """
    empty_l = F.coalesce(left, F.array())
    empty_r = F.coalesce(right, F.array())
    zipped = F.arrays_zip(empty_l.alias("l"), empty_r.alias("r"))
    return df.select("*", F.explode(zipped).alias(alias))
