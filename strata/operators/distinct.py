"""Exact distinct counts that add up from night to night.

Integer ids become bits of bitmaps, one for each range of 32,768 ids. Bitmaps of
several nights merge by OR, so a count over all of them needs no id again. A group's
ids reach other tasks as a few bitmaps, however often they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_bitmaps(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """(by, id_range, ids): the integer ids of each group as bitmaps; NULL ids are left out."""
    return (df.where(F.col(id_col).isNotNull())
              .groupBy(*by, F.bitmap_bucket_number(id_col).alias("id_range"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("ids")))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap for each group and range of ids."""
    by = [c for c in bitmaps.columns if c != "ids"]
    return bitmaps.groupBy(*by).agg(F.bitmap_or_agg("ids").alias("ids"))


def distinct_counts(bitmaps: DataFrame, name: str) -> DataFrame:
    """(by, ``name``): the number of different ids of each group."""
    by = [c for c in bitmaps.columns if c not in ("ids", "id_range")]
    return merge_bitmaps(bitmaps).groupBy(*by).agg(F.sum(F.bitmap_count("ids")).alias(name))
