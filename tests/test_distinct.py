"""Distinct counts kept as bitmaps against counting all ids."""

import os
import random

from pyspark.sql import functions as F

from strata.functions.json import as_bigint
from strata.operators.distinct import distinct_bitmaps, distinct_counts, merge_bitmaps
from strata.plans import detail, jobs
from strata.sources.sinks import read_history
from strata.sources.tables import table_path


def test_counts_of_joined_nights_equal_counting_everything(spark):
    rng = random.Random(1)
    ids = [0, 1, -1, 32767, 32768, 32769, -40000, 2**62, -(2**63), 2**63 - 1, None] + list(range(200))
    nights = [[(rng.choice(["a", "b", None]), rng.choice(ids)) for _ in range(150)] for _ in range(4)]
    stored = None
    for night in nights:
        new = distinct_bitmaps(spark.createDataFrame(night, "unit string, id bigint"), ["unit"], "id")
        stored = new if stored is None else merge_bitmaps(stored.unionByName(new))
    want = {}
    for unit, i in sum(nights, []):
        want.setdefault(unit, set()).update([i] if i is not None else [])
    assert {r.unit: r.n for r in distinct_counts(stored, "n").collect()} == {u: len(s) for u, s in want.items()}


def test_units_after_two_runs(spark, data_root, tmp_path):
    base, wh = os.path.join(data_root, "odd"), str(tmp_path / "wh")
    first = sorted(tuple(r) for r in jobs.run_distinct_disciplines(spark, base, wh, "r1").collect())
    units = read_history(spark, [table_path(base, "unit_history")], f"{wh}/unit_history")
    want = (detail.unit_discipline_rows(units).groupBy("fak_id").agg(F.count_distinct(as_bigint("e.id")).alias("n"))
            .where("n > 0").collect())
    assert first == sorted(tuple(r) for r in want)
    assert sorted(tuple(r) for r in jobs.run_distinct_disciplines(spark, base, wh, "r2").collect()) == first
