"""Hilbert order and the shards cut from it; all rows are made up."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from strata.llm import hilbert_shards as hs


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbouring_cells(spark, dimensions, bits):
    cells = list(product(range(1 << bits), repeat=dimensions))
    names = [f"c{i}" for i in range(dimensions)]
    got = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names)).withColumn(
        "at", hs.curve_index([F.col(n) for n in names], bits)).collect()
    path = [r[:-1] for r in sorted(got, key=lambda r: r.at)]
    assert sorted(r.at for r in got) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in pairwise(path))


def made_docs(spark, n=2000):
    rng = random.Random(1)
    rows = [(i, rng.choice(["de", "en", "fr", None]), "hot" if rng.random() < 0.3 else f"s{rng.randrange(30)}",
             None if i == 5 else "é" * rng.randrange(2000)) for i in range(n)]
    return rows + [(None, None, None, ""), (7, "en", "hot", "x"), (7, "en", "hot", "x")]


def test_shards_are_even_and_gapless(spark):
    rows = made_docs(spark)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    got = hs.shard_report(docs.withColumn("shard", F.lit("replaced")), 40).collect()
    texts = {i: (t or "").encode() for i, _, _, t in rows if i != 7}
    assert len(got) == len(rows)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
               for r in got if r.doc_id != 7)
    counts = Counter(r.shard for r in got)
    assert sorted(counts) == list(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in counts.items() for k in range(n)}
    assert {r.law for r in got} == {"rows"} and {r.grown_shard for r in got} == {None}
    assert hs.shard_report(docs.limit(0)).count() == 0
    few = hs.shard_report(docs.limit(3), 40).collect()
    assert [r.slot for r in few] == [0, 0, 0] and len({r.shard for r in few}) == 3


def test_filters_skip_most_written_shards(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.random(), rng.randrange(10_000), f"s{rng.randrange(500)}") for i in range(6400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, quality double, size int, source string")
    hs.write_shards(hs.place_in_shards(docs, ["quality", "size", "source"], 64), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {tuple(r) for r in back.select(docs.columns).collect()} == set(rows)
    bounds = back.groupBy("shard").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("quality", "size", "source")
                                        for f in (F.min, F.max)]).collect()
    assert len(bounds) == 64
    # A random order would leave nearly every shard to read.
    for column, value in [("quality", 0.3), ("size", 7000), ("source", "s250")]:
        assert sum(b[f"min_{column}"] <= value <= b[f"max_{column}"] for b in bounds) < 32
