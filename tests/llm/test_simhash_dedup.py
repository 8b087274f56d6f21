import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import simhash_dedup as sd

# All texts here are made up for the tests.
WORDS = [f"w{i}" for i in range(400)]


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    n = max(1, len(words) - 2) if words else 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def plain_groups(rows):
    group = {i: {i} for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if (a ^ b).bit_count() <= 3 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(g) for i, g in group.items()}


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.choice([4, 30, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words).upper())
    texts += [None, "", " \n\t", "One", "one", "one two", "Über\x85x y\x1fz ß", texts[0], texts[0]]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = (spark.createDataFrame(rows, "doc_id bigint, text string")
            .withColumn("simhash", F.lit("kept apart")).withColumn("member", F.lit(None)))
    got = {r.doc_id: r for r in sd.near_duplicate_groups(docs).collect()}
    want = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{v:016x}" for i, v in want.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(list(want.items()))


def test_tree_search_finds_every_close_fingerprint():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 12, np.uint64)
    prints = np.unique(np.concatenate(
        [centre ^ (np.uint64(1) << rng.integers(0, 64, 12, np.uint64)) for _ in range(20)]
        + [rng.integers(0, 1 << 63, 200, np.uint64)]))
    found = {(int(a), int(b)) for q, m in sd.search_trees(prints, np.zeros(len(prints), np.int64))
             for a, b in zip(q, m, strict=True)}
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(close), strict=True) if a != b}


def test_links_of_three_bits_anywhere_share_a_shard():
    rng = random.Random(1)
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(bits & m == 0 for m in sd.SHARD_MASKS)


def test_one_document_of_each_group_stays(spark):
    text, other = " ".join(WORDS[:50]), " ".join(WORDS[60:120])
    alone = " ".join(WORDS[200:260])
    docs = spark.createDataFrame(
        [(3, text, "a"), (1, text, "b"), (2, other, "c"), (None, text, "d"),
         (3, alone, "shares the id of a dropped copy"), (7, "x y z", "repeated"), (7, "x y z", "repeated"),
         (None, "p q r", "no id"), (None, "p q r", "no id"), (None, None, "empty"), (9, " ", "empty with id")],
        "doc_id bigint, text string, component_id string")
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [
        "b", "c", "empty with id", "no id", "repeated", "shares the id of a dropped copy"]
    assert sd.near_duplicate_groups(docs.limit(0)).count() == 0
    assert sd.drop_near_duplicates(docs.limit(0)).count() == 0
