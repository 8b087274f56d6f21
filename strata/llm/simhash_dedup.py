"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint takes, bit by bit, the majority over the
hashes of its word shingles. Documents link when their fingerprints differ in
at most ``RADIUS`` bits; linked documents form groups.

Finding the links never compares every fingerprint with every other:

* The 64 bits are cut into six blocks. Two fingerprints that differ in at most
  three bits agree on at least three whole blocks, so each fingerprint goes to
  one shard per choice of three blocks, and every link is found in some shard.
* Each shard is a BK-tree: a node's children are keyed by their Hamming
  distance to it. A search follows only the edges whose distance lies within
  the radius of the query's own distance to the node.
* Shards travel through a shuffle, not a broadcast: together they grow with
  the corpus. Equal fingerprints are reduced to one before that, so exact
  copies, however many, cost one tree node.
* A shard returns one link per linked fingerprint (to the first of its
  cluster), never all pairs; joining the clusters of all shards gives the same
  groups as all pairs would.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import components_by_shared_attribute
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BLOCKS = (11, 11, 11, 11, 10, 10)
# Candidate (query, node) pairs examined at once in a tree search.
SEARCH_PAIRS = 1 << 19
# A fingerprint is popular if more than one in so many rows has it.
POPULAR_SHARE = 10_000
# Keys of rows to drop are broadcast up to this many.
BROADCAST_IDS = 1_000_000


def _shard_masks() -> list[int]:
    ends = np.cumsum(BLOCKS)
    blocks = [((1 << width) - 1) << int(end - width)
              for width, end in zip(BLOCKS, ends, strict=True)]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [int(np.uint64(m).astype(np.int64)) for m in masks]


SHARD_MASKS = _shard_masks()


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Texts
    with fewer words than a shingle hash their whole word sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(hashes) // 8
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, simhash): each row's fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))

    def batches(stream):
        for batch in stream:
            prints = np.array([simhash(t, shingle_words) for t in batch.column(2).to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_hash", "simhash"])

    return rows.mapInArrow(batches, "doc_id bigint, text_hash bigint, simhash bigint")


def build_trees(prints: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over distinct fingerprints, one for each run of equal ``first``.

    ``first[i]`` is the index of the first fingerprint of i's tree, its root.
    Returns the edges sorted by key, and their children; an edge's key is
    parent * 65 + distance. All trees grow together, one level a pass.
    """
    waiting = np.flatnonzero(first != np.arange(len(prints)))
    at = first[waiting]
    keys, children = [], []
    while len(waiting):
        edge = at * 65 + np.bitwise_count(prints[waiting] ^ prints[at])
        key, lead, group = np.unique(edge, return_index=True, return_inverse=True)
        child = waiting[lead]
        keys.append(key)
        children.append(child)
        at = child[group]
        left = waiting != at
        waiting, at = waiting[left], at[left]
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order]


def search_trees(prints: np.ndarray, first: np.ndarray, radius: int = RADIUS):
    """Yield (query, match) index arrays: for each fingerprint, those of its own
    tree within ``radius`` bits. Bounded numbers of pairs are examined at once."""
    keys, children = build_trees(prints, first)
    everyone = np.arange(len(prints))
    stack = [(everyone[i:i + SEARCH_PAIRS], first[i:i + SEARCH_PAIRS])
             for i in range(0, len(prints), SEARCH_PAIRS)]
    while stack:
        query, node = stack.pop()
        distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        hit = (distance <= radius) & (query != node)
        if hit.any():
            yield query[hit], node[hit]
        low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 1))
        high = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), "right")
        count = high - low
        total = int(count.sum())
        if total:
            offset = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            next_query = np.repeat(query, count)
            next_node = children[np.repeat(low, count) + offset]
            stack.extend((next_query[i:i + SEARCH_PAIRS], next_node[i:i + SEARCH_PAIRS])
                         for i in range(0, total, SEARCH_PAIRS))


def cluster(prints: np.ndarray, first: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the smallest index linked to it within its tree."""
    label = np.arange(len(prints))
    for a, b in search_trees(prints, first, radius):
        while True:
            la, lb = label[a], label[b]
            apart = la != lb
            if not apart.any():
                break
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
            while (label[label] != label).any():
                label = label[label]
    return label


def _shard_links(radius: int):
    """Arrow batches sorted by shard in, one (member, attr) row per linked
    fingerprint out: the fingerprint and the first one of its cluster."""

    def links(shard: np.ndarray, prints: np.ndarray):
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        sizes = np.diff(np.r_[starts, len(shard)])
        shared = np.repeat(sizes > 1, sizes)
        if not shared.any():
            return None
        prints = prints[shared]
        sizes = sizes[sizes > 1]
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        label = cluster(prints, first, radius)
        linked = np.bincount(label, minlength=len(label))[label] > 1
        if not linked.any():
            return None
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)),
             pa.array(prints[label[linked]].view(np.int64))], ["member", "attr"])

    def batches(stream):
        held = [np.empty(0, np.int64)] * 3
        for batch in stream:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
            # The last shard may go on in the next batch.
            edge = (held[0] != held[0][-1]) | (held[1] != held[1][-1])
            whole = int(edge.sum())
            if whole:
                yield from ready([h[:whole] for h in held])
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield from ready(held)

    def ready(rows):
        table, shard, prints = rows
        _, shard = np.unique(np.stack([table.astype(np.int64), shard]), axis=1,
                             return_inverse=True)
        found = links(shard.ravel(), prints.view(np.uint64))
        if found is not None:
            yield found

    return batches


def _join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for each key and, as ``copies``,
    how many rows share it.

    Popular keys meet their rows in a broadcast, so no task gets all rows of a large
    group. There are fewer than POPULAR_SHARE of them, whatever the input.
    """
    total = table.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    is_popular = F.col("copies") * POPULAR_SHARE > total
    popular = F.broadcast(table.where(is_popular).drop("copies"))
    return rows.join(popular, key).unionByName(
        rows.join(popular, key, "left_anti").join(table.where(~is_popular).drop("copies"), key))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, simhash, group, component_id) of every row; ``group`` is
    the group's smallest fingerprint."""
    if not 0 <= radius <= 3:
        raise ValueError("the shards find links of at most three differing bits")
    checkpoint_dir(docs.sparkSession)
    # Each text is hashed once; later steps read these narrow rows.
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    masked = F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in SHARD_MASKS])
    shards = (firsts.select("simhash", F.posexplode(masked).alias("table", "shard"))
                    .select("table", "shard", "simhash"))
    links = (shards.repartition("table", "shard").sortWithinPartitions("table", "shard")
                   .mapInArrow(_shard_links(radius), "member bigint, attr bigint")
                   .distinct().checkpoint())
    groups = (components_by_shared_attribute(links.select("member"), links)
              .withColumnRenamed("member", "simhash").withColumnRenamed("component", "group"))
    names = (groups.join(firsts, "simhash")
                   .groupBy("group").agg(F.min("first_id").alias("group_id")))
    named = (firsts.join(groups.join(names, "group"), "simhash", "left")
                   .select("simhash", F.coalesce("group", "simhash").alias("group"),
                           F.coalesce("group_id", "first_id").alias("component_id"), "copies").checkpoint())
    return _join_spread(prints, named, "simhash")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most
    ``radius`` (up to 3) differing bits. NULL texts count as empty; texts
    without words have fingerprint zero and link like any other. Rows that
    repeat a doc_id are kept. A row without a doc_id joins its group but never
    names it; a group without any id has a NULL component_id.
    """
    return _grouped(docs, id_col, text_col, shingle_words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest
    id, a row without an id only where none has one.

    Rows are told apart by id and text, so a different text that shares a dropped
    row's id stays. Of repeated rows one stays. All texts without words, NULL among
    them, are one group.
    """
    rows = _grouped(docs, id_col, text_col, SHINGLE_WORDS, RADIUS).checkpoint()
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # One row for each group of more than one row, with the row that stays.
    large = rows.groupBy("group").agg(F.min(key).alias("kept"), F.count("*").alias("copies")).where("copies > 1").checkpoint()
    same = rows.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    kept = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").eqNullSafe(F.col("kept"))
    decided = _join_spread(same, large, "group").select("doc_id", "text_hash", "rows", kept.alias("stays")).checkpoint()

    def rows_in(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        if keys.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
            keys = F.broadcast(keys)  # spares the texts a shuffle
        return docs.join(keys, docs[id_col].cast("bigint").eqNullSafe(keys["__id"])
                         & (F.xxhash64(docs[text_col]) == keys["__hash"]), how)

    repeated = decided.where("stays AND rows > 1")
    result = rows_in(decided.where("NOT stays OR rows > 1"), "left_anti").select(*docs.columns)
    if repeated.limit(1).count():
        result = result.unionByName(rows_in(repeated, "left_semi").select(*docs.columns)
                                    .dropDuplicates([id_col, text_col]))
    return result


def documents_near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
