"""Document fingerprints from statistically improbable features.

A feature is a window of ``WINDOW`` bytes. The entropy of a window's bytes says
how common windows like it are: ranks come from a histogram of window entropies
over the whole corpus, rarest first. Of every ``WINDOW`` neighbouring windows
the rarest (the leftmost of equals) gets a vote, and windows with at least
``MIN_VOTES`` votes (fewer in short texts) are selected. Their hashes fill a chain of Bloom filters;
when one holds its share of features, the next begins. The chain, in hex, is
the fingerprint, so equal texts have equal ones.

Two fingerprints are alike by the share of bits that their filters have in
common beyond what chance gives, relative to the most they could share.

Texts are processed in blocks with ``WINDOW - 1`` zero bytes between them. No
window then reaches two texts, and short texts have windows too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

WINDOW = 32
MIN_VOTES = 12
LEVELS = 256  # entropy levels of the histogram
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 4
BLOCK_BYTES = 1 << 18
# Documents in one range of ids, which a task reads in order.
RANGE_ROWS = 5_000
# Ranges grow beyond that rather than outnumber this; tasks stream them either way.
MAX_RANGES = 20_000

_COUNTS = np.arange(WINDOW + 1)
# n log2 n in fixed point, so that a window's entropy doesn't depend on its place.
_WEIGHT = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 12)).astype(np.int32)
_STEP = np.diff(_WEIGHT, prepend=0).astype(np.int32)
_rng = np.random.default_rng(20)
_MULTIPLIERS = _rng.integers(0, 1 << 63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of every window of ``data``, from 0 (one byte only)."""
    ahead = np.ones(len(data), np.uint8)  # equal bytes in the window that starts here
    behind = np.ones(len(data), np.uint8)  # and in the one that ends here
    for gap in range(1, WINDOW):
        equal = data[gap:] == data[:-gap]
        ahead[:-gap] += equal
        behind[gap:] += equal
    n = len(data) - WINDOW + 1
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[:n - 1]]
    first = _WEIGHT[np.bincount(data[:WINDOW], minlength=256)].sum()
    total = first + np.concatenate([[0], np.cumsum(change, dtype=np.int64)])
    return ((_WEIGHT[WINDOW] - total) * (LEVELS - 1) // _WEIGHT[WINDOW]).astype(np.uint8)


def blocks(texts: list[bytes]):
    """(first, last, bytes, starts): runs of texts put end to end between zero bytes."""
    gap, first = b"\0" * (WINDOW - 1), 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= BLOCK_BYTES):
            size += len(texts[last]) + WINDOW - 1
            last += 1
        data = np.frombuffer(gap + gap.join(texts[first:last]) + gap, np.uint8)
        lengths = np.array([len(t) + WINDOW - 1 for t in texts[first:last]])
        yield first, last, data, np.cumsum(lengths) - lengths
        first = last


def _selected(rank: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows with enough votes; ``starts`` are the first windows of the texts."""
    n = len(rank)
    key = rank.astype(np.int64) * n + np.arange(n)
    low, width = key, 1
    while width < WINDOW:  # the minimum of each window's WINDOW successors, by doubling
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    within = text[:len(low)] == text[WINDOW - 1:]
    votes = np.bincount(low[within] % n, minlength=n)
    # Short texts have few windows, so fewer votes do.
    enough = np.clip(np.bincount(text) // 16 - 1, 1, MIN_VOTES)
    return np.flatnonzero(votes >= enough[text])


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters (rows of 64-bit words) of each text; none for an empty one."""
    out = []
    for first, last, data, starts in blocks(texts):
        present = np.array([bool(t) for t in texts[first:last]])
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
        # An empty text has no windows of its own: all its bytes are zero.
        chosen = _selected(ranks[entropy_levels(data)], starts)
        text = np.searchsorted(starts, chosen, "right") - 1
        chosen, text = chosen[present[text]], text[present[text]]
        mixed = (windows[chosen].astype(np.uint64) + np.uint64(1)) @ _MULTIPLIERS
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(29)
        # Features that occur twice in a text count once.
        order = np.lexsort((chosen, mixed, text))
        new = np.r_[True, (mixed[order][1:] != mixed[order][:-1]) | (text[order][1:] != text[order][:-1])]
        kept = np.sort(order[new[:len(order)]])
        mixed, text = mixed[kept], text[kept]
        count = np.bincount(text, minlength=last - first)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        filters = np.where(present, np.maximum(1, -(-count // FILTER_FEATURES)), 0)
        at = np.cumsum(filters) - filters
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for i in range(HASHES):
            bits[at[text] + place // FILTER_FEATURES,
                 (mixed >> np.uint64(i * 11)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        out.extend(packed[a:a + n] for a, n in zip(at, filters, strict=True))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 (no more than chance) to 1 (equal) for two chains of filters.

    Each filter of the shorter chain counts with its best match in the other.
    Empty chains are like each other only.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_a = np.bitwise_count(a).sum(axis=1, dtype=np.int64)
    ones_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    if not ones_a.sum() or not ones_b.sum():
        return float(ones_a.sum() == ones_b.sum())
    best = []
    for row, ones in zip(a, ones_a, strict=True):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = ones * ones_b / FILTER_BITS
        most = np.minimum(ones, ones_b)
        best.append(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return float(np.average(best, weights=np.maximum(ones_a, 1)))


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level over all windows of all texts, 0 for the rarest.

    Levels that never occur rank last.
    """

    def count(stream):
        seen = np.zeros(LEVELS, np.int64)
        for batch in stream:
            texts = [t for t in batch.column(0).to_pylist() if t]
            for _, _, data, _ in blocks(texts):
                seen += np.bincount(entropy_levels(data), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "n"])

    rows = (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "level bigint, n bigint")
                .groupBy("level").agg(F.sum("n").alias("n")).collect())
    seen = np.zeros(LEVELS, np.int64)
    for r in rows:
        seen[r.level] = r.n
    order = np.lexsort((np.arange(LEVELS), np.where(seen > 0, seen, np.iinfo(np.int64).max)))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def in_id_order(docs: DataFrame) -> DataFrame:
    """(range, lent, id, doc_id, text): documents in ranges of ids, each led by
    the last document of the range before it (``lent``), the first range by the
    last document of all.

    So a task can go through a range in order and know every document's
    predecessor. A missing id orders before all others.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).cast("bigint").alias("id"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    ids = docs.select("id")
    parts = min(ids.count() // RANGE_ROWS + 1, MAX_RANGES)
    cuts = ids.select(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5],
                                          F.lit(20 * parts + 100))).head()[0] or []
    cuts = sorted({float(c) for c in cuts})
    ranges = Bucketizer(splits=[-np.inf, *(cuts or [0.0]), np.inf], inputCol="__id", outputCol="range")
    docs = ranges.transform(docs.withColumn("__id", F.col("id").cast("double"))).drop("__id")
    # One row for each range.
    tops = sorted((r["range"], r["top"]) for r in docs.groupBy("range").agg(F.max("id").alias("top")).collect())
    if not tops:
        return docs.select("range", F.lit(False).alias("lent"), "id", "doc_id", "text")
    loans = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    loans = docs.sparkSession.createDataFrame(loans, "id bigint, borrower double")
    home = F.struct(F.col("range"), F.lit(False).alias("lent"))
    loan = F.struct(F.col("borrower").alias("range"), F.lit(True).alias("lent"))
    places = F.when(F.col("borrower").isNull(), F.array(home)).otherwise(F.array(home, loan))
    return (docs.join(F.broadcast(loans), "id", "left")
                .select(F.explode(places).alias("p"), "id", "doc_id", "text").select("p.*", "id", "doc_id", "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare.

    The next document is the one with the next smaller doc_id, or the largest
    for the smallest. The edited text has the last half of its characters
    replaced by as many of the next document's first ones, or all it has.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. NULL texts count as empty; a row without doc_id
    comes after all others, and rows that share one follow each other by text.
    """
    checkpoint_dir(docs.sparkSession)
    ranks = entropy_ranks(docs)
    placed = in_id_order(docs)

    def compare(stream):
        next_text, next_digest = None, None
        for batch in stream:
            lent, ids, texts = (batch.column(i).to_pylist() for i in range(3))
            nexts = [next_text, *texts[:-1]]
            edited = [t[:len(t) - len(t) // 2] + (n or "")[:len(t) // 2]
                      for t, n in zip(texts, nexts, strict=True)]
            own = digests([t.encode() for t in texts], ranks)
            changed = digests([t.encode() for t in edited], ranks)
            rows = []
            for i, (is_lent, digest) in enumerate(zip(lent, own, strict=True)):
                if not is_lent:
                    rows.append((ids[i], len(texts[i]), edited[i], digest.tobytes().hex(),
                                 changed[i].tobytes().hex(), likeness(digest, changed[i]),
                                 likeness(digest, next_digest)))
                next_digest = digest
            next_text = texts[-1]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True),
                        [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                         pa.float64()], strict=True)],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited",
                     "near_next"])

    # Ascending ids: the next document in descending order is the row before.
    return (placed.repartition("range").sortWithinPartitions("range", F.desc("lent"), "id", "text")
                  .select("lent", "doc_id", "text")
                  .mapInArrow(compare, "doc_id bigint, n_chars bigint, edited string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")
                  .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                          "edited_fingerprint", "near_edited", "near_next"))


def documents_fingerprinted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rarity fingerprints of all documents, checked against edited texts."""
    return fingerprint_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
