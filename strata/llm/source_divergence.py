"""Which words set a source apart, and how far sources are from each other.

Counting words comes first, by sorting pointers. Each task takes the UTF-8 bytes of
its texts as they lie in the Arrow buffers and points to every start of a word. The
pointers are sorted by what they point to, eight bytes at a time; only words that
agree so far and go on are looked at again. Equal words then lie side by side, and
each run of them gives the number of documents and of occurrences by source. Words
become strings only once for each run.

Spark adds up the runs of all tasks. Sources are then compared by the smoothed
frequencies of the words that enough documents of their language use, in whole
numbers, so that results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Bytes of text whose pointers are sorted at once; a longer text is alone.
SLICE_BYTES = 8 << 20
# Words of more bytes are compared whole.
LONG_WORD = 64
# Languages and their sources are broadcast up to this many sources in all.
BROADCAST_SOURCES = 100_000
# Numbers compared at once when sources are compared.
MATRIX_SIZE = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
# Letters: A-Z, a-z and every byte of a character beyond ASCII.
LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = (_BYTES + 32 * _UPPER).astype(np.uint8)
# The leading n bytes of a big-endian number, for n from 0 to 8.
LEADING = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``; texts begin at ``offsets``, whose last is the end."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = LETTER[data]
    begins = letter[1:] & ~letter[:-1]
    stops = letter[:-1] & ~letter[1:]
    # A word doesn't go on in the next text.
    seam = offsets[letter[offsets] & letter[offsets + 1]]
    begins[seam] = stops[seam] = True
    return np.flatnonzero(begins), np.flatnonzero(stops)


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in order of their words, and for each whether its word differs
    from the one before."""
    eight = np.ndarray(len(data) + 1, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]).data, strides=(1,))

    def key(pointers, depth):
        at = starts[pointers] + depth
        return eight[at].astype(np.uint64) & LEADING[np.minimum(ends[pointers] - at, 8)]

    begin = key(np.arange(len(starts)), 0)
    order = np.argsort(begin)
    begin = begin[order]
    new = np.r_[True, begin[1:] != begin[:-1]][:len(order)]
    depth, places = 8, np.arange(len(order))
    while True:
        # Words that fill their last eight bytes may go on; each run of equal beginnings is
        # sorted by itself, the words that end here first.
        run = np.cumsum(new)[places]
        full = ends[order[places]] - starts[order[places]] >= depth
        places, run = places[full], run[full]
        if not len(places):
            return order, new
        pointers = order[places]
        if depth < LONG_WORD:
            rest = key(pointers, depth)
        else:
            whole = [data[a:b].tobytes() for a, b in zip(starts[pointers], ends[pointers], strict=True)]
            rest = np.unique(np.array(whole, object), return_inverse=True)[1]
            depth = len(data)
        by = np.lexsort((rest, run))
        order[places], rest = pointers[by], rest[by]
        new[places] |= np.r_[True, (rest[1:] != rest[:-1]) | (run[1:] != run[:-1])]
        depth += 8


def count_runs(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[list[bytes], ...]:
    """(words, groups, documents, occurrences): one entry for each word and group.

    ``group`` numbers the group of each text.
    """
    starts, ends = word_pointers(data, offsets)
    by_group = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group))
    text = place[np.searchsorted(offsets, starts, "right") - 1]
    order, new = sort_pointers(data, starts, ends)
    # Texts are numbered group by group, so one sort puts each word's groups side by side.
    word_text = np.sort((np.cumsum(new) - 1) * len(group) + text[order])
    word, member = np.divmod(word_text, max(len(group), 1))
    member = group[by_group][member]
    other_text = np.r_[True, np.diff(word_text) != 0][:len(word)]
    opens = np.flatnonzero(np.r_[True, (np.diff(word) != 0) | (np.diff(member) != 0)][:len(word)])
    if not len(opens):
        return [], opens, opens, opens
    documents = np.add.reduceat(other_text.astype(np.int64), opens)
    occurrences = np.diff(np.r_[opens, len(word)])
    first = order[new]
    buffer = data.tobytes()
    words = [buffer[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return [words[i] for i in word[opens].tolist()], member[opens], documents, occurrences


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, occurrences) of every word of ``docs``.

    Words are runs of letters and characters beyond ASCII, A-Z lower-cased. NULL
    text, lang and source count as empty strings; repeated rows count each.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def batches(stream):
        for batch in stream:
            lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            text = batch.column(2).cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            row = 0
            while row < len(text):
                upto = max(int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1, row + 1)
                words, member, documents, occurrences = count_runs(
                    LOWER[data[offsets[row]:offsets[upto]]], offsets[row:upto + 1] - offsets[row], group[row:upto])
                member = np.divmod(member, len(source.dictionary))
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(member[0])), source.dictionary.take(pa.array(member[1])),
                     pa.array(words, pa.string()), pa.array(documents), pa.array(occurrences)],
                    ["lang", "source", "term", "documents", "occurrences"])
                row = upto

    counted = rows.mapInArrow(batches, "lang string, source string, term string, documents bigint, occurrences bigint")
    return counted.groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _smoothed(count: Column, total: Column, terms: Column) -> Column:
    """Frequency of a word in parts of ``SCALE``, as if each word occurred twice more."""
    wide = "decimal(20,0)"
    share = F.call_function("div", count.cast(wide) * F.lit(SCALE).cast("decimal(10,0)") + F.lit(2 * SCALE).cast(wide),
                            (total + 2 * terms).cast(wide))
    return share + 1


def _pair_sums(kept: DataFrame) -> DataFrame:
    """(lang, a, b, value): how far the sources numbered a < b of a language are apart.

    ``kept`` has one row for each word: ``lang``, ``absent`` with each source's
    frequency of a word it lacks, and ``present``, the (place, frequency) of those
    that have it. A task adds up all its words before it returns anything.
    """

    def batches(stream):
        sums = {}
        for batch in stream:
            lang = batch.column(0).dictionary_encode()
            for code, name in enumerate(lang.dictionary.to_pylist()):
                rows = batch.filter(pa.array(lang.indices.to_numpy() == code))
                absent = np.array(rows.column(1)[0].as_py(), np.int64)
                present = rows.column(2)
                size = present.value_lengths().to_numpy()
                place, value = (c.to_numpy() for c in present.flatten().flatten())
                word = np.repeat(np.arange(len(size)), size)
                total = sums.setdefault(name, np.zeros((len(absent), len(absent)), np.int64))
                step = max(MATRIX_SIZE // len(absent), 1)
                for low in range(0, len(size), step):
                    share = np.tile(absent, (min(step, len(size) - low), 1))
                    here = (word >= low) & (word < low + step)
                    share[word[here] - low, place[here]] = value[here]
                    for a in range(len(absent) - 1):
                        p, q = share[:, a:a + 1], share[:, a + 1:]
                        total[a, a + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for name, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a.astype(np.int32)),
                                              pa.array(b.astype(np.int32)), pa.array(total[a, b])],
                                             ["lang", "a", "b", "value"])

    parts = kept.select("lang", "absent", "present").mapInArrow(batches, "lang string, a int, b int, value bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    Only words that at least ``min_documents`` documents of the language hold count.
    With p and q a word's smoothed frequencies in two places, in parts of ``SCALE``,
    its distance is (p - q)^2 / (p + q), rounded down.

    Part ``pair`` has a row for each other source of the language, with the distance
    summed over all words (0 if no word counts). Part ``term`` has the ``top_terms``
    words that the source uses more often than its language does, by their distance.
    Ranks start at 1; equal values are ranked by item. Every source that occurs has
    its pairs, even without words. NULL text, lang and source count as empty strings.
    """
    checkpoint_dir(docs.sparkSession)
    # One row for each word that counts, with its uses by source: no more than the
    # language has sources, of which every pair is returned.
    words = (term_counts(docs).groupBy("lang", "term")
             .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("lang_count"),
                  F.collect_list(F.struct("source", "occurrences")).alias("uses"))
             .where(F.col("documents") >= min_documents).drop("documents").checkpoint())
    totals = (words.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source")
                   .agg(F.sum("use.occurrences").alias("total")))
    sources = (docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
                   .join(totals, ["lang", "source"], "left").fillna(0, ["total"]))
    # One row for each language, its sources in order.
    langs = (sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
                    .join(words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total")),
                          "lang", "left").checkpoint())
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    terms = F.col("terms")
    used = langs.where(terms > 0).select(
        "lang", "terms", "lang_total", "sources", F.col("sources.source").alias("names"),
        F.transform("sources", lambda s: _smoothed(F.lit(0), s["total"], terms)).alias("absent"))

    def share(use):
        place = F.array_position("names", use["source"]).cast("int") - 1
        return F.struct(place.alias("place"), use["source"].alias("source"), _smoothed(
            use["occurrences"], F.get("sources", place)["total"], terms).alias("p"))

    shares = words.join(F.broadcast(used) if few else used, "lang").select(
        "lang", "term", "absent", F.transform("uses", share).alias("present"),
        _smoothed(F.col("lang_count"), F.col("lang_total"), terms).alias("q"))

    sums = _pair_sums(shares.withColumn("present", F.transform("present", lambda u: F.struct(u["place"], u["p"])))).checkpoint()
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = langs.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
    pairs = (named.select("lang", "source", "a", F.posexplode("sources.source").alias("b", "item"))
                  .where(F.col("a") != F.col("b")).join(both, ["lang", "a", "b"], "left")
                  .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    p, q = F.col("use.p"), F.col("q")
    distinctive = (shares.select("lang", "term", "q", F.explode("present").alias("use")).where(p > q)
                         .select("lang", "use.source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                 F.call_function("div", (p - q) * (p - q), p + q).alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = distinctive.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(top)


def documents_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and the words that set each apart."""
    return divergence(read_table(spark, base_dir, "documents", ["lang", "source", "text"]))
