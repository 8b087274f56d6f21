"""Passages that repeat themselves: runs of words with one period.

A run is a stretch of words that repeats its first ``period`` words at least
``MIN_EXPONENT`` times and can't be extended. Generated spam and broken crawls
are full of them; ``collapse_runs`` keeps one period of each.

Squares (a passage right after itself) are caught as words are appended. Every
completed block of 1, 2, 4, ... words has a catcher. Each appended word completes
a suffix as long as the block; a catcher looks only at the suffixes that end one
to two block lengths after its block. One that equals the block, and whose next
block agrees too, is a square, and squares of one period at neighbouring catchers
merge into a run. All comparisons look back, so the catchers of one size advance
over the appended words of many texts together, as arrays.

That takes one comparison for each word and block size, whatever the text. Blocks
are compared by hashes of their words; the words of a run are compared themselves
before it is reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from strata.llm.bpe import chunks

MIN_LENGTH = 6
MIN_EXPONENT = 4
RUN_TYPE = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of blocks made of two halves."""
    mixed = (left ^ (left >> np.uint64(29))) * _ODD + right
    return mixed ^ (mixed >> np.uint64(32))


def caught_squares(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (block, anchors, periods) for blocks of 1, 2, 4, ... words.

    The two blocks from each anchor on are repeated ``period`` words later, with
    block <= period < 2 * block. ``longest`` is the length of the longest text.
    """
    block, code = 1, words.astype(np.uint64) * _ODD  # code[i]: the block of words from i on
    while MIN_EXPONENT * block <= longest:
        caught = np.zeros(len(code) + block, bool)
        whole = len(code) // block * block
        rows = code[:whole].reshape(-1, block)
        caught[block:whole] = (rows[1:] == rows[:-1, :1]).ravel()
        if whole:
            caught[whole:len(code)] = code[whole:] == code[whole - block]
        at = np.flatnonzero(caught[:-block] & caught[block:])
        anchors = (at // block - 1) * block
        yield block, anchors, at - anchors
        code = _joined(code[:-block], code[block:])
        block *= 2


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH,
              min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in ``words``, numbers that stand for words.

    Every run has at least ``min_length`` words and ``min_exponent`` periods.
    """
    runs = []
    reach = np.zeros(len(words) + 1, np.int64)  # where the furthest run over each word ends
    for block, anchors, periods in caught_squares(words, longest):
        # Inside a run of a shorter period no longer one can be the shortest.
        new = reach[anchors] < anchors + 4 * block
        anchors, periods = anchors[new], periods[new]
        order = np.lexsort((anchors, periods))
        anchors, periods = anchors[order], periods[order]
        # Squares of one period at neighbouring catchers belong to one run.
        opens = np.r_[True, (np.diff(anchors) != block) | (np.diff(periods) != 0)][:len(anchors)]
        closes = np.r_[opens[1:], True][:len(anchors)]
        for first, last, period in zip(anchors[opens].tolist(), anchors[closes].tolist(), periods[opens].tolist(),
                                       strict=True):
            # The neighbouring catchers found no square, so the run ends within a block.
            low, high = max(first - block, 0), min(last + 3 * block, len(words) - period)
            apart = low + np.flatnonzero(words[low:high] != words[low + period:high + period])
            cut = np.searchsorted(apart, first)
            start = int(apart[cut - 1]) + 1 if cut else low
            end = (int(apart[cut]) if cut < len(apart) else high) + period
            if end - start >= max(min_length, min_exponent * period) and reach[start] < end:
                runs.append((start, end, period))
                np.maximum(reach[start:end], end, out=reach[start:end])
    return runs


def _collapse(texts: list[bytes], min_length: int, min_exponent: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without repetitions."""
    split = [t.split() for t in texts]
    number = defaultdict(count(1).__next__)
    lengths = np.array([len(s) for s in split])
    starts = np.cumsum(lengths + 1) - lengths - 1
    # After each text stands a number that no word has, so no run spans two texts.
    words = np.empty(int(lengths.sum()) + len(split), np.int64)
    ends = starts + lengths
    words[ends] = -1 - np.arange(len(split))
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside] = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(lengths.sum()))
    found = [[] for _ in split]
    repeated = {}
    for start, end, period in sorted(find_runs(words, int(lengths.max(initial=0)), min_length, min_exponent)):
        text = int(np.searchsorted(starts, start, "right")) - 1
        first = start - int(starts[text])
        found[text].append({"start": first, "length": end - start, "period": period})
        repeated.setdefault(text, np.zeros(lengths[text], bool))[first + period:first + end - start] = True
    for text, dropped in repeated.items():
        split[text] = [split[text][i] for i in np.flatnonzero(~dropped)]
    return found, [b" ".join(s) for s in split]


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``docs`` with each text's repetitions removed, and its ``runs`` as last column.

    Words are runs of anything but ASCII white space; the new text has single
    spaces between them and keeps the first period of each run. ``runs`` tells, by
    start and then period, where they were: number of the first word (from 0),
    length and period in words. NULL texts count as empty, without runs; repeated
    rows are handled each. A column of ``docs`` named ``runs`` is replaced.
    """
    if min_exponent < MIN_EXPONENT:
        raise ValueError(f"runs of fewer than {MIN_EXPONENT} periods can escape the catchers")
    kept = [c for c in docs.columns if c not in (text_col, "runs")]
    schema = docs.select(*kept).schema.add(text_col, "string").add("runs", RUN_TYPE)

    def batches(stream):
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in stream:
            row = 0
            for texts in chunks(batch.column(len(kept)).to_pylist()):
                runs, collapsed = _collapse(texts, min_length, min_exponent)
                columns = [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(collapsed, pa.string()), pa.array(runs, kind)],
                                                 schema.names)
                row += len(texts)

    return docs.select(*kept, F.col(text_col).cast("binary").alias("__text")).mapInArrow(batches, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of each document, the most repetitive one, and check values.

    Returns doc_id, n_runs; start, length, period and exponent_milli (thousandths
    of length / period) of the run with the most periods, the first of equals,
    NULL without runs; runs_sha256 over all runs and collapsed_sha256 over the
    text without repetitions.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n")))
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
