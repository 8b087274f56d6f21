"""Documents packed into training sequences of one length.

Token ids are packed best fit, longest first: each piece goes to the sequence
whose free room is the smallest that still holds it. A segment tree over room
sizes finds that room in logarithmic time. Documents longer than a sequence are
cut into pieces, so no token is lost, and nothing but the rest of a sequence is
padding.

Each task packs its documents in groups of up to ``GROUP_TOKENS`` tokens: no
shuffle, and memory doesn't grow with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.secret_scan import load_encoding, vocabulary_path
from strata.sources.tables import read_table

SEQUENCE_LENGTH = 2048
GROUP_TOKENS = 2_000_000
# The tokenizer's split pattern can't take in white space of a million characters at once.
LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}+")


def text_encoder(ranks: bytes) -> tuple[Callable[[str], list[int]], int]:
    """A function that gives a text's token ids, and the number of ids there are."""
    split = load_encoding(ranks)
    whole = cache(lambda: load_encoding(ranks, r"(?s).+"))  # few tasks need it

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 50_000 else ():
            # White space is one piece, but for the last character before a word.
            end = space.end() - (space.end() < len(text))
            ids += split.encode_ordinary(text[at:space.start()]) + whole().encode_ordinary(text[space.start():end])
            at = end
        return ids + split.encode_ordinary(text[at:])

    return encode, split.n_vocab


class RoomTree:
    """Open sequences by free room; finds the smallest room of at least some size."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the best fit, or None."""
        count, at = self.count, size + self.leaves
        while not count[at]:
            while at & 1:  # a right child: what is larger lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def pack(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence number of each piece; no size may exceed ``length``."""
    rooms, placed, used = RoomTree(length), np.empty(len(sizes), np.int64), 0
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        found = rooms.take(size)
        if found is None:
            found, used = (length, used), used + 1
        room, placed[piece] = found
        if room > size:
            rooms.add(room - size, found[1])
    return placed


def packed_rows(doc_ids: list, ids: np.ndarray, counts: np.ndarray, length: int, pad: int) -> pa.RecordBatch:
    """One row for each packed sequence of the given documents' ``ids``."""
    pieces = -(-counts // length)
    doc = np.repeat(np.arange(len(counts)), pieces)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    size = np.minimum(counts[doc] - offset, length)
    sequence = pack(size, length)
    order = np.argsort(sequence, kind="stable")
    doc, offset, size, sequence = doc[order], offset[order], size[order], sequence[order]
    rows = int(sequence[-1]) + 1 if len(sequence) else 0
    first = np.searchsorted(sequence, np.arange(rows + 1))
    before = np.concatenate([[0], np.cumsum(size)])
    column = before[:-1] - before[first[sequence]]  # where the piece begins in its row
    within = np.arange(before[-1]) - np.repeat(before[:-1], size)
    start = (np.cumsum(counts) - counts)[doc] + offset
    matrix = np.full(rows * length, pad, ids.dtype)
    position = np.zeros(rows * length, ids.dtype)
    target = np.repeat(sequence * length + column, size) + within
    matrix[target] = ids[np.repeat(start, size) + within]
    position[target] = within
    # Each row's piece starts, then its end.
    bounds = np.insert(column, first[1:], before[first[1:]] - before[first[:-1]])
    lists = pa.array(first.astype(np.int32))

    def as_rows(flat):
        ends = np.arange(rows + 1, dtype=np.int32) * (length * flat.itemsize)
        return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(flat)])

    return pa.RecordBatch.from_arrays(
        [as_rows(matrix), as_rows(position),
         pa.ListArray.from_arrays(pa.array((first + np.arange(rows + 1)).astype(np.int32)),
                                  pa.array(bounds.astype(np.int32))),
         pa.ListArray.from_arrays(lists, pa.array([doc_ids[i] for i in doc], pa.int64())),
         pa.ListArray.from_arrays(lists, pa.array(offset.astype(np.int64)))],
        ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def packed_sequences(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """All texts as packed sequences of ``length`` tokens, one row each.

    ``input_ids`` holds the ids and ``position_ids`` their places within their
    piece, both as little-endian unsigned integers (16 bits, or 32 for larger
    vocabularies); the rest of a row is padded with the first free id and
    position 0. ``cu_seqlens`` are the cumulative lengths of the row's pieces,
    from 0. ``doc_ids`` and ``doc_offsets`` tell which document each piece is
    from and at which of its tokens it begins. Empty and NULL texts have no
    tokens and so no piece; repeated rows are packed each.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def batches(stream):
        encode, n_ids = text_encoder(ranks.value)
        kind = np.uint16 if max(n_ids, length) < 1 << 16 else np.uint32
        held, names, size = [], [], 0

        def packed():
            counts = np.array([len(h) for h in held], np.int64)
            return packed_rows(names, np.concatenate(held), counts, length, n_ids)

        for batch in stream:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array(encode(text or ""), kind)
                if held and size + len(ids) > GROUP_TOKENS:
                    yield packed()
                    held, names, size = [], [], 0
                if len(ids):
                    held.append(ids)
                    names.append(name)
                    size += len(ids)
        if held:
            yield packed()

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        batches, "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, "
                 "doc_offsets array<bigint>")


def documents_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in packed training sequences."""
    return packed_sequences(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary_path())
