"""Byte-level BPE encoding and decoding, many words at once.

A text is cut into words by the vocabulary's split pattern. The symbols of all
new words lie in one flat array; each round looks up the rank of every changed
pair of neighbours by binary search over the sorted pair keys, and merges each
word's lowest-ranked pair, until no word has a pair left. Words seen before are
taken from a bounded store. Decoding joins the bytes of the tokens.

The vocabulary is a ``tokenizers`` JSON file. It is read once, where the query is
planned, and sent to the tasks; its size doesn't depend on the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from strata.sources.tables import read_table

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII and Latin letters only, which the faster ``re`` can split.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SPLIT_LATIN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\t-\r 0-9{_LATIN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
NOT_LATIN = re.compile(rf"[^\t-\r -~{_LATIN}]")
NO_RANK = np.iinfo(np.int32).max
# Characters encoded at a time, and words kept for the next texts.
CHUNK_CHARS = 2_000_000
KEPT_WORDS = 600_000


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, spec: dict):
        """``spec`` is the parsed JSON of a byte-level vocabulary."""
        vocab, to_byte = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings aren't supported")
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_data = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_length = np.array([len(p) for p in pieces])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.byte_id = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.byte_id[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.size, self.keys = size, keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def _forget(self):
        self.number = {token: i for i, token in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int64)
        self.length = np.ones(len(self.special), np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ``symbols`` of many words; ``word`` numbers the word of each."""
        done = []
        rank = np.full(len(symbols), NO_RANK, np.int32)  # of a symbol with the next one
        pairs = np.flatnonzero(word[:-1] == word[1:])
        rank[pairs] = self._rank(symbols[pairs], symbols[pairs + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(lowest, sizes)
            over = best == NO_RANK
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, best = symbols[~over], word[~over], rank[~over], best[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of pairs that overlap (a a a), take the first, third, ...
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            # New neighbours: the merged symbols with the next ones and the ones before.
            near = np.zeros(len(symbols), bool)
            near[at] = near[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        symbols = np.concatenate([s for s, _ in done] or [np.empty(0, np.int64)])
        word = np.concatenate([w for _, w in done] or [np.empty(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> None:
        lengths = np.array([len(w.encode()) for w in words])
        symbols = self.byte_id[np.frombuffer("".join(words).encode(), np.uint8)]
        ids, word = self.merge(symbols, np.repeat(np.arange(len(words)), lengths))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.length = np.concatenate([self.length, np.bincount(word, minlength=len(words))])

    def _words(self, text: str) -> list[str]:
        split = SPLIT if NOT_LATIN.search(text) else SPLIT_LATIN
        if not any(token in text for token in self.special):
            return split.findall(text)
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        return list(chain.from_iterable([p] if p in self.special else split.findall(p) for p in parts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the number of tokens of each."""
        words = [self._words(t) for t in texts]
        everything = list(chain.from_iterable(words))
        if len(self.number) > KEPT_WORDS:
            self._forget()
        at = np.fromiter(map(self.number.get, everything, repeat(-1)), np.int64, len(everything))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            new = [everything[i] for i in unknown]
            self._learn(list(dict.fromkeys(new)))
            at[unknown] = [self.number[w] for w in new]
        length = self.length[at]
        start = (np.cumsum(self.length) - self.length)[at]
        ids = self.ids[_ranges(start, length)]
        ends = np.concatenate([[0], np.cumsum(length)])[np.cumsum([0, *map(len, words)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ``counts`` ids."""
        length = self.piece_length[ids]
        data = self.piece_data[_ranges(self.piece_start[ids], length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``length[0]`` numbers, then the same for the next."""
    total = int(length.sum())
    return np.arange(total) + np.repeat(start - (np.cumsum(length) - length), length)


def chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS):
    """Runs of texts of up to ``limit`` characters; a longer text is alone. NULL is empty."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in place of the text.

    The new last columns are ``ids`` (array of int) and, if wanted, ``decoded``,
    the text those ids stand for. NULL texts count as empty and have no ids. A
    column of ``docs`` that has one of these names is replaced.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    added = ["ids", "decoded"] if decoded else ["ids"]
    kept = [c for c in docs.columns if c != text_col and c not in added]
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add("decoded", "string")

    def batches(stream):
        bpe = ByteBpe(json.loads(spec.value))
        for batch in stream:
            row = 0
            for texts in chunks(batch.column(len(kept)).to_pylist()):
                ids, counts = bpe.encode(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                columns = [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
                if decoded:
                    columns.append(pa.array(bpe.decode(ids, counts), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added])
                row += len(texts)

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(batches, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a check value of each
    document's ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary, decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_tokenized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded, decoded again and summed up by check values."""
    return token_digests(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary_path())
