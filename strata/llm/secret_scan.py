"""Secrets in texts: known shapes, and random strings by token efficiency.

Assignments to a password or token, access keys and long hexadecimal runs are
found by pattern. Other secrets are random strings, and those cost a tokenizer
built from ordinary text many tokens: few characters for each token. Digests of
known lengths, UUIDs and program identifiers are left out of that test.

One pass over the texts, no shuffle. The ranks of the tokenizer's vocabulary are
read where the query is planned and sent to the tasks.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.I)
UUID = re.compile(r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}", re.I)
# Words or abbreviations joined by case, underscores or hyphens, with short numbers.
# Each run can be taken in one way only, so long strings cost no more than their length.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}|[0-9]++|[-_/=+])++")
NUMBER = re.compile(r"[0-9+/=_-]+")
LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Program abbreviations that ordinary text lacks, so a tokenizer may split them.
ABBREVIATIONS = frozenset("addr arg attr buf cfg cmp cnt ctx dst env err fmt idx img init ipv len msg num obj param ptr "
                          "req src std str tmp tok val var".split())
# Ordinary text has about four characters for each token, random strings under two.
MAX_CHARS_PER_TOKEN = 2.1
KINDS = ("assign", "access", "hex", "random")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoding(ranks: bytes, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; ``pattern`` matches the pieces it cuts texts into."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of known shapes. A match that is too short is dropped, but still
    uses up its characters: no other match of its kind starts inside it."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def is_identifier(word: str, encoding: tiktoken.Encoding) -> bool:
    """Whether ``word`` has an identifier's form and its letters are words or
    abbreviations, which cost few tokens. Runs of random letters cost many."""
    if not IDENTIFIER.fullmatch(word):
        return False
    runs = LETTERS.findall(word)
    tokens = sum(1 if run.lower() in ABBREVIATIONS else len(encoding.encode_ordinary(run)) for run in runs)
    return sum(map(len, runs)) >= MAX_CHARS_PER_TOKEN * tokens


def random_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Spans of strings that tokenize badly, except digests, UUIDs, numbers and identifiers."""
    found = []
    for match in CANDIDATE.finditer(text):
        word = match[0]
        known = any(p.fullmatch(word) for p in (DIGEST, UUID, NUMBER))
        costly = not known and len(word) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(word))
        if costly and not is_identifier(word, encoding):
            found.append(("random", *match.span()))
    return found


def scan(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind. Positions are code
    points, ends exclusive. Random strings inside a known shape aren't repeated."""
    text = text or ""
    spans = pattern_spans(text)
    spans += [s for s in random_spans(text, encoding)
              if not any(a < s[2] and s[1] < b for _, a, b in spans)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row, with an empty array where there is no secret.

    NULL texts count as empty; repeated rows stay.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def batches(stream):
        encoding = load_encoding(ranks.value)
        for batch in stream:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan(t, encoding)]
                     for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts of the known
    shapes, a check value of their spans, and all spans as text."""
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(docs, ranks_file).select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))


def documents_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(read_table(spark, base_dir, "documents", ["doc_id", "text"]), vocabulary_path())
