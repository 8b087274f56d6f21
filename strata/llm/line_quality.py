"""Text quality judged line by line first, then by document.

Rules look at every line: lines without sentence punctuation, navigation and
boilerplate lines, lines made of symbols and repeated lines are removed. Only
then is the document judged: it is rejected when too few of its words remain.
So one good text with a page's menu around it survives as the good text.

Documents that fail the basic limits (too short, or mostly repeated phrases)
are rejected whatever their lines say. One pass over the texts, no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a document's words that must remain after its bad lines are gone.
MIN_KEPT_SHARE = 0.5
# Symbols for each word from which a line counts as made of symbols.
MAX_SYMBOLS_PER_WORD = 0.3
SHORT_LINE = 8

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
ENDS = tuple(".!?…:;\"'”’»)]。！？：；」』।؟۔")
NAVIGATION = re.compile(
    r"\b(?:home|menu|log ?in|sign (?:in|up)|next|previous|back to top|read more|share|search|sitemap|"
    r"contact(?: us)?|about us|startseite|anmelden|weiter|accueil|connexion|suivant|inicio|siguiente)\b", re.I)
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|©|\(c\) \d{4}|privacy policy|"
    r"terms of (?:use|service)|enable javascript|lorem ipsum|subscribe to our newsletter|"
    r"alle rechte vorbehalten|tous droits réservés|todos los derechos reservados", re.I)


COOKIE, CONSENT = re.compile(r"cookies?\b", re.I), re.compile(r"\b(?:accept|use|policy)", re.I)


def asks_for_cookies(line: str) -> bool:
    first = COOKIE.search(line)
    return bool(first and CONSENT.search(line, first.end()))


def line_fault(line: str, words: int) -> str | None:
    """The first rule that a line with ``words`` words breaks, or None."""
    line = line.strip(SPACE)
    if sum(map(line.count, SYMBOLS)) > MAX_SYMBOLS_PER_WORD * words:
        return "symbols"
    if words <= SHORT_LINE and NAVIGATION.search(line):
        return "navigation"
    if words <= 3 * SHORT_LINE and (BOILERPLATE.search(line) or asks_for_cookies(line)):
        return "boilerplate"
    if words <= SHORT_LINE and not line.endswith(ENDS):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    hit = [often[w] > 1 for w in windows]
    return sum(a or b or c for a, b, c in zip([*hit, False, False], [False, *hit, False],
                                               [False, False, *hit], strict=True))


def clean(text: str | None) -> tuple[str, dict]:
    """A text without its bad lines, and its measures. NULL counts as empty."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    seen, good, kept_words, repeated = set(), [], 0, 0
    for line in text.split("\n"):
        n = len(line.encode().split())
        if not n:
            good.append(True)
            continue
        again = line in seen
        repeated += again
        seen.add(line)
        good.append(not again and line_fault(line, n) is None)
        kept_words += n if good[-1] else 0
    phrase_words = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * phrase_words > MAX_REPEATED_PERCENT * len(words)
    return "\n".join(compress(text.split("\n"), good)), {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated,
        "n_repeat_words": phrase_words,
        "base_failed": failed,
        "kept_words": kept_words,
        "kept": not failed and kept_words >= MIN_KEPT_SHARE * len(words),
    }


MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "base_failed boolean, kept_words bigint, kept boolean")


def cleaned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, cleaned, measures) of every row: the text without its bad lines,
    and a struct of the measures that ``clean`` returns. Repeated rows stay."""

    def batches(stream):
        for batch in stream:
            cleaned, measures = zip(*map(clean, batch.column(1).to_pylist()), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cleaned, pa.string()),
                 pa.array(measures, pa.struct([(name, pa.bool_() if kind == "boolean" else pa.int64())
                                               for name, kind in map(str.split, MEASURES.split(", "))]))],
                ["doc_id", "cleaned", "measures"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, f"doc_id bigint, cleaned string, measures struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")


def documents_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return cleaned_documents(docs).select("doc_id", "measures.*")
