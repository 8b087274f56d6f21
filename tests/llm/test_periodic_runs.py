"""Runs of words against a plain search of every period; all texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm import periodic_runs as pr


def plain_runs(words):
    """Every run, by trying all periods from the shortest on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def made_words(rng):
    kind = rng.randrange(4)
    if kind == 0:
        return rng.choices("ab", k=rng.randrange(60))
    if kind == 1:
        return ["x"] * rng.randrange(70)
    words = []
    while len(words) < 150 and rng.random() < 0.9:
        unit = rng.choices("abc" if kind == 2 else [f"w{i}" for i in range(50)], k=rng.randrange(1, 20))
        words += (unit * 9)[:rng.randrange(1, len(unit) * 9)]
    return words


def test_runs_equal_trying_every_period(spark):
    rng = random.Random(1)
    texts = [made_words(rng) for _ in range(1500)]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(t)) for i, t in enumerate(texts)] + [(-1, None), (-1, " \n"), (7, "é " * 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = pr.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for (i, text), row in zip(rows[:1500], got[:1500], strict=True):
        want = plain_runs(texts[i])
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (i, want), text
        dropped = {w for s, n, p in want for w in range(s + p, s + n)}
        assert row.text == " ".join(w for k, w in enumerate(texts[i]) if k not in dropped)
    assert [r.text for r in got[1500:]] == ["", "", "é"]
    assert any(len(r.runs) > 2 for r in got)


def test_report_names_the_most_periods_and_its_check_values(spark):
    words = ["a", "b"] * 5 + ["c"] * 7 + ["d"] * 7
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "none here"), (None, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in pr.run_report(docs).collect()}
    assert got[1][1:6] == (3, 10, 7, 1, 7000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,10,2\n10,7,1\n17,7,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert got[2][1:6] == (0, None, None, None, None) == got[None][1:6]
    assert got[None].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert pr.run_report(docs.limit(0)).count() == 0


def test_very_long_texts_and_clashing_columns(spark):
    long = np.random.default_rng(2).integers(0, 1000, 200_000).astype(str).tolist()
    texts = ["x " * 500_000, " ".join(long * 5), " ".join(long)]
    docs = spark.createDataFrame([(t, "kept", i) for i, t in enumerate(texts)], "text string, runs string, period int")
    got = pr.collapse_runs(docs).collect()
    assert [[tuple(r) for r in row.runs] for row in got] == [[(0, 500_000, 1)], [(0, 1_000_000, 200_000)], []]
    assert [row.text for row in got] == ["x", texts[2], texts[2]] and [row.period for row in got] == [0, 1, 2]
    with pytest.raises(ValueError):
        pr.collapse_runs(docs, min_exponent=3)
