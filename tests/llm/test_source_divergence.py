"""Distances between sources against counting in plain Python; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import source_divergence as sd


def terms(text):
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in found]


def plain_divergence(rows, least):
    seen, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        seen[lang].update(set(terms(text)))
        uses[lang, source].update(terms(text))
        uses[lang, None].update(terms(text))
    result = set()
    for (lang, source), counts in uses.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def share(of, term, kept=kept, lang=lang):
            total = sum(uses[lang, of][t] for t in kept)
            return 1 + 10**9 * (uses[lang, of][term] + 2) // (total + 2 * len(kept))

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        if source is None:
            continue
        pairs = [(o, sum(far(share(source, t), share(o, t)) for t in kept))
                 for of, o in uses if of == lang and o not in (None, source)]
        own = [(t, far(share(source, t), share(None, t))) for t in kept
               if counts[t] and share(source, t) > share(None, t)]
        for part, items, limit in (("pair", pairs, None), ("term", own, 10)):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            result |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items[:limit])}
    return result


def made_rows(rng):
    vocabulary = ["".join(rng.choices("abcdéж", k=rng.choice([1, 3, 8, 9, 16, 17, 30]))) for _ in range(60)]
    vocabulary += ["x" * 70 + c for c in "ab"] + ["x" * 64, "x" * 70]
    rows = []
    for lang, source, size in [("en", "a", 40), ("en", "b", 25), ("en", None, 5), ("ru", "a", 20), ("de", "é", 3), (None, "a", 12)]:
        words = rng.sample(vocabulary, 40)
        for _ in range(size):
            chosen = rng.choices(words, k=rng.randrange(40))
            rows.append((lang, source, rng.choice([" ", "-", "\n1 "]).join(w.upper() if rng.random() < 0.2 else w for w in chosen)))
    return [*rows, ("en", "z", None), ("en", "a", ""), ("de", "b", "12"), rows[0], rows[0]]


def test_distances_equal_plain_counts(spark):
    rows = made_rows(random.Random(1))
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", sd.F.lit("kept apart"))
    got = {tuple(r) for r in sd.divergence(docs).collect()}
    assert got == plain_divergence(rows, sd.MIN_DOCUMENTS)
    assert {r[2] for r in got} == {"pair", "term"}
    assert sd.divergence(docs.limit(0)).count() == 0


def test_runs_of_pointers_equal_counting_words():
    rng = random.Random(2)
    texts = [("".join(rng.choices("abcAB é.", k=rng.randrange(200)))).encode() for _ in range(300)]
    data = sd.LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    offsets = np.cumsum([0, *map(len, texts)])
    group = np.array([rng.randrange(3) for _ in texts])
    words, member, documents, occurrences = sd.count_runs(data, offsets, group)
    want = defaultdict(lambda: [0, 0])
    for text, g in zip(texts, group.tolist(), strict=True):
        for term, n in Counter(terms(text.decode())).items():
            want[term.encode(), g][0] += 1
            want[term.encode(), g][1] += n
    assert {(w, g): [d, n] for w, g, d, n in zip(words, member.tolist(), documents.tolist(), occurrences.tolist(), strict=True)} == want


def test_very_long_words_and_texts(spark):
    docs = spark.createDataFrame([("en", "a", "y" * 1_000_000 + " b"), ("en", "b", "Y" * 1_000_000), ("en", "b", "b " * 500_000)],
                                 "lang string, source string, text string")
    got = {(r.source, r.term[:2]): (r.documents, r.occurrences) for r in sd.term_counts(docs).collect()}
    assert got == {("a", "yy"): (1, 1), ("b", "yy"): (1, 1), ("a", "b"): (1, 1), ("b", "b"): (1, 500_000)}
