"""Toxicity scores learned from many weak signals.

Hand labels are few and partly wrong, so they are only one signal among many:

1. **Voters.** Lexicons and patterns, each of which fires or stays silent on a
   text. One lexicon holds known insults; the others are mined from the
   labelled texts: terms (words and word beginnings) that occur mostly in texts
   labelled toxic, a lexicon for each kind of term and band of frequency.
   Patterns are shouting, direct abuse and several insults in one text. The
   given label is one more voter.
2. **Generative label model.** Expectation maximisation estimates how often
   each voter fires on toxic and on clean texts. Voters that repeat each other
   don't count twice: within each class, every voter may depend on one other
   voter, chosen by their conditional mutual information.
3. **Linear classifier.** A logistic regression over the terms of a text is
   trained on the model's posterior probabilities. It alone scores the corpus,
   one pass over the texts without a shuffle.

Fitting uses at most ``MAX_LABELLED`` labelled texts, picked by the hash of
their id; of these only votes and term numbers reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

MAX_LABELLED = 40_000
MAX_TERMS = 2_000
BANDS = 4
MIN_DOCS = 4
PREFIXES = (4, 5, 6)
# A term counts as a toxic one from this many times its share in clean texts.
MIN_RATIO = 6.0
FOLDS = 5
# Assumed error rates of the given labels: toxic texts labelled clean, and the reverse.
MISSED, FALSE_ALARM = 0.05, 0.002

# Insults in English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid dumb loser scum trash pathetic worthless disgusting clown imbecile "
    "trottel dummkopf abschaum widerlich versager arschloch "
    "imbécile crétin connard ordure minable dégoûtant "
    "idiota estúpido imbécil basura asqueroso patético escoria"
).split()
WORD = re.compile(r"[^\W\d_]+")
ABUSE = re.compile(r"\b(?:you are|you're|du bist|tu es|eres) (?:an? |such an? |ein |une? |una? )?(\w+)", re.I)


def terms_of(word: str) -> list[str]:
    """A word's terms: itself, ended by ``$``, and its beginnings."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def pattern_votes(text: str | None, words: set[str]) -> list[bool]:
    """Votes of the pattern voters."""
    text = text or ""
    insults = len(words.intersection(INSULTS))
    letters = sum(map(str.isalpha, text))
    return [
        insults >= 2,
        any(m.lower() in INSULTS for m in ABUSE.findall(text)),
        letters > 20 and sum(map(str.isupper, text)) > 0.7 * letters,
        "!!" in text,
    ]


@dataclass
class ToxicityModel:
    """Weight of each term and the intercept; ``score`` is a pandas UDF over texts."""

    weights: dict[str, float]
    intercept: float

    def scores(self, texts) -> np.ndarray:
        known: dict[str, frozenset] = {}
        weights, out = self.weights, []
        for text in texts:
            hits: set[str] = set()
            for word in words_of(text):
                found = known.get(word)
                if found is None:
                    if len(known) > 500_000:
                        known.clear()
                    found = known[word] = frozenset(t for t in terms_of(word) if t in weights)
                if found:
                    hits |= found
            out.append(self.intercept + sum(weights[t] for t in sorted(hits)))
        return 1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30)))

    def score(self, text_col: str):
        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))

        return toxicity(F.col(text_col))


def lexicon_of(terms: list[str]) -> np.ndarray:
    """Number of each term's lexicon: 0 for known insults, else one for each
    kind of term (whole words, each length of beginning) and band of its rank."""
    kinds = {n: i for i, n in enumerate(PREFIXES, 1)}
    known = {w + "$" for w in INSULTS}
    band = np.arange(len(terms)) * BANDS // len(terms)
    kind = np.array([0 if t.endswith("$") else kinds[len(t)] for t in terms])
    return np.where([t in known for t in terms], 0, 1 + kind * BANDS + band)


def mutual_information_tree(joint: np.ndarray) -> np.ndarray:
    """Parent of each voter in the maximum spanning tree; -1 for the root.

    ``joint[y, a, b, i, j]`` is P(y, vote i = a, vote j = b).
    """
    p_y = joint.sum(axis=(1, 2), keepdims=True)
    p_i, p_j = joint.sum(axis=2, keepdims=True), joint.sum(axis=1, keepdims=True)
    info = (joint * np.log(joint * p_y / (p_i * p_j))).sum(axis=(0, 1, 2))
    m = len(info)
    parent, best, closest = np.full(m, -1), info[0].copy(), np.zeros(m, int)
    outside = np.ones(m, bool)
    outside[0] = False
    while outside.any():
        j = int(np.argmax(np.where(outside, best, -np.inf)))
        parent[j], outside[j] = closest[j], False
        nearer = outside & (info[j] > best)
        best[nearer], closest[nearer] = info[j][nearer], j
    return parent


def label_posteriors(votes: np.ndarray, label: np.ndarray, rounds: int = 8) -> np.ndarray:
    """P(toxic) of each row of 0/1 ``votes``, by expectation maximisation.

    The given 0/1 ``label`` is the voter that ties the two classes to their
    meaning, so its error rates are fixed; those of the other voters, which
    depend on the class and on at most one other voter, are estimated.
    """
    anchor = np.log(np.where(label > 0, (1 - MISSED) / FALSE_ALARM, MISSED / (1 - FALSE_ALARM)))
    prior = np.clip(label.mean(), 1e-4, 1 - 1e-4)
    anchor += np.log(prior / (1 - prior))
    posterior = 1 / (1 + np.exp(-anchor))
    votes = votes.astype(np.float64)
    m = votes.shape[1]
    if not m:  # no voter tells any rows apart
        return posterior
    rows = votes.astype(int)
    for _ in range(rounds):
        joint = np.empty((2, 2, 2, m, m))
        for y, weight in enumerate((1 - posterior, posterior)):
            both = votes.T @ (votes * weight[:, None])
            fired, total = votes.T @ weight, weight.sum()
            joint[y, 1, 1] = both
            joint[y, 1, 0] = fired[:, None] - both
            joint[y, 0, 1] = fired[None, :] - both
            joint[y, 0, 0] = total - fired[:, None] - fired[None, :] + both
        joint = np.maximum(joint, 0) + 0.25
        joint /= joint.sum(axis=(0, 1, 2), keepdims=True)
        parent = mutual_information_tree(joint)
        log_odds = anchor.copy()
        for j in range(m):
            p = parent[j]
            if p < 0:
                table = joint[:, :, :, j, j].sum(axis=2)
                given = np.log(table / table.sum(axis=1, keepdims=True))
                log_odds += (given[1] - given[0])[rows[:, j]]
            else:
                table = joint[:, :, :, j, p]
                given = np.log(table / table.sum(axis=1, keepdims=True))
                log_odds += (given[1] - given[0])[rows[:, j], rows[:, p]]
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return posterior


def fit_linear(hits: list[np.ndarray], target: np.ndarray, n_terms: int,
               steps: int = 400, rate: float = 0.5, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of ``target`` on the presence of terms, by Adam."""
    row = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    col = np.concatenate([*hits, np.empty(0, np.int64)]).astype(np.int64)
    theta, mean, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[col], len(hits)) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.append(np.bincount(col, error[row], n_terms), error.sum()) / len(hits)
        slope[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta -= rate / (1 + step / 50) * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _count_terms(stream):
    """(term, toxic, clean): documents of each kind that hold the term, per batch."""
    for batch in stream:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                               strict=True):
            (toxic if label else clean).update({t for w in words_of(text) for t in terms_of(w)})
        terms = list(toxic | clean)
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                          "clean": pa.array([clean[t] for t in terms], pa.int64())})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on the labelled rows of ``docs``.

    NULL labels and ids are left out; an id labelled twice counts as toxic if
    any of its labels says so. Without labels of both kinds the known insults
    alone make the model.
    """
    checkpoint_dir(docs.sparkSession)
    picked = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))
                    .where("id IS NOT NULL AND label IS NOT NULL")
                    .groupBy("id").agg(F.max("label").alias("label"))
                    .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    # At most max_labelled pairs of numbers.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .join(F.broadcast(picked), "id").select("text", "label").checkpoint())
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel({w + "$": 4.0 for w in INSULTS}, -3.0)
    ratio = ((F.col("toxic") + 0.1) / totals[1]) / ((F.col("clean") + 0.1) / totals[0])
    mined = (sample.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
                   .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where((F.col("toxic") >= MIN_DOCS) & (ratio >= MIN_RATIO))
                   .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term").limit(MAX_TERMS))
    terms = [r.term for r in mined.collect()]
    terms += [t for w in INSULTS if (t := w + "$") not in terms]
    number = {t: i for i, t in enumerate(terms)}

    def votes(stream):
        for batch in stream:
            hits, patterns = [], []
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                hits.append(sorted({number[t] for w in words for t in terms_of(w) if t in number}))
                patterns.append(pattern_votes(text, words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(patterns, pa.list_(pa.bool_()))], ["label", "hits", "patterns"])

    seen = sample.mapInArrow(votes, "label int, hits array<int>, patterns array<boolean>").toPandas()
    # The same order whatever the partitions, so equal inputs give equal models.
    seen = seen.iloc[np.lexsort((seen.hits.map(lambda h: str(list(h))), seen.label))]
    hits = [np.asarray(h, np.int64) for h in seen.hits]
    label = seen.label.to_numpy(np.float64)
    lexicon = lexicon_of(terms)
    voters = np.zeros((len(hits), lexicon.max() + 1), bool)
    for i, h in enumerate(hits):
        voters[i, lexicon[h]] = True
    matrix = np.column_stack([voters, np.stack(seen.patterns)])
    varied = matrix.any(axis=0) & ~matrix.all(axis=0)
    _, once = np.unique(matrix[:, varied], axis=1, return_index=True)
    posterior = label_posteriors(matrix[:, varied][:, np.sort(once)], label)
    weights, intercept = fit_linear(hits, posterior, len(terms))
    return ToxicityModel({t: float(w) for t, w in zip(terms, weights, strict=True) if w}, intercept)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept out of training: every fifth id by its CRC-32."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    Only labels outside the held-out fifth are learned from. NULL texts score
    as empty ones; a NULL doc_id has a NULL held_out.
    """
    model = fit(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5.

    NULL texts score as empty ones, and repeated rows share their text's fate.
    """
    model = fit(docs, labels.where(~held_out()))
    return docs.where(model.score("text") < 0.5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the table of labels."""
    return score_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                           read_table(spark, base_dir, "labels", ["doc_id", "toxic"]))
