"""Texts that a large crawl holds and that patterns and tokenizers choke on; all are made up."""

import time

import pytest

from strata.llm import (bpe, hilbert_shards, line_quality, periodic_runs, pii_surrogates, rarity_digest, secret_scan,
                        sequence_packing, simhash_dedup, source_divergence, source_mix, toxicity, url_templates)

MILLION = 1_000_000
TEXTS = [
    "x" + " " * MILLION + "y", "\n" * MILLION, "a" * MILLION, "Mr. " + "Anna " * (MILLION // 5),
    "Mr. " + "Dr " * 5000 + "Berg", "write to a@" + "b." * 50_000 + "com", "k" * 20 + "qzjxv" * 40 + "1Ab",
    "cookie " * 20 + "cookie" * 50_000, "Mrs O" + "'x" * 5000, "1" * MILLION, "://" * 100_000, None, "",
]
SECONDS = 60


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web", i % 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, toxic int").repartition(4).cache()


OPERATORS = {
    "rarity_digest": lambda d: rarity_digest.fingerprint_documents(d),
    "url_templates": lambda d: url_templates.judge_urls(d.selectExpr("doc_id page_id", "text url")),
    "sequence_packing": lambda d: sequence_packing.packed_sequences(d, secret_scan.vocabulary_path()),
    "toxicity": lambda d: toxicity.score_documents(d, d.select("doc_id", "toxic")),
    "simhash_dedup": lambda d: simhash_dedup.drop_near_duplicates(d),
    "bpe": lambda d: bpe.token_digests(d, bpe.vocabulary_path()),
    "source_mix": lambda d: source_mix.mix_report(d),
    "line_quality": lambda d: line_quality.cleaned_documents(d),
    "secret_scan": lambda d: secret_scan.secret_report(d, secret_scan.vocabulary_path()),
    "pii_surrogates": lambda d: pii_surrogates.replace_personal_data(d, "key"),
    "periodic_runs": lambda d: periodic_runs.run_report(d),
    "source_divergence": lambda d: source_divergence.divergence(d),
    "hilbert_shards": lambda d: hilbert_shards.shard_report(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_text_stops_an_operator(docs, name):
    began = time.monotonic()
    rows = OPERATORS[name](docs).collect()
    assert rows or name == "source_divergence"
    assert time.monotonic() - began < SECONDS


def test_packed_white_space_keeps_its_ids(spark):
    with open(secret_scan.vocabulary_path(), "rb") as f:
        encode, _ = sequence_packing.text_encoder(f.read())
    library = bpe.ByteBpe.from_file(bpe.vocabulary_path())
    for text in ("a  b", "a" + " " * 60_000 + "b c" + "\n\t " * 30_000 + "　d", " " * 60_000, "x" + "\n" * 70_000):
        assert encode(text) == library.encode([text])[0].tolist()


def test_eight_short_texts_with_mixed_labels(spark):
    docs = spark.createDataFrame([(i, f"quiet text {i}", i % 2) for i in range(8)], "doc_id bigint, text string, toxic int")
    scores = [r.score for r in toxicity.score_documents(docs, docs.select("doc_id", "toxic")).collect()]
    assert len(scores) == 8 and all(0 <= s <= 1 for s in scores)
