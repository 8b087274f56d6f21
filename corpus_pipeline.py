"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage's result as
Parquet and gives it to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, pii_surrogates, simhash_dedup, source_mix, toxicity
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

# Surrogates stay the same between runs as long as this key does; a production
# run sets its own secret in the session.
SURROGATE_KEY_CONF, SURROGATE_KEY = "spark.strata.surrogateKey", "corpus"


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, base_dir, "labels", ["doc_id", "toxic"]))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_CONF, SURROGATE_KEY)
    replaced = pii_surrogates.replace_personal_data(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts; the other columns stay."""
    return bpe.encode_texts(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", with_surrogates),
    ("source_mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table of documents; results lie in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
