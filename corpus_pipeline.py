"""From raw documents to packed training sequences, in four stages.

Each stage takes what the one before it kept.  The first three return documents with
their columns unchanged; the last returns where each piece of them lies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from adtrail.llm import quality_rules, subword_classifier
from adtrail.llm.labelled import labelled_sample
from adtrail.llm.packing import pack
from adtrail.llm.queries import table, tokenizer_file
from adtrail.llm.similarity_join import one_of_each
from adtrail.session import require_checkpoint_dir


def _sample(spark: SparkSession, folder: str, per_class: int) -> DataFrame:
    """Labelled documents as they were before any stage, so that rejected kinds are known too."""
    return labelled_sample(table(spark, folder, "documents"), table(spark, folder, "labels"), per_class)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = subword_classifier.fit(_sample(spark, sf_dir, subword_classifier.ROWS_PER_CLASS))
    return subword_classifier.score(docs, model, score_column="_score").where("_score >= 0.5").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words and those that the trees reject; short clean ones stay."""
    trees = quality_rules.fit(_sample(spark, sf_dir, quality_rules.ROWS_PER_CLASS))
    return quality_rules.judge(docs, trees, least_words=1, most_repeated=100).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's pieces and their places in sequences of 1024 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the checkpoint folder for the next."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
