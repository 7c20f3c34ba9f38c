"""Each operator applied to its table in a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import quality_rules, subword_classifier
from adtrail.llm.decontamination import find_overlap
from adtrail.llm.labelled import labelled_sample
from adtrail.llm.license_scan import find_licenses
from adtrail.llm.packing import pack
from adtrail.llm.sharding import assign_shards
from adtrail.llm.similarity_join import similar_documents
from adtrail.llm.token_ids import decode, encode
from adtrail.llm.url_filter import Rule, judge_urls
from adtrail.llm.vector_search import nearest

#: Which hosts and paths are crawled.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Whole licenses and the headers that they give for source files, named ``<license>[.header].txt``.
LICENSE_TEXTS = Path(__file__).parent / "license_texts"

#: The short notices by which a text names its license.
LICENSE_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of whole licenses and headers."""
    return [(path.stem.removesuffix(".header"), path.read_text(encoding="utf-8")) for path in sorted(LICENSE_TEXTS.glob("*.txt"))]


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Each license whose text, header or short notice a document holds.

    Licenses with nearly the same words, such as two versions of one, get a row each; the
    greatest share tells which it is.
    """
    return find_licenses(table(spark, folder, "documents"), [*LICENSE_NOTICES, *license_texts()])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = decode(encode(docs, path).drop("text"), path)
    return coded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of nearly equal bytes; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return assign_shards(records, 40, "size", "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated words, and whether the document stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trees = quality_rules.fit(labelled_sample(docs, table(spark, folder, "labels"), quality_rules.ROWS_PER_CLASS))
    return quality_rules.judge(docs, trees).drop("text")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training; a NULL id never has a label."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = subword_classifier.fit(labelled_sample(docs, labels, subword_classifier.ROWS_PER_CLASS))
    return subword_classifier.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under links of 75 % shared five-word shingles."""
    return similar_documents(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = find_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
