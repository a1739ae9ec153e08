"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame; ``data_dir``
holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.llm import (
    byte_pairs,
    decontamination,
    line_labels,
    line_templates,
    neighbours,
    quality_model,
    secrets,
    sharding,
    simhash,
    toxicity,
    url_filter,
)

SHARDS = 40

#: Labelled documents that train the line labels.
LABELLED_SAMPLE = 2000

#: Labels up to which they are sent to the documents, so that no text is shuffled to meet its label.
SENT_LABELS = 2_000_000

#: The multilingual byte-level vocabulary, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"

#: URL rules of the crawl: (host and path, blocked?).
URL_RULES = (("com/", False), ("example.com/en/", True), ("www.example.com/en/", False), ("net/es/", True), ("net/fr/", True))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, their digest, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_runs(docs))
    found = secrets.find_secrets(docs, ratios)
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k.kind).alias(f"n_{k.kind}") for k in secrets.KNOWN],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shard counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard_rows(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, block boolean")
    return url_filter.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def drop_document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and how many were dropped."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "dropped_lines", "text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the least document id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"), "doc_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component_key").alias("component_id"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that lie in passages of the benchmark, and the items found."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read(spark, data_dir, "benchmark"), "item_id")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    sample = read(spark, data_dir, "labels").where("quality in (0, 1)").orderBy(F.xxhash64("doc_id")).limit(LABELLED_SAMPLE)
    labelled = docs.join(F.broadcast(sample), "doc_id").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"), "text")
    judged = line_labels.apply_rules(docs, line_labels.train(labelled, LABELLED_SAMPLE))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "content_share")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the scorer learned from its own corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality_model.score_quality(docs, quality_model.train(docs)).select("doc_id", "quality", "good")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids, and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return encoded_digests(read(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")


def encoded_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256."""
    coded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return (
        coded.withColumn("n_tokens", F.size("tokens").cast("long"))
        .withColumn("ids_sha256", F.sha2(ids, 256))
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("tokens", "decoded")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them.

    Documents whose id has a CRC-32 that 5 divides are held out. Of the others
    one part fits the score's curve, and the rest trains the models.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic in (0, 1)")
    labelled = docs.join(F.broadcast(labels) if labels.count() <= SENT_LABELS else labels, "doc_id")
    model = toxicity.calibrate(toxicity.train(labelled.where(part >= 2)), labelled.where(part == 1))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (part == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding, by cosine."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(rows, "vec_id", "embedding")
    found = neighbours.search_index(index, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
