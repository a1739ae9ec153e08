"""Documents to training tokens, in stages that each read what the one before wrote.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` applies them one after the other and
keeps each stage's result as Parquet in the shared folder, so a failed stage starts
from files and nothing is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logetl.llm import decontamination, line_templates, quality_model, queries, simhash
from logetl.sources.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_model.score_quality(docs, quality_model.train(docs))
    return scored.where("good").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that recur across them; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, "doc_id")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = queries.read(spark, data_dir, "benchmark")
    return decontamination.find_passages(docs, benchmark, "item_id").where("n_hit = 0").select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document that is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    return queries.encoded_digests(docs.select("doc_id", "text"), path).drop("text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages for the documents of ``data_dir``."""
    docs = queries.read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
