"""From raw documents to training data: filter, deduplicate, decontaminate, mix, and write token ids.

Each stage takes (spark, docs, folder of tables) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import benchmark_leaks, curriculum, importance, simhash, tokenfiles
from shelfwise.llm.queries import token_digest, tokenizer_file
from shelfwise.llm.removal import without
from shelfwise.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that do not read like those labelled good."""
    return importance.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return without(docs, groups.where("doc_id != component_id").select("doc_id"))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, leaks.select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put documents in training order, each as often as its source's target asks for."""
    return curriculum.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids in the order of the rows in the files that ``docs`` was read from, and read them back."""
    path = fresh_dir(spark, "training_tokens")
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    tokenfiles.write_token_files(docs, path, tokenizer_file(), order_by=order)
    return token_digest(spark, path)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", one_of_each),
    ("decontamination", unseen_by_benchmark),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
