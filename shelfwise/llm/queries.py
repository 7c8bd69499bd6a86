"""The corpus operators over a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    benchmark_leaks,
    collocations,
    curriculum,
    importance,
    language,
    lexical_search,
    main_text,
    simhash,
    tokenfiles,
    url_filter,
    vector_search,
    vectors,
)
from shelfwise.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents in a token file, from the ids read back."""
    n_tokens = F.shiftright(F.octet_length("ids"), 2).cast("long")
    read = tokenfiles.read_token_files(spark, path).withColumns({"n_tokens": n_tokens, "ids_crc32": F.crc32("ids")}).drop("ids")
    return tokenfiles.add_starts(read, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and check what comes back from it."""
    path = fresh_dir(spark, "token_files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    return token_digest(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label at a small angle."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    plan = curriculum.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, folder, "pages")
    return main_text.extract(pages, main_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    return vector_search.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine(_table(spark, folder, "documents"))
