"""Jobs over a folder of Parquet tables, each ``job(spark, folder) -> DataFrame``.

They apply the operators of this package with their production settings to
whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiclass.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    line_dedup,
    mixing,
    ngram_join,
    pii,
    ranked_search,
    secret_scan,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from lexiclass.session import job_folder
from lexiclass.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table. Texts are long, so Python workers get fewer rows at a time than by default."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return read_table(spark, folder, "documents")


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and which exceed a context of 512."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(documents(spark, folder), tokenizer, job_folder(spark, "token_counts", folder))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by pattern and by the tagger trained on the same corpus."""
    docs = documents(spark, folder)
    return pii.find_personal_data(docs, pii.train_tagger(docs))


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.benchmark_overlap(documents(spark, folder), read_table(spark, folder, "benchmark"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read when sources are mixed by weights 5, 2, 1."""
    return mixing.mix_sources(documents(spark, folder))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, weak parts only where they complete each other."""
    return secret_scan.scan_secrets(documents(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line of the corpus."""
    return line_dedup.line_report(documents(spark, folder))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return ngram_join.similar_documents(documents(spark, folder), size=4, threshold=(85, 100))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a chain over the quality and toxicity labels."""
    docs = documents(spark, folder)
    return toxicity.score_toxicity(docs, toxicity.train_chain(docs, read_table(spark, folder, "labels"), ("quality", "toxic")))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"))


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language among those that occur 100 times."""
    return collocations.collocations(documents(spark, folder))


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return ranked_search.search(documents(spark, folder), read_table(spark, folder, "benchmark"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 50 words that an earlier one has too, and what stays."""
    return (substring_dedup.without_repeated_passages(documents(spark, folder))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
