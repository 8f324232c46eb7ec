"""Ready-made jobs ``job(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm import decontaminate, language, line_dedup, mixing, pii, quality, search, secret_scan, simhash, token_files
from tablecare.sources.tables import read_table

NEAR_SHINGLE_WORDS = 3
NEAR_MAX_BITS = 2


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.duplicate_groups(read_table(spark, folder, "documents"), NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines it has and loses as found in ten documents or more, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.add_documents(line_dedup.new_index(spark, line_dedup.shards_for(docs)), docs)
    return line_dedup.drop_repeated_lines(index, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, also with other numbers, names or units."""
    found = decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share", "changed_slots")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    mixed = mixing.mix(mixing.with_sizes(read_table(spark, folder, "documents"), "doc_id", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, a third of them held out of training."""
    return language.held_out_predictions(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in every document."""
    return pii.personal_data_report(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of passwords, keys and other secrets in every document."""
    return secret_scan.secrets_report(read_table(spark, folder, "documents"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in the token files, with a checksum of them."""
    return token_files.tokenize_documents(read_table(spark, folder, "documents"), tokenizer_file())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, a fifth of the labels held out of training."""
    return quality.held_out_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents nearest to each benchmark item by the words they share."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


BENCHMARK_SEARCH_SQL = r"""
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
     item_terms AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
     sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
     corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM sizes),
     held AS (SELECT doc_id, term, count(*) AS tf FROM words SEMI JOIN item_terms USING (term) GROUP BY doc_id, term),
     weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
                 FROM held, corpus GROUP BY term),
     scores AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // length))))::BIGINT AS score
                FROM item_terms JOIN held USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""
