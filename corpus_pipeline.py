"""Prepare a corpus for training: five stages, each working on all that the one before kept.

``run(spark, folder)`` applies them to the ``documents`` table of a folder.
Stages read and return the table's columns (extra ones pass through); the last
returns where each document's tokens stand in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.llm import decontaminate, language, mixing, simhash, token_files
from tablecare.llm.queries import NEAR_MAX_BITS, NEAR_SHINGLE_WORDS, tokenizer_file
from tablecare.session import materialize
from tablecare.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that resemble none of the corpus's languages."""
    return language.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return token_files.tokenize_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
