"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) whose result is written and
read again as the next one's documents.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from drydock.llm.decontaminate import find_passages
from drydock.llm.language_id import fit_languages, reads_like_a_language
from drydock.llm.line_dedup import drop_repeated_lines
from drydock.llm.near_dedup import near_duplicates
from drydock.llm.packing import pack
from drydock.llm.tables import read, settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that read like none of the labelled languages."""
    return docs.filter(reads_like_a_language(spark, fit_languages(docs), docs.text))


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which nothing else is left."""
    rest = drop_repeated_lines(docs)
    return rest.filter("lines_dropped = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and all without an id."""
    heads = near_duplicates(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(heads, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null"))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaked = find_passages(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens, with their ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, with_ids=True)


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_repeated_runs),
    ("near dedup", keep_one_of_each_class),
    ("decontamination", drop_leaked_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is a table in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
