"""Queries that apply the text operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.llm.collocations import mine_phrases
from drydock.llm.decontaminate import find_passages as passages_of_benchmark
from drydock.llm.fill_in_middle import fill_in_middle
from drydock.llm.language_id import fit_languages, identify
from drydock.llm.line_dedup import drop_repeated_lines
from drydock.llm.near_dedup import near_duplicates
from drydock.llm.packing import pack
from drydock.llm.pseudonyms import pseudonymize
from drydock.llm.sharding import shard_by_size
from drydock.llm.tables import held_out, read
from drydock.llm.top_k import top_k_products
from drydock.llm.toxicity import find_passages, fit_toxicity
from drydock.llm.url_filter import judge_urls
from drydock.llm.warc import assemble, measure_payloads, plan_captures, read_archives, resolve_revisits, write_archives
from drydock.session import fresh_folder


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_by_size(read(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, and what reading them back gives."""
    archives = fresh_folder(spark, "warc")
    write_archives(plan_captures(read(spark, folder, "pages")), archives)
    records = measure_payloads(read_archives(spark, archives))
    return resolve_revisits(assemble(records)).withColumnRenamed("capture", "page_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held = held_out(F.col("doc_id"), 3, 1)
    labels = read(spark, folder, "labels").select("doc_id", "toxic").filter(~held)
    model = fit_toxicity(docs, labels)
    return find_passages(docs, model).select(
        "doc_id", held.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "passages",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labels outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 5, 0)
    model = fit_languages(docs.filter(~held))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"), "cross_entropy", "rejected",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, mixed like the corpus."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, folder, "documents"), tokenizer, end_id=2)


def nearest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_k_products(read(spark, folder, "embeddings"), lambda vec_id: vec_id % 100 == 0)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return passages_of_benchmark(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, key=os.environ.get("PSEUDONYM_KEY", "change this key"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the later copies of line runs of 50 words or more."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near-duplicates."""
    return near_duplicates(read(spark, folder, "documents"))


URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the verdict of the written rules or of its path template."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def documents_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines and rearranged, with hashes of the output and of what it restores to."""
    return fill_in_middle(read(spark, folder, "documents"), seed=7)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stick together best."""
    return mine_phrases(read(spark, folder, "documents"))
