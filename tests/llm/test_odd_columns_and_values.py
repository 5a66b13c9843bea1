"""Values and column names that operators once lost or took for something else.  All texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from drydock.llm.language_id import fit_languages, identify, reads_like_a_language
from drydock.llm.line_dedup import drop_repeated_lines
from drydock.llm.pseudonyms import pseudonymize

SCHEMA = "doc_id long, text string, lang string"


def test_line_dedup_keeps_columns_of_any_name(spark):
    run = " ".join(f"word{i}" for i in range(60))
    names = ["doc", "version", "row", "key", "hash", "gone", "_spans"]
    docs = spark.createDataFrame([(i, run, *names) for i in (1, 2)], ["doc_id", "text", *names])
    got = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert got[0].asDict() == {"doc_id": 1, "text": run, **dict(zip(names, names)), "lines_dropped": 0}
    assert got[1].asDict() == {"doc_id": 2, "text": "", **dict(zip(names, names)), "lines_dropped": 1}


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "12 ½", "b"), (3, "words", None)]])
def test_nothing_to_learn_a_language_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs)
    assert [(r.language, r.confidence, r.rejected) for r in identify(docs, model).collect()] == [("und", 0.0, True)] * len(rows)
    assert docs.filter(reads_like_a_language(spark, model, docs.text)).count() == 0


def test_signs_are_no_letters_and_the_filter_agrees_with_the_labels(spark):
    rows = [(i, " ".join(["bara", "keli", "moti"][(i + j) % 3] for j in range(30)), "a") for i in range(40)]
    odd = [(100, "5² ½ ①", None), (101, None, None), (102, "bara keli", None), (103, "日本語の文章です", None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit_languages(docs)
    labels = {r.doc_id: r for r in identify(docs, model).collect()}
    assert labels[100].language == labels[101].language == "und" and labels[102].language == "a"
    kept = {r.doc_id for r in docs.filter(reads_like_a_language(spark, model, F.col("text"))).collect()}
    assert kept == {i for i, r in labels.items() if not r.rejected} and 103 not in kept


def test_dates_with_the_month_first_are_replaced(spark):
    docs = spark.createDataFrame([(1, "born 12/31/1980, seen 31/12/1980, not 31/31/1980", None)], SCHEMA)
    text = pseudonymize(docs, "key").first().text
    assert "12/31/1980" not in text and "31/12/1980" not in text and text.endswith("not 31/31/1980")
