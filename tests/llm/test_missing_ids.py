"""Documents without an id in the corpus pipeline.  All texts are made up for the test."""

from corpus_pipeline import keep_one_of_each_class


def test_documents_without_an_id_stay(spark):
    rows = [(1, "one text of some words here"), (2, "one text of some words here"), (None, "another text that has no id"), (3, "a third one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in keep_one_of_each_class(spark, docs, "").collect()}
    assert got == {rows[0], rows[2], rows[3]}
