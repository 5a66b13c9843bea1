"""Languages with few texts in a large corpus.  All texts are made up for the test."""

from pyspark.sql import functions as F

from drydock.llm.language_id import fit_languages, identify


def test_rare_languages_are_learned_beside_common_ones(spark):
    common = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("banana kelix motilo sura").alias("text"), F.lit("a").alias("lang"))
    rare = [(50_000, "þröng føhn gýr", "b"), (50_001, "þröng gýr føhn", "b"), (50_002, "щит жук яма", "c"), (50_003, "12", "d")]
    docs = common.union(spark.createDataFrame(rare, common.schema))
    model = fit_languages(docs)
    assert model.languages == ["a", "b", "c"]
    got = {r.doc_id: r for r in identify(docs.filter("doc_id >= 49999 or doc_id = 1"), model).collect()}
    assert [got[i].language for i in (1, 50_000, 50_001, 50_002)] == ["a", "b", "b", "c"]
    assert not any(got[i].rejected for i in (1, 50_000, 50_001, 50_002))
