"""Shares of many sources.  All texts are made up for the test."""

from drydock.llm.packing import source_shares


def test_every_source_has_its_own_share(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "if(id = 0, null, concat('site', id)) as source", "if(id = 1, repeat('x', 11999), '') as text")
    shares = {r.source: r.share for r in source_shares(docs, "text", "source").collect()}
    assert len(shares) == 12_000 and abs(sum(shares.values()) - 1) < 1e-9
    assert shares["site1"] == 12_000 / 23_999 and shares[""] == shares["site11999"] == 1 / 23_999
