"""Texts that are like no other are not moved to find those that are.  All texts are made up for the test."""

import numpy as np

from drydock.llm import near_dedup
from drydock.llm.tables import likely_among


def wide_rows_moved(plan) -> int:
    """How many rows with binary values the shuffles of an executed plan have written, but for those that it broadcasts."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return wide_rows_moved(plan.executedPlan())
    if kind.startswith("Broadcast") and kind.endswith(("StageExec", "ExchangeExec")):
        return 0
    if kind.endswith("QueryStageExec"):
        return wide_rows_moved(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" and "BinaryType" in plan.schema().toString() else 0
    return own + sum(wide_rows_moved(plan.children().apply(i)) for i in range(plan.children().size()))


def test_wanted_rows_pass_and_few_others(spark):
    rows = spark.range(200_000).selectExpr("if(id = 7, null, id) id", "id % 3 part", "'x' other")
    wanted = rows.filter("id % 10 = 0 or id is null").select("id", "part")
    kept = likely_among(rows, wanted)
    assert kept.columns == rows.columns
    assert kept.filter("id % 10 = 0 or id is null").count() == 20_001
    assert kept.count() < 30_000
    assert likely_among(rows, wanted.filter("false")).count() == 0


def test_shingles_of_unlike_texts_stay_where_they_are(spark, monkeypatch):
    words = [f"word{i}" for i in range(2000)]
    texts = [" ".join(np.random.default_rng(i).choice(words, 60)) for i in range(400)]
    rows = [*enumerate(texts), *((1000 + i, t + " more") for i, t in enumerate(texts[:10]))]
    moved, settle = [], near_dedup.settle

    def spy(df):
        if df.columns == ["node", "shingles", "counts"]:
            df.collect()
            moved.append(wide_rows_moved(df._jdf.queryExecution().executedPlan()))
        return settle(df)

    monkeypatch.setattr(near_dedup, "settle", spy)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        got = {r.doc_id: r.class_id for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: i % 1000 for i, _ in rows}
    assert len(moved) == 1 and 20 <= moved[0] < 60
