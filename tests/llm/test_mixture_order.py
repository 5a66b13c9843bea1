"""The order in which sources are served.  All texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from drydock.llm.packing import pack, round_robin


def test_balances_carry_over_partitions(spark):
    # one source in seven holds a tenth of the tokens, in few long documents that lie in some partitions only
    rows = [(part, f"s{s}", 700 if s == 0 else 100) for part in range(8) for s in range(7) for _ in range(10 if s else 5 * (part % 4 == 3))]
    sent, queued = {}, []
    for part, source, tokens in rows:
        queued.append((source, part, sent.get((source, part), 0), tokens))
        sent[source, part] = sent.get((source, part), 0) + tokens
    totals = {s: sum(r[3] for r in queued if r[0] == s) for s in {r[0] for r in queued}}
    shares = spark.createDataFrame([(s, n / sum(totals.values())) for s, n in totals.items()], "source string, share double")
    docs = spark.createDataFrame(queued, "source string, part int, earlier long, tokens long")
    got = round_robin(docs, shares, 1000).collect()
    assert len(got) == len(queued)
    largest = max(r["round"] for r in got)
    assert largest == -(-sum(totals.values()) // 1000)
    for source, total in totals.items():
        own = [r for r in got if r.source == source]
        for n in range(1, largest + 1):
            earned = n * 1000 * total / sum(totals.values())
            # never more than was earned and the starting balance, never a whole document less
            assert abs(sum(r.tokens for r in own if r["round"] <= n) - earned) <= max(r.tokens for r in own)


@pytest.mark.parametrize("partitions", [1, 5])
def test_sequences_follow_the_mixture_whatever_the_partitions(spark, partitions):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(0, 600, 1, partitions).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 120, "first").otherwise("rest").alias("source"), F.repeat(F.lit("one "), F.lit(63)).alias("text")
    )
    got = pack(docs, path, end_id=2, length=640, window_sequences=1).toPandas()
    assert sorted(got.sequence_id.unique()) == list(range(60))
    assert (got.groupby("sequence_id").length.sum() == 640).all()
    first = got[got.doc_id < 120].groupby("sequence_id").length.sum()
    assert len(first) == 60 and (first == 128).all()
