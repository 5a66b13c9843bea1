"""Near-duplicates that differ in how often a text repeats itself.  All texts are made up for the test."""

import numpy as np

from drydock.llm.near_dedup import near_duplicates


def test_a_text_written_many_times_over_is_like_itself_once(spark):
    words = [f"word{i}" for i in range(500)]
    once = [" ".join(np.random.default_rng(i).choice(words, 200)) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(once)] + [(100 + i, " ".join([t] * 12)) for i, t in enumerate(once)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 100 for i, _ in rows}
