"""Repeated rows in line deduplication.  All texts are made up for the test."""

from drydock.llm.line_dedup import drop_repeated_lines


def test_runs_of_repeated_rows_are_recognised(spark):
    run = "\n".join(" ".join(f"{line}{i}" for i in range(20)) for line in ("a", "b", "c"))
    rows = [(1, f"first\n{run}"), (1, f"first\n{run}"), (2, f"{run}\nsecond")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [rows[0], rows[1], (2, "second")]
