"""Documents for infilling against the rule stated with plain strings.  All texts are made up for the test."""

import hashlib
import re

from drydock.llm.fill_in_middle import fill_in_middle

TEXTS = [None, "", "\n", "\n\n\n", "one", "one\ntwo\nthree", "é\n日本語\n\u0001\r\nlast\n", "holds <S> itself\nx", "a <P", "line\n" * 5000, "x" * 100_000]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(key, text, percent, spm):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, d = len(lines), hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(d[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(lines[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < spm:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_follow_the_rule_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(88)] + [(3, TEXTS[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for percent, spm in ((100, 50), (40, 10)):
        got = fill_in_middle(docs, 7, percent, spm, with_text=True).collect()
        assert len(got) == len(rows)
        for r in got:
            text = TEXTS[r.doc_id % len(TEXTS)]
            want = by_hand(r.doc_id, text, percent, spm)
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want
            assert (r.output_sha256, r.restored_sha256) == (digest(want[-1]), digest(text or ""))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), 7).count() == 0
