"""Phrases against a plain count of all word sequences.  All texts are made up for the test."""

import re
from collections import Counter

import numpy as np

from drydock.llm import collocations
from drydock.llm.collocations import mine_phrases


def texts():
    rng = np.random.default_rng(2)
    words = ["New", "york", "city", "the", "of", "Ñandú", "x\u0001", "—", "a\u00a0b", "Σ"]
    odd = [None, "", " \t ", "one", "...!?", "end. Start\nnew york\x0bcity,the", "the " * 5000]
    made = [" ".join(rng.choice(words, rng.integers(1, 60), p=[.2, .2, .1, .2, .1, .05, .05, .03, .03, .04])) for _ in range(150)]
    made = [re.sub("new york", "new york city", t.lower()) if i % 3 else t.replace(" of ", " of, ") for i, t in enumerate(made)]
    return [(t, lang) for i, t in enumerate(odd + made + made[:20]) for lang in [("en", "fr", None)[i % 3]]]


def by_hand(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts.update((lang or "und", *w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    seen = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    out = {}
    for (lang, *w), a in seen.items():
        if any(b * 100 >= a * 80 for (other, *v), b in seen.items() if other == lang and len(v) > len(w)
               and any(v[i:i + len(w)] == w for i in range(len(v)))):
            continue
        cuts = [(counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), *cuts[k]))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, rank int, phrase int").repartition(5)
    for top in (2000, 4):
        assert {tuple(r) for r in mine_phrases(docs, top=top).collect()} == by_hand(rows, 30, top)
    # A bitmap of a few bytes takes every pair for a frequent one, which changes nothing.
    monkeypatch.setattr(collocations, "BITMAP_BITS", 1 << 15)
    assert {tuple(r) for r in mine_phrases(docs, min_count=5).collect()} == by_hand(rows, 5, 2000)
    assert mine_phrases(docs.limit(0)).count() == 0
