"""The text operators on small tables, against brute force, round trips and odd rows.

All texts, personal data and insults here are made up for the tests.
"""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drydock.llm.decontaminate import find_passages as leaks
from drydock.llm.language_id import fit_languages, identify
from drydock.llm.line_dedup import drop_repeated_lines
from drydock.llm.near_dedup import near_duplicates, shingles, similarities, similarity, weigh
from drydock.llm.packing import pack
from drydock.llm.pseudonyms import feistel, pseudonymize
from drydock.llm.sharding import shard_by_size, split_points
from drydock.llm.top_k import top_k_products
from drydock.llm.toxicity import maximal_segments
from drydock.llm.warc import assemble, measure_payloads, plan_captures, read_archives, resolve_revisits, write_archives

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo") for b in ("ra", "ti", "su", "no") for c in ("n", "x", "lo", "ve")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, rows):
    """Documents with a source, and a column whose name clashes with what operators add."""
    return spark.createDataFrame([(i, t, "s" + str(i % 3) if i else None, "x") for i, t in rows], "doc_id long, text string, source string, shard string")


ODD = [(0, None), (1, ""), (2, " \n\n "), (3, "one"), (4, prose(1, 30_000)), (5, "one"), (6, "ñandú 日本語 \u0001 é")]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, prose(i % 7, 5 + i % 40)) for i in range(10, 400)]
    got = shard_by_size(documents(spark, [*ODD[:4], *rows]), 5).toPandas()
    assert len(got) == len(rows) + 4
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert shard_by_size(documents(spark, []), 5).count() == 0


def test_overfull_ranges_are_divided(spark):
    keys = spark.range(3000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("key"), F.when(F.col("id") < 10, 100_000).otherwise(1).alias("size"))
    cuts = split_points(keys, 100)
    counts = np.diff([0, *[int(c) for c in cuts], 3000])
    assert counts.max() <= 200


def test_archives_round_trip(spark, scratch):
    html = [None, "", "<p>same</p>", "<p>same</p>", "two\r\n\r\n\r\nWARC/1.1\r\nbreaks", "é" * 70_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(plan_captures(pages), scratch)
    got = {r.capture: r for r in resolve_revisits(assemble(measure_payloads(read_archives(spark, scratch)))).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        stored = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if stored == i else ("revisit", stored))


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    m = rng.normal(size=(300, 24)) * rng.gamma(1, 1, (300, 1))
    m[7] = m[8]
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_k_products(vectors, lambda i: i % 50 == 0, k=6, block_rows=40, query_rows=4).toPandas()
    whole = np.floor(m * 1024).astype(np.int64)
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:6]
        mine = got[got.query_id == q].sort_values("rank")
        assert list(mine.vec_id) == best and list(mine.score) == list(score[best])


def test_segments_are_those_of_the_definition():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert maximal_segments(scores) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, (7, "It's 3.5%, \"Yes!\" (No.) ... A--b, ΟΔΟΣ. İ?! <|endoftext|>, x.) é,"), *[(i, prose(i, i)) for i in range(10, 60)]]
    got = pack(documents(spark, rows), path, end_id=2, length=128, window_sequences=2, with_ids=True).toPandas()
    for i, text in rows:
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        mine = got[got.doc_id == i].sort_values("start")
        assert b"".join(mine.ids) == want
        assert all(zlib.crc32(ids) == c for ids, c in zip(mine.ids, mine.ids_crc32))
    assert (got.groupby("sequence_id").length.sum() < 128).sum() <= 1


def test_repeated_runs_go_and_short_lines_stay(spark):
    run = "\n".join(prose(s, 20) for s in (1, 2, 3))
    rows = [(1, f"own line\n{run}\nshort"), (2, f"{run}\nother\nshort"), (3, "short"), (4, prose(1, 20)), (5, None), (6, ""), (7, run)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {**dict(rows), 2: "other\nshort", 7: ""}


def test_near_duplicates_form_classes(spark):
    base = prose(5, 300).split()
    near = [[w if i != 40 * k else "changed" for i, w in enumerate(base)] for k in range(1, 5)]
    rows = [(1, " ".join(base)), *[(10 + k, " ".join(t).upper()) for k, t in enumerate(near)], (20, prose(6, 300)), (21, None), (22, ""), (23, "one"), (24, "One!")]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {1: 1, 10: 1, 11: 1, 12: 1, 13: 1, 20: 20, 21: 21, 22: 22, 23: 23, 24: 23}


def test_every_member_of_a_large_family_finds_its_class(spark):
    rng, base = np.random.default_rng(11), prose(12, 300).split()
    rows = []
    for i in range(400):
        words = list(base)
        for at in rng.choice(300, rng.poisson(6), replace=False):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for _, t in rows]
    want = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if want[i] != want[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert [got[i] for i, _ in rows] == want


def test_similarities_of_blocks_equal_those_of_pairs():
    texts = [prose(1, 50), prose(1, 40), " ".join([prose(2, 7)] * 5), " ".join([prose(2, 7)] * 3), prose(3, 9000), "one"]
    sets = shingles(pa.array(texts))
    common = np.sort(sets[0][0][::3]), np.full(len(sets[0][0][::3]), 0.9)
    weighted = [(s, weigh(s, n, common)) for s, n in sets]
    got = np.maximum(*similarities(sets[:4], sets, common))
    assert np.allclose(got, [[similarity(a, b) for b in weighted] for a in weighted[:4]], atol=1e-5)


def test_leaks_are_found_despite_edits(spark):
    item = prose(8, 40)
    edited = item[:60] + "#" + item[62:].upper().replace(" ", "\n")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    rows = [(1, prose(9, 50) + item), (2, edited), (3, item[: len(item) // 2]), (4, None), (5, ""), (6, prose(10, 9000))]
    got = {(r.doc_id, r.item_id) for r in leaks(documents(spark, rows), benchmark).collect()}
    assert got == {(1, 1), (2, 1)}


def test_pseudonyms_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; born 1980-02-29; call +1 (555) 123-4567 or 10.0.0.1"
    got = pseudonymize(documents(spark, [(1, text), (2, "again 4111 1111 1111 1111."), (3, None), (4, "")]), "key").collect()
    new = {r.doc_id: r.text for r in got}
    assert [re.sub(r"\d", "9", new[1])[:80]] == [re.sub(r"\d", "9", text)[:80]]
    card = re.search(r"card ([\d ]+),", new[1])[1]
    assert card != "4111 1111 1111 1111" and f"again {card}." == new[2]
    assert "4111 1111 1111 1112" in new[1] and "1980-02-29" not in new[1] and "123-4567" not in new[1]
    assert new[3] is None and new[4] == ""
    assert spark.range(1000).select(feistel(F.col("id"), 25, 40, "k", "t").alias("x")).distinct().filter("x between 0 and 999").count() == 1000


def test_languages_are_told_apart(spark):
    other = {w: w[::-1].replace("a", "ö") for w in WORDS}
    rows = [(i, prose(i, 60) if i % 2 else " ".join(other[w] for w in prose(i, 60).split()), "a" if i % 2 else "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    got = {r.doc_id: r for r in identify(docs.union(spark.createDataFrame([(90, None, None), (91, "12 !", None), (92, "日本語の文章です", None)], docs.schema)), model).collect()}
    assert all(got[i].language == lang for i, _, lang in rows)
    assert got[90].language == got[91].language == "und" and got[92].rejected


@pytest.mark.parametrize("operator", [drop_repeated_lines, near_duplicates, lambda d: pseudonymize(d, "k")])
def test_odd_and_empty_tables(spark, operator):
    assert operator(documents(spark, ODD)).count() == len(ODD)
    assert operator(documents(spark, [])).count() == 0
