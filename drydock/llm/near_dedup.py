"""Near-duplicate classes by weighted MinHash.

Texts become five-word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws signatures that agree as often as the weighted
Jaccard similarity of two texts.  Texts that agree on a whole band of their
signatures meet in a bucket.  There each is compared with one anchor, not
with all others, and real similarity decides; anchors change from round to
round, and only texts of different classes are still compared.  What then
still shares a bucket without sharing a class is compared in full, block by
block.  Linked texts form classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.llm.tables import likely_among, settle

WORDS = 5
BANDS, ROWS = 12, 4
COMMON = 0.01  # share of the texts from which a shingle weighs less
LEAST_WEIGHT = 0.8  # of a shingle that every text has; copies of one text stay similar even if it fills the corpus
REPEATED = 0.2  # what a shingle can gain by repetition; a text stays similar to itself written many times over
COUNTED_AT_ONCE = 2_000_000
AT_ONCE = 64  # texts
BLOCK_BYTES = 1 << 20  # of shingles, which a task compares with as many others at once
COLUMNS = 4096  # of a block's matrix
#: Random numbers that stand for byte values; the hash of a word is their sum, each times a power by its place.
BYTES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
POWER = 0x9E3779B97F4A7C15
IGNORED, COUNTS, BLANK = 0, 1, 2
KINDS = np.full(256, IGNORED, np.uint8)
KINDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = COUNTS
KINDS[[*range(9, 14), *range(28, 33)]] = BLANK


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``POWER`` modulo 2^64 from 0 on, and their inverses."""
    base = np.full((2, 1 << bits), [[POWER], [pow(POWER, -1, 2**64)]], np.uint64)
    base[:, 0] = 1
    return tuple(np.multiply.accumulate(base, axis=1))


def _kinds(data: np.ndarray) -> np.ndarray:
    """What each byte of lowered texts is; punctuation and blanks beyond ASCII lie in three short ranges."""
    kinds = KINDS[data]
    for lead, seconds in ((0xE2, (0x80, 0x81)), (0xE3, (0x80,))):  # U+2000 to U+207F and U+3000 to U+303F
        at = np.flatnonzero(data[:-2] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        last = data[at + 2]
        blank = ((data[at + 1] == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))) if lead == 0xE2 else last == 0x80
        for i in range(3):
            kinds[at + i] = np.where(blank, BLANK, IGNORED)
    at = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF, of which three are letters
    at = at[~np.isin(data[at + 1], (0xAA, 0xB5, 0xBA))]
    for i in range(2):
        kinds[at + i] = np.where(np.isin(data[at + 1], (0x85, 0xA0)), BLANK, IGNORED)
    return kinds


def shingles(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted hashes of its five-word shingles and their counts; a shorter text is one shingle.

    A word is what lies between blanks, in lower case and without punctuation.
    """
    raw = pc.cast(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _kinds(data)
    kept = np.flatnonzero(kinds == COUNTS)
    gaps = (kinds == BLANK).astype(np.int32)
    gaps[offsets[1:-1][offsets[1:-1] < len(data)]] += 1  # a text ends a word, too
    chunk = np.cumsum(gaps)[kept]
    begins = np.flatnonzero(np.diff(chunk, prepend=-1))
    none = np.zeros(0, np.uint32), np.zeros(0, np.uint16)
    if not len(begins):
        return [none] * len(texts)
    powers, inverses = _powers(max(20, len(kept).bit_length()))
    words = np.add.reduceat(BYTES[data[kept]] * powers[: len(kept)], begins) * inverses[begins]
    words ^= words >> np.uint64(32)

    bounds = np.searchsorted(kept[begins], offsets)  # the words of text i: from bounds[i] to bounds[i + 1]
    ends = np.repeat(bounds[1:], np.diff(bounds))
    place, padded = np.arange(len(words)), np.append(words, np.zeros(WORDS, np.uint64))
    mixed = words.copy()
    for i in range(1, WORDS):
        mixed = mixed * np.uint64(POWER) + np.where(place + i < ends, padded[i : i + len(words)], np.uint64(0))
        mixed ^= mixed >> np.uint64(32)
    whole = place + WORDS <= ends
    whole[bounds[:-1][np.diff(bounds) > 0]] = True
    found = ((mixed * np.uint64(0xBF58476D1CE4E5B9))[whole] >> np.uint64(32)).astype(np.uint32)
    cuts = np.concatenate(([0], np.cumsum(whole)))[bounds]
    return [np.unique_counts(found[a:b]) if b > a else none for a, b in zip(cuts, cuts[1:])]


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``node`` (a hash of the shingles, null without words), ``shingles`` and ``counts`` of every text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                sets = [(s.tobytes(), np.minimum(n, 65535).astype(np.uint16).tobytes()) for s, n in shingles(part.column(1))]
                nodes = [xxhash.xxh3_64_intdigest(s + n) - 2**63 if s else None for s, n in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(nodes, pa.int64()), *(pa.array([x[i] for x in sets], pa.binary()) for i in (0, 1))],
                    names=["key", "node", "shingles", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), text).mapInArrow(rows, f"key {kind}, node long, shingles binary, counts binary")


def common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least ``COMMON`` of all texts and their weights, by lossy counting.

    Tasks report a shingle only if it is common among the texts that they
    have just read, so a count is short by at most half of ``COMMON``.  As texts
    have few shingles, few can be common, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0

        def report() -> pa.RecordBatch:
            found, n = np.unique(np.frombuffer(b"".join(held), np.uint32), return_counts=True)
            often = n >= max(2, COMMON / 2 * texts)
            columns = [np.append(found[often].astype(np.int64), -1), np.append(n[often], 0), np.append(np.zeros(often.sum(), np.int64), texts)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "n", "texts"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                held.append(value)
                size, texts = size + len(value) // 4, texts + 1
                if size > COUNTED_AT_ONCE:
                    yield report()
                    held, size, texts = [], 0, 0
        yield report()

    counts = settle(sets.select("shingles").mapInArrow(count, "shingle long, n long, texts long").groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    texts = counts.agg(F.sum("texts")).first()[0] or 1
    rows = counts.filter(F.col("n") >= max(2, COMMON * texts)).toPandas().sort_values("shingle")
    rarity = np.log(np.minimum(rows.n.to_numpy(float) / texts, 1)) / math.log(COMMON)
    return rows.shingle.to_numpy(np.uint32), LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.clip(rarity, 0, 1)


def weigh(found: np.ndarray, counts: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """TF-IDF weights: one for a rare shingle that occurs once, at most ``REPEATED`` more for one that occurs often."""
    weights = np.ones(len(found), np.float32)
    often = np.flatnonzero(counts > 1)
    weights[often] += REPEATED * (1 - 1 / counts[often].astype(np.float32))
    keys, idf = common
    if len(keys):
        near = np.zeros(1 << 16, bool)
        near[keys >> 16] = True
        maybe = np.flatnonzero(near[found >> 16])
        at = np.minimum(np.searchsorted(keys, found[maybe]), len(keys) - 1)
        real = keys[at] == found[maybe]
        weights[maybe[real]] *= idf[at[real]]
    return weights


@cache
def _laws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For 16 random bits each: ln c; r and b; and r * (1 - b), with r and c from Gamma(2, 1) and b uniform."""
    x = np.linspace(0, 30, 400_001)
    law = 1 - (1 + x) * np.exp(-x)
    quantile = lambda steps: np.interp((np.arange(steps) + 0.5) / steps, law, x)
    r, b = np.repeat(quantile(1 << 10), 1 << 6), np.tile((np.arange(1 << 6) + 0.5) / (1 << 6), 1 << 10)
    return tuple(a.astype(np.float32) for a in (np.log(quantile(1 << 16)), r, b, r * (1 - b)))


def signatures(found: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, a row for each text; ``starts`` says where its shingles begin.

    For a shingle of weight w, t = floor(ln w / r + b) and the sample's
    key is ln c - r * (t - b + 1), with r and c from Gamma(2, 1) and b
    uniform.  The text's smallest key names shingle and t at once.
    """
    log_c, r, b, usual = _laws()
    out = np.empty((len(starts), BANDS * ROWS), np.float32)
    odd = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[odd])
    wide = (found.astype(np.uint64) + np.uint64(1)) * np.uint64(POWER)
    for k in range(0, out.shape[1], 2):  # 64 random bits serve two samples
        mixed = (wide ^ np.uint64((k + 1) * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(32)
        quarters = mixed.view(np.uint16)
        for half in (0, 1):
            drawn = quarters[2 * half :: 4]
            keys = log_c[quarters[2 * half + 1 :: 4]] - usual[drawn]
            if len(odd):
                own = r[drawn[odd]]
                keys[odd] -= own * np.floor(log_weight / own + b[drawn[odd]])
            out[:, k + half] = np.minimum.reduceat(keys, starts)
    return out


def sign(sets: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key``, ``node``, band keys and signature of every text with a word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                found, counts = part.column(2).to_pylist(), part.column(3).to_pylist()
                starts = np.cumsum([0, *(len(f) // 4 for f in found[:-1])])
                found, counts = np.frombuffer(b"".join(found), np.uint32), np.frombuffer(b"".join(counts), np.uint16)
                drawn = signatures(found, weigh(found, counts, common), starts)
                bands = [[xxhash.xxh3_64_intdigest(row[b * ROWS : (b + 1) * ROWS].tobytes(), b) - 2**63 for b in range(BANDS)] for row in drawn]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(bands, pa.list_(pa.int64())), pa.array([row.tobytes() for row in drawn], pa.binary())],
                    names=["key", "node", "bands", "signature"])

    kind = sets.schema["key"].dataType.simpleString()
    return sets.filter("node is not null").mapInArrow(rows, f"key {kind}, node long, bands array<long>, signature binary")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The Jaccard similarity of two sets of shingles with weights, weighted or plain, whichever is higher.

    Weights lie so close together that texts which are alike by one are
    nearly so by the other, and signatures find both.
    """
    (sa, wa), (sb, wb) = a, b
    _, at, to = np.intersect1d(sa, sb, assume_unique=True, return_indices=True)
    shared = np.minimum(wa[at], wb[to]).sum()
    return max(float(shared / (wa.sum() + wb.sum() - shared)), len(at) / (len(sa) + len(sb) - len(at)))


def _agreement(pairs: DataFrame) -> DataFrame:
    """Add ``agree``, the share of equal parts of two signatures."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.float32).reshape(-1, BANDS * ROWS) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((left == right).mean(axis=1))], names=["node", "anchor", "agree"])

    return pairs.select("node", "anchor", "signature", "anchor_signature").mapInArrow(rows, "node long, anchor long, agree double")


def _verified(pairs: DataFrame, least: float, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    def weighted(shingles: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = np.frombuffer(shingles, np.uint32)
        return found, weigh(found, np.frombuffer(counts, np.uint16), common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, c, d = (batch.column(i).to_pylist() for i in range(2, 6))
            good = pa.array([similarity(weighted(*x), weighted(*y)) >= least for x, y in zip(zip(a, b), zip(c, d))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(good), batch.column(1).filter(good)], names=["node", "anchor"])

    return pairs.select("node", "anchor", "shingles", "counts", "anchor_shingles", "anchor_counts").mapInArrow(rows, "node long, anchor long")


def similarities(left: list[tuple], right: list[tuple], common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The Jaccard similarities of each text of ``left`` with each of ``right``, weighted and plain.

    A shingle that occurs n times counts as n different ones, of which the
    k-th weighs what it adds to the first k - 1.  So sums of smaller weights
    are matrix products.
    """

    def spread(texts: list[tuple]) -> tuple[np.ndarray, ...]:
        found, counts = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
        owner = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
        idf, at = weigh(found, np.ones(len(found), np.uint16), common), np.repeat(np.arange(len(found)), counts)
        use = np.arange(len(at)) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
        gain = np.where(use == 0, 1, REPEATED / np.maximum(use * (use + 1.0), 1))
        return owner[at], found[at].astype(np.uint64) | (use.astype(np.uint64) << np.uint64(32)), (idf[at] * gain).astype(np.float32)

    (a, tokens, weights), (b, others, other_weights) = spread(left), spread(right)
    known = np.intersect1d(tokens, others)
    first = np.searchsorted(known, np.uint64(1 << 32))  # from here on repeated uses
    both = np.zeros((2, len(left), len(right)), np.float64)
    slots = [np.searchsorted(known, t) for t in (tokens, others)]
    held = [np.flatnonzero(known[np.minimum(s, len(known) - 1)] == t) if len(known) else s[:0] for s, t in zip(slots, (tokens, others))]
    for low in range(0, len(known), COLUMNS):
        width = min(COLUMNS, len(known) - low)
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        heavy = np.zeros(width, np.float32)
        for matrix, owner, slot, at in ((x, a, slots[0], held[0]), (y, b, slots[1], held[1])):
            at = at[(slot[at] >= low) & (slot[at] < low + width)]
            matrix[owner[at], slot[at] - low] = 1
            if matrix is x:
                heavy[slot[at] - low] = weights[at]
        both[0] += (x * heavy) @ y.T
        once = max(0, min(width, first - low))
        both[1] += x[:, :once] @ y[:, :once].T
    total = np.bincount(a, weights, len(left))[:, None] + np.bincount(b, other_weights, len(right))
    size = np.array([len(t[0]) for t in left])[:, None] + np.array([len(t[0]) for t in right])
    return both[0] / (total - both[0]), both[1] / (size - both[1])


def spanning(good: np.ndarray) -> list[tuple[int, int]]:
    """As few true cells (row, column) as connect all rows and columns that the true cells connect."""
    links, rows_left, columns_left = [], good.any(axis=1), good.any(axis=0)
    while rows_left.any():
        rows = np.array([rows_left.argmax()])
        rows_left[rows] = False
        while len(rows):
            columns = np.flatnonzero(columns_left & good[rows].any(axis=0))
            if not len(columns):
                break
            columns_left[columns] = False
            links += zip(rows[good[np.ix_(rows, columns)].argmax(axis=0)], columns)
            fresh = np.flatnonzero(rows_left & good[:, columns].any(axis=1))
            rows_left[fresh] = False
            if len(fresh):
                links += zip(fresh, columns[good[np.ix_(fresh, columns)].argmax(axis=1)])
            rows = fresh
    return links


def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` (``node``, ``anchor``) with the ``values`` of both, those of the anchor named ``anchor_``....

    Values are wide and pairs are narrow, so hardly any values are moved but
    those that a pair needs.  ``pairs`` is a settled table: Spark then knows its
    size before it plans, and sends few pairs to the values instead of shuffling these.
    """
    own, anchors = (likely_among(values, pairs.select(F.col(side).alias("node"))) for side in ("node", "anchor"))
    return pairs.join(own, "node").join(anchors.toDF("anchor", *(f"anchor_{c}" for c in values.columns[1:])), "anchor")


def distinct_buckets(nodes: DataFrame) -> DataFrame:
    """``node`` and ``bucket`` of all buckets with several members, but one only of those with the same members."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members{seed}") for seed in (0, 1)]
    filled = buckets.groupBy("bucket").agg(F.count("*").alias("n"), *members).filter("n > 1")
    return buckets.join(filled.groupBy("n", "members0", "members1").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def remaining_links(buckets: DataFrame, labels: DataFrame, sets: DataFrame, least: float, common: tuple[np.ndarray, np.ndarray], members: int) -> DataFrame:
    """Pairs of classes (``a``, ``b``) linked by similar texts of one bucket, from buckets of at least so many ``members``.

    Of two texts of different classes one is outside the bucket's largest
    class, so only those outside are compared with all.  Both sides are cut
    into blocks, and every pair of blocks is a piece of work of bounded size.
    """
    sized = sets.select("node", (F.octet_length("shingles") + F.octet_length("counts")).alias("size"))
    placed = buckets.join(labels, "node").join(sized, "node")
    classes = placed.groupBy("bucket", "root").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    mixed = classes.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.sum("n").alias("n"), F.count("*").alias("classes"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    mixed = mixed.filter((F.col("classes") > 1) & (F.col("n") >= members)).select(
        "bucket", F.col("main.root").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("rows"), blocks(F.col("size")).alias("columns"))
    placed = settle(placed.join(mixed, "bucket"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    outside = placed.filter("root != main").select("bucket", "node", "root", F.lit(True).alias("outside"), own("rows").alias("row"), every("columns").alias("column"))
    everyone = placed.select("bucket", "node", "root", F.lit(False).alias("outside"), own("columns").alias("column"), every("rows").alias("row"))
    work = outside.unionByName(everyone).join(likely_among(sets, placed.select("node")), "node").select("bucket", "row", "column", "outside", "root", "shingles", "counts")
    work = work.repartition("bucket", "row", "column").sortWithinPartitions("bucket", "row", "column")

    def compare(texts: list[tuple]) -> list[tuple[int, int]]:
        sides = [[t for t in texts if t[0] == side] for side in (True, False)]
        if not all(sides):
            return []
        roots = [np.array([t[1] for t in side]) for side in sides]
        pairs = [[(np.frombuffer(t[2], np.uint32), np.frombuffer(t[3], np.uint16)) for t in side] for side in sides]
        good = np.maximum(*similarities(*pairs, common)) >= least
        good &= roots[0][:, None] != roots[1]
        return [(int(roots[0][i]), int(roots[1][j])) for i, j in spanning(good)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, texts, found = None, [], []
        for batch in batches:
            for *at, outside, root, shingles, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if at != cell:
                    found += compare(texts)
                    cell, texts = at, []
                texts.append((outside, root, shingles, counts))
            yield _pairs(found)
            found = []
        yield _pairs(compare(texts))

    return work.mapInArrow(rows, "a long, b long").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def merge(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``root``) with the roots that the edges connect made one."""
    joined = connect(edges).select(F.col("node").alias("root"), F.col("root").alias("merged"))
    return settle(labels.join(joined, "root", "left").select("node", F.coalesce("merged", "root").alias("root")))


def connect(edges: DataFrame) -> DataFrame:
    """The smallest node that each ``node`` of the edges (``a``, ``b``) is connected with, as ``root``."""
    both = settle(edges.union(edges.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    while True:
        roots = settle(roots)
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # Roots have roots of their own: following them halves the way that is left.
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        moved = settle(roots.join(near, "node").join(further, "root").select("node", "root", F.least("root", "near", "far").alias("to")))
        roots = moved.select("node", F.col("to").alias("root"))
        if moved.filter("root != to").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8, rounds: int = 4) -> DataFrame:
    """One row per row of ``docs``: its ``key`` and ``class_id``, the smallest key among its near-duplicates.

    Texts are near-duplicates if their similarity is at least ``least`` or if
    others link them.  Case, punctuation and white space don't count.  Null
    texts and texts without a word are classes of their own.  Other columns
    of ``docs`` are ignored.
    """
    everyone = settle(shingle_sets(docs, key, text))
    common = common_shingles(everyone)
    # Of texts with equal shingles only the one with the smallest key is compared.
    nodes = settle(sign(everyone, common).groupBy("node").agg(F.min(F.struct("key", "bands", "signature")).alias("row")).select("node", "row.*"))
    buckets = settle(distinct_buckets(nodes))
    compared = settle(nodes.select("node", "key").join(buckets.select("node").distinct(), "node"))
    signs = settle(likely_among(nodes.select("node", "signature"), compared.select("node")).join(compared.select("node"), "node", "left_semi"))
    # Most texts are like no other.  Their shingles stay where they are, and so do those of copies.
    sets = likely_among(everyone, compared.select("node", "key")).select("node", "shingles", "counts").dropDuplicates(["node"])
    sets = settle(sets.join(compared.select("node"), "node", "left_semi"))

    labels = compared.select("node", F.col("node").alias("root"))
    for turn in range(rounds):
        members = buckets.join(labels, "node")
        order = F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")
        anchors = members.groupBy("bucket").agg(F.min(order).alias("first")).select("bucket", F.col("first.node").alias("anchor"), F.col("first.root").alias("anchor_root"))
        pairs = settle(members.join(anchors, "bucket").filter("root != anchor_root").select("node", "anchor").distinct())
        # Signatures of similar texts hardly ever agree on so little.
        likely = _agreement(with_both(pairs, signs)).filter(F.col("agree") >= least - 0.25)
        if turn == 0:  # most texts find their class with the likeliest anchor; the others try every one
            likely = likely.groupBy("node").agg(F.max_by("anchor", "agree").alias("anchor"))
        links = settle(_verified(with_both(settle(likely.select("node", "anchor")), sets), least, common))
        if links.isEmpty():
            continue
        edges = links.join(labels, "node").select("anchor", F.col("root").alias("a")).join(
            labels.select(F.col("node").alias("anchor"), F.col("root").alias("b")), "anchor").select("a", "b").filter("a != b")
        labels = merge(labels, edges)
    # Two texts alone in a bucket have met as soon as each could be compared with every anchor.
    rest = settle(remaining_links(buckets, labels, sets, least, common, members=3 if rounds > 1 else 2))
    if not rest.isEmpty():
        labels = merge(labels, rest)

    classed = everyone.select("key", "node").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = classed.filter("root is not null").groupBy("root").agg(F.min("key").alias("class_id"))
    return classed.join(first, "root", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))
