"""Phrase mining: word sequences that occur together more often than their parts do alone.

Every shard of the corpus builds a weighted acyclic automaton of its word
sequences, level by level: a state is a phrase, an arc adds a word, a weight
counts occurrences.  The union of all shards sums the weights of equal states.
It is keyed by the whole phrase, as the phrases after one common word can make
up a large part of a corpus.

Phrases are counted in two passes.  A phrase of three words or more can only be
frequent if all its pairs are, so the second pass leaves out the others.  It
knows the frequent pairs from a bitmap of fixed size; where that takes a rare
pair for a frequent one, the phrase is counted in vain, but never wrongly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.llm.tables import settle

LONGEST = 4
BITMAP_BITS = 1 << 26
ROW = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("weight", pa.int64())])

# What each byte is: part of a word (0), a blank (1), or the end of a piece (2).
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Words:
    """The words of some texts in order, by number, and the piece that each is in."""

    def __init__(self, texts: pa.Array):
        lower = pc.ascii_lower(texts.fill_null(""))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lower)], pa.int32()), lower), "\n")[0]
        raw = np.frombuffer(joined.as_buffer(), np.uint8)
        kinds = KINDS[raw]
        inside = np.concatenate([[False], kinds == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = pa.py_buffer(raw[kinds == 0])
        coded = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.names, self.ids = coded.dictionary, coded.indices.to_numpy()
        self.piece = np.searchsorted(np.flatnonzero(kinds == 2), starts).astype(np.int32)


def automaton(words: Words, deepest: int, known: Callable[[pa.Array], np.ndarray] | None = None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """The states of each level, as (level, phrases, weights).

    Every place in the text is in a state; the word that follows leads it to a
    state of the next level.  ``known`` tells which pairs of words may be
    frequent.  If it is given, only phrases made of such pairs are followed.
    """
    size = len(words.names)
    at, state, phrases = np.arange(len(words.ids), dtype=np.int32), words.ids, words.names
    yield 1, phrases, np.bincount(state, minlength=size)
    follows = None
    for level in range(2, deepest + 1):
        inside = at + level - 1 < len(words.ids)
        at, state = at[inside], state[inside]
        last = at + level - 1
        go = words.piece[at] == words.piece[last]
        if follows is not None:
            go &= follows[last - 1]
        at, state, last = at[go], state[go], last[go]
        arcs, state, weights = np.unique(state.astype(np.int64) * size + words.ids[last], return_inverse=True, return_counts=True)
        state = state.astype(np.int32)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(arcs // size)), words.names.take(pa.array(arcs % size)), " ")
        yield level, phrases, weights
        if level == 2 and known is not None:
            frequent = known(phrases)[state]
            at, state = at[frequent], state[frequent]
            follows = np.zeros(len(words.ids), bool)
            follows[at] = True


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, pa.Array]]:
    """Texts by language, in portions of about ``size`` bytes; a longer text is a portion of its own."""
    held: dict[str, list] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        coded = batch.column(0).dictionary_encode()
        for number, lang in enumerate(coded.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(coded.indices, number))
            portion = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
            cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                held.setdefault(lang, []).append(texts.slice(a, b - a))
                sizes[lang] = sizes.get(lang, 0) + held[lang][-1].nbytes
                if sizes[lang] >= size:
                    yield lang, pa.concat_arrays(held.pop(lang))
                    sizes[lang] = 0
    for lang, texts in held.items():
        yield lang, pa.concat_arrays(texts)


def _weights(texts: DataFrame, levels: range, min_count: int, pairs: np.ndarray | None = None, portion: int = 2 << 20) -> DataFrame:
    """(lang, phrase, words, weight) of the phrases of ``levels`` words that occur ``min_count`` times.

    A row with an empty phrase of 0 words holds each language's number of words.
    """
    bitmap = None if pairs is None else texts.sparkSession.sparkContext.broadcast(pairs)

    def states_of(lang: str, part: pa.Array) -> Iterator[pa.RecordBatch]:
        def known(phrases: pa.Array) -> np.ndarray:
            parts = (phrases.slice(a, 50_000).to_pylist() for a in range(0, len(phrases), 50_000))
            keys = (xxhash.xxh64_intdigest(f"{lang}\t{p}", 42) % BITMAP_BITS for part in parts for p in part)
            place = np.fromiter(keys, np.int64, len(phrases))
            return (bitmap.value[place >> 3] >> (place & 7) & 1).astype(bool)

        words = Words(part)
        found = automaton(words, levels[-1], known if bitmap else None)
        if levels[0] == 1:
            found = chain([(0, pa.array([""]), np.array([len(words.ids)]))], found)
        for level, phrases, weights in found:
            if level and level not in levels:
                continue
            for a in range(0, len(phrases), 100_000):
                rows = phrases.slice(a, 100_000)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang), len(rows)), rows, pa.repeat(pa.scalar(level, pa.int32()), len(rows)),
                    pa.array(weights[a:a + 100_000], pa.int64()),
                ], schema=ROW)

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _slices(batches, portion):
            yield from states_of(lang, part)
            # Arrow would keep a portion's memory, also while a worker waits for its next task.
            pa.default_memory_pool().release_unused()

    rows = texts.mapInArrow(states, "lang string, phrase string, words int, weight long")
    total = rows.groupBy("lang", "phrase", "words").agg(F.sum("weight").alias("weight"))
    return settle(total.filter((F.col("weight") >= min_count) | (F.col("words") == 0)))


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """The places of all pairs, in a bitmap of ``BITMAP_BITS`` bits whatever their number."""
    place = F.pmod(F.xxhash64(F.concat_ws("\t", "lang", "phrase")), F.lit(BITMAP_BITS))
    width = 1 << 15
    parts = pairs.select(place.alias("p")).groupBy((F.col("p") / width).cast("int").alias("at")).agg(
        F.bitmap_construct_agg(F.col("p") % width).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts.toLocalIterator():
        bitmap[part.at * width // 8:(part.at + 1) * width // 8] = np.frombuffer(part.bits, np.uint8)
    return bitmap


def phrase_weights(docs: DataFrame, min_count: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every phrase of up to four words that occurs ``min_count`` times in its language: lang, phrase, words, weight."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    short = _weights(texts, range(1, 3), min_count)
    long = _weights(texts, range(3, LONGEST + 1), min_count, _bitmap(short.filter("words = 2")))
    return short.unionByName(long)


def mine_phrases(docs: DataFrame, min_count: int = 30, absorb_percent: int = 80, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of every language, by how well their parts stick together.

    A-Z are lower-cased.  Words are what blanks separate; no phrase goes across
    ``.,;:!?`` or a line break.  Where a phrase (``a`` occurrences) is cut in two,
    its parts occur ``l`` and ``r`` times, and the cut scores
    2,000,000 a / (l + r), rounded down.  The lowest cut counts, the first of
    several.  A phrase is left out if a longer one that holds it occurs
    ``absorb_percent`` of its times or more.

    Returns lang ('und' for null), rank, phrase, a, l, r, the language's number of
    words ``n``, and score.  Ties go to the higher ``a``, then to the smaller phrase
    by its bytes.  Null texts are empty; a repeated row counts again.
    """
    weights = phrase_weights(docs, min_count, text, lang)
    parts = F.split("phrase", " ")

    def stretch(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(parts, start, length), " ")

    phrases = weights.filter("words >= 2").withColumnRenamed("weight", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": stretch(1, F.col("k")), "rest": stretch(F.col("k") + 1, F.col("words") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(weights.select("lang", F.col("phrase").alias(part), F.col("weight").alias(name)), ["lang", part])
    # Whole numbers of up to 38 digits, as products may be too large for a long.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", stretch(F.col("at"), F.col("size")).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    absorbed = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * absorb_percent
    kept = scored.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(absorbed, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    n = weights.filter("words = 0").select("lang", F.col("weight").alias("n"))
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
