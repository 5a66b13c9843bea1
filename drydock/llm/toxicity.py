"""Toxic passages: maximum-scoring segments of word log-odds.

Every word gets the log-odds of occurring in toxic text, smoothed with a
Dirichlet prior: a word seldom or never seen leans on the words that begin
alike.  A constant drift makes ordinary text score below zero, so a segment
whose sum can't be raised by extending or cutting it is a toxic passage.  One
linear scan finds all of them.  The best segment of clean text follows an
extreme-value law in the text's length; its tail probability turns a
document's best segment into a score that means the same for short and long
texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drydock.llm.tables import settle

WORDS = r"[^\W_]+"
START = 4  # letters by which rare words lean on their likes
CACHED_WORDS = 1_000_000
SHORT = 100  # words by which every text counts as longer, as short ones have few but varied words
SPANS = "array<struct<first_word: int, words: int, score: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and word beginnings, and the law of the best segment in clean text."""

    words: dict[str, float] = field(repr=False)
    starts: dict[str, float] = field(repr=False)
    prior: float
    drift: float
    decay: float = 1.0
    location: float = 0.0

    def word(self, word: str) -> float:
        found = self.words.get(word)
        return (self.starts.get(word[:START], 0.0) if found is None else found) - self.drift

    def chunk(self, chunk: str) -> float:
        """The highest score of the words in a piece of text without white space."""
        return max(map(self.word, re.findall(WORDS, chunk)), default=0.0)

    def expected(self, score: float, words: int) -> float:
        """How many segments at least this good clean text of so many words has on average."""
        return math.exp(min(50.0, math.log(words + SHORT) + self.location - self.decay * score))

    def score(self, best: float, words: int) -> float:
        """The chance of toxicity, from 0 to 1, given a text's best segment.

        It is the prior odds over the smallest Bayes factor that fits the
        tail probability of so good a segment in clean text.
        """
        p = max(-math.expm1(-self.expected(best, words)), 1e-12)
        if p >= 1 / math.e:
            return self.prior * (1 - p) / (1 - 1 / math.e)
        return 1 / (1 + (1 - self.prior) / self.prior * -math.e * p * math.log(p))


class _Scores(dict):
    """Scores by chunk, computed once for each chunk that a worker meets."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, chunk: str) -> float:
        score = self[chunk] = self.model.chunk(chunk)
        return score


def first_uses(chunks: list[str], scores: np.ndarray, drift: float) -> np.ndarray:
    """Scores in which only the first use of a telling word counts: repeating it is no new evidence."""
    seen = set()
    for i in np.flatnonzero(scores > 0).tolist():
        if chunks[i] in seen:
            scores[i] = -drift
        seen.add(chunks[i])
    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, end, sum), in order, by one linear scan.

    Each candidate keeps the totals before and after it, and which candidate
    was the last to begin lower.  A new positive score joins the candidates
    back to the last one that began lower, if that raises the sum; what
    remains in the end is maximal.  Following the kept places skips whatever
    an earlier search has passed, so no candidate is visited twice.
    """
    upto = np.cumsum(scores, dtype=np.float64)
    held: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, low, high = i, float(upto[i] - scores[i]), float(upto[i])
        back = len(held) - 1
        while True:
            while back >= 0 and held[back][2] >= low:
                back = held[back][4]
            if back < 0 or held[back][3] >= high:
                break
            joined = held[back]
            del held[back:]
            first, low, back = joined[0], joined[2], joined[4]
        held.append((first, i + 1, low, high, back))
    return [(first, end, high - low) for first, end, low, high, _ in held]


def word_odds(labelled: DataFrame, text: str, toxic: str, prior_words: float = 6.0, drift: float = 1.0) -> ToxicityModel:
    """Count texts with each word by class and smooth their log-odds; ``toxic`` is 0 or 1.

    Equal texts count once, so that a much copied one doesn't stand for many.
    """
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    word = F.explode(F.array_distinct(found)).alias("word")
    counts = settle(
        labelled.dropDuplicates([text, toxic]).select(toxic, word)
        .groupBy("word").agg(F.sum(toxic).alias("bad"), F.count("*").alias("n"))
    )
    by_start = counts.groupBy(F.substring("word", 1, START).alias("start")).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    by_start = by_start.toPandas().set_index("start")
    if by_start.empty or not 0 < by_start.bad.sum() < by_start.n.sum():
        return ToxicityModel({}, {}, 0.5, drift)
    share = by_start.bad.sum() / by_start.n.sum()
    # Words seen once or twice score almost like their beginnings and stay with Spark.
    counts = counts.filter("n > 2").toPandas()
    start = counts.word.str[:START]
    lean = (by_start.bad + prior_words * share) / (by_start.n + prior_words)
    expected = start.map(lean)
    rate = (counts.bad + prior_words * expected) / (counts.n + prior_words)
    odds = lambda p: np.log(p / (1 - p)) - math.log(share / (1 - share))
    scores, usual = odds(rate), odds(expected)
    own = (scores - usual).abs() > 0.1
    return ToxicityModel(dict(zip(counts.word[own], scores[own])), odds(lean).to_dict(), 0.5, drift)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", max_rows: int = 30_000
) -> ToxicityModel:
    """Learn words from about half of the labelled rows and the law of clean text from the other half.

    At most about ``max_rows`` rows, chosen by a hash of their key, are used,
    which bounds what reaches the driver.  Without rows of both classes
    every text scores the same.
    """
    usable = labels.filter(F.col(toxic).isin(0, 1)).select(key, toxic)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    keep = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.withColumn("draw", draw).filter(F.col("draw") < keep)
    usable = docs.filter(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)
    model = word_odds(usable.filter(F.col("draw") < keep * 2 / 3), text, toxic)
    aside = usable.filter(F.col("draw") >= keep * 2 / 3)
    bests = find_passages(aside, model, text).select(toxic, "best", "words").toPandas()
    clean = bests[(bests[toxic] == 0) & (bests.words > 0)]
    if clean.empty or not model.starts:
        return model
    # Peaks over a threshold decay exponentially; their median ignores a few mislabelled texts.
    bar = clean.best.quantile(0.9)
    peaks = clean.best[clean.best > bar] - bar
    if peaks.empty:
        return model
    decay = math.log(2) / max(peaks.median(), 0.1)
    location = math.log(len(peaks) / (clean.words + SHORT).sum()) + decay * bar
    prior = min(max((bests[toxic] == 1).mean(), 0.01), 0.99)
    return ToxicityModel(model.words, model.starts, prior, model.drift, decay, location)


def find_passages(docs: DataFrame, model: ToxicityModel, text: str = "text", significance: float = 0.01) -> DataFrame:
    """The columns of ``docs`` but its text, with each text's toxicity and significant passages.

    Adds ``toxicity`` (0 to 1), ``best`` (highest segment sum), ``words`` and ``passages``.

    A passage names its first word, by white space from 0, and its length in
    words.  Null and empty texts have no words and the lowest score.  Columns
    of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c not in {"toxicity", "best", "words", "passages"}]
    position = keep.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scores = shared.value, _Scores(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(position):
                chunks = (value.as_py() or "").lower().split()
                found = maximal_segments(first_uses(chunks, np.fromiter(map(scores.__getitem__, chunks), np.float64, len(chunks)), model.drift))
                best = max((s for _, _, s in found), default=0.0)
                notable = [{"first_word": a, "words": b - a, "score": s} for a, b, s in found
                           if model.expected(s, len(chunks)) <= significance]
                rows.append((model.score(best, len(chunks)), best, len(chunks), notable))
            if len(scores) > CACHED_WORDS:
                scores.clear()
            columns = list(zip(*rows)) or [()] * 4
            added = [pa.array(c, t) for c, t in zip(columns, kinds)]
            kept = [c for i, c in enumerate(batch.columns) if i != position]
            yield pa.RecordBatch.from_arrays([*kept, *added], names=names)

    span = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float32())])
    kinds = [pa.float64(), pa.float64(), pa.int32(), pa.list_(span)]
    names = [c for c in keep if c != text] + ["toxicity", "best", "words", "passages"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema if f.name != text)
    schema = f"{fields}{', ' if fields else ''}toxicity double, best double, words int, passages {SPANS}"
    return docs.select(*keep).mapInArrow(scan, schema)
