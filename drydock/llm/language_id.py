"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the characters within words, learned from
labelled texts.  N-grams live in sorted arrays of hashes that all languages
share, with one row of probabilities per n-gram, so one binary search serves
every language.  A text belongs to the language with the lowest cross-entropy
per character; it is rejected when even that is far above what texts of the
language have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drydock.llm.tables import settle

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 1 << 12  # share of the uniform law that an unseen character gets
CACHED_WORDS = 250_000
UNKNOWN = "und"
SLICE = 250  # texts labelled together, which bounds memory


def _chars(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each between two blanks, and where each word begins."""
    joined = "".join(f" {w} " for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    return codes, np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(words) else lengths


def _ngrams(codes: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each character, for n from 0; 0 where the word is too short."""
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    found = [np.ones(len(codes), np.uint64)]
    for n in range(1, order + 1):
        shifted = np.empty_like(found[-1])
        shifted[0], shifted[1:] = n == 1, found[-1][:-1]
        mixed = (shifted * np.uint64(0x9E3779B97F4A7C15)) ^ ((codes + np.uint64(n << 32)) * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed ^= mixed >> np.uint64(29)
        found.append(np.where((place >= n - 1) & ((shifted != 0) | (n == 1)), mixed | np.uint64(1), np.uint64(0)))
    return found


@dataclass
class LanguageModel:
    """Sorted n-gram hashes for each order, with each language's discounted share and back-off weight."""

    languages: list[str]
    keys: list[np.ndarray] = field(repr=False)
    shares: list[np.ndarray] = field(repr=False)
    weights: list[np.ndarray] = field(repr=False)
    limits: np.ndarray | None = None

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """For each word the natural logarithm of its characters' probability in every language."""
        codes, starts = _chars(words)
        if not len(codes):
            return np.zeros((0, len(self.languages)), np.float64)
        grams = _ngrams(codes, starts, ORDER)
        p = np.full((len(codes), len(self.languages)), 1 / ALPHABET, np.float64)
        for n in range(1, ORDER + 1):
            # The context of an n-gram ends one character earlier and is one shorter.
            context = np.concatenate(([np.uint64(0)], grams[n - 1][:-1])) if n > 1 else grams[0]
            weight = self._find(n - 1, context, self.weights, 1.0)
            p = self._find(n, grams[n], self.shares, 0.0) + weight * p
        scored = np.log(p)
        scored[starts] = 0  # the blank before a word is given
        return np.add.reduceat(scored, starts, axis=0)

    def _find(self, n: int, grams: np.ndarray, rows: list[np.ndarray], default: float) -> np.ndarray:
        at = np.searchsorted(self.keys[n], grams)
        at[at == len(self.keys[n])] = 0
        found = self.keys[n][at] == grams
        return np.where(found[:, None], rows[n][at], default)


def letters_in_context(words: DataFrame) -> DataFrame:
    """``lang``, ``tail`` and ``n``: each character of the words (``lang``, ``word``, ``n``) with up to ``ORDER - 1`` before it.

    There are far fewer of them than words, and they tell all n-grams.
    """
    framed = words.select("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("framed"), "n")
    ends = framed.select("lang", "framed", "n", F.explode(F.sequence(F.lit(1), F.length("framed"))).alias("end"))
    begin = F.greatest(F.lit(1), F.col("end") - ORDER + 1)
    tail = F.substring("framed", begin, F.col("end") - begin + 1)
    return ends.groupBy("lang", tail.alias("tail")).agg(F.sum("n").alias("n"))


def train(tails: pd.DataFrame) -> LanguageModel:
    """Fit from the result of ``letters_in_context``."""
    languages = sorted(tails.lang.unique())
    lang = tails.lang.map({g: i for i, g in enumerate(languages)}).to_numpy()
    count = tails.n.to_numpy(np.float64)
    codes = np.frombuffer("".join(tails["tail"]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    after = np.cumsum(tails["tail"].str.len().to_numpy())
    everywhere = _ngrams(codes, np.concatenate(([0], after[:-1])), ORDER)
    grams = [g[after - 1] for g in everywhere]
    size = len(languages)
    keys, shares, weights = [np.ones(1, np.uint64)], [np.ones((1, size))], []
    contexts = [g[after - 2] for g in everywhere]  # read only where there is a character before
    contexts[0] = grams[0]
    for n in range(1, ORDER + 1):
        real = grams[n] != 0
        if n == ORDER:
            row = pd.DataFrame({"g": grams[n], "c": contexts[n - 1], "lang": lang, "n": count})[real].groupby(["g", "c", "lang"]).n.sum().reset_index()
        else:
            # Lower orders count the different characters before an n-gram, not its uses.
            before = grams[n + 1]
            row = pd.DataFrame({"g": grams[n], "c": contexts[n - 1], "lang": lang, "b": before})[real].drop_duplicates()
            row = row.groupby(["g", "c", "lang"]).size().rename("n").reset_index()
        total = row.groupby(["c", "lang"]).n.agg(["sum", "size"]).reset_index()
        row = row.merge(total, on=["c", "lang"])
        unique, at = np.unique(row.g.to_numpy(), return_inverse=True)
        share = np.zeros((len(unique), size))
        share[at, row.lang] = (row.n - DISCOUNT) / row["sum"]
        held, where = np.unique(total.c.to_numpy(), return_inverse=True)
        weight = np.ones((len(keys[-1]), size))
        slot = np.searchsorted(keys[-1], held)[where]
        known = (slot < len(keys[-1])) & (keys[-1][np.minimum(slot, len(keys[-1]) - 1)] == total.c.to_numpy())
        weight[slot[known], total.lang[known]] = (DISCOUNT * total["size"] / total["sum"])[known]
        weights.append(weight)
        keys.append(unique)
        shares.append(share)
    return LanguageModel(languages, keys, shares, weights)


class _Words(dict):
    """Rows of log-probabilities by chunk; new chunks are scored together after each batch of texts."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new, self.rows = model, [], np.zeros((0, len(model.languages) + 1))

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = row = len(self)
        return row

    def score_new(self) -> None:
        words, owners = [], []
        for i, chunk in enumerate(self.new):
            for word in regex.findall(r"\p{L}+", chunk):
                words.append(word)
                owners.append(i)
        fresh = np.zeros((len(self.new), self.rows.shape[1]))
        if words:
            np.add.at(fresh, owners, np.column_stack([self.model.log_probabilities(words), [len(w) + 1 for w in words]]))
        self.rows, self.new = np.concatenate([self.rows, fresh]), []


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 1_000) -> LanguageModel:
    """Learn every language named in ``lang`` from at most about ``rows_per_language`` of its labelled texts.

    The texts are chosen by a hash of ``key``, at a rate of its own for each
    language, so rare languages are learned from all they have.  Three
    quarters of them, and at least one, teach the models; the rest show how
    high the cross-entropy of a language's own texts gets, which sets the
    limits of rejection.  Texts without a letter teach nothing; if no text
    teaches anything, the model knows no language.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    usable = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    usable = usable.select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    rates = settle(usable.groupBy("lang").agg(F.least(F.lit(1.0), rows_per_language / F.count("*")).alias("keep"), F.min("draw").alias("first")))
    usable = usable.join(F.broadcast(rates), "lang").filter((F.col("draw") < F.col("keep")) | (F.col("draw") == F.col("first")))
    teaches = (F.col("draw") < F.col("keep") * 0.75) | (F.col("draw") == F.col("first"))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = (usable.filter(teaches).select("lang", F.explode(found).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    tails = letters_in_context(words).toPandas()
    if tails.empty:
        return LanguageModel([], [], [], [])
    model = train(tails)
    aside = identify(usable.filter(~teaches).select("lang", "text"), model).toPandas()
    usual = aside[aside.language == aside.lang].groupby("lang").cross_entropy
    limits = usual.quantile(0.999).reindex(model.languages) * 1.25
    model.limits = limits.fillna(np.log(ALPHABET)).to_numpy()
    return model


def _labels(model: LanguageModel) -> Callable[[pa.Array], dict[str, pa.Array]]:
    """A function that labels texts, some hundred at a time, and remembers the words that it has scored."""
    words = _Words(model)

    def label(texts: pa.Array) -> dict[str, pa.Array]:
        nonlocal words
        if len(words) > CACHED_WORDS:
            words = _Words(model)
        rows = []
        for value in texts:
            chunks = (value.as_py() or "").lower().split()
            rows.append(np.fromiter(map(words.__getitem__, chunks), np.int64, len(chunks)))
        words.score_new()
        sums = np.array([words.rows[r].sum(axis=0) for r in rows]).reshape(len(rows), len(model.languages) + 1)
        chars = sums[:, -1]
        entropy = -sums[:, :-1] / np.maximum(chars, 1)[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(rows)), best]
        # Neighbouring characters depend on each other; about one in four counts as evidence.
        evidence = np.minimum(chars, 400)[:, None] / 4
        odds = np.exp(-(entropy - lowest[:, None]) * evidence).sum(axis=1)
        none = chars == 0
        limit = np.inf if model.limits is None else model.limits[best]
        names = np.where(none, UNKNOWN, np.array(model.languages, object)[best])
        return {
            "language": pa.array(names, pa.string()), "confidence": pa.array(np.where(none, 0, 1 / odds)),
            "cross_entropy": pa.array(np.where(none, np.nan, lowest), from_pandas=True), "rejected": pa.array(none | (lowest > limit)),
        }

    return label


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1), ``cross_entropy`` per character and ``rejected``; the text is left out.

    A null text or one without a letter is ``und``, with confidence 0, and
    rejected, as is every text if the model knows no language.  Ties go to the
    first language by name.  Columns of ``docs`` with the new names are replaced.
    """
    types = {"language": "string", "confidence": "double", "cross_entropy": "double", "rejected": "boolean"}
    others = [c for c in docs.columns if c not in types and c != text]
    if not model.languages:
        nothing = {"language": F.lit(UNKNOWN), "confidence": F.lit(0.0), "cross_entropy": F.lit(None).cast("double"), "rejected": F.lit(True)}
        return docs.select(*others, *[value.alias(name) for name, value in nothing.items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labels(shared.value)
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            found = label(batch.column(len(others)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found.values()], names=[*others, *found])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others, text).mapInArrow(rows, ", ".join([*fields, *[f"{name} {kind}" for name, kind in types.items()]]))


def reads_like_a_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Whether ``identify`` would keep a text.  Only the decision comes back from Python, so whole rows can be filtered by it."""
    if not model.languages:
        return F.lit(False)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        label = _labels(shared.value)
        for texts in batches:
            parts = [label(texts.slice(at, SLICE))["rejected"] for at in range(0, len(texts), SLICE)]
            yield pc.invert(pa.concat_arrays(parts)) if parts else pa.array([], pa.bool_())

    return known(text)
