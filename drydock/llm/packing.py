"""Token sequences of fixed length, filled to a target mixture of sources.

The documents of each source form one queue over the whole corpus, and the
queues are served by deficit round-robin: in every round a source earns its
share of a window's tokens and sends whole documents while its balance covers
them, and what is left over counts in the next round.  Since a balance is what
a source has earned less what it has sent, running totals of each source's
tokens tell the round of every document, wherever it was encoded; no balance
starts anew between partitions.  Rounds follow each other without gaps and are
cut into sequences, so at most the last sequence of all is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from drydock.llm.tables import settle
from drydock.operators.ordering import carry_over

SEPARATOR = "\x01"
ODD_BLANKS = re.compile("[\x1c-\x1f\x01]")  # blank to str.split only, or the separator itself
ODD_LETTERS = re.compile("[^\x00-\xff]")  # in lower case, some of these depend on their neighbours
# Punctuation that ends a word; not after the letter whose lower case ends in an accent of its own.
ENDING = re.compile(r"""[.,;:!?)"'%&$#*](?<=[^\W_\u0130].)[.,;:!?)"'%&$#*]*(?!\S)""")
CACHED_CHUNKS = 800_000
BLOCK_TOKENS = 1 << 20
PIECE = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class ChunkEncoder:
    """Encodes texts word by word, each word once.

    Right for tokenizers that drop white space and join neither text across
    it nor a word with the punctuation after it.  Ids are kept as
    little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        if len(self.separator) != 1:
            raise ValueError("the tokenizer has no single token for the separator")
        self.ignores_case = all(self._whole(c) == self._whole(c.lower()) for c in map(chr, range(256)))
        self._forget()

    def _forget(self) -> None:
        self.slots, self.ids = defaultdict(count().__next__), []  # a chunk's place in the list of encoded chunks

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _chunks(self, text: str) -> list[str]:
        """Words and the punctuation after them."""
        if self.ignores_case and not ODD_LETTERS.search(text):
            text = text.lower()
        return ENDING.sub(r" \g<0>", text).split()

    def _learn(self, new: list[str], group: int = 256) -> None:
        between = f" {SEPARATOR} "
        joined = [between.join(new[i : i + group]) for i in range(0, len(new), group)]
        for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.separator[0])).tolist()
            raw = ids.tobytes()
            self.ids.extend([raw[start:end] for start, end in zip([0, *[e + 4 for e in ends]], [*ends, len(raw)])])
        if len(self.ids) != len(self.slots):
            raise ValueError("the tokenizer joins text across white space")

    def encode(self, texts: list[str], group: int = 256) -> Iterator[bytes]:
        for i in range(0, len(texts), group):
            yield from self._encode(texts[i : i + group])

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.slots) > CACHED_CHUNKS:
            self._forget()
        slots, places = self.slots, []
        for text in texts:
            places.append(None if ODD_BLANKS.search(text) else list(map(slots.__getitem__, self._chunks(text))))
        self._learn(list(islice(reversed(slots), len(slots) - len(self.ids)))[::-1])
        ids = self.ids.__getitem__
        return [self._whole(t) if own is None else b"".join(map(ids, own)) for t, own in zip(texts, places)]


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that later tasks find its pieces known."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return ChunkEncoder(path)


def encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ``ids`` of every document, with its place in its source's queue.

    ``docs`` has ``key``, ``source`` and ``text``.  A queue runs through the
    partitions (``part``) in order; ``earlier`` counts the tokens that the
    source has before the document in the same partition.  Ids take two bytes
    each if all of the tokenizer's fit.
    """

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = chunk_encoder(tokenizer), TaskContext.get().partitionId()
        width = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        end, sent = np.array([end_id], "<u4").tobytes(), defaultdict(int)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                earlier, tokens, packed = [], [], []
                texts = [t or "" for t in batch.column(2).to_pylist()]
                for source, raw in zip(batch.column(1).to_pylist(), encoder.encode(texts)):
                    ids = np.frombuffer(raw + end, "<u4")
                    earlier.append(sent[source])
                    tokens.append(len(ids))
                    packed.append(ids.astype(width).tobytes())
                    sent[source] += len(ids)
                columns = [batch.column(0), batch.column(1), pa.array([part] * len(batch), pa.int32()),
                           pa.array(earlier, pa.int64()), pa.array(tokens, pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "source", "part", "earlier", "tokens", "ids"])

    out = f"key {docs.schema['key'].dataType.simpleString()}, source string, part int, earlier long, tokens long, ids binary"
    return docs.select("key", "source", "text").mapInArrow(encode_part, out)


def round_robin(queued: DataFrame, shares: DataFrame, window: int) -> DataFrame:
    """Add the ``round`` of deficit round-robin in which each document is sent, and its place in the queue, ``before``.

    ``queued`` has ``source``, ``part``, ``earlier`` and ``tokens`` as
    :func:`encode` gives them.  A source earns ``share`` x ``window`` tokens
    each round and sends a document once its balance covers it.  Sources
    without a share get the average one.  A source starts with some part of
    its average document as balance, a different one for each source, so that
    many scarce sources do not all wait for the same round.
    """
    sums = queued.groupBy("source", "part").agg(F.sum("tokens").alias("sent"), F.count("*").alias("docs"))
    source = Window.partitionBy("source")
    earlier_parts = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    usual = sums.agg((1 / F.greatest(F.count_distinct("source"), F.lit(1))).alias("usual"))
    chance = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    queues = settle(sums.join(shares, "source", "left").crossJoin(F.broadcast(usual)).select(
        "source", "part",
        F.coalesce(F.sum("sent").over(earlier_parts), F.lit(0)).alias("carried"),
        (F.greatest(F.coalesce("share", "usual"), F.lit(1e-9)) * window).alias("earns"),
        (chance * F.sum("sent").over(source) / F.sum("docs").over(source)).alias("balance"),
    ))
    before = F.col("carried") + F.col("earlier")
    due = F.ceil((before + F.col("tokens") - F.col("balance")) / F.col("earns"))
    return queued.join(queues, ["source", "part"]).withColumns({"before": before, "round": F.greatest(due, F.lit(1))}).drop(
        "carried", "earns", "balance"
    )


def in_one_line(sent: DataFrame, rounds: int, partitions: int) -> DataFrame:
    """Add each document's ``position``: the tokens sent before it, by round, source and place in the queue.

    Blocks of ``rounds`` rounds are totalled first; running totals inside a
    block then start from those of the blocks before it.
    """
    blocks = sent.withColumn("block", F.floor((F.col("round") - 1) / rounds))
    totals = settle(blocks.groupBy("block").agg(F.sum("tokens").alias("tokens")))
    starts = settle(carry_over(totals, "block", "tokens", "sum", "start"))
    inside = Window.partitionBy("block").orderBy("round", "source", "before").rowsBetween(Window.unboundedPreceding, 0)
    placed = blocks.join(starts, "block").repartition(partitions, "block")
    upto = F.sum("tokens").over(inside)
    return placed.withColumn("position", F.coalesce("start", F.lit(0)) + upto - F.col("tokens"))


def cut(position: int, ids: np.ndarray, length: int) -> Iterator[tuple]:
    """The pieces of a document whose first token has ``position``, within sequences of ``length`` tokens."""
    start = 0
    while start < len(ids):
        sequence, offset = divmod(position + start, length)
        piece = ids[start : start + length - offset]
        raw = piece.tobytes()
        yield start, len(piece), zlib.crc32(raw), len(ids), sequence, offset, raw
        start += len(piece)


def source_shares(docs: DataFrame, text: str, source: str) -> DataFrame:
    """Each ``source`` and its ``share`` of the text.

    The result is a settled table, so that Spark knows its size and sends it
    to the documents as long as it is small.
    """
    sizes = settle(docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size")
    ))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    return sizes.select("source", (F.col("size") / F.lit(float(total))).alias("share"))


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shares: dict[str, float] | None = None,
    length: int = 4096,
    window_sequences: int = 16,
    partition_bytes: int = 32 << 20,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``length`` tokens.

    One row per piece of a document: where it ``start``s there, its ``length``
    and checksum, the document's tokens, and its ``sequence_id`` and
    ``offset``; with ``with_ids`` also the ids, as little-endian 32-bit numbers.
    ``shares`` is the target mixture; by default that of the corpus.  Documents
    are encoded once and kept in the shared checkpoint folder; about
    ``partition_bytes`` of 32-bit ids are then laid out by one task.  A null text
    is empty and gives only the end id; a null source is a source of its own.
    Repeated keys are separate documents.
    """
    encoded = settle(encode(docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text")
    ), tokenizer, end_id))
    if shares is None:
        mixture = source_shares(encoded, "ids", "source")
    else:
        mixture = docs.sparkSession.createDataFrame(list(shares.items()), "source string, share double")
    tokens = encoded.agg(F.sum("tokens")).first()[0] or 0
    window = length * window_sequences
    sent = round_robin(encoded, mixture, window)
    placed = in_one_line(sent, max(1, BLOCK_TOKENS // window), 4 * tokens // partition_bytes + 1)
    key_type = to_arrow_type(docs.schema[key].dataType)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                keys, positions, tokens, packed = (c.to_pylist() for c in whole.slice(at, 1000).columns)
                pieces = []
                for k, position, n, raw in zip(keys, positions, tokens, packed):
                    ids = np.frombuffer(raw, f"<u{len(raw) // n}").astype("<u4", copy=False)
                    pieces.extend((k, *piece) for piece in cut(position, ids, length))
                yield _batch(pieces, key_type, with_ids)

    out = f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECE}" + ", ids binary" * with_ids
    return placed.select("key", "position", "tokens", "ids").mapInArrow(fill, out)


def _batch(pieces: list[tuple], key_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*pieces))
    kinds = [key_type] + [pa.int64()] * 6 + [pa.binary()] * with_ids
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds)], names=[f"c{i}" for i in range(len(kinds))]
    )
