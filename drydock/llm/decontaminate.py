"""Benchmark passages in documents, found with the q-gram lemma.

A passage with at most k edits keeps at least ``m + 1 - q - k * q`` of an
item's q-grams, all near one diagonal.  Shared q-grams are counted in
overlapping diagonal bands, and only bands that reach this number are
aligned.  Case, punctuation and white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
FILTER_BITS = 20
#: Bytes that count: digits, small letters, and all of any letter outside ASCII.
COUNTS = np.zeros(256, bool)
COUNTS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position."""
    n = max(len(data) - Q + 1, 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8 : n + Q - 8] * np.uint64(0xC2B2AE3D27D4EB4F))


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams ^ (grams >> np.uint64(31))) * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - FILTER_BITS)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counting bytes of all texts, where each text begins there, and their places in the lowered texts."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    raw = pc.cast(lowered, pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    places = np.flatnonzero(COUNTS[data])
    return data[places], np.searchsorted(places, offsets - offsets[0]), places


def banded_distance(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits between the item and any stretch of the region, and where it ends; ``most + 1`` if more.

    The stretch may begin anywhere in the first ``2 * most + 1`` bytes, the band's width.
    """
    width = 3 * most + 1
    # Room on both sides: a stretch that lacks bytes of the item drifts to the left in the band.
    padded = np.full(most + max(len(region), len(item) + width + 1), -1, np.int16)
    padded[most : most + len(region)] = region
    steps = np.arange(width + 1)
    row = np.zeros(width + 1, np.int64)  # row[j]: edits so far with the region read up to i + j
    for i, byte in enumerate(item.tolist()):
        meet = row + (padded[i : i + width + 1] != byte)
        skip = np.append(row[1:], most + 1) + 1  # a byte of the item that the region lacks
        best = np.minimum(meet, skip)
        row = np.minimum.accumulate(best - steps) + steps  # bytes that only the region has
        if row.min() > most:
            return most + 1, 0
    end = int(row.argmin())
    return int(row[end]), min(len(item) + end - most, len(region))


class PassageIndex:
    """Q-grams of benchmark items, with the edits that each item allows."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.ids = [i for i, _ in items]
        data, starts, _ = _bytes(pa.array([t for _, t in items], pa.string()))
        self.items = [data[a:b] for a, b in zip(starts, starts[1:])]
        sizes = np.array([len(x) for x in self.items])
        # The lemma needs a positive number of shared grams; short items allow fewer edits.
        self.edits = np.clip(np.minimum(sizes * edit_share, (sizes - Q) / Q - 0.01), 0, None).astype(np.int64)
        self.least = np.maximum(sizes + 1 - Q - self.edits * Q, 1)
        grams = [_grams(x) for x in self.items]
        joined = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.grams = joined[order]
        self.owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[_slots(self.grams)] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text's index, item's index, edits, first byte, end byte) of every passage."""
        data, starts, places = _bytes(texts)
        grams = _grams(data)
        hits = np.flatnonzero(self.filter[_slots(grams)])
        first, last = (np.searchsorted(self.grams, grams[hits], side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(hits, n)
        entry = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else first
        item, diagonal = self.owner[entry], at - self.place[entry]
        width = np.maximum(self.edits[item], 1) * 2
        # Bands overlap by half, so that a passage's diagonals lie within one of them.
        keys = []
        for half in (0, 1):
            band = (diagonal + half * width // 2) // width
            keys.append(np.column_stack([item, np.full(len(item), half), band]))
        bands, count = np.unique(np.concatenate(keys), axis=0, return_counts=True) if len(item) else (np.zeros((0, 3), np.int64), np.zeros(0, np.int64))
        seen = set()
        for (i, half, band), shared in zip(bands.tolist(), count.tolist()):
            if shared < self.least[i]:
                continue
            most, size = int(self.edits[i]), len(self.items[i])
            wide = max(most, 1) * 2
            begin = band * wide - half * wide // 2 - most
            text = int(np.searchsorted(starts, min(max(begin + size // 2, 0), len(data) - 1), "right")) - 1
            begin = max(begin, int(starts[text]))
            region = data[begin : min(begin + size + 4 * most + 2, int(starts[text + 1]))]
            edits, end = banded_distance(self.items[i], region, max(2 * most, 1))
            if edits <= most and (text, i, (begin + end) // max(size, 1)) not in seen:
                seen.add((text, i, (begin + end) // max(size, 1)))
                yield text, i, edits, begin, begin + end


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    edit_share: float = 0.04, group_bytes: int = 8 << 20, least_letters: int = 40,
) -> DataFrame:
    """Documents that hold a benchmark item with at most ``edit_share`` of its letters edited.

    One row per document and item: ``key``, ``item``, ``edits`` and ``times``.
    Items with fewer than ``least_letters`` bytes of letters and digits are too
    short to tell and are ignored, as are null texts.  The items are taken in
    groups of about ``group_bytes``; each group makes one pass over the
    documents.
    """
    letters = F.octet_length(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]", ""))
    usable = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter(letters >= least_letters)
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(max(1, -(-size // group_bytes)))
    kind = benchmark.schema[item].dataType.simpleString()
    rows, found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")), None
    for group in range(groups):
        some = usable.filter(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex([(r.item, r.text) for r in some], edit_share))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.slice(at, 1000)
                    hits = list(index.find(part.column(1)))
                    keys = part.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                    items = pa.array([index.ids[h[1]] for h in hits], item_type)
                    yield pa.RecordBatch.from_arrays([keys, items, pa.array([h[2] for h in hits], pa.int32())], names=["key", "item", "edits"])

        from pyspark.sql.pandas.types import to_arrow_type

        item_type = to_arrow_type(benchmark.schema[item].dataType)
        hits = rows.mapInArrow(search, f"key {docs.schema[key].dataType.simpleString()}, item {kind}, edits int")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.min("edits").alias("edits"), F.count("*").alias("times"))
