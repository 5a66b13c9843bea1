"""Exact top-k inner products over integer vectors.

Vectors are packed into blocks of descending length and each block of
queries meets each block of vectors.  An orthogonal rotation from the
vectors' singular value decomposition gathers most of a product in its first
terms, and the Cauchy-Schwarz inequality bounds the rest, so a vector is
multiplied in full only if it can still reach a query's k best.  The longest
vectors are met first and set the bar for all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drydock.llm.tables import settle

LEADING = 16  # rotated components that are multiplied before the bound is tested
STEP = 1024
BLOCK = "block int, ids binary, vectors binary"
SLACK = 1e-6


def quantize(vectors: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """Integer vectors ``floor(scale * x)`` with their squared ``length2``; incomplete vectors are left out."""
    x = F.col(vector).cast("array<double>")
    good = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.filter(good & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("v")
    )
    return whole.withColumn("length2", F.aggregate("v", F.lit(0.0), lambda s, v: s + v.cast("double") * v))


def _second_moments(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sum of the vectors' outer products, added up in the tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            m = _matrix(batch.column(0).to_pylist(), dim)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["m"])

    parts = vectors.select("v").mapInArrow(add, "m binary").toLocalIterator()
    return sum((np.frombuffer(r.m).reshape(dim, dim) for r in parts), np.zeros((dim, dim)))


def _matrix(rows: list[list[int]], dim: int) -> np.ndarray:
    m = np.zeros((len(rows), dim))
    for i, row in enumerate(rows):
        m[i, : len(row)] = row
    return m


def _blocks(numbered: DataFrame, dim: int) -> DataFrame:
    """One row per block: the ids and vectors of its rows, longest vector first."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length2", "descending"), ("id", "ascending")])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                         "ids": [table["id"].to_numpy().astype(np.int64).tobytes()],
                         "vectors": [_matrix(table["v"].to_pylist(), dim).tobytes()]})

    return numbered.groupBy("block").applyInArrow(pack, BLOCK)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int, bar: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of the vectors for each query, unless below its ``bar``: rows of query, vector and score.

    ``vectors`` are sorted by descending length.  ``bar`` holds scores that k
    vectors are known to reach; a query never meets itself.
    """
    bar = bar.copy()
    rq, rv = queries @ rotation, vectors @ rotation
    rest_q, rest_v = (np.sqrt(np.maximum((m[:, LEADING:] ** 2).sum(axis=1), 0)) for m in (rq, rv))
    long_q, long_v = np.sqrt((queries**2).sum(axis=1)), np.sqrt((vectors**2).sum(axis=1))
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for at in range(0, len(ids), STEP):
        active = np.flatnonzero(long_q * long_v[at] * (1 + SLACK) + SLACK >= bar)
        if not len(active):
            break  # every further vector is shorter
        part = slice(at, at + STEP)
        most = rq[active, :LEADING] @ rv[part, :LEADING].T + np.outer(rest_q[active], rest_v[part])
        q, v = np.nonzero(most + SLACK * (1 + np.abs(most)) >= bar[active, None])
        q, v = active[q], v + at
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        if len(q) > 0.1 * len(active) * min(STEP, len(ids) - at):
            score = (queries @ vectors[part].T)[q, v - at]
        else:
            score = np.einsum("ij,ij->i", queries[q], vectors[v])
        q, v, score = (np.concatenate(pair) for pair in zip(found, (q, v, score)))
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == k - 1
        bar[q[last]] = np.maximum(bar[q[last]], score[last])
        kept = rank < k
        found = (q[kept], v[kept], score[kept])
    q, v, score = found
    return query_ids[q], ids[v], np.rint(score).astype(np.int64)


def top_k_products(
    vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    scale: int = 1024, block_rows: int = 4096, query_rows: int = 512,
) -> DataFrame:
    """Each query's k highest inner products with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``key`` (here named ``id``).  Ties go to the
    smaller id.  Vectors that are null or hold null or infinite components take
    no part; shorter vectors count as filled up with zeros.  Exact while
    products stay below 2**53.
    """
    whole = settle(quantize(vectors, key, vector, scale))
    size = whole.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("dim")).first()
    dim = max(size.dim or 1, 1)
    _, rotation = np.linalg.eigh(_second_moments(whole, dim))
    rotation = np.ascontiguousarray(rotation[:, ::-1])

    # Ranges of length: quantiles of a bounded summary, so that block 0 has the longest vectors.
    parts = -(-size.n // block_rows)
    cuts = whole.agg(F.percentile_approx("length2", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    range_of = F.size(F.filter(F.lit([float(c) for c in cuts] or [0.0]), lambda c: c >= F.col("length2"))) if parts > 1 else F.lit(0)
    # Vectors of equal length could fill one range; the salt keeps its blocks small.
    ranges = whole.withColumn("range", range_of)
    counts = {r.range: r["count"] for r in ranges.groupBy("range").count().collect()}
    split = F.create_map(*[F.lit(x) for r, n in counts.items() for x in (r, -(-n // (2 * block_rows)))]) if counts else None
    salt = F.pmod(F.xxhash64("id"), F.element_at(split, F.col("range"))) if counts else F.lit(0)
    blocks = settle(_blocks(ranges.withColumn("block", (F.col("range") * 1000 + salt).cast("int")), dim))
    queries = whole.filter(is_query(F.col("id")))
    groups = max(1, -(-queries.count() // query_rows))
    asked = _blocks(queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")), dim)
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def unpack(row: dict) -> tuple:
        ids = [np.frombuffer(row[n], np.int64) for n in ("query_ids", "ids")]
        return ids[0], np.frombuffer(row["queries"]).reshape(-1, dim), ids[1], np.frombuffer(row["vectors"]).reshape(-1, dim)

    def set_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, q, ids, v = unpack(row)
                bar = np.full(len(query_ids), -np.inf)
                for query, n, least in _lowest(*best_in_block(query_ids, q, ids, v, rotation, k, bar)):
                    if n == k:
                        bar[np.flatnonzero(query_ids == query)] = least
                yield pa.RecordBatch.from_pylist([{"query_ids": row["query_ids"], "queries": row["queries"], "bars": bar.tobytes()}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = best_in_block(*unpack(row), rotation, k, np.frombuffer(row["bars"]))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    longest = blocks.orderBy("block").limit(1)
    barred = settle(asked.crossJoin(longest).mapInArrow(set_bars, "query_ids binary, queries binary, bars binary"))
    pairs = barred.crossJoin(blocks.drop("block")).repartition(F.xxhash64("query_ids", "ids"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _lowest(query: np.ndarray, _: np.ndarray, score: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """For each query with results: how many, and the lowest score."""
    names, at, n = np.unique(query, return_inverse=True, return_counts=True)
    least = np.full(len(names), np.inf)
    np.minimum.at(least, at, score)
    return zip(names.tolist(), n.tolist(), least.tolist())
