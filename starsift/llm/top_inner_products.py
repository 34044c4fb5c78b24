"""Exact top-k search by inner product with an impact-ordered index.

Vectors have integer components. The index is cut into parts of up to
``PART_ROWS`` vectors; in each, every dimension has a posting list (a segment) per
level of its quantised value.

For any c > 0, the inner product of q and v is

    (c * |v|^2 + |q|^2 / c) / 2  -  c / 2 * |v - q / c|^2

so a vector starts from the most it could score, and each dimension takes off
something that is never negative. A segment's *impact* is the least it takes off
for the query at hand. Segments are processed by descending impact, and after
each step there is a proven upper bound for every vector. Exact scores of the most
promising vectors give the score to reach. Processing stops when only a share of
the vectors can still reach it, or when all segments are done; those possible
members are then scored exactly. No vector is left out without proof.

Queries are taken in blocks, and each block meets every part of the index once.
Vectors that are null, or hold a null or non-finite component, take no part. A
shorter vector counts as ending in zeros. Components and scores beyond the range
of long are held at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 1 << 14
BLOCK_ROWS = 1 << 10
LEVELS = 32
#: Steps in which all segments would be processed.
STEPS = 32
#: Processing stops when at most this share of the vectors is left to score.
LEFT = 0.25
#: Room for rounding in the bounds, as a share of the terms they are made of.
ROUNDING = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad, F.lit(False))


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, held within the range of long."""
    scores = vectors @ query
    size = np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64))
    for i in np.flatnonzero(size >= 2.0**62):  # may not fit: without a fixed width
        whole = sum(a * b for a, b in zip(vectors[i].tolist(), query.tolist()))
        scores[i] = min(max(whole, -(2**63)), 2**63 - 1)
    return scores


class ImpactIndex:
    """Posting lists by dimension and quantised value of one part's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        lists, low, high, dims = [], [], [], []
        for d in range(self.vectors.shape[1]):
            column = self.vectors[:, d]
            for part in np.array_split(np.argsort(column, kind="stable"), LEVELS):
                if len(part):
                    lists.append(part)
                    low.append(column[part[0]])
                    high.append(column[part[-1]])
                    dims.append(d)
        self.lists, self.sizes = lists, np.array([len(part) for part in lists], np.int64)
        self.low, self.high = np.array(low, np.float64), np.array(high, np.float64)
        self.dims = np.array(dims, np.int64)

    def possible(self, query: np.ndarray, k: int) -> tuple[np.ndarray, float]:
        """The vectors that may be among the ``k`` best, and the share of segments processed."""
        n, wanted = len(self.ids), query.astype(np.float64)
        length = float(wanted @ wanted)
        everyone = np.arange(n)
        if n <= 8 * k or not length or not self.norms.any():
            return everyone, 0.0
        c = np.sqrt(length / self.norms.mean())
        aim = wanted[self.dims] / c
        impact = c / 2 * (np.clip(aim, self.low, self.high) - aim) ** 2
        order = np.argsort(-impact, kind="stable")
        most = (c * self.norms + length / c) / 2
        bound, reached = most * (1 + ROUNDING), -np.inf
        steps = np.array_split(order, STEPS)
        for done, step in enumerate(steps, 1):
            met = np.concatenate([self.lists[s] for s in step]) if len(step) else everyone[:0]
            bound -= np.bincount(met, np.repeat(impact[step], self.sizes[step]), n)
            promising = np.argpartition(-bound, 4 * k)[: 4 * k]
            # one more than k, as the query itself may be among them
            reached = max(reached, float(np.partition(exact_scores(self.vectors[promising], query), -k - 1)[-k - 1]))
            left = np.flatnonzero(np.maximum(bound, -(2.0**63)) >= reached)
            if len(left) <= LEFT * n:
                break
        return left, done / len(steps)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to smaller ids."""
        left, _ = self.possible(query, k)
        left = left[self.ids[left] != query_id]
        scores = exact_scores(self.vectors[left], query)
        top = np.lexsort((self.ids[left], ~scores))[:k]  # ~ reverses the order of all longs
        return self.ids[left][top], scores[top]


def _packed(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Rows (vec_id, v) packed to one row of bytes for each value of ``group``."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        return pa.table({name: table.column(name)[:1], "ids": [ids.tobytes()], "vectors": [flat.tobytes()]})

    return rows.withColumn(name, group).groupBy(name).applyInArrow(pack, f"{name} long, ids binary, vectors binary")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best vectors other than its own.

    Both tables have ``vec_id`` (long, not null) and ``v``, an array of integers;
    rank starts at 1 and ties go to the smaller id.
    """
    (n, longest), (n_queries, longest_query) = (t.agg(F.count("*"), F.max(F.size("v"))).first() for t in (vectors, queries))
    width = max(longest or 0, longest_query or 0)
    filled = F.concat(F.col("v").cast("array<long>"), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    vectors, queries = (t.select("vec_id", filled.alias("v")) for t in (vectors, queries))
    parts, blocks = max(1, -(-n // PART_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    index = _packed(vectors, F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)), "part")
    asked = _packed(queries, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "block")
    # every block of queries goes to every part of the index
    met = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))).join(
        index.withColumnsRenamed({"ids": "part_ids", "vectors": "part_vectors"}), "part"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, None
        for batch in batches:
            for part, ids, flat, part_ids, part_flat in zip(*(c.to_pylist() for c in batch.columns)):
                ids, own = np.frombuffer(ids, np.int64), np.frombuffer(part_ids, np.int64)
                if part != held:
                    held, known = part, ImpactIndex(own, np.frombuffer(part_flat, np.int64).reshape(len(own), width))
                found = [known.search(i, q, k) for i, q in zip(ids.tolist(), np.frombuffer(flat, np.int64).reshape(len(ids), width))]
                sizes = [len(f[0]) for f in found]
                columns = [np.repeat(ids, sizes), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    spread = met.select("part", "ids", "vectors", "part_ids", "part_vectors").repartition(parts * blocks, "part", "ids")
    found = spread.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
