"""Exact top-k search by inner product over a bit-sliced index.

A block of rows is stored as bitmaps: one for each bit of each vector component. A
query's scores for all rows of the block are then sums of shifted bitmaps, computed with
bitwise adders, and come out as bitmaps themselves. The best rows are read off from the
most significant bitmap downward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024
BLOCK_ROWS = 1 << 16
QUERY_BLOCK = 4096  # queries sent to the executors at a time
FOUND = "query_id long, vec_id long, score long"


class BitSlices:
    """Bitmaps of whole-number vectors; ``rows`` has a vector per row."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.low = int(rows.min(initial=0))
        self.width = max(1, int(rows.max(initial=0) - self.low).bit_length())
        shifted = (self.rows - self.low).T
        self.slices = np.stack([self._pack((shifted >> b) & 1) for b in range(self.width)], axis=1)
        self.filled = self._pack(np.ones((1, len(ids)), np.int64))[0]

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        bits = np.pad(bits.astype(np.uint8), ((0, 0), (0, -bits.shape[1] % 64)))
        return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)

    def _places(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the scores, least significant first, all raised by one constant so that none is negative."""
        turned = self.slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]  # -u is (~u) plus a constant
        size = np.abs(query)
        factors = [np.flatnonzero(size >> a & 1) for a in range(int(size.max(initial=0)).bit_length())]
        out, carried, place = [], [], 0
        while carried or place < len(factors) + self.width - 1:
            own = [turned[dims, place - a] for a, dims in enumerate(factors) if 0 <= place - a < self.width and len(dims)]
            column = np.concatenate([np.zeros((0, len(self.filled)), np.uint64), *own, *carried])
            carried = []
            while len(column) > 1:
                third = len(column) // 3
                if third:
                    a, b, c = column[:third], column[third: 2 * third], column[2 * third: 3 * third]
                    odd = a ^ b
                    carried.append(a & b | odd & c)
                    column = np.concatenate((odd ^ c, column[3 * third:]))
                else:
                    carried.append(column[:1] & column[1:])
                    column = column[:1] ^ column[1:]
            out.append(column[0] if len(column) else np.zeros_like(self.filled))
            place += 1
        return out

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows whose id isn't ``own``; smaller ids win ties."""
        sure, tied = np.zeros_like(self.filled), self.filled.copy()
        a, b = np.searchsorted(self.ids, [own, own + 1])
        for i in range(a, b):
            tied[i // 64] &= ~(np.uint64(1) << np.uint64(i % 64))
        for bitmap in reversed(self.scores(query)):
            high = tied & bitmap
            if int(np.bitwise_count(sure | high).sum()) <= k:
                sure, tied = sure | high, tied & ~bitmap
            else:
                tied = high
        chosen = self._places(sure)
        chosen = np.concatenate((chosen, self._places(tied)[: k - len(chosen)]))  # rows lie in order of id
        return self.ids[chosen], self.rows[chosen] @ query


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch.column("vector")
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    return batch.column("id").to_numpy(), values.reshape(len(vectors), -1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every query row, the ``k`` rows with the highest inner product: ``query_id, rank, vec_id, score``.

    Components count as ``floor(1024 * x)``. Ties go to the smaller id. Rows that share the
    query's id count as the query itself. Rows with a NULL id, a NULL or empty vector, or a
    component that is NULL or not finite take no part; all others must have one length.
    Queries go out in blocks of 4,096, each read against all rows.
    """
    x = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), x.cast("array<double>").alias("vector"))
    asked = vectors.where(usable & is_query).select(F.col(id_column).cast("long").alias("id"), x.cast("array<double>").alias("vector")).distinct()
    blocks = 1 + asked.count() // QUERY_BLOCK

    def finder(ids: np.ndarray, queries: np.ndarray):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def search(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
                index = BitSlices(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                found = [index.top(query, own, k) for own, query in zip(ids, queries)]
                return pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])),
                    pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

            held, size = [], 0
            for batch in batches:
                if len(batch) and len(ids):
                    held.append(_vectors(batch))
                    size += len(batch)
                if size >= BLOCK_ROWS:
                    yield search(held)
                    held, size = [], 0
            if held:
                yield search(held)

        return find

    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, queries = (np.zeros(0, np.int64), np.zeros((0, 0), np.int64)) if not len(own) else _vectors(own.to_batches()[0])
        part = rows.mapInArrow(finder(ids, queries), FOUND)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
