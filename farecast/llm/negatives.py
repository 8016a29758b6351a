"""Mine hard negatives by inner product, with rotated one-bit codes as a filter.

Vectors are turned by one random rotation and stored as the signs of their components, one
bit each, with the length of the vector and its alignment with the code. For an anchor,
counted bits estimate a row's score. What the code leaves out of the vector is orthogonal to
it, so the Cauchy-Schwarz inequality gives an interval that holds the true score for certain.
Only rows whose interval can matter are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farecast.session import broadcast_if_bounded, materialize

SCALE = 256
LARGEST = 1 << 16  # components beyond this have scores that don't fit 64 bits
BLOCK_ROWS = 4096
ANCHORS_AT_ONCE = 256
PLANES = 6  # bits to which an anchor's components are rounded for counting
BLOCK = "dims int, ids array<long>, labels array<long>, vectors binary, codes binary, lengths array<double>, aligned array<double>"


@lru_cache(maxsize=4)
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def pack(rows: DataFrame) -> DataFrame:
    """Blocks of coded vectors from a table of ``id``, ``label`` and whole-number ``vector``; a block has one length."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dims))
                for start in range(0, len(own), BLOCK_ROWS):
                    part = own.slice(start, BLOCK_ROWS)
                    vectors = part.column("vector").flatten().to_numpy().reshape(len(part), dims)
                    turned = vectors @ _rotation(int(dims)).T
                    yield pa.RecordBatch.from_arrays([
                        pa.array([dims], pa.int32()), *(pa.ListArray.from_arrays([0, len(part)], part.column(c)) for c in ("id", "label")),
                        pa.array([vectors.tobytes()]), pa.array([_packed((turned >= 0).astype(np.uint8)).tobytes()]),
                        pa.array([np.linalg.norm(vectors, axis=1)]), pa.array([np.abs(turned).sum(axis=1) / np.sqrt(dims)])],
                        ["dims", "ids", "labels", "vectors", "codes", "lengths", "aligned"])

    return rows.select("id", "label", "vector").mapInArrow(build, BLOCK)


class Block:
    """Coded vectors of one length."""

    def __init__(self, row: dict):
        n, dims = len(row["ids"]), row["dims"]
        self.ids, self.labels = np.array(row["ids"]), np.array(row["labels"])
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(n, dims)
        self.codes = np.frombuffer(row["codes"], np.uint64).reshape(n, -1)
        self.bits = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.lengths, self.aligned = np.array(row["lengths"]), np.array(row["aligned"])
        self.rest = np.sqrt(np.maximum(self.lengths**2 - self.aligned**2, 0))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, numbers between which its inner product with the anchor lies."""
        turned, dims = _rotation(len(anchor)) @ anchor, len(anchor)
        low, step = turned.min(), max(np.ptp(turned) / (2**PLANES - 1), 1e-9)
        rounded = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((rounded >> np.arange(PLANES)[:, None] & 1).astype(np.uint8))
        weighted = np.zeros(len(self.ids), np.int64)
        for place, plane in enumerate(planes):
            weighted += np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << place
        near = low + step * rounded
        along = (2 * (low * self.bits + step * weighted) - near.sum()) / np.sqrt(dims)
        off = np.linalg.norm(turned - near)  # most that rounding the anchor can shift ``along``
        across = np.sqrt(np.maximum(anchor @ anchor - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        # The last term covers floating-point error.
        slack = self.aligned * off + across * self.rest + 1e-9 * (1 + np.linalg.norm(anchor) * self.lengths)
        return self.aligned * along - slack, self.aligned * along + slack

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ anchor

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` highest scores, ties by smaller id."""
        return np.lexsort((self.ids[rows], -scores))[:k]


def _meet(blocks: DataFrame, asked: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(block, anchor)`` for every anchor and every block of its length."""
    slots = 1 + asked.count() // ANCHORS_AT_ONCE
    groups = asked.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("anchor_id"), F.lit(slots)).cast("int").alias("slot")).agg(
        F.collect_list(F.struct(*asked.columns)).alias("anchors"))
    pairs = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).join(broadcast_if_bounded(groups), ["dims", "slot"])
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block, found = Block(row), []
                for anchor in row["anchors"]:
                    found.extend(search(block, anchor | {"vector": np.array(anchor["vector"])}))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names)

    return pairs.mapInArrow(run, schema)


def _top(rows: DataFrame, keys: list[str], k: int, by: str, then: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(by), then))).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """Rows of other labels that score well beside an anchor, but clearly less than a row of its own label.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A
    score is the inner product of components taken as ``floor(256 * x)``; higher ones come
    first, ties by smaller id. An anchor's positives are its first rows of the same label. For
    each, the first rows of other labels follow whose score lies within ``percent`` of the
    positive's, both ends included.

    Rows take no part with a NULL id or label, a NULL or empty vector, or a component that is
    NULL, not finite or beyond 65,536. Vectors of different lengths never meet. Rows that share
    an id are separate candidates, none for each other; as an anchor the smallest by label and
    vector stands for them. Positives equal in id and score are named once. Labels are whole
    numbers. Other columns have no effect.
    """
    spark, x = vectors.sparkSession, F.col(vector_column)
    usable = (F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(x) > 0)
              & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                                        whole.alias("vector"), is_anchor.alias("asks"))
    blocks = materialize(pack(rows), spark, "coded_vectors")
    anchors = materialize(rows.where("asks").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("own"))
                          .select("anchor_id", "own.*"), spark, "anchors")

    def same(block: Block, anchor: dict) -> Iterator[tuple]:
        rows = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["anchor_id"]))
        low, high = (b[rows] for b in block.intervals(anchor["vector"]))
        if len(rows) > positives:
            rows = rows[high >= np.partition(low, -positives)[-positives]]
        scores = block.score(rows, anchor["vector"])
        best = block.best(rows, scores, positives)
        yield np.full(len(best), anchor["anchor_id"]), block.ids[rows[best]], scores[best]

    found = _top(_meet(blocks, anchors, same, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], positives, "positive_score", "positive_id")
    found = materialize(found.drop("rank").distinct(), spark, "positives")
    least, most = percent
    wanted = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))

    def others(block: Block, anchor: dict) -> Iterator[tuple]:
        low, high = block.intervals(anchor["vector"])
        maybe = np.zeros(len(low), bool)
        for score in anchor["scores"]:
            maybe |= (100 * high >= least * score) & (100 * low <= most * score)
        rows = np.flatnonzero(maybe & (block.labels != anchor["label"]) & (block.ids != anchor["anchor_id"]))
        scores = block.score(rows, anchor["vector"])
        for score in anchor["scores"]:
            fit = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
            fit = fit[block.best(rows[fit], scores[fit], negatives)]
            yield np.full(len(fit), anchor["anchor_id"]), np.full(len(fit), score), block.ids[rows[fit]], scores[fit]

    mined = _top(_meet(blocks, anchors.join(wanted, "anchor_id"), others, "anchor_id long, positive_score long, negative_id long, negative_score long"),
                 ["anchor_id", "positive_score"], negatives, "negative_score", "negative_id")
    return found.join(mined, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
