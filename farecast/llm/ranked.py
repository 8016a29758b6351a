"""Ranked lexical search with bit-sliced Bloom signatures.

Every document gets a Bloom signature of its terms and of how often they occur. Blocks of
documents of like length store their signatures bit by bit: one bitmap over the block's rows
for each signature bit. Combining a term's bitmaps gives every row that may hold the term,
never too few. Summed with the terms' weights they bound each row's score from above. Twenty
promising rows per query are scored exactly; then all rows are whose bound reaches the score
of the last of them. No other row can rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farecast.llm.words import LETTERS, chunks, mix, word_hashes
from farecast.session import broadcast_if_bounded, materialize

LEVELS = np.array([1, 2, 3, 5, 9])  # a signature holds a term once for each of these counts that it reaches
PROBES = 4  # signature bits per entry
BITS_PER_ENTRY = 10
BLOCK_ROWS = 1024
BLOCK_BITS = 1 << 23
HELD_ENTRIES = 1 << 22  # signature entries that a task gathers before it cuts blocks
QUERIES_AT_ONCE = 1000
OWNER_BITS = np.uint64(21)
BLOCK = "ids array<long>, shortest long, width int, slices binary"


def _entries(hashes: np.ndarray) -> np.ndarray:
    """Signature entries of terms: a row per term, a column per level. They use 43 bits of a term's hash."""
    return mix((hashes >> OWNER_BITS)[:, None] * np.uint64(8) + np.arange(len(LEVELS), dtype=np.uint64))


def _places(entries: np.ndarray, width: int) -> np.ndarray:
    """The ``PROBES`` signature bits of each entry."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    return ((entries[..., None] + np.arange(PROBES, dtype=np.uint64) * step[..., None]) % np.uint64(width)).astype(np.int64)


def _signed(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number of terms and its signature entries."""
    hashes, bounds = word_hashes(texts, LETTERS)
    lengths = np.diff(bounds)
    # Terms that share their first 43 bits count as one here, which can only raise a bound.
    keys = np.sort(np.repeat(np.arange(len(texts), dtype=np.uint64), lengths) << np.uint64(43) | hashes >> OWNER_BITS)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(keys)))
    entries = _entries(keys[starts] << OWNER_BITS)[reached := counts[:, None] >= LEVELS]
    owners = np.repeat((keys[starts] >> np.uint64(43)).astype(np.int64), reached.sum(axis=1))
    ends = np.searchsorted(owners, np.arange(len(texts) + 1))
    return ((int(n), entries[a:b]) for n, a, b in zip(lengths, ends[:-1], ends[1:]))


def _blocks(held: list[tuple[int, int | None, np.ndarray]]) -> Iterator[dict]:
    """Cut documents, given as length, id and entries, into blocks of like length."""
    held.sort(key=lambda d: len(d[2]))
    while held:
        width = BITS_PER_ENTRY * len(held[-1][2]) + 64
        rows = [held.pop() for _ in range(min(len(held), BLOCK_ROWS, max(1, BLOCK_BITS // width)))]
        bits = np.zeros((width, len(rows)), np.uint8)
        places = _places(np.concatenate([e for *_, e in rows]), width)
        bits[places, np.repeat(np.arange(len(rows)), [len(e) for *_, e in rows])[:, None]] = 1
        yield {"ids": [i for _, i, _ in rows], "shortest": min(n for n, *_ in rows), "width": width,
               "slices": np.packbits(bits, axis=1, bitorder="little").tobytes()}


def sign(texts: DataFrame) -> DataFrame:
    """The signatures of a table of ``id`` (long) and ``text``, as blocks. Texts without a term are left out."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("shortest", pa.int64()), ("width", pa.int32()), ("slices", pa.binary())])
        held, size = [], 0
        for batch in batches:
            ids = iter(batch.column("id").to_pylist())
            for run in chunks(batch.column("text").to_pylist()):
                for n, entries in _signed(run):
                    own = next(ids)
                    if n:
                        held.append((n, own, entries))
                        size += len(entries)
                if size >= HELD_ENTRIES:
                    yield from (pa.RecordBatch.from_pylist([block], schema) for block in _blocks(held))
                    held, size = [], 0
        yield from (pa.RecordBatch.from_pylist([block], schema) for block in _blocks(held))

    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(build, BLOCK)


class Queries:
    """The terms of some queries, and their weights in a collection."""

    def __init__(self, texts: list[str | None]):
        hashes, bounds = word_hashes([(t or "").encode() for t in texts], LETTERS)
        self.terms, places = np.unique(hashes, return_inverse=True)
        own = [np.unique(places[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        self.own = [terms for terms, _ in own]
        self.times = [times for _, times in own]

    def found(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lengths of the texts in terms; then text, term and count wherever a text holds a query's term."""
        hashes, bounds = word_hashes(texts, LETTERS)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        owner = np.searchsorted(bounds, hit, side="right") - 1
        pairs, counts = np.unique(owner * len(self.terms) + at[hit], return_counts=True)
        return np.diff(bounds), pairs // len(self.terms), pairs % len(self.terms), counts

    def weigh(self, texts: DataFrame) -> None:
        """Count the collection: documents, terms, and documents per query term."""
        size = len(self.terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 2, np.int64)
            for batch in batches:
                for run in chunks(batch.column("text").to_pylist()):
                    lengths, _, terms, _ = self.found(run)
                    total[:size] += np.bincount(terms, minlength=size)
                    total[size:] += np.count_nonzero(lengths), lengths.sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["place", "n"])

        counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "place long, n long")
        total = np.zeros(size + 2, np.int64)
        for row in counted.groupBy("place").agg(F.sum("n").alias("n")).collect():
            total[row["place"]] = row["n"]
        self.documents, self.words = int(total[size]), int(total[size + 1])
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in total[:size]], np.int64)

    def parts(self, counts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """What a term adds to a score for each unit of its weight; more for higher counts and shorter texts."""
        return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * length * self.documents // self.words))

    def bounds(self, block: dict) -> Iterator[np.ndarray]:
        """For each query, the most that each row of a block can score."""
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        # A count lies below the next level; above the last level a part stays under a million.
        most = np.append(self.parts(LEVELS[1:] - 1, block["shortest"]), 1_000_000)
        gains = np.diff(most, prepend=0)
        for terms, times in zip(self.own, self.times):
            maybe = np.bitwise_and.reduce(slices[_places(_entries(self.terms[terms]), block["width"])], axis=2)
            rows = np.unpackbits(maybe.reshape(-1, maybe.shape[-1]), axis=1, count=len(block["ids"]), bitorder="little")
            # Whole numbers below 2 ** 53, so that the sums are exact.
            yield (times * self.weights[terms])[:, None].astype(float).dot(gains[None, :]).ravel() @ rows


def _promising(signatures: DataFrame, queries: Queries, k: int, least: np.ndarray | None = None) -> DataFrame:
    """``query, id, bound``: rows that can score at least ``least``, or else the ``k`` best of each block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, found = pa.array(block["ids"], pa.int64()), []
                for query, bounds in enumerate(queries.bounds(block)):
                    if least is None:
                        rows = np.argsort(-bounds, kind="stable")[:k]
                        rows = rows[bounds[rows] > 0]
                    else:
                        rows = np.flatnonzero(bounds >= least[query])
                    found.append((np.full(len(rows), query), rows, bounds[rows].astype(np.int64)))
                query, rows, bounds = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(rows)), pa.array(bounds)], ["query", "id", "bound"])

    return signatures.mapInArrow(search, "query long, id long, bound long")


def _scored(texts: DataFrame, queries: Queries, pairs: DataFrame) -> DataFrame:
    """``query, id, score``: exact scores above 0 of pairs of a query and an id; a repeated id stands for each of its rows."""
    asked = broadcast_if_bounded(pairs.groupBy("id").agg(F.collect_set("query").alias("queries")).withColumnRenamed("id", "asked"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked, first = batch.column("id"), batch.column("queries").to_pylist(), 0
            for run in chunks(batch.column("text").to_pylist()):
                lengths, owners, terms, counts = queries.found(run)
                gains = queries.weights[terms] * queries.parts(counts, lengths[owners])
                ends = np.searchsorted(owners, np.arange(len(run) + 1))
                rows, own, scores = [], [], []
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    gain = np.zeros(len(queries.terms), np.int64)
                    gain[terms[a:b]] = gains[a:b]
                    for query in asked[first + i]:
                        rows.append(first + i)
                        own.append(query)
                        scores.append(int(gain[queries.own[query]] @ queries.times[query]))
                first += len(run)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), ids.take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())], ["query", "id", "score"])

    wanted = texts.join(asked, F.col("id").eqNullSafe(F.col("asked"))).select("id", F.col("text").cast("binary").alias("text"), "queries")
    return wanted.mapInArrow(score, "query long, id long, score long").where("score > 0")


def _best(rows: DataFrame, k: int, by: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "id"))).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents that match each item's text best: ``item_column, rank, id_column, score``.

    Terms are runs of letters, digits and characters beyond ASCII, in either case of A-Z. They
    are compared by 64-bit hashes. Rare terms weigh more, repeats within a document add less
    and less, and long documents are marked down slightly. Only scores above 0 rank; ties go to
    the smaller id, a NULL id first. NULL and empty texts match nothing. Documents that share an
    id rank one by one. Items equal in id and text count once; others that share an id have a
    ranking each. Other columns have no effect. A thousand items at a time pass through the
    driver, which never sees documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = materialize(sign(texts), spark, "signatures")
    items = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct()
    runs = 1 + items.count() // QUERIES_AT_ONCE
    ranked = None
    for run in range(runs):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(runs)) == run).collect()
        queries = Queries([r["text"] for r in own])
        if len(queries.terms):
            queries.weigh(texts)
        if not len(queries.terms) or not queries.words:
            own, pairs = [], spark.createDataFrame([], "query long, id long, score long")
        else:
            first = _scored(texts, queries, _best(_promising(signatures, queries, k), k, "bound"))
            least = np.ones(len(own))
            for row in _best(first, k, "score").where(F.col("rank") == k).collect():
                least[row["query"]] = row["score"]
            pairs = _scored(texts, queries, _promising(signatures, queries, k, least))
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(own)], items.select(F.lit(0).cast("long").alias("query"), "item").schema)
        part = _best(pairs, k, "score").join(F.broadcast(names), "query")
        ranked = part if ranked is None else ranked.unionAll(part)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
