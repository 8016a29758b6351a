"""Near-duplicate texts: an exact Jaccard join of word n-gram sets by PartEnum signatures.

The n-grams' hash domain is cut into slices and each slice into three parts. Two sets
of about the same size that overlap enough agree on two of the three parts in some
slice, so for every slice the three ways to leave one part out are enumerated, and each
gives one signature. Texts that share signatures are candidates; their full sets are
then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farecast.llm.components import connected_components
from farecast.llm.words import BLANKS, chunks, mix, word_hashes
from farecast.session import broadcast_if_bounded, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Slices looked at per set. At exactly 75 % overlap one slice agrees with a chance of
# more than 0.5, so all of them miss with one of less than 1 in 1,000,000.
SLICES = 20
PARTS = 3
# Candidates of one group are compared in blocks of about this many n-grams in all. Every set goes to
# as many tasks as its group has blocks, so small blocks would send a large group many times over.
BLOCK_GRAMS = 2_000_000


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and bounds. A shorter text is one n-gram; no words, none."""
    words, bounds = word_hashes(texts, BLANKS)
    grams = words.copy()
    for k in range(1, width):
        grams[: len(words) - k] = grams[: len(words) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
    grams = mix(grams)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(grams[a: b - width + 1]))
        else:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * np.uint64(0xC2B2AE3D27D4EB4F) + w
            sets.append(mix(np.array([whole] if b > a else [], np.uint64)))
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def set_names(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, the same for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each set, and bounds.

    Sizes fall into bands by powers of two. A set signs for its own band and, if a set
    of the next band can be similar enough, for that one as well.
    """
    sizes = np.diff(bounds)
    own = np.frexp(np.maximum(sizes, 1))[1] - 1
    found, owners = [], []
    for up in (0, 1):
        band = own + up
        takes = (sizes > 2) & (sizes * 100 >= SIMILARITY_PERCENT * (1 << band) * up)
        slices = np.maximum(1, (1 << band) // 3)
        sums = np.zeros(len(sizes) * SLICES * PARTS, np.uint64)
        for again in range(SLICES):  # small sets have few slices and are cut anew several times
            active = np.flatnonzero(takes & (again * slices < SLICES))
            if not len(active):
                break
            rows = np.repeat(active, sizes[active])
            x = grams if len(active) == len(sizes) else np.concatenate([grams[bounds[i]: bounds[i + 1]] for i in active])
            x = mix(x + (band[rows] * 64 + again + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            at = again * slices[rows] + (x >> np.uint64(33)).astype(np.int64) % slices[rows]
            keep = at < SLICES
            part = (x[keep] & np.uint64(0xFFFFFF)).astype(np.int64) % PARTS
            np.add.at(sums, (rows[keep] * SLICES + at[keep]) * PARTS + part, mix(x[keep]))
        sums = sums.reshape(len(sizes), SLICES, PARTS)
        rest = sums.sum(axis=2, keepdims=True, dtype=np.uint64) - sums
        salt = np.arange(SLICES * PARTS, dtype=np.uint64).reshape(1, SLICES, PARTS) + np.uint64(1)
        salt = salt + (band.astype(np.uint64) << np.uint64(32))[:, None, None]
        filled = rest != 0
        found.append(mix(rest ^ mix(salt))[filled])
        owners.append(np.nonzero(filled)[0])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].view(np.int64), np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in chunks(batch.column("text").to_pylist()):
            grams, bounds = shingle_sets(texts)
            signed, ends = signatures(grams, bounds)
            sizes = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(done, len(texts)), pa.array(sizes),
                pa.array(set_names(grams, bounds), mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(signed))], ["id", "size", "node", "signed"])
            done += len(texts)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column("text").to_pylist()):
            grams, bounds = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(set_names(grams, bounds)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))], ["node", "grams"])


def _join(root: np.ndarray, one: int, others: np.ndarray) -> None:
    """Give ``one``, ``others`` and all that share a root with them the smallest of their roots."""
    roots = np.unique(root[others])
    if len(roots) and (len(roots) > 1 or roots[0] != root[one]):
        joined = np.isin(root, np.append(roots, root[one]))
        root[joined] = root[joined].min()


def _overlaps(grams: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For each set in turn, how many n-grams it has in common with every set.

    N-grams of at least a quarter of the sets are counted by a matrix product, the others by lists
    of the sets that hold them, so that unrelated sets cost nothing.
    """
    n, owner = len(ends) - 1, np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    held = np.bincount(grams)
    column = np.where(4 * held >= n, np.cumsum(4 * held >= n) - 1, -1)
    matrix = np.zeros((n, column.max() + 1), np.float32)
    often = column[grams] >= 0
    matrix[owner[often], column[grams[often]]] = 1
    holders, first = owner[np.argsort(grams, kind="stable")], np.cumsum(held) - held
    for start in range(0, n, 256):
        common = np.rint(matrix[start: start + 256] @ matrix.T).astype(np.int64)
        for i, row in enumerate(common, start):
            own = grams[ends[i]: ends[i + 1]]
            own = own[(column[own] < 0) & (held[own] > 1)]
            each = held[own]
            places = np.arange(each.sum()) + np.repeat(first[own] - np.cumsum(each) + each, each)
            yield row + np.bincount(holders[places], minlength=n)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact overlaps between two blocks of sets, or within one: a spanning link and the number of links for each set.

    Within a block, every set is tied to the first of those it is connected with there. Between
    two blocks only these first ones are tied, so that a large group has few links in all.
    """
    rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
    sizes = rows.grams.map(len).to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes)))
    grams = np.unique(np.concatenate(rows.grams.to_numpy()), return_inverse=True)[1]
    block, copies = rows.block.to_numpy(), rows.copies.to_numpy()
    within = rows.low.iat[0] == rows.high.iat[0]
    root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    between = []
    for i, common in enumerate(_overlaps(grams, ends)):
        linked = 100 * common >= SIMILARITY_PERCENT * (sizes + sizes[i] - common)
        linked[i] = False
        near = linked & (block == block[i])
        links[i] = copies[linked if within else linked & ~near].sum()
        _join(root, i, near)
        if links[i] and not within:
            between.append((i, np.flatnonzero(linked & ~near)))
    if not within:
        first, root = root, np.arange(len(rows))
        for i, linked in between:
            _join(root, first[i], first[linked])
    return pd.DataFrame({"node": rows.node, "root": rows.node.to_numpy()[root], "links": links})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link texts whose word 5-gram sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the smallest id
    reachable over links) and ``n_links`` (how many other rows it is linked with).
    Equal sets are joined first and then stand for all their copies. NULL and empty texts
    have no shingles, no links and their own id as component. A row with a NULL id takes
    part and gets the smallest known id of its component. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = materialize(texts.mapInArrow(_features, "id long, size long, node long, signed array<long>"), spark, "shingle_signatures")
    filled = rows.where(F.col("node").isNotNull())
    nodes = filled.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.count(F.lit(1)).alias("copies"))

    signed = (filled.groupBy("node").agg(F.first("signed").alias("signed"))
              .select("node", F.explode("signed").alias("signature")))
    meets = signed.withColumn("lead", F.min("node").over(Window.partitionBy("signature"))).where("lead < node")
    # Similar sets share many signatures; texts with one common passage seldom share two.
    candidates = meets.groupBy("lead", "node").count().where("count > 1")
    groups = connected_components(candidates, "lead", "node")

    groups = groups.join(nodes, "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = materialize(groups.drop("size").join(blocks, "component")
                          .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), spark, "candidate_members")
    wanted = broadcast_if_bounded(members.select(F.col("id").alias("wanted")).distinct())
    sets = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").mapInArrow(_sets, "node long, grams array<long>")
    pairs = (sets.join(broadcast_if_bounded(members), "node")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "grams"))
    linked = materialize(pairs.groupBy("component", "low", "high").applyInPandas(_compare, "node long, root long, links long"),
                         spark, "verified_links")

    joined = connected_components(linked.where("root < node"), "root", "node")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(joined, "node", "left").join(links, "node", "left")
             .select("node", "id", F.coalesce("component", "node").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = known.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = known.join(smallest, "component").select("node", "component_id", "n_links")
    return (rows.select("id", "size", "node").join(labels, "node", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each component, the one with the smallest ``doc_id`` stays.

    Of rows that repeat that id within a component, one stays. Documents without words are kept, and so
    are those with a NULL id, which can't be told apart.
    """
    spark = docs.sparkSession
    found = materialize(near_duplicates(docs), spark, "near_duplicates")
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_bounded(gone), "doc_id", "left_anti")
    again = found.where("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    again = broadcast_if_bounded(again)
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
