"""Ranked search, hard negatives and subword ids against brute force and the library, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from farecast.llm import attention, jaccard, jobs, negatives, ranked, subwords
from farecast.llm.components import connected_components, thin_out
from farecast.session import materialize

DRAW = random.Random(11)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COMMON = [f"t{i}" for i in range(8)]
RARE = [f"Würze{i}" for i in range(300)]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def prose(words: int) -> str:
    return " ".join(DRAW.choice(COMMON if DRAW.random() < 0.6 else RARE) for _ in range(words))


def expected_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    filled = [c for _, c in held if c]
    total, words = len(filled), sum(c.total() for c in filled)
    weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for c in filled) + 1)))
    out = []
    for item, text in items:
        own = [(t, weight(t)) for t in terms(text)]
        scores = []
        for doc, count in held:
            m = 75 + (25 * count.total() * total) // words
            scores.append((-sum(w * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m)) for t, w in own), doc))
        out += [(item, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def test_ranks_equal_brute_force(spark):
    docs = [(i, prose(DRAW.choice([1, 5, 40, 40, 300]))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(40)]  # ties
    docs += [(500, None), (501, ""), (502, " ., "), (503, prose(30_000)), (3, docs[3][1])]  # the last repeats an id
    items = [(i, prose(12)) for i in range(12)] + [(12, docs[3][1]), (13, None), (14, "!"), (15, "unheard of"), (16, "t1 " * 50 + "T1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("query", F.lit("a clashing name")).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("another"))
    got = ranked.rank_documents(table, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected_ranks(docs, items, 20)


def test_ranks_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert ranked.rank_documents(docs.limit(0), items).count() == 0
    assert ranked.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked.rank_documents(docs, items.union(items)).collect()] == [("a", 1, 1)]
    two = docs.union(spark.createDataFrame([(None, "two"), (None, "two three")], "doc_id long, text string"))
    assert [r["rank"] for r in ranked.rank_documents(two, spark.createDataFrame([(None, "three")], "item_id string, text string")).collect()] == [1]


def test_bounds_are_never_below_scores():
    texts = [prose(n).encode() for n in (3, 40, 40, 500, 5000)]
    queries = ranked.Queries([prose(15) for _ in range(20)])
    lengths, owners, places, counts = queries.found(texts)
    queries.documents, queries.words = len(texts), int(lengths.sum())
    queries.weights = np.arange(len(queries.terms)) % 50 * 100
    held = [(n, i, entries) for i, (n, entries) in enumerate(ranked._signed(texts))]
    for block in ranked._blocks(held):
        for query, bounds in enumerate(queries.bounds(block)):
            for row, bound in zip(block["ids"], bounds):
                gain = np.zeros(len(queries.terms), np.int64)
                gain[places[owners == row]] = queries.weights[places[owners == row]] * queries.parts(counts[owners == row], lengths[row])
                assert bound >= gain[queries.own[query]] @ queries.times[query]


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    out = set()
    for a, (anchor, label, own) in enumerate(rows):
        if anchor % 10:
            continue
        others = sorted((-int(v @ own), i, of) for b, (i, of, v) in enumerate(rows) if i != anchor and len(v) == len(own))
        for minus, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [(i, -s) for s, i, of in others if of != label and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            out |= {(anchor, positive, n + 1, i, -minus, s) for n, (i, s) in enumerate(fit)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 20))
    vectors = [(i, i % 3, [float(x) for x in (centres[i % 6] + draw.normal(size=20) / 2).round(1)]) for i in range(300)]
    short = [(300 + i, i % 2, [float(x) for x in draw.normal(size=3)]) for i in range(30)]
    odd = [(990, None, [1.0] * 20), (1000, 1, None), (1010, 1, []), (1020, 1, [float("nan")] * 20), (1030, 1, [1e30] * 20), (1040, 0, [0.0] * 20), (None, 1, [1.0] * 20)]
    table = spark.createDataFrame(vectors + short + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("a clashing name")).repartition(4)
    rows = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in [*vectors, *short, odd[5]]]
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == expected_negatives(rows) and len(got) == len(set(got))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    twice = negatives.hard_negatives(table.union(table.where("vec_id = 10")), F.col("vec_id") % 10 == 0)
    assert {r["anchor_id"] for r in twice.collect()} == {r[0] for r in got}


def test_intervals_hold_the_scores():
    draw = np.random.default_rng(5)
    for dims in (1, 3, 64, 130):
        vectors = (draw.normal(size=(50, dims)) * 10.0 ** draw.integers(0, 6, size=(50, 1))).astype(np.int64)
        turned = vectors @ negatives._rotation(dims).T
        block = negatives.Block({
            "ids": list(range(50)), "labels": [0] * 50, "dims": dims, "vectors": vectors.tobytes(),
            "codes": negatives._packed((turned >= 0).astype(np.uint8)).tobytes(),
            "lengths": np.linalg.norm(vectors, axis=1), "aligned": np.abs(turned).sum(axis=1) / np.sqrt(dims)})
        for anchor in vectors:
            low, high = block.intervals(anchor)
            assert (low <= vectors @ anchor).all() and (vectors @ anchor <= high).all()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_subword_ids_equal_the_library(spark, library, tmp_path):
    texts = [None, "", " ", "a  b ", "</s> ▁x\n", "🙂é" * 40, "a" * 3000, "ab1é" * 2000, "\x00nul", prose(20_000),
             *("".join(DRAW.choices("ab .\n▁é🙂the0", k=DRAW.choice([5, 60, 200]))) for _ in range(300))]
    rows = list(enumerate(texts)) + [(0, None), (9, texts[9]), (None, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("own", F.lit("a clashing name")).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = sorted((str(i), len(ids := library.encode(t or "")), digest(",".join(map(str, ids))), digest(library.decode(ids)), True) for i, t in rows)
    assert sorted((str(r[0]), *r[1:]) for r in jobs.subword_ids(spark, str(tmp_path)).collect()) == expected


def test_any_ids_decode_as_in_the_library(spark, library):
    lists = [[DRAW.choice([0, 1, 2, 259, 264, DRAW.randrange(3, 259), DRAW.randrange(32_000)]) for _ in range(DRAW.randrange(1, 7))] for _ in range(2000)]
    table = spark.createDataFrame(list(enumerate(lists)), "id int, ids array<int>")
    got = {r["id"]: r["text"] for r in table.select("id", subwords.decoder()(F.col("ids")).alias("text")).collect()}
    assert got == {i: library.decode(ids) for i, ids in enumerate(lists)}
    odd = spark.createDataFrame([(0, None), (1, []), (2, [264, None])], "id int, ids array<int>")
    assert [r[0] for r in odd.orderBy("id").select(subwords.decoder()(F.col("ids"))).collect()] == ["", "", "a"]


def test_a_large_group_of_near_copies_has_few_links():
    words = [f"n{i}" for i in range(100)]
    texts = [" ".join([*words[:i % 90], f"own{i}", *words[i % 90 + 1:]]).encode() for i in range(300)] + [b"quite another text of seven words here"]
    grams, bounds = jaccard.shingle_sets(texts)
    rows = pd.DataFrame({"node": jaccard.set_names(grams, bounds), "grams": [grams[a:b].view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])],
                         "block": np.arange(301) % 2, "copies": 1, "low": 0, "high": 1})
    between = jaccard._compare(rows)
    within = [jaccard._compare(own.assign(low=b, high=b)) for b, own in rows.groupby("block")]
    assert (between.root != between.node).sum() == 1 and sum((w.root != w.node).sum() for w in within) == 298
    assert sum(w.links.sum() for w in within) + between.links.sum() == 300 * 299


def test_overlaps_count_common_members():
    sets = [np.unique([0, 1, *np.random.default_rng(i).integers(2, 90, size=12)]) for i in range(300)]
    grams, ends = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    for own, common in zip(sets, jaccard._overlaps(grams, ends)):
        assert common.tolist() == [len(np.intersect1d(own, other)) for other in sets]


def test_a_large_group_is_tied_by_few_edges(spark):
    edges = spark.createDataFrame([(node, near) for node in range(60, 400) for near in range(60) if (node + near) % 3], "node long, near long")
    assert thin_out(thin_out(edges)).count() < 2 * 400
    assert {tuple(r) for r in connected_components(edges, "near", "node").collect()} == {(i, 0) for i in range(400)}


def test_a_write_leaves_no_shuffle_files(spark):
    folders = [Path(str(f)) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    files = lambda: {f for folder in folders for f in folder.rglob("shuffle_*.data")}
    before = files()
    materialize(spark.range(100_000).withColumn("group", F.col("id") % 1000).groupBy("group").count(), spark, "counts")
    deadline = time.time() + 20
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before


def test_the_network_learns_from_every_window_once():
    for count in (0, 1, 2, 97):
        taken = np.concatenate([attention.windows_of_round(count, r) for r in range(attention.ROUNDS)])
        assert sorted(taken) == list(range(count))


def test_class_slopes_do_not_depend_on_how_many_positions_are_computed_at_once(monkeypatch):
    draw, model = np.random.default_rng(5), attention.Attention()
    states, classes = draw.normal(size=(50, attention.WIDTH)).astype(np.float32), draw.integers(attention.OWN + attention.SHARED, size=50)
    known, out = np.column_stack((states, np.ones(50))), np.vstack((model.p["out"], model.p["bias"]))
    chance = np.exp(known @ out)
    wrong = (chance / chance.sum(axis=1, keepdims=True) - np.eye(out.shape[1])[classes]) / 50
    for positions in (7, 50, 512):
        monkeypatch.setattr(attention, "POSITIONS", positions)
        by_state, by_out = model._class_slopes(states, classes)
        np.testing.assert_allclose(by_state, wrong @ model.p["out"].T, atol=1e-6)
        np.testing.assert_allclose(by_out, known.T @ wrong, atol=1e-6)
