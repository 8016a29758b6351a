"""Text operators against brute force, libraries and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from farecast.llm import attention, bitslice, contamination, credentials, jaccard, mixture, quality, tokens, warc, web_text

DRAW = random.Random(7)
WORDS = [f"w{i}" for i in range(400)]
PROSE = [" ".join(DRAW.choices(WORDS, k=DRAW.choice([3, 20, 60, 300]))) for _ in range(60)]


def edited(text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[DRAW.randrange(len(words))] = "changed"
    return " ".join(words)


DOCS = [(i, t, "en", f"s{i % 4}") for i, t in enumerate([*PROSE, *(edited(t, k) for t in PROSE for k in (0, 1, 2, 4)), None, "", " \n", "Éa é"])]
DOCS += DOCS[:2] + [(None, PROSE[5], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string").withColumn("node", F.lit("a clashing name")).repartition(4)


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for _, text, *_ in DOCS:
        w = (text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root, links = list(range(len(DOCS))), [0] * len(DOCS)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                links[i] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min(DOCS[i][0] for i in range(len(DOCS)) if root[i] == r and DOCS[i][0] is not None) for r in root}
    expected = sorted((str(d[0]), len(s), smallest[r], n) for d, s, r, n in zip(DOCS, sets, root, links))
    assert sorted((str(r[0]), *r[1:]) for r in jaccard.near_duplicates(docs).collect()) == expected
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = [r["doc_id"] for r in jaccard.keep_one_of_each(docs).collect()]
    groups = {r["component_id"] for r in jaccard.near_duplicates(docs).collect()}
    assert sorted(i for i in kept if i is not None) == sorted(groups)


def test_benchmark_passages_map_back_to_the_text(spark):
    item = " ".join(f"Q{i}" for i in range(14))
    text = "Éé before, " + item.replace(" ", " -- ") + "! after"
    rows = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None), (4, "short item")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Short, ITEM"), (9, ""), (None, None)], "item_id long, text string")
    found = {r["doc_id"]: r["o"] for r in contamination.mark_benchmark_passages(rows, items, "o").collect()}
    (passage,) = found[1]["passages"]
    assert text[passage["start"]:passage["end"]] == item.replace(" ", " -- ") and found[1]["items"] == [7]
    assert found[4]["items"] == [8] and not found[2]["passages"] and found[3]["n_words"] == 0
    assert all(not r["o"]["passages"] for r in contamination.mark_benchmark_passages(rows, items.limit(0), "o").collect())


def test_short_benchmark_answers_drop_no_documents(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(10))
    spark.createDataFrame([(1, "Yes"), (2, "Ada Lovelace"), (3, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, "yes, Ada Lovelace wrote it"), (2, "yes " * 12), (3, f"so {item} there"), (4, item[3:]), (5, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path)).collect()) == [1, 2, 4, 5]


def test_grades_of_texts_held_out(spark):
    texts = [(i, f"{PROSE[i % 60]} {('awful' if i % 3 == 0 else '%%% ' * 40 if i % 3 == 1 else 'fine')}", i % 3) for i in range(600)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, grade int")
    model = quality.fit_grades(rows, rows.where("doc_id < 450").select("doc_id", "grade"), F.col("grade"), 3)
    tails = rows.where("doc_id >= 450").select("grade", quality.grader(model)(F.col("text")).alias("g")).collect()
    assert np.mean([(r["g"]["tails"][1] >= 0.5) == (r["grade"] == 2) for r in tails]) > 0.95
    assert all(r["g"]["tails"][0] >= r["g"]["tails"][1] for r in tails)


def test_credentials_are_found_judged_and_masked(spark):
    # Made-up credentials.
    example, own = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2
    rows = [(i, f"é key {example} end", f"s{i}") for i in range(5)] + [(9, f'x token = "{own}" y', "s1"), (10, None, None), (11, "secret=abc", "s2")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["spans"] for r in credentials.find_credentials(table).collect()}
    assert [(s["kind"], s["start"], s["live"]) for s in found[0]] == [("access", 6, False)]
    assert [s["kind"] for s in found[9]] == ["assign", "hex"] and all(s["live"] for s in found[9]) and not found[10] and not found[11]
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_live_credentials(table).collect()}
    assert masked[9] == 'x token = "[credential]" y' and masked[0] == rows[0][1] and masked[10] is None


def test_words_after_a_keyword_are_not_masked(spark):
    # A made-up password.
    prose = "The secret: patience and plenty of butter. My token = gratitude."
    table = spark.createDataFrame([(1, prose, "a"), (2, f"{prose} password: x7Kq2mWz9", "a")], "doc_id long, text string, source string")
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_live_credentials(table).collect()}
    assert masked == {1: prose, 2: f"{prose} password: [credential]"}


def test_an_earlier_mixture_column_is_replaced(spark, tmp_path):
    rows = spark.createDataFrame([(i, "some words", "en", "a", "old") for i in range(20)], "doc_id long, text string, lang string, source string, mixture string")
    assert corpus_pipeline.sample_mixture(spark, rows, str(tmp_path)).schema["mixture"].dataType.typeName() == "struct"


def test_mixture_meets_its_targets(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 5), ("b", None, 20)], "source string, lang string, tokens long")
    share = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "value string, share double")
    got = mixture.rake(cells, ["source", "lang"], {"source": share}).groupBy("source").agg(F.sum("weight")).collect()
    assert {r[0]: round(r[1], 3) for r in got} == {"a": 0.25, "b": 0.75}


def test_sample_has_defined_results_for_odd_rows(docs):
    rows = mixture.sample_to_targets(docs, {"source": F.col("source"), "lang": F.col("lang")}, "m").collect()
    assert len(rows) == len(DOCS) and all(0 <= r["m"]["probability"] <= 1 for r in rows)
    assert all(not r["m"]["selected"] for r in rows if not (r["text"] or "").strip())
    assert mixture.sample_to_targets(docs.limit(0), {"source": F.col("source")}, "m").count() == 0


def test_a_rare_language_does_not_thin_out_the_sample(spark):
    rows = [(i, "word " * 50, "en" if i % 4 else "de") for i in range(2000)] + [(2000, "mot " * 5, "fr")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = [r["m"] for r in mixture.sample_to_targets(table, {"lang": F.col("lang")}, "m").collect()]
    assert sum(m["selected"] for m in got) > 1500
    assert sum(m["n_tokens"] * m["probability"] * m["repeats"] for m in got) == pytest.approx(sum(m["n_tokens"] for m in got))
    assert all(m["probability"] * m["repeats"] == pytest.approx(m["weight"]) for m in got)
    half = [r["m"] for r in mixture.sample_to_targets(table, {"lang": F.col("lang")}, "m", total_tokens=50_000).collect()]
    assert sum(m["n_tokens"] * m["probability"] * m["repeats"] for m in half) == pytest.approx(50_000)


def test_captures_survive_the_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 80
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, "short"), (4, "http://a/4", "short"), (5, "http://a/5", None)]
    path = warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {int(r["metadata"]["fields"]["page-id"]): r["response"] for r in warc.assemble_captures(spark, path).collect()}
    assert [rows[i]["type"] for i in range(1, 6)] == ["revisit", *["response"] * 4]
    assert bytes(rows[2]["payload"]).decode() == long and bytes(rows[5]["payload"]) == b""
    assert rows[1]["refers_to"] == rows[2]["record_id"] and rows[1]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()


def test_main_text_by_host_consensus(spark):
    page = "<body><nav>menu</nav><div class='post-{0}'><h1>T{0}</h1><p>One &amp; <b>t</b>wo<br>three<p>four</div><div class=comments>no</div><footer>f</footer>"
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "http://h.example/x", "<script>a<b</script>")]
    rows = {r["page_id"]: r["text"] for r in web_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "T3 One & two three four" and rows[9] == "" and rows[10] == ""


def test_main_text_keeps_all_parts_of_an_article(spark):
    page = ("<body><div class=top><a href=/>Home</a><a href=/a>About</a></div><div class=story><h1>A title of some length</h1>"
            "<div class=lead>{0} opens with a lead that is a fair part of it.</div><div class=rest>The rest {0} says more, and it says it at greater length "
            "than the lead did, as is usual.</div></div><section id=comments>Nice!</section><p class=legal>Terms</p>")
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(4)], "page_id long, url string, html string")
    rows = {r["page_id"]: r["text"] for r in web_text.extract_main_text(pages).collect()}
    assert rows[2] == ("A title of some length 2 opens with a lead that is a fair part of it. The rest 2 says more, and it says it at greater length "
                       "than the lead did, as is usual.")


def test_long_articles_keep_their_title_and_lead(spark):
    page = ("<body><div class=top><a href=/>Home</a></div><div class=post><h1>Title {0}</h1><p>Lead {0}</p><div class=wrap><div class=body>{1}</div></div>"
            "</div><p class=legal>Terms</p>")
    long = [" ".join(f"word{i}x{k}" for k in range(400)) for i in range(5)]
    pages = [(i, f"http://{'h' if i < 4 else 'alone'}.example/{i}", page.format(i, long[i])) for i in range(5)]
    rows = {r["page_id"]: r["text"] for r in web_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i] == f"Title {i} Lead {i} {long[i]}" for i in range(5))


ARTICLE = f"<h1>The title</h1><p>{'Words of the article. ' * 20}</p>"


@pytest.mark.parametrize("page", [
    f'<body><div class="content no-sidebar">{ARTICLE}</div><nav>menu</nav>', f"<body><form>{ARTICLE}</form><footer>f</footer>",
    f"<body><header>site</header><article><header><h1>The title</h1></header>{ARTICLE[18:]}</article>",
    f"<body><div class=post>{ARTICLE}</div><div class=comments>{'no ' * 900}</div>"])
def test_articles_stay_in_elements_named_like_something_else(page):
    assert web_text.main_text(page, None) == "The title " + ("Words of the article. " * 20).strip()


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "x", "<!--" * 20_000 + ">x", '<a b="' * 20_001 + ">x", "<blockquote>" * 20_000 + "x",
                                  "<div class=sidebar>" * 20_000 + "x", "<div>" * 20_000 + "</p>" * 20_000 + "x"])
def test_nested_and_broken_pages_take_linear_time(page):
    start = time.process_time()
    assert web_text.main_text(page, None) in ("x", "")
    assert time.process_time() - start < 5


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, merges = sentencepiece.SentencePieceProcessor(model_file=path), tokens.Merges(path)
    texts = ["", " ", "a  b ", "</s> ▁x\n", "🙂é" * 40, "a" * 200, *("".join(DRAW.choices("ab .\n▁é🙂the0", k=60)) for _ in range(300))]
    assert tokens.count_texts([t.encode() for t in texts], merges, {}) == [len(x) for x in library.encode(texts)]


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(300)] + [(300, None), (400, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors[:300]}
    expected = [(q, k + 1, i, -s) for q in (0, 100, 200) for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])]
    assert sorted(tuple(r) for r in bitslice.top_inner_products(table, F.col("vec_id") % 100 == 0).collect()) == expected


def test_windows_score_each_token_once():
    lengths = np.array([1, 31, 32, 33, 200])
    at, scored, _ = attention.windows(lengths)
    assert sorted(at[scored]) == list(range(lengths.sum()))


def test_scores_count_words_exactly(docs):
    rows = attention.score_texts(docs).collect()
    train = [w for r in rows if not r["held_out"] for w in [*next((t or "").lower().split() for i, t, *_ in DOCS if i == r["doc_id"]), "<end>"]]
    below = len(train) + 0.1 * (len(set(train)) + 1)
    assert len(rows) == len(DOCS) and rows[0]["train_tokens"] == len(train)
    row = next(r for r in rows if r["doc_id"] == 3)
    assert row["base_score"] == pytest.approx(sum(np.log10((train.count(w) + 0.1) / below) for w in [*DOCS[3][1].split(), "<end>"]))
    assert all(r["score"] < 0 for r in rows)
    assert attention.score_texts(docs.limit(0)).count() == 0


def test_chances_of_words_add_up():
    """Seen words by discounted counts and one unseen word's share make up all of a class."""
    classes = attention.make_classes(np.arange(attention.END + 1, dtype=float))
    common = pa.table({"word": [5, 3], "n": [4, 2]})
    opening = pa.table({"first": [7], "n": [6], "distinct": [2]})
    own = attention.make_vocabulary(common, opening, classes, 0.5)
    kind = classes.of[7]
    assert sum((own.n - 0.5) / 10 ** own.size[kind]) + 10 ** own.unseen[kind] == pytest.approx(1)
    found, n = own.find(np.array([3, 4, 5]))
    assert found.tolist() == [True, False, True] and n.tolist() == [2, 4]
