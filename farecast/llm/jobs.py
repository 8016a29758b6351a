"""Jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)`` and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm import attention, bitslice, contamination, credentials, jaccard, mixture, quality, ranked, subwords, tokens, warc, web_text
from farecast.session import materialize

# Grades from two judgements: 0 toxic, 1 of low quality, 2 good.
GRADE_LEVELS = 3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rated_grade() -> Column:
    """The grade of a row of ratings with ``toxic`` and ``quality``; NULL where neither decides."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items those are."""
    found = contamination.mark_benchmark_passages(
        _read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "benchmark"), "overlap")
    hit = F.aggregate("overlap.passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    names = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("overlap.passages") > 0).alias("contaminated"), F.col("overlap.passages").alias("passages"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its expected grade (0 toxic, 1 low, 2 good), the chance of each tail, and whether to keep it."""
    docs = _read(spark, tables_dir, "documents")
    model = quality.fit_grades(docs, _read(spark, tables_dir, "labels"), rated_grade(), GRADE_LEVELS)
    graded = docs.select("doc_id", quality.grader(model)(F.col("text")).alias("grade"))
    return graded.select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.tails")[0].alias("p_not_toxic"),
                         F.col("grade.tails")[1].alias("p_good"), (F.col("grade.tails")[1] >= 0.5).alias("keep"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its near-duplicate component and number of links."""
    return jaccard.near_duplicates(_read(spark, tables_dir, "documents"))


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials in its text: counts and places by kind, and how many look live."""
    found = credentials.find_credentials(_read(spark, tables_dir, "documents"))
    base = credentials.KINDS[:3]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    # Finds beyond the three base kinds count only while few owners hold them.
    kept = F.filter("spans", lambda s: s["kind"].isin(*base) | s["live"])
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in base),
                        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        places(kept).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def mixture_categories() -> dict[str, Column]:
    """What the mixture is balanced over: source, language and the text's form as topic."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixture.text_form("text")}


def target_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its category weights, sampling probability and whether it is in the sample."""
    docs = _read(spark, tables_dir, "documents")
    return mixture.sample_to_targets(docs, mixture_categories(), "mixture").select("doc_id", "mixture.*")


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the captures back, and describe each page's payload."""
    path = warc.write_captures(_read(spark, tables_dir, "pages"))
    captures = warc.assemble_captures(spark, path, payloads=False).select(
        F.col("response.*"), F.element_at("metadata.fields", "page-id").cast("long").alias("page_id")).drop("payload")
    captures = materialize(captures, spark, "captures")
    first = captures.where("type = 'response'").select(F.col("record_id").alias("first"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"))
    # A response stands for itself, so the join's keys are spread evenly.
    return captures.join(first, F.coalesce("refers_to", "record_id") == F.col("first"), "left").select(
        "page_id", F.col("first_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.when(F.col("type") == "revisit", F.col("first_page")).alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, its main text."""
    return web_text.extract_main_text(_read(spark, tables_dir, "pages"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its bytes, its tokens, and whether it is longer than a context of 4,096 tokens."""
    counted = _read(spark, tables_dir, "documents").select("doc_id", tokens.token_counter()(F.col("text")).alias("size"))
    return counted.select("doc_id", "size.n_bytes", "size.n_tokens", (F.col("size.n_tokens") > 4096).alias("over_limit"))


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many subword ids it has, and digests of the ids and of the text decoded from them."""
    encoded = _read(spark, tables_dir, "documents").select("doc_id", subwords.encoder()(F.col("text")).alias("own"))
    decoded = encoded.withColumn("decoded", subwords.decoder()(F.col("own.ids")))
    return decoded.select("doc_id", F.size("own.ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("own.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "own.as_library")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return bitslice.top_inner_products(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability under word frequencies and under the attention model."""
    return attention.score_texts(_read(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return ranked.rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
