"""Turn raw documents into a training mixture, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that its predecessor
kept. ``run`` writes each stage's result to shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.llm import contamination, credentials, jaccard, jobs, mixture, quality
from farecast.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that more likely than not are toxic or of low quality."""
    ratings = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit_grades(docs, ratings, jobs.rated_grade(), jobs.GRADE_LEVELS)
    graded = docs.withColumn("__grade", quality.grader(model)(F.col("text")))
    return graded.where(F.col("__grade.tails")[1] >= 0.5).drop("__grade")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold ten or more words in a row of a benchmark item.

    Shorter items, such as a name or "yes", are no sign of a leak, not even side by side.
    """
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = contamination.mark_benchmark_passages(docs, items, "__overlap", least_words=contamination.WINDOW_WORDS)
    return marked.where(F.size("__overlap.passages") == 0).drop("__overlap")


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask live-looking credentials in the texts."""
    return credentials.mask_live_credentials(docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares.

    The new column ``mixture`` takes the place of one of that name.
    """
    docs = docs.drop("mixture")
    sampled = mixture.sample_to_targets(docs, jobs.mixture_categories(), "mixture")
    return sampled.where("mixture.selected").select(*docs.columns, "mixture")


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of near-duplicates", keep_one_copy),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask credentials", mask_credentials),
    ("sample the mixture", sample_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "_"))
    return docs
