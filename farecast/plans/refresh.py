"""Take newly landed fact files into the revenue tables without touching what is already there.

A ledger lists every part taken in, with the state of its files and where its rows lie. The
wide and the consolidated table are the rows of all listed parts. Only a part that is new, or
whose files have changed, is read and joined; its rows then stand for those it brought before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.operators.revenue import union_actuals
from farecast.operators.star import star_denormalize
from farecast.plans.inputs import typed_feed
from farecast.session import write_parquet
from farecast.sources.schemas import FACT_REVENUE, WAREHOUSE_TABLES, WIDE_REVENUE
from farecast.sources.stored import paths_state
from farecast.sources.tables import read_sources, table_path
from farecast.streaming.common import landed

# ``number`` rises with every entry; the latest entry of a part counts.
LEDGER = """part string, state string, number long, wide_path string, actual_path string,
            fact_rows long, wide_rows long, actual_rows long, actual_revenue decimal(28,4)"""
FEED = "revenue_feed"


def parts_taken(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger entry of every part."""
    entries = landed(spark, f"{folder}/ledger", LEDGER)
    return entries.groupBy("part").agg(F.max_by(F.struct(*entries.columns), "number").alias("entry")).select("entry.*")


def _record(spark: SparkSession, folder: str, part: str, state: str, wide: DataFrame | None, actual: DataFrame, fact_rows: int) -> None:
    """Write a part's rows, then list them. A run that stops before that has changed neither table."""
    read = lambda path: spark.read.schema(WIDE_REVENUE).parquet(path)
    wide_path = write_parquet(wide, spark, "wide_revenue_part") if wide is not None else None
    # The ACTUAL rows are taken from the written rows, not joined again.
    actual_path = write_parquet(union_actuals(read(wide_path)) if wide_path else actual, spark, "consolidated_part")
    rows, revenue = read(actual_path).agg(F.count(F.lit(1)), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)")).first()
    number = 1 + (landed(spark, f"{folder}/ledger", LEDGER).agg(F.max("number")).first()[0] or 0)
    entry = (part, state, number, wide_path, actual_path, fact_rows, read(wide_path).count() if wide_path else 0, rows, revenue)
    spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(f"{folder}/ledger")


def take_in(spark: SparkSession, folder: str, tables_dir: str, parts: dict[str, str]) -> list[str]:
    """Bring both tables up to date with landed fact files; returns the parts that were read.

    ``parts`` maps names to the paths of Parquet files in the fact table's schema. Dimensions
    and the revenue feed come from ``tables_dir``; the feed is a part of its own. ``folder``
    holds the ledger, and one run at a time may write to it.
    """
    known = {r["part"]: r["state"] for r in parts_taken(spark, folder).select("part", "state").collect()}
    paths = {FEED: table_path(tables_dir, FEED)} | parts
    states = {part: paths_state(spark, [path]) for part, path in paths.items()}
    new = [part for part in paths if states[part] != known.get(part)]
    dims = read_sources(spark, tables_dir, WAREHOUSE_TABLES)
    for part in new:
        if part == FEED:
            _record(spark, folder, part, states[part], None, union_actuals(typed_feed(spark, tables_dir)), 0)
        else:
            fact = spark.read.schema(FACT_REVENUE).parquet(paths[part])
            _record(spark, folder, part, states[part], star_denormalize(fact, dims), None, fact.count())
    return new


def current_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The wide and the consolidated revenue table: the rows of all parts taken in."""
    taken = parts_taken(spark, folder).select("wide_path", "actual_path").collect()
    read = lambda paths: spark.read.schema(WIDE_REVENUE).parquet(*paths) if paths else spark.createDataFrame([], WIDE_REVENUE)
    return read([r["wide_path"] for r in taken if r["wide_path"]]), read([r["actual_path"] for r in taken])
