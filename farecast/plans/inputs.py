"""Shared inputs of the jobs, built lazily so Catalyst can prune and push down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farecast.operators import layout
from farecast.operators.dedup import drop_all_duplicates
from farecast.operators.features import keyed_features
from farecast.operators.revenue import type_revenue_feed, union_actuals
from farecast.operators.star import star_denormalize
from farecast.session import free_name, new_location
from farecast.sources.schemas import WAREHOUSE_TABLES
from farecast.sources.stored import folder_suffix, stored_place
from farecast.sources.tables import read_source, read_sources


def wide_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-column wide revenue table over the star schema."""
    src = read_sources(spark, tables_dir, WAREHOUSE_TABLES)
    return star_denormalize(src["fact_revenue"], src)


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional CSV feed, header dropped, typed as the wide table."""
    return type_revenue_feed(read_source(spark, tables_dir, "revenue_feed"))


def consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTUAL rows of the typed feed and of the wide table, repeats kept."""
    return union_actuals(typed_feed(spark, tables_dir), wide_revenue(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated rows with every copy of a repeated row removed."""
    return drop_all_duplicates(consolidated(spark, tables_dir))


ID_PARTS = 32
# What the boosted trees and their training set read of the revenue rows.
TREE_COLUMNS = ["id", "source_humidity", "destination_humidity", "revenue"]


def rows_and_features_by_id(spark: SparkSession, tables_dir: str, parts: int = ID_PARTS,
                             columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The consolidated rows and their source humidity per id, both stored in ``parts`` buckets of the id.

    A lookup joins the two bucket by bucket and moves neither. They are written once, and
    again only after a source has changed. With ``columns``, which must hold ``id`` and
    ``source_humidity``, only these are moved and stored, in tables of their own.
    """
    kind = f"by_id_{parts}" + "".join(f"_{c}" for c in columns or [])
    suffix = f"{kind}_{folder_suffix(tables_dir)}"
    rows, features = f"revenue_rows_{suffix}", f"revenue_features_{suffix}"

    def write() -> str:
        for name in (rows, features):
            free_name(spark, name)
        layout.write_parts(consolidated(spark, tables_dir).select(*columns or "*"), rows, new_location(spark, "revenue_rows_by_id"), "id", parts)
        found, _ = keyed_features(spark.table(rows), "id", "source_humidity")
        layout.write_parts(found, features, new_location(spark, "revenue_features_by_id"), "id", parts)
        return suffix

    stored_place(spark, f"revenue_{kind}", tables_dir, [*WAREHOUSE_TABLES, "revenue_feed"], write)
    return spark.table(rows), spark.table(features)
