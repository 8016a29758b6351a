"""File sources and sinks beyond the landed Parquet tables: CSV feeds, paths, formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farecast.operators.revenue import type_revenue_feed
from farecast.sources.schemas import REVENUE_FEED


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """A CSV file with a header row, read with a declared schema (no inference).

    Malformed values become NULL rather than failing the read.
    """
    return (spark.read.option("header", "true").option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", timestamp_format).schema(schema).csv(path))


def read_csv_positional(spark: SparkSession, path: str, columns: int = len(REVENUE_FEED.fields)) -> DataFrame:
    """A CSV file read as text only, columns named ``_c0`` .. by position.

    A header line, if present, arrives as an ordinary row; ``type_revenue_feed``
    drops it and types the columns strictly.
    """
    schema = StructType(REVENUE_FEED.fields[:columns])
    return spark.read.option("header", "false").schema(schema).csv(path)


def read_revenue_csv(spark: SparkSession, path: str) -> DataFrame:
    """The revenue feed straight from its CSV file: positional text, then typed."""
    return type_revenue_feed(read_csv_positional(spark, path))


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Files read by path, without a catalog entry."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
