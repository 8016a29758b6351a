"""Readers for the landed source tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farecast.sources.schemas import SOURCE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_sources(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_source(spark, tables_dir, name) for name in names}
