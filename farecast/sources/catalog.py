"""Catalog upkeep: databases, table listings and table descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farecast.session import register_table, write_parquet


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if absent (optionally at a storage location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables and views of a database (the current one when None)."""
    return spark.sql(f"SHOW TABLES IN {database}") if database else spark.sql("SHOW TABLES")


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Columns, types and storage details of a table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table name. An external table's files stay; a managed table's go."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table."""
    return spark.table(name)


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh location, point ``name`` at it, and return the stored rows.

    Readers of the old name keep the old files; nothing is deleted.
    """
    path = write_parquet(df, spark, name)
    register_table(spark, name, path)
    return spark.table(name)


def ingest_table(spark: SparkSession, name: str, fmt: str, schema: StructType | None = None, **options) -> DataFrame:
    """Land a table from any source that Spark reads, and return the stored rows.

    ``options`` go to the reader as they are: for a database table, for instance ``url``,
    ``dbtable`` and the ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` that let executors read its parts side by side.
    """
    reader = spark.read.format(fmt).options(**options)
    return write_table(spark, (reader.schema(schema) if schema else reader).load(), name)


def create_table_as(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Materialise a SQL query as table ``name``, replacing what the name pointed to."""
    return write_table(spark, spark.sql(query), name)


def create_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """A named, unmaterialised query."""
    spark.sql(query).createOrReplaceTempView(name)
    return spark.table(name)


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """Small literal rows as a relation (parameters, lookup lists), with a declared schema."""
    return spark.createDataFrame(rows, schema)
