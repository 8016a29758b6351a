"""Derived tables that are written once and used until the files they came from change."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecast.session import register_table, write_parquet
from farecast.sources.tables import table_path

RECORD = "revenue_stored_tables"
RECORD_SCHEMA = "name string, tables_dir string, state string, place string"


def files_state(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """The state of source tables' files."""
    return paths_state(spark, [table_path(tables_dir, n) for n in names])


def paths_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of files' paths, sizes and times. The files are listed, not read."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime") for path in paths]
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(reduce(DataFrame.unionAll, files).agg(F.count(F.lit(1)), F.sum(digest)).first())


def stored_place(spark: SparkSession, name: str, tables_dir: str, sources: list[str], write: Callable[[], str]) -> str:
    """Where table ``name`` of ``tables_dir`` is stored; ``write`` makes it anew once a source has changed.

    ``write`` returns the path or catalog name it wrote to. A place is recorded only after
    that, so an interrupted write is never taken for a whole table.
    """
    state = files_state(spark, tables_dir, sources)
    own = (F.col("name") == name) & (F.col("tables_dir") == tables_dir)
    known = spark.table(RECORD) if spark.catalog.tableExists(RECORD) else spark.createDataFrame([], RECORD_SCHEMA)
    found = known.where(own & (F.col("state") == state)).first()
    if found:
        return found["place"]
    place = write()
    added = spark.createDataFrame([(name, tables_dir, state, place)], RECORD_SCHEMA)
    register_table(spark, RECORD, write_parquet(known.where(~own).unionAll(added), spark, RECORD))
    return place


def folder_suffix(tables_dir: str) -> str:
    """A short name for a tables folder, for catalog tables that each folder has one of."""
    return hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
