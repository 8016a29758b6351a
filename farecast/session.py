"""Storage locations and size checks shared by the jobs.

Jobs never overwrite or delete what they did not make in the same run. Every
written table goes to a fresh folder under the session's shared checkpoint
directory (``spark.checkpoint.dir``), the folder a cluster names for lineage cuts
and intermediate tables. A job run gets its own sub-folder, so re-runs and
concurrent runs never collide.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimensions and other small sides are broadcast only when a count proves that they
# hold at most this many rows and bytes; the session settings override both.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_ROW_LIMIT_CONF = "farecast.broadcast.maxRows"
BROADCAST_BYTE_LIMIT = 100_000_000
BROADCAST_BYTE_LIMIT_CONF = "farecast.broadcast.maxBytes"
# Input rows and compressed bytes of one shuffle task where rows are wide and kept in memory several times.
TASK_ROWS, TASK_BYTES = 50_000, "4m"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). Only
    when neither is set, and only in local mode, a fresh temporary folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running farecast jobs")
        root = tempfile.mkdtemp(prefix="farecast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier write used: ``<root>/farecast/<name>/<uuid>``."""
    return f"{storage_root(spark)}/farecast/{name}/{uuid.uuid4().hex}"


def stable_location(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The same folder path on every run over ``tables_dir``, for results that later runs go on with."""
    return f"{storage_root(spark)}/farecast/{name}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: text and binary by length, nested values by their JSON text."""
    size = F.lit(16)
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
        else:
            size = size + F.lit(8)
    return size


def all_are_small(frames: list[DataFrame], max_rows: int, max_bytes: int) -> list[bool]:
    """Which DataFrames have at most that many rows and bytes, in one Spark job.

    Rows are counted where they lie, so only one small row per task moves. Every call
    checks anew, since a table can grow in place.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes"))
             .select(F.lit(i).alias("i"), "n", "bytes") for i, df in enumerate(frames)]
    sizes = {r["i"]: r for r in reduce(DataFrame.unionAll, parts).collect()}
    return [sizes[i]["n"] <= max_rows and sizes[i]["bytes"] <= max_bytes for i in range(len(frames))]


def broadcast_limits(spark: SparkSession) -> tuple[int, int]:
    """Most rows and bytes of a broadcast side: the session's settings, else the defaults above."""
    return (int(spark.conf.get(BROADCAST_ROW_LIMIT_CONF, str(BROADCAST_ROW_LIMIT))),
            int(spark.conf.get(BROADCAST_BYTE_LIMIT_CONF, str(BROADCAST_BYTE_LIMIT))))


def broadcast_if_bounded(df: DataFrame) -> DataFrame:
    """Hint a broadcast only for a side proven small; otherwise let Spark shuffle.

    Adaptive execution can still turn the shuffled join into a broadcast at run
    time when the side turns out small after filtering.
    """
    return broadcast_all_bounded({"side": df})["side"]


def broadcast_all_bounded(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``broadcast_if_bounded`` for several sides, checked together in one job."""
    if not frames:
        return {}
    sides = list(frames.values())
    small = all_are_small(sides, *broadcast_limits(sides[0].sparkSession))
    return {n: (F.broadcast(df) if ok else df) for (n, df), ok in zip(frames.items(), small)}


def write_parquet(df: DataFrame, spark: SparkSession, name: str, **options) -> str:
    """Write ``df`` to a fresh location and return its path.

    The write's shuffle files are removed once it is done, since nothing reads them again. Kept
    until the driver's next garbage collection, those of many writes would fill the disks.
    """
    path = new_location(spark, name)
    writer = df.write.mode("errorifexists").format("parquet")
    for key, value in options.items():
        writer = writer.option(key, value)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        writer.save(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return path


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs inside deal ``rows`` input rows over as many shuffle tasks as keep each one small.

    The session's number of shuffle partitions is fixed, so a task's memory would grow with the
    table. Adaptive execution joins small partitions up to a size; that is lowered too.
    """
    own = {PARTITIONS_CONF: str(max(int(spark.conf.get(PARTITIONS_CONF)), -(-rows // TASK_ROWS))), TASK_BYTES_CONF: TASK_BYTES}
    before = {key: spark.conf.get(key) for key in own}
    try:
        for key, value in own.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a table and return the DataFrame that reads it back.

    This is the lineage cut used between stages: the result survives executor loss
    because it lives in shared storage, not in executor memory.
    """
    path = write_parquet(df, spark, name)
    return spark.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point catalog name ``name`` at the files in ``path`` (an unmanaged table).

    Replacing the name drops only the catalog entry; the old files stay where they
    are, so an earlier version remains readable by path. A managed table is never
    replaced, since dropping it would delete its files.
    """
    free_name(spark, name)
    spark.catalog.createTable(name, path=path, source=fmt)


def free_name(spark: SparkSession, name: str) -> None:
    """Take ``name`` out of the catalog. The files stay, so a managed table is refused."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; drop or rename it first")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
