"""File-stream sources and checkpointed sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farecast.session import new_location


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A file stream over ``path`` (a folder, or a glob) with a declared schema.

    A trigger takes all files that have arrived, unless ``files_per_trigger`` limits it.
    """
    stream = spark.readStream.format(fmt).schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else stream).load(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """Glob that matches a landed table stored as one file or as a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def landed(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """The rows a stream has landed in ``sink``: none before its first micro-batch.

    Only a missing folder counts as empty; any other failure to read is raised, so that a
    storage error is never taken for a fresh start.
    """
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_sink(df: DataFrame, spark: SparkSession, name: str, sink: str | None = None,
                checkpoint: str | None = None, timeout_s: int | None = None) -> str:
    """Append ``df`` to a Parquet sink with a checkpoint; process what is available, then stop.

    The sink and checkpoint folders are fresh unless given, so a restart that passes
    the same folders resumes from the checkpoint without repeating or losing rows.
    """
    sink = sink or new_location(spark, f"{name}_sink")
    checkpoint = checkpoint or new_location(spark, f"{name}_checkpoint")
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
    return sink
