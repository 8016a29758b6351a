"""Physical layout of written tables: compaction, clustering, file statistics, appends."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StructType

# Bits of monotonically_increasing_id that hold the row's position in its partition.
_RECORD_BITS = 33


def with_row_index(df: DataFrame, name: str = "__idx") -> DataFrame:
    """A dense 0-based row index without moving rows to one partition.

    Rows are counted per input partition, and each partition's offset (a running sum over
    those counts, one row per partition) is joined to the rows' positions inside it. The
    input must be deterministic (a table scan, or joins over scans) so both passes see the
    same partitions, which also holds when a lost partition is recomputed.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("__pid").count().select(
        "__pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _RECORD_BITS)
    return (tagged.join(F.broadcast(offsets), "__pid").withColumn(name, F.col("__offset") + position)
            .select(*df.columns, name))


def compact_files(df: DataFrame, path: str, rows_per_file: int) -> int:
    """Write ``df`` into ceil(N / rows_per_file) files of exactly that many rows but one.

    Row i goes to file group i // rows_per_file; hash partitioning by group never
    splits a group, and ``maxRecordsPerFile`` cuts each task's groups into files.
    Returns the number of file groups.
    """
    indexed = with_row_index(df)
    total = indexed.agg(F.max("__idx")).first()[0]
    groups = 0 if total is None else math.ceil((total + 1) / rows_per_file)
    grouped = indexed.withColumn("__file", F.floor(F.col("__idx") / rows_per_file))
    (grouped.repartition(max(groups, 1), "__file").drop("__idx", "__file")
     .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path))
    return groups


def cluster_by(df: DataFrame, path: str, column: str, max_files: int) -> None:
    """Range-partition on ``column`` into at most ``max_files`` files, sorted inside each.

    A hash of the row is the second range column, so a frequent value is spread over
    several files and the files' value ranges touch only at their ends. NULLs have one
    hash and share one file.
    """
    spread = F.when(F.col(column).isNotNull(), F.xxhash64(*df.columns))
    (df.repartitionByRange(max_files, F.col(column).asc_nulls_first(), spread.asc_nulls_first())
     .sortWithinPartitions(F.col(column).asc_nulls_first())
     .write.mode("errorifexists").parquet(path))


# Cut points per share: the finer, the more even the shares that a frequent value is dealt over.
_STEPS = 16


def write_parts(df: DataFrame, name: str, path: str, key: str, parts: int) -> None:
    """Store ``df`` as table ``name`` in ``parts`` buckets of ``key``, one sorted file each.

    Two tables stored alike on the same key join, and each groups by it, where their rows lie.
    """
    (df.repartition(parts, key).write.bucketBy(parts, key).sortBy(key)
     .mode("errorifexists").option("path", path).saveAsTable(name))


def part_number() -> Column:
    """The bucket of a row read from a table of ``write_parts``, taken from its file's name."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(?:\.[^/]*)?$", 1).cast("int")


def _position(df: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; text goes by its first seven bytes, NULL comes first."""
    if dict(df.dtypes)[column] == "string":
        start = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0")
        number = F.conv(start, 16, 10).cast("double")
    elif dict(df.dtypes)[column].startswith("timestamp"):
        number = F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    else:
        number = F.col(column).cast("double")
    return F.coalesce(number, F.lit(float("-inf")))


def _share_finder(cuts: dict[int, np.ndarray]) -> Callable[..., Column]:
    """A function of cell, position and ``deal``: the row's share between the cut points of its cell.

    Cut points are searched by halves, so a row takes no longer where there are many. ``deal``,
    from 0 to 1, picks one of the shares that a frequent value fills.
    """
    @F.pandas_udf("int")
    def share(cell: pd.Series, at: pd.Series, deal: pd.Series) -> pd.Series:
        found, at, deal = np.zeros(len(cell), np.int32), at.to_numpy(), deal.to_numpy()
        for own, rows in cell.groupby(cell).indices.items():
            below, upto = (np.searchsorted(cuts[own], at[rows], side) for side in ("left", "right"))
            found[rows] = (below + deal[rows] * (upto - below + 1)) // _STEPS
        return pd.Series(found)

    return share


def cluster_by_all(df: DataFrame, path: str, columns: list[str], max_files: int) -> None:
    """Write ``df`` so that a filter on any of ``columns`` reads few of at most ``max_files`` files.

    The rows are cut into equal shares by the first column, each share into equal ones by the
    next, and so on, so files are of like size even where columns depend on each other. Each
    file then spans a narrow range of every column. A value that fills several shares is dealt
    over them by a hash of the row. Only cut points, a few per share, pass through the driver.
    """
    shares = max(1, int(max_files ** (1 / len(columns)) + 1e-9))
    cells = df.withColumn("__cell", F.lit(0)).withColumn("__deal", F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) / (1 << 20))
    for column in columns:
        cells = cells.withColumn("__at", _position(df, column))
        steps = _STEPS * shares
        cuts = cells.groupBy("__cell").agg(F.percentile_approx("__at", [i / steps for i in range(1, steps)], 10_000).alias("__cuts")).collect()
        share = _share_finder({r["__cell"]: np.array(r["__cuts"]) for r in cuts})
        cells = cells.withColumn("__cell", F.col("__cell") * shares + share("__cell", "__at", "__deal"))
        # The next column's cuts need an even deal of their own among equal values.
        cells = cells.withColumn("__deal", F.pmod(F.xxhash64("__deal", F.lit(column)), F.lit(1 << 20)) / (1 << 20))
    (cells.repartitionById(shares ** len(columns), F.col("__cell")).select(*df.columns).sortWithinPartitions(*columns)
     .write.mode("errorifexists").parquet(path))


def file_stats(spark: SparkSession, path: str, schema: StructType, *columns: str) -> DataFrame:
    """Per written file: row count and min/max of columns (NULLs ignored), given as column, name in the result, and so on."""
    files = spark.read.schema(schema).parquet(path)
    return files.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("file_rows"),
        *[f(c).alias(f"{end}_{name}") for c, name in zip(columns[::2], columns[1::2]) for end, f in (("min", F.min), ("max", F.max))])


_WIDENING = {ShortType: (IntegerType, LongType), IntegerType: (LongType,)}


def schema_mismatches(target: StructType, batch: StructType) -> list[str]:
    """Why ``batch`` cannot be appended to ``target``; empty when it fits.

    Columns are matched ignoring case; types must be equal, except that an integer
    may go into a wider integer column.
    """
    by_name = {f.name.lower(): f for f in target.fields}
    problems = []
    for f in batch.fields:
        t = by_name.get(f.name.lower())
        if t is None:
            problems.append(f"{f.name}: not in the target")
        elif t.dataType != f.dataType and not isinstance(t.dataType, _WIDENING.get(type(f.dataType), ())):
            problems.append(f"{f.name}: {f.dataType.simpleString()} does not fit {t.dataType.simpleString()}")
    return problems


def conform_to(batch: DataFrame, target: StructType) -> DataFrame:
    """The batch in the target's column order and types; missing columns NULL."""
    names = {c.lower(): c for c in batch.columns}
    return batch.select(*[
        (F.col(names[f.name.lower()]) if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])
