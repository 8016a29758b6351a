"""Whole-row duplicate handling and multiset comparison.

Rows are grouped on every column, which treats NULL as equal to NULL and NaN as
equal to NaN. Grouping aggregates partially before the shuffle, so a row repeated
millions of times collapses map-side instead of landing on one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return df.dropDuplicates()


def drop_all_duplicates(df: DataFrame) -> DataFrame:
    """Rows that occur exactly once; every copy of a repeated row is removed."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where("__n = 1").select(*cols)


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Signed row counts: one row per distinct row whose counts differ.

    ``__net`` is (copies in left) - (copies in right); rows with equal counts vanish.
    """
    cols = left.columns
    return _tagged(left, right).groupBy(*cols).agg(F.sum("__sign").alias("__net")).where("__net != 0")


def _tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    cols = left.columns
    return left.select(*cols, F.lit(1).alias("__sign")).unionByName(right.select(*cols, F.lit(-1).alias("__sign")))


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (a positive count per row).

    Counts are first cut into chunks of at most ``chunk`` copies and the chunks are
    spread over tasks, so a row repeated a billion times is generated by many tasks
    rather than one.
    """
    n = F.col(count_col).cast("long")
    chunks = (df.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))))
              .withColumn("__size", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)))
    spread = chunks.repartition("__chunk", *df.columns) if chunk > 0 else chunks
    return (spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))))
            .drop("__copy", "__chunk", "__size"))


def row_totals(*tables: DataFrame) -> list[tuple]:
    """Per table, its number of rows and the sums of two 64-bit digests of each row.

    Tables that hold the same rows with the same multiplicities have the same totals, in any
    order of rows. All tables are read once, in one job, and only sums leave a task.
    """
    columns = tables[0].columns
    tagged = reduce(DataFrame.unionByName, [t.select(*columns, F.lit(i).alias("__table")) for i, t in enumerate(tables)])
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    digests = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    found = {row[0]: tuple(row[1:]) for row in tagged.groupBy("__table").agg(F.count(F.lit(1)), *digests).collect()}
    return [found.get(i, (0, None, None)) for i in range(len(tables))]


def multisets_equal(left: DataFrame | tuple, right: DataFrame | tuple) -> bool:
    """True when both hold the same rows with the same multiplicities.

    Tables that are compared more than once can be given by their ``row_totals``, so that they
    are not read again. ``multiset_difference`` tells which rows differ.
    """
    if isinstance(left, DataFrame):
        left, right = row_totals(left, right)
    return left == right
